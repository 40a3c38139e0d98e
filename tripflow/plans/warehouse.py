"""The trip star schema: unioned and deduplicated trips, the fact table,
zone and vendor dimensions and the monthly revenue mart.

The whole graph is one lazy plan from the raw scans to the mart. It needs two
shuffles (deduplication and the mart's aggregation); the lookups are joined by
broadcast after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import (MONEY, SURROGATE_NULL, duration_minutes,
                                month_start, surrogate_key, ts_text,
                                vendor_name)
from tripflow.operators.dedup import keep_first
from tripflow.plans.staging import (GREEN_COLUMNS, STG_GREEN_TRIPS_SQL,
                                    STG_YELLOW_TRIPS_SQL, stg_green_trips,
                                    stg_yellow_trips)
from tripflow.operators.filters import in_window
from tripflow.session import prepare
from tripflow.sources.tables import GREEN, PAYMENTS, YELLOW, ZONES, read_table

UNIONED_COLUMNS = GREEN_COLUMNS + ["service_type"]

INT_TRIPS_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

# The fact table's declared contract: names, order and types.
FCT_TRIPS_CONTRACT = [
    ("trip_id", "string"), ("vendor_id", "int"), ("service_type", "string"),
    ("rate_code_id", "int"), ("pickup_location_id", "int"), ("pickup_borough", "string"),
    ("pickup_zone", "string"), ("dropoff_location_id", "int"),
    ("dropoff_borough", "string"), ("dropoff_zone", "string"),
    ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"), ("passenger_count", "int"),
    ("trip_distance", MONEY), ("trip_type", "int"), ("trip_duration_minutes", "bigint"),
    ("fare_amount", MONEY), ("extra", MONEY), ("mta_tax", MONEY), ("tip_amount", MONEY),
    ("tolls_amount", MONEY), ("ehail_fee", MONEY), ("improvement_surcharge", MONEY),
    ("total_amount", MONEY), ("payment_type", "int"), ("payment_type_description", "string"),
]
FCT_TRIPS_COLUMNS = [name for name, _ in FCT_TRIPS_CONTRACT]

# A trip is identified by these four values; repeats of them are one trip.
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# Amounts summed per month in the revenue mart.
MART_AMOUNTS = ["fare", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                "improvement_surcharge", "total_amount"]

MART_COLUMNS = (["pickup_zone", "revenue_month", "service_type"]
                + [f"revenue_monthly_{a}" for a in MART_AMOUNTS]
                + ["total_monthly_trips", "avg_monthly_passenger_count",
                   "avg_monthly_trip_distance"])

UNKNOWN_ZONE = "Unknown Zone"
UNKNOWN_PAYMENT = "Unknown"


def int_trips_unioned(stg_green: DataFrame, stg_yellow: DataFrame) -> DataFrame:
    """Green and yellow staged rows in one 20-column shape, tagged by service.

    Yellow rows get trip type 1 and an e-hail fee of 0. Nothing is deduplicated.
    """
    green = stg_green.withColumn("service_type", F.lit("Green"))
    yellow = (stg_yellow
              .withColumn("trip_type", F.lit(1).cast("int"))
              .withColumn("ehail_fee", F.lit(0).cast(MONEY))
              .withColumn("service_type", F.lit("Yellow")))
    return green.select(*UNIONED_COLUMNS).unionByName(yellow.select(*UNIONED_COLUMNS))


def int_trips(unioned: DataFrame, payment_types: DataFrame | None) -> DataFrame:
    """Unioned trips, one per trip key, with a surrogate ``trip_id``.

    Among rows sharing vendor, pickup time, pickup location and service (NULLs
    equal) the earliest dropoff wins (NULL last), then the smallest total; the
    remaining columns break any further tie so reruns keep the same row.
    A missing payment code becomes 0; a code without a lookup row is 'Unknown'.
    Without ``payment_types`` the description column is left out.
    """
    trips = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    first = [F.col("dropoff_datetime").asc_nulls_last(), F.col("total_amount").asc_nulls_last()]
    rest = [F.col(c).asc_nulls_last() for c in UNIONED_COLUMNS
            if c not in TRIP_KEY + ["dropoff_datetime", "total_amount"]]
    kept = keep_first(trips, TRIP_KEY, first + rest)
    trip_id = surrogate_key(F.col("vendor_id"), ts_text("pickup_datetime"),
                            F.col("pickup_location_id"), F.col("service_type")).alias("trip_id")
    if payment_types is None:
        return kept.select(trip_id, *INT_TRIPS_COLUMNS[1:-1])
    payments = payment_types.select(
        F.col("payment_type").cast("int").alias("_code"),
        F.col("description").alias("_description"))
    described = kept.join(payments, F.col("payment_type") == F.col("_code"), "left")
    return described.select(
        trip_id, *INT_TRIPS_COLUMNS[1:-1],
        F.coalesce(F.col("_description"), F.lit(UNKNOWN_PAYMENT)).alias("payment_type_description"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup with snake-case names; values copied exactly."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def fct_trips(trips: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Deduplicated trips with pickup and dropoff zones and duration, 27 columns."""
    zones = zones_dim.select("location_id", "borough", "zone")
    pu = zones.select(F.col("location_id").alias("_pu_id"),
                      F.col("borough").alias("pickup_borough"),
                      F.col("zone").alias("pickup_zone"))
    do = zones.select(F.col("location_id").alias("_do_id"),
                      F.col("borough").alias("dropoff_borough"),
                      F.col("zone").alias("dropoff_zone"))
    joined = (trips
              .join(pu, F.col("pickup_location_id") == F.col("_pu_id"), "left")
              .join(do, F.col("dropoff_location_id") == F.col("_do_id"), "left")
              .withColumn("trip_duration_minutes",
                          duration_minutes("pickup_datetime", "dropoff_datetime")))
    return joined.select(*[F.col(n).cast(t).alias(n) for n, t in FCT_TRIPS_CONTRACT])


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Distinct vendors of the fact table with their names."""
    return (fact.select("vendor_id").distinct()
            .select("vendor_id", vendor_name("vendor_id").alias("vendor_name")))


def fct_monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name, month and service.

    Zone names shared by several IDs form one row; a NULL zone is
    'Unknown Zone'. Sums are exact decimals; the two means are the exact sum
    over the non-NULL count, as double.
    """
    sources = {"fare": "fare_amount"}
    aggs = [F.sum(sources.get(a, a)).alias(f"revenue_monthly_{a}") for a in MART_AMOUNTS]
    aggs += [
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.sum("passenger_count").alias("_pc_sum"), F.count("passenger_count").alias("_pc_n"),
        F.sum("trip_distance").alias("_td_sum"), F.count("trip_distance").alias("_td_n"),
    ]
    grouped = (fact
               .select(F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
                       month_start("pickup_datetime").alias("revenue_month"),
                       "service_type", "fare_amount", "extra", "mta_tax", "tip_amount",
                       "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
                       "passenger_count", "trip_distance")
               .groupBy("pickup_zone", "revenue_month", "service_type")
               .agg(*aggs))
    return grouped.select(
        "pickup_zone", "revenue_month", "service_type",
        *[F.col(f"revenue_monthly_{a}").cast("decimal(28,3)").alias(f"revenue_monthly_{a}")
          for a in MART_AMOUNTS],
        F.col("total_monthly_trips").cast("bigint").alias("total_monthly_trips"),
        F.when(F.col("_pc_n") > 0, F.col("_pc_sum").cast("double") / F.col("_pc_n"))
         .alias("avg_monthly_passenger_count"),
        F.when(F.col("_td_n") > 0, F.col("_td_sum").cast("double") / F.col("_td_n"))
         .alias("avg_monthly_trip_distance"),
    )


class Model:
    """The model graph over one folder of raw tables, built lazily.

    Every attribute is a DataFrame; nothing runs until an action or a write.
    ``pickups`` limits all models to trips picked up in ``[start, end)``; the
    limit reaches the scans, and since the pickup time is part of the trip key
    it leaves the deduplication of the remaining trips as it is.
    """

    def __init__(self, spark: SparkSession, source_dir: str, pickups: tuple | None = None):
        self.spark = prepare(spark)
        self.source_dir = source_dir
        self.pickups = pickups

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def stg_green(self) -> DataFrame:
        return stg_green_trips(self._read(GREEN))

    @property
    def stg_yellow(self) -> DataFrame:
        return stg_yellow_trips(self._read(YELLOW))

    @property
    def zones(self) -> DataFrame:
        return dim_zones(self._read(ZONES))

    @property
    def unioned(self) -> DataFrame:
        trips = int_trips_unioned(self.stg_green, self.stg_yellow)
        return trips.filter(in_window("pickup_datetime", *self.pickups)) if self.pickups else trips

    @property
    def int_trips(self) -> DataFrame:
        return int_trips(self.unioned, self._read(PAYMENTS))

    @property
    def fct_trips(self) -> DataFrame:
        return fct_trips(self.int_trips, self.zones)

    @property
    def dim_vendors(self) -> DataFrame:
        """Vendors of the fact table. Deduplication keeps one row of every trip
        key, and the vendor is part of the key, so the fact's vendors are the
        unioned rows' vendors: no deduplication shuffle is needed here."""
        return dim_vendors(self.unioned)

    @property
    def trip_durations(self) -> DataFrame:
        """Fact rows reduced to service, pickup time, duration and distance;
        the lookups do not enter these columns, so they are not joined."""
        return (int_trips(self.unioned, None)
                .select("service_type", "pickup_datetime", "trip_distance",
                        duration_minutes("pickup_datetime", "dropoff_datetime")
                        .alias("trip_duration_minutes")))

    @property
    def mart(self) -> DataFrame:
        """The mart over the fact rows, reading only what it needs: the
        payment description and dropoff zones do not enter the mart, so those
        two lookups are not joined on this path."""
        trips = int_trips(self.unioned, None)
        zones = self.zones.select(F.col("location_id").alias("_pu_id"),
                                  F.col("zone").alias("pickup_zone"))
        return fct_monthly_zone_revenue(
            trips.join(zones, F.col("pickup_location_id") == F.col("_pu_id"), "left"))


def int_trips_unioned_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged green and yellow trips under one shape."""
    return Model(spark, source_dir).unioned


def int_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unioned, described and deduplicated trips with ``trip_id``."""
    return Model(spark, source_dir).int_trips


def fct_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the trip fact table into a fresh folder and return it.

    The frame must match the 27-column contract before anything is written;
    the empty target makes this a first run, which writes every trip.
    """
    from tripflow.plans.build import merge_fact, read_fact
    from tripflow.quality.checks import enforce_contract
    from tripflow.session import run_folder

    path = run_folder(spark, "fct-trips")
    merge_fact(enforce_contract(Model(spark, source_dir).fct_trips, FCT_TRIPS_CONTRACT), path)
    return read_fact(spark, path)


def dim_zones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone dimension."""
    return Model(spark, source_dir).zones


def dim_vendors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendor dimension over the fact table."""
    return Model(spark, source_dir).dim_vendors


def fct_monthly_zone_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly revenue mart over the raw tables in ``source_dir``."""
    return Model(spark, source_dir).mart


# ---------------------------------------------------------------------------
# The same graph in DuckDB SQL over the raw tables, used to test the frames.

def _order_rest_sql() -> str:
    rest = [c for c in UNIONED_COLUMNS
            if c not in TRIP_KEY + ["dropoff_datetime", "total_amount"]]
    return ", ".join(f"{c} ASC NULLS LAST" for c in rest)


INT_TRIPS_UNIONED_SQL = f"""
SELECT {', '.join(GREEN_COLUMNS)}, 'Green' AS service_type FROM ({STG_GREEN_TRIPS_SQL})
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       CAST(1 AS INTEGER) AS trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       CAST(0 AS DECIMAL(18,3)) AS ehail_fee, improvement_surcharge, total_amount, payment_type,
       'Yellow' AS service_type
FROM ({STG_YELLOW_TRIPS_SQL})
"""

INT_TRIPS_SQL = f"""
WITH u AS (
  SELECT * REPLACE (coalesce(payment_type, 0) AS payment_type) FROM ({INT_TRIPS_UNIONED_SQL})
), d AS (
  SELECT * FROM u
  QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime ASC NULLS LAST, total_amount ASC NULLS LAST, {_order_rest_sql()}) = 1
)
SELECT md5(concat_ws('-',
         coalesce(CAST(vendor_id AS VARCHAR), '{SURROGATE_NULL}'),
         coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '{SURROGATE_NULL}'),
         coalesce(CAST(pickup_location_id AS VARCHAR), '{SURROGATE_NULL}'),
         coalesce(service_type, '{SURROGATE_NULL}'))) AS trip_id,
       vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, d.payment_type,
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM d LEFT JOIN payment_types p ON d.payment_type = p.payment_type
"""

FCT_TRIPS_SQL = f"""
SELECT t.trip_id, t.vendor_id, t.service_type, t.rate_code_id, t.pickup_location_id,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, t.dropoff_location_id,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, t.pickup_datetime,
       t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
       t.trip_type,
       CAST(date_diff('minute', date_trunc('minute', t.pickup_datetime),
                      date_trunc('minute', t.dropoff_datetime)) AS BIGINT) AS trip_duration_minutes,
       t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
       t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description
FROM ({INT_TRIPS_SQL}) t
LEFT JOIN taxi_zones pz ON t.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON t.dropoff_location_id = dz.LocationID
"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

DIM_VENDORS_SQL = f"""
SELECT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM ({FCT_TRIPS_SQL}))
"""

FCT_MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(28,3)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(28,3)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(28,3)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(28,3)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(28,3)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(28,3)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(28,3)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(28,3)) AS revenue_monthly_total_amount,
       CAST(count(*) AS BIGINT) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM ({FCT_TRIPS_SQL})
GROUP BY 1, 2, 3
"""

MART_KEYS_SQL = f"""
SELECT pickup_zone, revenue_month, service_type, total_monthly_trips
FROM ({FCT_MONTHLY_ZONE_REVENUE_SQL})
"""
