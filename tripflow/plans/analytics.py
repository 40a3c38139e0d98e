"""Analytical questions over raw trips and the warehouse models.

Dates, zones and thresholds are arguments; each ``*_job`` function runs its
question with default arguments over the raw tables in a folder. Every
ordering that picks rows names its tie-breakers, so answers never depend on
task timing.

Plan notes: filters on pickup or dropoff time are plain range predicates and
reach the Parquet scan; groupings aggregate map-side before their shuffle;
top-k answers plan as a take-ordered (each task keeps only its k best rows);
zone names are joined after aggregating, so only one row per location meets
the join, which Spark broadcasts while the lookup is below its size threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import duration_seconds, duration_hours, month_start, percent_of
from tripflow.operators.filters import (between_closed, in_list, in_month, in_window, month_bounds,
                                        on_day)
from tripflow.operators.topk import sort_all, top_k
from tripflow.plans.staging import stg_fhv_trips
from tripflow.plans.warehouse import FCT_TRIPS_SQL, Model, int_trips
from tripflow.sources.tables import FHV, GREEN, YELLOW, ZONES, read_table

# Default arguments of the jobs.
DEFAULT_MONTH = (2024, 10)
DEFAULT_DAY = dt.date(2024, 10, 15)
DEFAULT_PICKUP_ZONE = "Meadow Yards East"
DEFAULT_DROPOFF_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 3, 15))
DEFAULT_REVENUE_YEAR = ("Green", 2024)
DEFAULT_ZONE_NAMES = [
    "N/A", "Union Sq/Market Hall, North", "union sq/market hall, north",
    "Old Customs House and Lower Ferry Terminal Approach (Pier 9 to Pier 14)", "Forest Hills",
]


# -- questions over raw green trips -----------------------------------------

def short_trips(green: DataFrame, year: int, month: int, max_miles: float = 1.0) -> DataFrame:
    """Green trips picked up in the month with a distance of at most ``max_miles``."""
    rows = green.filter(in_month("lpep_pickup_datetime", year, month)
                        & (F.col("trip_distance") <= max_miles))
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_day(green: DataFrame, under_miles: float = 100.0) -> DataFrame:
    """Pickup day and distance of the longest green trip under ``under_miles``."""
    rows = green.filter(F.col("trip_distance") < under_miles)
    best = top_k(rows, 1, [F.col("trip_distance").desc(),
                           F.col("lpep_pickup_datetime").asc()])
    return best.select(F.to_date("lpep_pickup_datetime").alias("pickup_day"), "trip_distance")


def top_pickup_zone(green: DataFrame, zones: DataFrame, day) -> DataFrame:
    """Zone name with the largest total amount of green pickups on ``day``.

    Trips are summed per location first, then named by an inner join (unmatched
    and NULL locations drop out) and summed again per name, since several IDs
    may share a zone name. Sums run in decimals, so the answer does not depend
    on the order in which tasks add amounts up.
    """
    exact = F.col("total_amount").cast("decimal(38,6)")
    per_location = (green.filter(on_day("lpep_pickup_datetime", day))
                    .groupBy("PULocationID").agg(F.sum(exact).alias("total_amount")))
    named = per_location.join(
        zones.select(F.col("LocationID").cast("bigint").alias("PULocationID"),
                     F.col("Zone").alias("zone")),
        "PULocationID", "inner")
    per_zone = named.groupBy("zone").agg(F.sum("total_amount").alias("total_amount"))
    best = top_k(per_zone, 1, [F.col("total_amount").desc(), F.col("zone").asc_nulls_last()])
    return best.select("zone", F.col("total_amount").cast("double").alias("total_amount"))


def largest_tip_dropoff(green: DataFrame, zones: DataFrame, pickup_zone: str,
                        year: int, month: int) -> DataFrame:
    """Dropoff zone of the largest tip on green trips from a named pickup zone.

    The pickup zone is matched by exact name (a semi join, so every ID with
    that name counts); ties go to the earlier pickup, then the smaller dropoff
    ID; the dropoff zone is named by an inner join.
    """
    z = zones.select(F.col("LocationID").cast("bigint").alias("_id"), F.col("Zone").alias("_zone"))
    from_zone = z.filter(F.col("_zone") == pickup_zone).select(F.col("_id").alias("PULocationID"))
    trips = (green.filter(in_month("lpep_pickup_datetime", year, month))
             .join(from_zone, "PULocationID", "left_semi")
             .join(z.select(F.col("_id").alias("DOLocationID"), F.col("_zone").alias("dropoff_zone")),
                   "DOLocationID", "inner"))
    best = top_k(trips, 1, [F.col("tip_amount").desc_nulls_last(),
                            F.col("lpep_pickup_datetime").asc(), F.col("DOLocationID").asc()])
    return best.select("dropoff_zone", "tip_amount")


# -- questions over raw yellow trips ----------------------------------------

def trips_in_period(trips: DataFrame, ts_column: str, start=None, end=None,
                    day=None) -> DataFrame:
    """Trips whose pickup lies in ``[start, end)`` or on calendar ``day``."""
    cond = on_day(ts_column, day) if day is not None else in_window(ts_column, start, end)
    return trips.filter(cond).agg(F.count(F.lit(1)).alias("trips"))


def zero_fare_trips(yellow: DataFrame) -> DataFrame:
    """Yellow trips with a fare of exactly zero (negative zero included)."""
    return yellow.filter(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trips"))


def vendors_in_range(yellow: DataFrame, first_day, last_day) -> DataFrame:
    """Distinct vendors (NULL included) with a dropoff in the closed range.

    The range runs from ``first_day`` 00:00:00 to ``last_day`` 00:00:00
    inclusive. On a table partitioned by ``dropoff_date`` the matching day
    predicate is added as well, so only those partitions are listed and read.
    """
    cond = between_closed("tpep_dropoff_datetime", first_day, last_day)
    if "dropoff_date" in yellow.columns:
        cond = cond & F.col("dropoff_date").between(F.lit(first_day), F.lit(last_day))
    return yellow.filter(cond).select("VendorID").distinct()


def least_frequent_zones(yellow: DataFrame, zones: DataFrame, year: int, month: int,
                         k: int = 10) -> DataFrame:
    """The ``k`` pickup locations with the fewest yellow pickups in the month.

    Counted per location ID (not name); locations without pickups are absent;
    ties go to the smaller ID. Names are joined after counting.
    """
    counts = (yellow.filter(in_month("tpep_pickup_datetime", year, month)
                            & F.col("PULocationID").isNotNull())
              .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("pickups")))
    fewest = top_k(counts, k, [F.col("pickups").asc(), F.col("PULocationID").asc()])
    named = fewest.join(
        zones.select(F.col("LocationID").cast("bigint").alias("PULocationID"),
                     F.col("Zone").alias("zone")),
        "PULocationID", "left")
    return named.select("PULocationID", "zone", "pickups")


def longest_trip_hours(yellow: DataFrame, year: int | None = None,
                       month: int | None = None) -> DataFrame:
    """Longest (dropoff - pickup) in hours, over all rows or one month."""
    rows = yellow if year is None else yellow.filter(in_month("tpep_pickup_datetime", year, month))
    return rows.agg(F.max(duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime"))
                    .alias("max_hours"))


def distinct_pickup_locations(yellow: DataFrame) -> DataFrame:
    """Exact count of distinct non-NULL pickup locations."""
    return yellow.agg(F.count_distinct("PULocationID").alias("locations"))


def approx_distinct_pickup_locations(trips: DataFrame, ts_column: str = "pickup_datetime",
                                     location_column: str = "pickup_location_id",
                                     rsd: float = 0.02) -> DataFrame:
    """Estimated distinct pickup locations per pickup month.

    A HyperLogLog++ sketch per month is merged across tasks, so the state per
    group is a few kilobytes whatever the row count. ``rsd`` 0.02 keeps each
    estimate within 5% of the exact count with over 95% confidence.
    """
    return (trips.filter(F.col(location_column).isNotNull())
            .groupBy(month_start(ts_column).alias("month"))
            .agg(F.approx_count_distinct(location_column, rsd).cast("bigint").alias("locations")))


# -- questions over the warehouse models ------------------------------------

def best_zone_of_year(mart: DataFrame, service_type: str, year: int) -> DataFrame:
    """Pickup zone with the largest yearly total amount for a service."""
    per_zone = (mart.filter((F.col("service_type") == service_type)
                            & (F.year("revenue_month") == year))
                .groupBy("pickup_zone")
                .agg(F.sum("revenue_monthly_total_amount").cast("decimal(28,3)").alias("revenue")))
    return top_k(per_zone, 1, [F.col("revenue").desc(), F.col("pickup_zone").asc()])


def service_month_trips(mart: DataFrame, service_type: str, year: int, month: int) -> DataFrame:
    """Trips of a service in a month according to the mart; 0 when absent."""
    rows = mart.filter((F.col("service_type") == service_type)
                       & (F.col("revenue_month") == F.lit(dt.date(year, month, 1))))
    return rows.agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint").alias("trips"))


def trip_duration_profile(fact: DataFrame) -> DataFrame:
    """Per service and pickup month: trips, negative, over-a-day and zero-distance counts."""
    return (fact.groupBy("service_type", month_start("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("trip_duration_minutes") < 0).alias("negative"),
                 F.count_if(F.col("trip_duration_minutes") > 1440).alias("over_day"),
                 F.count_if(F.col("trip_distance") == 0).alias("zero_distance")))


def fhv_normalised_base_trips(stg_fhv: DataFrame) -> DataFrame:
    """For-hire trips per base number trimmed and upper-cased, and pickup month.

    Shows how the exact-text counts regroup once blanks and case are removed;
    ``spellings`` counts the distinct raw texts folded into each base.
    """
    base = F.upper(F.trim(F.col("dispatching_base_num")))
    return (stg_fhv.groupBy(base.alias("base_num"), month_start("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_distinct("dispatching_base_num").alias("spellings")))


def zone_duration_profile(fact: DataFrame) -> DataFrame:
    """Per pickup zone and month: trips and the implausible-duration counts.

    Zones whose meters misbehave stand out by their share of negative or
    over-a-day durations. A NULL zone is 'Unknown Zone'.
    """
    from tripflow.plans.warehouse import UNKNOWN_ZONE

    return (fact.groupBy(F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
                         month_start("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("trip_duration_minutes") < 0).alias("negative"),
                 F.count_if(F.col("trip_duration_minutes") > 1440).alias("over_day")))


def fhv_monthly_base_trips(stg_fhv: DataFrame) -> DataFrame:
    """Staged for-hire trips per exact base number and pickup month."""
    return (stg_fhv.groupBy("dispatching_base_num", month_start("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips")))


def zones_named(zones: DataFrame, names: list[str]) -> DataFrame:
    """Zones whose name equals one of ``names`` exactly; repeated names in the list don't matter."""
    return zones.filter(in_list("Zone", names)).select("LocationID", "Borough", "Zone")


def fhv_route_travel_times(stg_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, median and 90th percentile of the travel time per for-hire route.

    A route is a pickup and a dropoff location with a zone each; its two
    directions are separate. The exact percentiles are taken from counts per
    number of seconds, which Spark merges within tasks before the shuffle, so
    a busy route sends its distinct travel times rather than its trips.
    """
    seconds = duration_seconds("pickup_datetime", "dropoff_datetime")
    routes = (stg_fhv.filter(F.col("pickup_location_id").isNotNull()
                             & F.col("dropoff_location_id").isNotNull())
              .groupBy("pickup_location_id", "dropoff_location_id")
              .agg(F.count(F.lit(1)).alias("trips"),
                   F.percentile(seconds, F.array(F.lit(0.5), F.lit(0.9))).alias("_p")))
    for end in ("pickup", "dropoff"):
        routes = routes.join(zones.select(F.col("LocationID").cast("int").alias(f"{end}_location_id"),
                                          F.col("Zone").alias(f"{end}_zone")), f"{end}_location_id")
    return routes.select("pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone",
                         "trips", F.col("_p")[0].alias("median_seconds"), F.col("_p")[1].alias("p90_seconds"))


def quarterly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per service and quarter, and its growth over the same quarter a year earlier.

    The earlier quarter is found by its year within a service's quarters of the
    same name, so a year without trips leaves the growth NULL.
    """
    quarter = F.trunc(F.to_date("pickup_datetime"), "quarter")
    per_quarter = (fact.groupBy("service_type", quarter.alias("quarter"))
                   .agg(F.count(F.lit(1)).alias("trips"),
                        F.sum("total_amount").cast("decimal(28,3)").alias("revenue")))
    year_before = (Window.partitionBy("service_type", F.quarter("quarter"))
                   .orderBy(F.year("quarter")).rangeBetween(-1, -1))
    earlier = F.col("revenue_year_earlier")
    return (per_quarter.withColumn("revenue_year_earlier", F.first("revenue").over(year_before))
            .withColumn("growth_percent",
                        F.when(earlier != 0, 100 * (F.col("revenue") - earlier).cast("double")
                               / earlier.cast("double"))))


# -- questions over loaded API trips and books -------------------------------

def pickup_date_range(api_trips: DataFrame) -> DataFrame:
    """First and last pickup of the API trips."""
    return api_trips.agg(F.min("trip_pickup_date_time").alias("first_pickup"),
                         F.max("trip_pickup_date_time").alias("last_pickup"))


def payment_share(api_trips: DataFrame) -> DataFrame:
    """Trips and their percentage per exact payment label, most frequent first.

    The total comes from the per-label counts (a handful of rows), not from a
    second scan of the trips.
    """
    counts = api_trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    total = counts.agg(F.sum("trips")).scalar()
    shares = counts.select("payment_type", "trips", percent_of("trips", total).alias("percent"))
    return sort_all(shares, [F.col("trips").desc(), F.col("payment_type").asc_nulls_last()])


def total_tips(api_trips: DataFrame) -> DataFrame:
    """Sum of tips, rounded half up to two places.

    Tips are summed as exact decimals, so the rounding does not depend on the
    order in which tasks add them up.
    """
    exact = F.sum(F.col("tip_amt").cast("decimal(20,6)"))
    return api_trips.agg(F.round(exact, 2).cast("double").alias("total_tips"))


def top_authors(authors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most distinct books; ties by name."""
    per_author = (authors.filter(F.col("book_key").isNotNull())
                  .groupBy(F.col("name").alias("author_name"))
                  .agg(F.count_distinct("book_key").alias("books")))
    return top_k(per_author, k, [F.col("books").desc(), F.col("author_name").asc_nulls_last()])


def top_payment_types(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` payment type names with the most trips in a daily report."""
    per_type = report.groupBy("payment_type_name").agg(F.sum("trip_count").alias("trips"))
    return top_k(per_type, k, [F.col("trips").desc(), F.col("payment_type_name").asc_nulls_last()])


# -- jobs with default arguments ----------------------------------------------

def short_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green trips of October 2024 of at most one mile."""
    return short_trips(read_table(spark, source_dir, GREEN), *DEFAULT_MONTH)


def longest_trip_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup day of the longest green trip under 100 miles."""
    return longest_trip_day(read_table(spark, source_dir, GREEN))


def top_pickup_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zone with the largest green total amount on 15 October 2024."""
    return top_pickup_zone(read_table(spark, source_dir, GREEN),
                           read_table(spark, source_dir, ZONES), DEFAULT_DAY)


def largest_tip_dropoff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dropoff zone of the largest tip from the default pickup zone in October 2024."""
    return largest_tip_dropoff(read_table(spark, source_dir, GREEN),
                               read_table(spark, source_dir, ZONES),
                               DEFAULT_PICKUP_ZONE, *DEFAULT_MONTH)


def trips_in_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    y, m = DEFAULT_MONTH
    return trips_in_period(read_table(spark, source_dir, YELLOW), "tpep_pickup_datetime",
                           dt.date(y, m, 1), dt.date(y + (m == 12), m % 12 + 1, 1))


def zero_fare_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow trips with a zero fare."""
    return zero_fare_trips(read_table(spark, source_dir, YELLOW))


def vendors_in_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow vendors with a dropoff from 1 to 15 March 2024 (closed range)."""
    return vendors_in_range(read_table(spark, source_dir, YELLOW), *DEFAULT_DROPOFF_RANGE)


def least_frequent_zones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten pickup locations with fewest yellow pickups in October 2024."""
    return least_frequent_zones(read_table(spark, source_dir, YELLOW),
                                read_table(spark, source_dir, ZONES), *DEFAULT_MONTH)


def longest_trip_hours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest yellow trip in hours."""
    return longest_trip_hours(read_table(spark, source_dir, YELLOW))


def distinct_pickup_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct yellow pickup locations."""
    return distinct_pickup_locations(read_table(spark, source_dir, YELLOW))


def raw_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup time and location of every raw green and yellow trip."""
    green = read_table(spark, source_dir, GREEN).select(
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("PULocationID").alias("pickup_location_id"))
    yellow = read_table(spark, source_dir, YELLOW).select(
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("PULocationID").alias("pickup_location_id"))
    return green.unionByName(yellow)


def approx_distinct_pickup_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct pickup locations per month, both services."""
    return approx_distinct_pickup_locations(raw_pickups(spark, source_dir))


def best_zone_of_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green pickup zone with the most revenue in 2024."""
    service, year = DEFAULT_REVENUE_YEAR
    days = (dt.date(year, 1, 1), dt.date(year + 1, 1, 1))
    return best_zone_of_year(Model(spark, source_dir, pickups=days).mart, service, year)


def service_month_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green trips of October 2024 according to the mart."""
    days = month_bounds(*DEFAULT_MONTH)
    return service_month_trips(Model(spark, source_dir, pickups=days).mart, "Green", *DEFAULT_MONTH)


def trip_duration_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implausible-duration counts per service and month."""
    return trip_duration_profile(Model(spark, source_dir).trip_durations)


def fhv_normalised_base_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire trips per normalised base number and month."""
    return fhv_normalised_base_trips(stg_fhv_trips(read_table(spark, source_dir, FHV)))


def zone_duration_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implausible-duration counts per pickup zone and month over the fact rows."""
    return zone_duration_profile(Model(spark, source_dir).fct_trips)


def zones_named_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zones on the default list of names."""
    return zones_named(read_table(spark, source_dir, ZONES), DEFAULT_ZONE_NAMES)


def fhv_route_travel_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travel times of every for-hire route."""
    return fhv_route_travel_times(stg_fhv_trips(read_table(spark, source_dir, FHV)),
                                  read_table(spark, source_dir, ZONES))


def quarterly_revenue_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly revenue and growth of both metered services."""
    trips = int_trips(Model(spark, source_dir).unioned, None)
    return quarterly_revenue_growth(trips)


def fhv_monthly_base_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire trips per base number and month."""
    return fhv_monthly_base_trips(stg_fhv_trips(read_table(spark, source_dir, FHV)))


# ---------------------------------------------------------------------------
# The same questions in DuckDB SQL with the default arguments.

ZONES_NAMED_SQL = """
SELECT LocationID, Borough, Zone FROM taxi_zones
WHERE Zone IN ('N/A', 'Union Sq/Market Hall, North', 'union sq/market hall, north',
               'Old Customs House and Lower Ferry Terminal Approach (Pier 9 to Pier 14)', 'Forest Hills')
"""

FHV_ROUTE_TRAVEL_TIMES_SQL = """
WITH t AS (
  SELECT CAST(PUlocationID AS INTEGER) AS pu, CAST(DOlocationID AS INTEGER) AS dof,
         CAST(epoch(dropOff_datetime) - epoch(pickup_datetime) AS DOUBLE) AS s
  FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL)
SELECT pu AS pickup_location_id, dof AS dropoff_location_id, any_value(p.Zone) AS pickup_zone,
       any_value(d.Zone) AS dropoff_zone, count(*)::BIGINT AS trips,
       quantile_cont(s, 0.5) AS median_seconds, quantile_cont(s, 0.9) AS p90_seconds
FROM t JOIN taxi_zones p ON t.pu = p.LocationID JOIN taxi_zones d ON t.dof = d.LocationID
GROUP BY pu, dof
"""

QUARTERLY_REVENUE_GROWTH_SQL = f"""
WITH q AS (
  SELECT service_type, CAST(date_trunc('quarter', pickup_datetime) AS DATE) AS quarter,
         count(*)::BIGINT AS trips, CAST(sum(total_amount) AS DECIMAL(28,3)) AS revenue
  FROM ({FCT_TRIPS_SQL}) GROUP BY 1, 2)
SELECT q.service_type, q.quarter, q.trips, q.revenue, e.revenue AS revenue_year_earlier,
       CASE WHEN e.revenue <> 0 THEN 100 * CAST(q.revenue - e.revenue AS DOUBLE) / CAST(e.revenue AS DOUBLE)
       END AS growth_percent
FROM q LEFT JOIN q e ON e.service_type = q.service_type AND e.quarter = q.quarter - INTERVAL 1 YEAR
"""

SHORT_TRIPS_SQL = """
SELECT count(*)::BIGINT AS trips FROM green_tripdata
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-10-01' AND lpep_pickup_datetime < TIMESTAMP '2024-11-01'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, trip_distance FROM green_tripdata
WHERE trip_distance < 100 ORDER BY trip_distance DESC, lpep_pickup_datetime ASC LIMIT 1
"""

TOP_PICKUP_ZONE_SQL = """
SELECT z.Zone AS zone, sum(g.total_amount) AS total_amount
FROM green_tripdata g JOIN taxi_zones z ON g.PULocationID = z.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-10-15' AND g.lpep_pickup_datetime < TIMESTAMP '2024-10-16'
GROUP BY z.Zone ORDER BY total_amount DESC, zone ASC NULLS LAST LIMIT 1
"""

LARGEST_TIP_DROPOFF_SQL = """
SELECT dz.Zone AS dropoff_zone, g.tip_amount
FROM green_tripdata g JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-10-01' AND g.lpep_pickup_datetime < TIMESTAMP '2024-11-01'
  AND g.PULocationID IN (SELECT LocationID FROM taxi_zones WHERE Zone = 'Meadow Yards East')
ORDER BY g.tip_amount DESC NULLS LAST, g.lpep_pickup_datetime ASC, g.DOLocationID ASC LIMIT 1
"""

TRIPS_IN_PERIOD_SQL = """
SELECT count(*)::BIGINT AS trips FROM yellow_tripdata
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-10-01' AND tpep_pickup_datetime < TIMESTAMP '2024-11-01'
"""

ZERO_FARE_TRIPS_SQL = "SELECT count(*)::BIGINT AS trips FROM yellow_tripdata WHERE fare_amount = 0"

VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_tripdata
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-03-15'
"""

LEAST_FREQUENT_ZONES_SQL = """
WITH c AS (
  SELECT PULocationID, count(*)::BIGINT AS pickups FROM yellow_tripdata
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-10-01' AND tpep_pickup_datetime < TIMESTAMP '2024-11-01'
    AND PULocationID IS NOT NULL
  GROUP BY PULocationID ORDER BY pickups ASC, PULocationID ASC LIMIT 10)
SELECT c.PULocationID, z.Zone AS zone, c.pickups FROM c LEFT JOIN taxi_zones z ON c.PULocationID = z.LocationID
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600.0) AS max_hours
FROM yellow_tripdata
"""

DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT count(DISTINCT PULocationID)::BIGINT AS locations FROM yellow_tripdata
"""

FHV_MONTHLY_BASE_TRIPS_SQL = """
SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       count(*)::BIGINT AS trips
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL GROUP BY 1, 2
"""


def _model_sql():
    from tripflow.plans.warehouse import FCT_MONTHLY_ZONE_REVENUE_SQL, FCT_TRIPS_SQL

    return FCT_MONTHLY_ZONE_REVENUE_SQL, FCT_TRIPS_SQL


BEST_ZONE_OF_YEAR_SQL = f"""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(28,3)) AS revenue
FROM ({_model_sql()[0]})
WHERE service_type = 'Green' AND year(revenue_month) = 2024
GROUP BY pickup_zone ORDER BY revenue DESC, pickup_zone ASC LIMIT 1
"""

SERVICE_MONTH_TRIPS_SQL = f"""
SELECT CAST(coalesce(sum(total_monthly_trips), 0) AS BIGINT) AS trips
FROM ({_model_sql()[0]})
WHERE service_type = 'Green' AND revenue_month = DATE '2024-10-01'
"""

TRIP_DURATION_PROFILE_SQL = f"""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE trip_duration_minutes < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE trip_duration_minutes > 1440)::BIGINT AS over_day,
       count(*) FILTER (WHERE trip_distance = 0)::BIGINT AS zero_distance
FROM ({_model_sql()[1]}) GROUP BY 1, 2
"""

FHV_NORMALISED_BASE_TRIPS_SQL = """
SELECT upper(trim(dispatching_base_num)) AS base_num,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       count(*)::BIGINT AS trips, count(DISTINCT dispatching_base_num)::BIGINT AS spellings
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL GROUP BY 1, 2
"""

ZONE_DURATION_PROFILE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE trip_duration_minutes < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE trip_duration_minutes > 1440)::BIGINT AS over_day
FROM ({_model_sql()[1]}) GROUP BY 1, 2
"""
