"""Staging models: raw trip files renamed, typed and filtered.

Each model is a narrow projection over one scan (no shuffle), so Spark reads
only the columns the model keeps and pushes the NULL filter into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import to_code, to_code_or_null, to_money
from tripflow.sources.tables import FHV, GREEN, YELLOW, read_table
from tripflow.writers.strategies import write_view

# Staged green columns, in model order.
GREEN_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
]
# Yellow has no trip type or e-hail fee.
YELLOW_COLUMNS = [c for c in GREEN_COLUMNS if c not in ("trip_type", "ehail_fee")]

_AMOUNTS = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
            "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"]

# Codes that senders fill in freely: an unusable one becomes NULL and its trip stays.
_LOOSE_CODES = ["rate_code_id", "trip_type", "payment_type"]


def _stage(raw: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    source = {
        "vendor_id": "VendorID", "rate_code_id": "RatecodeID",
        "pickup_location_id": "PULocationID", "dropoff_location_id": "DOLocationID",
        "pickup_datetime": f"{prefix}_pickup_datetime",
        "dropoff_datetime": f"{prefix}_dropoff_datetime",
    }
    out = []
    for name in columns:
        raw_name = source.get(name, name)
        if name in ("pickup_datetime", "dropoff_datetime", "store_and_fwd_flag"):
            out.append(F.col(raw_name).alias(name))
        elif name in _AMOUNTS:
            out.append(to_money(raw_name).alias(name))
        elif name in _LOOSE_CODES:
            out.append(to_code_or_null(raw_name).alias(name))
        else:
            out.append(to_code(raw_name).alias(name))
    return raw.filter(F.col("VendorID").isNotNull()).select(*out)


def stg_green_trips(green_raw: DataFrame) -> DataFrame:
    """Green trips with a vendor: snake-case names, int codes, decimal amounts."""
    return _stage(green_raw, "lpep", GREEN_COLUMNS)


def stg_green_trips_view(spark: SparkSession, raw: str, name: str) -> DataFrame:
    """Staged green trips as a named view over the raw Parquet files in folder ``raw``.

    It stores no rows and shows files added later; a view of that name is replaced.
    """
    return write_view(spark, STG_GREEN_TRIPS_SQL.replace("FROM green_tripdata", f"FROM parquet.`{raw}`"), name)


def stg_yellow_trips(yellow_raw: DataFrame) -> DataFrame:
    """Yellow trips with a vendor, in 17 typed columns."""
    return _stage(yellow_raw, "tpep", YELLOW_COLUMNS)


def stg_fhv_trips(fhv_raw: DataFrame) -> DataFrame:
    """For-hire dispatches with a base number, in 7 typed columns.

    Base numbers are copied exactly (no trimming or case change); a blank base
    is kept, only NULL ones are dropped.
    """
    return fhv_raw.filter(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num"),
        to_code("PUlocationID").alias("pickup_location_id"),
        to_code("DOlocationID").alias("dropoff_location_id"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("SR_Flag").cast("int").alias("sr_flag"),
    )


def stg_green_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged green trips over the raw green table in ``source_dir``."""
    return stg_green_trips(read_table(spark, source_dir, GREEN))


def stg_yellow_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged yellow trips over the raw yellow table in ``source_dir``."""
    return stg_yellow_trips(read_table(spark, source_dir, YELLOW))


def stg_fhv_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged for-hire trips over the raw table in ``source_dir``."""
    return stg_fhv_trips(read_table(spark, source_dir, FHV))


# The same models in SQL over the raw tables, used for views and to test the frames.
def _money_sql(c: str) -> str:
    return f"CAST(round({c}, 3) AS DECIMAL(18,3))"


STG_GREEN_TRIPS_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       {_money_sql('trip_distance')} AS trip_distance, CAST(trip_type AS INTEGER) AS trip_type,
       {_money_sql('fare_amount')} AS fare_amount, {_money_sql('extra')} AS extra,
       {_money_sql('mta_tax')} AS mta_tax, {_money_sql('tip_amount')} AS tip_amount,
       {_money_sql('tolls_amount')} AS tolls_amount, {_money_sql('ehail_fee')} AS ehail_fee,
       {_money_sql('improvement_surcharge')} AS improvement_surcharge,
       {_money_sql('total_amount')} AS total_amount, CAST(payment_type AS INTEGER) AS payment_type
FROM green_tripdata WHERE VendorID IS NOT NULL
"""

STG_YELLOW_TRIPS_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       {_money_sql('trip_distance')} AS trip_distance,
       {_money_sql('fare_amount')} AS fare_amount, {_money_sql('extra')} AS extra,
       {_money_sql('mta_tax')} AS mta_tax, {_money_sql('tip_amount')} AS tip_amount,
       {_money_sql('tolls_amount')} AS tolls_amount,
       {_money_sql('improvement_surcharge')} AS improvement_surcharge,
       {_money_sql('total_amount')} AS total_amount, CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_tripdata WHERE VendorID IS NOT NULL
"""

STG_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, CAST(PUlocationID AS INTEGER) AS pickup_location_id,
       CAST(DOlocationID AS INTEGER) AS dropoff_location_id,
       Affiliated_base_number AS affiliated_base_number,
       pickup_datetime, dropOff_datetime AS dropoff_datetime, CAST(SR_Flag AS INTEGER) AS sr_flag
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL
"""
