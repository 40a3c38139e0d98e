"""Data tests run over the raw tables with default arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.quality import checks as q
from tripflow.sources.tables import GREEN, YELLOW, ZONES, read_table

FRESHNESS_AS_OF = "2025-01-01 00:00:00"
NOT_NULL_COLUMNS = ["VendorID", "PULocationID", "passenger_count"]
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_not_null(read_table(spark, source_dir, YELLOW), NOT_NULL_COLUMNS)


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone names that several zone IDs share."""
    return q.check_unique(read_table(spark, source_dir, ZONES), "Zone")


def check_accepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_accepted_values(read_table(spark, source_dir, YELLOW), "payment_type",
                                   ACCEPTED_PAYMENT_TYPES)


def check_relationships_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_relationships(read_table(spark, source_dir, YELLOW), "PULocationID",
                                 read_table(spark, source_dir, ZONES), "LocationID")


def check_unique_combination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tripflow.plans.warehouse import Model

    return q.check_unique_combination(Model(spark, source_dir).mart,
                                      ["pickup_zone", "revenue_month", "service_type"])


def check_sign_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_sign(read_table(spark, source_dir, YELLOW), "fare_amount", "non_negative")


def check_custom_scalar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green trips without a vendor must number zero."""
    read_table(spark, source_dir, GREEN).createOrReplaceTempView("green_tripdata")
    return q.check_custom_scalar(
        spark, "green_trips_without_vendor",
        "SELECT count(*) FROM green_tripdata WHERE VendorID IS NULL", 0)


def check_source_freshness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_source_freshness(read_table(spark, source_dir, YELLOW), "tpep_pickup_datetime",
                                    FRESHNESS_AS_OF, YELLOW)


def check_schema_contract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the fact frame with its contract; write it only when they agree.

    Returns the mismatches (none when the contract holds).
    """
    from tripflow.plans.build import write_fact
    from tripflow.plans.warehouse import FCT_TRIPS_CONTRACT, Model
    from tripflow.session import run_folder

    fact = Model(spark, source_dir).fct_trips
    mismatches = q.check_schema_contract(fact, FCT_TRIPS_CONTRACT)
    if not q.schema_mismatches(fact, FCT_TRIPS_CONTRACT):
        write_fact(fact, run_folder(spark, "fct-trips"))
    return mismatches


def _status(n: str) -> str:
    return f"CASE WHEN {n} = 0 THEN 'pass' ELSE 'fail' END"


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT 'not_null' AS \"check\", '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS failures, "
    f"{_status(f'count(*) FILTER (WHERE {c} IS NULL)')} AS status FROM yellow_tripdata"
    for c in NOT_NULL_COLUMNS)

CHECK_UNIQUE_SQL = f"""
WITH r AS (SELECT count(*) AS n FROM (SELECT Zone FROM taxi_zones WHERE Zone IS NOT NULL
                                       GROUP BY Zone HAVING count(*) > 1))
SELECT 'unique' AS "check", 'Zone' AS "column", n AS failures, {_status('n')} AS status FROM r
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH r AS (SELECT count(*) FILTER (WHERE payment_type IS NOT NULL
                                    AND payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS n FROM yellow_tripdata)
SELECT 'accepted_values' AS "check", 'payment_type' AS "column", n AS failures,
       {_status('n')} AS status FROM r
"""

CHECK_RELATIONSHIPS_SQL = f"""
WITH r AS (SELECT count(*) AS n FROM yellow_tripdata y
           WHERE y.PULocationID IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = y.PULocationID))
SELECT 'relationships' AS "check", 'PULocationID' AS "column", n AS failures,
       {_status('n')} AS status FROM r
"""

CHECK_SIGN_SQL = f"""
WITH r AS (SELECT count(*) FILTER (WHERE fare_amount < 0) AS n FROM yellow_tripdata)
SELECT 'non_negative' AS "check", 'fare_amount' AS "column", n AS failures,
       {_status('n')} AS status FROM r
"""

CHECK_CUSTOM_SCALAR_SQL = """
WITH r AS (SELECT CASE WHEN (SELECT count(*) FROM green_tripdata WHERE VendorID IS NULL) = 0
                       THEN 0 ELSE 1 END AS n)
SELECT 'green_trips_without_vendor' AS "check", CAST(NULL AS VARCHAR) AS "column", n AS failures,
       CASE WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
"""

CHECK_SOURCE_FRESHNESS_SQL = f"""
WITH r AS (SELECT max(tpep_pickup_datetime) AS newest FROM yellow_tripdata
           WHERE tpep_pickup_datetime <= TIMESTAMP '{FRESHNESS_AS_OF}')
SELECT 'yellow_tripdata' AS table_name, newest,
       date_diff('second', newest, TIMESTAMP '{FRESHNESS_AS_OF}') / 3600.0 AS age_hours,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN date_diff('second', newest, TIMESTAMP '{FRESHNESS_AS_OF}') / 3600.0 >= 48 THEN 'error'
            WHEN date_diff('second', newest, TIMESTAMP '{FRESHNESS_AS_OF}') / 3600.0 >= 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM r
"""

CHECK_SCHEMA_CONTRACT_SQL = """
SELECT CAST(NULL AS VARCHAR) AS "column", CAST(NULL AS VARCHAR) AS expected_type,
       CAST(NULL AS VARCHAR) AS actual_type WHERE false
"""


def _mart_sql() -> str:
    from tripflow.plans.warehouse import FCT_MONTHLY_ZONE_REVENUE_SQL

    return FCT_MONTHLY_ZONE_REVENUE_SQL


CHECK_UNIQUE_COMBINATION_SQL = f"""
WITH r AS (SELECT count(*) AS n FROM (SELECT 1 FROM ({_mart_sql()})
                                       GROUP BY pickup_zone, revenue_month, service_type
                                       HAVING count(*) > 1))
SELECT 'unique_combination' AS "check", 'pickup_zone,revenue_month,service_type' AS "column",
       n AS failures, {_status('n')} AS status FROM r
"""
