"""Accounting for every raw trip through the warehouse build.

Each step's table adds rows of tagged counts per service and pickup month. One
aggregation lines them up, so a trip that a step lost or repeated shows as a
difference: raw trips are those without a vendor, repeats and fact trips, and
the mart reports all fact trips with their whole amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import month_start, to_money
from tripflow.plans.build import build_trip_warehouse, read_fact
from tripflow.plans.warehouse import FCT_MONTHLY_ZONE_REVENUE_SQL, FCT_TRIPS_SQL, INT_TRIPS_UNIONED_SQL, TRIP_KEY
from tripflow.quality.checks import CheckFailed, union_all
from tripflow.session import prepare, run_folder
from tripflow.sources.tables import GREEN, YELLOW, read_table
from tripflow.writers.strategies import read_at

COUNTS = ["raw_trips", "without_vendor", "repeats", "fact_trips", "without_zone", "mart_trips"]
AMOUNTS = ["raw_amount", "fact_amount", "mart_amount"]
RAW_SERVICES = {"Green": (GREEN, "lpep_pickup_datetime"), "Yellow": (YELLOW, "tpep_pickup_datetime")}


def _tagged(rows: DataFrame, service: Column, month: Column, **measures: Column) -> DataFrame:
    """Sums of ``measures`` per service and month, with every other measure empty."""
    sums = rows.groupBy(service.alias("service_type"), month.alias("month")).agg(*[F.sum(m).alias(name) for name, m in measures.items()])
    none = {name: F.lit(None) for name in COUNTS + AMOUNTS if name not in measures}
    return sums.withColumns(none).select("service_type", "month", *[F.col(c).cast("bigint").alias(c) for c in COUNTS],
                                         *[F.col(c).cast("decimal(28,3)").alias(c) for c in AMOUNTS])


def reconcile_trip_warehouse(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """One row per service and month with raw trips: what became of them in the tables of ``warehouse``.

    Repeats are counted from the staged rows alone, not as the difference that
    they should explain.
    """
    one = F.lit(1)
    frames = []
    for service, (table, pickup) in RAW_SERVICES.items():
        raw = read_table(spark, source_dir, table)
        frames.append(_tagged(raw, F.lit(service), month_start(pickup), raw_trips=one, raw_amount=to_money("total_amount"),
                              without_vendor=F.col("VendorID").isNull().cast("int")))
        keys = [k for k in TRIP_KEY if k != "service_type"]
        alike = read_at(spark, f"{warehouse}/stg_{service.lower()}_trips").groupBy(*keys).agg(F.count(one).alias("rows"))
        frames.append(_tagged(alike, F.lit(service), month_start("pickup_datetime"), repeats=F.col("rows") - 1))
    own = F.col("service_type")
    frames.append(_tagged(read_fact(spark, f"{warehouse}/fct_trips"), own, month_start("pickup_datetime"), fact_trips=one,
                          without_zone=F.col("pickup_zone").isNull().cast("int"), fact_amount=F.col("total_amount")))
    frames.append(_tagged(read_at(spark, f"{warehouse}/fct_monthly_zone_revenue"), own, F.col("revenue_month"),
                          mart_trips=F.col("total_monthly_trips"), mart_amount=F.col("revenue_monthly_total_amount")))
    total = union_all(frames).groupBy("service_type", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        *[F.sum(c).cast("decimal(28,3)").alias(c) for c in AMOUNTS])
    return total


def unexplained(account: DataFrame) -> DataFrame:
    """Rows of ``reconcile_trip_warehouse`` in which trips or amounts do not add up."""
    explained = F.col("without_vendor") + F.col("repeats") + F.col("fact_trips")
    return account.filter((F.col("raw_trips") != explained) | (F.col("mart_trips") != F.col("fact_trips"))
                          | ~F.col("mart_amount").eqNullSafe(F.col("fact_amount")))


def reconcile_trip_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse in a fresh folder and account for its trips; fails if any is unexplained."""
    prepare(spark)
    warehouse = run_folder(spark, "warehouse")
    build_trip_warehouse(spark, source_dir, warehouse, run_checks=False)
    account = reconcile_trip_warehouse(spark, source_dir, warehouse)
    lost = unexplained(account).limit(5).collect()
    if lost:
        raise CheckFailed(f"trips or amounts are unexplained, for example {[r.asDict() for r in lost]}")
    return account


RECONCILE_TRIP_WAREHOUSE_SQL = f"""
WITH raw AS (
  SELECT 'Green' AS service_type, VendorID AS vendor, lpep_pickup_datetime AS t, total_amount AS amount FROM green_tripdata
  UNION ALL SELECT 'Yellow', VendorID, tpep_pickup_datetime, total_amount FROM yellow_tripdata
), r AS (
  SELECT service_type, CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS raw_trips, count(*) - count(vendor) AS without_vendor,
         sum(CAST(round(CASE WHEN NOT isnan(amount) THEN amount END, 3) AS DECIMAL(18,3))) AS raw_amount
  FROM raw GROUP BY 1, 2
), u AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS n FROM ({INT_TRIPS_UNIONED_SQL}) GROUP BY 1, 2
), f AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS fact_trips,
         count(*) - count(pickup_zone) AS without_zone, sum(total_amount) AS fact_amount
  FROM ({FCT_TRIPS_SQL}) GROUP BY 1, 2
), m AS (
  SELECT service_type, revenue_month AS month, sum(total_monthly_trips) AS mart_trips, sum(revenue_monthly_total_amount) AS mart_amount
  FROM ({FCT_MONTHLY_ZONE_REVENUE_SQL}) GROUP BY 1, 2
)
SELECT service_type, month, raw_trips, without_vendor, coalesce(n, 0) - coalesce(fact_trips, 0) AS repeats,
       coalesce(fact_trips, 0) AS fact_trips, coalesce(without_zone, 0) AS without_zone, coalesce(mart_trips, 0) AS mart_trips,
       raw_amount, fact_amount, mart_amount
FROM r LEFT JOIN u USING (service_type, month) LEFT JOIN f USING (service_type, month) LEFT JOIN m USING (service_type, month)
"""
