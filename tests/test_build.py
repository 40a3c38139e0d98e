"""Warehouse builds: reruns change nothing; incremental runs equal one full build."""

from pyspark.sql import functions as F

import oracle
from tripflow.plans.build import build_trip_warehouse, fact_from_raw, merge_fact, read_fact


def tables(spark, folder):
    names = ["stg_green_trips", "stg_yellow_trips", "stg_fhv_trips", "dim_zones", "fct_trips",
             "dim_vendors", "fct_monthly_zone_revenue"]
    return {n: oracle.spark_rows(spark.read.parquet(f"{folder}/{n}")) for n in names}


def test_rebuild_writes_identical_tables(spark, sf, scratch):
    build_trip_warehouse(spark, sf, scratch)
    first = tables(spark, scratch)
    build_trip_warehouse(spark, sf, scratch)
    assert tables(spark, scratch) == first


def test_two_incremental_runs_equal_one_full_build(spark, sf, scratch):
    def in_order(df, ts):
        # Keep rows whose pickup falls in the month named by their file: data that arrives in order.
        month = F.regexp_extract("source_file", r"_tripdata_(\d{4}-\d{2})", 1)
        return df.filter(F.date_format(ts, "yyyy-MM") == month)

    green = in_order(spark.read.parquet(f"{sf}/green_tripdata.parquet"), "lpep_pickup_datetime")
    yellow = in_order(spark.read.parquet(f"{sf}/yellow_tripdata.parquet"), "tpep_pickup_datetime")
    payments = spark.read.parquet(f"{sf}/payment_types.parquet")
    zones = spark.read.parquet(f"{sf}/taxi_zones.parquet")
    cutoff = F.lit("2024-06-01 00:00:00").cast("timestamp_ntz")

    merge_fact(fact_from_raw(spark, green.filter(F.col("lpep_pickup_datetime") < cutoff),
                             yellow.filter(F.col("tpep_pickup_datetime") < cutoff),
                             payments, zones), f"{scratch}/incremental")
    merge_fact(fact_from_raw(spark, green, yellow, payments, zones), f"{scratch}/incremental")
    full = fact_from_raw(spark, green, yellow, payments, zones)
    assert oracle.spark_rows(read_fact(spark, f"{scratch}/incremental")) == oracle.spark_rows(full)
