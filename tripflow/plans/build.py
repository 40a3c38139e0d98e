"""Warehouse builds: the full model graph written as tables, its data tests, and
incremental maintenance of the fact table.

Layout under a warehouse folder::

    stg_green_trips/  stg_yellow_trips/  stg_fhv_trips/
    dim_zones/  dim_vendors/
    fct_trips/                  partitioned by pickup_month
    fct_monthly_zone_revenue/

The fact table is written once and read back by the vendor dimension and the
mart, so the deduplication shuffle runs once per build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import month_start
from tripflow.plans.staging import stg_fhv_trips, stg_green_trips, stg_yellow_trips
from tripflow.plans.warehouse import (MART_COLUMNS, FCT_TRIPS_COLUMNS, FCT_TRIPS_CONTRACT,
                                      dim_vendors, dim_zones, fct_monthly_zone_revenue,
                                      fct_trips, int_trips, int_trips_unioned)
from tripflow.quality.checks import (CheckFailed, check_not_null, check_relationships,
                                     check_unique, check_unique_combination,
                                     column_checks, enforce, enforce_contract, union_all)
from tripflow.session import cut_lineage, partitions_for, prepare, row_salt, run_folder, write_aside
from tripflow.sources.tables import FHV, GREEN, PAYMENTS, YELLOW, ZONES, read_table
from tripflow.writers.strategies import (read_at, table_exists, write_partitions,
                                         write_replace)

FACT_PARTITION = "pickup_month"


def _path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def write_fact(fact: DataFrame, path: str, whole_table: bool = True) -> None:
    """Write fact rows partitioned by pickup month.

    ``whole_table`` replaces the table; otherwise only the months present in
    ``fact`` are replaced.

    Rows are range-partitioned on pickup time first (with a row salt, so even
    one pickup instant holding most rows is split): tasks get even slices of
    the time line, a busy month is spread over many tasks, and each file holds
    a narrow, sorted time range, so time filters skip files and row groups.
    """
    tagged = fact.withColumn(FACT_PARTITION, month_start("pickup_datetime"))
    rows = (tagged.repartitionByRange(partitions_for(tagged), FACT_PARTITION, "pickup_datetime",
                                      row_salt())
            .sortWithinPartitions(FACT_PARTITION, "pickup_datetime"))
    if whole_table:
        write_replace(rows, path, [FACT_PARTITION])
    else:
        write_partitions(rows, path, [FACT_PARTITION])


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table in its declared column order."""
    return read_at(spark, path).select(*FCT_TRIPS_COLUMNS)


def build_trip_warehouse(spark: SparkSession, source_dir: str, warehouse: str,
                         run_checks: bool = True) -> DataFrame:
    """Build every model from the raw tables and write it under ``warehouse``.

    The fact frame must match its declared schema before it is written, and
    the declared data tests run over the written tables; a failing test
    raises ``CheckFailed``. Returns the monthly revenue mart as written.
    """
    prepare(spark)

    def raw(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)

    paths = {n: _path(warehouse, n) for n in (
        "stg_green_trips", "stg_yellow_trips", "stg_fhv_trips", "dim_zones",
        "fct_trips", "dim_vendors", "fct_monthly_zone_revenue")}

    write_replace(stg_green_trips(raw(GREEN)), paths["stg_green_trips"])
    write_replace(stg_yellow_trips(raw(YELLOW)), paths["stg_yellow_trips"])
    write_replace(stg_fhv_trips(raw(FHV)), paths["stg_fhv_trips"])
    write_replace(dim_zones(raw(ZONES)), paths["dim_zones"])

    zones = read_at(spark, paths["dim_zones"])
    unioned = int_trips_unioned(read_at(spark, paths["stg_green_trips"]),
                                read_at(spark, paths["stg_yellow_trips"]))
    fact = enforce_contract(fct_trips(int_trips(unioned, raw(PAYMENTS)), zones),
                            FCT_TRIPS_CONTRACT)
    write_fact(fact, paths["fct_trips"])

    written = read_fact(spark, paths["fct_trips"])
    write_replace(dim_vendors(written), paths["dim_vendors"])
    write_replace(fct_monthly_zone_revenue(written), paths["fct_monthly_zone_revenue"])

    if run_checks:
        enforce(check_suite(spark, warehouse))
    return read_at(spark, paths["fct_monthly_zone_revenue"])


def check_suite(spark: SparkSession, warehouse: str) -> DataFrame:
    """All declared data tests over the written warehouse tables.

    Column tests of the fact table share one scan; each key test aggregates
    once. Column names are reported as ``table.column``.
    """

    def t(name: str) -> DataFrame:
        return read_at(spark, _path(warehouse, name))

    fact = read_fact(spark, _path(warehouse, "fct_trips"))
    zones = t("dim_zones")
    frames = [
        column_checks(fact, not_null=["trip_id", "vendor_id", "service_type",
                                      "pickup_datetime", "total_amount"],
                      accepted={"service_type": ["Green", "Yellow"],
                                "payment_type": list(range(7))},
                      label="fct_trips"),
        check_unique(fact, "trip_id", label="fct_trips"),
        check_unique(zones, "location_id", label="dim_zones"),
        check_unique(t("dim_vendors"), "vendor_id", label="dim_vendors"),
        check_relationships(fact, "pickup_location_id", zones, "location_id", label="fct_trips"),
        check_relationships(fact, "dropoff_location_id", zones, "location_id", label="fct_trips"),
        check_unique_combination(t("fct_monthly_zone_revenue"),
                                 ["pickup_zone", "revenue_month", "service_type"],
                                 label="fct_monthly_zone_revenue"),
        check_not_null(t("stg_green_trips"), ["vendor_id", "pickup_datetime"],
                       label="stg_green_trips"),
        check_not_null(t("stg_yellow_trips"), ["vendor_id", "pickup_datetime"],
                       label="stg_yellow_trips"),
    ]
    return union_all(frames)


def build_trip_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build into a fresh folder under the session's checkpoint folder; returns the mart."""
    mart = build_trip_warehouse(spark, source_dir, run_folder(spark, "warehouse"))
    return mart.select(*MART_COLUMNS)


def check_suite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse tables, then run every declared test over them as
    they stand; the run fails (``CheckFailed``) when any test fails, and
    otherwise returns one row per test."""
    warehouse = run_folder(spark, "warehouse")
    build_trip_warehouse(spark, source_dir, warehouse, run_checks=False)
    return enforce(cut_lineage(check_suite(spark, warehouse)))


# ---------------------------------------------------------------------------
# Incremental maintenance of the fact table.

def merge_fact(fact_rows: DataFrame, path: str) -> dict:
    """Upsert fact rows picked up after the table's latest pickup.

    The first run (no table, or an empty one) writes every row. Later runs
    take only rows strictly after the table's maximum pickup time at run
    start. Every run rejects a batch that repeats a ``trip_id``. Later runs
    upsert on ``trip_id``: only the pickup months the batch touches are read and
    rewritten. Rows at or before the maximum are never loaded; a run without
    new rows writes nothing.
    """
    spark = fact_rows.sparkSession
    high = None
    if table_exists(spark, path):
        high = read_at(spark, path).agg(F.max("pickup_datetime")).first()[0]
    batch = fact_rows
    if high is not None:
        batch = batch.filter(F.col("pickup_datetime") > F.lit(high).cast("timestamp_ntz"))
    batch = write_aside(batch.withColumn(FACT_PARTITION, month_start("pickup_datetime")))
    dupes = batch.groupBy("trip_id").count().filter("count > 1").limit(1).count()
    if dupes:
        raise CheckFailed("batch repeats trip_id values; merge refused")
    if high is None:
        write_fact(batch.drop(FACT_PARTITION), path)
        return {"mode": "full", "high_water_mark": None}
    months = [r[0] for r in batch.select(FACT_PARTITION).distinct().collect()]
    if not months:
        return {"mode": "noop", "high_water_mark": high}
    target = read_at(spark, path).filter(F.col(FACT_PARTITION).isin(months))
    kept = target.join(batch.select("trip_id"), "trip_id", "left_anti")
    content = write_aside(kept.select(*batch.columns).unionByName(batch))
    write_fact(content.drop(FACT_PARTITION), path, whole_table=False)
    return {"mode": "merge", "high_water_mark": high, "months": months}


def fact_from_raw(spark: SparkSession, green_raw: DataFrame, yellow_raw: DataFrame,
                  payments: DataFrame, zones_raw: DataFrame) -> DataFrame:
    """The fact rows of the given raw trips, under the declared contract."""
    unioned = int_trips_unioned(stg_green_trips(green_raw), stg_yellow_trips(yellow_raw))
    fact = fct_trips(int_trips(unioned, payments), dim_zones(zones_raw))
    return enforce_contract(fact, FCT_TRIPS_CONTRACT)
