"""Trip files that arrive late, out of order or corrected, applied to a stored warehouse.

Layout under a warehouse folder, beside the fact table and the monthly mart::

    received/green_tripdata/    raw rows of every version of every file,
    received/yellow_tripdata/   partitioned by pickup month, file and version
    applied_files/              the version of each file that the tables hold

A trip key holds the pickup time, so trips of one pickup month never compete
with those of another: only the months that a new file touches are built anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions import month_start
from tripflow.plans.build import FACT_PARTITION, fact_from_raw, read_fact, write_fact
from tripflow.plans.warehouse import fct_monthly_zone_revenue
from tripflow.quality.checks import union_all
from tripflow.session import partitions_for, row_salt, write_aside
from tripflow.sources.tables import GREEN, YELLOW
from tripflow.writers.strategies import clear_partitions, read_at, table_exists, write_partitions, write_replace

PICKUP_TIMES = {GREEN: "lpep_pickup_datetime", YELLOW: "tpep_pickup_datetime"}
FILE = ["source_file", "file_version"]
STORED_BY = [FACT_PARTITION, *FILE]
APPLIED_SCHEMA = "source_table string, source_file string, file_version bigint"


def applied_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """The files that fact table and mart hold, with their versions; empty at first."""
    path = f"{warehouse}/applied_files"
    return read_at(spark, path) if table_exists(spark, path) else spark.createDataFrame([], APPLIED_SCHEMA)


def _stored_schema(raw: DataFrame) -> StructType:
    """Raw columns first, then the partition columns with fixed types."""
    typed = raw.withColumn(FACT_PARTITION, F.lit(None).cast("date")).withColumn("file_version", F.col("file_version").cast("bigint"))
    return typed.select(*[c for c in raw.columns if c not in STORED_BY], *STORED_BY).schema


def receive(raw: DataFrame, table: str, applied: DataFrame, warehouse: str) -> DataFrame:
    """Store the raw rows of files that are newer than the applied ones; return all stored rows.

    A file received before but not yet applied, as after a stopped run,
    replaces its own rows. The list of applied files has one row for each file,
    so it goes to the raw rows, which are shuffled only for the write.
    """
    known = applied.filter(F.col("source_table") == table).select(
        F.col("source_file").alias("_file"), F.col("file_version").alias("_version"))
    newer = raw.join(F.broadcast(known), (F.col("source_file") == F.col("_file")) & (F.col("file_version") <= F.col("_version")), "left_anti")
    schema = _stored_schema(raw)
    rows = newer.withColumn(FACT_PARTITION, month_start(PICKUP_TIMES[table])).select(*schema.names)
    path = f"{warehouse}/received/{table}"
    write_partitions(rows.repartitionByRange(partitions_for(raw), *STORED_BY, row_salt()), path, STORED_BY)
    return read_at(raw.sparkSession, path, schema)


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips added, removed and changed per service between two states of some months."""
    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select("trip_id", "service_type", F.struct("dropoff_datetime", "total_amount").alias(name))

    both = side(before, "old").join(side(after, "new"), ["trip_id", "service_type"], "full")
    old, new = F.col("old"), F.col("new")
    return both.groupBy("service_type").agg(
        F.count_if(old.isNull()).alias("trips_added"), F.count_if(new.isNull()).alias("trips_removed"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("trips_changed"))


def _replace_months(spark: SparkSession, warehouse: str, fact: DataFrame, months: list) -> DataFrame:
    """Put ``fact`` in place of the given pickup months, in the fact table and the mart."""
    fact_path, mart_path = f"{warehouse}/fct_trips", f"{warehouse}/fct_monthly_zone_revenue"
    stored = read_at(spark, fact_path).filter(F.col(FACT_PARTITION).isin(months)) if table_exists(spark, fact_path) else None
    changes = write_aside(_changes(fact.limit(0) if stored is None else stored, fact))
    if stored is not None:
        filled = {r[0] for r in fact.select(month_start("pickup_datetime")).distinct().collect()}
        held = {r[0] for r in stored.select(FACT_PARTITION).distinct().collect()}
        clear_partitions(spark, fact_path, stored.schema, FACT_PARTITION, sorted(held - filled))
    write_fact(fact, fact_path, whole_table=False)
    mart = fct_monthly_zone_revenue(fact)
    if table_exists(spark, mart_path):
        mart = mart.unionByName(read_at(spark, mart_path).filter(~F.col("revenue_month").isin(months)))
    write_replace(write_aside(mart), mart_path)
    return changes


def update_trip_warehouse(spark: SparkSession, warehouse: str, green: DataFrame, yellow: DataFrame,
                          payments: DataFrame, zones: DataFrame) -> DataFrame:
    """Apply delivered trip files to the fact table and the monthly mart of ``warehouse``.

    ``green`` and ``yellow`` are raw trips with their ``source_file`` and its
    ``file_version`` (a whole number, such as the file's modification time).
    Of each file the highest version counts, in whatever order versions and
    files arrive, and a version that is already applied alters nothing. A
    delivery without rows is no delivery: it removes no earlier version.

    The record of applied files is written last. After a stopped run the next
    one, even without new files, builds the unfinished months again.

    Returns one row per service: trips added, removed and changed (another
    dropoff time or total), and the trips and revenue that the tables now hold.
    """
    applied = applied_files(spark, warehouse)
    stored = {table: receive(raw, table, applied, warehouse) for table, raw in ((GREEN, green), (YELLOW, yellow))}
    places = write_aside(union_all([rows.select(F.lit(table).alias("source_table"), *STORED_BY).distinct()
                                    for table, rows in stored.items()]))
    newest = write_aside(places.groupBy("source_table", "source_file").agg(F.max("file_version").alias("file_version")))
    pending = newest.join(applied, ["source_table", *FILE], "left_anti").select("source_table", "source_file")
    months = [r[0] for r in places.join(pending, ["source_table", "source_file"], "left_semi").select(FACT_PARTITION).distinct().collect()]
    changes = None
    if months:
        valid = {table: rows.filter(F.col(FACT_PARTITION).isin(months))
                 .join(newest.filter(F.col("source_table") == table).select(*FILE), FILE, "left_semi")
                 for table, rows in stored.items()}
        fact = write_aside(fact_from_raw(spark, valid[GREEN], valid[YELLOW], payments, zones))
        changes = _replace_months(spark, warehouse, fact, months)
        write_replace(newest, f"{warehouse}/applied_files")
    return _summary(spark, warehouse, changes)


def _summary(spark: SparkSession, warehouse: str, changes: DataFrame | None) -> DataFrame:
    counts = ["trips_added", "trips_removed", "trips_changed"]
    held = read_fact(spark, f"{warehouse}/fct_trips").groupBy("service_type").agg(F.count(F.lit(1)).alias("fact_trips"))
    revenue = (read_at(spark, f"{warehouse}/fct_monthly_zone_revenue").groupBy("service_type")
               .agg(F.sum("revenue_monthly_total_amount").cast("decimal(28,3)").alias("mart_revenue")))
    rows = held.join(revenue, "service_type", "left")
    if changes is None:
        rows = rows.withColumns({c: F.lit(0).cast("bigint") for c in counts})
    else:
        rows = rows.join(changes, "service_type", "full")
    return write_aside(rows.fillna(0, [*counts, "fact_trips"]).select("service_type", *counts, "fact_trips", "mart_revenue"))
