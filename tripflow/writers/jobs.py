"""Write jobs over the raw tables: even file rewrites, the partitioned yellow
layout, table rebuilds and full refreshes of the API and catalogue loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import duration_hours
from tripflow.operators.filters import on_day
from tripflow.session import prepare, run_folder
from tripflow.sources.tables import API_PAGES, BOOKS, YELLOW, read_table
from tripflow.writers.strategies import (read_at, write_parquet_repartitioned,
                                         write_partitioned_clustered)

DEFAULT_PROFILE = ("yellow_tripdata_2024-10.parquet", dt.date(2024, 10, 15))


def rows_per_file(spark: SparkSession, path: str) -> DataFrame:
    """Rows of each data file of a dataset, files numbered from 0 by name."""
    counts = (read_at(spark, path).select(F.col("_metadata.file_name").alias("f"))
              .groupBy("f").agg(F.count(F.lit(1)).alias("rows")))
    ranked = counts.withColumn(
        "file_index", (F.dense_rank().over(Window.orderBy("f")) - 1).cast("int"))
    return ranked.select("file_index", "rows")


def write_parquet_repartitioned_job(spark: SparkSession, source_dir: str, files: int = 4) -> DataFrame:
    """Rewrite the yellow trips as ``files`` even files; rows per file."""
    out = run_folder(spark, "repartitioned")
    write_parquet_repartitioned(read_table(spark, source_dir, YELLOW), out, files)
    return rows_per_file(spark, out)


def partitioned_yellow(yellow: DataFrame, path: str) -> DataFrame:
    """Write yellow trips partitioned by dropoff day and clustered by vendor.

    Every row is kept with all its columns plus ``dropoff_date``. A filter on
    ``dropoff_date`` then lists and reads only the matching day folders.
    """
    rows = yellow.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    write_partitioned_clustered(rows, path, "dropoff_date", ["VendorID"])
    return read_at(yellow.sparkSession, path)


BUILD_PARTITIONED_YELLOW_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                    "PULocationID", "fare_amount", "total_amount", "dropoff_date"]


def build_partitioned_yellow_job(spark: SparkSession, source_dir: str) -> DataFrame:
    table = partitioned_yellow(read_table(spark, source_dir, YELLOW),
                               run_folder(spark, "yellow-by-dropoff-day"))
    return table.select(*BUILD_PARTITIONED_YELLOW_COLUMNS)


def repartition_month_profile(spark: SparkSession, yellow: DataFrame, source_file: str,
                              day, path: str, files: int = 4) -> DataFrame:
    """Rewrite one monthly file as ``files`` even files, then profile the rewrite.

    One row: the number of files written, trips picked up on ``day`` and the
    longest trip in hours, both read from the rewritten files.
    """
    month = yellow.filter(F.col("source_file") == source_file)
    write_parquet_repartitioned(month, path, files)
    written = read_at(spark, path)
    return written.agg(
        F.count_distinct(F.col("_metadata.file_name")).cast("int").alias("files"),
        F.count_if(on_day("tpep_pickup_datetime", day)).alias("trips_on_day"),
        F.max(duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime"))
        .alias("longest_trip_hours"))


def repartition_month_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repartition_month_profile(spark, read_table(spark, source_dir, YELLOW),
                                     DEFAULT_PROFILE[0], DEFAULT_PROFILE[1],
                                     run_folder(spark, "month-rewrite"))


def write_table_replace(spark: SparkSession, df: DataFrame, database: str, table: str,
                        location: str) -> DataFrame:
    """Rebuild ``database.table`` from ``df``; the database is created when absent.

    The table's files live under ``location``; a rerun replaces its rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    df.write.mode("overwrite").option("path", f"{location}/{table}").saveAsTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def write_table_replace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the monthly revenue mart as a catalog table, twice; report its keys."""
    import uuid

    from tripflow.plans.warehouse import Model

    prepare(spark)
    location = run_folder(spark, "catalog")
    database = f"reporting_{uuid.uuid4().hex[:8]}"
    mart = Model(spark, source_dir).mart
    write_table_replace(spark, mart, database, "fct_monthly_zone_revenue", location)
    table = write_table_replace(spark, mart, database, "fct_monthly_zone_revenue", location)
    return table.select("pickup_zone", "revenue_month", "service_type", "total_monthly_trips")


def write_full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the API trips and the book catalogue, then fully refresh both; rows per table."""
    from tripflow.quality.checks import union_all
    from tripflow.sources.api import load_api_trips
    from tripflow.sources.books import load_book_catalog

    prepare(spark)
    folder = run_folder(spark, "refresh")
    pages = read_table(spark, source_dir, API_PAGES)
    responses = read_table(spark, source_dir, BOOKS)
    for _ in range(2):
        trips = load_api_trips(spark, pages, f"{folder}/api_trips")
        books = load_book_catalog(spark, responses, f"{folder}/books")
    frames = [trips.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("api_trips").alias("table_name"), "rows")]
    for name, frame in sorted(books.items()):
        frames.append(frame.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"))
    return union_all(frames)


def write_jdbc_replace(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       batch_rows: int = 100_000, max_connections: int = 8) -> None:
    """Replace a database table with ``df``, inserting ``batch_rows`` rows per batch.

    ``max_connections`` caps the writing tasks so the database is not flooded.
    """
    (df.coalesce(max_connections).write.mode("overwrite").option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel range scans over ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


BUILD_PARTITIONED_YELLOW_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, fare_amount,
       total_amount, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM yellow_tripdata
"""

REPARTITION_MONTH_PROFILE_SQL = """
SELECT CAST(4 AS INTEGER) AS files,
       count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2024-10-15'
                          AND tpep_pickup_datetime < TIMESTAMP '2024-10-16')::BIGINT AS trips_on_day,
       max(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600.0)
         AS longest_trip_hours
FROM yellow_tripdata WHERE source_file = 'yellow_tripdata_2024-10.parquet'
"""
