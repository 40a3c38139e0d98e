"""Raw tables as Parquet files in one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

YELLOW = "yellow_tripdata"
GREEN = "green_tripdata"
FHV = "fhv_tripdata"
ZONES = "taxi_zones"
PAYMENTS = "payment_types"
MESSAGES = "trip_messages"
API_PAGES = "api_trip_pages"
BOOKS = "book_responses"
LANDED = "landed_files"

RAW_TRIPS = {"yellow": YELLOW, "green": GREEN, "fhv": FHV}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, merge_schema: bool = False) -> DataFrame:
    """Read one raw table; Spark prunes columns and pushes filters into the scan.

    ``merge_schema`` reads the footers of all files, for a table whose files
    differ in their columns, and keeps every column.
    """
    return spark.read.option("mergeSchema", merge_schema).parquet(table_path(folder, name))


def raw_trips(spark: SparkSession, folder: str, service: str) -> DataFrame:
    """Raw trips of one service: ``green``, ``yellow`` or ``fhv``."""
    return read_table(spark, folder, RAW_TRIPS[service])
