"""Profiles of the columns of monthly trip files, to notice drift before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.quality.checks import union_all
from tripflow.session import prepare
from tripflow.sources.tables import RAW_TRIPS, read_table

FILE = "source_file"


def column_profiles(rows: DataFrame, file_column: str = FILE) -> DataFrame:
    """Rows, NULLs, exact number of different values, and range of each column in each file.

    Columns become rows, so equal values are counted in two steps of ordinary
    grouping, however many columns and values there are. Text and times have no
    range; NaN is one value outside the range, and -0.0 equals 0.0.
    """
    cells = []
    for field in rows.schema.fields:
        if field.name == file_column:
            continue
        value = F.col(f"`{field.name}`")
        is_number = isinstance(field.dataType, T.NumericType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0).cast(field.dataType)
        number = value.cast("double") if is_number else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"),
                              F.when(~F.isnan(number), number).alias("number")))
    alike = (rows.select(F.col(file_column), F.inline(F.array(*cells))).groupBy(file_column, "column_name", "value")
             .agg(F.count(F.lit(1)).alias("rows"), F.min("number").alias("number")))
    return alike.groupBy(file_column, "column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("number").alias("smallest"), F.max("number").alias("largest"))


def profile_trip_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles of all monthly files of all services."""
    prepare(spark)
    return union_all([column_profiles(read_table(spark, source_dir, RAW_TRIPS[service])).select(F.lit(service).alias("service"), "*")
                      for service in ("yellow", "green", "fhv")])


def profile_sql(service: str, numbers: list[str], others: list[str]) -> str:
    """The profile of one service's columns in SQL."""
    return " UNION ALL ".join(
        f"""SELECT '{service}' AS service, source_file, '{c}' AS column_name, count(*)::BIGINT AS row_count,
        (count(*) - count("{c}"))::BIGINT AS nulls, count(DISTINCT "{c}")::BIGINT AS distinct_values,
        {f'min("{c}") FILTER (WHERE NOT isnan("{c}"::DOUBLE))::DOUBLE' if c in numbers else 'NULL::DOUBLE'} AS smallest,
        {f'max("{c}") FILTER (WHERE NOT isnan("{c}"::DOUBLE))::DOUBLE' if c in numbers else 'NULL::DOUBLE'} AS largest
        FROM {service}_tripdata GROUP BY source_file""" for c in numbers + others)


PROFILE_TRIP_FILES_SQL = " UNION ALL ".join([
    profile_sql("yellow", ["VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
                           "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge"],
                ["tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag"]),
    profile_sql("green", ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
                          "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type",
                          "congestion_surcharge"], ["lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag"]),
    profile_sql("fhv", ["PUlocationID", "DOlocationID", "SR_Flag"],
                ["dispatching_base_num", "pickup_datetime", "dropOff_datetime", "Affiliated_base_number"])])
