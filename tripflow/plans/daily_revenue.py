"""Daily trips and revenue up to now: from files where they have landed, else from the trip topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import day_of, month_start
from tripflow.session import write_aside
from tripflow.writers.strategies import clear_partitions, read_at, table_exists, write_partitions

DAY_COLUMNS = ["pickup_date", "source", "trips", "revenue"]


def revenue_by_day(trips: DataFrame, source: str) -> DataFrame:
    """Trips and exact revenue of each pickup day; amounts are rounded to three places first."""
    amount = F.when(~F.isnan(F.col("total_amount").cast("double")), F.col("total_amount")).cast("decimal(18,3)")
    return (trips.groupBy(day_of("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(amount).cast("decimal(28,3)").alias("revenue"))
            .select("pickup_date", F.lit(source).alias("source"), "trips", "revenue"))


def refresh_daily_revenue(spark: SparkSession, filed: DataFrame, sent: DataFrame, missing: list[dt.date], path: str,
                          months: list[dt.date] | None = None) -> DataFrame:
    """Bring the daily table at ``path`` up to date and return it.

    ``filed`` are the trips of landed files and ``sent`` those of the topic,
    both with ``pickup_datetime`` and ``total_amount``. Months in ``missing``
    (their first days) have no file yet: their days come from the topic only,
    all others from the files only. ``months`` limits the refresh, for example
    to a month whose file has just landed, which then replaces all days that
    the topic gave.
    """
    def of_month(wanted: list[dt.date]):
        return month_start("pickup_datetime").isin(wanted)

    if months is not None:
        filed, sent = filed.filter(of_month(months)), sent.filter(of_month(months))
    days = revenue_by_day(filed.filter(~of_month(missing)), "file").unionByName(revenue_by_day(sent.filter(of_month(missing)), "topic"))
    fresh = write_aside(days.withColumn("month", month_start("pickup_date")))
    if table_exists(spark, path):
        stored = read_at(spark, path, fresh.schema)
        held = {r[0] for r in stored.select("month").distinct().collect()}
        filled = {r[0] for r in fresh.select("month").distinct().collect()}
        clear_partitions(spark, path, fresh.schema, "month", sorted((held if months is None else held & set(months)) - filled))
    write_partitions(fresh.repartition("month"), path, ["month"])
    return read_at(spark, path, fresh.schema).select(*DAY_COLUMNS)
