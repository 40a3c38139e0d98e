"""Hourly demand of every zone in a coming month, forecast from past trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.filters import in_window
from tripflow.plans.warehouse import Model, int_trips
from tripflow.session import prepare, write_aside
from tripflow.sources.tables import ZONES, read_table

HOURS_A_WEEK = 7 * 24

# Weeks of past trips that shape the forecast.
WEEKS = 12

# Weeks of observation that the expected count of a zone's hour weighs against its own past.
PRIOR_WEEKS = 12.0


def week_hour(time: str):
    """Hour of the week, from 0 at the start of Monday."""
    return F.weekday(time) * 24 + F.hour(time)


def weekly_profile(hourly: DataFrame, zones: DataFrame, weeks: int = WEEKS, prior_weeks: float = PRIOR_WEEKS) -> DataFrame:
    """Expected pickups for every zone and hour of the week.

    A zone's hour is expected to have the zone's share of all trips at that
    hour. The zone's own count at the hour corrects this (the mean of a gamma
    distribution after ``weeks`` observed weeks), so busy zones follow their
    own rhythm and quiet ones that of the city. The windows run over one row
    per zone and hour of the week, never over trips.
    """
    counts = hourly.groupBy("location_id", week_hour("hour").alias("week_hour")).agg(F.sum("trips").alias("n"))
    grid = (zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(HOURS_A_WEEK - 1))).alias("week_hour"))
            .join(counts, ["location_id", "week_hour"], "left").fillna(0, ["n"]))
    of_zone, of_hour, of_all = (F.sum("n").over(Window.partitionBy(*key)) for key in (["location_id"], ["week_hour"], [F.lit(0)]))
    expected = F.coalesce(F.try_divide(of_zone * of_hour, of_all * F.lit(float(weeks))), F.lit(0.0))
    return grid.select("location_id", "week_hour", ((F.col("n") + F.lit(prior_weeks) * expected) / (weeks + prior_weeks)).alias("predicted_trips"))


def forecast_zone_demand(trips: DataFrame, zones: DataFrame, month: dt.date, weeks: int = WEEKS) -> DataFrame:
    """Forecast and actual pickups of every zone for each hour of ``month``.

    ``trips`` has ``pickup_location_id`` and ``pickup_datetime``. The forecast
    looks only at the ``weeks`` before the month; trips without a known zone
    don't count. A zone without past trips is forecast as 0.
    """
    start = dt.datetime(month.year, month.month, 1)
    end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    hourly = write_aside(trips.filter(in_window("pickup_datetime", start - dt.timedelta(weeks=weeks), end))
                         .groupBy(F.col("pickup_location_id").alias("location_id"),
                                  F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour"))
                         .agg(F.count(F.lit(1)).alias("trips")))
    known = zones.select(F.col("LocationID").cast("int").alias("location_id"))
    past, actual = hourly.filter(F.col("hour") < F.lit(start).cast("timestamp_ntz")), hourly.filter(F.col("hour") >= F.lit(start).cast("timestamp_ntz"))
    offsets = F.sequence(F.lit(0), F.lit((end - start).days * 24 - 1))
    hours = (known.select("location_id", F.explode(offsets).alias("offset"))
             .select("location_id", F.timestamp_add("HOUR", F.col("offset"), F.lit(start).cast("timestamp_ntz")).alias("hour"))
             .withColumn("week_hour", week_hour("hour")))
    return (hours.join(weekly_profile(past, known, weeks), ["location_id", "week_hour"])
            .join(actual, ["location_id", "hour"], "left").fillna(0, ["trips"])
            .select("location_id", "hour", "trips", "predicted_trips"))


def forecast_zone_demand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """December 2024, forecast from the trips of the weeks before it."""
    prepare(spark)
    month = dt.date(2024, 12, 1)
    model = Model(spark, source_dir, pickups=(month - dt.timedelta(weeks=WEEKS), dt.date(2025, 1, 1)))
    return forecast_zone_demand(int_trips(model.unioned, None), read_table(spark, source_dir, ZONES), month)
