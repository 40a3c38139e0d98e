"""The demand forecast against plain Python and against repeating the last week."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripflow.plans.forecast import PRIOR_WEEKS, forecast_zone_demand
from tripflow.plans.warehouse import Model, int_trips
from tripflow.sources.tables import ZONES, read_table

DECEMBER = dt.date(2024, 12, 1)


def week_hour(time):
    return time.weekday() * 24 + time.hour


def test_forecast_equals_plain_python_and_ignores_the_month_itself(spark):
    weeks = 4
    # Trips made up for this test; zone 3 has none, zone 9 is unknown, one trip is too old and one has no zone.
    past = [(1, dt.datetime(2024, 11, 5, 8, 59)), (1, dt.datetime(2024, 11, 12, 8, 0)), (1, dt.datetime(2024, 11, 6, 17, 0)),
            (2, dt.datetime(2024, 11, 30, 23, 59, 59)), (2, dt.datetime(2024, 11, 19, 8, 30)), (9, dt.datetime(2024, 11, 19, 8, 30)),
            (1, dt.datetime(2024, 11, 2, 23, 0)), (None, dt.datetime(2024, 11, 19, 8, 30))]
    month = [(1, dt.datetime(2024, 12, 3, 8, 0)), (1, dt.datetime(2024, 12, 3, 8, 59)), (3, dt.datetime(2024, 12, 31, 23, 59)), (3, dt.datetime(2025, 1, 1))]
    schema = "pickup_location_id int, pickup_datetime timestamp_ntz"
    zones = spark.createDataFrame([(1,), (2,), (3,)], "LocationID int")
    got = forecast_zone_demand(spark.createDataFrame(past + month, schema), zones, DECEMBER, weeks).collect()

    used = [(zone, week_hour(time)) for zone, time in past if zone in (1, 2, 3) and time >= dt.datetime(2024, 11, 3)]
    cell, of_zone, of_hour = Counter(used), Counter(z for z, _ in used), Counter(h for _, h in used)
    actual = Counter((zone, time.replace(minute=0, second=0)) for zone, time in month)
    assert len(got) == 3 * 744 and len({(r["location_id"], r["hour"]) for r in got}) == 3 * 744
    for row in got:
        zone, hour = row["location_id"], week_hour(row["hour"])
        expected = of_zone[zone] * of_hour[hour] / len(used) / weeks
        assert row["trips"] == actual[zone, row["hour"]]
        assert row["predicted_trips"] == pytest.approx((cell[zone, hour] + PRIOR_WEEKS * expected) / (weeks + PRIOR_WEEKS))

    quiet = forecast_zone_demand(spark.createDataFrame(month, schema), zones, DECEMBER, weeks)
    assert quiet.filter("predicted_trips <> 0 OR predicted_trips IS NULL").count() == 0


def test_forecast_beats_repeating_the_last_week(spark, sf):
    trips = int_trips(Model(spark, sf, pickups=(dt.date(2024, 9, 1), dt.date(2025, 1, 1))).unioned, None)
    rows = forecast_zone_demand(trips, read_table(spark, sf, ZONES), DECEMBER).withColumn("week_hour", F.weekday("hour") * 24 + F.hour("hour"))
    last = (trips.filter("pickup_datetime >= '2024-11-24' AND pickup_datetime < '2024-12-01'")
            .groupBy(F.col("pickup_location_id").alias("location_id"), (F.weekday("pickup_datetime") * 24 + F.hour("pickup_datetime")).alias("week_hour"))
            .agg(F.count(F.lit(1)).alias("repeated")))
    error = rows.join(last, ["location_id", "week_hour"], "left").fillna(0, ["repeated"]).agg(
        F.sum((F.col("predicted_trips") - F.col("trips")) ** 2).alias("forecast"), F.sum((F.col("repeated") - F.col("trips")) ** 2).alias("repeated"),
        F.sum("predicted_trips").alias("predicted"), F.sum("trips").alias("trips")).first()
    assert error["forecast"] < error["repeated"]
    assert error["predicted"] == pytest.approx(error["trips"], rel=0.5)
