"""The topic stands in for a missing file and gives way once the file has landed."""

import datetime as dt
from decimal import Decimal

from tripflow.plans.daily_revenue import refresh_daily_revenue

SCHEMA = "pickup_datetime timestamp_ntz, total_amount double"
SEPTEMBER, OCTOBER = dt.date(2024, 9, 1), dt.date(2024, 10, 1)


def trips(spark, *rows):
    return spark.createDataFrame([(dt.datetime.fromisoformat(time), amount) for time, amount in rows], SCHEMA)


def days(table):
    return {(r["pickup_date"].isoformat(), r["source"]): (r["trips"], r["revenue"]) for r in table.collect()}


def test_landed_file_replaces_every_day_of_the_topic(spark, scratch):
    # All trips are made up for this test.
    september = trips(spark, ("2024-09-30 23:59:59", 10.0005), ("2024-09-30 08:00:00", -2.0), ("2024-10-02 00:10:00", 99.0))
    sent = trips(spark, ("2024-10-01 00:00:00", None), ("2024-10-03 12:00:00", 5.5), ("2024-10-03 13:00:00", float("nan")), ("2024-09-30 12:00:00", 7.0))
    first = refresh_daily_revenue(spark, september, sent, [OCTOBER], f"{scratch}/days")
    assert days(first) == {("2024-09-30", "file"): (2, Decimal("8.001")), ("2024-10-01", "topic"): (1, None), ("2024-10-03", "topic"): (2, Decimal("5.500"))}

    october = september.unionByName(trips(spark, ("2024-10-03 12:00:00", 6.0)))
    landed = refresh_daily_revenue(spark, october, sent, [], f"{scratch}/days", months=[OCTOBER])
    assert days(landed) == {("2024-09-30", "file"): (2, Decimal("8.001")), ("2024-10-02", "file"): (1, Decimal("99.000")), ("2024-10-03", "file"): (1, Decimal("6.000"))}


def test_month_left_without_trips_is_emptied(spark, scratch):
    rows = trips(spark, ("2024-09-05 10:00:00", 1.0), ("2024-10-05 10:00:00", 2.0))
    refresh_daily_revenue(spark, rows, rows.limit(0), [], f"{scratch}/days")
    left = refresh_daily_revenue(spark, rows.limit(0), rows.limit(0), [], f"{scratch}/days", months=[SEPTEMBER])
    assert days(left) == {("2024-10-05", "file"): (1, Decimal("2.000"))}
