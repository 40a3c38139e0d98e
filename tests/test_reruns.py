"""Second runs keep what the first one wrote."""

import datetime as dt

from pyspark.sql import functions as F

from tripflow.plans import reports
from tripflow.quality.checks import schema_mismatches
from tripflow.writers.strategies import read_at


def counts(lake, spark):
    rows = read_at(spark, f"{lake}/trips_report").groupBy("service_type").agg(F.sum("trip_count").alias("n")).collect()
    return {r.service_type: r.n for r in rows}


def test_backfill_of_a_second_service_keeps_the_first(spark, sf, scratch):
    month = (2024, 3)
    reports.backfill_trip_months(spark, sf, f"{scratch}/both", month, month, ["green", "yellow"])
    reports.backfill_trip_months(spark, sf, f"{scratch}/each", month, month, ["green"])
    reports.backfill_trip_months(spark, sf, f"{scratch}/each", month, month, ["yellow"])
    found = counts(f"{scratch}/each", spark)
    assert found == counts(f"{scratch}/both", spark) and set(found) == {"green", "yellow"}
    # A rerun from noon leaves the day's report whole.
    reports.stage_and_report_window(spark, sf, f"{scratch}/each", "2024-03-05 12:00:00", "2024-03-06 00:00:00", ["yellow"])
    assert counts(f"{scratch}/each", spark) == found


def test_window_without_trips_on_a_fresh_folder(spark, sf, scratch):
    out = reports.stage_and_report_window(spark, sf, scratch, "1999-01-01 00:00:00", "1999-01-02 00:00:00")
    assert out.count() == 0
    later = reports.stage_and_report_window(spark, sf, scratch, "2024-03-05 00:00:00", "2024-03-06 00:00:00")
    assert later.count() > 0


def test_a_missing_column_is_the_only_mismatch(spark):
    df = spark.createDataFrame([(1, 2)], "b int, c int")
    assert schema_mismatches(df, [("a", "int"), ("b", "int"), ("c", "int")]) == [("a", "int", None)]
