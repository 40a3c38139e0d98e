"""Analytical questions and windowed reports match their SQL statements."""

import pytest

import oracle
from tripflow.plans import analytics as A
from tripflow.plans import reports as R

SQL_CASES = [
    ("short_trips", ["trips"]),
    ("longest_trip_day", ["pickup_day", "trip_distance"]),
    ("top_pickup_zone", ["zone", "total_amount"]),
    ("largest_tip_dropoff", ["dropoff_zone", "tip_amount"]),
    ("trips_in_period", ["trips"]),
    ("zero_fare_trips", ["trips"]),
    ("vendors_in_range", ["VendorID"]),
    ("least_frequent_zones", ["PULocationID", "zone", "pickups"]),
    ("longest_trip_hours", ["max_hours"]),
    ("distinct_pickup_locations", ["locations"]),
    ("fhv_monthly_base_trips", ["dispatching_base_num", "month", "trips"]),
]


@pytest.mark.parametrize("folder_name", ["sf", "odd"])
@pytest.mark.parametrize("name,columns", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_question_matches_sql(spark, request, folder_name, name, columns):
    folder = request.getfixturevalue(folder_name)
    df = getattr(A, f"{name}_job")(spark, folder)
    oracle.assert_same(df, oracle.duck_over(folder), getattr(A, f"{name.upper()}_SQL"), columns)


def test_approx_distinct_within_five_percent(spark, sf):
    from pyspark.sql import functions as F

    from tripflow.functions import month_start

    pickups = A.raw_pickups(spark, sf)
    est = A.approx_distinct_pickup_locations(pickups)
    exact = (pickups.filter(F.col("pickup_location_id").isNotNull())
             .groupBy(month_start("pickup_datetime").alias("month"))
             .agg(F.count_distinct("pickup_location_id").alias("exact")))
    joined = est.join(exact, "month", "full_outer").collect()
    assert joined and all(abs(r["locations"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_mart_questions_match_brute_force(spark, sf):
    from pyspark.sql import functions as F

    from tripflow.plans.warehouse import Model

    fact = Model(spark, sf).fct_trips
    yearly = (fact.filter((F.col("service_type") == "Green") & (F.year("pickup_datetime") == 2024))
              .groupBy(F.coalesce("pickup_zone", F.lit("Unknown Zone")).alias("z"))
              .agg(F.sum("total_amount").alias("r")).orderBy(F.desc("r"), "z").first())
    best = A.best_zone_of_year_job(spark, sf).first()
    assert (best["pickup_zone"], best["revenue"]) == (yearly["z"], yearly["r"])
    month = fact.filter((F.col("service_type") == "Green")
                        & (F.date_format("pickup_datetime", "yyyy-MM") == "2024-10")).count()
    assert A.service_month_trips_job(spark, sf).first()["trips"] == month


def test_duration_profile_counts(spark, sf):
    from pyspark.sql import functions as F

    from tripflow.plans.warehouse import Model

    fact = Model(spark, sf).fct_trips
    prof = A.trip_duration_profile(fact).agg(*[F.sum(c).alias(c) for c in
                                               ("trips", "negative", "over_day", "zero_distance")]).first()
    assert prof["trips"] == fact.count()
    assert prof["negative"] == fact.filter("trip_duration_minutes < 0").count()
    assert prof["over_day"] == fact.filter("trip_duration_minutes > 1440").count()


@pytest.mark.parametrize("folder_name", ["sf", "odd"])
def test_clean_staging_and_report_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = oracle.duck_over(folder)
    oracle.assert_same(R.stg_clean_trips_job(spark, folder), con, R.STG_CLEAN_TRIPS_SQL, R.CLEAN_COLUMNS)
    oracle.assert_same(R.daily_trips_report_job(spark, folder), con, R.DAILY_TRIPS_REPORT_SQL,
                       R.REPORT_COLUMNS)


def test_window_rerun_changes_nothing_and_keeps_other_windows(spark, sf, scratch):
    import datetime as dt

    oct_, nov = (dt.date(2024, 10, 1), dt.date(2024, 11, 1)), (dt.date(2024, 11, 1), dt.date(2024, 12, 1))
    R.stage_and_report_window(spark, sf, scratch, *oct_)
    R.stage_and_report_window(spark, sf, scratch, *nov)
    before = oracle.spark_rows(spark.read.parquet(f"{scratch}/trips_report"))
    staged = oracle.spark_rows(spark.read.parquet(f"{scratch}/staging_trips"))
    R.stage_and_report_window(spark, sf, scratch, *oct_)
    assert oracle.spark_rows(spark.read.parquet(f"{scratch}/trips_report")) == before
    assert oracle.spark_rows(spark.read.parquet(f"{scratch}/staging_trips")) == staged
    months = {r[0].month for r in spark.read.parquet(f"{scratch}/trips_report")
              .select("trip_date").distinct().collect()}
    assert months == {10, 11}


def test_backfill_equals_single_runs_and_resumes(spark, sf, scratch):
    from tripflow.session import run_folder

    full = oracle.spark_rows(R.backfill_trip_months(spark, sf, scratch, (2024, 1), (2024, 3)))
    resumed_lake = run_folder(spark, "test")
    R.backfill_trip_months(spark, sf, resumed_lake, (2024, 1), (2024, 1))
    resumed = oracle.spark_rows(R.backfill_trip_months(spark, sf, resumed_lake, (2024, 1), (2024, 3)))
    assert resumed == full
    singles = []
    for m in (1, 2, 3):
        lake = run_folder(spark, "test")
        import datetime as dt

        end = dt.date(2024, m + 1, 1)
        singles += oracle.spark_rows(R.stage_and_report_window(spark, sf, lake, dt.date(2024, m, 1), end))
    assert sorted(singles, key=str) == sorted(full, key=str)
