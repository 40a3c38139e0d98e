"""Physical plans: filters reach the scan, lookups are broadcast, no Python in the model path."""

import datetime as dt
import re

from tripflow.plans import analytics as A
from tripflow.plans.warehouse import Model
from tripflow.session import estimated_bytes, partitions_for, prepare


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_and_columns_reach_the_scan(spark, sf):
    p = plan(A.short_trips_job(spark, sf))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), IsNotNull(trip_distance), " \
           "GreaterThanOrEqual(lpep_pickup_dateti" in p
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in p


def test_model_path_broadcasts_lookups_and_has_no_python(spark, sf):
    m = Model(spark, sf)
    for df in (m.fct_trips, m.mart):
        p = plan(df)
        assert "BroadcastHashJoin" in p
        assert "SortMergeJoin" not in p
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_deduplication_limits_groups_before_the_shuffle(spark, sf):
    p = plan(Model(spark, sf).int_trips)
    assert "WindowGroupLimit" in p
    first_limit, exchange = p.find("WindowGroupLimit"), p.rfind("Exchange hashpartitioning")
    assert p.count("WindowGroupLimit") >= 2 and exchange > first_limit


def test_mart_needs_two_shuffles(spark, sf):
    p = Model(spark, sf).mart._jdf.queryExecution().executedPlan().toString()
    assert p.count("Exchange hashpartitioning") == 2


def test_zone_lookup_joined_after_aggregation(spark, sf):
    p = plan(A.least_frequent_zones_job(spark, sf))
    assert "TakeOrderedAndProject" in p or "TakeOrdered" in p
    assert "BroadcastHashJoin" in p


def test_day_filter_prunes_partitions(spark, sf, scratch):
    from tripflow.writers.jobs import partitioned_yellow

    table = partitioned_yellow(spark.read.parquet(f"{sf}/yellow_tripdata.parquet"), scratch)
    q = A.vendors_in_range(table, dt.date(2024, 3, 1), dt.date(2024, 3, 15))
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan(q)


def test_building_the_fact_plan_starts_no_job(spark, sf):
    from tripflow.plans.warehouse import dim_zones, fct_trips, int_trips, int_trips_unioned
    from tripflow.plans.staging import stg_green_trips, stg_yellow_trips

    green, yellow, payments, zones = [spark.read.parquet(f"{sf}/{t}.parquet") for t in
                                      ("green_tripdata", "yellow_tripdata", "payment_types", "taxi_zones")]
    sc = spark.sparkContext
    sc.setJobGroup("building", "plans only")
    try:
        trips = int_trips(int_trips_unioned(stg_green_trips(green), stg_yellow_trips(yellow)), payments)
        fct_trips(trips, dim_zones(zones))
        assert list(sc.statusTracker().getJobIdsForGroup("building")) == []
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_month_of_the_mart_reads_only_its_pickups(spark, sf):
    p = plan(A.service_month_trips_job(spark, sf))
    # The condition right above the scan; the scan's own line is cut short in this text.
    assert re.search(r"Filter .*lpep_pickup_datetime#\d+ >= 2024-10-01 00:00:00.*"
                     r"lpep_pickup_datetime#\d+ < 2024-11-01 00:00:00", p)


def test_tasks_of_a_large_write_stay_small(spark):
    trips = spark.range(10**10)
    assert estimated_bytes(trips) / partitions_for(trips) <= 64 * 1024 * 1024


def test_a_table_of_half_a_gigabyte_is_written_by_many_tasks(spark):
    trips = spark.range(2**26)
    assert estimated_bytes(trips) == 2**29
    assert partitions_for(trips) >= 32


def test_tasks_that_scan_trips_read_a_small_share_of_large_files(spark, sf, scratch):
    # Random numbers do not compress: 24 MB in three files, few enough for one task by default.
    spark.range(3 * 10**6, numPartitions=3).selectExpr("xxhash64(id) AS v").write.parquet(scratch)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        Model(spark, sf)
        assert spark.read.parquet(scratch).rdd.getNumPartitions() >= 2
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        prepare(spark)
