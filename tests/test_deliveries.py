"""Trip files delivered in any order leave the tables that a full build would write."""

import oracle
from pyspark.sql import functions as F

from tripflow.plans import deliveries
from tripflow.plans.build import fact_from_raw, read_fact
from tripflow.plans.deliveries import update_trip_warehouse
from tripflow.plans.warehouse import fct_monthly_zone_revenue
from tripflow.sources.tables import GREEN, PAYMENTS, YELLOW, ZONES, read_table

COUNTS = ["trips_added", "trips_removed", "trips_changed"]


def test_order_of_deliveries_and_repeats_do_not_matter(spark, sf, scratch):
    payments, zones = (read_table(spark, sf, t) for t in (PAYMENTS, ZONES))
    raw = [read_table(spark, sf, t).filter(F.col("source_file").rlike("2023-0[1-3]")) for t in (GREEN, YELLOW)]
    january = F.col("source_file").contains("2023-01")
    # The faulty January of this test, made up: every trip is moved to a month that no right file has.
    moved = F.lit("2019-05-01 10:00:00").cast("timestamp_ntz")
    faulty = [rows.filter(january).withColumn("file_version", F.lit(1)).withColumn(time, moved)
              for rows, time in zip(raw, ("lpep_pickup_datetime", "tpep_pickup_datetime"))]
    right = [rows.filter(january).withColumn("file_version", F.lit(2)) for rows in raw]
    others = [rows.filter(~january).withColumn("file_version", F.lit(1)) for rows in raw]

    expected = fact_from_raw(spark, *raw, payments, zones)
    trips, mart = oracle.spark_rows(expected), oracle.spark_rows(fct_monthly_zone_revenue(expected))
    for name, order in (("corrected", [faulty, others, right]), ("overtaken", [right, faulty, others])):
        folder = f"{scratch}/{name}"
        for delivery in order:
            update_trip_warehouse(spark, folder, *delivery, payments, zones)
        assert oracle.spark_rows(read_fact(spark, f"{folder}/fct_trips")) == trips
        assert oracle.spark_rows(spark.read.parquet(f"{folder}/fct_monthly_zone_revenue")) == mart

    again = update_trip_warehouse(spark, folder, *right, payments, zones).collect()
    assert len(again) == 2 and all(row[c] == 0 for row in again for c in COUNTS)
    assert sum(row["fact_trips"] for row in again) == len(trips)


def test_a_stopped_run_is_finished_by_the_next(spark, sf, scratch):
    payments, zones = (read_table(spark, sf, t) for t in (PAYMENTS, ZONES))
    green, yellow = (read_table(spark, sf, t).filter(F.col("source_file").contains("2023-02")).withColumn("file_version", F.lit(1))
                     for t in (GREEN, YELLOW))
    from tripflow.plans.deliveries import applied_files, receive

    for rows, table in ((green, GREEN), (yellow, YELLOW)):
        receive(rows, table, applied_files(spark, scratch), scratch)
    done = update_trip_warehouse(spark, scratch, green.limit(0), yellow.limit(0), payments, zones)
    assert {r["service_type"]: r["fact_trips"] for r in done.collect()} == {
        r["service_type"]: r["count"] for r in fact_from_raw(spark, green, yellow, payments, zones).groupBy("service_type").count().collect()}


def test_receiving_files_shuffles_raw_rows_once(spark, scratch, monkeypatch):
    plans = []
    monkeypatch.setattr(deliveries, "write_partitions", lambda df, *a: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    raw = spark.range(10).selectExpr("timestamp_ntz'2024-01-05' AS lpep_pickup_datetime", "'a' AS source_file", "1 AS file_version", "id")
    monkeypatch.setattr(deliveries, "read_at", lambda *a: None)
    deliveries.receive(raw, deliveries.GREEN, deliveries.applied_files(spark, scratch), scratch)
    assert "SortMergeJoin" not in plans[0] and plans[0].count("Exchange rangepartitioning") == 1
