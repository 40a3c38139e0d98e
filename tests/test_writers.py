"""Write strategies on small tables built here: write, change, write again, read back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import oracle
from tripflow.writers import strategies as w


def ts(s):
    return dt.datetime.fromisoformat(s)


def counts(spark, path, col):
    return {r[0]: r[1] for r in spark.read.parquet(path).groupBy(col).count().collect()}


def test_append_keeps_duplicates(spark, scratch):
    a = spark.createDataFrame([("f1", 1), ("f1", 1)], "f string, x int")
    b = spark.createDataFrame([("f2", 2)], "f string, x int")
    for batch in (a, b, b):
        w.write_append(batch, scratch)
    assert counts(spark, scratch, "f") == {"f1": 2, "f2": 2}


def test_truncate_insert_keeps_definition(spark, scratch):
    w.write_truncate_insert(spark.createDataFrame([(1, "a", 1.5)], "k int, s string, v double"), scratch)
    w.write_truncate_insert(spark.createDataFrame([(2.0, "b", 7)], "v double, s string, k bigint"),
                            scratch)
    t = spark.read.parquet(scratch)
    assert t.dtypes == [("k", "int"), ("s", "string"), ("v", "double")]
    assert [tuple(r) for r in t.collect()] == [(7, "b", 2.0)]


@pytest.mark.parametrize("partitioned", [False, True])
def test_delete_insert(spark, scratch, partitioned):
    part = ["f"] if partitioned else None
    target = spark.createDataFrame([("m1", 1), ("m2", 2), ("m3", 3), ("m3", 4), (None, 5)],
                                   "f string, x int")
    w.write_append(target, scratch, part)
    batch = spark.createDataFrame([("m3", 30), ("m4", 40), ("m4", 40)], "f string, x int")
    w.write_delete_insert(batch, scratch, ["f"], part)
    got = sorted((r["f"] or "", r["x"]) for r in spark.read.parquet(scratch).collect())
    assert got == [("", 5), ("m1", 1), ("m2", 2), ("m3", 30), ("m4", 40), ("m4", 40)]


def test_time_interval_replaces_exactly_the_window(spark, scratch):
    schema = "id int, p timestamp_ntz"
    target = spark.createDataFrame([(1, ts("2024-01-01 09:00")), (2, ts("2024-01-01 13:00")),
                                    (3, ts("2024-01-02 10:00")), (4, ts("2024-01-03 10:00"))], schema)
    w.write_time_interval(target, scratch, "p", dt.date(2024, 1, 1), dt.date(2024, 1, 4))
    batch = spark.createDataFrame([(10, ts("2024-01-01 12:30")), (11, ts("2024-01-03 23:00")),
                                   (12, ts("2024-01-05 00:00"))], schema)
    w.write_time_interval(batch, scratch, "p", ts("2024-01-01 12:00"), ts("2024-01-03 00:00"))
    got = sorted(r["id"] for r in spark.read.parquet(scratch).collect())
    # 1 is before the window, 2 and 3 are replaced (day 2 ends empty), 4 is after it,
    # batch rows 11 and 12 lie outside the window and are discarded.
    assert got == [1, 4, 10]


def test_time_interval_date_grain_and_empty_window(spark, scratch):
    schema = "id int, p timestamp_ntz"
    w.write_time_interval(spark.createDataFrame([(1, ts("2024-01-01 09:00")),
                                                 (2, ts("2024-01-02 09:00"))], schema),
                          scratch, "p", dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    w.write_time_interval(spark.createDataFrame([], schema), scratch, "p",
                          ts("2024-01-02 05:00"), ts("2024-01-02 06:00"), grain="date")
    assert [r["id"] for r in spark.read.parquet(scratch).collect()] == [1]


def test_repartitioned_files_are_even(spark, scratch, sf):
    from tripflow.writers.jobs import rows_per_file

    df = spark.read.parquet(f"{sf}/yellow_tripdata.parquet")
    w.write_parquet_repartitioned(df, scratch, 4)
    per_file = [r["rows"] for r in rows_per_file(spark, scratch).collect()]
    assert len(per_file) == 4 and sum(per_file) == df.count()
    assert max(per_file) - min(per_file) <= 0.01 * sum(per_file)


def test_tasks_that_write_the_even_files_read_columns_not_a_shuffle(spark, scratch, monkeypatch):
    plans = []
    monkeypatch.setattr(w, "write_replace", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    w.write_parquet_repartitioned(spark.range(1000), scratch, 4)
    assert plans[0].count("FileScan parquet") == 4 and "Exchange" not in plans[0]


def test_append_new_columns(spark, scratch):
    name = "grown_" + scratch.rsplit("/", 1)[-1]
    w.write_append_new_columns(spark.createDataFrame([(1, "a")], "k int, s string"), name, scratch)
    added = w.write_append_new_columns(
        spark.createDataFrame([(2, 9, "b")], "k bigint, n int, s string"), name, scratch)
    assert added == ["n"]
    assert w.write_append_new_columns(spark.createDataFrame([(3,)], "k int"), name, scratch) == []
    t = spark.table(name)
    assert dict(t.dtypes) == {"k": "int", "s": "string", "n": "int"}
    assert sorted((r["k"], r["n"]) for r in t.collect()) == [(1, None), (2, 9), (3, None)]


def test_truncate_insert_keeps_partitioning(spark, scratch):
    w.write_append(spark.createDataFrame([(1, "a")], "k int, s string"), scratch, ["s"])
    w.write_truncate_insert(spark.createDataFrame([("b", 2), ("c", 3)], "s string, k int"), scratch)
    assert w.partition_columns(spark, scratch) == ["s"]
    assert sorted(tuple(r) for r in spark.read.parquet(scratch).collect()) == [(2, "b"), (3, "c")]


@pytest.mark.parametrize("partitioned", [False, True])
def test_delete_insert_matches_null_keys(spark, scratch, partitioned):
    part = ["f"] if partitioned else None
    w.write_append(spark.createDataFrame([("m1", 1), (None, 5)], "f string, x int"), scratch, part)
    w.write_delete_insert(spark.createDataFrame([(None, 50)], "f string, x int"), scratch, ["f"], part)
    assert sorted(r["x"] for r in spark.read.parquet(scratch).collect()) == [1, 50]


def test_partitioned_clustered_prunes(spark, scratch, sf):
    from tripflow.writers.jobs import partitioned_yellow
    from tripflow.plans.analytics import vendors_in_range

    yellow = spark.read.parquet(f"{sf}/yellow_tripdata.parquet")
    table = partitioned_yellow(yellow, scratch)
    assert table.count() == yellow.count()
    q = vendors_in_range(table, dt.date(2024, 3, 1), dt.date(2024, 3, 15))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    assert oracle.spark_rows(q) == oracle.spark_rows(vendors_in_range(yellow, dt.date(2024, 3, 1),
                                                                      dt.date(2024, 3, 15)))


class TestFactMerge:
    def fact(self, spark, rows):
        from tripflow.plans.warehouse import FCT_TRIPS_CONTRACT

        base = spark.createDataFrame(rows, "trip_id string, pickup_datetime timestamp_ntz, total_amount int")
        cols = []
        for name, typ in FCT_TRIPS_CONTRACT:
            cols.append((F.col(name) if name in base.columns else F.lit(None)).cast(typ).alias(name))
        return base.select(*cols)

    def test_first_run_then_strict_high_water_mark(self, spark, scratch):
        from tripflow.plans.build import merge_fact, read_fact

        r1 = merge_fact(self.fact(spark, [("a", ts("2024-01-01 10:00"), 1),
                                          ("b", ts("2024-01-02 10:00"), 2)]), scratch)
        assert r1["mode"] == "full"
        later = self.fact(spark, [("a", ts("2024-01-01 10:00"), 100),   # not after the mark: skipped
                                  ("b", ts("2024-01-02 10:00"), 200),   # equal to the mark: skipped
                                  ("c", ts("2024-02-01 10:00"), 3)])
        r2 = merge_fact(later, scratch)
        assert r2["mode"] == "merge"
        got = {r["trip_id"]: int(r["total_amount"]) for r in read_fact(spark, scratch).collect()}
        assert got == {"a": 1, "b": 2, "c": 3}
        assert merge_fact(later, scratch)["mode"] == "noop"

    def test_duplicate_keys_rejected(self, spark, scratch):
        from tripflow.plans.build import merge_fact
        from tripflow.quality.checks import CheckFailed

        with pytest.raises(CheckFailed):
            merge_fact(self.fact(spark, [("a", ts("2024-01-01 10:00"), 1),
                                         ("a", ts("2024-01-01 11:00"), 2)]), scratch)
        merge_fact(self.fact(spark, [("a", ts("2024-01-01 10:00"), 1)]), scratch)
        with pytest.raises(CheckFailed):
            merge_fact(self.fact(spark, [("x", ts("2024-03-01 10:00"), 1),
                                         ("x", ts("2024-03-01 11:00"), 2)]), scratch)


def test_view_follows_its_source(spark, scratch):
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{scratch}/t")
    v = w.write_view(spark, f"SELECT * FROM parquet.`{scratch}/t` WHERE a > 0", "positive_rows_view")
    assert v.count() == 1
    spark.createDataFrame([(2,), (-1,)], "a int").write.mode("append").parquet(f"{scratch}/t")
    assert spark.table("positive_rows_view").count() == 2


def test_partitioned_files_are_sorted_by_cluster_column(spark, scratch, sf):
    yellow = spark.read.parquet(f"{sf}/yellow_tripdata.parquet").withColumn(
        "dropoff_date", F.to_date("tpep_dropoff_datetime"))
    w.write_partitioned_clustered(yellow, scratch, "dropoff_date", ["VendorID"])
    rows = (spark.read.parquet(scratch).select(F.col("_metadata.file_path").alias("f"), "VendorID")
            .collect())
    by_file = {}
    for r in rows:
        by_file.setdefault(r["f"], []).append(r["VendorID"])
    for vendors in by_file.values():
        keyed = [(v is not None, v or 0) for v in vendors]
        assert keyed == sorted(keyed)
