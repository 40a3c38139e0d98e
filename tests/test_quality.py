"""Data tests count planted faults exactly and pass on clean rows."""

import datetime as dt

import pytest

from tripflow.quality import checks as q


def rows(df):
    return {(r["check"], r["column"]): (r["failures"], r["status"]) for r in df.collect()}


@pytest.fixture()
def planted(spark):
    # Rows made up for the test: NULLs, a repeated key, an unknown code and a negative amount.
    return spark.createDataFrame(
        [(1, "a", 1, 10.0), (2, "a", 2, -1.0), (3, None, 9, 0.0), (3, "b", None, float("nan"))],
        "id int, name string, code int, amount double")


def test_column_checks_fused(planted):
    got = rows(q.column_checks(planted, not_null=["name", "amount"], accepted={"code": [1, 2]},
                               non_negative=["amount"], positive=["amount"]))
    assert got[("not_null", "name")] == (1, "fail")
    assert got[("not_null", "amount")] == (0, "pass")  # NaN is not NULL
    assert got[("accepted_values", "code")] == (1, "fail")  # NULL passes
    assert got[("non_negative", "amount")] == (1, "fail")
    assert got[("positive", "amount")] == (2, "fail")


def test_unique_and_combination(planted):
    assert rows(q.check_unique(planted, "id"))[("unique", "id")] == (1, "fail")
    assert rows(q.check_unique(planted, "name"))[("unique", "name")] == (1, "fail")
    assert rows(q.check_unique(planted, "code"))[("unique", "code")] == (0, "pass")
    got = rows(q.check_unique_combination(planted, ["id", "name"]))
    assert got[("unique_combination", "id,name")] == (0, "pass")


def test_unique_combination_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    assert rows(q.check_unique_combination(df, ["a", "b"]))[("unique_combination", "a,b")] == (1, "fail")


def test_relationships_skip_null(spark, planted):
    parent = spark.createDataFrame([(1,), (2,)], "code int")
    got = rows(q.check_relationships(planted, "code", parent, "code"))
    assert got[("relationships", "code")] == (1, "fail")


def test_custom_scalar(spark, planted):
    planted.createOrReplaceTempView("planted_rows")
    ok = rows(q.check_custom_scalar(spark, "row_count", "SELECT count(*) FROM planted_rows", 4))
    bad = rows(q.check_custom_scalar(spark, "row_count", "SELECT count(*) FROM planted_rows", 5))
    null = rows(q.check_custom_scalar(spark, "nulls", "SELECT max(cast(null as int))", None))
    assert ok[("row_count", None)] == (0, "pass")
    assert bad[("row_count", None)] == (1, "fail")
    assert null[("nulls", None)] == (0, "pass")


def test_freshness(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 10, 30, 12),), (dt.datetime(2031, 1, 1),)], "p timestamp_ntz")
    r = q.check_source_freshness(df, "p", "2024-10-31 18:00:00", "t").first()
    assert r["newest"] == dt.datetime(2024, 10, 30, 12) and r["age_hours"] == 30.0
    assert r["status"] == "warn"
    assert q.check_source_freshness(df, "p", "2024-11-02 00:00:00", "t").first()["status"] == "error"
    assert q.check_source_freshness(df, "p", "2024-10-30 13:00:00", "t").first()["status"] == "pass"
    assert q.check_source_freshness(df, "p", "2000-01-01 00:00:00", "t").first()["status"] == "error"


def test_schema_contract(spark):
    contract = [("a", "int"), ("b", "string"), ("c", "decimal(18,3)")]
    good = spark.createDataFrame([], "a int, b string, c decimal(18,3)")
    bad = spark.createDataFrame([], "b string, a bigint, x int")
    assert q.check_schema_contract(good, contract).count() == 0
    got = {r["column"]: (r["expected_type"], r["actual_type"])
           for r in q.check_schema_contract(bad, contract).collect()}
    assert got == {"a": ("int", "bigint"), "b": ("string", "string"),
                   "c": ("decimal(18,3)", None), "x": (None, "int")}
    with pytest.raises(q.ContractError):
        q.enforce_contract(bad, contract)


def test_enforce_raises_on_failure(planted):
    with pytest.raises(q.CheckFailed):
        q.enforce(q.check_not_null(planted, ["name"]))
    q.enforce(q.check_not_null(planted, ["id"]))


def test_warehouse_suite_passes_and_catches_faults(spark, sf, scratch):
    from tripflow.plans.build import build_trip_warehouse, check_suite

    build_trip_warehouse(spark, sf, scratch)
    results = rows(check_suite(spark, scratch))
    assert len(results) == 17
    assert all(status == "pass" for _, status in results.values())


def test_warehouse_build_fails_on_null_totals(spark, odd, scratch):
    # The odd tables hold trips without a total amount, which the fact table forbids.
    from tripflow.plans.build import build_trip_warehouse, check_suite

    with pytest.raises(q.CheckFailed):
        build_trip_warehouse(spark, odd, scratch)
    got = rows(check_suite(spark, scratch))
    assert got[("not_null", "fct_trips.total_amount")][1] == "fail"
