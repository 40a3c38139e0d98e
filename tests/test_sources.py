"""Sources: CSV round trips, drifting files, landing status, API pages and books."""

import datetime as dt
import json

from pyspark.sql import functions as F

import oracle
from tripflow.sources import api, books, files, landing


def test_csv_typed_round_trip(spark, scratch):
    schema = "VendorID bigint, t timestamp_ntz, amount double, flag string"
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 8, 0, 5), 1.25, "N/A"),
                                (None, None, None, None), (2, dt.datetime(2024, 1, 2), -0.5, "Y")], schema)
    files.write_csv(df, scratch)
    back = files.read_csv_typed(spark, scratch, df.schema)
    assert oracle.spark_rows(back) == oracle.spark_rows(df)


def test_csv_inferred_zones(spark, sf, scratch):
    files.write_csv(spark.read.parquet(f"{sf}/taxi_zones.parquet"), scratch)
    z = files.read_csv_inferred(spark, scratch, view="zones_inferred_test")
    assert dict(z.dtypes)["LocationID"] == "int"
    oracle.assert_same(spark.sql("SELECT * FROM zones_inferred_test"), oracle.duck_over(sf),
                       "SELECT * FROM taxi_zones")


def test_union_by_name_widens_and_fills(spark, scratch):
    spark.createDataFrame([(1, 2.5)], "n bigint, s double").write.parquet(f"{scratch}/a")
    spark.createDataFrame([(1.5,)], "n double").write.parquet(f"{scratch}/b")
    df = files.read_union_by_name(spark, [f"{scratch}/a", f"{scratch}/b"])
    assert df.dtypes == [("n", "double"), ("s", "double")]
    assert sorted(oracle.spark_rows(df), key=str) == sorted([(1.0, 2.5), (1.5, None)], key=str)


def test_union_by_name_widens_numbers_only(spark, scratch):
    import pytest

    for name, kind in (("a", "n int"), ("b", "n bigint"), ("c", "n double")):
        spark.createDataFrame([(1,)], "n int").selectExpr(f"CAST(n AS {kind[2:]}) AS n").write.parquet(f"{scratch}/{name}")
    spark.createDataFrame([("x",)], "n string").write.parquet(f"{scratch}/d")
    assert files.read_union_by_name(spark, [f"{scratch}/b", f"{scratch}/a"]).dtypes == [("n", "bigint")]
    assert files.read_union_by_name(spark, [f"{scratch}/a", f"{scratch}/c"]).dtypes == [("n", "double")]
    with pytest.raises(ValueError):
        files.read_union_by_name(spark, [f"{scratch}/a", f"{scratch}/d"])


def test_ingestion_keeps_columns_that_only_some_files_have(spark, scratch):
    # Made-up files: January lacks the tip, February adds a fee.
    from tripflow.sources.landing import ingest_raw_trip_files

    raw = f"{scratch}/green_tripdata.parquet"
    for month, extra in (("01", "1.5D AS fee"), ("02", "2.5D AS tip")):
        (spark.range(3).selectExpr("id", f"'green_tripdata_2024-{month}.parquet' AS source_file", extra)
         .write.mode("append").parquet(raw))
    first = ingest_raw_trip_files(spark, scratch, f"{scratch}/lake", ["green"], (2024, 1), (2024, 2))
    assert sorted(r["rows"] for r in first.collect()) == [3, 3]
    landed = spark.read.option("mergeSchema", "true").parquet(f"{scratch}/lake/green_tripdata")
    assert {"fee", "tip"} <= set(landed.columns)
    assert (landed.filter("fee = 1.5").count(), landed.filter("tip = 2.5").count()) == (3, 3)


def test_seed_lookup_rejects_repeated_keys(spark):
    import pytest

    from tripflow.quality.checks import CheckFailed

    bad = spark.createDataFrame([(1, "a"), (1, "b")], "payment_type int, description string")
    with pytest.raises(CheckFailed):
        files.seed_lookup(bad, "payment_type", {"payment_type": "int", "description": "string"})


def test_landing_status_and_manifest(spark):
    # A made-up storage listing: a good file, a zero-length upload, a temp file and a marker.
    listing = spark.createDataFrame([
        ("lake/raw/green/2024-01/green_tripdata_2024-01-c000-00000.parquet", 10),
        ("lake/raw/green/2024-02/green_tripdata_2024-02-c000-00001.parquet", 0),
        ("lake/raw/green/2024-03/green_tripdata_2024-03-c000-00002.parquet.tmp", 5),
        ("lake/raw/green/2024-03/_SUCCESS.c000-00003", 0),
    ], "path string, length bigint")
    manifest = landing.period_manifest(spark, ["green"], (2024, 1), (2024, 3))
    assert [r["file_name"] for r in manifest.orderBy("month").collect()] == [
        "green_tripdata_2024-01.parquet", "green_tripdata_2024-02.parquet",
        "green_tripdata_2024-03.parquet"]
    status = {r["month"]: (r["status"], r["files"], r["bytes"])
              for r in landing.land_monthly_files(manifest, listing).collect()}
    assert status == {"2024-01": ("landed", 1, 10), "2024-02": ("empty", 0, 0),
                      "2024-03": ("missing", 0, 0)}
    todo = [r["month"] for r in landing.skip_loaded_periods(manifest, listing).orderBy("month").collect()]
    assert todo == [2, 3]


def test_ingest_skips_landed_months(spark, sf, scratch):
    first = landing.ingest_raw_trip_files(spark, sf, scratch, ["green"], (2024, 1), (2024, 2))
    n1 = {r["source_file"]: r["rows"] for r in first.collect()}
    again = landing.ingest_raw_trip_files(spark, sf, scratch, ["green"], (2024, 1), (2024, 3))
    n2 = {r["source_file"]: r["rows"] for r in again.collect()}
    assert set(n1) == {"green_tripdata_2024-01.parquet", "green_tripdata_2024-02.parquet"}
    assert set(n2) == {"green_tripdata_2024-03.parquet"}
    raw = spark.read.parquet(f"{sf}/green_tripdata.parquet")
    for f, n in {**n1, **n2}.items():
        assert raw.filter(F.col("source_file") == f).count() == n


def _page(feed, page, second, trips):
    return (feed, page, dt.datetime(2025, 1, 1, 0, 0, second), 200, json.dumps(trips))


def test_api_pages_stop_at_first_empty(spark):
    # Made-up API pages: page 2 fetched twice, page 3 empty, a stray page 4 after it.
    trip = {"vendor_name": "VTS", "Trip_Pickup_DateTime": "2009-06-01 11:33:00",
            "Trip_Dropoff_DateTime": "2009-06-01 11:40:00", "Payment_Type": "CASH",
            "Tip_Amt": 1.005, "Rate_Code": None}
    pages = spark.createDataFrame([
        _page("f", 1, 0, [trip, {**trip, "Payment_Type": "Cash"}]),
        _page("f", 2, 1, [trip]), _page("f", 2, 9, [trip]),
        _page("f", 3, 2, []), _page("f", 4, 3, [trip, trip, trip]),
        _page("g", 1, 4, [trip]),
    ], "feed string, page int, fetched_at timestamp, http_status int, body string")
    trips = api.api_trips(pages)
    assert trips.count() == 4
    assert "trip_pickup_date_time" in trips.columns and "fare_amt" in trips.columns
    assert dict(trips.dtypes)["rate_code"] == "string"
    from tripflow.plans.analytics import payment_share

    share = {r["payment_type"]: r["trips"] for r in payment_share(trips).collect()}
    assert share == {"CASH": 3, "Cash": 1}


def test_snake_case():
    assert api.snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert api.snake_case("Fare_Amt") == "fare_amt"
    assert api.snake_case("vendor_name") == "vendor_name"
    assert api.snake_case("store_and_forward") == "store_and_forward"


def test_books_normalise(spark):
    # Made-up catalogue responses: one book in two responses, one with empty lists.
    b1 = {"title": "T1", "authors": [{"name": "A"}, {"name": "B"}],
          "identifiers": {"isbn_13": ["1", "2"]}, "publishers": []}
    b2 = {"title": "T2", "authors": [{"name": "A"}]}
    resp = spark.createDataFrame([
        (1, ["ISBN:1", "ISBN:9"], dt.datetime(2025, 1, 1), json.dumps({"ISBN:1": b1})),
        (2, ["ISBN:1", "ISBN:2"], dt.datetime(2025, 1, 2), json.dumps({"ISBN:1": b1, "ISBN:2": b2})),
    ], "request_id bigint, requested_keys array<string>, fetched_at timestamp, body string")
    t = books.book_tables(resp)
    assert t["books"].count() == 2
    authors = sorted((r["book_key"], r["_pos"], r["name"]) for r in t["books__authors"].collect())
    assert authors == [("ISBN:1", 0, "A"), ("ISBN:1", 1, "B"), ("ISBN:2", 0, "A")]
    assert t["books__publishers"].count() == 0
    assert sorted(r["value"] for r in t["books__identifiers__isbn_13"].collect()) == ["1", "2"]
    from tripflow.plans.analytics import top_authors

    assert [tuple(r) for r in top_authors(t["books__authors"]).collect()] == [("A", 2), ("B", 1)]


def test_api_and_books_match_sql(spark, sf):
    con = oracle.duck_over(sf)
    oracle.assert_same(api.api_trips_job(spark, sf), con, api.LOAD_API_TRIPS_SQL)
    oracle.assert_same(api.payment_share_job(spark, sf), con, api.PAYMENT_SHARE_SQL)
    oracle.assert_same(books.top_authors_job(spark, sf), con, books.TOP_AUTHORS_SQL)


def test_file_stats_and_row_counts_match_sql(spark, sf):
    con = oracle.duck_over(sf)
    oracle.assert_same(files.file_size_stats_job(spark, sf), con, files.FILE_SIZE_STATS_SQL)
    oracle.assert_same(files.load_row_counts_job(spark, sf), con, files.LOAD_ROW_COUNTS_SQL)


def test_conform_schema_goes_through_double(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType()),
                           T.StructField("missing", T.StringType())])
    df = spark.createDataFrame([("2.5", float("nan"), 1), ("3.0", 1.5, 2), (None, None, 3)],
                               "a string, b double, extra int")
    out = files.conform_schema(df, schema)
    assert out.columns == ["a", "b"]
    assert [tuple(r) for r in out.collect()] == [(2, None), (3, 1.5), (None, None)]


def test_load_green_month_replaces(spark, sf, scratch):
    green = spark.read.parquet(f"{sf}/green_tripdata.parquet")
    zones = spark.read.parquet(f"{sf}/taxi_zones.parquet")
    files.load_green_month(spark, green, zones, 2024, 9, scratch)
    loaded = files.load_green_month(spark, green, zones, 2024, 10, scratch)
    oracle.assert_same(loaded.select(*files.LOAD_GREEN_MONTH_COLUMNS), oracle.duck_over(sf),
                       files.LOAD_GREEN_MONTH_SQL)
    assert spark.read.parquet(f"{scratch}/zones").count() == 265
    empty = files.load_green_month(spark, green, zones, 1999, 1, scratch)
    assert empty.count() == 0


def test_csv_to_parquet_gzip(spark, scratch):
    df = spark.createDataFrame([(1, "a", 2024), (2, "b", 2025)], "id int, s string, year int")
    df.write.option("header", "true").option("compression", "gzip").csv(f"{scratch}/csv")
    files.csv_to_parquet(spark, f"{scratch}/csv", f"{scratch}/pq", schema=df.schema,
                         partition_by=["year"])
    back = spark.read.parquet(f"{scratch}/pq").select("id", "s", "year")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", 2024), (2, "b", 2025)]


def test_land_files_copies_and_reports_failures(spark, scratch):
    base = scratch.replace("file:", "")
    spark.createDataFrame([(1,)], "a int").coalesce(1).write.parquet(f"{base}/src")
    import os

    part = next(f for f in os.listdir(f"{base}/src") if f.endswith(".parquet"))
    plan = spark.createDataFrame([
        (f"file://{base}/src/{part}", f"file://{base}/lake/raw/green/2024-01/green_tripdata_2024-01.parquet"),
        (f"file://{base}/src/absent.parquet", f"file://{base}/lake/raw/green/2024-02/x.parquet"),
    ], "source string, target string")
    got = {r["status"]: r for r in landing.land_files(plan, attempts=3, wait_seconds=0).collect()}
    assert got["landed"]["bytes"] == os.path.getsize(f"{base}/src/{part}")
    assert got["failed"]["attempts"] == 3 and got["failed"]["error"]
    assert spark.read.parquet(f"{base}/lake/raw/green/2024-01").count() == 1


def test_ingestion_widens_numbers_that_only_some_files_hold_as_doubles(spark, scratch):
    # Made-up files: whole passenger counts in January, fractions in February.
    from tripflow.sources.landing import ingest_raw_trip_files, read_monthly_table

    raw = f"{scratch}/green_tripdata.parquet"
    for month, count in (("01", "2L"), ("02", "1.5D")):
        (spark.range(3).selectExpr("id", f"'green_tripdata_2024-{month}.parquet' AS source_file", f"{count} AS passenger_count")
         .coalesce(1).write.mode("append").parquet(raw))
    landed = ingest_raw_trip_files(spark, scratch, f"{scratch}/lake", ["green"], (2024, 1), (2024, 2))
    assert sorted(r["rows"] for r in landed.collect()) == [3, 3]
    assert {r["passenger_count"] for r in read_monthly_table(spark, f"{scratch}/lake/green_tripdata").collect()} == {2.0, 1.5}


def test_csv_conversion_keeps_blanks_and_columns_that_start_empty(spark, scratch):
    # Made-up months: the fee has no value before February; the base number has blanks around it.
    months = {}
    for month, fee in (("2024-01", "CAST(NULL AS DOUBLE)"), ("2024-02", "2.5D"), ("2024-03", "CAST(NULL AS DOUBLE)")):
        months[month] = f"{scratch}/csv/fhv_tripdata_{month}.csv.gz"
        files.write_csv(spark.range(2).selectExpr("id", "' B1 ' AS base", f"{fee} AS fee", "CAST(NULL AS STRING) AS never"), months[month], compression="gzip")
    for some in (["2024-01"], ["2024-01", "2024-02"], list(months)):
        landing.convert_monthly_csv(spark, {m: months[m] for m in some}, f"{scratch}/parquet")
        table = landing.read_monthly_table(spark, f"{scratch}/parquet")
        assert table.count() == 2 * len(some) and "never" in table.columns
    assert dict(table.dtypes)["fee"] == "double"
    assert {(r["base"], r["fee"]) for r in table.collect()} == {(" B1 ", None), (" B1 ", 2.5)}
