"""Tables from undeclared JSON fields, and the catalogue that repeated runs keep current."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import oracle
from tripflow.sources import books, records


def brute_force(table, rows):
    """Columns by definition: (table, column) to type and number of values."""
    values = defaultdict(list)
    name = lambda field: re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", field).lower()

    def visit(table, path, value):
        if isinstance(value, dict):
            for field, own in value.items():
                visit(table, [*path, name(field)], own)
        elif isinstance(value, list):
            child = "__".join([table, *path])
            values.setdefault((child, "value"), [])
            for own in value:
                visit(child, [] if isinstance(own, dict) else ["value"], own)
        else:
            values[table, "__".join(path)].append(value)

    for row in rows:
        visit(table, [], row)
    objects = {t for (t, c), own in values.items() if c != "value" and own}
    out = {}
    for (t, column), own in values.items():
        own = [v for v in own if v is not None]
        if column == "value" and t in objects and not own:
            continue
        kinds = {type(v) for v in own}
        kind = ("bigint" if kinds == {int} else "double" if kinds and kinds <= {int, float} else "boolean" if kinds == {bool} else
                "timestamp" if kinds == {str} and all(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", v) for v in own) else "string")
        out[t, column] = (kind, len(own))
    return out


def test_columns_of_made_up_records(spark, scratch):
    rows = [{"tripId": 1, "Fare_Amt": 1.0, "at": "2024-01-01 00:00:00", "none": None, "ok": True, "big": {"inner": {"x y": 1}}, "tags": ["a", "b"]},
            {"tripId": 2, "Fare_Amt": 2, "at": "2024-01-02 10:00:00", "mixed": 1, "tags": [], "legs": [{"km": 1.5, "stops": [1, 2]}, {"km": 2}]},
            {"mixed": "text", "later": False, "empty": [], "big": {"other": "z"}}]
    frame = spark.createDataFrame([(str(k), json.dumps(r)) for k, r in enumerate(rows)], "_record string, json string")
    listed = records.load_inferred_tables(spark, records.infer_tables(frame, "trips"), scratch)
    assert {(r[0], r[1]): (r[2], r[3]) for r in listed.collect()} == brute_force("trips", rows)
    assert spark.read.parquet(f"{scratch}/trips__legs__stops").select(F.sum("value")).first()[0] == 3
    # The next run no longer has the lists.
    again = records.infer_tables(frame.filter("_record = 9").union(spark.createDataFrame([("5", '{"tripId": 7}')])), "trips")
    assert [tuple(r) for r in records.load_inferred_tables(spark, again, scratch).collect()] == [("trips", "trip_id", "bigint", 1)]
    assert spark.read.parquet(f"{scratch}/trips__tags").count() == 0
    assert records.infer_tables(frame.limit(0), "trips") == {}


@pytest.mark.parametrize("name", ["sf", "odd"])
def test_columns_of_api_records(spark, request, name):
    folder = request.getfixturevalue(name)
    found = {(r[0], r[1]): (r[2], r[3]) for r in records.infer_api_tables_job(spark, folder).collect()}
    pages = {(r.feed, r.page): json.loads(r.body) for r in spark.read.parquet(f"{folder}/api_trip_pages.parquet").collect()}
    stop = {feed: min([p for f, p in pages if f == feed and not pages[f, p]], default=10**9) for feed, _ in pages}
    trips = [t for (feed, page), body in pages.items() if page < stop[feed] for t in body]
    newest = {}
    for r in sorted(spark.read.parquet(f"{folder}/book_responses.parquet").collect(), key=lambda r: (r.fetched_at, r.request_id)):
        newest |= {b["key"]: b for _, b in sorted(json.loads(r.body).items(), reverse=True) if b.get("key") is not None}
    assert found == brute_force("trips", trips) | brute_force("books", list(newest.values()))


@pytest.mark.parametrize("name", ["sf", "odd"])
def test_catalogue_of_any_split_into_runs(spark, request, scratch, name):
    folder = request.getfixturevalue(name)
    responses, con = spark.read.parquet(f"{folder}/book_responses.parquet"), oracle.duck_over(folder)
    for part in (responses.filter("request_id % 3 = 1"), responses.filter("request_id % 3 != 0"), responses, responses.filter("request_id % 2 = 0")):
        found = books.refresh_book_catalog(spark, part, scratch)
    oracle.assert_same(found, con, books.REFRESH_BOOK_CATALOG_SQL, books.CATALOGUE_COLUMNS)
    assert len(books.ChangeTable(f"{scratch}/loaded", None, None).folders(spark)) == 3  # the last run found nothing new
