"""Pages and keys fetched through functions that answer from memory."""

import json

import pytest

from tripflow.sources import rest


def test_pages_end_at_the_first_empty_one(spark):
    # Made-up feeds of different length; page 2 always fails once.
    sizes, failed = {"none": 0, "one": 1, "seven": 7, "eight": 8, "twenty": 20}, set()

    def request(feed, page):
        if page % 2 == 0 and (feed, page) not in failed:
            failed.add((feed, page))
            raise ConnectionError("made up")
        return json.dumps([{"n": page}] * page) if page <= sizes[feed] or page == sizes[feed] + 2 else " [ ]"

    feeds = spark.createDataFrame([(f,) for f in [*sizes, "one", None]], "feed string")
    for tasks in (1, 5):
        found = rest.page_records(rest.fetch_pages(feeds, request, wait_seconds=0.001, tasks=tasks)).collect()
        assert sorted((r.feed, r.page, r.trips) for r in found) == sorted((f, p, p) for f, n in sizes.items() for p in range(1, n + 1))
    assert rest.fetch_pages(feeds.limit(0), request).count() == 0


def test_an_unreachable_page_fails_the_job(spark):
    def request(feed, page):
        raise ConnectionError("made up")

    with pytest.raises(Exception, match="failed 2 times"):
        rest.fetch_pages(spark.createDataFrame([("a",)], "feed string"), request, attempts=2, wait_seconds=0.001)


def test_every_wanted_key_has_a_row(spark):
    def request(keys):
        assert len(keys) <= 7 and len(set(keys)) == len(keys)
        return json.dumps({k: {"key": "/b/" + k[-1], "title": k.upper()} for k in keys if k != "k 3"})

    wanted = spark.createDataFrame([(f"k {n % 20}",) for n in range(90)] + [(None,)], "requested_key string")
    found = {r.requested_key: (r.found, r.book_key, r.title) for r in rest.found_books(rest.fetch_keys(wanted, request, 7)).collect()}
    assert found == {f"k {n}": (n != 3, None if n == 3 else f"/b/{n % 10}", None if n == 3 else f"K {n}") for n in range(20)}
