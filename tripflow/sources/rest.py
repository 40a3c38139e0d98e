"""Paged and keyed web APIs read by Spark tasks.

The caller passes the function that sends one request, so any client and any
authentication will do. Requests run in tasks, in parallel, and are repeated
when they fail. Only this I/O is Python; the answers are handled as columns.

Nobody knows how many pages a feed has. Pages are therefore asked for in waves:
page 1 of every feed, then pages 2 and 3, then 4 to 7, and so on, each wave only
for feeds without an empty page so far. A long feed is thus spread over many
tasks and needs few waves, and at most as many pages are asked for in vain as
the feed has.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.quality.checks import union_all
from tripflow.session import write_aside

EMPTY_PAGE = r"^\s*\[\s*\]\s*$"
KEYS_PER_REQUEST = 50


def with_retries(request: Callable, attempts: int, wait_seconds: float) -> Callable:
    """``request``, repeated after a failure with growing pauses; the last failure is raised."""
    def ask(*args):
        for attempt in range(1, attempts + 1):
            try:
                return request(*args)
            except Exception as error:
                if attempt == attempts:
                    raise RuntimeError(f"request {args!r:.200} failed {attempts} times") from error
                time.sleep(wait_seconds * 2 ** (attempt - 1))
    return ask


def fetch_pages(feeds: DataFrame, request: Callable[[str, int], str], attempts: int = 4, wait_seconds: float = 1.0,
                tasks: int | None = None) -> DataFrame:
    """``feed``, ``page`` and ``body`` of each feed's pages before its first empty one.

    ``feeds`` has a column ``feed``; ``request(feed, page)`` returns the body of
    a page, a JSON array. A page that stays unreachable fails the job, so no
    feed is cut short. Pages behind an empty one are no part of the feed.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ask = with_retries(request, attempts, wait_seconds)
        for batch in batches:
            for feed, page in zip(batch.column("feed").to_pylist(), batch.column("page").to_pylist()):
                yield pa.RecordBatch.from_pydict({"feed": [feed], "page": pa.array([page], pa.int32()), "body": [ask(feed, page)]})

    tasks = tasks or feeds.sparkSession.sparkContext.defaultParallelism
    still_open, waves, first = write_aside(feeds.select("feed").filter("feed is not null").distinct()), [], 1
    while still_open.limit(1).count():
        pages = still_open.select("feed", F.explode(F.sequence(F.lit(first), F.lit(2 * first - 1))).alias("page"))
        wave = write_aside(pages.repartition(tasks, "feed", "page").mapInArrow(fetch, "feed string, page int, body string"))
        ends = wave.filter(F.col("body").rlike(EMPTY_PAGE)).groupBy("feed").agg(F.min("page").alias("end"))
        waves.append(wave.join(ends, "feed", "left").filter(F.col("end").isNull() | (F.col("page") < F.col("end"))).drop("end"))
        still_open = write_aside(still_open.join(ends, "feed", "left_anti"))
        first *= 2
    return union_all(waves) if waves else feeds.sparkSession.createDataFrame([], "feed string, page int, body string")


def page_records(pages: DataFrame) -> DataFrame:
    """Pages with ``trips``, their number of objects."""
    return pages.select("feed", "page", F.size(F.from_json("body", T.ArrayType(T.StringType()))).cast("bigint").alias("trips"), "body")


def fetch_keys(wanted: DataFrame, request: Callable[[list[str]], str], keys_per_request: int = KEYS_PER_REQUEST,
               attempts: int = 4, wait_seconds: float = 1.0) -> DataFrame:
    """``requested_key`` and ``answer`` (JSON text, NULL if the API does not know it) of each different key.

    ``wanted`` has a column ``requested_key``; ``request(keys)`` returns a JSON
    object with a member for each key that it knows. Each key is asked for once.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ask = with_retries(request, attempts, wait_seconds)
        held: list[str] = []
        for batch in batches:
            held += batch.column("requested_key").to_pylist()
            while len(held) >= keys_per_request:
                keys, held = held[:keys_per_request], held[keys_per_request:]
                yield pa.RecordBatch.from_pydict({"keys": [keys], "body": [ask(keys)]})
        if held:
            yield pa.RecordBatch.from_pydict({"keys": [held], "body": [ask(held)]})

    keys = wanted.select("requested_key").filter("requested_key is not null").distinct()
    answers = write_aside(keys.mapInArrow(fetch, "keys array<string>, body string"))
    members = F.from_json("body", T.MapType(T.StringType(), T.StringType()))
    return (answers.select("keys", members.alias("members")).select(F.explode("keys").alias("requested_key"), "members")
            .select("requested_key", F.try_element_at("members", F.col("requested_key")).alias("answer")))


def found_books(answers: DataFrame) -> DataFrame:
    """Whether each key was found, and the key and title of its book."""
    return answers.select("requested_key", F.col("answer").isNotNull().alias("found"),
                          F.get_json_object("answer", "$.key").alias("book_key"), F.get_json_object("answer", "$.title").alias("title"))
