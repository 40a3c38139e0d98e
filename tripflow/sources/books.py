"""Keyed catalogue responses to a normalised books table and child tables.

Each response body is a JSON object from a requested key to a nested book.
Every top-level value is one book, keyed by its request key; a book seen in
several responses loads once (the latest fetch wins). ``normalize`` then
walks the book schema: nested objects become ``parent__child`` columns, and
every list becomes a child table ``books__<path>`` holding the parent key,
the element position from 0 and the element's fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.dedup import keep_first
from tripflow.sources.tables import BOOKS, read_table
from tripflow.writers.changes import ChangeTable, keeping_all


def _named(*fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


# Declared shape of one book object.
BOOK_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.ArrayType(_named("url", "name"))),
    T.StructField("identifiers", T.StructType([
        T.StructField("isbn_13", T.ArrayType(T.StringType())),
        T.StructField("catalog_id", T.ArrayType(T.StringType())),
    ])),
    T.StructField("classifications", T.StructType([
        T.StructField("lc_classifications", T.ArrayType(T.StringType())),
        T.StructField("dewey_decimal_class", T.ArrayType(T.StringType())),
    ])),
    T.StructField("publishers", T.ArrayType(_named("name"))),
    T.StructField("publish_places", T.ArrayType(_named("name"))),
    T.StructField("publish_date", T.StringType()),
    T.StructField("subjects", T.ArrayType(_named("name", "url"))),
    T.StructField("ebooks", T.ArrayType(_named("preview_url", "availability"))),
    T.StructField("number_of_pages", T.LongType()),
    T.StructField("notes", T.StringType()),
])

PARENT_COLUMNS = ["book_key", "title", "url", "number_of_pages", "publish_date"]


def books_from_responses(responses: DataFrame, schema: T.StructType = BOOK_SCHEMA) -> DataFrame:
    """One row per distinct book key: ``book_key`` and the parsed ``book`` struct."""
    entries = responses.select(
        "request_id", "fetched_at",
        F.explode(F.from_json("body", T.MapType(T.StringType(), T.StringType())))
        .alias("book_key", "book_json"))
    latest = keep_first(entries, ["book_key"],
                        [F.col("fetched_at").desc(), F.col("request_id").desc()])
    return latest.select("book_key", F.from_json("book_json", schema).alias("book"))


def normalize(df: DataFrame, key: str, struct_col: str, table: str) -> dict[str, DataFrame]:
    """Split a nested struct column into a parent table and one table per list path.

    Objects are flattened into ``a__b`` columns of their table; a list of
    objects or values becomes ``<table>__<path>`` with ``<key>``, ``_pos`` and
    the element's fields (``value`` for plain values). Lists inside list
    elements recurse into grandchild tables keyed by the child's key and
    position. Empty or missing lists give no child rows.
    """
    tables: dict[str, DataFrame] = {}

    def walk(frame: DataFrame, keys: list[str], col: str, dtype: T.StructType, name: str):
        flat, lists = [], []

        def visit(prefix: str, path: str, t: T.DataType):
            if isinstance(t, T.StructType):
                for f in t.fields:
                    visit(f"{prefix}.`{f.name}`", f"{path}__{f.name}" if path else f.name,
                          f.dataType)
            elif isinstance(t, T.ArrayType):
                lists.append((prefix, path, t.elementType))
            else:
                flat.append(F.col(prefix).alias(path))

        visit(f"`{col}`", "", dtype)
        tables[name] = frame.select(*[F.col(k) for k in keys], *flat)
        for prefix, path, elem in lists:
            child = f"{name}__{path}"
            pos = "_pos" if "_pos" not in keys else f"_pos{len(keys)}"
            exploded = frame.select(*[F.col(k) for k in keys],
                                    F.posexplode(F.col(prefix)).alias(pos, "_elem"))
            if isinstance(elem, T.ArrayType):  # the inner lists become a table below this one
                exploded = exploded.withColumn("_elem", F.struct(F.col("_elem").alias("value")))
                elem = exploded.schema["_elem"].dataType
            if isinstance(elem, T.StructType):
                walk(exploded, keys + [pos], "_elem", elem, child)
            else:
                tables[child] = exploded.select(*keys, pos, F.col("_elem").alias("value"))

    walk(df, [key], struct_col, df.schema[struct_col].dataType, table)
    return tables


def book_tables(responses: DataFrame) -> dict[str, DataFrame]:
    """The books table and its child tables from raw responses."""
    return normalize(books_from_responses(responses), "book_key", "book", "books")


def load_book_catalog(spark: SparkSession, responses: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Drop and reload every book table under ``folder``; return the written tables.

    The parsed, deduplicated books are checkpointed once, so the JSON parse
    and the deduplication shuffle run once for all the tables written.
    """
    from tripflow.session import cut_lineage
    from tripflow.writers.strategies import read_at, write_replace

    books = cut_lineage(books_from_responses(responses))
    out = {}
    for name, frame in normalize(books, "book_key", "book", "books").items():
        write_replace(frame, f"{folder.rstrip('/')}/{name}")
        out[name] = read_at(spark, f"{folder.rstrip('/')}/{name}")
    return out


def book_versions(responses: DataFrame) -> DataFrame:
    """``request_id``, ``fetched_at``, ``book_key`` and ``book`` (JSON text) of each book in each response.

    A book is known by its own ``key`` field; values without one are left out.
    If a response holds a book under several names, the smallest name counts.
    """
    entries = responses.select("request_id", "fetched_at", F.explode(F.from_json("body", T.MapType(T.StringType(), T.StringType()))).alias("name", "book"))
    keyed = entries.withColumn("book_key", F.get_json_object("book", "$.key")).filter("book_key is not null")
    return (keyed.groupBy("request_id", "book_key").agg(F.min(F.struct("name", "book", "fetched_at")).alias("first"))
            .select("request_id", "first.fetched_at", "book_key", "first.book"))


def newest_books(responses: DataFrame) -> DataFrame:
    """``book_key`` and the newest ``book``, by fetch time, then request."""
    return (book_versions(responses).groupBy("book_key").agg(F.max(F.struct("fetched_at", "request_id", "book")).alias("newest"))
            .select("book_key", "newest.book"))


CATALOGUE_FIELDS = {"title": "string", "url": "string", "number_of_pages": "bigint", "publish_date": "string"}
CATALOGUE_COLUMNS = ["book_key", *CATALOGUE_FIELDS, "first_fetched_at", "last_fetched_at", "responses"]


def _catalogue_changes(responses: DataFrame) -> DataFrame:
    """What some responses say about each book."""
    fields = [F.get_json_object("book", f"$.{name}").try_cast(kind).alias(name) for name, kind in CATALOGUE_FIELDS.items()]
    return book_versions(responses).select("book_key", F.struct("fetched_at", "request_id", *fields).alias("newest")).groupBy("book_key").agg(
        F.max("newest").alias("newest"), F.min("newest.fetched_at").alias("first_fetched_at"),
        F.max("newest.fetched_at").alias("last_fetched_at"), F.count("*").alias("responses"))


def _merged_catalogue(changes: DataFrame) -> DataFrame:
    """One row per book; the order of the changes does not matter."""
    return changes.groupBy("book_key").agg(
        F.max("newest").alias("newest"), F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"), F.sum("responses").alias("responses"))


def refresh_book_catalog(spark: SparkSession, responses: DataFrame, folder: str) -> DataFrame:
    """Add the responses that no earlier run loaded to the catalogue under ``folder``, and return it.

    A run writes the changes of its new responses, then their ids. If it stops
    between the two, the next run writes both again in their place.
    """
    loaded = ChangeTable(f"{folder}/loaded", lambda rows: rows.select("request_id").distinct(), keeping_all)
    catalogue = ChangeTable(f"{folder}/catalogue", _catalogue_changes, _merged_catalogue)
    run, known = loaded.next_number(spark), loaded.read(spark)
    fresh = responses if known is None else responses.join(known, "request_id", "left_anti")
    if known is None or fresh.limit(1).count():
        catalogue(fresh, run)
        loaded(fresh, run)
    return catalogue.read(spark).select("book_key", *[f"newest.{name}" for name in CATALOGUE_FIELDS], *CATALOGUE_COLUMNS[-3:])


def load_book_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the catalogue into a fresh folder and return the parent books rows."""
    from tripflow.session import run_folder

    tables = load_book_catalog(spark, read_table(spark, source_dir, BOOKS),
                               run_folder(spark, "books"))
    return tables["books"].select(*PARENT_COLUMNS)


def top_authors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten authors with the most distinct books in the catalogue."""
    from tripflow.plans.analytics import top_authors

    tables = book_tables(read_table(spark, source_dir, BOOKS))
    return top_authors(tables["books__authors"])


LOAD_BOOK_CATALOG_SQL = """
WITH e AS (
  SELECT request_id, fetched_at, unnest(json_keys(body)) AS book_key, body FROM book_responses
), l AS (
  SELECT book_key, json_extract(body, '$."' || book_key || '"') AS b FROM e
  QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT book_key, json_extract_string(b, '$.title') AS title, json_extract_string(b, '$.url') AS url,
       CAST(json_extract(b, '$.number_of_pages') AS BIGINT) AS number_of_pages,
       json_extract_string(b, '$.publish_date') AS publish_date
FROM l
"""

TOP_AUTHORS_SQL = """
WITH e AS (
  SELECT request_id, fetched_at, unnest(json_keys(body)) AS book_key, body FROM book_responses
), l AS (
  SELECT book_key, json_extract(body, '$."' || book_key || '"') AS b FROM e
  QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY fetched_at DESC, request_id DESC) = 1
), a AS (
  SELECT book_key, unnest(from_json(json_extract(b, '$.authors'), '[{"url":"VARCHAR","name":"VARCHAR"}]')) AS au
  FROM l
)
SELECT au.name AS author_name, count(DISTINCT book_key)::BIGINT AS books FROM a
GROUP BY 1 ORDER BY books DESC, author_name ASC NULLS LAST LIMIT 10
"""

REFRESH_BOOK_CATALOG_SQL = """
WITH e AS (
  SELECT request_id, fetched_at, unnest(json_keys(body)) AS name, body FROM book_responses
), b AS (
  SELECT request_id, fetched_at, name, json_extract(body, '$."' || name || '"') AS b, json_extract_string(b, '$.key') AS book_key FROM e
), v AS (
  SELECT * FROM b WHERE book_key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY request_id, book_key ORDER BY name) = 1
), n AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY fetched_at DESC, request_id DESC) = 1
), c AS (
  SELECT book_key, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, count(*)::BIGINT AS responses FROM v GROUP BY 1
)
SELECT book_key, json_extract_string(b, '$.title') AS title, json_extract_string(b, '$.url') AS url,
       CAST(json_extract(b, '$.number_of_pages') AS BIGINT) AS number_of_pages, json_extract_string(b, '$.publish_date') AS publish_date,
       first_fetched_at, last_fetched_at, responses
FROM n JOIN c USING (book_key)
"""
