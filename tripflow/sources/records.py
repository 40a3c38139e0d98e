"""Typed tables from JSON records whose fields nobody declared.

The schema is found by one aggregation over all records, which merges the
fields and types of each. Objects become ``parent__child`` columns and lists
become tables of their own, so no field is left out.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import parse_utc
from tripflow.session import write_aside
from tripflow.sources.books import normalize
from tripflow.writers.strategies import read_at, table_exists, write_replace

RECORD_KEY = "_record"
COLUMNS = "table_name string, column_name string, data_type string, filled bigint"
#: Quoted names, which stay, and the types that JSON values have in Spark's schema text.
_TOKEN = re.compile(r"`(?:[^`]|``)*`|OBJECT<|VARIANT|VOID|DECIMAL\(\d+,\s*\d+\)")


def column_name(field: str) -> str:
    """Lower case, with '_' before a capital that follows a lower-case letter or digit."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", field).lower()


def _as_read(token: re.Match) -> str:
    """A number with a decimal point is a double; a field without values or with values of several kinds is text."""
    text = token[0]
    return {"OBJECT<": "STRUCT<", "VARIANT": "STRING", "VOID": "STRING"}.get(text, text if text[0] == "`" else "DOUBLE")


def _renamed(kind: T.DataType) -> T.DataType:
    """``kind`` with column names for its fields; fields of equal names are numbered."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_renamed(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    fields, used = [], set()
    for field in kind.fields:
        name = base = column_name(field.name)
        number = 1
        while name in used:
            number += 1
            name = f"{base}_{number}"
        used.add(name)
        fields.append(T.StructField(name, _renamed(field.dataType)))
    return T.StructType(fields)


def _without_empty(kind: T.DataType) -> T.DataType | None:
    """``kind`` without objects that never have a field."""
    if isinstance(kind, T.ArrayType):
        element = _without_empty(kind.elementType)
        return element and T.ArrayType(element)
    if not isinstance(kind, T.StructType):
        return kind
    fields = [T.StructField(f.name, own) for f in kind.fields if (own := _without_empty(f.dataType))]
    return T.StructType(fields) if fields else None


def found_schema(records: DataFrame, column: str = "json") -> T.StructType:
    """Fields and types of all JSON objects in ``column``."""
    text = records.agg(F.schema_of_variant_agg(F.try_parse_json(column))).first()[0]
    if not text.startswith("OBJECT<"):
        return T.StructType([])
    return _without_empty(T.DataType.fromDDL(_TOKEN.sub(_as_read, text))) or T.StructType([])


def infer_tables(records: DataFrame, table: str) -> dict[str, DataFrame]:
    """The table of ``records`` (``_record``, a key, and ``json``) and one table for every list in them."""
    schema = found_schema(records)
    if not schema.fields:
        return {}
    parsed = F.from_json("json", schema).cast(_renamed(schema)).alias("record")
    return normalize(write_aside(records.select(RECORD_KEY, parsed)), RECORD_KEY, "record", table)


def load_inferred_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the tables under ``folder`` and list their columns, without added keys and positions.

    Text columns that hold only times become timestamps. Tables of an earlier
    run are replaced; those that the records no longer have are emptied.
    """
    listed = []
    for name, frame in tables.items():
        own = [f for f in frame.schema.fields if f.name != RECORD_KEY and not re.fullmatch(r"_pos\d*", f.name)]
        texts = {f.name for f in own if f.dataType == T.StringType()}
        counts = frame.agg(*[F.count(F.col(f"`{f.name}`")) for f in own],
                           *[F.count(parse_utc(F.col(f"`{f.name}`"))) if f.name in texts else F.lit(-1) for f in own]).first()
        times = {f.name for f, filled, timely in zip(own, counts, counts[len(own):]) if filled == timely > 0}
        write_replace(frame.withColumns({c: parse_utc(F.col(f"`{c}`")) for c in times}), f"{folder}/{name}")
        listed += [(name, f.name, "timestamp" if f.name in times else f.dataType.simpleString(), filled) for f, filled in zip(own, counts)]
    known = f"{folder}/_tables"
    earlier = {r[0] for r in read_at(spark, known).collect()} if table_exists(spark, known) else set()
    for name in earlier - set(tables):
        write_replace(spark.createDataFrame([], read_at(spark, f"{folder}/{name}").schema), f"{folder}/{name}")
    write_replace(spark.createDataFrame([(name,) for name in sorted(earlier | set(tables))], "table_name string").coalesce(1), known)
    return spark.createDataFrame(listed, COLUMNS)


def infer_api_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the trips of the paged API and the newest version of each book into inferred tables."""
    from tripflow.session import prepare, run_folder
    from tripflow.sources.api import pages_before_first_empty
    from tripflow.sources.books import newest_books
    from tripflow.sources.tables import API_PAGES, BOOKS, read_table

    prepare(spark)
    pages = pages_before_first_empty(read_table(spark, source_dir, API_PAGES), T.ArrayType(T.StringType()))
    trips = pages.select("feed", "page", F.posexplode("records").alias("place", "json")).select(
        F.concat_ws("/", "feed", "page", "place").alias(RECORD_KEY), "json")
    books = newest_books(read_table(spark, source_dir, BOOKS)).select(F.col("book_key").alias(RECORD_KEY), F.col("book").alias("json"))
    tables = infer_tables(trips, "trips") | infer_tables(books, "books")
    return load_inferred_tables(spark, tables, run_folder(spark, "inferred"))
