"""Secrets in texts, with weak candidates confirmed by the parts around them.

A credential has parts: an identifier, a secret and an endpoint. Some are plain
by their form. Others, such as a user name, a random word or an address, mean
nothing alone. Those weak parts are joined with the other parts within
``SCOPE`` characters and reported only where the parts complement each other.
All work is done by DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import broadcast_if_small, materialise
from tripflow.sources.tables import read_table

SCOPE = 200
MASK = "[SECRET]"


@dataclass(frozen=True)
class Part:
    """One kind of part. ``value`` is the pattern's group that ``least`` counts the characters of."""

    kind: str
    role: str
    pattern: str
    value: int = 0
    least: int = 0
    weak: bool = False


def _named(names: str, value: str) -> str:
    """A value assigned to one of ``names``, with or without quotes."""
    return rf"""((?i:{names}))["']?\x20*[:=]\x20*["']?({value})"""


#: A whole web address. What looks like a token inside it belongs to its path.
ADDRESS = r"""(?:[A-Za-z][A-Za-z0-9+.-]{1,20}://|(?<![A-Za-z0-9.-])[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++/)[^\s"'<>]*+"""
#: Twenty or more letters and digits that look drawn at random: both cases, and at least three separate numbers.
RANDOM = (r"(?<![A-Za-z0-9+/_.-])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=(?:[A-Za-z+/]*+[0-9]++){3})"
          r"[A-Za-z0-9+/]{20,}+(?![_.-]?[A-Za-z0-9])")

PARTS = [
    Part("assign", "secret", _named("password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"), 2, 6),
    Part("access", "identifier", "AKIA[A-Z0-9]+", 0, 20),
    Part("hex", "secret", "[0-9a-f]{24,}"),
    Part("identifier", "identifier", _named("user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?", "[A-Za-z0-9@+_.-]+"), 2, 3, True),
    Part("endpoint", "endpoint", r"""(?:[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+|(?i:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9-]+(?:[.:][A-Za-z0-9-]+)+)""", weak=True),
    Part("random", "secret", f"{ADDRESS}|({RANDOM})", 1, 20, True),
]
#: Cheap test that a text holds nothing to report: neither a plain part nor an identifier, which all weak parts need.
ANY_PART = r"(?i)AKIA|[0-9a-f]{24}|passw|secret|token|api_?key|user|login|account|client_?id|access_?key"
#: Roles that must stand near a weak part of each role.
NEEDS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}


def _matches(part: Part, order: int) -> Column:
    """Leftmost matches that do not overlap: gap before each, its length and its value's length."""
    gaps = F.split("text", part.pattern, -1)
    found = F.regexp_extract_all("text", F.lit(part.pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(part.pattern), F.lit(part.value))
    return F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("all"), values.alias("value")), lambda x: F.struct(
        F.lit(order).alias("kind"), F.length(x["gap"]).alias("gap"), F.length(x["all"]).alias("size"), F.length(x["value"]).alias("value")))


def text_id() -> Column:
    """Equal for equal texts only, so that copies are judged once and no text is stored again."""
    return F.sha2(F.col("text").cast("binary"), 256).alias("text_id")


def located_parts(docs: DataFrame) -> DataFrame:
    """``text_id``, ``kind`` (position in ``PARTS``), ``start`` and ``end`` of every part in ``text``."""
    found = F.when(F.col("text").rlike(ANY_PART), F.concat(*(_matches(part, k) for k, part in enumerate(PARTS))))
    parts = (docs.select(text_id(), F.posexplode(found).alias("at", "m")).select("text_id", "at", "m.*")
             .filter("size is not null").distinct())
    running = Window.partitionBy("text_id", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("size")).over(running)
    least = F.element_at(F.array(*(F.lit(p.least) for p in PARTS)), F.col("kind") + 1)
    return (parts.withColumn("end", end).filter(F.col("value") >= least)
            .select("text_id", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


def confirmed_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Plain parts, and weak ones whose complements start within ``scope`` characters.

    Parts meet in cells of ``scope`` characters. A cell hands on only the first
    and the last start of each role, which settle whether one is near enough,
    so a text full of parts makes no pairs.
    """
    role = F.element_at(F.array(*(F.lit(p.role) for p in PARTS)), F.col("kind") + 1)
    weak = F.element_at(F.array(*(F.lit(p.weak) for p in PARTS)), F.col("kind") + 1)
    parts = parts.withColumns({"role": role, "weak": weak, "cell": F.floor(F.col("start") / scope)})
    near = (parts.groupBy("text_id", "cell", F.col("role").alias("other")).agg(F.min("start").alias("low"), F.max("start").alias("high"))
            .withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1))))
    linked = (parts.filter("weak").join(near, ["text_id", "cell"])
              .filter((F.col("high") >= F.col("start") - scope) & (F.col("low") <= F.col("start") + scope))
              .groupBy("text_id", "kind", "start", "end", "role").agg(F.collect_set("other").alias("around")))
    complete = F.lit(False)
    for own, roles in NEEDS.items():
        complete |= (F.col("role") == own) & (F.size(F.array_intersect("around", F.array(*map(F.lit, roles)))) == len(roles))
    columns = ["text_id", "kind", "start", "end"]
    return parts.filter("not weak").select(*columns).union(linked.filter(complete).select(*columns))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start, end; code points) of each document.

    Spans are ordered by start. A missing text counts as empty and has an empty
    list, as has a text without secrets. An empty table gives an empty result.
    Repeated rows each have their own; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", text_id()).join(_gathered(docs), "text_id", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("secrets"))


def _gathered(docs: DataFrame, *left_out: str) -> DataFrame:
    """Sorted ``secrets`` of each text that has any, without the roles ``left_out``."""
    kinds = [k for k, part in enumerate(PARTS) if part.role not in left_out]
    parts = confirmed_parts(materialise(located_parts(docs), "parts")).filter(F.col("kind").isin(kinds))
    return parts.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("secrets"))


def secret_digest(docs: DataFrame) -> DataFrame:
    """Counts and spans of the secrets of each document, as text and as a checksum."""
    names = F.array(*(F.lit(p.kind) for p in PARTS))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{PARTS[kind].kind}")

    plain = [k for k, part in enumerate(PARTS) if not part.weak]
    base = F.filter("secrets", lambda s: s["kind"].isin(plain))
    return secret_spans(docs).select(
        "doc_id", *map(count, plain),
        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """``docs`` with each stretch of secrets in ``text`` replaced by ``mask``; other columns stay.

    Addresses stay readable, also where they complete a credential. Missing
    and empty texts stay as they are.
    """
    found = materialise(_gathered(docs, "endpoint"), "secrets")
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_id())
    text = F.col("row.text")
    # What lies between the furthest end so far and the next start is kept.
    kept = F.aggregate("secrets", F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("out")), lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"),
        F.when((s["start"] >= done["end"]) & ((s["start"] > done["end"]) | (done["end"] == 0)), F.concat(
            done["out"], F.substring(text, (done["end"] + 1).cast("int"), (s["start"] - done["end"]).cast("int")), F.lit(mask)))
        .otherwise(done["out"]).alias("out")))
    masked = F.concat(kept["out"], F.substring(text, (kept["end"] + 1).cast("int"), F.length(text)))
    return rows.join(broadcast_if_small(found), "text_id", "left").select(
        *(F.when(F.col("secrets").isNull(), text).otherwise(masked).alias(c) if c == "text" else F.col("row")[c].alias(c)
          for c in docs.columns))


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the folder's whole ``documents`` table."""
    return secret_digest(read_table(spark, folder, "documents"))
