"""Documents of several sources mixed to target weights.

Each source gets a target, in words, and with it a rate: how often each of its
documents is wanted on average, such as 1.3 times. Whole copies are sure; the
fractions are settled by pivotal rounding. Two documents meet, and words move
from one to the other, at random but without bias, until one of them is taken
or left out for certain. The words of both together never change, so a source
misses its target by less than the one document that is left at the end.

Pairs first meet within blocks of documents; what a block leaves open goes on
to the next level of a reduction tree, so no source has to fit one task. All
work is done by DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import materialise
from tripflow.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
#: Sources in code point order weigh as much, again and again.
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
BLOCK = 256
#: A block is settled this many times; the try that comes closest to its expected words counts.
TRIES = 4
#: Copies of one row that are written out at a time.
ROWS_AT_ONCE = 1 << 16
#: Fractions closer to a whole number than this are whole.
EXACT = 1e-9


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``number``, their place in ``order`` from 0, without gathering them in one task."""
    rows = materialise(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task of the sort
    parts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.col("first") + F.col("at") - F.shiftleft("part", 33)
    return rows.withColumn("part", part).join(parts, "part").withColumn("number", place).drop("part", "at", "first")


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (with ``source`` and ``source_size``), their ``number`` and ``target``.

    The targets share the sum of all sizes by weight. None exceeds ``most``
    times its source's size; what that leaves over goes to the others by
    weight, until none is above.
    """
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = materialise(numbered(sources, F.col("source").asc_nulls_last()).withColumn("weight", weight), "sources")
    most_words = most * F.col("source_size")
    level, full = 0.0, -1  # words for each unit of weight, and sources at their limit
    while True:
        at_limit = F.col("weight") * level >= most_words
        total, held, weighed, now = sources.agg(
            F.sum("source_size"), F.sum(F.when(at_limit, most_words).otherwise(0.0)),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight"))), F.count_if(at_limit)).first()
        if now == full or not weighed:
            break
        level, full = (total - held) / weighed, now
    return sources.withColumn("target", F.least(F.col("weight") * level, most_words)).drop("weight")


def _settle(state: Column, x: Column, chance: Column) -> Column:
    """Move words between the open document and ``x`` until one of the two is settled."""
    c = state["open"]
    up, down = F.least(c["size"] - c["words"], x["words"]), F.least(c["words"], x["size"] - x["words"])
    grows = chance * (up + down) < down
    own = F.when(grows, c["size"] - c["words"] <= x["words"]).otherwise(c["words"] <= x["size"] - x["words"])
    x = _open(x, x["words"])
    settled, other, taken = F.when(own, c).otherwise(x), F.when(own, x).otherwise(c), grows == own
    words = c["words"] + x["words"] - F.when(taken, settled["size"]).otherwise(0.0)
    return F.struct(
        F.concat(state["done"], F.array(_extra(settled, taken.cast("int")))).alias("done"),
        _open(other, F.greatest(F.lit(0.0), F.least(other["size"], words))).alias("open"))


def _extra(x: Column, taken: Column) -> Column:
    return F.struct(x["unit"].alias("unit"), taken.alias("extra"))


def _open(x: Column, words: Column) -> Column:
    return F.struct(x["size"].alias("size"), words.alias("words"), x["unit"].alias("unit"))


def pivotal_rounding(rows: DataFrame, seed: int = 0) -> DataFrame:
    """``unit`` and ``extra`` (0 or 1) for each of ``rows``.

    ``rows`` has ``number`` (the source), ``units`` (at least as many as the
    source has rows), ``size``, ``words`` (expected, between 0 and ``size``) and
    ``unit``, a struct that no other row has. The extras of a source add up to
    its expected words, but for one document.
    """
    block = F.pmod(F.xxhash64("unit", F.lit(seed)), F.ceil(F.col("units") / BLOCK))
    rows = rows.select("number", block.alias("block"), F.col("size").cast("double"), "words", "unit")
    settled, tries = [], F.sequence(F.lit(0), F.lit(TRIES - 1))
    while True:
        # Long documents meet first, so that what stays open is short.
        everything = F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("order"), "size", "words", "unit")))
        first = F.col("all")[0]
        start = F.struct(F.filter(F.array(_extra(first, F.lit(0))), lambda _: F.lit(False)).alias("done"), _open(first, first["words"]).alias("open"))

        def attempt(t: Column) -> Column:
            def chance(x: Column) -> Column:
                return F.shiftrightunsigned(F.xxhash64(x["unit"], F.lit(seed), F.lit(len(settled)), t), 11) / float(1 << 53)

            s = F.aggregate(F.slice("all", F.lit(2), F.size("all")), start, lambda state, x: _settle(state, x, chance(x)))
            return F.transform(F.array(s), lambda s: F.struct(
                F.least(s["open"]["words"], s["open"]["size"] - s["open"]["words"]).alias("miss"), t.alias("t"), s.alias("s")))[0]

        blocks = rows.groupBy("number", "block").agg(everything.alias("all")).select(
            "number", "block", F.array_min(F.transform(tries, attempt))["s"].alias("s"))
        blocks = materialise(blocks, "settled")
        settled.append(blocks.select(F.inline("s.done")))
        rows = blocks.select("number", F.floor(F.col("block") / BLOCK).alias("block"), "s.open.*")
        if not blocks.filter("block > 0").limit(1).count():
            break
    last = rows.select("unit", F.round(F.col("words") / F.col("size")).cast("int").alias("extra"))
    return reduce(DataFrame.union, settled, last)


def mix_documents(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    Returns for each row of ``docs`` its ``doc_id``, ``source``, ``size`` (words),
    its source's ``source_size`` and ``target``, and its ``copies`` (at most
    ``most``) with the words ``taken`` by them. The same documents and seed give
    the same mix, however the rows are stored.

    Missing and empty texts have no words and no copies. Documents without a
    source form a source of their own, the last one. Rows that repeat an id,
    source and size share the copies of all of them as evenly as possible. An
    empty table gives an empty result. Columns other than ``doc_id``, ``text``
    and ``source`` are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    units = materialise(docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size")
                        .agg(F.count("*").alias("rows")), "sizes")
    targets = source_targets(units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    keys = targets.select(F.col("source").alias("name"), "number", "units", rate.alias("rate"))
    units = (units.join(keys, F.col("source").eqNullSafe(F.col("name")))
             .withColumn("wanted", F.when(F.col("size") > 0, F.col("rows") * F.col("rate")).otherwise(0.0))
             .withColumn("whole", F.floor(F.col("wanted") + EXACT)).withColumn("part", F.col("wanted") - F.col("whole"))
             .withColumn("unit", F.struct("doc_id", "size", "rows", "whole", "number")))
    open_ = units.filter(F.col("part") > EXACT).select("number", "units", "size", (F.col("part") * F.col("size")).alias("words"), "unit")
    closed = units.filter(F.col("part") <= EXACT).select("unit", F.lit(0).alias("extra"))
    found = pivotal_rounding(open_, seed).union(closed).select("unit.*", (F.col("unit.whole") + F.col("extra")).alias("all"))
    # One row for each row of the documents; of seven copies of three rows, the first row gets three.
    found = (found.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(ROWS_AT_ONCE).cast("long"))))
             .withColumn("row", F.explode(F.sequence(F.col("start"), F.least(F.col("rows"), F.col("start") + ROWS_AT_ONCE) - 1))))
    copies = F.floor(F.col("all") / F.col("rows")) + (F.col("row") < F.col("all") % F.col("rows")).cast("int")
    return found.withColumn("copies", copies).join(targets.drop("units"), "number").select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the folder's whole ``documents`` table."""
    return mix_documents(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
