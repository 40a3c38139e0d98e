"""Dialogues rendered once for each participant, for chat training.

In each rendering one participant is the assistant and all others are named
users. Masks mark the assistant's own words, the only ones to learn from. A
rendering has one row for each turn, with its place in the whole dialogue, so
a dialogue may be of any length. All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.sources.tables import read_table

#: Lengths are first summed over blocks of this many turn numbers, so that no task needs all turns of a long dialogue.
BLOCK_TURNS = 64
START, END = "<|im_start|>", "<|im_end|>\n"


def _header(speaker: Column, perspective: Column) -> Column:
    name = F.regexp_replace(speaker, r"[^\p{L}\p{N}_.-]", "_")
    return F.concat(F.lit(START), F.when(speaker == perspective, "assistant").when(speaker == "system", "system")
                    .otherwise(F.concat(F.lit("user name="), name)), F.lit("\n"))


def _rendered_length(perspective: Column) -> Column:
    return (F.length(_header(F.col("speaker"), perspective)) + F.length("said") + len(END)).cast("long")


def _block_offsets(said: DataFrame) -> DataFrame:
    """``start`` of each block of turns in each participant's rendering of the conversation, and ``n_turns`` of the whole."""
    nobody = F.lit(None).cast("string")
    own = said.groupBy("conv_id", "block", "speaker").agg(
        F.count("*").alias("turns"), F.sum(_rendered_length(nobody)).alias("length"),
        F.sum(_rendered_length(F.col("speaker")) - _rendered_length(nobody)).alias("change"))
    blocks = own.groupBy("conv_id", "block").agg(F.sum("turns").alias("turns"), F.sum("length").alias("length"))
    people = own.filter("speaker != 'system'").select("conv_id", F.col("speaker").alias("perspective")).distinct()
    changes = own.select("conv_id", "block", F.col("speaker").alias("perspective"), "change")
    whole = Window.partitionBy("conv_id", "perspective")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.join(people, "conv_id").join(changes, ["conv_id", "block", "perspective"], "left")
            .select("conv_id", "block", "perspective", F.sum("turns").over(whole).alias("n_turns"),
                    F.coalesce(F.sum(F.col("length") + F.coalesce("change", F.lit(0))).over(before), F.lit(0)).alias("start")))


def speaker_perspectives(turns: DataFrame) -> DataFrame:
    """Each turn of each conversation, once for each participant who speaks anywhere in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``;
    other columns are ignored. The result has ``conv_id``, ``perspective``,
    ``n_turns`` of the conversation, ``turn``, the turn as ``rendered``, its
    ``offset`` in the dialogue, and ``mask``, the start and end in the dialogue
    of the assistant's words, NULL in turns of others. All places are code
    points. The dialogue is ``rendered`` in the order of ``offset``.

    Turns stand in the order of their number, then speaker and text. A turn that
    was delivered twice counts once. The speaker ``system`` gives instructions
    and takes no perspective. A missing speaker is ``unknown``, a missing text
    is empty. Turns without a conversation or a number have no neighbours and
    are dialogues of their own. Turn marks inside a text are broken up by a
    space, so no text can end its own turn.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |")
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), text.alias("said")).distinct()
    alone = F.col("conv_id").isNull() | F.col("turn").isNull()
    single = said.filter(alone & (F.col("speaker") != "system")).select(
        "*", F.col("speaker").alias("perspective"), F.lit(1).cast("long").alias("n_turns"), F.lit(0).cast("long").alias("offset"))

    together = said.filter(~alone).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    before = (Window.partitionBy("conv_id", "block", "perspective").orderBy("turn", "speaker", "said")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = together.join(_block_offsets(together), ["conv_id", "block"]).withColumn(
        "offset", F.col("start") + F.coalesce(F.sum(_rendered_length(F.col("perspective"))).over(before), F.lit(0)))

    header = _header(F.col("speaker"), F.col("perspective"))
    start = F.col("offset") + F.length(header)
    mask = F.when(F.col("speaker") == F.col("perspective"), F.struct(start.alias("start"), (start + F.length("said")).alias("end")))
    return placed.select(*single.columns).union(single).select(
        "conv_id", "perspective", "n_turns", "turn", F.concat(header, "said", F.lit(END)).alias("rendered"), "offset", mask.alias("mask"))


def speaker_perspectives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Render the folder's whole ``conversations`` table."""
    return speaker_perspectives(read_table(spark, folder, "conversations"))
