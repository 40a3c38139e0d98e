"""Quality rules judged per document and per host.

Each document is measured and tested against layout rules. A document that
fails a hard rule is rejected. Soft failures alone prove little, so they are
judged with the host: failures are summed per host, each host's rate is shrunk
towards the corpus with a beta prior fitted to all hosts, and the rate decides
how many soft failures the host's documents may have: two at a good host, none
at a bad one. Documents that fail no rule always stay.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripflow.llm.shingles import VISIBLE, hashes_of_spans, rolling, word_spans
from tripflow.llm.tables import materialise
from tripflow.sources.tables import read_table

REPEAT_WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
HEAD_BYTES = np.array([b & 0xC0 != 0x80 for b in range(256)])  # not a continuation byte of UTF-8
WORD = re.compile("[^\x20\x09-\x0D]")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

#: Below the first shrunk rate of failing documents, a host's documents may fail two soft rules; below the second, one.
GOOD_HOST, BAD_HOST = 0.2, 0.5
#: The prior counts as this many documents at most.
MOST_WEIGHT = 1000.0


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; all 0 for an empty or missing one.

    ``n_repeat_words`` counts the words inside any 8-word window that occurs
    at least twice in the text, the first occurrence included.
    """
    if not text:
        return (0,) * len(MEASURES)
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = word_spans(data, VISIBLE)
    repeated = 0
    if len(starts) > REPEAT_WINDOW:
        windows = rolling(hashes_of_spans(data, starts, ends), REPEAT_WINDOW)
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        at = np.flatnonzero(times[which] > 1)
        if len(at):
            depth = np.zeros(len(starts) + 1, np.int64)
            depth[at] += 1
            depth[at + REPEAT_WINDOW] -= 1
            repeated = int(np.count_nonzero(np.cumsum(depth)))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    visible = VISIBLE[data]
    return (len(starts), int(np.count_nonzero(visible & HEAD_BYTES[data])), int(np.count_nonzero(SYMBOLS[data])),
            len(lines) - len(set(lines)), repeated, len(lines))


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    """The ``MEASURES`` of each text as a struct."""
    rows = np.array([measure(t.as_py()) for t in text], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], MEASURES)


#: Spark may repeat a deterministic function for every field that a filter reads; this one runs once for each text.
measures = measures.asNondeterministic()


def host_of(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def base_failed() -> Column:
    """Too short, or over 30 % of the words inside repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def failed() -> Column:
    """Fails any rule, hard or soft."""
    return base_failed() | (soft_failures() > 0)


def soft_failures() -> Column:
    """Number of soft rules that a measured document fails."""
    words = F.greatest("n_words", F.lit(1))
    return sum((rule.cast("int") for rule in (
        F.col("n_symbols") > 0.1 * words,
        F.col("n_dup_lines") > 0.3 * F.col("n_lines"),
        F.col("word_chars") > 15 * words,
        F.col("word_chars") < 2 * words,
    )), F.lit(0))


def host_verdicts(judged: DataFrame) -> DataFrame:
    """``host``, ``host_docs``, ``host_failures`` and the shrunk ``host_rate`` of each host.

    ``judged`` has ``host`` and the boolean ``failed``. The prior's mean and
    weight come from the mean and spread of the hosts' own rates (method of
    moments), so a host with few documents is judged mostly by the corpus.
    """
    hosts = materialise(judged.groupBy("host").agg(
        F.count("*").alias("host_docs"), F.sum(F.col("failed").cast("long")).alias("host_failures")), "hosts")
    rate = F.col("host_failures") / F.col("host_docs")
    mean, spread, share = hosts.agg(
        F.sum("host_failures") / F.sum("host_docs"), F.var_pop(rate), F.avg(1 / F.col("host_docs"))).first()
    noise = (mean or 0.0) * (1 - (mean or 0.0))
    between = (spread or 0.0) - noise * (share or 0.0)  # spread of the hosts beyond the noise of counting
    weight = min(MOST_WEIGHT, max(1.0, noise / between - 1)) if between > 0 else MOST_WEIGHT
    return hosts.withColumn("host_rate", (F.col("host_failures") + (mean or 0.0) * weight) / (F.col("host_docs") + weight))


def verdict() -> Column:
    """Kept, from the columns of a measured document beside its host's rate."""
    allowed = F.when(F.col("host_rate") < GOOD_HOST, 2).when(F.col("host_rate") < BAD_HOST, 1).otherwise(0)
    return ~base_failed() & (soft_failures() <= allowed)


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures, ``base_failed``, host rate and ``kept`` of every document.

    Repeated rows are judged each on its own; a missing text has no words and
    fails; documents without a host share one unnamed host; an empty table
    gives an empty result. Columns beside ``doc_id``, ``text`` and the host
    column are ignored.
    """
    rows = materialise(docs.select("doc_id", host_of(host).alias("host"), measures("text").alias("m"))
                       .select("doc_id", "host", "m.*"), "measures")
    hosts = host_verdicts(rows.select("host", failed().alias("failed")))
    return rows.join(hosts, "host").select(
        "doc_id", *MEASURES[:5], base_failed().alias("base_failed"), verdict().alias("kept"),
        "host", "host_docs", "host_rate")


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns.

    See ``judge_documents``; missing and empty texts go. Texts are measured for
    the hosts and again for the verdicts, which is cheaper than to store them.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), host_of(host).alias("host"), measures("text").alias("m"))
    hosts = host_verdicts(rows.select("host", "m.*").select("host", failed().alias("failed")))
    return rows.select("row", "host", "m.*").join(hosts, "host").filter(verdict()).select("row.*")


def host_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents of the folder's ``documents`` table."""
    return judge_documents(read_table(spark, folder, "documents"))
