"""Languages of web pages, from their text and from what surrounds it.

The text gives a likelihood for each language. The language that the markup
declares and the suffix of the address are further evidence; how far each can
be trusted is counted over all pages. The pages of a host give a prior, which
leans on the prior of the host's domain where the host has few pages, and that
in turn on all pages. Bayes' rule joins them. A page never counts towards its
own prior.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tripflow.llm.grams import BUCKETS, gram_buckets, labelled_sample
from tripflow.llm.tables import materialise
from tripflow.sources.tables import read_table

#: Texts of known language that the likelihoods are fitted on, at most.
TRAINING_ROWS = 4000
#: Neighbouring n-grams repeat each other, so a text counts as this many at most.
MOST_EVIDENCE = 60
#: Pages that a wider prior is worth beside a host's or a domain's own.
PRIOR_PAGES = 5.0


def fit(texts: list[str | None], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages in order, and the log-probability of each n-gram bucket in each."""
    names = sorted(set(languages))
    counts = np.full((BUCKETS, len(names)), 0.1)
    for text, language in zip(texts, languages):
        counts[:, names.index(language)] += np.bincount(gram_buckets(text), minlength=BUCKETS)
    return names, np.log(counts / counts.sum(axis=0))


def text_likelihoods(log_chances: np.ndarray):
    """Arrow function: log-likelihood of each language for each text, all 0 without words."""
    def score(text: pa.Array) -> pa.Array:
        rows = []
        for value in text:
            found = gram_buckets(value.as_py())
            rows.append(log_chances[found].mean(axis=0) * min(len(found), MOST_EVIDENCE) if len(found) else np.zeros(log_chances.shape[1]))
        return pa.array([r.tolist() for r in rows], pa.list_(pa.float64()))

    return F.arrow_udf(score, ArrayType(DoubleType()))


def visible_text(html: str) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>|&[A-Za-z#0-9]+;", " ")


def added(*logs: Column) -> Column:
    out = logs[0]
    for other in logs[1:]:
        out = F.zip_with(out, other, lambda a, b: a + b)
    return out


def chances(log: Column) -> Column:
    """Log-weights as probabilities that sum to 1."""
    raised = F.transform(log, lambda x: F.exp(x - F.array_max(log)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def page_languages(pages: DataFrame, documents: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``page_id``, ``language``, its ``probability``, and what the text and the markup alone say.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``documents`` has texts of
    known ``lang``. Missing pieces of evidence say nothing: a page without text,
    markup or address gets the language of most pages. Pages without an address
    share one unnamed host. Repeated rows are judged each on its own. Without any
    text of known language all languages are NULL.
    """
    known = documents.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(documents, known, rows).collect()
    names, log_chances = fit([r.text for r in sample], [r.label for r in sample])
    if not names:
        nothing = F.lit(None).cast("string")
        return pages.select("page_id", nothing.alias("language"), F.lit(None).cast("double").alias("probability"),
                            nothing.alias("text_language"), nothing.alias("declared"))

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    labels = F.split(host, r"\.")
    place = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([A-Za-z]{2})(?:[/?#]|$)", 1)
    facts = materialise(pages.select(
        "page_id", host.alias("host"), F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("domain"),
        F.coalesce(F.concat_ws("/", F.element_at(labels, -1), F.lower(place)), F.lit("")).alias("suffix"),
        F.coalesce(F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([A-Za-z]+)""", 1)), F.lit("")).alias("declared"),
        text_likelihoods(log_chances)(visible_text("html")).alias("text_log")), "page_facts")

    def sums(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
        """Expected pages of each language for each ``key``."""
        return df.groupBy(key).agg(F.array(*(F.sum(F.col(value)[k]) for k in range(len(names)))).alias(name))

    judged = facts.withColumn("by_text", chances(F.col("text_log")))
    for clue in ("declared", "suffix"):
        counts = materialise(sums(judged, clue, "by_text", "seen"), f"{clue}_counts")
        total = counts.agg(F.count("*"), *(F.sum(F.col("seen")[k]) for k in range(len(names)))).first()
        trust = F.array(*(F.log((F.col("seen")[k] + 1) / ((total[k + 1] or 0.0) + total[0])) for k in range(len(names))))
        silent = F.array(*[F.lit(0.0)] * len(names))
        judged = judged.join(counts.select(clue, F.when(F.col(clue) == "", silent).otherwise(trust).alias(f"{clue}_log")), clue)
    judged = materialise(judged.select("page_id", "host", "domain", "declared", "text_log",
                                       added(F.col("text_log"), F.col("declared_log"), F.col("suffix_log")).alias("log"))
                         .withColumn("own", chances(F.col("log"))), "page_evidence")

    everywhere = judged.agg(F.count("*"), *(F.sum(F.col("own")[k]) for k in range(len(names)))).first()
    prior = F.array(*(F.lit(((everywhere[k + 1] or 0.0) + 1) / (everywhere[0] + len(names))) for k in range(len(names))))
    for level in ("domain", "host"):
        counts = materialise(sums(judged, level, "own", f"{level}_sums"), f"{level}_counts")
        judged = judged.join(counts, level)
        others = F.zip_with(f"{level}_sums", "own", lambda a, b: F.greatest(a - b, F.lit(0.0)))
        size = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
        judged = judged.withColumn(f"{level}_prior", F.zip_with(others, prior, lambda n, p: (n + PRIOR_PAGES * p) / (size + PRIOR_PAGES)))
        prior = F.col(f"{level}_prior")
    joined = judged.withColumn("joined", chances(added(F.col("log"), F.transform(prior, lambda p: F.log(p)))))

    def best(values: str) -> Column:
        return F.element_at(F.array(*map(F.lit, names)), F.array_position(values, F.array_max(values)).cast("int"))

    said = F.when(F.array_max("text_log") != F.array_min("text_log"), best("text_log"))
    return joined.select("page_id", best("joined").alias("language"), F.array_max("joined").alias("probability"),
                         said.alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"))


def page_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the folder's whole ``pages`` table, with ``documents`` as texts of known language."""
    return page_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))
