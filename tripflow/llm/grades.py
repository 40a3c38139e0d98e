"""Expected grades of documents by ordinal regression.

Graded documents teach one weight for each hashed n-gram and one threshold
between each two neighbouring grades. A document's score is the mean weight of
its n-grams. The chance that its grade lies above a threshold is the logistic
function of the distance between the two, so all grades share their weights and
their order is kept.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.grams import BUCKETS, Bags, labelled_sample, mean_weight
from tripflow.sources.tables import read_table

#: Graded documents that the model is fitted on, at most.
TRAINING_ROWS = 6000
EPOCHS = 10
BATCH = 64
RATE = 4.0
#: Documents are kept when their chance of at least the wanted grade reaches this.
KEPT_FROM = 0.5


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(texts: list[str | None], grades: list[int], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the n-gram buckets and rising thresholds; grades count from 0."""
    bags, truth = Bags(texts), np.array(grades, np.int64)
    above = np.array([(truth > k).mean() for k in range(int(truth.max(initial=0)))])
    thresholds = np.log((1 - above + 1e-3) / (above + 1e-3))
    weights, speed, pace = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), np.full(len(thresholds), 1e-8)
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS if len(thresholds) else 0):
        order = rng.permutation(len(truth))
        for k in range(0, len(order), BATCH):
            rows = order[k:k + BATCH]
            bucket, share, at = bags.batch(rows)
            score = np.bincount(at, weights[bucket] * share, len(rows))
            below = logistic(np.concatenate([np.full((len(rows), 1), -50), thresholds - score[:, None], np.full((len(rows), 1), 50)], axis=1))
            own = np.arange(len(rows)), truth[rows]
            high, low = below[:, 1:][own], below[:, :-1][own]
            slope = np.bincount(bucket, share * (1 - high - low)[at], BUCKETS)
            used = np.flatnonzero(slope)
            speed[used] += slope[used] ** 2
            weights[used] -= RATE * slope[used] / np.sqrt(speed[used])
            chance = np.maximum(high - low, 1e-9)
            shift = (np.bincount(truth[rows], low * (1 - low) / chance, len(thresholds) + 1)[1:]
                     - np.bincount(truth[rows], high * (1 - high) / chance, len(thresholds) + 1)[:-1]) / len(rows)
            pace += shift ** 2
            thresholds = np.maximum.accumulate(thresholds - 0.1 * shift / np.sqrt(pace))
    return weights, thresholds


def expected_grades(docs: DataFrame, grades: DataFrame, wanted: int = 1, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` of a grade of ``wanted`` or more, and ``kept``.

    ``grades`` has ``doc_id`` and an integer ``grade`` from 0. Texts without
    words have the score 0. Repeated rows are graded alike. Where no grade
    reaches ``wanted``, the tail probability is 0.
    """
    sample = labelled_sample(docs, grades.select("doc_id", F.col("grade").alias("label")), rows).collect()
    weights, thresholds = fit([r.text for r in sample], [r.label for r in sample])
    scored = docs.select("doc_id", mean_weight(weights)("text").alias("score"))

    def above(k: int) -> Column:
        return 1 / (1 + F.exp(float(thresholds[k]) - F.col("score")))

    tail = above(wanted - 1) if 0 < wanted <= len(thresholds) else F.lit(float(wanted <= 0))
    return scored.select("doc_id", sum(map(above, range(len(thresholds))), F.lit(0.0)).alias("expected_grade"),
                         tail.alias("tail_probability")).withColumn("kept", F.col("tail_probability") >= KEPT_FROM)


def document_grades_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grade the folder's whole ``documents`` table.

    The grades come from ``labels``: 0 for poor documents, 1 for good but toxic
    ones, 2 for good ones.
    """
    labels = read_table(spark, folder, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return expected_grades(read_table(spark, folder, "documents"), labels.select("doc_id", grade.alias("grade")))
