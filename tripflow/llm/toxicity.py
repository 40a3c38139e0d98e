"""Toxicity scores from subword embeddings.

Each character n-gram has a short vector. A text is the mean of its n-grams'
vectors, which a linear softmax turns into the chance of each label. Vectors
and softmax are trained together. A misspelt word shares most n-grams with the
word it stands for, so it scores alike without ever having been seen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.grams import BUCKETS, Bags, labelled_sample, mean_weight
from tripflow.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 6000
DIMENSIONS = 8
EPOCHS = 6
BATCH = 64
RATE = 2.0
TOXIC_FROM = 0.3


def fit(texts: list[str | None], labels: list[int], seed: int = 0) -> tuple[np.ndarray, float]:
    """Weight of each n-gram bucket and bias, for the log-odds of label 1.

    The softmax is linear in the mean vector, so after training each bucket's
    vector folds into one number.
    """
    rng = np.random.default_rng(seed)
    if not texts:
        return np.zeros(BUCKETS), 0.0
    bags, truth = Bags(texts), np.array(labels, np.int64)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.log(np.bincount(truth, minlength=2) + 1.0)
    speed = np.full(BUCKETS, 1e-8, np.float32), np.full(softmax.shape, 1e-8, np.float32), np.full(2, 1e-8)
    for _ in range(EPOCHS):
        order = rng.permutation(len(truth))
        for k in range(0, len(order), BATCH):
            rows = order[k:k + BATCH]
            bucket, share, at = bags.batch(rows)
            parts = vectors[bucket] * share[:, None]
            mean = np.stack([np.bincount(at, part, len(rows)) for part in parts.T], axis=1)
            odds = np.exp((z := mean @ softmax + bias) - z.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True) - np.eye(2)[truth[rows]]
            # The errors of two labels are opposite, so one sum for each bucket gives its whole gradient.
            slope = np.bincount(bucket, share * error[at, 1], BUCKETS)
            used = np.flatnonzero(slope)
            slopes = np.outer(slope[used], softmax[:, 1] - softmax[:, 0])
            speed[0][used] += (slopes ** 2).mean(axis=1)
            vectors[used] -= RATE * slopes / np.sqrt(speed[0][used])[:, None]
            for value, slope, total in ((softmax, mean.T @ error / len(rows), speed[1]), (bias, error.mean(axis=0), speed[2])):
                total += slope ** 2
                value -= 0.1 * slope / np.sqrt(total)
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def held_out(key: Column | str = "doc_id") -> Column:
    """A fixed quarter of the documents whose labels are never learnt."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Texts without words score
    as the average text. Repeated rows score alike. Without any labels every
    document scores one half.
    """
    known = labels.filter(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = labelled_sample(docs, known, rows).collect()
    weights, bias = fit([r.text for r in sample], [r.label for r in sample])
    score = 1 / (1 + F.exp(-(mean_weight(weights)("text") + bias)))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the folder's whole ``documents`` table after fitting on its ``labels``."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
