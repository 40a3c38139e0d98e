"""Character n-grams of words, hashed into buckets, and models that average over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

SIZES = (3, 4, 5)
BITS = 17
BUCKETS = 1 << BITS


def gram_buckets(text: str | None) -> np.ndarray:
    """Bucket of each 3- to 5-gram (UTF-8 bytes, lower case) that lies within a word and its borders."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8).astype(np.uint32)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    data[space] = 32
    out, value, inside = [], data, ~space
    for n in range(2, max(SIZES) + 1):
        value = value[:-1] * np.uint32(0x01000193) + data[n - 1:]
        if n > 2:  # all but the first and the last byte belong to one word
            clear = inside[1:len(inside) - 1] if n == 3 else clear[:-1] & inside[n - 2:-1]
        if n in SIZES:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1)
            out.append((mixed >> np.uint32(32 - BITS))[clear])
    return np.concatenate(out)


def mean_weight(weights: np.ndarray):
    """Arrow function: the mean of ``weights`` over the n-grams of each text; 0 without any."""
    def score(text: pa.Array) -> pa.Array:
        out = np.zeros(len(text))
        for k, value in enumerate(text):
            found = gram_buckets(value.as_py())
            if len(found):
                out[k] = weights[found].mean()
        return pa.array(out)

    return F.arrow_udf(score, DoubleType())


class Bags:
    """Texts as shares of their n-gram buckets, in one flat list."""

    def __init__(self, texts: list[str | None]):
        rows = [np.unique(gram_buckets(t), return_counts=True) for t in texts]
        self.size = np.array([len(b) for b, _ in rows])
        self.start = np.r_[0, np.cumsum(self.size)]
        self.bucket = np.concatenate([b for b, _ in rows] or [np.empty(0, np.uint32)])
        self.share = np.concatenate([c / c.sum() for _, c in rows if len(c)] or [np.empty(0)]).astype(np.float32)

    def batch(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets, shares and position in ``rows`` of each entry of some texts."""
        at = np.concatenate([np.arange(self.start[r], self.start[r + 1]) for r in rows])
        return self.bucket[at], self.share[at], np.repeat(np.arange(len(rows)), self.size[rows])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, the same ones in every run.

    A document labelled more than once counts with its highest label. Of rows
    with the same ``doc_id``, only the first text in alphabetical order counts.
    """
    picked = (labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label"))
