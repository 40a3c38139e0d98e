"""Keep one row per key, chosen by an ordering.

``row_number() = 1`` over a window lets Spark insert a partial group limit
before the shuffle, so every map task forwards at most one row per key. A key
holding a large share of the rows (many copies of one trip) therefore never
lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def tie_breakers(df: DataFrame, used: list[str]) -> list[Column]:
    """Ascending, NULL-last order over every column not in ``used``.

    Appended to an ordering so the kept row does not depend on task timing.
    """
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in used]
