"""Largest or smallest k rows with explicit tie-breakers.

``orderBy(...).limit(k)`` plans as a take-ordered: each task keeps its own
k best rows and only those reach the final merge, so no shuffle of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` (a complete ordering)."""
    return df.orderBy(*order).limit(k)


def sort_all(df: DataFrame, order: list[Column]) -> DataFrame:
    """All rows in ``order``."""
    return df.orderBy(*order)
