"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import materialise


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group_id`` (the group's smallest node) for every node of ``links``.

    ``links`` has long columns ``a`` and ``b``. Each round hangs neighbours on
    the smallest node in reach, first the larger ones, then the smaller ones,
    until every group is a star; the number of rounds grows with the logarithm
    of the longest chain. A star's centre may hold many rows: minima are
    combined before the shuffle, and adaptive joins split the centre's rows.
    """
    edges = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "groups")
    seen = None
    while True:
        both = edges.filter("a > b").select("a", "b").union(edges.filter("a > b").select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialise(large, "groups")
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(nearest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(nearest).distinct())
        stars = materialise(small, "groups")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        edges, seen = stars, now
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("group_id"))
    loops = links.select(F.explode(F.array("a", "b")).alias("node"))
    return loops.distinct().join(nodes, "node", "left").select("node", F.coalesce("group_id", "node").alias("group_id"))
