"""Hard negatives for contrastive training: rows of another label that score almost like a true match.

For each anchor, the best rows of its own label are its positives. For each
positive, the best rows of other labels are wanted whose scores lie within a
band below the positive's. Scores are inner products of vectors rounded to
whole numbers, so they are exact and ties are real.

Anchors of similar direction form clusters. A cluster sorts the candidates once
by the highest score that any of its members could reach with them, which
follows from the candidate's length and its angle to the cluster. All members
walk down this shared list, and each stops where no later candidate can enter
its result. Candidates are dealt into blocks of bounded size; each block keeps
lists of its own, and the results of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import materialise, whole_groups, with_row_id

SCALE = 256
#: Rows with a larger component, after scaling, take no part: their scores would not be exact.
LARGEST = 1 << 18
BLOCK_ROWS = 1 << 16
#: The clusters are fitted on this many anchors at most; all anchors are assigned to them.
FIT_ANCHORS = 4096
MEMBERS = 512
#: Candidates between two looks at the end of a walk.
STEP = 1024
NONE = np.iinfo(np.int64).min


def vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    flat = rows.column("vector").combine_chunks() if isinstance(rows, pa.Table) else rows.column("vector")
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1).astype(float)


def directions(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def cluster_centres(x: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Mean directions of about as many clusters as each has members."""
    x = directions(x)
    centres = x[:max(1, int(len(x) ** 0.5))]
    for _ in range(rounds):
        nearest = np.argmax(x @ centres.T, axis=1)
        centres = directions(np.stack([x[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)]))
    return centres


class Candidates:
    """One block of rows to search."""

    def __init__(self, rows: pa.Table):
        self.vectors = vectors(rows)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.row, self.label, self.vec_id = (rows.column(c).to_numpy() for c in ("row", "label", "vec_id"))
        # Equal scores go by id: an earlier place adds more to the score's key.
        self.by_place = np.lexsort((self.row, self.vec_id))[::-1]
        self.place = np.empty(len(self.row), np.int64)
        self.place[self.by_place] = np.arange(len(self.row))

    def shared_list(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Candidates by descending upper bound of their score with any member of length 1, and the bounds."""
        centre = directions(directions(members).sum(axis=0, keepdims=True))[0]
        spread = np.arccos(np.clip(directions(members) @ centre, -1, 1)).max()
        angle = np.arccos(np.clip(directions(self.vectors) @ centre, -1, 1))
        bound = self.lengths * (np.cos(np.maximum(0, angle - spread)) + 1e-6)
        order = np.argsort(-bound, kind="stable")
        return order, bound[order]

    def best(self, members: np.ndarray, row: np.ndarray, label: np.ndarray, same: bool, least: np.ndarray, most: np.ndarray, k: int) -> np.ndarray:
        """For each member and each of its score bands, the keys of its ``k`` best candidates; ``NONE`` where there are fewer.

        ``same`` tells whether candidates share the member's label or must
        have another. ``least`` and ``most`` hold one column for each band.
        """
        n, (count, bands) = len(self.row), least.shape
        keys = np.full((count, bands, k), NONE)
        order, bound = self.shared_list(members)
        lengths, active = np.linalg.norm(members, axis=1), np.arange(count)
        for start in range(0, n, STEP):
            last = keys[active, :, -1]
            needed = np.where(least[active] > most[active], np.inf, np.where(last == NONE, least[active], last // n)).min(axis=1)
            active = active[lengths[active] * bound[start] >= needed]
            if len(active) == 0:
                break
            at = order[start:start + STEP]
            scores = (members[active] @ self.vectors[at].T).astype(np.int64)
            fits = ((self.label[at] == label[active, None]) == same) & (self.row[at] != row[active, None])
            new = scores * n + self.place[at]
            for band in range(bands):
                own = keys[active, band]
                i, j = np.nonzero(fits & (scores >= least[active, band, None]) & (scores <= most[active, band, None]) & (new > own[:, -1:]))
                if len(i):
                    who = np.r_[np.repeat(np.arange(len(active)), k), i]
                    value = np.r_[own.ravel(), new[i, j]]
                    by = np.lexsort((value, who))[::-1]  # last member first, best first
                    first = np.searchsorted(-who[by], -np.arange(len(active)))
                    keys[active, band] = value[by[first[:, None] + np.arange(k)]]
        return keys


FOUND = "anchor_row long, anchor_id long, positive int, positive_id long, positive_score long, row long, vec_id long, score long"
FOUND_NAMES = [field.split()[0] for field in FOUND.split(", ")]


def _search(k: int, low: int, high: int):
    """The best candidates of each block: positives for anchors that have none yet, else negatives for each positive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for table in whole_groups(batches, ["block", "cluster"]):
            cluster, number = (table.column(c).to_numpy() for c in ("cluster", "block"))
            edges = np.flatnonzero(np.r_[True, (cluster[1:] != cluster[:-1]) | (number[1:] != number[:-1]), True])
            for start, stop in zip(edges[:-1], edges[1:]):
                rows = table.slice(start, stop - start)
                if cluster[start] < 0:  # the candidates stand before all anchors
                    block, current = Candidates(rows), number[start]
                elif block is not None and current == number[start]:
                    for at in range(0, rows.num_rows, MEMBERS):
                        yield from _answers(block, rows.slice(at, MEMBERS), k, low, high)
    return run


def _answers(block: Candidates, anchors: pa.Table, k: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    row, label, anchor_id = (anchors.column(c).to_numpy() for c in ("row", "label", "vec_id"))
    positives = anchors.column("positives").to_pylist()
    same = positives[0] is None
    count = 1 if same else max(map(len, positives))
    ids, scores = np.zeros((2, len(row), count), np.int64)
    least, most = np.full((len(row), count), NONE if same else 1), np.full((len(row), count), np.iinfo(np.int64).max if same else 0)
    for i, own in enumerate(positives):
        for j, p in enumerate(own or ()):
            ids[i, j], scores[i, j] = p["vec_id"], p["score"]
            least[i, j], most[i, j] = -(-low * p["score"] // 100), high * p["score"] // 100
    keys = block.best(vectors(anchors), row, label, same, least, most, k)
    i, j, which = np.nonzero(keys != NONE)
    if len(i):
        n = len(block.row)
        score, place = np.divmod(keys[i, j, which], n)
        at = block.by_place[place]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            row[i], anchor_id[i], j.astype(np.int32), ids[i, j], scores[i, j], block.row[at], block.vec_id[at], score)], names=FOUND_NAMES)


def _in_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, k: int, low: int = 0, high: int = 0) -> DataFrame:
    """Search every block of ``rows`` for all ``anchors``."""
    columns = ["block", "cluster", "row", "vec_id", "label", "vector", "positives"]
    kind = "array<struct<score:bigint,vec_id:bigint>>"
    candidates = rows.withColumns({"block": F.pmod(F.xxhash64("row"), F.lit(blocks)), "cluster": F.lit(-1).cast("long"), "positives": F.lit(None).cast(kind)})
    asked = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    both = candidates.select(*columns).union(asked.select(*columns)).repartition(blocks, "block").sortWithinPartitions("block", "cluster")
    return both.mapInArrow(_search(k, low, high), FOUND)


def _first(found: DataFrame, k: int, *group: str) -> DataFrame:
    """The ``k`` best of each group over all blocks, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def whole_numbers(vector: Column) -> Column:
    """Components times ``SCALE``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and each of its positives.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``. The positives of an
    anchor are the best other rows of its label. A negative's score lies
    between ``low`` and ``high`` per cent of the positive's. Equal scores go by
    the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part where the id, label, vector or a component is missing,
    infinite, not a number or beyond ``LARGEST``. Shorter vectors are filled up
    with zeros. Repeated rows are rows of their own. Anchors without a positive
    or a fitting negative have no row, nor has an empty table. Other columns are
    ignored.
    """
    vector = F.col("embedding")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / SCALE))
    rows = with_row_id(rows.filter(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_numbers(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "row")
    rows = materialise(rows, "vectors")
    count, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size or 0) - F.size("vector"))))
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // BLOCK_ROWS))

    anchors = rows.filter("is_anchor")
    sample = anchors.orderBy(F.xxhash64("vec_id"), "row").limit(FIT_ANCHORS).select("vector").toPandas()["vector"]
    centres = cluster_centres(np.stack(sample).astype(float)) if len(sample) and size else np.zeros((1, size or 0))

    @F.arrow_udf("long")
    def nearest(vector: pa.Array) -> pa.Array:
        return pa.array(np.argmax(vectors(pa.RecordBatch.from_arrays([vector], names=["vector"])) @ centres.T, axis=1))

    anchors = materialise(anchors.withColumns({"cluster": nearest("vector"), "positives": F.lit(None).cast("array<struct<score:bigint,vec_id:bigint>>")}), "anchors")
    best = _first(_in_blocks(rows, anchors, blocks, positives), positives, "anchor_row")
    own = best.groupBy(F.col("anchor_row").alias("row")).agg(F.sort_array(F.collect_list(F.struct("rank", "score", "vec_id"))).alias("ranked"))
    anchors = anchors.drop("positives").join(own, "row").withColumn(
        "positives", F.transform("ranked", lambda p: F.struct(p["score"].alias("score"), p["vec_id"].alias("vec_id"))))
    found = _first(_in_blocks(rows, materialise(anchors, "anchors"), blocks, negatives, low, high), negatives, "anchor_row", "positive")
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
