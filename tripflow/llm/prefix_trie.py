"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node, below the sequence without
its last turn; the root has no turn. A node's members are the conversations
that start with it. Totals over subtrees are computed by time-forward
processing: nodes are sorted by reverse level order, and each passes its totals
to its parent through a priority queue that spills to disk.

Nodes fall into tiers by their number of members: up to ``TIER`` members, up to
``TIER`` squared, and so on. Within a tier, a shard is a node whose parent is in
a higher tier, with all nodes below it. So a shard never holds more than
``TIER`` nodes of one level, however common an opening is. Tiers are processed
from the lowest up; each hands the totals of its shard roots to the next one.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import materialise, slices

TIER = 4096
#: Messages that a queue keeps in memory.
QUEUE_SIZE = 200_000
ROOT = xxhash.xxh3_128_digest(b"")


class SpillingQueue:
    """Smallest item first. Items beyond ``limit`` wait in sorted runs on disk."""

    def __init__(self, limit: int = QUEUE_SIZE):
        self.limit, self.heap = limit, []
        self.runs: list[Iterator] = []
        self.heads: list[tuple] = []  # next item of each run, with the run's number

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self.runs.append(self._spilled(sorted(self.heap)))
            self.heap = []
            self._advance(len(self.runs) - 1)

    @staticmethod
    def _spilled(items: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for item in items:
            pickle.dump(item, file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(len(items)):
                    yield pickle.load(file)
        return read()

    def _advance(self, run: int) -> None:
        item = next(self.runs[run], None)
        if item is not None:
            heapq.heappush(self.heads, (item, run))

    def pop_key(self, key: tuple) -> Iterator[tuple]:
        """Remove and return the items that start with ``key``, which no item may precede."""
        size = len(key)
        while self.heap and self.heap[0][:size] == key:
            yield heapq.heappop(self.heap)
        while self.heads and self.heads[0][0][:size] == key:
            item, run = heapq.heappop(self.heads)
            self._advance(run)
            yield item


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes on the path of each conversation, the root first, from its sorted turns.

    A node's name hashes its parent's name and its last turn.
    """
    conversation, node, depth = None, ROOT, 0
    for batch in slices(batches):
        rows = []
        for conv, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_hash", "bytes"))):
            if conv != conversation:
                conversation, node, depth = conv, ROOT, 0
                rows.append((conv, ROOT, None, 0, 0))
            if turn is not None:
                parent, node, depth = node, xxhash.xxh3_128_digest(node + turn), depth + 1
                rows.append((conv, node, parent, depth, size))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()))],
                                             names=["conv_id", "node", "parent", "depth", "bytes"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``node``, ``parent``, ``depth`` and ``bytes`` (of the last text) of every node that a conversation passes.

    Only hashes of the turns are shuffled, not their texts.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    hashed = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", hashed.alias("turn_hash"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        none = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]]
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), *none))
    rows = rows.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "turn_hash")
    return rows.select("conv_id", "turn_hash", "bytes").mapInArrow(_paths, "conv_id long, node binary, parent binary, depth long, bytes long")


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row for each node: its smallest member ``conv_id``, the parent's, ``n_convs``, its tier and its ``shard``."""
    # Written first, so that Spark can split the paths of a common opening over several tasks of the join.
    members = materialise(paths.groupBy("node").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("owner")), "members")
    tier = sum(((F.col("n_convs") >= TIER ** k).cast("int") for k in range(1, 6)), F.lit(0))
    path = Window.partitionBy("conv_id").orderBy("depth")
    enters = F.when(F.lag("tier").over(path).eqNullSafe(F.col("tier")), None).otherwise(F.col("node"))
    return (paths.join(members, "node").withColumn("tier", tier)
            .withColumns({"parent_conv_id": F.lag("owner").over(path), "enters": enters})
            .withColumn("shard", F.last("enters", ignorenulls=True).over(path.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .filter("conv_id = owner").drop("owner", "enters"))


PASSED = "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, is_top boolean"
FIELDS = [field.split()[0] for field in PASSED.split(", ")]


def _subtree_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the totals of nodes that arrive deepest first, and send them forward to their parents."""
    queue = SpillingQueue()
    for batch in slices(batches):
        rows = []
        for row in zip(*(batch.column(c).to_pylist() for c in FIELDS)):
            node, parent, conv, depth, parent_conv, n_convs, children, leaves, saved, is_top = row
            for _, _, more_leaves, more_saved in queue.pop_key((-depth, node)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            if not is_top:
                queue.push((1 - depth, parent, leaves, saved))
            rows.append((node, parent, conv, depth, parent_conv, n_convs, children, leaves, saved, is_top))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), batch.schema)], names=FIELDS)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie with their totals, from ``conversation_paths`` read back from files.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` the
    parent's. ``n_leaves`` counts the childless nodes in the subtree,
    ``saved_tokens`` adds up, over the subtree, the bytes of each node's last
    text for every member but one. ``node`` names the node.
    """
    nodes = materialise(trie_nodes(paths), "nodes")
    own = (F.col("n_convs") - 1) * F.col("bytes")
    done: list[DataFrame] = []
    for tier in range((nodes.agg(F.max("tier")).first()[0] or 0) + 1):
        rows = nodes.filter(F.col("tier") == tier)
        if done:
            tops = reduce(DataFrame.union, done).filter("is_top")
            handed = tops.groupBy(F.col("parent").alias("node")).agg(
                F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
            rows = rows.join(handed, "node", "left")
        else:
            rows = rows.withColumns(dict.fromkeys(("children", "leaves", "saved"), F.lit(0)))
        children, leaves, saved = (F.coalesce(c, F.lit(0)).cast("long") for c in ("children", "leaves", "saved"))
        rows = rows.select(*FIELDS[:6], "shard", children.alias("n_children"), leaves.alias("n_leaves"), (own + saved).alias("saved_tokens"),
                           (F.col("shard") == F.col("node")).alias("is_top"))
        rows = rows.repartition("shard").sortWithinPartitions(F.col("depth").desc(), "node").select(*FIELDS)
        done.append(materialise(rows.mapInArrow(_subtree_totals, PASSED), "totals"))
    return reduce(DataFrame.union, done).drop("parent", "is_top")


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the sorted ids of each node, joined by commas, without holding them together."""
    current, digest = None, None
    for batch in slices(batches):
        done = []
        for node, rows in groupby(zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()), lambda r: r[0]):
            text = ",".join(str(conv) for _, conv in rows).encode()
            if node == current:
                digest.update(b"," + text)
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(text)
        if done:
            yield _named(done)
    if current is not None:
        yield _named([(current, digest.hexdigest())])


def _named(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests)], names=["node", "ends_sha256"])


def path_ends(paths: DataFrame) -> DataFrame:
    """``node`` and ``conv_id`` of the last node of each conversation."""
    return paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node", "conv_id")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), one row for each node.

    See ``prefix_trie`` for the columns. ``ends_sha256`` is a checksum of the
    ids of the conversations that end at the node. ``conversations`` may add ids
    without turns; these are members of the root alone.

    Turns are ordered by number, those without one first, and turns of equal
    number by a hash of their content. A missing role or text counts as empty.
    Repeated rows are turns of their own. Turns without a conversation are left
    out. An empty table has no nodes. Other columns are ignored.
    """
    paths = materialise(conversation_paths(turns, conversations), "paths")
    ends = path_ends(paths).repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hashed_ends, "node binary, ends_sha256 string")
    return prefix_trie(paths).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
