"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Copies (equal shingle sets) are first folded into one class, so a text that
occurs a million times is compared once. Classes that agree on a band of
MinHash values meet in a bucket. There, pairs are compared a few MinHash values
at a time, and a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a tolerance. Pairs that survive
are verified on their whole shingle sets. A pair counts in the first band that
it shares, so no pair is ever written out: a bucket reports, for each class,
its number of links and the group it belongs to. Buckets larger than
``BLOCK`` are compared block by block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tripflow.llm.groups import connected_groups
from tripflow.llm.shingles import MinHasher, shingle_set
from tripflow.llm.tables import broadcast_if_small, materialise, per_batch, temporary_tables, whole_groups, with_row_id
from tripflow.sources.tables import read_table

THRESHOLD = 0.8
#: A pair is dropped when its chance of reaching the threshold is below this.
TOLERANCE = 1e-5
BANDS, BAND_SIZE = 25, 5
HASHES = BANDS * BAND_SIZE
#: MinHash values compared between two looks at the posterior.
STEP = 25
#: Members of a bucket compared within one task; larger buckets are split.
BLOCK = 2048
PAIRS_AT_ONCE = 1 << 18
SETS_AT_ONCE = 256


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """For each look, the fewest equal MinHash values with which a pair stays.

    Under a uniform prior, the similarity after m equal values of n follows a
    beta distribution, whose upper tail at the threshold is a binomial sum.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold)**(n + 1 - k) for k in range(m + 1))

    return [next(m for m in range(n + 1) if chance(m, n) >= tolerance) for n in range(STEP, HASHES + 1, STEP)]


def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Digest, signature and shingle set in place of each text; nulls where a text has no shingle."""
    hasher = _hasher()
    rows = []
    for text in batch.column("text"):
        shingles = shingle_set(text.as_py())
        rows.append((xxhash.xxh3_128_digest(shingles.tobytes()), hasher.signature(shingles).astype(np.uint16).tobytes(),
                     shingles.tobytes()) if len(shingles) else (None, None, None))
    columns = list(zip(*rows)) or [(), (), ()]
    others = batch.drop_columns(["text"])
    return pa.RecordBatch.from_arrays([*others.columns, *(pa.array(c, pa.binary()) for c in columns)],
                                      names=[*others.schema.names, "digest", "signature", "shingles"])


_hashers: list[MinHasher] = []


def _hasher() -> MinHasher:
    if not _hashers:
        _hashers.append(MinHasher(HASHES))
    return _hashers[0]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Signatures as a matrix of one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, HASHES)


def bands(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each band of each signature: its bucket and the class."""
    keys = [xxhash.xxh3_64_intdigest(s[k:k + 2 * BAND_SIZE], k) for s in batch.column("signature").to_pylist()
            for k in range(0, 2 * HASHES, 2 * BAND_SIZE)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(keys, np.uint64).view(np.int64)),
         pa.array(np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows)),
         pa.array(np.repeat(batch.column("class_row").to_numpy(), BANDS))], names=["bucket", "band", "class_row"])


def candidate_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs to compare: rows of one block with each other, or of two blocks across."""
    key = np.stack([table.column(c).to_numpy() for c in ("bucket", "low", "high")])
    n = key.shape[1]
    starts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)])
    size = np.diff(np.r_[starts, n])
    end = np.repeat(starts + size, size)
    side = table.column("side").to_numpy()
    across = key[1] != key[2]
    lower = np.repeat(np.add.reduceat(side == key[1], starts), size)  # rows of the lower block stand first
    first = np.where(across, np.repeat(starts, size) + lower, np.arange(n) + 1)
    count = np.where(across & (side != key[1]), 0, end - first)
    done = np.r_[0, np.cumsum(count)]
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(done, done[row] + PAIRS_AT_ONCE, "right")) - 1)
        i = np.repeat(np.arange(row, stop), count[row:stop])
        j = np.arange(len(i)) - np.repeat(done[row:stop] - done[row], count[row:stop]) + first[i]
        if len(i):
            yield i, j
        row = stop


def likely_pairs(table: pa.Table, least: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidates that outlast all looks at their posterior and share no earlier band."""
    signatures = matrix(table.column("signature"))
    band = table.column("band").to_numpy()
    for i, j in candidate_pairs(table):
        equal = np.zeros(len(i), np.int64)
        for look, fewest in enumerate(least):
            part = slice(look * STEP, (look + 1) * STEP)
            equal += (signatures[i, part] == signatures[j, part]).sum(axis=1)
            stays = equal >= fewest
            i, j, equal = i[stays], j[stays], equal[stays]
        same = (signatures[i] == signatures[j]).reshape(-1, BANDS, BAND_SIZE).all(axis=2)
        new = same.argmax(axis=1) == band[i]
        if new.any():
            yield i[new], j[new]


def similar(i: np.ndarray, j: np.ndarray, sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each pair of sets reaches the threshold exactly. ``i`` is sorted."""
    rows, at = np.unique(np.concatenate([i, j]), return_inverse=True)
    own = [sets[r] for r in rows]
    size = np.array([len(s) for s in own])
    _, ids = np.unique(np.concatenate(own), return_inverse=True)
    ids = np.split(ids, np.cumsum(size)[:-1])
    seen = np.zeros(max(int(x.max()) for x in ids) + 1, bool)
    a, b = at[:len(i)], at[len(i):]
    shared = np.empty(len(i), np.int64)
    edges = np.r_[np.flatnonzero(np.r_[True, a[1:] != a[:-1]]), len(a)]
    for start, stop in zip(edges[:-1], edges[1:]):
        seen[ids[a[start]]] = True
        for k in range(start, stop, SETS_AT_ONCE):
            others = b[k:min(stop, k + SETS_AT_ONCE)]
            found = seen[np.concatenate([ids[x] for x in others])]
            shared[k:k + len(others)] = np.add.reduceat(found, np.r_[0, np.cumsum(size[others])[:-1]], dtype=np.int64)
        seen[ids[a[start]]] = False
    return shared >= threshold * (size[a] + size[b] - shared) - 1e-9


def surviving_members(least: list[int]):
    """Members of each bucket that have a likely pair there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "low", "high"]):
            stays = np.zeros(table.num_rows, bool)
            for i, j in likely_pairs(table, least):
                stays[i] = stays[j] = True
            yield from table.drop_columns(["signature"]).filter(pa.array(stays)).to_batches()
    return run


def verified_links(least: list[int], threshold: float):
    """For each bucket member with links: linked documents, and the smallest class of its group there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "low", "high"]):
            node, copies = table.column("class_row").to_numpy(), table.column("copies").to_numpy()
            sets = [np.frombuffer(s, np.uint32) for s in table.column("shingles").to_pylist()]
            links, pairs = np.zeros(len(node), np.int64), []
            for i, j in likely_pairs(table, least):
                true = similar(i, j, sets, threshold)
                i, j = i[true], j[true]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                pairs.append((i, j))
            if not links.any():
                continue
            i, j = (np.concatenate(x) for x in zip(*pairs))
            label = node.copy()
            while True:
                low = np.minimum(label[i], label[j])
                if (low == label[i]).all() and (low == label[j]).all():
                    break
                np.minimum.at(label, i, low)
                np.minimum.at(label, j, low)
            linked = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (node, label, links)],
                                             names=["class_row", "label", "links"])
    return run


def gathered(members: DataFrame) -> DataFrame:
    """Bring the rows of each block pair together, the lower block first."""
    return members.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "side", "class_row")


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``class_id`` and ``n_links`` in place of ``text``; needs a unique ``row_id``.

    ``n_links`` counts the other rows whose shingle sets have at least
    ``threshold`` in common with the row's own, copies included. Rows connected
    by links share ``class_id``, the ``row_id`` of one of them. Texts under
    five words count as one shingle. Null texts and texts of white space only
    have no links and stand alone. An empty table gives an empty result.
    """
    least = least_matches(threshold)
    own = docs.drop("text")
    signed = materialise(docs.mapInArrow(per_batch(sign), StructType(
        own.schema.fields + [StructField(c, BinaryType()) for c in ("digest", "signature", "shingles")])), "signatures")
    classes = materialise(signed.filter("digest is not null").groupBy("digest").agg(
        F.min("row_id").alias("class_row"), F.count("*").alias("copies"), F.first("signature").alias("signature")), "classes")
    banded = classes.select("class_row", "signature").mapInArrow(per_batch(bands), "bucket long, band int, class_row long")
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (banded.join(shared, "bucket")
               .withColumn("blocks", blocks)
               .withColumn("side", F.pmod(F.xxhash64("class_row"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("bucket", "band", "class_row", "side", F.least("side", "other").alias("low"),
                       F.greatest("side", "other").alias("high")))
    kind = "bucket long, band int, class_row long, side int, low int, high int"
    likely = materialise(
        gathered(members.join(classes.select("class_row", "signature"), "class_row").select(*members.columns, "signature"))
        .mapInArrow(surviving_members(least), kind), "likely_members")
    sets = classes.join(signed.select(F.col("row_id").alias("class_row"), "shingles"), "class_row")
    links = materialise(
        gathered(likely.join(sets.select("class_row", "copies", "signature", "shingles"), "class_row"))
        .mapInArrow(verified_links(least, threshold), "class_row long, label long, links long"), "links")
    groups = connected_groups(links.select(F.col("class_row").alias("a"), F.col("label").alias("b")))
    counted = links.groupBy("class_row").agg(F.sum("links").alias("links"))
    found = (classes.select("digest", "class_row", "copies").join(counted, "class_row", "left")
             .join(groups.withColumnRenamed("node", "class_row"), "class_row", "left")
             .select("digest", F.coalesce("group_id", "class_row").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.select(*own.columns, "digest").join(found, "digest", "left").select(
        *own.columns, F.coalesce("class_id", "row_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of each document.

    See ``near_duplicate_classes``. Repeated rows are documents of their own;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    return near_duplicate_classes(with_row_id(docs.select("doc_id", "text")), threshold).drop("row_id")


def keep_one_per_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, all columns unchanged."""
    rows = materialise(with_row_id(docs.select(F.struct(*docs.columns).alias("row"))), "numbered")
    with temporary_tables(docs.sparkSession):
        classes = near_duplicate_classes(rows.select("row_id", "row.text"), threshold)
        dropped = materialise(classes.filter("row_id != class_id").select("row_id"), "duplicates", keep=True)
    return rows.join(broadcast_if_small(dropped), "row_id", "left_anti").select("row.*")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes over the folder's whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
