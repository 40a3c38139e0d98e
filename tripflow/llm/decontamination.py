"""Passages of a benchmark found in documents.

Each benchmark item gets a 64-bit SimHash of its word shingles. Windows as long
as the items slide over each document and get fingerprints of the same kind.
A fingerprint is cut into four blocks of 16 bits. Two fingerprints within
``RADIUS`` bits differ by at most four bits in one of the blocks, so a window
is looked up by its blocks without missing any item within the radius. Pairs
within the radius are then compared exactly, by their shingles and how often
each occurs. Windows around which too few shingles occur in any item cannot
match and get no fingerprint.

The benchmark is read in blocks of bounded size. Every block is held in memory
by each task while it reads the documents once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tripflow.llm.shingles import SHINGLE_WORDS, rolling, word_hashes
from tripflow.llm.tables import release_memory, slices
from tripflow.sources.tables import read_table

THRESHOLD = 0.8
RADIUS = 19
BLOCKS = 4
#: Items whose lengths differ by less than this factor share their windows.
LENGTH_STEP = 1.15
#: Longer items are looked up by parts of this many shingles, which 8-bit sums can count, and then compared whole.
LONGEST_WINDOW = 240
#: Characters of benchmark text held by a task at a time.
BENCHMARK_CHARS = 8 << 20
SHINGLES_AT_ONCE = 1 << 14
#: Texts that are searched together.
TEXT_BYTES = 2 << 20
#: Shingles of the benchmark are marked by their first bits.
MARK_BITS = 22

#: All 16-bit numbers with at most RADIUS // BLOCKS bits set.
NEAR = np.flatnonzero(np.bitwise_count(np.arange(1 << 16, dtype=np.uint16)) <= RADIUS // BLOCKS).astype(np.uint16)


def bits(shingles: np.ndarray) -> np.ndarray:
    return np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64)


def fingerprint(shingles: np.ndarray) -> int:
    """Each bit as in most of the shingles."""
    return np.packbits(2 * bits(shingles).sum(axis=0, dtype=np.int64) > len(shingles)).view(np.uint64)[0]


def bag_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared occurrences over all occurrences of the shingles of two lists."""
    _, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(part, minlength=at.max() + 1) for part in (at[:len(a)], at[len(a):]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class WindowClass:
    """Items, or parts of items, of about one length: number of the item and first shingle, and the shingles."""

    def __init__(self, length: int):
        self.length, self.step = length, max(1, round(length / 14))
        self.items: list[tuple[tuple[int, int], np.ndarray]] = []

    def close(self) -> None:
        sizes = [len(shingles) for _, shingles in self.items]
        self.least, self.margin = min(sizes), self.step + max(abs(self.length - n) for n in sizes)
        self.prints = np.array([fingerprint(shingles) for _, shingles in self.items], np.uint64)
        self.near = np.zeros((BLOCKS, 1 << 16), bool)
        for block, values in enumerate(self.prints.view(np.uint16).reshape(-1, BLOCKS).T):
            for value in values:
                self.near[block, value ^ NEAR] = True

    def promising(self, marked: np.ndarray, start: int, end: int, threshold: float) -> np.ndarray:
        """Starts, counted from ``start``, of the windows up to ``end`` with enough marked shingles. ``marked`` are running counts."""
        last = max(0, end - start - self.length)
        at = np.r_[0:last:self.step, last]
        low, high = np.maximum(start + at - self.margin, 0), np.minimum(start + at + self.length + self.margin, len(marked) - 1)
        return at[marked[high] - marked[low] >= int(threshold * self.least)]

    def candidates(self, votes: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
        """Window start and item of each pair within the radius. ``votes`` are running sums of bits, ``at`` the starts."""
        length = min(self.length, len(votes) - 1)  # a short text is one window
        prints = np.packbits(votes[at + length] - votes[at] > length // 2, axis=1).view(np.uint64).ravel()
        parts = prints.view(np.uint16).reshape(-1, BLOCKS)
        found = np.flatnonzero(np.logical_or.reduce([self.near[b][parts[:, b]] for b in range(BLOCKS)]))
        rows = max(1, (1 << 20) // len(self.prints))
        for k in range(0, len(found), rows):
            some = found[k:k + rows]
            window, item = np.nonzero(np.bitwise_count(prints[some, None] ^ self.prints) <= RADIUS)
            yield from zip(at[some[window]].tolist(), item.tolist())


class BenchmarkBlock:
    """Index of some benchmark items."""

    def __init__(self, items: list[tuple[object, str]], threshold: float):
        self.threshold = threshold
        self.items: list[tuple[object, np.ndarray, np.ndarray]] = []
        classes: dict[tuple[int, int], WindowClass] = {}
        for item, text in items:
            words = word_hashes(text)
            if len(words) == 0:
                continue
            size = min(SHINGLE_WORDS, len(words))
            shingles = rolling(words, size)
            last = max(0, len(shingles) - LONGEST_WINDOW)  # reaches into the part before it, so none is short
            for at in [*range(0, last, LONGEST_WINDOW), last]:
                part = shingles[at:at + LONGEST_WINDOW]
                length = round(LENGTH_STEP ** round(np.log(len(part)) / np.log(LENGTH_STEP)))
                classes.setdefault((size, length), WindowClass(length)).items.append(((len(self.items), at), part))
            self.items.append((item, shingles, np.sort(shingles)))
        self.by_size: dict[int, list[WindowClass]] = defaultdict(list)
        self.marks = np.zeros(1 << MARK_BITS, bool)
        for (size, _), own in classes.items():
            own.close()
            self.by_size[size].append(own)
            for _, part in own.items:
                self.marks[part >> np.uint64(64 - MARK_BITS)] = True

    def passages(self, texts: list[str | None]) -> list[dict]:
        """For each text, the best match with each item: similarity and first word."""
        found: list[dict] = [{} for _ in texts]
        compared: set[tuple[int, int, int]] = set()
        words = [word_hashes(t) for t in texts]
        for size, classes in self.by_size.items():
            runs = [rolling(w, size) for w in words]
            ends = np.cumsum([len(r) for r in runs])
            text = np.concatenate(runs) if runs else np.empty(0, np.uint64)
            marked = np.zeros(len(text) + 1, np.int64)
            np.cumsum(self.marks[text >> np.uint64(64 - MARK_BITS)], out=marked[1:])
            longest = max(c.length for c in classes)
            for start in range(0, len(text), SHINGLES_AT_ONCE):
                part = text[start:start + SHINGLES_AT_ONCE + longest]
                windows = [(own, at) for own in classes if len(at := own.promising(marked, start, start + len(part), self.threshold))]
                if not windows:
                    continue
                votes = np.zeros((len(part) + 1, 64), np.uint8)  # differences stay right when sums wrap around
                np.cumsum(bits(part), axis=0, dtype=np.uint8, out=votes[1:])
                for own, starts in windows:
                    for at, k in own.candidates(votes, starts):
                        self._verify(own, start + at, k, text, ends, found, compared)
        return found

    def _verify(self, own: WindowClass, at: int, k: int, text: np.ndarray, ends: np.ndarray, found: list[dict],
                compared: set[tuple[int, int, int]]) -> None:
        (number, offset), part = own.items[k]
        item, shingles, order = self.items[number]
        row = int(np.searchsorted(ends, min(at + own.length // 2, len(text) - 1), "right"))
        first, last = int(ends[row - 1]) if row else 0, int(ends[row])
        start, length = at - offset, own.length + len(shingles) - len(part)
        margin = own.step + abs(own.length - len(part))
        if len(part) < len(shingles):
            drift = 1 + int(len(shingles) * (1 / self.threshold - 1))  # words added or left out before the part
            start, margin = start // drift * drift, margin + 2 * drift
            if (row, number, start) in compared:
                return
            compared.add((row, number, start))
        low = max(first, start - margin)
        near = text[low:min(last, start + length + margin)]
        hits = np.zeros(len(near) + 1, np.int64)
        np.cumsum(order[np.searchsorted(order[:-1], near)] == near, out=hits[1:])
        if hits[-1] == 0:
            return
        width = min(len(shingles), len(near))
        best = int(np.argmax(hits[width:] - hits[:len(hits) - width]))
        value = bag_similarity(near[best:best + width], shingles)
        if value >= self.threshold and value > found[row].get(item, (0.0,))[0]:
            found[row][item] = (value, low + best - first)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """Items of ``benchmark`` in lists of bounded size; items without text are left out."""
    held, chars = [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        held.append((row.item_id, row.text))
        chars += len(row.text)
        if chars >= BENCHMARK_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def passage_finders(benchmark: DataFrame, threshold: float = THRESHOLD) -> list:
    """For each block of the benchmark, a function from a text column to its matches."""
    key = benchmark.schema["item_id"].dataType
    kind = ArrayType(StructType([StructField("item_id", key), StructField("similarity", DoubleType()), StructField("first_word", LongType())]))

    def finder(items: list[tuple[object, str]]):
        index = BenchmarkBlock(items, threshold)

        def find(text: pa.Array) -> pa.Array:
            column = pa.RecordBatch.from_arrays([text], names=["text"])
            rows = [[{"item_id": item, "similarity": value, "first_word": at} for item, (value, at) in x.items()]
                    for part in slices([column], TEXT_BYTES) for x in index.passages(part.column("text").to_pylist())]
            release_memory()
            return pa.array(rows, pa.list_(pa.struct([("item_id", pa_key), ("similarity", pa.float64()), ("first_word", pa.int64())])))

        return F.arrow_udf(find, kind)

    from pyspark.sql.pandas.types import to_arrow_type

    pa_key = to_arrow_type(key)
    return [finder(items) for items in benchmark_blocks(benchmark)]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``first_word`` of each item found in a document.

    A document that holds an item several times has one row, for the best
    match. Items of fewer than five words must occur whole. Documents and items
    without words match nothing; repeated documents are searched each on its
    own.
    """
    found = None
    for find in passage_finders(benchmark, threshold):
        part = docs.select("doc_id", F.inline(find("text")))
        found = part if found is None else found.union(part)
    if found is None:
        return docs.select("doc_id", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"),
                           F.lit(0.0).alias("similarity"), F.lit(0).cast("long").alias("first_word")).limit(0)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged."""
    for find in passage_finders(benchmark, threshold):
        docs = docs.filter(F.size(find("text")) == 0)
    return docs


def benchmark_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Search the folder's whole ``documents`` table for its ``benchmark`` items."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
