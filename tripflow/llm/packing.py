"""Documents tokenised and packed into training sequences of fixed size.

A document is its token ids and an end mark. Documents longer than a sequence
are cut; all pieces are then packed by a grouping genetic algorithm. Pieces are
dealt at random into colonies of bounded size, which are packed independently;
a colony's waste is at most a part of one sequence in about a thousand. Each
colony lives on several islands, tasks of their own, that start from best-fit
packings of differently ordered pieces. A crossover injects well-filled
sequences of one packing into another, removes the sequences that held the same
pieces, and puts the displaced pieces back by best fit. Between epochs the best
packing of each island moves on to the next one.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import materialise, per_batch, with_row_id
from tripflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
COLONY_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CROSSOVERS = 12

#: A plain word, apart from the punctuation that may follow it, or else all up to the next space.
WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[.,;:!?*%$#&|]*+(?:[ \t\n\r\f\v]|\Z))|[^ \t\n\r\f\v]+")


class Encoder(dict):
    """Token ids of words and texts, as little-endian 32-bit numbers.

    For byte-level BPE tokenizers that lower-case and drop white space. They
    split at white space and between a word and the punctuation behind it, so
    each distinct word is encoded once and remembered, up to ``limit`` words.
    Plain words skip the normalisation that only other texts need.
    """

    def __init__(self, path: str, limit: int = 500_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.limit = limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if word.isalpha() and max(word) <= "ÿ":
            ids = [token.id for token in self.model.tokenize(self.to_bytes(word.lower())[0][0])]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        code = self[word] = pack(*ids)
        return code

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, WORD.findall(text)))


def pack(*ids: int) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_encoders: dict[str, Encoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of each document's pieces.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers. A missing or empty text is one piece with the end mark alone.
    ``tokenizer`` is the path of a tokenizer file that every machine can read.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = Encoder(tokenizer)
        rows, pieces, starts, ids = [], [], [], []
        for row, text in enumerate(batch.column("text")):
            code = _encoders[tokenizer].encode(text.as_py() or "") + pack(END_OF_DOCUMENT)
            for piece, at in enumerate(range(0, len(code), 4 * size)):
                rows.append(row)
                pieces.append(piece)
                starts.append(at // 4)
                ids.append(code[at:at + 4 * size])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
             pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
            names=["doc_id", "piece", "start", "length", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        per_batch(cut), f"doc_id {key}, piece int, start long, length long, ids binary")


class Packing:
    """Sequences of one packing: the pieces in each, and the room left."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths, size
        self.bins: list[list[int]] = []
        self.room: list[int] = []

    def best_fit(self, pieces: list[int]) -> Packing:
        """Put each piece where it leaves the least room, else into a new sequence."""
        by_room: list[list[int]] = [[] for _ in range(self.size + 1)]
        rooms = 0  # bit r is set while a sequence has room r
        for b, r in enumerate(self.room):
            by_room[r].append(b)
            rooms |= 1 << r
        for piece in pieces:
            length = int(self.lengths[piece])
            fits = rooms >> length
            if fits:
                room = length + (fits & -fits).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                b, room = len(self.bins), self.size
                self.bins.append([])
                self.room.append(0)
            self.bins[b].append(piece)
            self.room[b] = room - length
            by_room[room - length].append(b)
            rooms |= 1 << (room - length)
        return self

    def fitness(self) -> tuple[int, float]:
        """Fewer sequences first, then fuller ones beside emptier ones."""
        fill = self.size - np.array(self.room, float)
        return -len(self.bins), float((fill**2).sum())

    def crossed(self, other: Packing, share: float, rng: np.random.Generator) -> Packing:
        """This packing with well-filled sequences of ``other`` injected."""
        order = np.argsort(other.room, kind="stable")[:max(1, int(len(other.bins) * 2 * share))]
        chosen = [other.bins[b] for b in order[rng.random(len(order)) < 0.5]]
        injected = {p for pieces in chosen for p in pieces}
        child = Packing(self.lengths, self.size)
        displaced = []
        for pieces, room in zip(self.bins, self.room):
            if injected.isdisjoint(pieces):
                child.bins.append(list(pieces))
                child.room.append(room)
            else:
                displaced += [p for p in pieces if p not in injected]
        for pieces in chosen:
            child.bins.append(list(pieces))
            child.room.append(self.size - int(self.lengths[pieces].sum()))
        displaced.sort(key=lambda p: -self.lengths[p])
        return child.best_fit(displaced)

    def numbers(self) -> np.ndarray:
        """Sequence number of each piece."""
        out = np.empty(len(self.lengths), np.int32)
        for b, pieces in enumerate(self.bins):
            out[pieces] = b
        return out

    @classmethod
    def from_numbers(cls, numbers: np.ndarray, lengths: np.ndarray, size: int) -> Packing:
        out = cls(lengths, size)
        order = np.argsort(numbers, kind="stable")
        out.bins = [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]
        out.room = [size - int(lengths[b].sum()) for b in out.bins]
        return out


def evolve(lengths: np.ndarray, size: int, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """Best packing of one island after one epoch; ends early where no packing can be smaller."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // size)
    people = [Packing.from_numbers(e, lengths, size) for e in elites]
    while len(people) < POPULATION and not any(len(p.bins) == least for p in people):
        # Longest first; later ones with some noise, so that the packings differ.
        noise = rng.random(len(lengths)) * (0.2 * len(people) * lengths + bool(people or seed % ISLANDS))
        people.append(Packing(lengths, size).best_fit(np.argsort(noise - lengths, kind="stable").tolist()))
    people.sort(key=Packing.fitness, reverse=True)
    for _ in range(CROSSOVERS):
        if len(people[0].bins) == least:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people.append(people[a].crossed(people[b], float(rng.uniform(0.05, 0.4)), rng))
        people = sorted(people, key=Packing.fitness, reverse=True)[:POPULATION]
    return people[0].numbers()


def island_epoch(size: int, epoch: int):
    """One epoch on each island of a batch; ``best`` and ``guest`` are the packings it starts from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                elites = [np.array(row[c], np.int32) for c in ("best", "guest") if row[c] is not None]
                best = evolve(lengths, size, elites, row["colony"] * ISLANDS * EPOCHS + epoch * ISLANDS + row["island"])
                yield pa.RecordBatch.from_pylist([row | {"best": best.tolist(), "guest": None}], schema=batch.schema)
    return run


def placed(size: int):
    """Sequence and offset of each piece, from the best packing of each colony."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                number, lengths = np.array(row["best"], np.int64), np.array(row["lengths"], np.int64)
                order = np.argsort(number, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                first = np.r_[True, np.diff(number[order]) != 0]
                offset = before - np.maximum.accumulate(np.where(first, before, 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(row["pieces"], np.int64)[order]), pa.array((row["colony"] << 24) + number[order]), pa.array(offset)],
                    names=["piece_id", "sequence_id", "offset"])
    return run


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``length`` from 1 to ``size``.

    Offsets within a sequence start at 0 and leave no gap. An empty table gives
    an empty result.
    """
    pieces = materialise(with_row_id(pieces, "piece_id"), "pieces")
    colonies = max(1, -(-pieces.count() // COLONY_PIECES))
    state = (pieces.groupBy(F.pmod(F.xxhash64("piece_id"), F.lit(colonies)).alias("colony"))
             .agg(F.sort_array(F.collect_list(F.struct("piece_id", "length"))).alias("all"))
             .select("colony", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                     F.col("all.piece_id").alias("pieces"), F.col("all.length").alias("lengths"),
                     F.lit(None).cast("array<int>").alias("best"), F.lit(None).cast("array<int>").alias("guest")))
    kind = "colony long, island int, pieces array<long>, lengths array<long>, best array<int>, guest array<int>"
    state = state.repartition("colony", "island")
    for epoch in range(EPOCHS):
        if epoch:
            ring = Window.partitionBy("colony").orderBy("island")
            last = F.last("best").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            state = state.withColumn("guest", F.coalesce(F.lag("best").over(ring), last)).repartition("colony", "island")
        state = materialise(state.mapInArrow(island_epoch(size, epoch), kind), "islands")
    best = (state.withColumn("used", F.array_max("best"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("colony").orderBy("used", "island")))
            .filter("rank = 1").select("colony", "pieces", "lengths", "best"))
    places = best.mapInArrow(placed(size), "piece_id long, sequence_id long, offset long")
    return pieces.join(places, "piece_id").drop("piece_id")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their token ids and places."""
    return pack_pieces(token_pieces(docs, tokenizer, size), size)


def packing_digest(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Places of all pieces, with a checksum in place of the token ids."""
    pieces = token_pieces(docs, tokenizer)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequence_packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the folder's whole ``documents`` table."""
    return packing_digest(read_table(spark, folder, "documents"), default_tokenizer())
