"""Intermediate tables and Arrow helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import estimated_bytes, run_folder

BATCH_BYTES = 8 << 20
GROUP_BYTES = 8 << 20
BROADCAST_BYTES = 8 << 20


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def materialise(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later reads take only the columns they need, and a lost executor costs a
    re-read of files that every machine can reach. Within ``temporary_tables``
    the files go at the end of the block, unless ``keep`` is set.
    """
    path = run_folder(df.sparkSession, name)
    made = _temporary.get()
    if made is not None and not keep:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what ``materialise`` writes in this block; nothing may read it afterwards."""
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table``, read from files, with a broadcast hint if those hold at most ``BROADCAST_BYTES``.

    Joined with whole texts, a small table then spares their shuffle.
    """
    return F.broadcast(table) if estimated_bytes(table) <= BROADCAST_BYTES else table


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Number the rows; materialise the result before using the numbers more than once."""
    return df.withColumn(name, F.monotonically_increasing_id())


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of at most about ``most_bytes``."""
    for batch in batches:
        rows = max(1, min(batch.num_rows, int(batch.num_rows * most_bytes / max(1, batch.nbytes))))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def release_memory() -> None:
    """Give freed memory back to the machine.

    Spark keeps its Python workers for later tasks. What a finished task leaves
    in their pools would add up beside the memory of the tasks that follow.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError, TypeError):  # only the GNU C library has it
        pass


def per_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Apply ``work`` to the parts of each Arrow batch; a part holds at most about 8 MB."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield work(batch)
        release_memory()
    return run


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal ``keys`` is split.

    Holds a few megabytes and one run at a time, so callers keep runs bounded.
    """
    held: list[pa.RecordBatch] = []
    for batch in slices(batches, GROUP_BYTES):
        last = [batch.column(k)[batch.num_rows - 1] for k in keys]
        cut = batch.num_rows
        while cut and all(batch.column(k)[cut - 1] == v for k, v in zip(keys, last)):
            cut -= 1
        if held and cut == 0 and any(held[-1].column(k)[held[-1].num_rows - 1] != v for k, v in zip(keys, last)):
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
