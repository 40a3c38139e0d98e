"""Session settings and shared-storage locations used by the jobs.

Jobs never pick a machine-local folder for their output. Anything they write
(warehouse tables, checkpoints, stream state) lives under a base folder that
the caller passes in, or else under the session's reliable checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session options every job relies on. Trip times are wall-clock values
# without a zone; topic and fetch times are UTC instants, so the session
# reads and prints instants in UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tasks that scan trips also sort them, to drop repeats before the shuffle, so
    # the share of the files that one task reads decides how much memory it takes.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Merge session fragments inside each task before the shuffle, so a busy
    # pickup location sends partial sessions rather than every event.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the jobs assume and return the session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    Raises when none is configured: a job must not fall back to a local
    temporary folder, because on a cluster only shared storage survives the
    loss of an executor.
    """
    sc = spark.sparkContext
    found = None
    try:
        found = sc.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example on HDFS or object storage) before running tripflow jobs"
        )
    return found.rstrip("/")


def run_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` or the checkpoint folder.

    Each run writes into its own folder, so no run ever has to remove files
    written by another one.
    """
    root = (base or checkpoint_dir(spark)).rstrip("/")
    return f"{root}/tripflow/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used before a job overwrites a table it also reads, and between long
    stages, so that a lost executor costs a re-read of the checkpoint rather
    than a replay of the whole plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_aside(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and return it read back.

    Cuts the lineage as ``cut_lineage`` does, and lets Spark know the size of
    the rows, which a later write needs to choose its number of tasks. The files
    are read once or twice soon after, so they are packed tightly.
    """
    path = run_folder(df.sparkSession, "aside")
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Target bytes per task and output file for the large writes. Estimates count
# compressed Parquet columns; the same trips as rows in a shuffle take up to
# six times as much, and more again in the memory of the task that sorts them.
TARGET_PARTITION_BYTES = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Size estimate of ``df`` without running it.

    Catalyst's estimate for the whole plan can blow up through joins, so it
    is capped by the summed size of the plan's inputs (its leaf scans).
    """
    def as_int(v) -> int:
        return int(v) if isinstance(v, int) else int(v.toString())

    plan = df._jdf.queryExecution().optimizedPlan()
    whole = as_int(plan.stats().sizeInBytes())
    leaves = plan.collectLeaves()
    inputs = sum(as_int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return min(whole, inputs) if inputs else whole


def partitions_for(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Number of tasks so each handles about ``target_bytes`` of ``df``.

    Never fewer than the session's default parallelism, so small inputs still
    use every core; large inputs get as many tasks as their size needs rather
    than a fixed shuffle-partition count.
    """
    floor = df.sparkSession.sparkContext.defaultParallelism
    return max(floor, -(-estimated_bytes(df) // target_bytes))


def row_salt():
    """A per-row value that differs even between identical rows.

    Used as the last key of a range partitioning so that a single hot key,
    or many copies of one row, still spreads over several tasks. It is
    derived from the row's position in its input partition, so a retried
    task assigns the same values.
    """
    from pyspark.sql import functions as F

    return F.monotonically_increasing_id()
