"""Write strategies for Parquet tables held in folders.

A table is a folder of Parquet files, optionally partitioned. Every strategy
is expressed with Spark's own writers:

* whole replacement is ``mode("overwrite")``;
* partial replacement is a dynamic partition overwrite, so only the
  partitions that a batch or run window touches are rewritten;
* a strategy that must read the rows it replaces first materialises the new
  content in the session's checkpoint folder (``cut_lineage``), which lets
  Spark overwrite its own input and keeps a lost executor from replaying it.

Writers are single-writer: two jobs must not write the same table at once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripflow.functions import day_of
from tripflow.operators.filters import in_window
from tripflow.session import cut_lineage, partitions_for, row_salt, write_aside


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_at(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The table at ``path``; with a ``schema`` it may still be without rows and files."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Columns that an existing table's folders are partitioned by, outermost first."""
    found: list[str] = []
    for file in read_at(spark, path).inputFiles()[:1]:
        for folder in reversed(file.split("/")[:-1]):
            if "=" not in folder:
                break
            found.insert(0, folder.split("=", 1)[0])
    return found


def _writer(df: DataFrame, mode: str, partition_by: list[str] | None):
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Insert the rows; duplicates are kept."""
    _writer(df, "append", partition_by).parquet(path)


def write_replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table with ``df`` (creating it when absent)."""
    (_writer(df, "overwrite", partition_by)
     .option("partitionOverwriteMode", "static").parquet(path))


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (_writer(df, "overwrite", partition_by)
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Columns of ``df`` matched by name, put in ``schema`` order and cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_truncate_insert(df: DataFrame, path: str) -> None:
    """Replace all rows but keep the table's definition.

    Columns are matched by name and cast to the existing column types, in the
    existing order, and the partitioning stays; an absent table is created from ``df``.
    """
    spark = df.sparkSession
    partition_by = None
    if table_exists(spark, path):
        df = conform_to(df, read_at(spark, path).schema)
        partition_by = partition_columns(spark, path)
    write_replace(df, path, partition_by)


def write_delete_insert(batch: DataFrame, path: str, key: list[str],
                        partition_by: list[str] | None = None) -> None:
    """Delete target rows whose key appears in the batch, then insert the batch.

    The key need not be unique; repeats inside the batch stay; a NULL key
    matches NULL keys, whatever the layout. When the table
    is partitioned by exactly the key, each batch key replaces its partition
    and nothing else is read or written. Otherwise the target rows are
    anti-joined with the batch's distinct keys and the
    result replaces the table.
    """
    spark = batch.sparkSession
    if not table_exists(spark, path):
        write_append(batch, path, partition_by)
        return
    target = read_at(spark, path)
    batch = conform_to(batch, target.schema)
    if partition_by and list(partition_by) == list(key):
        write_partitions(batch, path, partition_by)
        return
    keys = batch.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(key)]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(key)]
    kept = target.join(keys, same, "left_anti")
    content = cut_lineage(kept.unionByName(batch))
    write_replace(content, path, partition_by)


def _days(start: dt.date, end_exclusive: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end_exclusive - start).days)]


def _as_datetime(v) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return dt.datetime.fromisoformat(str(v))


def window_days(start, end) -> list[dt.date]:
    """Calendar days that overlap the half-open window ``[start, end)``."""
    s, e = _as_datetime(start), _as_datetime(end)
    last = (e - dt.timedelta(microseconds=1)).date() if e > s else s.date()
    return _days(s.date(), last + dt.timedelta(days=1)) if e > s else []


def clear_partitions(spark: SparkSession, path: str, schema, column: str, values) -> None:
    """Empty the given partitions of a table through a static partition overwrite.

    The table is attached to the catalog under a unique name for the
    statement and detached afterwards; its files are untouched apart from the
    overwritten partitions.
    """
    import uuid

    values = list(values)
    if not values:
        return
    name = f"tripflow_clear_{uuid.uuid4().hex}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    data_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})"
                          for f in schema.fields if f.name != column)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`{column}`) "
              f"LOCATION '{path}'")
    try:
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = DATE'{v}') "
                      f"SELECT {data_cols} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_time_interval(batch: DataFrame, path: str, ts_column: str, start, end,
                        date_column: str = "pickup_date", grain: str = "timestamp",
                        only: Column | None = None) -> None:
    """Replace exactly the rows whose ``ts_column`` falls in ``[start, end)``.

    The table is partitioned by the calendar day of ``ts_column``. Only the
    days overlapping the window are rewritten: each keeps its rows outside the
    window and takes the batch's rows inside it; batch rows outside the window
    are discarded. A day left with no rows is emptied. With ``grain='date'``
    the window is widened to whole days. ``only`` limits the replaced rows
    further, for a batch that covers a part of them, such as some services.

    Rows are ranged by day before the write, so a task writes few days and a
    day with very many rows is shared by several tasks.
    """
    def by_day(rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(date_column, row_salt())

    spark = batch.sparkSession
    if grain == "date":
        start = _as_datetime(start).date()
        e = _as_datetime(end)
        end = e.date() if e.time() == dt.time(0) else e.date() + dt.timedelta(days=1)
    inside = in_window(ts_column, start, end)
    fresh = batch.filter(inside).withColumn(date_column, day_of(ts_column))
    days = window_days(start, end)
    if not table_exists(spark, path):
        write_append(by_day(fresh), path, [date_column])
        return
    target = read_at(spark, path)
    fresh = conform_to(fresh, target.schema)
    stored = target.filter(F.col(date_column).isin(days))
    content = write_aside(stored.filter(~(inside if only is None else inside & only)).unionByName(fresh))
    held, filled = ({r[0] for r in rows.select(date_column).distinct().collect()} for rows in (stored, content))
    clear_partitions(spark, path, target.schema, date_column, sorted(held - filled))
    write_partitions(by_day(content), path, [date_column])


def write_parquet_repartitioned(df: DataFrame, path: str, files: int = 4) -> None:
    """Overwrite a dataset as exactly ``files`` Parquet files of near-equal rows.

    One task has to write each file, and its rows would be several times as
    large in a shuffle as in Parquet. So a round-robin ``repartition`` first
    deals them evenly to small tasks, which store each file's share in columns;
    the task that writes the file reads only that.
    """
    shares = files * -(-partitions_for(df) // files)
    dealt = df.repartition(shares).withColumn("_file", F.spark_partition_id() % files)
    stored = write_aside(dealt, ["_file"])
    parts = [stored.filter(F.col("_file") == n).drop("_file").coalesce(1) for n in range(files)]
    conf, merges = df.sparkSession.conf, "spark.sql.unionOutputPartitioning"
    before = conf.get(merges, None)
    conf.set(merges, "false")  # else Spark joins the single tasks of a union into one
    try:
        write_replace(reduce(DataFrame.unionByName, parts), path)
    finally:
        conf.unset(merges) if before is None else conf.set(merges, before)


def write_partitioned_clustered(df: DataFrame, path: str, partition_column: str,
                                cluster_by: list[str], tasks: int | None = None) -> None:
    """Partition by ``partition_column`` and sort rows by ``cluster_by`` inside each.

    Rows are range-partitioned on (partition value, cluster columns, row
    salt): every task takes a contiguous slice, so a large day - or one
    vendor's day holding most rows - is split over several tasks, and each
    file covers a narrow range of the cluster columns, whose Parquet
    row-group statistics then let readers skip row groups.
    """
    keys = [partition_column, *cluster_by]
    ranged = df.repartitionByRange(tasks or partitions_for(df), *keys, row_salt())
    write_replace(ranged.sortWithinPartitions(*keys), path, [partition_column])


def write_append_new_columns(batch: DataFrame, table: str, path: str,
                             partition_by: list[str] | None = None) -> list[str]:
    """Append a batch that may carry columns the table lacks; return the added names.

    ``table`` is a catalog table with its files at ``path``, created by the
    first batch. New columns are added to its definition, so every later read
    shows them, with NULL in the rows written earlier. Existing columns keep
    their types (the batch is cast to them); none is dropped or retyped, and
    those that the batch lacks are NULL in its rows.
    """
    spark = batch.sparkSession
    if not spark.catalog.tableExists(table):
        _writer(batch, "append", partition_by).format("parquet").option("path", path).saveAsTable(table)
        return []
    have = set(spark.table(table).columns)
    added = [f for f in batch.schema.fields if f.name not in have]
    if added:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")
    rows = [(F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spark.table(table).schema.fields]
    batch.select(*rows).write.insertInto(table)
    return [f.name for f in added]


def write_view(spark: SparkSession, query: str, name: str) -> DataFrame:
    """Keep a SQL query as a session view that follows its sources.

    The view stores the query text, which Spark analyses again on every read,
    so files added to its sources since the view was made are included.
    """
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")
    return spark.table(name)
