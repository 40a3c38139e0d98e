"""Monthly file manifests, landing verification and raw-file ingestion.

A manifest lists every expected (service, month) with its file name
``{service}_tripdata_{YYYY}-{MM}.parquet``. It is generated by Spark from the
range (``sequence`` over months, exploded per service), and compared with
storage listings by joins, never by driver-side loops over files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.quality.checks import union_all
from tripflow.sources.files import (parse_landed, paths_by_schema, read_csv_inferred,
                                    read_union_by_name)
from tripflow.sources.tables import LANDED, RAW_TRIPS, read_table, table_path
from tripflow.writers.strategies import read_at, table_exists, write_partitions

DEFAULT_SERVICES = ("green", "yellow", "fhv")
DEFAULT_RANGE = ((2023, 1), (2024, 12))
DEFAULT_INGEST_RANGE = ((2024, 1), (2024, 6))


def period_manifest(spark: SparkSession, services, first: tuple[int, int],
                    last: tuple[int, int], ext: str = "parquet") -> DataFrame:
    """One row per service and month of the range: service, year, month, file_name."""
    start, end = dt.date(first[0], first[1], 1), dt.date(last[0], last[1], 1)
    svc = spark.createDataFrame([(s,) for s in services], "service string")
    months = svc.withColumn("_m", F.explode(F.sequence(F.lit(start), F.lit(end),
                                                         F.expr("INTERVAL 1 MONTH"))))
    return months.select(
        "service", F.year("_m").alias("year"), F.month("_m").alias("month"),
        F.format_string("%s_tripdata_%04d-%02d.%s", F.col("service"), F.year("_m"),
                        F.month("_m"), F.lit(ext)).alias("file_name"))


def _landed_data_files(listing: DataFrame) -> DataFrame:
    """Landed objects that are Parquet data files (not markers or '.tmp')."""
    return parse_landed(listing).filter(F.col("object_name").endswith(".parquet")
                                        & (F.col("service") != ""))


def skip_loaded_periods(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest rows with no non-empty Parquet object landed for their service and month."""
    landed = (_landed_data_files(listing).filter(F.col("length") > 0)
              .select("service", "year", "month").distinct())
    return manifest.join(landed, ["service", "year", "month"], "left_anti")


def land_monthly_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """A status per expected file: 'landed', 'empty' or 'missing'.

    'landed' when some matching object has bytes, 'empty' when matches exist
    but all are zero-length, 'missing' otherwise. ``files`` and ``bytes``
    count the non-empty matches.
    """
    per_month = (_landed_data_files(listing)
                 .groupBy("service", "year", "month")
                 .agg(F.count(F.lit(1)).alias("_matches"),
                      F.count_if(F.col("length") > 0).alias("files"),
                      F.sum(F.when(F.col("length") > 0, F.col("length")).otherwise(0))
                      .alias("bytes")))
    joined = manifest.join(per_month, ["service", "year", "month"], "left")
    return joined.select(
        "service",
        F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("month"),
        F.when(F.col("files") > 0, F.lit("landed"))
        .when(F.col("_matches") > 0, F.lit("empty"))
        .otherwise(F.lit("missing")).alias("status"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"))


# Year and month of a monthly file name.
FILE_PERIOD_PATTERN = r"_tripdata_(\d{4})-(\d{2})"


def _data_files(spark: SparkSession, path: str) -> list[str]:
    """Files of a raw table, whose number types may differ."""
    return sorted(spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).inputFiles())


def ingest_raw_trip_files(spark: SparkSession, source_dir: str, lake: str, services,
                          first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Land each service's monthly files of the range as ``lake/<service>_tripdata``.

    Raw rows are tagged with the year and month of their file and written
    partitioned by them. Months already present in a target are left out (a
    rerun adds nothing); only new months' partitions are written. Returns one
    row per (service, source_file) landed by this run with its row count.
    """
    landed = []
    for service in services:
        # The range's file names, from the manifest: an IN list on the file
        # column reaches the Parquet scan, unlike a pattern match.
        names = [r["file_name"] for r in
                 period_manifest(spark, [service], first, last).select("file_name").collect()]
        raw = read_union_by_name(spark, _data_files(spark, table_path(source_dir, RAW_TRIPS[service])))
        rows = (raw.filter(F.col("source_file").isin(names))
                .withColumn("year", F.regexp_extract("source_file", FILE_PERIOD_PATTERN, 1)
                            .cast("int"))
                .withColumn("month", F.regexp_extract("source_file", FILE_PERIOD_PATTERN, 2)
                            .cast("int")))
        target = f"{lake.rstrip('/')}/{RAW_TRIPS[service]}"
        if table_exists(spark, target):
            present = read_at(spark, target).select("year", "month").distinct()
            rows = rows.join(present, ["year", "month"], "left_anti")
        new_months = [(r[0], r[1]) for r in rows.select("year", "month").distinct().collect()]
        if not new_months:
            continue
        write_partitions(rows, target, ["year", "month"])
        chosen = F.lit(False)
        for y, m in new_months:
            chosen = chosen | ((F.col("year") == y) & (F.col("month") == m))
        written = read_at(spark, target).filter(chosen)
        landed.append(written.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(service).alias("service"), "source_file", "rows"))
    if not landed:
        return spark.createDataFrame([], "service string, source_file string, rows bigint")
    return union_all(landed)


def ingest_monthly_files(spark: SparkSession, files: dict[str, str], target: str) -> None:
    """Land monthly Parquet files whose columns drift in one raw table.

    ``files`` maps months (``YYYY-MM``) to paths. Months already in ``target``
    are left out. Each month is written as its own partition with the columns
    and types of its file; ``read_monthly_table`` unites them.
    """
    present = set(landed_months(spark, target))
    months = {path: month for month, path in files.items() if month not in present}
    for _, paths in paths_by_schema(spark, list(months)):
        rows = union_all([spark.read.parquet(p).withColumn("year", F.lit(int(months[p][:4])))
                          .withColumn("month", F.lit(int(months[p][5:]))) for p in paths])
        write_partitions(rows, target, ["year", "month"])


def convert_monthly_csv(spark: SparkSession, files: dict[str, str], target: str) -> None:
    """Convert monthly header CSV files (gzip or plain) to Parquet, with types found from the text.

    ``files`` maps months (``YYYY-MM``) to paths that name their month as
    monthly trip files do. Months already in ``target`` are left out. Whole
    numbers become bigint and times wall-clock timestamps.
    """
    present = set(landed_months(spark, target))
    paths = [path for month, path in files.items() if month not in present]
    if not paths:
        return
    wide = {"int": "bigint", "timestamp": "timestamp_ntz"}
    rows = read_csv_inferred(spark, paths)
    file = F.col("_metadata.file_path")
    rows = rows.select(*[F.col(c).cast(wide.get(t, t)).alias(c) for c, t in rows.dtypes],
                       F.regexp_extract(file, FILE_PERIOD_PATTERN, 1).cast("int").alias("year"),
                       F.regexp_extract(file, FILE_PERIOD_PATTERN, 2).cast("int").alias("month"))
    write_partitions(rows, target, ["year", "month"])


def landed_months(spark: SparkSession, target: str) -> list[str]:
    """Months (``YYYY-MM``) with rows in a raw table."""
    if not table_exists(spark, target):
        return []
    rows = read_at(spark, target).select("year", "month").distinct().collect()
    return sorted(f"{r['year']:04d}-{r['month']:02d}" for r in rows)


def read_monthly_table(spark: SparkSession, target: str) -> DataFrame:
    """All rows of a raw table with every column that any of its months has."""
    folders = [f"{target}/year={int(m[:4])}/month={int(m[5:])}" for m in landed_months(spark, target)]
    return read_union_by_name(spark, folders, base=target)


def skip_loaded_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    manifest = period_manifest(spark, DEFAULT_SERVICES, *DEFAULT_RANGE)
    return skip_loaded_periods(manifest, read_table(spark, source_dir, LANDED))


def land_monthly_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    manifest = period_manifest(spark, DEFAULT_SERVICES, *DEFAULT_RANGE)
    return land_monthly_files(manifest, read_table(spark, source_dir, LANDED))


def ingest_raw_trip_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the default months of all services into a fresh lake folder."""
    from tripflow.session import run_folder

    lake = run_folder(spark, "lake")
    return ingest_raw_trip_files(spark, source_dir, lake, DEFAULT_SERVICES, *DEFAULT_INGEST_RANGE)


LANDING_STATUS = ("source string, target string, status string, attempts int, bytes bigint, "
                  "error string")


def land_files(plan: DataFrame, attempts: int = 3, wait_seconds: float = 5.0,
               tasks: int | None = None) -> DataFrame:
    """Copy files into the landing area, in parallel, with verified retries.

    ``plan`` holds ``source`` and ``target`` URIs (``file://``, ``hdfs://``,
    ``s3://`` ... as pyarrow understands them). Rows are spread over ``tasks``
    tasks; each file gets up to ``attempts`` tries ``wait_seconds`` apart and
    is copied under a ``.tmp`` name, and takes its own name and counts as landed
    only when the copy's size equals the source's. Returns one
    status row per file, failures included, so nothing fails silently.
    """

    def copy_files(pdf_iter):
        # Defined here so Spark ships it to the Python workers by value.
        import time

        import pandas as pd
        from pyarrow import fs as pafs

        for pdf in pdf_iter:
            out = []
            for source, target in zip(pdf["source"], pdf["target"]):
                status, tries, size, error = "failed", 0, 0, None
                for tries in range(1, attempts + 1):
                    try:
                        src_fs, src_path = pafs.FileSystem.from_uri(source)
                        dst_fs, dst_path = pafs.FileSystem.from_uri(target)
                        size = src_fs.get_file_info(src_path).size
                        dst_fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                        part = dst_path + ".tmp"
                        with src_fs.open_input_stream(src_path) as r, \
                                dst_fs.open_output_stream(part) as w:
                            while True:
                                chunk = r.read(8 << 20)
                                if not chunk:
                                    break
                                w.write(chunk)
                        if dst_fs.get_file_info(part).size == size:
                            dst_fs.move(part, dst_path)
                            status, error = "landed", None
                            break
                        error = "size mismatch after copy"
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                    if tries < attempts:
                        time.sleep(wait_seconds)
                out.append((source, target, status, tries, size if status == "landed" else 0, error))
            yield pd.DataFrame(out, columns=["source", "target", "status", "attempts", "bytes",
                                             "error"])

    pairs = plan.select("source", "target")
    if tasks:
        pairs = pairs.repartition(tasks)
    return pairs.mapInPandas(copy_files, LANDING_STATUS)


_MANIFEST_SQL = """
SELECT s.service, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       printf('%s_tripdata_%04d-%02d.parquet', s.service, year(m), month(m)) AS file_name
FROM (VALUES ('green'), ('yellow'), ('fhv')) s(service),
     generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)
"""

_LANDED_SQL = r"""
SELECT regexp_extract(path, '^(?:.*/)?lake/raw/([^/]+)/(\d{4})-(\d{2})/(?:.*/)?([^/]+)$', 1) AS service,
       CAST(regexp_extract(path, '^(?:.*/)?lake/raw/([^/]+)/(\d{4})-(\d{2})/(?:.*/)?([^/]+)$', 2) AS INTEGER) AS year,
       CAST(regexp_extract(path, '^(?:.*/)?lake/raw/([^/]+)/(\d{4})-(\d{2})/(?:.*/)?([^/]+)$', 3) AS INTEGER) AS month,
       length
FROM landed_files
WHERE regexp_extract(path, '^(?:.*/)?lake/raw/([^/]+)/(\d{4})-(\d{2})/(?:.*/)?([^/]+)$', 4) LIKE '%.parquet'
"""

SKIP_LOADED_PERIODS_SQL = f"""
SELECT m.* FROM ({_MANIFEST_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM ({_LANDED_SQL}) l
                  WHERE l.service = m.service AND l.year = m.year AND l.month = m.month
                    AND l.length > 0)
"""

LAND_MONTHLY_FILES_SQL = f"""
WITH l AS (
  SELECT service, year, month, count(*) AS matches,
         count(*) FILTER (WHERE length > 0) AS files,
         sum(CASE WHEN length > 0 THEN length ELSE 0 END) AS bytes
  FROM ({_LANDED_SQL}) GROUP BY 1, 2, 3)
SELECT m.service, printf('%04d-%02d', m.year, m.month) AS month,
       CASE WHEN l.files > 0 THEN 'landed' WHEN l.matches > 0 THEN 'empty' ELSE 'missing' END AS status,
       CAST(coalesce(l.files, 0) AS BIGINT) AS files, CAST(coalesce(l.bytes, 0) AS BIGINT) AS bytes
FROM ({_MANIFEST_SQL}) m LEFT JOIN l ON l.service = m.service AND l.year = m.year AND l.month = m.month
"""

INGEST_RAW_TRIP_FILES_SQL = r"""
SELECT service, source_file, count(*)::BIGINT AS rows
FROM (SELECT 'green' AS service, source_file FROM green_tripdata
      UNION ALL SELECT 'yellow', source_file FROM yellow_tripdata
      UNION ALL SELECT 'fhv', source_file FROM fhv_tripdata)
WHERE regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})', 1) BETWEEN '2024-01' AND '2024-06'
GROUP BY 1, 2
"""
