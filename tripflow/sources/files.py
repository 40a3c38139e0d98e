"""File sources: typed and inferred CSV, drifting Parquet files unioned by name,
CSV-to-Parquet conversion, external tables, seeds, file listings and load counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.quality.checks import CheckFailed, check_not_null, check_unique, union_all
from tripflow.sources.tables import FHV, GREEN, LANDED, PAYMENTS, YELLOW, read_table

# Declared schema of raw green trip files, in file order.
GREEN_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("trip_type", T.LongType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
])

TS_PATTERN = "yyyy-MM-dd HH:mm:ss"


def read_csv_typed(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Header CSV files read with a declared schema; empty fields are NULL.

    Text such as 'N/A' stays text. No inference pass is made over the data.
    """
    return (spark.read.option("header", "true").option("timestampNTZFormat", TS_PATTERN)
            .option("mode", "FAILFAST").schema(schema).csv(paths))


def read_csv_inferred(spark: SparkSession, paths, view: str | None = None) -> DataFrame:
    """Header CSV files with types inferred from the data, optionally as a SQL view.

    Inference costs an extra pass over the files; use it for small lookups.
    """
    df = spark.read.option("header", "true").option("inferSchema", "true").csv(paths)
    if view:
        df.createOrReplaceTempView(view)
    return df


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              compression: str = "none") -> None:
    """Header CSV with NULL as an empty field; blanks around a text stay."""
    (df.write.mode("overwrite").option("header", "true").option("compression", compression)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .partitionBy(*partition_by or []).option("timestampNTZFormat", TS_PATTERN).csv(path))


def csv_to_parquet(spark: SparkSession, paths, out: str, schema: T.StructType | None = None,
                   partition_by: list[str] | None = None) -> None:
    """Convert CSV files (gzip or plain) into one Parquet dataset in a single job."""
    df = read_csv_typed(spark, paths, schema) if schema else read_csv_inferred(spark, paths)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(out)


# Number types from narrow to wide.
_NUMBERS = ["tinyint", "smallint", "int", "bigint", "float", "double"]


def _widen(name: str, a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds a column stored as ``a`` in one file and ``b`` in another."""
    if a == b:
        return a
    kinds = {a.simpleString(), b.simpleString()}
    if kinds <= set(_NUMBERS):
        # A float holds no whole int or bigint.
        if "float" in kinds:
            return T.DoubleType()
        return max(a, b, key=lambda t: _NUMBERS.index(t.simpleString()))
    raise ValueError(f"column {name!r} is {a.simpleString()} in one file and {b.simpleString()} in another")


def paths_by_schema(spark: SparkSession, paths: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Paths of Parquet files or folders, grouped by the schema they hold.

    The schemas come from file footers, read for several paths at a time.
    """
    with ThreadPoolExecutor(8) as pool:
        schemas = list(pool.map(lambda p: spark.read.parquet(p).schema, paths))
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for schema, path in zip(schemas, paths):
        groups.setdefault(schema.json(), (schema, []))[1].append(path)
    return list(groups.values())


def read_union_by_name(spark: SparkSession, paths: list[str], base: str | None = None) -> DataFrame:
    """Parquet files whose columns drift, unioned by column name.

    Files are grouped by their schema and each group is read in one scan. A
    column missing from a file is NULL for its rows; numbers stored in several
    types are read in the widest. A text column without any value, as an empty
    column of a CSV file is stored, takes the type of the other files. Other
    differing types raise ``ValueError``.
    With ``base``, the folders below it name partition columns.
    """
    groups = paths_by_schema(spark, paths)
    target: dict[str, T.DataType] = {}
    kinds: dict[str, set[str]] = {}
    for schema, _ in groups:
        for f in schema.fields:
            kinds.setdefault(f.name, set()).add(f.dataType.simpleString())
    for schema, group in groups:
        mixed = [f.name for f in schema.fields if f.dataType == T.StringType() and len(kinds[f.name]) > 1]
        values = spark.read.parquet(*group).agg(*[F.count(c) for c in mixed]).first() if mixed else ()
        untyped = {c for c, n in zip(mixed, values) if n == 0}
        for f in schema.fields:
            if f.name in untyped:
                target.setdefault(f.name, T.NullType())
            elif target.get(f.name, T.NullType()) == T.NullType():
                target[f.name] = f.dataType
            else:
                target[f.name] = _widen(f.name, target[f.name], f.dataType)
    frames = []
    for _, group in groups:
        reader = spark.read.option("basePath", base) if base else spark.read
        df = reader.parquet(*group)
        placed = [c for c in df.columns if c not in target]
        frames.append(df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                                  for c, t in target.items()], *placed))
    return union_all(frames)


def seed_lookup(lookup: DataFrame, key: str, types: dict[str, str]) -> DataFrame:
    """A static lookup typed by ``types``; the load fails unless ``key`` is non-NULL and unique."""
    typed = lookup.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
    results = union_all([check_not_null(typed, [key]), check_unique(typed, key)])
    failed = results.filter(F.col("status") == "fail").collect()
    if failed:
        raise CheckFailed(f"lookup key {key!r} is not a key: {[r.asDict() for r in failed]}")
    return typed


def external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Attach files where they lie as a catalog table and return it; nothing is copied.

    A table of that name is pointed to ``location``; its earlier files stay.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{location}'")
    return spark.table(name)


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Path, length and modification time of the files under ``folder``.

    Only file metadata is read: the binary source skips file contents when
    the ``content`` column is not selected.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(folder)
            .select("path", "length", F.col("modificationTime").alias("modification_time")))


# Object paths in the landing area: lake/raw/{service}/{YYYY-MM}/{name}.
LANDED_PATTERN = r"^(?:.*/)?lake/raw/([^/]+)/(\d{4})-(\d{2})/(?:.*/)?([^/]+)$"


def parse_landed(listing: DataFrame) -> DataFrame:
    """Split landing paths into service, year, month and object name."""
    p = F.col("path")
    return listing.select(
        "path", "length",
        F.regexp_extract(p, LANDED_PATTERN, 1).alias("service"),
        F.regexp_extract(p, LANDED_PATTERN, 2).cast("int").alias("year"),
        F.regexp_extract(p, LANDED_PATTERN, 3).cast("int").alias("month"),
        F.regexp_extract(p, LANDED_PATTERN, 4).alias("object_name"))


def file_size_stats(listing: DataFrame) -> DataFrame:
    """Files, total bytes and mean bytes of Parquet data files per service folder.

    Markers and '.tmp' objects are left out; zero-length files count.
    """
    files = parse_landed(listing).filter(F.col("object_name").endswith(".parquet")
                                         & (F.col("service") != ""))
    return (files.groupBy("service")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("total_bytes"))
            .withColumn("mean_bytes", F.col("total_bytes") / F.col("files")))


# Monthly file names: {service}_tripdata_{YYYY}-{MM}.{ext}
FILE_YEAR_PATTERN = r"_tripdata_(\d{4})-\d{2}"


def load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per service, file year (from the name) and monthly file."""
    frames = []
    for service, table in (("green", GREEN), ("yellow", YELLOW), ("fhv", FHV)):
        frames.append(read_table(spark, source_dir, table).select(
            F.lit(service).alias("service"), "source_file"))
    return (union_all(frames)
            .groupBy("service", F.regexp_extract("source_file", FILE_YEAR_PATTERN, 1)
                     .cast("int").alias("year"), "source_file")
            .agg(F.count(F.lit(1)).alias("rows")))


def seed_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment-type lookup as a checked keyed table."""
    return seed_lookup(read_table(spark, source_dir, PAYMENTS), "payment_type",
                       {"payment_type": "int", "description": "string"})


def external_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct pickup locations of the yellow files, queried in place."""
    import uuid

    name = f"yellow_external_{uuid.uuid4().hex[:8]}"
    t = external_table(spark, name, f"{source_dir.rstrip('/')}/{YELLOW}.parquet")
    return t.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("PULocationID").alias("distinct_pickup_locations"))


def file_size_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_size_stats(read_table(spark, source_dir, LANDED))


def load_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_row_counts(spark, source_dir)


EXTERNAL_TABLE_SQL = """
SELECT count(*)::BIGINT AS rows, count(DISTINCT PULocationID)::BIGINT AS distinct_pickup_locations
FROM yellow_tripdata
"""

SEED_LOOKUP_SQL = "SELECT CAST(payment_type AS INTEGER) AS payment_type, description FROM payment_types"

FILE_SIZE_STATS_SQL = r"""
SELECT regexp_extract(path, '^(?:.*/)?lake/raw/([^/]+)/(\d{4})-(\d{2})/(?:.*/)?([^/]+)$', 1) AS service,
       count(*)::BIGINT AS files, sum(length)::BIGINT AS total_bytes,
       sum(length)::DOUBLE / count(*) AS mean_bytes
FROM landed_files
WHERE regexp_extract(path, '^(?:.*/)?lake/raw/([^/]+)/(\d{4})-(\d{2})/(?:.*/)?([^/]+)$', 4) LIKE '%.parquet'
  AND regexp_extract(path, '^(?:.*/)?lake/raw/([^/]+)/(\d{4})-(\d{2})/(?:.*/)?([^/]+)$', 1) <> ''
GROUP BY 1
"""

LOAD_ROW_COUNTS_SQL = r"""
SELECT service, CAST(regexp_extract(source_file, '_tripdata_(\d{4})-\d{2}', 1) AS INTEGER) AS year,
       source_file, count(*)::BIGINT AS rows
FROM (SELECT 'green' AS service, source_file FROM green_tripdata
      UNION ALL SELECT 'yellow', source_file FROM yellow_tripdata
      UNION ALL SELECT 'fhv', source_file FROM fhv_tripdata)
GROUP BY 1, 2, 3
"""


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the declared columns that exist, in declared order, cast to their types.

    Integer columns go through double first, so a value stored as a float
    (such as 1.0) becomes an integer rounded half to even, and NaN becomes
    NULL in every numeric column.
    """
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in have:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            d = c.cast("double")
            c = F.bround(F.when(~F.isnan(d), d), 0).cast(f.dataType)
        elif isinstance(f.dataType, T.DoubleType):
            d = c.cast("double")
            c = F.when(~F.isnan(d), d)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


LOAD_GREEN_MONTH_COLUMNS = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                            "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
                            "tip_amount", "total_amount", "payment_type"]


def load_green_month(spark: SparkSession, green: DataFrame, zones: DataFrame, year: int,
                     month: int, target: str) -> DataFrame:
    """Replace ``target/green_trips`` with one monthly file's green trips and
    ``target/zones`` with the zone lookup; returns the loaded trips.

    Rows are those of ``green_tripdata_YYYY-MM.parquet`` (late pickups and
    repeats included), conformed to the declared green columns. An empty month
    yields an empty table.
    """
    from tripflow.writers.strategies import read_at, write_replace

    name = f"green_tripdata_{year:04d}-{month:02d}.parquet"
    trips = conform_schema(green.filter(F.col("source_file") == name), GREEN_SCHEMA)
    write_replace(trips, f"{target}/green_trips")
    write_replace(zones, f"{target}/zones")
    return read_at(spark, f"{target}/green_trips")


def load_green_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load October 2024 of the green trips into a fresh folder."""
    from tripflow.session import run_folder

    from tripflow.sources.tables import ZONES

    loaded = load_green_month(spark, read_table(spark, source_dir, GREEN),
                              read_table(spark, source_dir, ZONES), 2024, 10,
                              run_folder(spark, "green-month"))
    return loaded.select(*LOAD_GREEN_MONTH_COLUMNS)


LOAD_GREEN_MONTH_SQL = """
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
       CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
       CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount, payment_type
FROM green_tripdata WHERE source_file = 'green_tripdata_2024-10.parquet'
"""
