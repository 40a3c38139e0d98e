"""Windowed runs: raw ingestion, clean staging and the daily trips report.

A run covers a half-open window ``[start, end)`` of pickup time and a list of
services. Each target is refreshed for the window only (see
``write_time_interval``), so reruns and backfills touch nothing outside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import day_of, month_start, to_code, to_money
from tripflow.operators.dedup import keep_first
from tripflow.operators.filters import in_window, month_bounds
from tripflow.operators.topk import top_k
from tripflow.quality.checks import column_checks, enforce, union_all
from tripflow.session import prepare, run_folder
from tripflow.sources.tables import PAYMENTS, RAW_TRIPS, read_table
from tripflow.writers.strategies import (read_at, table_exists, window_days, write_append,
                                         write_time_interval)

DEFAULT_SERVICES = ("green", "yellow")
DEFAULT_WINDOW = (dt.date(2024, 10, 1), dt.date(2024, 11, 1))
DEFAULT_REPORT_WINDOW = (dt.date(2024, 1, 1), dt.date(2025, 1, 1))
DEFAULT_BACKFILL = ((2024, 1), (2024, 3))

# Raw pickup/dropoff column prefix per service.
_PREFIX = {"green": "lpep", "yellow": "tpep"}

CLEAN_COLUMNS = ["service_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                 "dropoff_location_id", "fare_amount", "vendor_id", "payment_type",
                 "payment_type_name", "tip_amount", "total_amount", "trip_distance",
                 "passenger_count"]
# Rows equal in these columns are one trip in clean staging.
CLEAN_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id",
             "dropoff_location_id", "fare_amount", "service_type"]

REPORT_COLUMNS = ["trip_date", "service_type", "payment_type_name", "trip_count",
                  "total_fare", "total_tip", "total_amount"]


def trip_shape(raw: DataFrame, service: str) -> DataFrame:
    """Raw trips of one service renamed and typed to the clean staging shape.

    ``extracted_at`` is kept when the rows carry one.
    """
    p = _PREFIX[service]
    cols = [
        F.lit(service).alias("service_type"),
        F.col(f"{p}_pickup_datetime").alias("pickup_datetime"),
        F.col(f"{p}_dropoff_datetime").alias("dropoff_datetime"),
        to_code("PULocationID").alias("pickup_location_id"),
        to_code("DOLocationID").alias("dropoff_location_id"),
        to_money("fare_amount").alias("fare_amount"),
        to_code("VendorID").alias("vendor_id"),
        to_code("payment_type").alias("payment_type"),
        to_money("tip_amount").alias("tip_amount"),
        to_money("total_amount").alias("total_amount"),
        to_money("trip_distance").alias("trip_distance"),
        to_code("passenger_count").alias("passenger_count"),
    ]
    if "extracted_at" in raw.columns:
        cols.append(F.col("extracted_at"))
    return raw.select(*cols)


def stg_clean_trips(trips: DataFrame, payment_types: DataFrame, start, end) -> DataFrame:
    """Clean staging of trips in the window.

    Keeps rows with pickup in ``[start, end)``, non-NULL pickup, dropoff, both
    locations and fare, and no negative fare or total. Rows equal in the
    trip key collapse to one: the latest ``extracted_at`` when present, then
    the smallest remaining values. Adds the payment type's name (NULL when the
    code has no lookup row).
    """
    rows = trips.filter(
        in_window("pickup_datetime", start, end)
        & F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
        & F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
        & F.col("fare_amount").isNotNull()
        & (F.col("fare_amount") >= 0)
        & (F.col("total_amount").isNull() | (F.col("total_amount") >= 0)))
    order = []
    if "extracted_at" in rows.columns:
        order.append(F.col("extracted_at").desc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in CLEAN_COLUMNS
              if c not in CLEAN_KEY and c != "payment_type_name"]
    kept = keep_first(rows, CLEAN_KEY, order)
    names = payment_types.select(F.col("payment_type").cast("int").alias("_code"),
                                 F.col("description").alias("payment_type_name"))
    named = kept.join(names, F.col("payment_type") == F.col("_code"), "left")
    return named.select(*CLEAN_COLUMNS)


def daily_trips_report(clean: DataFrame) -> DataFrame:
    """Trips and exact money sums per pickup day, service and payment name."""
    return (clean.groupBy(F.to_date("pickup_datetime").alias("trip_date"),
                          "service_type", "payment_type_name")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("fare_amount").cast("decimal(28,3)").alias("total_fare"),
                 F.sum("tip_amount").cast("decimal(28,3)").alias("total_tip"),
                 F.sum("total_amount").cast("decimal(28,3)").alias("total_amount")))


def raw_trips_of(spark: SparkSession, source_dir: str, services) -> DataFrame:
    """Raw trips of the listed services in the clean staging shape."""
    frames = [trip_shape(read_table(spark, source_dir, RAW_TRIPS[s]), s) for s in services]
    return union_all(frames)


def stg_clean_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean staging of green and yellow trips over the default window."""
    return stg_clean_trips(raw_trips_of(spark, source_dir, DEFAULT_SERVICES),
                           read_table(spark, source_dir, PAYMENTS), *DEFAULT_WINDOW)


def daily_trips_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the daily report for the default window in a fresh folder.

    The report table is partitioned by trip date; only the window's days are
    replaced. Returns the window's rows as written.
    """
    path = run_folder(spark, "trips-report") + "/trips_report"
    start, end = DEFAULT_WINDOW
    report = daily_trips_report(stg_clean_trips_job(spark, source_dir))
    write_time_interval(report, path, "trip_date", start, end, date_column="trip_date",
                        grain="date")
    return read_at(spark, path).select(*REPORT_COLUMNS).filter(in_window("trip_date", start, end))


def top_payment_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten payment names with most trips in the report over the default year."""
    clean = stg_clean_trips(raw_trips_of(spark, source_dir, DEFAULT_SERVICES),
                            read_table(spark, source_dir, PAYMENTS), *DEFAULT_REPORT_WINDOW)
    per_type = (daily_trips_report(clean).groupBy("payment_type_name")
                .agg(F.sum("trip_count").alias("trips")))
    return top_k(per_type, 10, [F.col("trips").desc(), F.col("payment_type_name").asc_nulls_last()])


# ---------------------------------------------------------------------------
# Windowed runs that write.

def stage_and_report_window(spark: SparkSession, source_dir: str, lake: str, start, end,
                            services=DEFAULT_SERVICES, extracted_at=None) -> DataFrame:
    """One windowed run over the lake folder ``lake``.

    1. Ingestion appends the window's raw rows of each service to
       ``raw_<service>`` with the run's ``extracted_at``.
    2. Clean staging for the window replaces ``staging_trips`` rows inside it.
    3. The daily report replaces ``trips_report`` rows inside it.
    4. Column tests on both targets fail the run on any violation.

    Returns the window's report rows as written.
    """
    prepare(spark)
    stamp = F.lit(extracted_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    schemas = {}
    for s in services:
        p = _PREFIX[s]
        raw = read_table(spark, source_dir, RAW_TRIPS[s])
        batch = (raw.filter(in_window(f"{p}_pickup_datetime", start, end))
                 .withColumn("extracted_at", stamp)
                 .withColumn("pickup_month", month_start(f"{p}_pickup_datetime")))
        write_append(batch, f"{lake}/raw_{s}", ["pickup_month"])
        schemas[s] = batch.schema

    months = F.col("pickup_month").between(month_start(F.lit(start).cast("timestamp_ntz")),
                                           month_start(F.lit(end).cast("timestamp_ntz")))
    shaped = union_all([trip_shape(read_at(spark, f"{lake}/raw_{s}", schemas[s]).filter(months), s)
                        for s in services])
    clean = stg_clean_trips(shaped, read_table(spark, source_dir, PAYMENTS), start, end)
    write_time_interval(clean, f"{lake}/staging_trips", "pickup_datetime", start, end,
                        date_column="pickup_date", only=F.col("service_type").isin(list(services)))

    # A day's report covers the whole day and all services, whatever part of them this run staged.
    days = window_days(start, end)
    staged_schema = clean.withColumn("pickup_date", day_of("pickup_datetime")).schema
    staged = read_at(spark, f"{lake}/staging_trips", staged_schema).filter(F.col("pickup_date").isin(days))
    report = daily_trips_report(staged.select(*CLEAN_COLUMNS))
    write_time_interval(report, f"{lake}/trips_report", "trip_date", start, end,
                        date_column="trip_date", grain="date")

    written = read_at(spark, f"{lake}/trips_report", report.schema).select(*REPORT_COLUMNS)
    enforce(union_all([
        column_checks(staged, not_null=["pickup_datetime", "dropoff_datetime",
                                        "pickup_location_id", "dropoff_location_id",
                                        "fare_amount", "service_type"],
                      non_negative=["fare_amount", "total_amount"], label="staging_trips"),
        column_checks(written.filter(F.col("trip_date").isin(days)),
                      not_null=["trip_date", "service_type", "trip_count"],
                      non_negative=["total_fare", "total_amount"], positive=["trip_count"],
                      label="trips_report"),
    ]))
    return written.filter(F.col("trip_date").isin(days))


def stage_and_report_window_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A windowed run over the default window into a fresh lake folder."""
    lake = run_folder(spark, "lake")
    out = stage_and_report_window(spark, source_dir, lake, *DEFAULT_WINDOW)
    return out.select("trip_date", "service_type", "payment_type_name", "trip_count", "total_fare")


def months_between(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    (y, m), out = first, []
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill_trip_months(spark: SparkSession, source_dir: str, lake: str,
                         first: tuple[int, int], last: tuple[int, int],
                         services=DEFAULT_SERVICES) -> DataFrame:
    """Run the windowed job once per month of the range, in order.

    Each finished month is recorded with its service in ``lake/_backfill_done``;
    a restarted backfill loads only the services and months not recorded there.
    Returns the report rows of the whole range.
    """
    done_path = f"{lake}/_backfill_done"
    done = set()
    if table_exists(spark, done_path):
        done = {(r["year"], r["month"], r["service"]) for r in read_at(spark, done_path).collect()}
    for y, m in months_between(first, last):
        missing = [s for s in services if (y, m, s) not in done]
        if not missing:
            continue
        start, end = month_bounds(y, m)
        stage_and_report_window(spark, source_dir, lake, start, end, missing)
        write_append(spark.createDataFrame([(y, m, s) for s in missing],
                                           "year int, month int, service string"), done_path)
    start, _ = month_bounds(*first)
    _, end = month_bounds(*last)
    return (read_at(spark, f"{lake}/trips_report").select(*REPORT_COLUMNS)
            .filter(in_window("trip_date", start, end)))


def backfill_trip_months_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the default months into a fresh lake folder."""
    lake = run_folder(spark, "lake")
    out = backfill_trip_months(spark, source_dir, lake, *DEFAULT_BACKFILL)
    return out.select("trip_date", "service_type", "payment_type_name", "trip_count")


def stg_clean_trips_sql(start: str, end: str) -> str:
    """Clean staging in DuckDB SQL for the window ``[start, end)``."""
    return _STG_CLEAN_TRIPS_TEMPLATE.replace("{start}", start).replace("{end}", end)


_STG_CLEAN_TRIPS_TEMPLATE = """
WITH t AS (
  SELECT 'green' AS service_type, lpep_pickup_datetime AS pickup_datetime,
         lpep_dropoff_datetime AS dropoff_datetime, CAST(PULocationID AS INTEGER) AS pickup_location_id,
         CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         CAST(round(fare_amount, 3) AS DECIMAL(18,3)) AS fare_amount, CAST(VendorID AS INTEGER) AS vendor_id,
         CAST(payment_type AS INTEGER) AS payment_type,
         CAST(round(tip_amount, 3) AS DECIMAL(18,3)) AS tip_amount,
         CAST(round(total_amount, 3) AS DECIMAL(18,3)) AS total_amount,
         CAST(round(trip_distance, 3) AS DECIMAL(18,3)) AS trip_distance,
         CAST(passenger_count AS INTEGER) AS passenger_count
  FROM green_tripdata
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS INTEGER),
         CAST(DOLocationID AS INTEGER), CAST(round(fare_amount, 3) AS DECIMAL(18,3)),
         CAST(VendorID AS INTEGER), CAST(payment_type AS INTEGER),
         CAST(round(tip_amount, 3) AS DECIMAL(18,3)), CAST(round(total_amount, 3) AS DECIMAL(18,3)),
         CAST(round(trip_distance, 3) AS DECIMAL(18,3)), CAST(passenger_count AS INTEGER)
  FROM yellow_tripdata
), f AS (
  SELECT * FROM t
  WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
    AND dropoff_datetime IS NOT NULL AND pickup_location_id IS NOT NULL
    AND dropoff_location_id IS NOT NULL AND fare_amount IS NOT NULL AND fare_amount >= 0
    AND (total_amount IS NULL OR total_amount >= 0)
  QUALIFY row_number() OVER (
    PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
                 fare_amount, service_type
    ORDER BY vendor_id ASC NULLS LAST, payment_type ASC NULLS LAST, tip_amount ASC NULLS LAST,
             total_amount ASC NULLS LAST, trip_distance ASC NULLS LAST,
             passenger_count ASC NULLS LAST) = 1
)
SELECT f.service_type, f.pickup_datetime, f.dropoff_datetime, f.pickup_location_id,
       f.dropoff_location_id, f.fare_amount, f.vendor_id, f.payment_type,
       p.description AS payment_type_name, f.tip_amount, f.total_amount, f.trip_distance,
       f.passenger_count
FROM f LEFT JOIN payment_types p ON f.payment_type = p.payment_type
"""

STG_CLEAN_TRIPS_SQL = stg_clean_trips_sql("2024-10-01", "2024-11-01")


def daily_trips_report_sql(start: str, end: str) -> str:
    """The daily report in DuckDB SQL for the window ``[start, end)``."""
    return f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, service_type, payment_type_name,
       count(*)::BIGINT AS trip_count, CAST(sum(fare_amount) AS DECIMAL(28,3)) AS total_fare,
       CAST(sum(tip_amount) AS DECIMAL(28,3)) AS total_tip,
       CAST(sum(total_amount) AS DECIMAL(28,3)) AS total_amount
FROM ({stg_clean_trips_sql(start, end)}) GROUP BY 1, 2, 3
"""


DAILY_TRIPS_REPORT_SQL = daily_trips_report_sql("2024-10-01", "2024-11-01")

TOP_PAYMENT_TYPES_SQL = f"""
SELECT payment_type_name, sum(trip_count)::BIGINT AS trips
FROM ({daily_trips_report_sql("2024-01-01", "2025-01-01")})
GROUP BY 1 ORDER BY trips DESC, payment_type_name ASC NULLS LAST LIMIT 10
"""

BACKFILL_TRIP_MONTHS_SQL = f"""
SELECT trip_date, service_type, payment_type_name, trip_count
FROM ({daily_trips_report_sql("2024-01-01", "2024-04-01")})
"""

STAGE_AND_REPORT_WINDOW_SQL = f"""
SELECT trip_date, service_type, payment_type_name, trip_count, total_fare
FROM ({DAILY_TRIPS_REPORT_SQL})
"""
