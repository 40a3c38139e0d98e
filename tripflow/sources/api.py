"""Paged API responses to a typed trips table.

Each stored response is one page of a feed: ``feed, page, fetched_at,
http_status, body`` with a JSON array of trip objects. A feed is read from
page 1 up to, not including, its first empty page; pages after it are not part
of the data, and a page fetched twice counts once. Bodies are parsed with a
declared schema by ``from_json`` inside the JVM, then exploded into rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import parse_utc
from tripflow.operators.dedup import keep_first
from tripflow.sources.tables import API_PAGES, read_table

# Trip objects as the API sends them: field names and types.
API_TRIP_FIELDS = [
    ("vendor_name", T.StringType()),
    ("Trip_Pickup_DateTime", T.StringType()),
    ("Trip_Dropoff_DateTime", T.StringType()),
    ("Passenger_Count", T.LongType()),
    ("Trip_Distance", T.DoubleType()),
    ("Start_Lon", T.DoubleType()),
    ("Start_Lat", T.DoubleType()),
    ("Rate_Code", T.StringType()),
    ("store_and_forward", T.DoubleType()),
    ("End_Lon", T.DoubleType()),
    ("End_Lat", T.DoubleType()),
    ("Payment_Type", T.StringType()),
    ("Fare_Amt", T.DoubleType()),
    ("surcharge", T.DoubleType()),
    ("mta_tax", T.StringType()),
    ("Tip_Amt", T.DoubleType()),
    ("Tolls_Amt", T.DoubleType()),
    ("Total_Amt", T.DoubleType()),
]
API_TRIP_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, t) for n, t in API_TRIP_FIELDS]))

# Text fields that hold times.
_TIME_FIELDS = {"Trip_Pickup_DateTime", "Trip_Dropoff_DateTime"}


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime`` to ``trip_pickup_date_time``; ``Fare_Amt`` to ``fare_amt``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    return re.sub(r"_+", "_", s).strip("_").lower()


def pages_before_first_empty(pages: DataFrame, schema=API_TRIP_SCHEMA) -> DataFrame:
    """Distinct pages of each feed that come before its first empty page.

    Returns ``feed, page, records`` where ``records`` is the parsed array.
    The first empty page per feed is found in the raw text by an aggregation
    (one row per feed), which is then joined back, so no feed's pages gather in
    one task and only the pages kept are parsed.
    """
    once = keep_first(pages.select("feed", "page", "fetched_at", "body"), ["feed", "page"],
                      [F.col("fetched_at").asc()])
    first_empty = (once.filter(F.col("body").rlike(r"^\s*\[\s*\]\s*$"))
                   .groupBy("feed").agg(F.min("page").alias("_stop")))
    cut = once.join(first_empty, "feed", "left")
    return (cut.filter(F.col("_stop").isNull() | (F.col("page") < F.col("_stop")))
            .select("feed", "page", F.from_json("body", schema).alias("records")))


def api_trips(pages: DataFrame) -> DataFrame:
    """One typed row per trip object, with snake-case names and UTC times."""
    records = pages_before_first_empty(pages).select(F.explode("records").alias("r"))
    cols = []
    for name, _ in API_TRIP_FIELDS:
        c = F.col(f"r.{name}")
        if name in _TIME_FIELDS:
            c = parse_utc(c)
        cols.append(c.alias(snake_case(name)))
    return records.select(*cols)


def load_api_trips(spark: SparkSession, pages: DataFrame, target: str) -> DataFrame:
    """Drop and reload the trips table at ``target`` from the stored pages.

    The table and its load state are replaced on every run (a full refresh);
    no high-water mark is kept. Returns the loaded table.
    """
    from tripflow.writers.strategies import read_at, write_replace

    write_replace(api_trips(pages), target)
    return read_at(spark, target)


def load_api_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the stored API pages into a fresh table and return it."""
    from tripflow.session import prepare, run_folder

    prepare(spark)
    target = run_folder(spark, "api") + "/trips"
    return load_api_trips(spark, read_table(spark, source_dir, API_PAGES), target)


def api_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed API trips, computed without writing."""
    from tripflow.session import prepare

    prepare(spark)
    return api_trips(read_table(spark, source_dir, API_PAGES))


LOAD_API_TRIPS_SQL = """
WITH p AS (
  SELECT feed, page, min_by(body, fetched_at) AS body FROM api_trip_pages GROUP BY feed, page
), s AS (
  SELECT feed, min(page) AS stop FROM p WHERE json_array_length(body) = 0 GROUP BY feed
), kept AS (
  SELECT p.* FROM p LEFT JOIN s USING (feed) WHERE s.stop IS NULL OR p.page < s.stop
), r AS (
  SELECT unnest(from_json(body, '[{"vendor_name":"VARCHAR","Trip_Pickup_DateTime":"VARCHAR",
    "Trip_Dropoff_DateTime":"VARCHAR","Passenger_Count":"BIGINT","Trip_Distance":"DOUBLE",
    "Start_Lon":"DOUBLE","Start_Lat":"DOUBLE","Rate_Code":"VARCHAR","store_and_forward":"DOUBLE",
    "End_Lon":"DOUBLE","End_Lat":"DOUBLE","Payment_Type":"VARCHAR","Fare_Amt":"DOUBLE",
    "surcharge":"DOUBLE","mta_tax":"VARCHAR","Tip_Amt":"DOUBLE","Tolls_Amt":"DOUBLE",
    "Total_Amt":"DOUBLE"}]')) AS t FROM kept
)
SELECT t.vendor_name, CAST(strptime(t.Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ)
         AS trip_pickup_date_time,
       CAST(strptime(t.Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ)
         AS trip_dropoff_date_time,
       t.Passenger_Count AS passenger_count, t.Trip_Distance AS trip_distance,
       t.Start_Lon AS start_lon, t.Start_Lat AS start_lat, t.Rate_Code AS rate_code,
       t.store_and_forward, t.End_Lon AS end_lon, t.End_Lat AS end_lat,
       t.Payment_Type AS payment_type, t.Fare_Amt AS fare_amt, t.surcharge, t.mta_tax,
       t.Tip_Amt AS tip_amt, t.Tolls_Amt AS tolls_amt, t.Total_Amt AS total_amt
FROM r
"""

PICKUP_DATE_RANGE_SQL = f"""
SELECT min(trip_pickup_date_time) AS first_pickup, max(trip_pickup_date_time) AS last_pickup
FROM ({LOAD_API_TRIPS_SQL})
"""

PAYMENT_SHARE_SQL = f"""
WITH c AS (SELECT payment_type, count(*)::BIGINT AS trips FROM ({LOAD_API_TRIPS_SQL}) GROUP BY 1)
SELECT payment_type, trips, round(100.0 * trips / sum(trips) OVER (), 2)::DOUBLE AS percent FROM c
"""

TOTAL_TIPS_SQL = f"""
SELECT CAST(round(sum(CAST(tip_amt AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_tips
FROM ({LOAD_API_TRIPS_SQL})
"""


def pickup_date_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tripflow.plans.analytics import pickup_date_range

    return pickup_date_range(api_trips_job(spark, source_dir))


def payment_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tripflow.plans.analytics import payment_share

    return payment_share(api_trips_job(spark, source_dir))


def total_tips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tripflow.plans.analytics import total_tips

    return total_tips(api_trips_job(spark, source_dir))
