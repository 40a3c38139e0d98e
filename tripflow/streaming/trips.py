"""Trips of the message topic, each once however often its message was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import nan_to_null, parse_utc
from tripflow.streaming.topic import PAYLOAD_FIELDS, well_formed

TRIP_COLUMNS = ["partition_id", "msg_offset", "published_at", "pickup_datetime", "dropoff_datetime", "PULocationID", "pickup_zone",
                "DOLocationID", "dropoff_zone", "passenger_count", "trip_distance", "tip_amount", "total_amount"]
FIELDS = [name for name, _ in PAYLOAD_FIELDS]


def sent_trips(messages: DataFrame) -> DataFrame:
    """The message's place in the topic (``sent``) and its eight fields; NaN is NULL."""
    m = F.col("m")
    return well_formed(messages).select(
        F.struct("published_at", "partition_id", "msg_offset").alias("sent"),
        *[(nan_to_null(m[name]) if kind.typeName() == "double" else m[name]).alias(name) for name, kind in PAYLOAD_FIELDS])


def first_messages(trips: DataFrame) -> DataFrame:
    """One row for each trip, that is for equal values of all fields, with its first message."""
    return trips.groupBy(*FIELDS).agg(F.min("sent").alias("sent"))


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Typed times and the names of the pickup and dropoff zones; trips without a zone stay."""
    rows = trips.select("sent.*", parse_utc("lpep_pickup_datetime").alias("pickup_datetime"),
                        parse_utc("lpep_dropoff_datetime").alias("dropoff_datetime"), *FIELDS[2:])
    for side in ("pickup", "dropoff"):
        own = "PULocationID" if side == "pickup" else "DOLocationID"
        names = zones.select(F.col("LocationID").alias(own), F.col("Zone").alias(f"{side}_zone"))
        rows = rows.join(names, own, "left")
    return rows


LOAD_TRIPS_SQL = r"""
WITH m AS (
  SELECT *, regexp_replace(payload, ':\s*NaN', ': null', 'g') AS text, CASE WHEN json_valid(text) THEN text END AS p
  FROM trip_messages
), j AS (
  SELECT partition_id, msg_offset, published_at,
         json_extract_string(p, '$.lpep_pickup_datetime') AS pickup, json_extract_string(p, '$.lpep_dropoff_datetime') AS dropoff,
         TRY_CAST(json_extract_string(p, '$.PULocationID') AS INTEGER) AS PULocationID,
         TRY_CAST(json_extract_string(p, '$.DOLocationID') AS INTEGER) AS DOLocationID,
         TRY_CAST(json_extract_string(p, '$.passenger_count') AS DOUBLE) AS passenger_count,
         TRY_CAST(json_extract_string(p, '$.trip_distance') AS DOUBLE) AS trip_distance,
         TRY_CAST(json_extract_string(p, '$.tip_amount') AS DOUBLE) AS tip_amount,
         TRY_CAST(json_extract_string(p, '$.total_amount') AS DOUBLE) AS total_amount
  FROM m WHERE json_type(p) = 'OBJECT'
), t AS (
  SELECT * FROM j WHERE try_strptime(pickup, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pickup, dropoff, PULocationID, DOLocationID, passenger_count, trip_distance,
                                          tip_amount, total_amount ORDER BY published_at, partition_id, msg_offset) = 1
)
SELECT partition_id, msg_offset, published_at, CAST(try_strptime(pickup, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS pickup_datetime,
       CAST(try_strptime(dropoff, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS dropoff_datetime, PULocationID, p.Zone AS pickup_zone,
       DOLocationID, d.Zone AS dropoff_zone, passenger_count, trip_distance, tip_amount, total_amount
FROM t LEFT JOIN taxi_zones p ON p.LocationID = PULocationID LEFT JOIN taxi_zones d ON d.LocationID = DOLocationID
"""
