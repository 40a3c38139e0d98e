"""How many trips are under way at once, to size the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import day_of
from tripflow.plans.warehouse import FCT_TRIPS_SQL, Model
from tripflow.session import prepare, write_aside


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Trips under way, their largest number at one moment, and that moment, per service and day.

    A trip is under way from its pickup to just before its dropoff; trips that
    end before they begin never are. Starts and ends are first summed per
    moment. Each day is then added up on its own, from the number of trips that
    the days before it hand over, so no task sees more than one day of a service.
    """
    rows = trips.filter("dropoff_datetime > pickup_datetime")
    last_day = day_of(F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    service = "service_type"
    changes = (rows.select(service, day_of("pickup_datetime").alias("day"), F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change"))
               .union(rows.select(service, last_day, "dropoff_datetime", F.lit(-1)))
               .groupBy(service, "day", "moment").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starts")))
    changes = write_aside(changes)
    in_order = Window.partitionBy(service).orderBy("day")  # one row for each day
    days = changes.groupBy(service, "day").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")).withColumns({
        "carried": F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "next": F.lead("day").over(in_order)})
    days = write_aside(days)

    midnight = F.col("day").cast("timestamp_ntz")
    moments = changes.select(service, "day", "moment", "change").union(days.select(service, "day", midnight, F.lit(0)))
    within = Window.partitionBy(service, "day").orderBy("moment")  # equal moments count together
    levels = moments.withColumn("level", F.sum("change").over(within)).groupBy(service, "day").agg(
        F.max("level").alias("level"), F.min_by("moment", F.struct(-F.col("level"), "moment")).alias("peak_time"))
    busy = days.join(levels, [service, "day"]).select(
        service, "day", (F.col("carried") + F.col("starts")).alias("trips"), (F.col("carried") + F.col("level")).alias("peak_trips"), "peak_time")

    # Days on which trips go on, but none starts or ends.
    left = F.col("carried") + F.col("change")
    between = F.sequence(F.date_add("day", 1), F.date_sub("next", 1))
    quiet = (days.filter((left > 0) & (F.datediff("next", "day") > 1)).select(service, F.explode(between).alias("day"), left.alias("trips"))
             .select(service, "day", "trips", F.col("trips").alias("peak_trips"), midnight.alias("peak_time")))
    return busy.union(quiet)


def trips_in_progress_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips under way over the fact rows of ``source_dir``."""
    prepare(spark)
    return trips_in_progress(Model(spark, source_dir).fct_trips)


TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (
  SELECT service_type, pickup_datetime AS p, dropoff_datetime AS d FROM ({FCT_TRIPS_SQL}) WHERE dropoff_datetime > pickup_datetime
), c AS (
  SELECT service_type, p, d, CAST(unnest(generate_series(date_trunc('day', p), date_trunc('day', d - INTERVAL 1 microsecond), INTERVAL 1 day)) AS DATE) AS day
  FROM t
), e AS (
  SELECT service_type, day, greatest(p, CAST(day AS TIMESTAMP)) AS moment, 1 AS n FROM c
  UNION ALL SELECT service_type, day, d, -1 FROM c WHERE d < day + INTERVAL 1 day
), s AS (
  SELECT service_type, day, moment, sum(sum(n)) OVER (PARTITION BY service_type, day ORDER BY moment) AS level FROM e GROUP BY 1, 2, 3
), b AS (
  SELECT service_type, day, level, moment FROM s
  QUALIFY row_number() OVER (PARTITION BY service_type, day ORDER BY level DESC, moment) = 1
)
SELECT service_type, day, (SELECT count(*) FROM c WHERE c.service_type = b.service_type AND c.day = b.day)::BIGINT AS trips,
       level::BIGINT AS peak_trips, moment AS peak_time
FROM b
"""
