"""The warehouse models match their SQL statements over the raw tables."""

import pytest

import oracle
from tripflow.plans import staging, warehouse

CASES = [
    ("stg_green_trips", lambda m: m.stg_green, staging.STG_GREEN_TRIPS_SQL, staging.GREEN_COLUMNS),
    ("stg_yellow_trips", lambda m: m.stg_yellow, staging.STG_YELLOW_TRIPS_SQL, staging.YELLOW_COLUMNS),
    ("dim_zones", lambda m: m.zones, warehouse.DIM_ZONES_SQL, None),
    ("int_trips_unioned", lambda m: m.unioned, warehouse.INT_TRIPS_UNIONED_SQL, warehouse.UNIONED_COLUMNS),
    ("int_trips", lambda m: m.int_trips, warehouse.INT_TRIPS_SQL, warehouse.INT_TRIPS_COLUMNS),
    ("fct_trips", lambda m: m.fct_trips, warehouse.FCT_TRIPS_SQL, warehouse.FCT_TRIPS_COLUMNS),
    ("dim_vendors", lambda m: m.dim_vendors, warehouse.DIM_VENDORS_SQL, ["vendor_id", "vendor_name"]),
    ("fct_monthly_zone_revenue", lambda m: m.mart, warehouse.FCT_MONTHLY_ZONE_REVENUE_SQL,
     warehouse.MART_COLUMNS),
]


@pytest.mark.parametrize("folder_name", ["sf", "odd"])
@pytest.mark.parametrize("name,frame,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, request, folder_name, name, frame, sql, columns):
    folder = request.getfixturevalue(folder_name)
    df = frame(warehouse.Model(spark, folder))
    oracle.assert_same(df, oracle.duck_over(folder), sql, columns)


def test_fhv_staging_keeps_blank_bases(spark, sf):
    df = staging.stg_fhv_trips_job(spark, sf)
    oracle.assert_same(df, oracle.duck_over(sf), staging.STG_FHV_TRIPS_SQL)


def test_fact_contract_and_keys(spark, sf):
    from pyspark.sql import functions as F

    from tripflow.quality.checks import schema_mismatches

    fact = warehouse.Model(spark, sf).fct_trips
    assert schema_mismatches(fact, warehouse.FCT_TRIPS_CONTRACT) == []
    stats = fact.agg(F.count("*").alias("n"), F.count_distinct("trip_id").alias("ids"),
                     F.count_if(F.col("trip_id").isNull()).alias("null_ids")).first()
    assert stats["n"] == stats["ids"] and stats["null_ids"] == 0


def test_dedup_keeps_earliest_dropoff_then_smallest_total(spark):
    # Made-up staged rows sharing one trip key, with NULL and tied dropoffs.
    import datetime as dt
    from decimal import Decimal

    from pyspark.sql import functions as F

    p = dt.datetime(2024, 1, 1, 8, 0)
    rows = [(None, Decimal("5")), (dt.datetime(2024, 1, 1, 8, 20), Decimal("9")),
            (dt.datetime(2024, 1, 1, 8, 10), Decimal("7")),
            (dt.datetime(2024, 1, 1, 8, 10), Decimal("3"))]
    base = spark.createDataFrame([(1, p, 10, d, t) for d, t in rows],
                                 "vendor_id int, pickup_datetime timestamp_ntz, "
                                 "pickup_location_id int, dropoff_datetime timestamp_ntz, "
                                 "total_amount decimal(18,3)")
    cols = [(F.col(c) if c in base.columns else F.lit(None)).cast(
        "decimal(18,3)" if c in ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                                 "tolls_amount", "ehail_fee", "improvement_surcharge")
        else ("string" if c == "store_and_fwd_flag" else
              ("timestamp_ntz" if c.endswith("datetime") else
               ("decimal(18,3)" if c == "total_amount" else "int")))).alias(c)
        for c in staging.GREEN_COLUMNS]
    unioned = warehouse.int_trips_unioned(base.select(*cols), base.select(*cols).limit(0).drop(
        "trip_type", "ehail_fee"))
    kept = warehouse.int_trips(unioned, spark.createDataFrame([(0, "Flex fare")],
                                                              "payment_type int, description string"))
    got = kept.collect()
    assert len(got) == 1
    assert got[0]["dropoff_datetime"] == dt.datetime(2024, 1, 1, 8, 10)
    assert got[0]["total_amount"] == Decimal("3.000")
    assert got[0]["payment_type"] == 0 and got[0]["payment_type_description"] == "Flex fare"
