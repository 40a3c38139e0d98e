"""Column functions on small rows built here, including awkward values."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from tripflow import functions as tf


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_duration_counts_minute_boundaries(spark):
    rows = [(ts("2024-01-01 10:00:59"), ts("2024-01-01 10:01:01")),
            (ts("2024-01-01 10:00:00"), ts("2024-01-01 10:00:59")),
            (ts("2024-01-01 10:05:00"), ts("2024-01-01 10:00:30")),
            (ts("2024-01-01 23:59:59"), ts("2024-01-02 00:00:00")),
            (None, ts("2024-01-01 00:00:00"))]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz")
    got = [r[0] for r in df.select(tf.duration_minutes("p", "d")).collect()]
    assert got == [1, 0, -5, 1, None]


def test_duration_hours(spark):
    df = spark.createDataFrame([(ts("2024-01-01 00:00:00"), ts("2024-01-02 06:30:00"))],
                               "p timestamp_ntz, d timestamp_ntz")
    assert df.select(tf.duration_hours("p", "d")).first()[0] == 30.5


def test_surrogate_key_matches_md5_with_placeholder(spark):
    df = spark.createDataFrame([(1, ts("2024-01-01 08:00:00"), None, "Green")],
                               "v int, p timestamp_ntz, l int, s string")
    got = df.select(tf.surrogate_key("v", tf.ts_text("p"), "l", "s")).first()[0]
    text = f"1-2024-01-01 08:00:00-{tf.SURROGATE_NULL}-Green"
    assert got == hashlib.md5(text.encode()).hexdigest()


def test_vendor_names(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (6,), (None,)], "v int")
    got = [r[0] for r in df.select(tf.vendor_name("v")).collect()]
    assert got == ["Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None, None]


def test_money_rounds_half_up_and_nan_is_null(spark):
    df = spark.createDataFrame([(1.0005,), (-2.5,), (float("nan"),), (None,), (12.29,)], "x double")
    got = [r[0] for r in df.select(tf.to_money("x")).collect()]
    assert got == [Decimal("1.001"), Decimal("-2.500"), None, None, Decimal("12.290")]


def test_safe_cast(spark):
    df = spark.createDataFrame([("12",), ("x",)], "s string")
    got = [r[0] for r in df.select(tf.safe_cast("s", "int")).collect()]
    assert got == [12, None]


def test_month_start_and_session_id(spark):
    df = spark.createDataFrame([(74, ts("2024-10-22 08:15:01"))], "loc int, t timestamp_ntz")
    r = df.select(tf.month_start("t"), tf.session_id("loc", "t")).first()
    assert r[0] == dt.date(2024, 10, 1)
    assert r[1] == "74_2024-10-22 08:15:01.000"


def test_percent_half_up(spark):
    df = spark.createDataFrame([(1, 8)], "a long, b long")
    assert df.select(tf.percent_of("a", "b")).first()[0] == 12.5
    df = spark.createDataFrame([(2667, 10000)], "a long, b long")
    assert df.select(tf.percent_of("a", "b")).first()[0] == 26.67
    assert df.select(F.lit(1)).count() == 1


def test_percent_exact_halves(spark):
    # 97 of 800 is 12.125 percent exactly; binary floating point would give 12.12.
    df = spark.createDataFrame([(97, 800)], "a long, b long")
    assert df.select(tf.percent_of("a", "b")).first()[0] == 12.13
