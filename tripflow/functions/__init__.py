"""Column functions shared by the models, checks and stream jobs.

All of them return ``Column`` expressions built from Spark's own functions, so
they stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and distance are staged as exact decimals with three places.
MONEY = "decimal(18,3)"

# Text written for a NULL part of a surrogate key; the common dbt-utils
# convention, kept so keys agree with tables built that way.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Vendor codes and their names; any other code has no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

# Text layout of trip times in keys, messages and API payloads.
TS_TEXT = "yyyy-MM-dd HH:mm:ss"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def strict_cast(c: str | Column, data_type: str) -> Column:
    """Cast that fails the job on a value the type cannot hold."""
    return col(c).cast(data_type)


def safe_cast(c: str | Column, data_type: str, strict: bool = False) -> Column:
    """Cast that yields NULL on failure, or a strict cast when ``strict``."""
    return strict_cast(c, data_type) if strict else col(c).try_cast(data_type)


def to_money(c: str | Column) -> Column:
    """Double to ``decimal(18,3)``, rounded half up to three places; NaN is NULL.

    Spark's double-to-decimal cast already rounds half up from the double's
    shortest decimal text, so no separate ``round`` pass is needed.
    """
    return nan_to_null(c).cast(MONEY)


def to_code(c: str | Column) -> Column:
    """Integer code as ``int``."""
    return col(c).cast("int")


def to_code_or_null(c: str | Column) -> Column:
    """Integer code as ``int``; text that is no whole number and numbers out of range are NULL."""
    return safe_cast(c, "int")


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values joined by ``-``, NULL parts as a placeholder.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``.
    """
    parts = []
    for c in cols:
        c = col(c)
        parts.append(F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL)))
    return F.md5(F.concat_ws("-", *parts))


def ts_text(c: str | Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(col(c), TS_TEXT)


def vendor_name(c: str | Column) -> Column:
    """Name of a vendor code; NULL for codes without a name."""
    c = col(c)
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = (F.when(c == code, F.lit(name)) if expr is None
                else expr.when(c == code, F.lit(name)))
    return expr


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, zone-free."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), col(c).cast("timestamp_ntz"))


def duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Minute boundaries crossed from pickup to dropoff, as bigint.

    Both ends are truncated to the minute before subtracting, so 10:00:59 to
    10:01:01 is one minute; negative when the dropoff precedes the pickup.
    """
    return (F.floor(epoch_seconds(dropoff) / 60)
            - F.floor(epoch_seconds(pickup) / 60)).cast("bigint")


def duration_seconds(pickup: str | Column, dropoff: str | Column) -> Column:
    """Seconds from pickup to dropoff."""
    return epoch_seconds(dropoff) - epoch_seconds(pickup)


def duration_hours(pickup: str | Column, dropoff: str | Column) -> Column:
    """Fractional hours from pickup to dropoff."""
    return (epoch_seconds(dropoff) - epoch_seconds(pickup)) / F.lit(3600.0)


def day_of(c: str | Column) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(col(c))


def month_start(c: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def parse_utc(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the session
    time zone; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(col(c), F.lit("Z")), F.lit(TS_TEXT + "X"))


def parse_ts(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp; NULL when it does not parse."""
    return F.try_to_timestamp(col(c), F.lit(TS_TEXT))


def session_id(location: str | Column, first_event: str | Column) -> Column:
    """``<location>_<first event time with milliseconds>``."""
    return F.concat(col(location).cast("string"), F.lit("_"),
                    F.date_format(col(first_event), "yyyy-MM-dd HH:mm:ss.SSS"))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(col(c), places)


def percent_of(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``part`` as a percentage of ``whole``, rounded half up, as double.

    The division runs in decimals, so a share that is exactly on a half (such
    as 12.125) rounds up rather than wherever binary floating point lands.
    """
    ratio = col(part).cast("decimal(38,12)") * F.lit(100) / col(whole).cast("decimal(38,12)")
    return F.round(ratio, places).cast("double")
