"""Declarative data tests that return violation counts as rows.

Every check yields rows of ``(check, column, failures, status)``; ``status`` is
'pass' when ``failures`` is 0 and 'fail' otherwise. Column checks on one table
are fused into a single aggregation pass; key checks aggregate (with map-side
combine) before any join, so a table of any size is scanned once and only
per-value counts travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


RESULT_COLUMNS = ["check", "column", "failures", "status"]


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _rows(one_row: DataFrame, specs: list[tuple[str, str | None, str]]) -> DataFrame:
    """Unpivot a one-row frame of counts into result rows.

    ``specs`` holds ``(check, column, count_column)`` triples.
    """
    items = [F.struct(F.lit(check).alias("check"),
                      F.lit(column).cast("string").alias("column"),
                      F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias("failures"))
             for check, column, count in specs]
    out = one_row.select(F.explode(F.array(*items)).alias("r")).select("r.*")
    return out.withColumn("status", _status(F.col("failures")))


def column_checks(df: DataFrame, not_null: list[str] = (), accepted: dict | None = None,
                  non_negative: list[str] = (), positive: list[str] = (),
                  label: str | None = None) -> DataFrame:
    """NULL, accepted-value and sign checks of one table in one scan.

    NaN is not NULL. A NULL value passes the accepted-value and sign checks.
    ``label`` prefixes column names (``table.column``) when several tables
    are reported together.
    """
    name = (lambda c: f"{label}.{c}") if label else (lambda c: c)
    aggs, specs = [], []
    for i, c in enumerate(not_null):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_nn{i}"))
        specs.append(("not_null", name(c), f"_nn{i}"))
    for i, (c, values) in enumerate((accepted or {}).items()):
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(values)))
                    .alias(f"_av{i}"))
        specs.append(("accepted_values", name(c), f"_av{i}"))
    for i, c in enumerate(non_negative):
        aggs.append(F.count_if(F.col(c) < 0).alias(f"_ng{i}"))
        specs.append(("non_negative", name(c), f"_ng{i}"))
    for i, c in enumerate(positive):
        aggs.append(F.count_if(F.col(c) <= 0).alias(f"_ps{i}"))
        specs.append(("positive", name(c), f"_ps{i}"))
    return _rows(df.agg(*aggs), specs)


def check_not_null(df: DataFrame, columns: list[str], label: str | None = None) -> DataFrame:
    """One row per column: rows where it is NULL."""
    return column_checks(df, not_null=columns, label=label)


def check_accepted_values(df: DataFrame, column: str, values, label: str | None = None) -> DataFrame:
    """Rows whose non-NULL value is outside ``values``."""
    return column_checks(df, accepted={column: values}, label=label)


def check_sign(df: DataFrame, column: str, kind: str = "non_negative",
               label: str | None = None) -> DataFrame:
    """Values below zero (``non_negative``) or at most zero (``positive``)."""
    if kind == "non_negative":
        return column_checks(df, non_negative=[column], label=label)
    if kind == "positive":
        return column_checks(df, positive=[column], label=label)
    raise ValueError(f"unknown sign check {kind!r}")


def check_unique(df: DataFrame, column: str, label: str | None = None) -> DataFrame:
    """Distinct non-NULL values that occur in more than one row."""
    repeated = (df.select(column).filter(F.col(column).isNotNull())
                .groupBy(column).count().filter(F.col("count") > 1))
    shown = f"{label}.{column}" if label else column
    return _rows(repeated.agg(F.count(F.lit(1)).alias("_n")), [("unique", shown, "_n")])


def check_unique_combination(df: DataFrame, columns: list[str],
                             label: str | None = None) -> DataFrame:
    """Distinct tuples (NULLs equal) that occur in more than one row."""
    repeated = df.groupBy(*columns).count().filter(F.col("count") > 1)
    shown = ",".join(columns)
    shown = f"{label}.{shown}" if label else shown
    return _rows(repeated.agg(F.count(F.lit(1)).alias("_n")),
                 [("unique_combination", shown, "_n")])


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        parent_column: str, label: str | None = None) -> DataFrame:
    """Child rows whose non-NULL value is absent from the parent column.

    Child rows are first counted per value (map-side combine), so only one
    row per distinct value reaches the anti join; the parent's distinct keys
    are broadcast when their count is proven small.
    """
    per_value = (child.select(F.col(column).alias("_fk")).filter(F.col("_fk").isNotNull())
                 .groupBy("_fk").count())
    keys = parent.select(F.col(parent_column).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    orphans = per_value.join(keys, F.col("_fk") == F.col("_pk"), "left_anti")
    shown = f"{label}.{column}" if label else column
    return _rows(orphans.agg(F.sum("count").alias("_n")), [("relationships", shown, "_n")])


def check_custom_scalar(spark: SparkSession, name: str, query: str, expected) -> DataFrame:
    """Compare the first value of a scalar SQL query with ``expected``, NULL-safely.

    One row: ``column`` NULL, ``failures`` 0 on a match and 1 otherwise.
    """
    result = spark.sql(query)
    value = result.agg(F.first(F.col(result.columns[0])).alias("v"))
    matched = value.select(
        F.when(F.col("v").eqNullSafe(F.lit(expected)), F.lit(0)).otherwise(F.lit(1))
        .cast("bigint").alias("_n"))
    return _rows(matched, [(name, None, "_n")])


def check_source_freshness(df: DataFrame, ts_column: str, as_of, table_name: str,
                           warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of the newest row at or before ``as_of``, against warn and error limits.

    Rows dated after ``as_of`` are ignored; no row at all is an error.
    """
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    newest = (df.select(F.col(ts_column).alias("_ts"))
              .filter(F.col("_ts") <= as_of_ts)
              .agg(F.max("_ts").alias("newest")))
    age = F.timestamp_diff("SECOND", F.col("newest"), as_of_ts) / F.lit(3600.0)
    return newest.select(
        F.lit(table_name).alias("table_name"),
        F.col("newest"),
        age.alias("age_hours"),
        F.when(F.col("newest").isNull(), F.lit("error"))
        .when(age >= error_hours, F.lit("error"))
        .when(age >= warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass")).alias("status"),
    )


def schema_mismatches(df: DataFrame, contract: list[tuple[str, str]]) -> list[tuple]:
    """Differences between a frame's schema and a declared column list.

    One entry per declared column that is missing, has another type or stands in
    another order among the columns present in both, and one per undeclared column, as
    ``(column, expected_type, actual_type)``.
    """
    from pyspark.sql.types import _parse_datatype_string

    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    actual_type = dict(actual)
    declared = {n for n, _ in contract}
    place = {n: i for i, n in enumerate(n for n, _ in actual if n in declared)}
    order = {n: i for i, n in enumerate(n for n, _ in contract if n in actual_type)}
    out = []
    for name, typ in contract:
        want = _parse_datatype_string(typ).simpleString()
        have = actual_type.get(name)
        if have is None or have != want or place[name] != order[name]:
            out.append((name, want, have))
    for name, typ in actual:
        if name not in declared:
            out.append((name, None, typ))
    return out


def check_schema_contract(df: DataFrame, contract: list[tuple[str, str]]) -> DataFrame:
    """Schema mismatches as rows ``(column, expected_type, actual_type)``; empty when it holds."""
    rows = schema_mismatches(df, contract)
    return df.sparkSession.createDataFrame(
        rows, "column string, expected_type string, actual_type string")


class ContractError(ValueError):
    """A frame does not match its declared schema."""


class CheckFailed(AssertionError):
    """At least one data test failed."""


def enforce_contract(df: DataFrame, contract: list[tuple[str, str]]) -> DataFrame:
    """Return ``df`` unchanged, or raise before any write when the schema differs."""
    bad = schema_mismatches(df, contract)
    if bad:
        raise ContractError(f"schema contract violated: {bad}")
    return df


def enforce(results: DataFrame) -> DataFrame:
    """Raise when any result row failed; otherwise return the results.

    Only the handful of failed result rows reach the driver.
    """
    failed = results.filter(F.col("status") == "fail").collect()
    if failed:
        raise CheckFailed("data tests failed: " + ", ".join(
            f"{r['check']}({r['column']})={r['failures']}" for r in failed))
    return results


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
