"""Data-quality checks.

Each check returns its violations as a DataFrame, so it runs as one
distributed job over the whole table. ``*_summary`` variants reduce a
check to one row (check name, failure count, status) for reports, and
``require_passed`` stops a job when a check fails; it collects only those
one-row summaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """A data-quality check found violations."""


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows holding NULL in ``col``, all columns unchanged."""
    return df.filter(F.col(col).isNull())


def unique_violations(df: DataFrame, col: str, name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1))


def unique_combination_violations(df: DataFrame, cols: Sequence[str],
                                  name: str = "occurrences") -> DataFrame:
    """Combinations of ``cols`` occurring more than once; NULLs compare equal."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def accepted_values_violations(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Each non-NULL value outside ``values`` with the number of rows holding it."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(F.col(col).cast("string").alias("failing_value"))
            .agg(F.count(F.lit(1)).alias("failing_rows")))


def relationship_violations(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL foreign keys without a parent row, with the rows holding each.

    The child is reduced to its distinct keys and counts before it meets
    the parent, so the join sees one row per key.
    """
    keys = (child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("__key"))
            .agg(F.count(F.lit(1)).alias("failing_rows")))
    parents = parent.select(F.col(field).alias("__key")).filter(F.col("__key").isNotNull())
    return (keys.join(parents, "__key", "left_anti")
            .select(F.col("__key").cast("string").alias("failing_value"), "failing_rows"))


def negative_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is below zero; NULL and zero pass."""
    return df.filter(F.col(col) < 0)


def non_positive_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is zero or below; NULL passes."""
    return df.filter(F.col(col) <= 0)


def custom_check(result: DataFrame, expected) -> DataFrame:
    """A one-row, one-column query compared with an expected value.

    Returns ``result``, ``expected`` and ``passed`` (a NULL result fails).
    """
    value = result.columns[0]
    return result.select(F.col(value).alias("result"), F.lit(expected).alias("expected"),
                         F.coalesce(F.col(value) == F.lit(expected), F.lit(False)).alias("passed"))


def freshness(df: DataFrame, ts: str, as_of: datetime | str, source: str,
              warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of the newest ``ts`` at ``as_of``: pass, warn, or error.

    One row: source, newest, age_hours (may be negative), status. A source
    with no time at all is an error.
    """
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    newest = df.agg(F.max(ts).cast("timestamp_ntz").alias("newest"))
    age = F.timestamp_diff("SECOND", F.col("newest"), as_of_ts).cast("double") / F.lit(3600.0)
    return (newest.select(F.lit(source).alias("source"), "newest", age.alias("age_hours"))
            .withColumn("status", F.when(F.col("newest").isNull(), "error")
                        .when(F.col("age_hours") <= warn_hours, "pass")
                        .when(F.col("age_hours") <= error_hours, "warn")
                        .otherwise("error")))


def type_name(data_type) -> str:
    return data_type.simpleString()


def contract_mismatches(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Differences between ``df``'s schema and a declared column list.

    One row per declared column that is missing (actual NULL), extra column
    (expected NULL) or column of another type. Names compare
    case-insensitively. The schema is metadata, so no data is read.
    """
    spark = df.sparkSession
    actual = {f.name.lower(): (f.name, type_name(f.dataType)) for f in df.schema.fields}
    declared = {name.lower(): (name, t) for name, t in contract}
    rows = []
    for key, (name, expected) in declared.items():
        got = actual.get(key)
        if got is None or got[1] != expected:
            rows.append((name, expected, None if got is None else got[1]))
    for key, (name, got) in actual.items():
        if key not in declared:
            rows.append((name, None, got))
    schema = "column_name string, expected_type string, actual_type string"
    return spark.createDataFrame(rows, schema)


def require_contract(df: DataFrame, contract: Sequence[tuple[str, str]]) -> None:
    """Refuse to continue when ``df`` breaks its declared contract."""
    mismatches = contract_mismatches(df, contract).collect()
    if mismatches:
        raise CheckFailed(f"contract broken: {[tuple(r) for r in mismatches]}")


def summary(violations: DataFrame, check_name: str, count_col: str | None = None,
            count_values: bool = False) -> DataFrame:
    """One row for a check: failures and pass/fail status.

    By default failures counts violation rows; ``count_col`` sums a count
    column instead (rows behind grouped violations).
    """
    if count_values or count_col is None:
        failures = F.count(F.lit(1))
    else:
        failures = F.coalesce(F.sum(count_col), F.lit(0))
    return (violations.agg(failures.cast("bigint").alias("failures"))
            .select(F.lit(check_name).alias("check_name"), "failures",
                    F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")))


def not_null_summary(df: DataFrame, col: str, name: str) -> DataFrame:
    return summary(not_null_violations(df, col), name)


def unique_summary(df: DataFrame, col: str, name: str) -> DataFrame:
    """Failures are the rows whose non-NULL value repeats."""
    return summary(unique_violations(df, col), name, "occurrences")


def unique_combination_summary(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    return summary(unique_combination_violations(df, cols), name, "occurrences")


def row_tests(df: DataFrame, failing: Mapping[str, Column]) -> DataFrame:
    """One summary row per named condition, all counted in one pass over ``df``.

    A row fails where its condition is true; NULL passes.
    """
    counts = df.agg(F.array(*[F.struct(F.lit(name).alias("check_name"), F.count_if(test).alias("failures"))
                              for name, test in failing.items()]).alias("tests"))
    return (counts.select(F.inline("tests"))
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))


def report(summaries: Sequence[DataFrame]) -> DataFrame:
    """Stack one-row check summaries into a report."""
    return reduce(DataFrame.unionByName, summaries)


def failed(summaries: Sequence[DataFrame]) -> bool:
    """Whether any of the checks fails."""
    return not report(summaries).filter("status = 'fail'").isEmpty()


def require_passed(summaries: Sequence[DataFrame]) -> DataFrame:
    """Run the checks; raise when any fails. Returns the report."""
    rep = report(summaries)
    broken = [r for r in rep.collect() if r["status"] == "fail"]
    if broken:
        raise CheckFailed("; ".join(f"{r['check_name']}: {r['failures']} failures" for r in broken))
    return rep
