"""Relational building blocks: filters, lookups, deduplication, ranking.

Operators take column names and know nothing about taxis. They return
lazy DataFrames and start no job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Iterable[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                how: str = "left") -> DataFrame:
    """Left join of a fact to a lookup; unmatched fact rows keep NULL.

    Spark broadcasts the lookup when its size in bytes is below the
    session's threshold and shuffles both sides otherwise.
    """
    return fact.join(dim, on, how)


def filter_on_date(df: DataFrame, ts: str, day) -> DataFrame:
    """Rows on one calendar day, written as a range so it reaches the scan."""
    start = F.to_timestamp_ntz(F.lit(str(day)))
    return df.filter((F.col(ts) >= start) & (F.col(ts) < start + F.expr("INTERVAL 1 DAY")))


def dedup_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Spark plans the row-number filter as a group limit, so each key keeps
    one candidate per partition before the final pick.
    """
    rank = "__first_rank"
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)


def ascending_nulls_last(names: Sequence[str]) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def share_of_total(counts: DataFrame, count_col: str, name: str = "percentage",
                   digits: int = 2) -> DataFrame:
    """Each group's percentage of the total, rounded half up once, in whole numbers.

    ``counts`` is already aggregated (one row per group). The total is an
    uncorrelated scalar subquery, computed once by its own partial and final
    aggregate, so no task sees more than its share of the groups.
    """
    total = counts.select(F.sum(count_col).cast("decimal(30,0)")).scalar()
    steps = 10 ** digits
    rounded = F.call_function("div", F.col(count_col).cast("decimal(20,0)") * F.lit(200 * steps) + total, total * 2)
    return counts.withColumn(name, rounded / float(steps))
