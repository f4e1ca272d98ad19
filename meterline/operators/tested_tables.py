"""Tables built in one run and tested by what is declared for them.

Tests of single rows are counted while a table is written, so they cost no
further scan. Tests of keys run on the written tables, all in one job. A test
that fails is reported by name and stops nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterline.operators import quality
from meterline.operators.loads import write_table

RESULTS = "model string, row_count bigint, test string, failures bigint, status string"


@dataclass(frozen=True)
class Tests:
    """Tests declared for one table. NULL breaks only the not-null tests."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    unique_together: Sequence[str] = ()
    accepted: Mapping[str, Sequence] = field(default_factory=dict)
    # Column -> table and column that must hold its values.
    relationships: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def of_rows(self) -> dict[str, Column]:
        """By name, the condition under which a row fails."""
        return {**{f"{c}_not_null": F.col(c).isNull() for c in self.not_null},
                **{f"{c}_accepted_values": ~F.col(c).isin(list(values)) for c, values in self.accepted.items()}}

    def of_keys(self, table: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """By name, the violations with the number of rows behind each in the last column."""
        found = {f"{c}_unique": quality.unique_violations(table, c) for c in self.unique}
        if self.unique_together:
            found["key_unique"] = quality.unique_combination_violations(table, self.unique_together)
        for c, (parent, key) in self.relationships.items():
            found[f"{c}_relationship"] = quality.relationship_violations(table, c, tables[parent], key)
        return found


def write_counted(df: DataFrame, path: str, counts: Mapping[str, Column]) -> dict[str, int]:
    """Write ``df`` to ``path`` (replaced) and count its ``rows`` and those meeting each condition meanwhile.

    The counts are taken by the tasks that write, so a task that runs again
    after a lost executor counts once.
    """
    seen = Observation()
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows"),
                           *[F.count_if(condition).alias(name) for name, condition in counts.items()]), path)
    return {name: seen.get[name] for name in ("rows", *counts)}


def build(spark: SparkSession, models: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]],
          declared: Mapping[str, Tests], out: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write every model to ``{out}/{name}`` in the given order, then test them all.

    A model is a function of the tables built before it. Returns the tables by
    name, and one row per test: model, row_count, test, failures (rows that
    fail) and status. The results are also written to ``{out}/test_results``.
    """
    tables, sizes, failures = {}, {}, {}
    for name, model in models.items():
        counts = write_counted(model(tables), f"{out}/{name}", declared[name].of_rows())
        sizes[name] = counts.pop("rows")
        failures |= {(name, test): n for test, n in counts.items()}
        tables[name] = spark.read.parquet(f"{out}/{name}")
    keys = {(name, test): found for name in models for test, found in declared[name].of_keys(tables[name], tables).items()}
    if keys:
        report = quality.report([quality.summary(found, str(i), found.columns[-1]) for i, found in enumerate(keys.values())])
        by_number = {int(r.check_name): r.failures for r in report.collect()}
        failures |= {key: by_number[i] for i, key in enumerate(keys)}
    rows = [(name, sizes[name], test, n, "fail" if n else "pass") for (name, test), n in failures.items()]
    results = spark.createDataFrame(rows, RESULTS).coalesce(1)
    write_table(results, f"{out}/test_results")
    return tables, results
