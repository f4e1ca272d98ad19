"""Load strategies over Parquet tables.

Plain Parquet has no MERGE, UPDATE or DELETE, so each strategy is a
DataFrame transform that computes the table's new contents, followed by
an ordinary write. A transform that reads its own target is checkpointed
to the shared checkpoint folder first, which cuts the lineage back to the
files about to be replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.session import shared_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a glob pattern, in order."""
    fs, p = _fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, size) of the data files directly in ``path`` or its partition folders."""
    fs, p = _fs(spark, path)
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append((status.getPath().toString(), int(status.getLen())))
    return out


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None, dynamic: bool = False) -> None:
    """Write ``df``; with ``dynamic`` an overwrite replaces only the partitions it has rows for."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing rows: a session view, read back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Create or replace the table at ``path`` with ``df`` and return it read back."""
    write_table(df, path, "overwrite", partition_by)
    return df.sparkSession.read.parquet(path)


def stable(df: DataFrame) -> DataFrame:
    """Cut lineage: a reliable checkpoint in the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_contents(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                     dynamic: bool = False) -> DataFrame:
    """Overwrite ``path`` with ``df`` even when ``df`` reads ``path``.

    With ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    spark = df.sparkSession
    frozen = stable(df)
    write_table(frozen, path, "overwrite", partition_by, dynamic)
    return spark.read.parquet(path)


def _key_cols(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def merge_insert_only(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Batch rows whose key is not yet in the target.

    Only the target is compared, so copies inside one batch all go in.
    """
    keys = _key_cols(key)
    return batch.join(target.select(*keys), keys, "left_anti")


def merge_upsert(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """New contents after a merge: matched target rows replaced, the rest inserted."""
    keys = _key_cols(key)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns) if set(target.columns) == set(batch.columns)
                            else batch, allowMissingColumns=True)


def delete_insert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop every target row whose key occurs in the batch, then add the whole batch.

    Keys compare with ``=``, so a key with a NULL part matches nothing.
    """
    keys = list(key)
    batch_keys = batch.select(*keys).dropna()
    cond = [target[k] == batch_keys[k] for k in keys]
    kept = target.join(batch_keys.distinct(), cond, "left_anti")
    return kept.unionByName(batch)


def replace_interval(target: DataFrame, batch: DataFrame, ts: str, start, end) -> DataFrame:
    """Target rows outside ``[start, end)`` (or with NULL time) plus batch rows inside it."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    inside = (F.col(ts) >= lo) & (F.col(ts) < hi)
    kept = target.filter(F.col(ts).isNull() | ~inside)
    return kept.unionByName(batch.filter(inside))


def replace_days(table: str, batch: DataFrame, ts: str, day: str, start, end) -> None:
    """Replace ``[start, end)`` of a stored table, partitioned by ``day`` of ``ts``, by the batch's rows in it.

    Only the days in the range are read and written. A day left without rows
    loses its partition; files of all other days stay as they are.
    """
    spark = batch.sparkSession
    lo = F.to_date(F.lit(start))
    hi = F.to_date(F.lit(end).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND"))
    old = spark.table(table).filter(F.col(day).between(lo, hi))
    fresh = replace_interval(old.drop(day), batch, ts, start, end).withColumn(day, F.to_date(ts))
    swap_partitions(table, old, fresh, day, ts)


def swap_partitions(table: str, old: DataFrame, fresh: DataFrame, part: str, ts: str) -> None:
    """Put ``fresh`` in the place of ``old``, which is one or more whole partitions of a stored table.

    ``part`` is the table's partition column, a date. A partition left without
    rows is dropped. Rows are dealt by ``part`` and ``ts``, so that several
    tasks write a large partition.
    """
    spark = fresh.sparkSession
    fresh = stable(fresh)
    before, after = ({r[0] for r in rows.select(part).distinct().collect()} for rows in (old, fresh))
    location = spark.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Location'").first()["data_type"]
    write_table(fresh.repartitionByRange(part, ts), location, partition_by=[part], dynamic=True)
    for change, joint, dates in (("ADD", " ", after - before), ("DROP", ", ", before - after)):
        if dates:
            named = ("NULL" if d is None else f"DATE '{d}'" for d in sorted(dates, key=str))
            spark.sql(f"ALTER TABLE {table} {change} " + joint.join(f"PARTITION ({part} = {d})" for d in named))
    spark.catalog.refreshTable(table)


def change_partitions(table: str, batch: DataFrame, key: str | Sequence[str], part: str, ts: str,
                      change: Callable[[DataFrame, DataFrame, str | Sequence[str]], DataFrame]) -> None:
    """Merge a batch into a stored table partitioned by the date ``part``, rewriting only partitions it touches.

    ``change`` is ``merge_upsert`` or ``delete_insert``. Touched are the
    partitions of the batch's rows and those where its keys are found, so that a
    row that moved leaves its old partition. Finding them scans the key columns
    alone. An absent table counts as empty and is created.
    """
    spark = batch.sparkSession
    if not spark.catalog.tableExists(table):
        batch.repartitionByRange(part, ts).write.partitionBy(part).saveAsTable(table)
        return
    target, batch, keys = spark.table(table), stable(batch), _key_cols(key)
    found = target.select(*keys, F.col(part).alias("_part")).join(batch.select(*keys), keys, "left_semi")
    touched = {r[0] for r in found.select("_part").union(batch.select(part)).distinct().collect()}
    inside = F.col(part).isin(sorted(touched - {None}))
    old = target.filter(inside | F.col(part).isNull() if None in touched else inside)
    swap_partitions(table, old, change(old, batch, key), part, ts)


def filter_after_max(df: DataFrame, other: DataFrame, ts: str) -> DataFrame:
    """Rows of ``df`` strictly after the latest ``ts`` of ``other``.

    The latest time is an uncorrelated scalar subquery, planned once.
    """
    latest: Column = other.select(F.max(ts)).scalar()
    return df.filter(F.col(ts) > latest)
