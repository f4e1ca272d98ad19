"""File sources: Parquet, CSV and JSON readers.

All readers are lazy; column subsets are applied as projections so the
Parquet scan reads only the columns a job uses.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.operators.relational import union_by_name


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, paths: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet, optionally only some columns (pruned at the scan)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, name), columns)


def file_schemas(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """Paths of Parquet files by their schema (as JSON), each in the given order.

    The executors read the files' footers; only names and schemas come back.
    """
    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        from pyarrow import fs
        from pyspark.sql.pandas.types import from_arrow_schema

        for batch in batches:
            schemas = []
            for path in batch["path"]:
                system, inside = fs.FileSystem.from_uri(path)
                with system.open_input_file(inside) as file:
                    schemas.append(from_arrow_schema(pq.read_schema(file).remove_metadata(), True).json())
            yield batch.assign(schema=schemas)

    # Hadoop writes local paths as file:/x, Arrow reads file:///x.
    listed = [(i, re.sub("^file:/+", "file:///", path)) for i, path in enumerate(paths)]
    tasks = min(len(listed), spark.sparkContext.defaultParallelism) or 1
    found = (spark.createDataFrame(listed, "id long, path string").repartition(tasks)
             .mapInPandas(footers, "id long, path string, schema string").collect())
    groups: dict[str, list[str]] = {}
    # Put in order here: Spark's sort would read the footers once more, for a sample.
    for row in sorted(found, key=lambda row: row["id"]):
        groups.setdefault(row["schema"], []).append(paths[row["id"]])
    return groups


def scan_parquet_by_name(spark: SparkSession, paths: Sequence[str], names: Sequence[str] = ()) -> DataFrame:
    """Read files whose schemas drift as one table, columns matched by name in any case and order.

    Files of one schema are one scan. A column that a file lacks is NULL in its
    rows, and one whose type differs takes the wider type. Columns in ``names``
    come first, spelled as there; all others follow as first met.
    """
    rows = union_by_name([spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*group)
                          for schema, group in file_schemas(spark, paths).items()])
    known = {name.lower(): name for name in names}
    found = {column.lower(): column for column in rows.columns}
    return rows.select(*[F.col(found[low]).alias(name) for low, name in known.items() if low in found],
                       *[column for low, column in found.items() if low not in known])


def scan_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV with a header, types inferred (a second pass over the data)."""
    return spark.read.csv(paths, header=True, inferSchema=True)


def scan_csv_strict(spark: SparkSession, paths: str | Sequence[str], schema: StructType) -> DataFrame:
    """Typed CSV with a header; a malformed row fails the read."""
    return (spark.read.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(paths, schema=schema, header=True, mode="FAILFAST", enforceSchema=False))


def scan_csv_strings(spark: SparkSession, paths: str | Sequence[str],
                     names: Sequence[str] | None = None) -> DataFrame:
    """CSV read as text: the header gives names, every column is a string.

    Surplus fields beyond the named columns are ignored.
    """
    if names is None:
        return spark.read.csv(paths, header=True)
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": n, "type": "string", "nullable": True, "metadata": {}} for n in names]})
    return spark.read.csv(paths, schema=schema, header=True, mode="PERMISSIVE", enforceSchema=True)


def scan_json(spark: SparkSession, paths: str | Sequence[str],
              schema: StructType | str | None = None) -> DataFrame:
    """Read indented JSON documents, one record per file or array element."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)
