"""Count the tokens of each document in flat token files without an index.

Such a file is nothing but token ids, one after the other, with an
end-of-document id behind every document. Files are read in blocks by many
tasks, each of which finds the separators of its block in one vectorised
search. A document may begin some blocks before it ends, so a prefix scan
over one small row per block carries the last separator and the number of
documents forward to the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterline.llm.storage import stored

BLOCK_TOKENS = 4_000_000


def _open(path: str):
    """A random-access file at a path or address of any file system that Arrow knows."""
    from pyarrow import fs

    scheme, _, rest = path.partition(":")
    address = path if rest.startswith("//") else f"{scheme}://{rest}" if rest else f"file://{path}"
    system, inner = fs.FileSystem.from_uri(address)
    return system.open_input_file(inner)


def document_lengths(spark: SparkSession, folder: str, separator: int, token_type: str = "<u2",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """path, document (from 0), start and tokens of every document in the files of ``folder``.

    ``start`` and ``tokens`` count token ids, separators not included in
    ``tokens``. Tokens behind the last separator of a file are a document
    too; an empty file has none; two separators in a row enclose an empty one.
    """
    width = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("size"))
    blocks = files.filter("size > 0").select("path", "size", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens).cast("long"))).alias("begin"))
    tasks = max(1, blocks.count())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, size, begin in rows.itertuples(index=False):
                count = min(block_tokens, size - begin)
                with _open(path) as file:
                    ids = np.frombuffer(file.read_at(count * width, begin * width), dtype=token_type)
                ends = np.flatnonzero(ids == separator) + begin
                if begin + count == size and ids[-1] != separator:
                    ends = np.append(ends, size)  # the file's end closes its last document
                yield pd.DataFrame({"path": [path], "begin": [begin], "ends": [ends]})

    found = stored(blocks.repartition(tasks, "path", "begin").mapInPandas(
        search, "path string, begin long, ends array<long>"), "separators")
    before = W.partitionBy("path").orderBy("begin").rowsBetween(W.unboundedPreceding, -1)
    carried = found.select("path", "begin", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "begin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1).cast("long")).alias("previous"))
    starts = F.transform(F.concat(F.array("previous"), F.slice("ends", 1, F.size("ends") - 1)), lambda end: end + 1)
    spans = found.filter(F.size("ends") > 0).join(carried, ["path", "begin"]).select(
        "path", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))))
    return spans.select("path", (F.col("documents") + F.col("pos")).alias("document"), F.col("col.start").alias("start"),
                        (F.col("col.end") - F.col("col.start")).alias("tokens"))
