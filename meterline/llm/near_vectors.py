"""Near-duplicate embeddings: every pair of one label above a cosine, from 8-bit products.

Vectors are scaled to length 1 and rounded to 8-bit whole numbers. For each
vector the length of what rounding took away is kept: by the triangle
inequality it bounds how far any product with it can be off. Products of whole
numbers are exact in single precision, so they run at full speed and nothing
else adds to the error. Pairs that are surely above or below the threshold are
settled; only those in between are computed again from the original vectors in
double precision.

Equal vectors are compared once. A label's vectors are dealt into blocks of
bounded size, however many there are, and each pair of blocks is one group of
Spark's. It returns how many links each vector has and no more links than it
takes to join its vectors, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.near_duplicates import components
from meterline.llm.storage import stored
from meterline.sources.files import read_table

BLOCK_VALUES = 1 << 20  # numbers in a block of vectors
TILE = 2048             # vectors of either side multiplied at a time
COLUMNS = 1024          # columns whose products of 8-bit numbers add up exactly in single precision
ROUNDING = 1e-5         # more than single precision can be off when products are scaled


def packed(vectors: DataFrame) -> DataFrame:
    """The vectors' bytes as column ``packed``; NULL for those without a direction.

    These are NULL, empty and zero vectors and those with NULL, NaN or infinite components.
    """
    single = isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType)
    kind = np.float32 if single else np.float64

    @F.pandas_udf("binary")
    def pack(column: pd.Series) -> pd.Series:
        out = []
        for value in column:
            row = np.array([] if value is None else value, dtype=kind) + kind(0)  # makes -0.0 equal 0.0
            out.append(row.tobytes() if np.isfinite(row).all() and row.any() else None)
        return pd.Series(out, dtype=object)

    return vectors.withColumn("packed", pack("embedding")).drop("embedding")


class Block:
    """Vectors with their 8-bit numbers, the scale of those and the bound of their error."""

    def __init__(self, row: pd.Series, kind: type) -> None:
        self.nodes = np.frombuffer(row["nodes"], np.int64)
        self.copies = np.frombuffer(row["copies"], np.int64)
        vectors = np.frombuffer(row["vectors"], kind).reshape(len(self.nodes), -1).astype(np.float64)
        # Divided by the largest component first, so that no square overflows or vanishes.
        self.units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.units /= np.sqrt((self.units ** 2).sum(axis=1, keepdims=True))
        self.scale = np.abs(self.units).max(axis=1) / 127
        self.whole = np.rint(self.units / self.scale[:, None]).astype(np.int8)
        rounded = self.whole * self.scale[:, None]
        self.error = np.sqrt(((self.units - rounded) ** 2).sum(axis=1))


def _near(a: Block, b: Block, rows: slice, columns: slice, least: float) -> np.ndarray:
    """Which of ``rows`` of one block reach the cosine ``least`` with which ``columns`` of another."""
    product = np.zeros((len(a.nodes[rows]), len(b.nodes[columns])), dtype=np.float32)
    for at in range(0, a.whole.shape[1], COLUMNS):
        part = slice(at, at + COLUMNS)
        product += a.whole[rows, part].astype(np.float32) @ b.whole[columns, part].astype(np.float32).T
    product *= a.scale[rows, None].astype(np.float32)
    product *= b.scale[columns].astype(np.float32)
    # u.v - u'.v' = u.(v - v') + (u - u').v' with |u| = 1 and |v'| <= 1 + |v - v'|
    error = b.error[columns] + a.error[rows].max() * (1 + b.error[columns]) + ROUNDING
    near = product >= least + error.astype(np.float32)
    open_rows, open_columns = np.nonzero((product >= least - error.astype(np.float32)) & ~near)
    for at in range(0, len(open_rows), TILE * 16):
        i, j = open_rows[at:at + TILE * 16], open_columns[at:at + TILE * 16]
        exact = np.einsum("ij,ij->i", a.units[rows][i], b.units[columns][j])
        near[i, j] = exact >= least
    return near


def _join(near: np.ndarray, left: np.ndarray, right: np.ndarray, root: np.ndarray) -> None:
    """Give all vectors that ``near`` links the same root; ``left`` and ``right`` are places in ``root``."""
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near, left, right = near[np.ix_(rows, columns)], left[rows], right[columns]
    while len(rows):
        lowest = np.where(near, root[right], len(root)).min(axis=1)
        highest = np.where(near, root[right], -1).max(axis=1)
        if (lowest == root[left]).all() and (highest == root[left]).all():
            return
        for own, low, high in set(zip(root[left].tolist(), lowest.tolist(), highest.tolist())):
            first, *others = sorted({int(root[own]), int(root[low]), int(root[high])})
            for other in others:
                root[root == other] = first


def compared(blocks: pd.DataFrame, least: float, kind: type) -> pd.DataFrame:
    """Links within one block or between two: node, links, and a node it is joined with, if any."""
    a, b = Block(blocks.iloc[0], kind), Block(blocks.iloc[-1], kind)
    alone = len(blocks) == 1
    nodes, copies = (a.nodes, a.copies) if alone else (np.concatenate([a.nodes, b.nodes]),
                                                       np.concatenate([a.copies, b.copies]))
    offset = 0 if alone else len(a.nodes)
    root, links = np.arange(len(nodes)), np.zeros(len(nodes), dtype=np.int64)
    for top in range(0, len(a.nodes), TILE):
        for side in range(top if alone else 0, len(b.nodes), TILE):
            rows, columns = slice(top, top + TILE), slice(side, side + TILE)
            near = _near(a, b, rows, columns, least)
            if alone and top == side:
                near = np.triu(near, 1)
            if near.any():
                left = np.arange(len(a.nodes))[rows]
                right = np.arange(len(b.nodes))[columns] + offset
                links[left] += near @ copies[right]
                links[right] += copies[left] @ near
                _join(near, left, right, root)
    found = np.flatnonzero(links)
    return pd.DataFrame({"node": nodes[found], "links": links[found], "joined": nodes[root[found]]})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Two rows are linked when their labels are equal and the cosine of their
    vectors is at least ``least``. ``n_links`` counts the other rows a row is
    linked with, ``component_id`` is the smallest vec_id it reaches by links, and
    ``kept`` marks the rows that bear it. Rows without a label or without a
    direction are linked with nothing, and vectors of different lengths aren't
    either. Rows that repeat a vec_id are judged each by their vector.
    """
    kind = np.float32 if isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType) else np.float64
    group = ["label", "width"]
    rows = packed(vectors.select("vec_id", "label", "embedding"))
    rows = stored(rows.withColumn("width", (F.octet_length("packed") / np.dtype(kind).itemsize).cast("long")), "vectors")
    # Numbers given here hold because the table is written before anything reads them.
    classes = stored(rows.filter("label is not null and packed is not null").groupBy(*group, "packed")
                     .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
                     .withColumn("node", F.monotonically_increasing_id()), "vector_classes")

    sizes = classes.groupBy(*group).agg(F.ceil(F.count("*") * F.col("width") / BLOCK_VALUES).alias("blocks"))

    def bundle(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[[0]][[*group, "block", "blocks"]]
        return first.assign(nodes=block["node"].to_numpy(np.int64).tobytes(),
                            copies=block["copies"].to_numpy(np.int64).tobytes(), vectors=b"".join(block["packed"]))

    label = vectors.schema["label"].dataType.simpleString()
    blocks = (classes.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .select(*group, "block", "blocks", "node", "copies", "packed").groupBy(*group, "block")
              .applyInPandas(bundle, f"label {label}, width long, block long, blocks long, "
                                     "nodes binary, copies binary, vectors binary"))
    # Each block meets every block of its label, itself included, in one group.
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = stored(blocks, "vector_blocks").withColumn("other", others)
    found = stored(met.groupBy(*group, F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
                   .applyInPandas(lambda pair: compared(pair, least, kind), "node long, links long, joined long"),
                   "vector_links")

    roots = components(found.filter("node != joined").select(F.col("node").alias("a"), F.col("joined").alias("b")))
    smallest = roots.join(classes, "node").groupBy("root").agg(F.min("first").alias("component"))
    linked = (found.groupBy("node").agg(F.sum("links").alias("links"))
              .join(roots.join(smallest, "root").select("node", "component"), "node", "left"))
    placed = (classes.join(linked, "node", "left")
              .select("label", "packed", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component")))
    return (rows.join(placed, ["label", "packed"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.93 or more within their label."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding", "label"]))
