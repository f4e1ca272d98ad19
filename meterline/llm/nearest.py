"""Nearest neighbours by cosine with an adaptive scan over dimensions.

Vectors are rotated at random and dealt into lists by their nearest centre.
A query visits the lists with the nearest centres, as many as it takes to find
nearly all neighbours within a sample: few where vectors form clusters, most
where they do not. Within a list the columns are read in blocks: after each
block a hypothesis test on the partial distance tells which candidates cannot
be among the nearest, and only the others are read further. The rotation
spreads every distance evenly over the columns, which is what makes a partial
distance a fair sample.

Scores are cosines of the original vectors in double precision. Equal
vectors are searched once and stand for as many ids as a result can hold.
Lists are split into blocks of rows, and the queries of a much visited list into
parts, so no task holds a whole list or all queries of one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.sources.files import read_table

LIST_ROWS = 1000       # vectors per list aimed at
MOST_LISTS = 4096
SAMPLE_PER_LIST = 40   # vectors per list that the centres are fitted on
RECALL = 0.97          # share of the sample's neighbours that the visited lists must hold
BLOCK_ROWS = 4096
PART_QUERIES = 16384   # queries that one task asks of a block
COLUMNS = 16
DOUBT = 2.1            # width of the test in standard errors; larger misses less


def usable(vector: str) -> F.Column:
    """True for vectors that have a direction: no NULL, NaN or infinite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``lists`` groups of unit vectors by k-means on the sphere."""
    random = np.random.default_rng(7)
    centres = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        groups, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], starts, axis=0)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[groups] = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centres[groups])
    return centres


def lists_to_visit(sample: np.ndarray, centres: np.ndarray, k: int, recall: float = RECALL) -> int:
    """How many of the nearest lists hold ``recall`` of the neighbours of some sampled unit vectors.

    Neighbours within a sample are further away than those among all
    vectors, so the number errs towards too many.
    """
    asked = sample[:400]
    likeness = asked @ sample.T
    np.fill_diagonal(likeness, -np.inf)
    near = np.argsort(-likeness, axis=1)[:, :k]
    own = np.argmax(sample @ centres.T, axis=1)
    turn = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    return int(np.quantile(np.take_along_axis(turn, own[near], axis=1), recall, method="higher")) + 1


def scan(query: np.ndarray, columns: list[np.ndarray], k: int) -> np.ndarray:
    """Positions of the likely ``k`` nearest rows to ``query``, and some more.

    ``columns`` holds the rows' rotated unit vectors as blocks of columns.
    The first rows are read in full to set the distance to beat.
    """
    rows, width = len(columns[0]), len(query)
    first = min(rows, 4 * k + 64)
    full = np.zeros(rows)
    at = 0
    for block in columns:
        full[:first] += ((block[:first] - query[at:at + block.shape[1]]) ** 2).sum(axis=1)
        at += block.shape[1]
    if first == rows:
        return np.argsort(full, kind="stable")[:4 * k]
    limit = np.partition(full[:first], min(k, first) - 1)[min(k, first) - 1]
    alive, at = np.arange(first, rows), 0
    for block in columns:
        full[alive] += ((block[alive] - query[at:at + block.shape[1]]) ** 2).sum(axis=1)
        at += block.shape[1]
        share = at / width
        alive = alive[full[alive] <= limit * share * (1 + DOUBT * math.sqrt((1 - share) / at)) ** 2 + 1e-9]
    read = np.concatenate([np.arange(first), alive])
    return read[np.argsort(full[read], kind="stable")[:4 * k]]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of every query: query_id, rank, vec_id, score.

    Both tables have columns vec_id and embedding, with vectors of one
    length. A vector is no neighbour of its own id. Unusable vectors take no
    part. Ties go to the smaller vec_id. With fewer candidates all are returned.
    """
    vectors = vectors.select("vec_id", "embedding").filter(usable("embedding") & F.col("vec_id").isNotNull())
    queries = queries.select("vec_id", "embedding").filter(usable("embedding") & F.col("vec_id").isNotNull())
    # Of equal vectors no result can hold more than the k + 1 smallest ids.
    by_vector = W.partitionBy("embedding").orderBy("vec_id")
    classes = stored(vectors.withColumn("place", F.dense_rank().over(by_vector)).filter(F.col("place") <= k + 1)
                     .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")

    total = classes.count()
    result = "query long, vec_id long, score double"
    lists = max(1, min(MOST_LISTS, total // LIST_ROWS))
    sample = classes.select("embedding").orderBy(F.xxhash64(F.get("ids", F.lit(0)))).limit(
        lists * SAMPLE_PER_LIST).toPandas()
    width = len(sample["embedding"].iloc[0]) if total else 1
    turn = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]
    known = _unit(_stacked(sample["embedding"])) if total else np.ones((1, 1))
    centres = fit_centres(known, lists)
    probed = lists_to_visit(known, centres, k) if len(known) > k else lists

    @F.pandas_udf("array<int>")
    def own_list(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(np.argmax(_unit(_stacked(embedding)) @ centres.T, axis=1)[:, None]))

    @F.pandas_udf("array<int>")
    def near_lists(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(np.argsort(-(_unit(_stacked(embedding)) @ centres.T), axis=1)[:, :probed]))

    dealt = stored(classes.withColumn("list", F.get(own_list("embedding"), F.lit(0))), "lists")
    asked = stored(queries.groupBy("embedding").agg(F.min("vec_id").alias("query"))
                   .withColumn("near", near_lists("embedding")), "queries")
    # Vectors are copied only for lists that more queries visit than one task takes.
    asked_of = asked.select(F.explode("near").alias("list")).groupBy("list").agg(
        F.ceil(F.count("*") / PART_QUERIES).alias("parts"))
    sizes = stored(dealt.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).join(asked_of, "list"),
                   "list_sizes")

    def each(number: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    rows = dealt.join(sizes, "list").select(
        "ids", "embedding", "list", F.pmod(F.xxhash64("ids"), "blocks").alias("block"), each("parts").alias("part"))
    visits = asked.select("query", "embedding", F.explode("near").alias("list")).join(sizes, "list").select(
        "query", "embedding", "list", F.pmod(F.xxhash64("query"), "parts").alias("part"), each("blocks").alias("block"))

    def search(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(there):
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        original, wanted = _stacked(there["embedding"]), _stacked(asking["embedding"])
        rotated = _unit(original) @ turn
        columns = [np.ascontiguousarray(rotated[:, at:at + COLUMNS]) for at in range(0, width, COLUMNS)]
        norms, ids, out = np.sqrt((original ** 2).sum(axis=1)), there["ids"].to_numpy(), []
        for query, vector, point in zip(asking["query"], wanted, _unit(wanted) @ turn):
            near = scan(point, columns, k + 1)
            scores = (original[near] * vector).sum(axis=1) / (norms[near] * math.sqrt((vector ** 2).sum()))
            best = sorted((-s, int(i)) for s, n in zip(scores.tolist(), near) for i in ids[n])
            out += [(query, i, -s) for s, i in best[:k + 1]]
        return pd.DataFrame(out, columns=["query", "vec_id", "score"])

    place = ["list", "block", "part"]
    found = visits.groupBy(*place).cogroup(rows.groupBy(*place)).applyInPandas(search, result)
    best = W.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    named = queries.distinct().join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    ranks = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (named.join(found, "query").filter("query_id != vec_id")
            .withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest of all vectors for each vector whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"])
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
