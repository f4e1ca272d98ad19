"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its distinct word shingles. Documents with equal
sets are one class from the start, so exact copies cost one row. Classes
are linked when the Jaccard similarity of their sets reaches a threshold,
and the connected classes form a component.

Candidates share a band of MinHash values; the number of bands follows from
the chosen miss probability at the threshold. Each candidate pair is first
compared batch by batch of MinHash values. After each batch the pair is
dropped when the posterior probability that it reaches the threshold is
below the chosen miss probability. Survivors are verified on their full sets.

Large groups of near copies are not compared all with all. First every
member of a band is compared with one leader, the member that shares most
bands with others. Only members that stay apart from their leader's
component are then compared with the rest, in tiles of bounded size, and a
tile reports no more links than it takes to join its classes. A band of two
needs no tile.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.words import MIX, mixed, word_hashes
from meterline.session import shared_root
from meterline.sources.files import read_table

ROWS_PER_BAND = 5
TILE = 512
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
GAPS = np.zeros(256, dtype=bool)
GAPS[[32, 9, 10, 11, 12, 13]] = True

@dataclass(frozen=True)
class Similarity:
    """What counts as near: shingle length in words, Jaccard threshold in percent, miss probability."""

    words: int = 5
    percent: int = 80
    miss: float = 1e-5

    @property
    def bands(self) -> int:
        """Bands needed for a pair at the threshold to share one, but for the miss probability."""
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** ROWS_PER_BAND))

    def least_matches(self, batch: int = 20) -> list[tuple[int, int]]:
        """(values compared, least equal values to go on), from the posterior under a uniform prior."""
        grid = (np.arange(20_000) + 0.5) / 20_000
        above = grid >= self.percent / 100
        bounds = []
        for n in range(batch, self.bands * ROWS_PER_BAND + 1, batch):
            for m in range(n + 1):
                log = m * np.log(grid) + (n - m) * np.log1p(-grid)
                posterior = np.exp(log - log.max())
                if posterior[above].sum() >= self.miss * posterior.sum():
                    break
            bounds.append((n, m))
        return bounds


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased; words are runs of characters other than ASCII white
    space. A text with fewer words is one shingle; without words the set is empty.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(LOWER), dtype=np.uint8)
    hashes, _, _ = word_hashes(data, GAPS)
    if not len(hashes):
        return hashes
    n = min(words, len(hashes))
    joined = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        joined = mixed(joined + hashes[i:len(hashes) - n + 1 + i] + np.uint64(n))
    return np.unique(joined)


@lru_cache
def _seeds(count: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20240229)
    return (draw.integers(0, 1 << 31, (count, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            draw.integers(0, 1 << 32, (count, 1), dtype=np.uint32))


def signature(hashes: np.ndarray, count: int, columns: int = 2048) -> np.ndarray:
    """``count`` MinHash values of a non-empty set, 32 bits each."""
    multiply, add = _seeds(count)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = []
    for at in range(0, len(high), columns):
        values = multiply * high[at:at + columns]
        values += add
        lowest.append(values.min(axis=1))
    return np.minimum.reduce(lowest)


def set_digest(hashes: np.ndarray) -> str:
    # Ids are most of what is shuffled per band, and Base64 takes a third less than hex.
    return base64.b64encode(hashlib.blake2b(hashes.tobytes(), digest_size=12).digest()).decode()


def sketches(docs: DataFrame, near: Similarity) -> DataFrame:
    """n_shingles, set_id (a digest of the set, NULL when empty) and band keys of each document, for its text."""
    count = near.bands * ROWS_PER_BAND

    @F.pandas_udf("n_shingles long, set_id string, bands array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingles(text, near.words)
            if not len(hashes):
                rows.append((0, None, None))
                continue
            values = signature(hashes, count).reshape(near.bands, ROWS_PER_BAND).astype(np.uint64)
            keys = np.arange(near.bands, dtype=np.uint64)
            for column in values.T:
                keys = mixed(keys * MIX[1] + column)
            rows.append((len(hashes), set_digest(hashes), keys.view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands"])

    others = [name for name in docs.columns if name != "text"]
    return docs.select(*others, sketch("text").alias("s")).select(*others, "s.*")


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (a, b): columns node and root.

    Each round every node takes the smallest root among its neighbours and
    then that root's own root, so long chains shrink by half per round.
    """
    shared_root(links.sparkSession)
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        taken = roots.join(near, "node").select("node", F.col("root").alias("before"),
                                                F.least("root", "near").alias("root"))
        up = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = (taken.join(up, "root", "left")
               .select("node", F.least("root", "above").alias("root"), "before").checkpoint())
        roots = new.select("node", "root")
        if new.filter(F.col("root") != F.col("before")).isEmpty():
            return roots


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Each member of a band (band, size, set_id) with the band's leader: band, size, a (leader), b (member).

    The leader is the member that meets most others over all its bands.
    """
    degree = members.groupBy("set_id").agg(F.sum("size").alias("degree"))
    leaders = (members.join(degree, "set_id").groupBy("band")
               .agg(F.max_by("set_id", F.struct("degree", "set_id")).alias("a")))
    return members.join(leaders, "band").select("band", "size", "a", F.col("set_id").alias("b"))


def _verified(pairs: DataFrame, sets: DataFrame, near: Similarity) -> DataFrame:
    """The pairs (a, b) of classes whose sets reach the threshold."""
    bounds = near.least_matches()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = {name: [np.frombuffer(v.as_buffer(), np.uint32 if name.startswith("sig") else np.uint64)
                             for v in batch.column(name)] for name in ("sig_a", "sig_b", "set_a", "set_b")}
            equal = np.stack(values["sig_a"]) == np.stack(values["sig_b"])
            alive, matches, done = np.arange(len(batch)), np.zeros(len(batch), dtype=int), 0
            for n, least in bounds:
                matches[alive] += equal[alive, done:n].sum(axis=1)
                alive, done = alive[matches[alive] >= least], n
            linked = pa.array([i for i in alive.tolist()
                               if _similar(values["set_a"][i], values["set_b"][i], near.percent)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(name).take(linked) for name in "ab"], ["a", "b"])

    side = {s: sets.select(F.col("set_id").alias(s), F.col("signature").alias(f"sig_{s}"),
                           F.col("shingles").alias(f"set_{s}")) for s in "ab"}
    return pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(verify, "a string, b string")


def _tiles(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of bands in which some stay apart from the leader's component, dealt into tiles.

    Every such stray meets every member of its band in one tile. Of bands
    with the same members one is enough. Bands of two are left out: there the
    leader has met the only other member.
    """
    pairs = pairs.filter("size > 2")
    root_of = {s: roots.select(F.col("node").alias(s), F.col("root").alias(f"root_{s}")) for s in "ab"}
    placed = (pairs.join(root_of["a"], "a", "left").join(root_of["b"], "b", "left")
              .select("band", F.col("b").alias("set_id"), F.coalesce("root_b", "b").alias("root"),
                      (F.coalesce("root_b", "b") != F.coalesce("root_a", "a")).alias("stray")))
    placed = stored(placed, "band_members")
    tiles = (placed.groupBy("band").agg(F.ceil(F.count("*") / TILE).alias("columns"),
                                        F.ceil(F.count_if("stray") / TILE).alias("rows"),
                                        F.bit_xor(F.xxhash64("set_id")).alias("members"),
                                        F.bit_xor(F.xxhash64("set_id", F.lit(2))).alias("again"))
             .filter("rows > 0").groupBy("members", "again", "columns")
             .agg(F.min_by(F.struct("band", "rows"), "band").alias("one")).select("one.*", "columns"))
    dealt = placed.join(tiles, "band").withColumns({
        "column": F.pmod(F.xxhash64("set_id"), "columns"), "row": F.pmod(F.xxhash64("set_id", F.lit(1)), "rows")})
    as_member = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row_tile"),
                             F.col("column").alias("column_tile"), F.lit(False).alias("asks"))
    as_stray = dealt.filter("stray").select(
        "*", F.col("row").alias("row_tile"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column_tile"),
        F.lit(True).alias("asks"))
    return (as_member.union(as_stray).groupBy("band", "row_tile", "column_tile", "set_id", "root")
            .agg(F.max("asks").alias("asks")))


def _joined(tiles: DataFrame, sets: DataFrame, near: Similarity) -> DataFrame:
    """Links (a, b) between components in each tile, no more than it takes to join them."""
    bounds = near.least_matches()

    def join_up(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["set_id"].tolist()
        values = np.stack([np.frombuffer(v, np.uint32) for v in rows["signature"]])
        sets = [np.frombuffer(v, np.uint64) for v in rows["shingles"]]
        root = np.unique(rows["root"].to_numpy(dtype=str), return_inverse=True)[1]
        links = []
        for i in np.flatnonzero(rows["asks"].to_numpy()).tolist():
            others = np.flatnonzero(root != root[i])
            equal = values[others] == values[i]
            for n, least in bounds:
                keep = equal[:, :n].sum(axis=1) >= least
                others, equal = others[keep], equal[keep]
            for j in others[np.argsort(-equal.sum(axis=1), kind="stable")].tolist():
                if root[j] != root[i] and _similar(sets[i], sets[j], near.percent):
                    links.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype=object)

    return (tiles.join(sets, "set_id").groupBy("band", "row_tile", "column_tile")
            .applyInPandas(join_up, "a string, b string"))


def linked_classes(docs: DataFrame, near: Similarity) -> tuple[DataFrame, DataFrame]:
    """Sketches of all documents, and the component of every class of equal sets.

    The sketches keep all columns but the text. The components have set_id,
    first_doc (the class's smallest doc_id) and root (a set_id of the component).
    """
    sketched = stored(sketches(docs, near), "sketches")
    classes = stored(sketched.filter(F.col("set_id").isNotNull()).groupBy("set_id")
                     .agg(F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands")), "classes")
    # Most bands belong to one class alone, so their rows carry no more than the join needs.
    banded = classes.select("set_id", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1"), "shared_bands")
    members = stored(banded.join(shared, "band"), "members")

    # Sets are made anew for the classes that share a band, which are few.
    count = near.bands * ROWS_PER_BAND

    @F.pandas_udf("set_id string, signature binary, shingles binary")
    def full_set(texts: pd.Series) -> pd.DataFrame:
        hashes = [shingles(text, near.words) for text in texts]
        return pd.DataFrame([(set_digest(h), signature(h, count).tobytes(), h.tobytes()) if len(h)
                             else (None, None, None) for h in hashes], columns=["set_id", "signature", "shingles"])

    wanted = stored(classes.join(members.select("set_id").distinct(), "set_id", "left_semi")
                    .select(F.col("first_doc").alias("doc_id")).distinct(), "wanted")
    sets = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi").select(
        full_set("text").alias("s")).select("s.*")
    # Empty sets are left out after the write: a filter here would move the work before the join.
    sets = stored(sets.dropDuplicates(["set_id"]), "full_sets").filter("set_id is not null")

    pairs = stored(_leader_pairs(members), "leader_pairs")
    links = stored(_verified(pairs.filter("a != b").select("a", "b").distinct(), sets, near), "leader_links")
    tiles = _tiles(pairs, components(links))
    links = links.union(stored(_joined(tiles, sets, near), "tile_links"))

    roots = components(links).withColumnRenamed("node", "set_id")
    return sketched, classes.select("set_id", "first_doc").join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))


def near_duplicates(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document (doc_id, text).

    ``component_id`` is the smallest doc_id of the document's component and
    ``kept`` marks the documents that bear it. Documents without words are
    linked with nothing. Rows that repeat a doc_id are judged each by their text.
    """
    sketched, placed = linked_classes(docs.select("doc_id", "text"), near)
    smallest = stored(placed.filter("root != set_id or first_doc is null").select("root").distinct()
                      .join(placed, "root").groupBy("root").agg(F.min("first_doc").alias("smallest")), "smallest")
    named = placed.join(smallest, "root", "left").select("set_id", F.coalesce("smallest", "first_doc").alias("first"))
    return (sketched.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of all documents that share 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), Similarity(3, 85))


def keep_one_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; same columns.

    The smallest doc_id of a group stays. Documents are told apart by id and
    text, so different texts stay even when they share an id or have none.
    Rows that repeat both count as one document.
    """
    text_key = F.md5(F.coalesce("text", F.lit("")))
    sketched, placed = linked_classes(docs.select("doc_id", text_key.alias("text_key"), "text"), Similarity())
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    firsts = sketched.filter("set_id is not null").groupBy("set_id").agg(F.min(row).alias("first"))
    kept = firsts.join(placed.select("set_id", "root"), "set_id").groupBy("root").agg(F.min("first").alias("first"))
    kept = kept.select("first.doc_id", "first.text_key").union(
        sketched.filter("set_id is null").select("doc_id", "text_key").distinct())
    kept = stored(kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text")), "kept")
    # The row is wrapped, so that no column of its own can be mistaken for a key.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("row_id"), text_key.alias("row_text"))
    return (rows.join(kept, rows["row_id"].eqNullSafe(kept["kept_id"]) & (rows["row_text"] == kept["kept_text"]), "left_semi")
            .dropDuplicates(["row_id", "row_text"]).select("row.*"))
