"""The trie of conversation prefixes: which conversations begin with the same turns.

A node stands for a distinct sequence of first turns, and its members are the
conversations that begin with it. Processing a shared prefix once instead of
per member saves its tokens, which the nodes add up.

Equal conversations are one row with a count. The rows are dealt into shards by
ranges of their turns, so that subtrees stay together. Each shard lays the turns'
ids out as a padded matrix, some columns at a time, and sorts it. Where a row
differs from the one before it, in this column or any earlier one, a node starts;
the rows up to the next start are its members. Sums run from the deepest turn
upwards. Only nodes on the path of a shard's first or last row may have members
in other shards. Those are few, and are combined at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored, word_count

SHARD_TURNS = 1_000_000
COLUMNS = 64
DIGEST = 16  # bytes that stand for a turn

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, same_as long, words long, node_key binary, parent_key binary")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (digests of its turns in order) and words (per turn) of each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"),
                    word_count(text).alias("words"))
    steps = (turns.filter("conv_id is not null").select("conv_id", step.alias("step"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps")))
    if conversations is not None:
        ids = conversations.select("conv_id").filter("conv_id is not null").distinct()
        steps = ids.join(steps, "conv_id", "left").withColumn("steps", F.coalesce("steps", F.array()))
    return steps.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"),
                        F.col("steps.words").alias("words"))


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for each prefix of ``path``, from no turn to all."""
    state, keys = hashlib.blake2b(digest_size=DIGEST), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(state.digest())
        state.update(path[at:at + DIGEST])
    return keys


class Shard:
    """Distinct conversations in the order of their turns."""

    def __init__(self, rows: pd.DataFrame) -> None:
        sizes = rows["path"].map(len).to_numpy() // DIGEST
        self.ids = np.unique(np.frombuffer(b"".join(rows["path"]), f"S{DIGEST}"), return_inverse=True)[1] + 1
        self.words = np.concatenate([*rows["words"], np.zeros(0)]).astype(np.int64)
        self.begins, self.sizes = np.cumsum(sizes) - sizes, sizes
        order = self._order()
        self.begins, self.sizes = self.begins[order], sizes[order]
        self.copies = rows["copies"].to_numpy(np.int64)[order]
        self.first = rows["first"].to_numpy(np.int64)[order]
        self.keys = [_prefix_keys(rows["path"].iloc[i]) for i in order[[0, -1]]]

    def _columns(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Turn ids of ``rows`` from column ``start`` on, 0 after a conversation's end."""
        width = min(COLUMNS, int(self.sizes[rows].max()) - start)
        column = start + np.arange(width)
        place = np.minimum(self.begins[rows, None] + column, len(self.ids) - 1)
        return np.where(column < self.sizes[rows, None], self.ids[place], 0)

    def _order(self) -> np.ndarray:
        """Rows sorted by their turns, from the last columns to the first; each sort keeps the order of ties."""
        order = np.arange(len(self.sizes))
        for start in reversed(range(0, int(self.sizes.max()), COLUMNS)):
            longer = self.sizes[order] > start
            rows = order[longer]
            order = np.concatenate([order[~longer], rows[np.lexsort(self._columns(rows, start).T[::-1])]])
        return order

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 0: the rows that reach it, and where among them nodes start."""
        yield np.arange(len(self.sizes)), np.zeros(1, dtype=np.int64)
        changed = np.zeros(len(self.sizes), dtype=bool)
        for start in range(0, int(self.sizes.max()), COLUMNS):
            rows = np.flatnonzero(self.sizes > start)
            ids = self._columns(rows, start)
            change = np.ones(ids.shape, dtype=bool)
            change[1:] = (ids[1:] != ids[:-1]) | (np.diff(rows) > 1)[:, None]
            change[:, 0] |= changed[rows]
            np.logical_or.accumulate(change, axis=1, out=change)
            changed[rows] = change[:, -1]
            for column in range(ids.shape[1]):
                here = ids[:, column] > 0
                yield rows[here], np.flatnonzero(change[here, column])


def shard_nodes(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """All nodes of one shard, deepest first.

    Nodes that other shards may share have a ``node_key``; their counts of
    children, leaves and tokens leave out themselves and children of their kind.
    """
    shard, levels = Shard(rows), []
    for depth, (reach, starts) in enumerate(shard.levels()):
        begins = reach[starts]
        keys = np.full(len(starts), None, dtype=object)
        if reach[-1] == len(rows) - 1:
            keys[-1] = shard.keys[1][depth]
        if reach[0] == 0:
            keys[0] = shard.keys[0][depth]
        levels.append((begins, np.add.reduceat(shard.copies[reach], starts),
                       np.minimum.reduceat(shard.first[reach], starts), keys))
    below = np.zeros((3, len(levels[-1][0])), dtype=np.int64)  # children, leaves and saved tokens
    for depth in reversed(range(len(levels))):
        begins, members, first, keys = levels[depth]
        words = shard.words[shard.begins[begins] + depth - 1] if depth else np.zeros(1, dtype=np.int64)
        whole = np.array([key is None for key in keys])
        below[1] += whole & (below[0] == 0)
        below[2] += whole * (members - 1) * words
        parent, parent_first, parent_keys = np.zeros(len(begins), dtype=np.int64), [None], [None]
        if depth:
            parent = np.searchsorted(levels[depth - 1][0], begins, side="right") - 1
            parent_first, parent_keys = levels[depth - 1][2:]
        parent_key = np.asarray(parent_keys, dtype=object)[parent]
        yield pd.DataFrame({
            "conv_id": first, "depth": depth,
            "parent_conv_id": pd.Series(np.asarray(parent_first, dtype=object)[parent]).where(pd.isna(parent_key)),
            "n_convs": members, "n_children": below[0], "n_leaves": below[1], "saved_tokens": below[2],
            # The conversation that ends with a node comes first among its members.
            "same_as": pd.Series(shard.first[begins]).where(shard.sizes[begins] == depth).astype("Int64"),
            "words": words, "node_key": keys, "parent_key": parent_key})
        if depth:
            eldest = np.flatnonzero(np.diff(parent, prepend=-1))
            sums = np.add.reduceat(np.stack([np.ones_like(members), *below[1:]]) * whole, eldest, axis=1)
            below = np.zeros((3, len(levels[depth - 1][0])), dtype=np.int64)
            below[:, parent[eldest]] = sums


def combined(nodes: pd.DataFrame) -> pd.DataFrame:
    """Complete the nodes that shards share, with one row each: add each to its parent, deepest first."""
    nodes = nodes.sort_values("depth", ascending=False, ignore_index=True)
    parent = pd.Index(nodes["node_key"]).get_indexer(nodes["parent_key"])
    children, leaves, saved = (nodes[name].to_numpy(np.int64, copy=True)
                               for name in ("n_children", "n_leaves", "saved_tokens"))
    own = ((nodes["n_convs"] - 1) * nodes["words"]).to_numpy()
    for i, above in enumerate(parent.tolist()):
        leaves[i] += children[i] == 0
        saved[i] += own[i]
        if above >= 0:
            children[above] += 1
            leaves[above] += leaves[i]
            saved[above] += saved[i]
    above = nodes["conv_id"].reindex(parent).astype("Int64").reset_index(drop=True)
    return nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved, parent_conv_id=above)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix trie over ``turns`` (conv_id, turn, role, text), and each conversation's last node.

    Turns are ordered by ``turn``, NULL first, and by a digest of role and text
    where it repeats. A NULL role or text counts as empty. Rows without conv_id
    are left out. ``conversations`` may name further ones that have no turns.

    Nodes have conv_id (the smallest member), depth, parent_conv_id (the
    parent's conv_id; NULL for the root, which has no turns), n_convs (members),
    n_children, n_leaves (nodes without children in the subtree, itself
    included), saved_tokens (over the subtree, words of each node's last turn
    for all members but one) and same_as. The second table has conv_id and
    same_as, the smallest conv_id with the same turns: the members that end with
    a node bear its ``same_as``. Without conversations both are empty.
    """
    convs = stored(conversation_paths(turns, conversations), "conversation_paths")
    classes = stored(convs.groupBy("path").agg(F.min("conv_id").alias("first"), F.count("*").alias("copies"),
                                               F.first("words").alias("words")), "distinct_conversations")
    total = classes.agg(F.sum(F.size("words"))).first()[0] or 0

    def nodes_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            yield from shard_nodes(pd.concat(rows, ignore_index=True))

    nodes = stored(classes.repartitionByRange(1 + total // SHARD_TURNS, "path").mapInPandas(nodes_of, NODE), "nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    alike = [F.min(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id", "same_as", "words", "parent_key")]
    # At most two rows per shard and depth, so one task holds them all.
    shared = (nodes.filter("node_key is not null").groupBy("node_key").agg(*sums, *alike)
              .select(nodes.columns).groupBy().applyInPandas(combined, NODE))
    shared = stored(shared, "shared_nodes")
    parents = shared.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    inner = (nodes.filter("node_key is null").join(parents, "parent_key", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent")))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "same_as"]
    ends = convs.select("conv_id", F.md5("path").alias("key")).join(
        classes.select(F.md5("path").alias("key"), F.col("first").alias("same_as")), "key").drop("key")
    return inner.select(result).union(shared.select(result)), ends
