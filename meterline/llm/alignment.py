"""Alignment of two tokenizers' tokens over the same text, and which tokens go together.

Both tokenizers cut the bytes of a text, so their tokens are aligned by the
byte offsets at which they end. Offsets at which tokens of both end cut the
text into groups; the last tokens of a group are linked.

The shared offsets are found by diagonal run skipping. Where both tokenizers
cut alike, their end offsets are equal at a constant shift of the index. Such a
stretch is jumped by comparing slices that double in length. Where they differ,
the side that is behind moves on until both meet, which gives the next shift.

How often two token ids are linked is counted over the whole corpus. Of two
linked tokens the shorter one's bytes end the longer one, so there are no more
pairs of ids than both vocabularies have bytes, and their counts fit into every task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.tokens import _byte_letters
from meterline.sources.files import read_table

# How byte-level vocabularies of this kind split a text before they merge bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WIDTH = 8           # bytes of an end offset
LONG_GAP = 50_000   # characters of white space in a row


@dataclass(frozen=True)
class Coder:
    """A tokenizer: ids of a text that a space precedes, and the bytes of each id."""

    encode: Callable[[str], list[int]]
    pieces: list[bytes]


def byte_coder(tokenizer_file: str) -> Coder:
    """A byte-level BPE tokenizer whose ids follow the order of its merges, from its JSON file."""
    import tiktoken
    from tokenizers import Tokenizer

    # Of two encoders with equal results, the fast one can't take endless runs of white space.
    sure = Tokenizer.from_file(tokenizer_file)
    sure.encode_special_tokens = True
    letters = {letter: byte for byte, letter in _byte_letters().items()}
    ranks = {bytes(map(letters.__getitem__, token)): i
             for token, i in sure.get_vocab(with_added_tokens=False).items() if not token.startswith("<|")}
    fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        pieces[i] = token

    def encode(text: str) -> list[int]:
        if len(text) > LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
            return sure.encode(" " + text, add_special_tokens=False).ids
        return fast.encode_ordinary(" " + text)

    return Coder(encode, pieces)


def piece_coder(model_file: str) -> Coder:
    """A sentencepiece tokenizer, which puts a space before each text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))]
    return Coder(model.encode, pieces)


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two rising arrays that end alike hold the same values: positions in each."""
    ends_a, ends_b = ends_a.astype(np.int64), ends_b.astype(np.int64)
    raw_a, raw_b, a, b = ends_a.tobytes(), ends_b.tobytes(), ends_a.tolist(), ends_b.tolist()
    starts, shifts, sizes = [], [], []
    i = j = 0
    while i < len(a):
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        n = step = 1
        left = len(a) - i
        at, to = (i + 1) * WIDTH, (j + 1) * WIDTH
        while n < left and raw_a[at:at + step * WIDTH] == raw_b[to:to + step * WIDTH]:
            n += step
            at += step * WIDTH
            to += step * WIDTH
            step *= 2
        while step > 1:  # the stretch ends within the last slice
            step //= 2
            if n < left and raw_a[at:at + step * WIDTH] == raw_b[to:to + step * WIDTH]:
                n += step
                at += step * WIDTH
                to += step * WIDTH
        n = min(n, left)
        starts.append(i)
        shifts.append(j - i)
        sizes.append(n)
        i += n
        j += n
    sizes = np.array(sizes, dtype=np.int64)
    first = np.cumsum(sizes) - sizes
    in_a = np.arange(sizes.sum()) + np.repeat(np.array(starts, dtype=np.int64) - first, sizes)
    return in_a, in_a + np.repeat(np.array(shifts, dtype=np.int64), sizes)


@dataclass(frozen=True)
class Alignment:
    """Token ids of one text by both tokenizers, and the positions of the last tokens of each group."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray


class Aligner:
    """Aligns the tokens of two tokenizers."""

    def __init__(self, a: Coder, b: Coder) -> None:
        self.coders = (a, b)
        self.sizes = tuple(np.array([len(piece) for piece in coder.pieces], dtype=np.int64) for coder in (a, b))
        signs = ((",", "|"), (",", ";"))
        self.names = np.array([f"{i}{sign}" for coder, pair in zip((a, b), signs)
                               for i in range(len(coder.pieces)) for sign in pair], dtype=object)

    def align(self, text: str | None) -> Alignment | None:
        """None for NULL and empty texts, and where a tokenizer doesn't keep the text's bytes."""
        if not text:
            return None
        raw, ids = b" " + text.encode("utf-8", "surrogatepass"), []
        for coder in self.coders:
            ids.append(coder.encode(text))
            if b"".join(map(coder.pieces.__getitem__, ids[-1])) != raw:
                return None
        a, b = (np.array(i, dtype=np.int64) for i in ids)
        return Alignment(a, b, *shared_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])))

    def written(self, found: Alignment) -> str:
        """The groups as text, like ``7,9|4;8|5,6``: ids of the first tokenizer, then of the second."""
        before = np.concatenate(([0], found.b_last[:-1] + 1))
        out = np.empty(len(found.a_ids) + len(found.b_ids), dtype=np.int64)
        a_code, b_code = 2 * found.a_ids, 2 * (found.b_ids + len(self.sizes[0]))
        a_code[found.a_last] += 1
        b_code[found.b_last] += 1
        out[np.arange(len(a_code)) + np.repeat(before, np.diff(found.a_last, prepend=-1))] = a_code
        out[np.arange(len(b_code)) + np.repeat(found.a_last + 1, np.diff(found.b_last, prepend=-1))] = b_code
        return "".join(self.names[out].tolist())[:-1]


@lru_cache(maxsize=1)
def file_aligner(tokenizer_file: str, model_file: str) -> Aligner:
    """The aligner of this process, so that later tasks find it loaded."""
    return Aligner(byte_coder(tokenizer_file), piece_coder(model_file))


def aligned_tokens(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """The alignment of each document (doc_id, text): a_ids, b_ids, a_last and b_last, all empty without tokens."""
    fields = ("a_ids", "b_ids", "a_last", "b_last")

    @F.pandas_udf(", ".join(f"{name} array<int>" for name in fields))
    def tokens(texts: pd.Series) -> pd.DataFrame:
        found = map(file_aligner(tokenizer_file, model_file).align, texts)
        return pd.DataFrame([[getattr(f, name) if f else [] for name in fields] for f in found], columns=fields)

    return docs.select("doc_id", tokens("text").alias("t")).select("doc_id", "t.*")


def alignment_report(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """How the two tokenizers' tokens match in each document (doc_id, text).

    Columns: n_a and n_b tokens, n_groups, n_links, groups_sha256 (digest of
    the groups written out), count_sum (for each link, how often the corpus
    links its two ids) and n_best (links whose count no other partner of the
    second tokenizer's id exceeds). NULL and empty texts, and those whose bytes
    a tokenizer changes, have zeros and an empty digest. Repeated rows count each.
    """

    @F.pandas_udf("n_a long, n_b long, n_groups long, groups_sha256 string, links binary")
    def report(texts: pd.Series) -> pd.DataFrame:
        aligner, rows = file_aligner(tokenizer_file, model_file), []
        for found in map(aligner.align, texts):
            if found is None:
                rows.append((0, 0, 0, "", b""))
                continue
            links = found.b_ids[found.b_last] << 32 | found.a_ids[found.a_last]
            pairs, times = np.unique(links, return_counts=True)
            rows.append((len(found.a_ids), len(found.b_ids), len(found.a_last),
                         hashlib.sha256(aligner.written(found).encode()).hexdigest(),
                         np.concatenate([pairs, times]).tobytes()))
        return pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups_sha256", "links"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = [np.frombuffer(v.as_buffer(), np.int64).reshape(2, -1) for v in batch.column("links")]
            pairs, times = np.concatenate(halves, axis=1) if halves else np.zeros((2, 0), dtype=np.int64)
            pairs, place = np.unique(pairs, return_inverse=True)
            times = np.bincount(place, times, len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])

    found = stored(docs.select("doc_id", report("text").alias("r")).select("doc_id", "r.*"), "alignments")
    totals = (found.select("links").mapInArrow(count, "pair long, times long")
              .groupBy("pair").agg(F.sum("times").alias("times")).toPandas().sort_values("pair"))
    pairs, times = totals["pair"].to_numpy(), totals["times"].to_numpy()
    best = times == totals.groupby(pairs >> 32)["times"].transform("max").to_numpy()

    @F.pandas_udf("n_best long, count_sum long")
    def rate(links: pd.Series) -> pd.DataFrame:
        rows = []
        for value in links:
            own, here = np.frombuffer(value, np.int64).reshape(2, -1)
            at = np.searchsorted(pairs, own)
            rows.append((here[best[at]].sum(), (here * times[at]).sum()))
        return pd.DataFrame(rows, columns=["n_best", "count_sum"], dtype="int64")

    return (found.withColumn("rated", rate("links"))
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "rated.*", "groups_sha256"))


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary match on all documents; files from ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_report(read_table(spark, sf_dir, "documents", ["doc_id", "text"]),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
