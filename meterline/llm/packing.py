"""Pack tokenised documents into training sequences by multiway differencing.

Documents longer than a sequence are first cut into full sequences. The
remaining pieces are gathered into batches, and each batch is divided into
windows of nearly equal length by the Karmarkar-Karp method: the two
partial partitions with the largest differences between their windows are
merged again and again, the fullest window of one with the emptiest of the
other. A batch starts with as few windows as could hold it; the number
rises by one whenever a window exceeds the capacity. The little room left
in the windows is filled with parts of documents that follow.

Every task packs the documents it reads, so nothing is shuffled, and a task
that is run again gives the same sequences.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tokens import word_encoder
from meterline.sources.files import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 2
# Windows per batch; the share of its tokens that fills the room differences between windows leave.
WINDOWS = 48
FILLER = 0.04

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def divide(lengths: list[int], windows: int) -> list[list[int]]:
    """Positions of ``lengths`` in each of ``windows`` groups with nearly equal sums."""
    heap = []
    for i, length in enumerate(lengths):
        # A partial partition: its windows as (sum, members), fullest first.
        heap.append((-length if windows > 1 else 0, i, [(length, (i,))] + [(0, ())] * (windows - 1)))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = [(x[0] + y[0], (x[1], y[1]) if x[1] and y[1] else x[1] or y[1]) for x, y in zip(a, reversed(b))]
        merged.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], order, merged))
        order += 1

    def flat(members) -> Iterator[int]:
        stack = [members]
        while stack:
            top = stack.pop()
            if isinstance(top, tuple):
                stack.extend(top)
            else:
                yield top

    return [list(flat(members)) for _, members in heap[0][2]] if heap else []


def fit(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Groups with nearly equal sums, none above ``capacity``; each length must be at most that."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        groups = divide(lengths, windows)
        if all(sum(lengths[i] for i in group) <= capacity for group in groups):
            return [group for group in groups if group]
        windows += 1


@dataclass(frozen=True)
class Piece:
    """Consecutive tokens of one document, from ``start``."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:at]), replace(self, start=self.start + at, ids=self.ids[at:])


def pack(pieces: list[Piece], capacity: int = CAPACITY) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of ``pieces``, and the pieces left over.

    The last pieces are held back and fill the room in the windows of the others.
    """
    rest, held, wanted = list(pieces), [], FILLER * sum(len(p.ids) for p in pieces)
    while len(rest) > 1 and wanted > 0:
        held.append(rest.pop())
        wanted -= len(held[-1].ids)
    sequences = [[rest[i] for i in group] for group in fit([len(p.ids) for p in rest], capacity)]
    for sequence in sequences:
        room = capacity - sum(len(p.ids) for p in sequence)
        while room and held:
            piece = held.pop()
            if len(piece.ids) > room:
                piece, later = piece.cut(room)
                held.append(later)
            sequence.append(piece)
            room -= len(piece.ids)
    return sequences, held


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of all documents (doc_id, text) and their places in sequences.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and
    offset in the sequence. A document ends with the end-of-document id; a
    NULL text is empty. Every token is in exactly one piece. Repeated rows
    are packed each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        sequence_id = TaskContext.get().partitionId() << 40
        waiting: list[Piece] = []
        size = 0

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    out.append((p.doc_id, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.doc_tokens,
                                sequence_id, offset))
                    offset += len(p.ids)
                sequence_id += 1
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [column.split()[0] for column in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        ready: list[list[Piece]] = []
        for batch in batches:
            texts = encoder.encode_all(text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT))
                whole = len(ids) - len(ids) % capacity
                document = Piece(doc_id, 0, ids, len(ids))
                for start in range(0, whole, capacity):
                    ready.append([replace(document, start=start, ids=ids[start:start + capacity])])
                if whole < len(ids):
                    waiting.append(replace(document, start=whole, ids=ids[whole:]))
                    size += len(ids) - whole
                if size >= WINDOWS * capacity:
                    sequences, waiting = pack(waiting, capacity)
                    size = sum(len(p.ids) for p in waiting)
                    ready += sequences
                if len(ready) >= WINDOWS:
                    yield rows(ready)
                    ready = []
        while waiting:
            sequences, waiting = pack(waiting, capacity)
            ready += sequences
        if ready:
            yield rows(ready)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return pack_documents(docs, default_tokenizer()).withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32")


def pack_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences of all documents, one row per piece, ids included."""
    return pack_documents(docs, default_tokenizer())
