"""Token ids of many texts from a public tokenizer file, with a table of known words.

The tokenizer lower-cases, drops white space and never joins characters
across it, so a text's ids are the ids of its space-separated words in
order. Words are hashed and looked up all at once; only new words go through
the tokenizer. That is many times faster than encoding each text.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from meterline.llm.words import word_hashes

SLOTS = 1 << 22          # the table is emptied when more than half full
GROUP_CHARS = 200_000    # characters looked up at a time
GAPS = np.zeros(256, dtype=bool)
GAPS[[10, 32]] = True
# Signs that follow a word without a space; the tokenizer splits a run of them off as one piece.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
IS_SIGN = np.zeros(256, dtype=bool)
IS_SIGN[list(SIGNS.encode())] = True
IS_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


def _final_signs(data: np.ndarray) -> np.ndarray:
    """Where a run of signs begins that stands between a Latin letter or digit and a gap or the end."""
    sign = np.concatenate(([False], IS_SIGN[data], [False]))
    edges = np.flatnonzero(sign[1:] != sign[:-1])
    starts, ends = edges[::2], edges[1::2]
    starts, ends = starts[starts > 1], ends[starts > 1]
    last, second = data[starts - 1], data[starts - 2]
    # Bytes C3 80 to C3 BF are Latin letters, but for two signs of arithmetic.
    letter = IS_ALNUM[last] | (second == 0xC3) & (last != 0x97) & (last != 0xB7)
    return starts[letter & np.append(GAPS[data], True)[ends]]


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encode texts with a lower-casing byte-level BPE file that splits at white space.

    ``special_as_text`` reads the names of special tokens in a text as
    ordinary characters. Words are told apart by 64-bit hashes.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False, slots: int = SLOTS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = special_as_text
        self.model = self.tokenizer.model
        self.byte_letters = _byte_letters()
        self.slots = slots
        self._empty()

    def _empty(self) -> None:
        """An empty table: per slot a word's hash (0: free) and where its ids lie in the pool."""
        self.keys = np.zeros(self.slots, dtype=np.uint64)
        self.begins = np.zeros(self.slots, dtype=np.uint32)
        self.sizes = np.zeros(self.slots, dtype=np.uint32)
        self.pool = np.zeros(self.slots, dtype=np.uint32)
        self.known = self.used = 0

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> list[int]:
        """Ids of letters only or signs only, which the tokenizer never splits before it applies its merges."""
        if not piece.isascii():
            piece = unicodedata.normalize("NFC", piece).encode().decode("latin-1").translate(self.byte_letters)
        return [token.id for token in self.model.tokenize(piece)]

    def _ids(self, word: str) -> list[int]:
        if word.isalpha():
            return self._piece(word)
        stem = word.rstrip(SIGNS)
        return self._piece(stem) + self._piece(word[len(stem):]) if stem.isalpha() else self._whole(word)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash: its own, or the free one where it belongs."""
        slots = (hashes & np.uint64(self.slots - 1)).astype(np.int64)
        keys = self.keys[slots]
        taken = np.flatnonzero((keys != hashes) & (keys != 0))
        while len(taken):
            slots[taken] = (slots[taken] + 1) & (self.slots - 1)
            keys = self.keys[slots[taken]]
            taken = taken[(keys != hashes[taken]) & (keys != 0)]
        return slots

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        lists = [self._ids(word.decode("utf-8", "surrogatepass")) for word in words]
        flat = [i for ids in lists for i in ids]
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(flat)] = flat
        sizes = np.array([len(ids) for ids in lists])
        begins = self.used + np.cumsum(sizes) - sizes
        left = np.arange(len(hashes))
        while len(left):  # of hashes that want the same slot, one gets it per turn
            slots, first = np.unique(self._find(hashes[left]), return_index=True)
            now = left[first]
            self.keys[slots], self.begins[slots], self.sizes[slots] = hashes[now], begins[now], sizes[now]
            left = np.delete(left, first)
        self.used += len(flat)
        self.known += len(words)

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as unsigned 32-bit numbers, without special tokens added."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text in order; NULL counts as empty. Texts are looked up some at a time."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[np.ndarray]:
        # A capital sigma has two small forms; names of special tokens must keep their case.
        alone = {i for i, text in enumerate(texts) if "\u03a3" in text or "<|" in text}
        raw = [b"" if i in alone else text.lower().encode("utf-8", "surrogatepass") for i, text in enumerate(texts)]
        ids, word_ends, starts = self._lookup(b"\n".join(raw))
        text_ends = np.cumsum([len(r) + 1 for r in raw])
        ends = word_ends[np.searchsorted(starts, text_ends)].tolist()
        for i, (begin, end) in enumerate(zip([0, *ends], ends)):
            yield np.array(self._whole(texts[i]), dtype=np.uint32) if i in alone else ids[begin:end]

    def _lookup(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in ``raw``, how many come before each word and in all, and where words start."""
        data = np.frombuffer(raw, dtype=np.uint8)
        hashes, starts, ends = word_hashes(data, GAPS, _final_signs(data))
        if self.known + len(hashes) > self.slots // 2:
            self._empty()
            while len(hashes) > self.slots // 2:
                self.slots *= 2
                self._empty()
        slots = self._find(hashes)
        missing = np.flatnonzero(self.keys[slots] == 0)
        if len(missing):
            new, at = np.unique(hashes[missing], return_index=True)
            at = missing[at]
            self._learn(new, [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            slots[missing] = self._find(hashes[missing])
        sizes = self.sizes[slots].astype(np.int64)
        before = np.concatenate(([0], np.cumsum(sizes)))
        place = np.repeat(self.begins[slots] - before[:-1], sizes) + np.arange(before[-1])
        return self.pool[place], before, starts


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, special_as_text: bool = False) -> WordEncoder:
    """The encoder of this process, so that tasks after the first find its words known."""
    return WordEncoder(tokenizer_file, special_as_text)
