"""Hashes of all words of a text at once, with vector operations on its bytes."""

from __future__ import annotations

import numpy as np

# Odd multipliers of a polynomial over a word's bytes and of the mixing steps.
BASE = 0x9E3779B97F4A7C15
MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit numbers whose bits all depend on all bits of ``h``."""
    h = (h ^ (h >> np.uint64(30))) * MIX[0]
    h = (h ^ (h >> np.uint64(27))) * MIX[1]
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, BASE, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


POWERS = _powers(1 << 12)


def word_hashes(data: np.ndarray, gaps: np.ndarray, cuts: np.ndarray | None = None
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word in the bytes ``data``; ``gaps`` marks the 256 bytes that part words.

    ``cuts`` are positions at which a further word begins without a gap.
    """
    solid = ~gaps[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    if cuts is not None:
        begins[cuts] = True
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, starts
    letters = data[solid].astype(np.uint64) + np.uint64(1)
    first = np.flatnonzero(begins[solid])
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = POWERS if longest <= len(POWERS) else _powers(longest)
    hashes = mixed(np.add.reduceat(letters * powers[place], first) + lengths.astype(np.uint64))
    return hashes, starts, starts + lengths
