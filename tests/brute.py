"""Plain-Python statements of what some jobs compute, for checking them.

Each function works on rows read with pyarrow, one record at a time, so it
shares no code or plan with the Spark jobs it checks.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq


def read_rows(data_dir: str, table: str, columns: Sequence[str] | None = None) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet"), columns=columns).to_pylist()


def same_value(v):
    """A value usable in a key where NULL equals NULL and NaN equals NaN."""
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def key_of(row: dict, fields: Sequence[str]) -> tuple:
    return tuple(same_value(row[f]) for f in fields)


def first_file_loads(rows: Iterable[dict], fields: Sequence[str]) -> Counter:
    """Rows per file after loading files one at a time in name order, insert-only by key.

    A row enters when no earlier file held its key; all copies inside its
    own file enter. Returns the number of entered rows per file.
    """
    first: dict[tuple, str] = {}
    rows = [r for r in rows if r["filename"] is not None]
    for r in sorted(rows, key=lambda r: r["filename"]):
        first.setdefault(key_of(r, fields), r["filename"])
    return Counter(r["filename"] for r in rows if first[key_of(r, fields)] == r["filename"])


def sessions(events: Iterable[tuple], gap_seconds: float) -> Counter:
    """Sessions per key from (key, time) pairs: (key, first time, last time) -> events.

    Times are numbers of seconds; a session continues while the next event
    is at most ``gap_seconds`` after the latest one so far.
    """
    by_key = defaultdict(list)
    for k, t in events:
        by_key[k].append(t)
    out = Counter()
    for k, times in by_key.items():
        times.sort()
        start = last = times[0]
        n = 0
        for t in times:
            if t > last + gap_seconds:
                out[(k, start, last)] += n
                start, n = t, 0
            last = max(last, t)
            n += 1
        out[(k, start, last)] += n
    return out
