"""Find secrets in texts: known forms, and strings of high entropy.

Known forms are assignments to secret-sounding names, access key ids and
long hexadecimal strings. Beyond these, candidate strings are scored by the
Shannon entropy of a window that slides over each run of one character
class; the counts of the window change by one character in and one out per
step. An allow list suppresses identifiers that look random but are public.

All positions count code points, ends are exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.files import read_table

# Known forms in order: name, pattern, group that is measured, its least length.
# Matches below the length are consumed and dropped.
FORMS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [name for name, *_ in FORMS] + ["entropy"]

# Character classes: pattern of a run, least entropy in bits of a window.
WINDOW = 20
CLASSES = [
    (re.compile(r"[0-9A-Fa-f]{%d,}" % WINDOW), 3.0),
    (re.compile(r"[0-9A-Za-z+/_=-]{%d,}" % WINDOW), 3.75),
]
CANDIDATE = CLASSES[1][0]

UUID = re.compile(r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])")
# A word of three letters or more, one of them a vowel, with a few digits before or after it.
NUMBERED = re.compile(r"[0-9]{0,4}(?=[A-Za-z]{3})(?=[A-Za-z]*[AEIOUYaeiouy])([a-z]*([A-Z][a-z]+)*|[A-Z]+)[0-9]{0,4}")
SEGMENT = re.compile(r"[0-9A-Za-z]+")
CASED = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")  # a word in a name such as readHTTPBody
NO_VOWEL = re.compile(r"[^AEIOUYaeiouy]{9}")
SHORT = 4  # letters and digits mix in ordinary codes of up to so many characters

# n * log2(n) for every count a window can hold.
NLOGN = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(run: str, window: int = WINDOW) -> float:
    """Largest Shannon entropy, in bits, of any ``window`` consecutive characters of ``run``."""
    counts = Counter(run[:window])
    total = best = sum(NLOGN[n] for n in counts.values())
    for old, new in zip(run, run[window:]):
        if old == new:
            continue
        n, m = counts[old], counts[new]
        total += NLOGN[n - 1] - NLOGN[n] + NLOGN[m + 1] - NLOGN[m]
        counts[old], counts[new] = n - 1, m + 1
        best = min(best, total)
    return math.log2(window) - best / window


def is_wordlike(letters: str) -> bool:
    """Whether letters can be words written together: capitals are rare or come in groups, vowels are near.

    Anything shorter than a window passes.
    """
    return len(letters) < WINDOW or (len(letters) >= 3.5 * len(CASED.findall(letters)) and not NO_VOWEL.search(letters))


def is_public(run: str) -> bool:
    """Whether ``run`` is a documented sample key, or words, numbers and at most one UUID joined by signs.

    Words may bear a number, as in ``part2``. Short codes such as ``x86``
    are taken for ordinary only among words of five times their length, since
    keys are also written in short groups.
    """
    if "EXAMPLE" in run:
        return True
    words = codes = 0
    for part in SEGMENT.findall(UUID.sub("", run, count=1)):
        if part.isalpha():
            if not is_wordlike(part):
                return False
            words += len(part)
        elif part.isdigit():
            continue
        elif len(part) <= SHORT:
            codes += len(part)
        elif len(part) < WINDOW and NUMBERED.fullmatch(part):
            words += len(part)
        else:
            return False
    return 5 * codes <= words


def outside(start: int, end: int, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of ``start`` to ``end`` that no span of ``taken`` covers."""
    parts = []
    for begin, after in sorted(taken):
        if start < min(begin, end):
            parts.append((start, min(begin, end)))
        start = max(start, after)
    return [*parts, (start, end)] if start < end else parts


def is_remainder(part: str) -> bool:
    """Whether a part beside a secret belongs to it: most of it mixes letters and digits.

    Such parts may be too short, or of too few different characters, to be told by their entropy.
    """
    mixed = [s for s in SEGMENT.findall(part) if len(s) > SHORT and not s.isalpha() and not s.isdigit()]
    return 2 * sum(map(len, mixed)) > len(part)


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in ``text``, ordered by start, then kind.

    Entropy spans cover no known form. What is left of a run beside a secret
    is scored on its own.
    """
    spans = []
    for kind, pattern, group, least in FORMS:
        spans += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known, passed = sorted((start, end) for start, end, _ in spans), 0
    for candidate in CANDIDATE.finditer(text):
        first, last = candidate.span()
        while passed < len(known) and known[passed][1] <= first:
            passed += 1
        taken = [(s, e) for s, e in known[passed:bisect_left(known, (last,))] if first < e]
        parts = [(s, e) for s, e in outside(first, last, taken) if not is_public(text[s:e])]
        for pattern, least in CLASSES:
            rest = []
            for part in parts:
                found = [m.span() for m in pattern.finditer(text, *part)
                         if not is_public(m[0]) and highest_entropy(m[0]) >= least]
                taken += found
                rest += outside(*part, found)
                spans += [(s, e, "entropy") for s, e in found]
            parts = rest
        if taken:
            spans += [(s, e, "entropy") for s, e in parts if is_remainder(text[s:e])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, mark: str = "[secret]") -> str:
    """``text`` with every secret replaced by ``mark``; overlapping spans are replaced once."""
    out, at = [], 0
    for start, end, _ in secret_spans(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per known form, a digest of those, and all spans.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 and spans, one row
    per document. A NULL text counts as empty; no spans give an empty list.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = secret_spans(text or "")
            known = [s for s in spans if s[2] != "entropy"]
            counts = Counter(kind for _, _, kind in known)
            rows.append((counts["assign"], counts["access"], counts["hex"],
                         hashlib.sha256(_listed(known).encode()).hexdigest(), _listed(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def redact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and n_chars set anew; same columns."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    done = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(*docs.columns)
