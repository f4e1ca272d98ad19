"""Column-name normalisation."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# An underscore goes between a lower-case letter or digit and a capital,
# and before a capital that starts a lower-case word; then all lower case.
_LOWER_OR_DIGIT_THEN_CAPITAL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_CAPITAL_THEN_WORD = re.compile(r"(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """``PULocationID`` -> ``pu_location_id``, ``RatecodeID`` -> ``ratecode_id``."""
    name = _CAPITAL_THEN_WORD.sub("_", name)
    name = _LOWER_OR_DIGIT_THEN_CAPITAL.sub("_", name)
    return name.lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; two columns mapping to one name fail."""
    new = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)
