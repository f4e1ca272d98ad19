"""Column expressions shared by every job.

Each function returns a ``Column`` built only from Spark's built-in
functions, so it stays inside whole-stage code generation and works on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Money and distance are fixed-point with three places, the precision the
# staged trip tables declare.
MONEY = "decimal(18,3)"

# Text used for a NULL part of a surrogate key, so that NULL and the
# empty string hash differently.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: ColumnLike, to: str) -> Column:
    """Cast that fails the job on a value that does not convert.

    The failure does not depend on the session's ANSI setting: a non-null
    input whose lenient cast is NULL raises an error.
    """
    c = _col(c)
    converted = c.try_cast(to)
    return F.when(c.isNotNull() & converted.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot cast to {to}: "), c.cast("string")))
                  ).otherwise(converted).cast(to)


def safe_cast(c: ColumnLike, to: str) -> Column:
    """Lenient cast: a value that does not convert becomes NULL."""
    return _col(c).try_cast(to)


def to_money(c: ColumnLike) -> Column:
    """A raw double as decimal(18,3), rounded half up."""
    return _col(c).cast(MONEY)


def decode(c: ColumnLike, mapping: Mapping, default=None) -> Column:
    """Map values through a small literal table; unmatched values get ``default``."""
    c = _col(c)
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(c == F.lit(key), F.lit(value))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


# Vendor names of the trip-record data dictionary; other ids have no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}


def vendor_name(c: ColumnLike) -> Column:
    """Vendor name for a vendor id; NULL for ids without a name."""
    return decode(c, VENDOR_NAMES)


def surrogate_key(*cols: ColumnLike, separator: str = "-") -> Column:
    """Lower-case hex MD5 of the parts joined by ``separator``.

    A NULL part is written as a fixed marker, so NULL and empty text differ.
    Timestamp parts should be formatted by the caller.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws(separator, *parts))


def _fingerprint_text(cols: Sequence[ColumnLike]) -> Column:
    # Each part is length-prefixed and NULL has its own marker, so two rows
    # hash alike only when every part is equal (NULL equal to NULL).
    # Adding 0.0 turns -0.0 into 0.0, so numerically equal values agree.
    texts = []
    for c in cols:
        text = _col(c).cast("string")
        texts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    return F.concat_ws("|", *texts)


def normalized_number(c: ColumnLike) -> Column:
    """A double with -0.0 folded into 0.0."""
    return _col(c) + F.lit(0.0)


def row_fingerprint(*cols: ColumnLike) -> Column:
    """32 lower-case hex characters identifying the values of ``cols``."""
    return F.md5(_fingerprint_text(cols))


def row_fingerprint_binary(*cols: ColumnLike) -> Column:
    """The 16-byte MD5 digest of the values of ``cols``."""
    return F.unhex(F.md5(_fingerprint_text(cols)))


def format_timestamp(c: ColumnLike, fmt: str = TIMESTAMP_TEXT) -> Column:
    return F.date_format(_col(c), fmt)


def parse_timestamp(c: ColumnLike, fmt: str = TIMESTAMP_TEXT) -> Column:
    """Text to a timestamp without zone; unreadable text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def duration_minutes(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole minutes between two times after cutting both to the minute."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", _col(start)),
                            F.date_trunc("minute", _col(end))).cast("bigint")


def duration_seconds(start: ColumnLike, end: ColumnLike) -> Column:
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def duration_hours(start: ColumnLike, end: ColumnLike) -> Column:
    """Difference in whole seconds divided by 3600."""
    return duration_seconds(start, end).cast("double") / F.lit(3600.0)


def month_start(c: ColumnLike) -> Column:
    """First day of the month as a date."""
    return F.date_trunc("month", _col(c)).cast("date")


def day_of(c: ColumnLike) -> Column:
    return F.to_date(_col(c))


def from_epoch_ms(c: ColumnLike) -> Column:
    """Epoch milliseconds to a UTC time without zone (session zone must be UTC)."""
    return F.timestamp_millis(_col(c).cast("bigint")).cast("timestamp_ntz")


def sanitize_float(c: ColumnLike, default: float = 0.0) -> Column:
    """NULL, NaN and unparsable values become ``default``; infinity passes."""
    number = _col(c).try_cast("double")
    return F.coalesce(F.nanvl(number, F.lit(default)), F.lit(default))


def file_month(c: ColumnLike = "filename") -> Column:
    """The ``yyyy-MM`` month named in a monthly file name such as ``yellow_tripdata_2019-01.csv``."""
    return F.regexp_extract(_col(c), r"(\d{4}-\d{2})", 1)
