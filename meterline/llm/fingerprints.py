"""I-Match fingerprints of texts from randomised subsets of a lexicon.

The lexicon holds the terms whose inverse document frequency lies in a
chosen band: neither the words of most documents nor those of hardly any.
A text is reduced to its distinct lexicon terms in sorted order. For each of
several fixed random subsets of the lexicon, all of its terms in the subset
are hashed together. Texts that share most terms agree in many of the hashes,
equal texts in all.

A hash survives an edit only if no changed term lies in its subset, so the
subsets must be small for long texts and large for short ones. They come in
sizes from the whole lexicon downwards, each half of the one before. A text
uses the two sizes that put about one term into a subset; texts of up to twice
its length share one of these at least.

Terms are hashed into a fixed number of places, so the lexicon is a bit set
of fixed size whatever the number of documents.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE_BITS = 20
TERM_BITS = 61
SUBSETS = 16  # of each size
# Band of inverse document frequencies: terms in 5% of all documents down to 0.1%.
LOWEST_IDF = math.log(20)
HIGHEST_IDF = math.log(1000)

NO_WORD = r"[^\p{L}\p{N}]+"


def _term_hashes(text: Column) -> Column:
    """Distinct hashes of a text's lower-cased words; a text without any is one term itself."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.lower(text), NO_WORD), "")
    words = F.when(F.size(words) > 0, words).otherwise(F.array(text))
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w).bitwiseAND((1 << TERM_BITS) - 1)))


def _place(term: Column) -> Column:
    return F.shiftright(term, TERM_BITS - PLACE_BITS)


def lexicon(texts: DataFrame, lowest_idf: float = LOWEST_IDF, highest_idf: float = HIGHEST_IDF) -> str:
    """The places of terms in the band, counted over all rows of ``texts`` (text), as a list of 64-bit sets.

    The result has 2 ** PLACE_BITS bits for any number of rows.
    """
    places = texts.select(F.explode(F.array_distinct(F.transform(_term_hashes(F.col("text")), _place))).alias("place"))
    rows = texts.count()
    counts = places.groupBy("place").count().filter(
        F.col("count").between(rows * math.exp(-highest_idf), max(1.0, rows * math.exp(-lowest_idf))))
    bits = counts.groupBy(F.shiftright("place", 6).alias("set")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(63).cast("int"))).alias("bits"))
    found = {row["set"]: row["bits"] for row in bits.collect()}
    return ",".join(str(found.get(i, 0)) for i in range(1 << PLACE_BITS - 6))


def with_terms(texts: DataFrame, known: str, text: str, name: str) -> DataFrame:
    """Add column ``name``: the sorted distinct lexicon terms of column ``text``.

    A text without lexicon terms keeps all of its terms.
    """
    sets = F.split(F.lit(known), ",").cast("array<bigint>")

    def inside(term: Column) -> Column:
        place = _place(term)
        return F.getbit(F.get(sets, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1

    both = texts.withColumn(name, F.sort_array(_term_hashes(F.col(text))))
    chosen = F.transform(F.array(F.filter(name, inside)), lambda t: F.when(F.size(t) > 0, t))
    return both.withColumn(name, F.coalesce(F.get(chosen, F.lit(0)), F.col(name)))


def subset_hashes(terms: Column) -> Column:
    """A hash of the terms in each lexicon subset of the text's two sizes.

    Subsets of size ``2 ** -n`` hold the terms whose hashes begin with the n
    bits of a random pattern. Sizes with even n come first, then those with odd
    n. Where a text has no term in a subset, the one of twice the size around
    it is used, and if that has none either, all terms.
    """
    draw = random.Random(1)
    fewer = F.floor(F.log2(F.greatest(F.size(terms), F.lit(1)))).cast("int")
    nothing = F.xxhash64(F.array().cast("array<bigint>"))

    def inside(pattern: Column, free: Column) -> Column:
        return F.xxhash64(F.filter(terms, lambda t: t.bitwiseXOR(pattern) < free))

    def of_size(halvings: Column) -> Column:
        patterns = F.split(F.lit(",".join(str(draw.getrandbits(TERM_BITS)) for _ in range(SUBSETS))), ",").cast("array<bigint>")
        # Terms of the subset differ from the pattern by less than this.
        free = F.call_function("shiftleft", F.lit(1).cast("long"), TERM_BITS - halvings)

        def hashed(pattern: Column, most: Column) -> Column:
            return F.get(F.transform(F.array(inside(pattern, most)), lambda h: F.when(
                h == nothing, inside(pattern, most + most)).otherwise(h)), F.lit(0))

        return F.get(F.transform(F.array(free), lambda most: F.transform(patterns, lambda p: hashed(p, most))), F.lit(0))

    return F.transform(F.concat(of_size(fewer + fewer % 2), of_size(fewer + 1 - fewer % 2)),
                       lambda h: F.when(h == nothing, F.xxhash64(terms)).otherwise(h))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes of two fingerprints, from 0 to 1."""
    equal = [(F.get(a, F.lit(i)) == F.get(b, F.lit(i))).cast("int") for i in range(2 * SUBSETS)]
    return sum(equal[1:], equal[0]) / float(2 * SUBSETS)


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, joined by hyphens."""
    return F.array_join(F.transform(hashes, F.hex), "-")
