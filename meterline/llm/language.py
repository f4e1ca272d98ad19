"""Language of texts by fusing evidence in Bayes' way.

Four kinds of evidence add up as log probabilities: the text under a trigram
model of each language, the language that the markup declares, the language
of the address suffix, and how often each language occurs on the host. The
host's shares are smoothed towards those of its domain, and these towards
the shares over all hosts; all come from grouped sums over the whole table.

Texts that no known language explains better than chance are undetermined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.url_filter import host_of
from meterline.sources.files import read_table

UNDETERMINED = "und"
PLACES = 1 << 15
FIT_TEXTS = 300          # labelled texts per language that the trigram model is fitted on
COUNTED_TRIGRAMS = 50    # trigrams overlap, so a text counts as at most this many independent ones
DECLARED_RIGHT = 0.8     # how often markup declares the true language
SUFFIX_RIGHT = 0.7       # how often an address suffix tells the true language
HOST_WEIGHT = 10.0       # texts that the shares of the level above count for
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en",
            "au": "en", "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl"}

# Bytes of a text as the model sees them: small ASCII letters, bytes of other letters, and gaps.
SEEN = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)

LETTER = r"[A-Za-z\x{80}-\x{10FFFF}]"


def trigrams(text: str | None) -> np.ndarray:
    """Hashed trigrams of a text's bytes, gaps collapsed; empty without letters."""
    data = SEEN[np.frombuffer(f" {text or ''} ".encode("utf-8", "surrogatepass"), np.uint8)]
    gap = data == 32
    data = data[np.append(True, ~(gap[1:] & gap[:-1]))]
    if len(data) < 3:
        return np.zeros(0, np.intp)
    joined = data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA6B) ^ data[2:] * np.uint32(0xC2B2AE35)
    return (joined * np.uint32(0x27D4EB2F) >> np.uint32(17)).astype(np.intp)


@dataclass(frozen=True)
class TextModel:
    """Log probability of each trigram place under each language, the last being undetermined."""

    languages: tuple[str, ...]
    table: np.ndarray

    def likelihood(self, text: str | None) -> np.ndarray:
        found = trigrams(text)
        if not len(found):
            return np.where(np.arange(len(self.languages)) == len(self.languages) - 1, 0.0, -1e3)
        counts = np.bincount(found, minlength=PLACES) if len(found) > PLACES else None
        total = counts @ self.table if counts is not None else self.table[found].sum(axis=0)
        return total * (min(len(found), COUNTED_TRIGRAMS) / len(found))


def fit_text_model(labelled: DataFrame, texts: int = FIT_TEXTS) -> TextModel:
    """Fit on up to ``texts`` labelled rows (doc_id, text, lang) of each language, chosen by a hash of their id."""
    known = labelled.filter("lang is not null and lang != '' and doc_id is not null")
    turn = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = stored(known.select("doc_id", "lang").withColumn("turn", turn).filter(F.col("turn") <= texts)
                    .select(F.col("doc_id").alias("chosen_id"), F.col("lang").alias("language")), "fitted_on")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for language, group in rows.groupby("language"):
                places, counts = np.unique(np.concatenate([trigrams(t) for t in group["text"]]), return_counts=True)
                yield pd.DataFrame({"language": language, "place": places, "count": counts})

    sample = labelled.join(chosen, (labelled["doc_id"] == chosen["chosen_id"]) & (labelled["lang"] == chosen["language"]))
    counts = (sample.select("language", "text").mapInPandas(count, "language string, place int, count long")
              .groupBy("language", "place").agg(F.sum("count").alias("count")).toPandas())
    languages = sorted(counts["language"].unique())
    table = np.full((PLACES, len(languages) + 1), 0.05)
    column = counts["language"].map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=np.intp)
    table[counts["place"].to_numpy(dtype=np.intp), column] += counts["count"].to_numpy()
    table[:, -1] = 1.0
    return TextModel((*languages, UNDETERMINED), np.log(table / table.sum(axis=0)).astype(np.float32))


def model_of_hints() -> TextModel:
    """A model for corpora without labels: texts tell nothing, so markup, suffix and host decide, if they tell."""
    languages = (*sorted(set(SUFFIXES.values())), UNDETERMINED)
    table = np.zeros((PLACES, len(languages)), np.float32)
    table[:, -1] = 0.001  # decides ties only
    return TextModel(languages, table)


def _hint(found: Column, languages: Sequence[str], right: float) -> list[Column]:
    """Log probability of a hint under each language; nothing is learnt from a missing or unknown one."""
    others = (1 - right) / max(1, len(languages) - 2)
    known = found.isin(list(languages[:-1]))
    return [F.when(known, F.when(found == name, float(np.log(right))).otherwise(
        float(np.log(others if name != UNDETERMINED else 1 / max(1, len(languages) - 1))))).otherwise(0.0)
            for name in languages]


def with_evidence(rows: DataFrame, model: TextModel, text: Column, declared: Column, host: Column) -> DataFrame:
    """Add ``host`` and ``evidence``: log probabilities by language from text, markup and suffix."""
    @F.pandas_udf("array<double>")
    def likelihood(texts: pd.Series) -> pd.Series:
        return pd.Series([model.likelihood(t) for t in texts])

    endings = [part for pair in SUFFIXES.items() for part in map(F.lit, pair)]
    suffix = F.element_at(F.create_map(*endings), F.regexp_extract(F.coalesce(host, F.lit("")), r"\.([a-z]+)$", 1))
    declared = F.lower(F.substring(declared, 1, 2))
    hints = [a + b for a, b in zip(_hint(declared, model.languages, DECLARED_RIGHT),
                                   _hint(suffix, model.languages, SUFFIX_RIGHT))]
    return (rows.withColumn("evidence", likelihood(text)).withColumn("host", F.coalesce(host, F.lit("")))
            .withColumn("evidence", F.zip_with("evidence", F.array(*hints), lambda a, b: a + b)))


def _shares(logs: Column) -> Column:
    """Probabilities from log probabilities up to a constant."""
    raised = F.transform(F.array(F.array_max(logs)), lambda top: F.transform(logs, lambda x: F.exp(x - top)))
    return F.get(F.transform(raised, lambda e: F.transform(F.array(F.aggregate(e, F.lit(0.0), lambda a, b: a + b)),
                                                           lambda s: F.transform(e, lambda x: x / s))), F.lit(0))[0]


def host_counts(evidence: DataFrame, languages: Sequence[str]) -> DataFrame:
    """How often each language occurs on a host, on its domain and anywhere, a text counting by its own evidence.

    Columns: known_host; arrays on_host, on_domain and anywhere by language; host_texts and domain_texts.
    """
    n = range(len(languages))
    shares = evidence.select("host", _shares(F.col("evidence")).alias("shares"))
    hosts = stored(shares.groupBy("host").agg(
        F.count("*").alias("texts"), *[F.sum(F.get("shares", F.lit(i))).alias(f"n{i}") for i in n]), "host_counts")
    hosts = hosts.withColumn("domain", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0))
    domains = hosts.groupBy("domain").agg(F.sum("texts").alias("domain_texts"),
                                          *[F.sum(f"n{i}").alias(f"d{i}") for i in n])
    overall = [x or 0.0 for x in domains.agg(*[F.sum(f"d{i}") for i in n]).first()]
    return stored(hosts.join(domains, "domain").select(
        F.col("host").alias("known_host"), F.array(*[f"n{i}" for i in n]).alias("on_host"),
        F.col("texts").alias("host_texts"), F.array(*[f"d{i}" for i in n]).alias("on_domain"), "domain_texts",
        F.array(*map(F.lit, overall)).alias("anywhere")), "host_priors")


def with_language(evidence: DataFrame, counts: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Replace host and evidence by ``language`` and its ``probability``.

    The prior comes from the other texts only: a text's own evidence is taken
    out of the counts first, so that it does not count twice.
    """
    def others(column: str) -> Column:
        return F.zip_with(column, "own", lambda count, own: F.greatest(count - own, F.lit(0.0)))

    def smoothed(column: str, texts: str, above: str) -> Column:
        return F.zip_with(others(column), above, lambda count, share: (count + HOST_WEIGHT * share)
                          / (F.col(texts) - 1 + HOST_WEIGHT))

    names = F.array(*[F.lit(name) for name in languages])
    return (evidence.join(counts, F.col("host") == F.col("known_host"))
            .withColumn("own", _shares(F.col("evidence")))
            .withColumn("prior", _shares(F.transform(others("anywhere"), lambda count: F.log(count + 1.0))))
            .withColumn("prior", smoothed("on_domain", "domain_texts", "prior"))
            .withColumn("prior", smoothed("on_host", "host_texts", "prior"))
            .withColumn("evidence", _shares(F.zip_with("evidence", "prior", lambda a, b: a + F.log(b))))
            .withColumn("probability", F.array_max("evidence"))
            .withColumn("language", F.get(names, (F.array_position("evidence", F.col("probability")) - 1).cast("int")))
            .drop("host", "evidence", "own", "prior", *counts.columns))


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every page and its probability: page_id, language, probability.

    The text model is fitted on labelled documents; without any, markup, suffix
    and host decide alone. Pages without letters are undetermined; repeated
    rows are judged each.
    """
    model = fit_text_model(read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"]))
    if model.languages == (UNDETERMINED,):
        model = model_of_hints()
    pages = read_table(spark, sf_dir, "pages", ["page_id", "url", "html"])
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1)
    evidence = with_evidence(pages, model, visible_text(F.col("html")), declared, host_of(F.col("url")))
    evidence = stored(evidence.select("page_id", "host", "evidence"), "page_evidence")
    return with_language(evidence, host_counts(evidence, model.languages), model.languages)


def known_language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, by text, declared language and source; same columns.

    Texts without letters, and those that chance explains better than any
    known language, are rejected. Without any labelled document no language is
    known, and all texts with letters are kept.
    """
    model = fit_text_model(docs.select("doc_id", "text", "lang"))
    if model.languages == (UNDETERMINED,):
        return docs.filter(F.col("text").rlike(LETTER))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    evidence = stored(with_evidence(rows, model, F.col("row.text"), F.col("row.lang"), F.col("row.source")), "evidence")
    judged = with_language(evidence, host_counts(evidence, model.languages), model.languages)
    return judged.filter(F.col("language") != UNDETERMINED).select("row.*")
