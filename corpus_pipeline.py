"""Turn raw documents into packed training sequences.

Each stage takes all documents its predecessor kept and returns the columns
of ``documents``, but for the last, which returns the packed pieces. Between
stages the documents are written to the shared checkpoint folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.llm import language, mixing, near_duplicates, packing, secrets
from meterline.llm.storage import stored
from meterline.sources.files import read_table

STAGES = [
    ("known_language", language.known_language_stage),
    ("one_of_near_duplicates", near_duplicates.keep_one_stage),
    ("without_secrets", secrets.redact_stage),
    ("mixed_sources", mixing.mix_stage),
    ("packed_sequences", packing.pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in order to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
