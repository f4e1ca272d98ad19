"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Whole passes over a source come first;
the rest of its budget is filled with an Efraimidis-Spirakis sample: each
document draws an exponential key divided by its quality, and the
documents with the smallest keys are taken until the budget is met.

The draw of a document depends only on its id and text, so reruns agree
and identical rows share one key. Budgets are met through one cut key per
source: a document is in the sample when its key is at most the cut.
The cut comes from sums per key range, then from the documents of the one
range the budget ends in, so no task ever sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterline.llm.storage import stored, word_count
from meterline.sources.files import read_table

KEY_RANGES = 4096


def text_quality(text: Column) -> Column:
    """Share of letters and white space in a text, from 0.05 to 1; NULL and empty texts get 0.05."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.coalesce(F.try_divide(letters, F.length(text)), F.lit(0.0)), F.lit(0.05))


def sample_key(quality: Column, *identity: Column) -> Column:
    """Exponential draw at a rate of ``quality``, as a position from 0 to 1.

    With u uniform, ``-ln(u) / quality`` orders documents as
    ``1 - u ** (1 / quality)`` does; the latter is bounded, which makes key
    ranges simple.
    """
    uniform = (F.pmod(F.xxhash64(*identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return 1.0 - F.pow(uniform, 1.0 / quality)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: int) -> DataFrame:
    """Word budget of each source from its ``source_size``.

    ``sizes`` has one row per source. Sources in code-point order (NULL last)
    take the ``weights`` in turn. A budget stops at ``max_passes`` times the
    source's size; the excess goes to the others by weight until none is above.
    """
    everything = W.partitionBy()
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.select(
        "source", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                              (turn % len(weights) + 1).cast("int")).alias("weight"))
    weighted = weighted.withColumn("most", F.col("source_size") * float(max_passes))
    # The sources that reach their limit are the first ones by limit per weight.
    by_limit = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.sum("most").over(by_limit.rowsBetween(W.unboundedPreceding, 0)) - F.col("most")
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - before) / weight_left
    levelled = weighted.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    shared_level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levelled.select("source", "source_size", F.when(F.col("full"), F.col("most"))
                           .otherwise(shared_level * F.col("weight")).alias("target"))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0,
                max_passes: int = 3) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``passes`` and the sample's ``cut`` key.

    ``sized`` has columns source, size and key, one row per document. ``cut``
    is NULL when no sample follows the whole passes. The last document of a
    sample is taken when that brings the sum nearer to the budget.
    """
    ranges = (sized.groupBy("source", F.floor(F.col("key") * KEY_RANGES).cast("int").alias("range"))
              .agg(F.sum("size").alias("range_size")))
    ranges = stored(ranges, "key_ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, share, max_passes)
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("long")
    targets = targets.withColumn("passes", passes).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size"))
    targets = stored(targets, "targets")

    up_to = F.sum("range_size").over(W.partitionBy("source").orderBy("range"))
    before = up_to - F.col("range_size")
    end = (ranges.join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
           .select("source", "range", before.alias("before"), up_to.alias("up_to"), "rest")
           .filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("up_to")))
           .select(F.col("source").alias("s"), F.col("range").alias("r"), "before", "rest"))
    in_end = sized.join(end, F.col("source").eqNullSafe(F.col("s"))
                        & (F.floor(F.col("key") * KEY_RANGES).cast("int") == F.col("r")))
    keys = in_end.groupBy("source", "before", "rest", "key").agg(F.sum("size").alias("size"))
    middle = (F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("key"))
              - F.col("size") / 2)
    # With no document of the last range taken, the cut lies just below that range.
    low = F.min(F.floor(F.col("key") * KEY_RANGES)) / KEY_RANGES
    cuts = (keys.withColumn("taken", middle <= F.col("rest")).groupBy(F.col("source").alias("s"))
            .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("key"))), low - 1e-15).alias("cut")))
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
                  .select("source", "source_size", "target", "passes", "cut"), "mixing_plan")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's ``source_size`` and ``target`` and how many ``copies`` of each row the mix takes."""
    plan = plan.withColumnRenamed("source", "plan_source")
    sampled = F.coalesce(F.col("key") <= F.col("cut"), F.lit(False)).cast("long")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left")
            .withColumn("copies", F.col("passes") + sampled)
            .drop("plan_source", "passes", "cut"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and sample key of each document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       sample_key(text_quality(F.col("text")), F.col("doc_id"), F.col("text")).alias("key"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns one row per document: doc_id, size, source_size, target, taken.
    NULL texts have size 0; NULL is a source of its own; identical rows are
    taken together; an empty table gives no rows.
    """
    sized = stored(sized_documents(read_table(spark, sf_dir, "documents", ["doc_id", "text", "source"])), "sized")
    mixed = with_copies(sized, mixing_plan(sized))
    return mixed.select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
                        (F.col("copies") * F.col("size")).alias("taken"))


def mix_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their budgets; same columns.

    Texts stay where they are: only the plan of one row per source is joined in.
    """
    extra = {"size": word_count(F.col("text")),
             "key": sample_key(text_quality(F.col("text")), F.col("doc_id"), F.col("text"))}
    plan = mixing_plan(stored(sized_documents(docs), "sized"))
    row = docs.select(F.struct(*docs.columns).alias("row"), "source",
                      *[c.alias(name) for name, c in extra.items()])
    copies = with_copies(row, plan).filter(F.col("copies") > 0)
    return copies.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")
