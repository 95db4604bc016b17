"""Mixing sources to target weights by hash thresholds.

Every source has a target in words.  A target of 2.4 times the source's size
means two copies of each document and a third copy of 40% of its words.  Which
documents give the extra copy is decided by a hash of the document: those below
the source's threshold.  Thresholds come from histograms: words are summed by
source and the leading bits of the hash, whole buckets are taken while they
fit, and only the bucket in which the budget ends is looked at with the next
bits.  No document is sorted, and the choice is the same on every run.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hirelake.llm.tables import written

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Bits of the hash read by each histogram, from the top; 60 in all.
LEVELS = (15, 15, 15, 15)


def word_count(text: str = "text"):
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets for a table of (source, source_size) with one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes by them.  No target exceeds ``max_repeats`` times its
    source's size; what is over is shared among the others by weight, until none
    is above.  In order of limit per weight, the limited sources come first; the
    words per weight left for the rest rise until the last limited source is set
    aside and fall from there, so their maximum is the level that holds.
    """
    every = W.partitionBy()
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
                .withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
                .withColumn("per_weight", F.col("most") / F.col("weight")))
    before = (W.orderBy("per_weight", F.col("source").asc_nulls_last())
              .rowsBetween(W.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    shared = (weighted.withColumn("level", level)
              .withColumn("free", F.max("level").over(every)))
    return shared.select("source", "source_size",
                         F.least("most", F.col("free") * F.col("weight")).alias("target"))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
            carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target, taken.

    ``taken`` is size times the number of copies the mix takes, 0 to
    ``max_repeats``.  Over a source its sum is the target to within about half
    of the document (with rows equal to it) at which the budget ends.

    * Null texts have size 0; a null source is a source of its own, last in order.
    * Rows repeated with the same doc_id and text are taken or left together.
    * An empty table gives an empty result.  Columns named in ``carry`` follow in
      a struct named ``carried``; others are not read.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - sum(LEVELS)).alias("place")
    sized = written(docs.select("doc_id", "source", place, word_count().alias("size")), "mixing")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_repeats)
    ratio = F.col("target") / F.col("source_size")
    copies = F.when(F.col("source_size") > 0, F.floor(ratio)).otherwise(0)
    budget = written(
        targets.withColumn("copies", copies.cast("long"))
        .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("start", F.lit(0).cast("long")), "mixing")

    below = sum(LEVELS)
    for bits in LEVELS:
        width = 1 << below  # of the bucket in which the budget ends
        below -= bits
        b = budget.select(F.col("source").alias("of"), "start", "left")
        buckets = (sized.join(b, sized.source.eqNullSafe(b.of))
                   .filter(f"place >= start and place - start < {width}")
                   .groupBy("of", "start", "left", F.shiftright("place", below).alias("bucket"))
                   .agg(F.sum("size").alias("words"))
                   .withColumn("upto", F.sum("words").over(W.partitionBy("of").orderBy("bucket"))))
        # The last level has single documents: the one at the end is taken if that comes nearer.
        reach = F.col("upto") - (F.col("words") / 2 if below == 0 else F.lit(0))
        ends = (buckets.filter(reach > F.col("left")).groupBy("of")
                .agg(F.min("bucket").alias("bucket"),
                     F.min_by(F.col("upto") - F.col("words"), "bucket").alias("used")))
        budget = written(
            budget.join(ends, budget.source.eqNullSafe(ends.of), "left")
            .select("source", "source_size", "target", "copies",
                    F.coalesce(F.shiftleft("bucket", below), F.col("start") + width).alias("start"),
                    (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
                    F.col("bucket").isNull().alias("all_taken"))
            .withColumn("left", F.expr("if(all_taken, -1D, left)")), "mixing")

    t = budget.select(F.col("source").alias("of"), "source_size", "target", "copies", "start")
    rows = sized
    if carry:
        rows = docs.select("doc_id", "source", place, word_count().alias("size"),
                           F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried"))
    extra = (F.col("place") < F.col("start")).cast("long")
    mixed = (rows.join(t, rows.source.eqNullSafe(t.of))
             .withColumn("copies", F.least(F.col("copies") + extra, F.lit(max_repeats))))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"),
                        *(["copies", "carried"] if carry else []))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, numbered in ``copy``.

    A column of that name in ``docs`` is replaced.
    """
    columns = [c for c in docs.columns if c != "copy"]
    return (mixture(docs, weights, max_repeats, carry=columns).filter("copies > 0")
            .select("carried.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
