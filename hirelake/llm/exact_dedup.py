"""Exact duplicates: texts that are equal once A-Z are lower-cased.

1. Digests alone are counted; only those that occur more than once matter.
2. One join marks the rows with a shared digest.  Their texts are kept for
   comparison; rows with a digest of their own are finished.
3. Equal texts are combined where they lie, then per digest and salt, then per
   digest.  Every step groups by the whole text as well, so two texts with one
   digest never merge.  Each step leaves one row per text and task or salt, so
   a text that a third of all rows share never meets in one task.
4. The winners go back to the marked rows by digest and text.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import written
from hirelake.llm.words import lower_ascii

#: Over so many join keys the rows of one digest are spread.
SPREAD = 16
_LOWEST = -(1 << 63)


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(docs: DataFrame, carry: Sequence[str] = (), salts: int = 64,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the largest doc_id among the rows with the same text and
    ``group_size`` their number; exactly one row of each group is ``kept``.

    * A null text counts as empty; empty texts equal each other.
    * Rows repeated with the same doc_id: one of them is kept.
    * Null ids come below all others; a group of only null ids keeps one row,
      with a null keep_id.
    * An empty table gives an empty result.  Only doc_id, text and the columns
      named in ``carry`` are read; those follow in a struct named ``carried``.

    ``digest`` turns the lower-cased text into the value that groups are first
    sought by; correctness does not depend on it.
    """
    content = lower_ascii(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried")
                       if carry else F.lit(None).cast("int").alias("carried"),
                       content.alias("content")).withColumn("digest", digest(F.col("content")))
    # Each shared digest meets its rows once per spread, so that rows with one text are dealt to many tasks.
    rows = rows.withColumn("spread", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    shared = (rows.groupBy("digest").count().filter("count > 1")
              .select("digest", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"),
                      F.lit(True).alias("shared")))
    marked = written(
        rows.join(shared, ["digest", "spread"], "left")
        .select("doc_id", "carried", "digest", F.expr("if(shared, content, null)").alias("content"))
        .withColumn("row_id", F.monotonically_increasing_id()), "exact_dedup")

    copies = marked.filter("content is not null")
    order = F.coalesce("doc_id", F.lit(_LOWEST))
    # Stored, the winners are read as plain rows, and Spark can split a text that many rows share.
    winners = written(
        copies.withColumn("salt", F.pmod("row_id", F.lit(salts)))
        .groupBy("digest", "salt", "content")
        .agg(F.max(order).alias("top"), F.max_by("row_id", order).alias("top_row"),
             F.count(F.lit(1)).alias("size"))
        .groupBy("digest", "content")
        .agg(F.max("top").alias("top"), F.max_by("top_row", "top").alias("top_row"),
             F.sum("size").alias("size")), "exact_dedup")
    compared = copies.join(winners, ["digest", "content"]).select(
        "doc_id", F.when(F.col("top") != _LOWEST, F.col("top")).alias("keep_id"),
        F.col("size").alias("group_size"), (F.col("row_id") == F.col("top_row")).alias("kept"),
        F.col("digest").alias("text_sha256"), "carried")
    single = marked.filter("content is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"), "carried")
    result = single.unionByName(compared)
    return result if carry else result.drop("carried")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns as they were."""
    return (exact_duplicates(docs, carry=docs.columns).filter("kept").select("carried.*"))
