"""From raw documents to a training mix, one stored table after another.

Each stage takes (spark, docs, root), where ``root`` is the folder that holds
``documents`` and ``benchmark`` as ``<name>.parquet``, and returns the documents
it keeps.  ``run`` applies all of them; each result is written as Parquet to the
shared work folder and read again, so a lost executor never costs a finished stage.

Texts can be long, so stages that run Python hand it ``BATCH_ROWS`` documents at a
time, fewer than Spark's default.  Workers serve one stage after another and keep
the memory of their largest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.decontaminate import drop_contaminated
from hirelake.llm.exact_dedup import drop_exact_duplicates
from hirelake.llm.language_id import keep_known_languages
from hirelake.llm.mixing import mix_sources
from hirelake.llm.near_dedup import drop_near_duplicates
from hirelake.llm.tables import read_table, written

BATCH_ROWS = 1_000


def _limit_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text in any known language."""
    _limit_batches(spark)
    return keep_known_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _limit_batches(spark)
    return drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    _limit_batches(spark)
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def source_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and thin out documents until sources have their target weights."""
    return mix_sources(docs)


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", exact_copies),
    ("near_dedup", near_copies),
    ("decontamination", benchmark_passages),
    ("source_mixing", source_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"pipeline_{name}")
    return docs
