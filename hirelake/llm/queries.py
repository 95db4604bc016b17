"""Each operator applied to the tables of a folder: functions of (spark, root).

``root`` holds ``documents``, ``benchmark`` and ``conversations`` as
``<name>.parquet``.  Every query reads its whole table and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.decontaminate import contamination_report
from hirelake.llm.exact_dedup import exact_duplicates
from hirelake.llm.language_id import language_report
from hirelake.llm.mixing import mixture
from hirelake.llm.near_dedup import near_duplicates
from hirelake.llm.personal_data import personal_data_report
from hirelake.llm.secrets import secrets_report
from hirelake.llm.tables import read_table
from hirelake.llm.token_counts import default_vocabulary, estimated_scores, ranked_scores, token_counts
from hirelake.llm.toxicity import toxicity


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language_report(read_table(spark, root, "documents"))


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document with the same text that stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items."""
    return contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many words the mix of sources takes from it."""
    return mixture(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read_table(spark, root, "documents"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secrets_report(read_table(spark, root, "documents"))


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of tokens of every document under the vocabulary in TOKENIZER_DIR, scored on these documents."""
    docs = read_table(spark, root, "documents")
    return token_counts(docs, estimated_scores(docs, ranked_scores(default_vocabulary())))


def near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its group of near-duplicates and whether it is the one that stays."""
    return near_duplicates(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, as learned from ``labels``."""
    return toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
