"""Schemas and readers for the crawl, export and relational tables.

Every table is read with an explicit schema, so a missing or retyped column
fails at the scan instead of deep inside a job, and Parquet column pruning
and filter push-down work from the first plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTING_PAGE = _schema(("page_id", _L), ("run_id", _L), ("page_no", _I), ("url", _S),
                       ("fetched_at", _TS), ("http_status", _I), ("html", _S))
DETAIL_PAGE = _schema(("fetch_id", _L), ("run_id", _L), ("url", _S), ("fetched_at", _TS),
                      ("http_status", _I), ("html", _S))
POSTING_EXPORT = _schema(("run_id", _L), ("exported_at", _TS), ("company", _S), ("position", _S),
                         ("employment_type", _S), ("location", _S), ("city", _S),
                         ("duration", _S), ("salary", _S), ("skills", _S),
                         ("skill_count", _I), ("company_size", _S),
                         ("position_category", _S), ("url", _S))
COMPANY = _schema(("id", _L), ("company_name", _S), ("company_size", _S), ("created_at", _TS))
CRAWL_LOG = _schema(("id", _L), ("crawled_at", _TS), ("source_url", _S), ("total_pages", _I),
                    ("total_rows", _I), ("status", _S), ("note", _S))
JOB_POSTING = _schema(("id", _L), ("company_id", _L), ("crawl_log_id", _L), ("position", _S),
                      ("position_category", _S), ("employment_type", _S), ("city", _S),
                      ("location", _S), ("duration", _S), ("salary", _S),
                      ("skill_count", _I), ("url", _S), ("created_at", _TS))
JOB_SKILL = _schema(("id", _L), ("posting_id", _L), ("skill_name", _S))

SCHEMAS: dict[str, T.StructType] = {
    "listing_page": LISTING_PAGE,
    "detail_page": DETAIL_PAGE,
    "posting_export": POSTING_EXPORT,
    "company": COMPANY,
    "crawl_log": CRAWL_LOG,
    "job_posting": JOB_POSTING,
    "job_skill": JOB_SKILL,
}

RELATIONAL_TABLES = ["company", "crawl_log", "job_posting", "job_skill"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of arriving Parquet files.

    The glob form accepts both a single-file table and a folder of part files
    that keeps growing as fetches land.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = root.rstrip("/")
    return reader.parquet(f"{base}/{name}[.]parquet")


class Tables:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
