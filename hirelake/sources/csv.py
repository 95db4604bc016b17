"""The crawler's CSV export format: writing and reading it back.

Files are UTF-8, begin with a byte order mark and a Korean header, hold the
twelve posting fields in a fixed order with skills joined by ``", "``, and
quote a field only when it contains a comma, a quote or a line break (inner
quotes doubled).  NULL is written as an empty field.  One file is written per
crawl run, under ``run_id=<id>/`` folders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Export columns and their CSV headers, in file order.
EXPORT_COLUMNS = [
    ("company", "회사명"), ("position", "직무/포지션"), ("employment_type", "고용형태"),
    ("location", "근무지역(상세)"), ("city", "근무지역(도시)"), ("duration", "근무기간"),
    ("salary", "급여"), ("skills", "요구스킬"), ("skill_count", "스킬수"),
    ("company_size", "기업규모"), ("position_category", "직무카테고리"), ("url", "공고URL"),
]
BOM = "﻿"
SKILL_SEPARATOR = ", "

_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true",
    "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "lineSep": "\n", "encoding": "UTF-8",
}
_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": None,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed_line",
}


def export_frame(postings: DataFrame) -> DataFrame:
    """``run_id`` plus the twelve fields as strings under their CSV headers."""
    cols = [F.col("run_id")]
    for name, header in EXPORT_COLUMNS:
        c = F.col(name)
        if name == "skills" and isinstance(postings.schema[name].dataType, T.ArrayType):
            c = F.array_join(c, SKILL_SEPARATOR)
        label = BOM + header if name == EXPORT_COLUMNS[0][0] else header
        cols.append(c.cast("string").alias(label))
    return postings.select(*cols)


def write_posting_csv(postings: DataFrame, path: str) -> None:
    """Write one CSV file per crawl run under ``path`` (which must not exist yet).

    Rows are hash-partitioned by run so each run is written by one task,
    giving exactly one file per run while runs are written in parallel.
    """
    out = export_frame(postings)
    (out.repartition("run_id").write.partitionBy("run_id").options(**_WRITE_OPTIONS)
        .mode("errorifexists").csv(path))


def read_csv_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The twelve fields of every line, its ``file``, and ``malformed_line``.

    A line with more or fewer than twelve fields has its text in ``malformed_line``,
    which is NULL for all others.  Lines may end in a line feed with or without a
    carriage return before it.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*(n for n, _ in EXPORT_COLUMNS), "malformed_line"]])
    opts = {k: v for k, v in (_READ_OPTIONS | options).items() if v is not None}
    lines = spark.read.schema(schema).options(**opts).csv(path)
    return (lines.withColumn("file", F.col("_metadata.file_path"))
            .withColumn("url", F.regexp_replace("url", "\r$", "")))


def read_posting_csv_files(spark: SparkSession, path: str, run_id: int | None = None) -> DataFrame:
    """Read crawler exports as strings, NULL as empty, without malformed lines.

    Folders written by :func:`write_posting_csv` name each file's run; for files
    outside such folders, ``run_id`` says which run wrote them.
    """
    lines = read_csv_lines(spark, path).filter(F.col("malformed_line").isNull())
    run = F.col("run_id") if run_id is None else F.lit(run_id)
    return lines.select(run.cast("long").alias("run_id"),
                        *[F.coalesce(F.col(n), F.lit("")).alias(n) for n, _ in EXPORT_COLUMNS])


def read_export_csv(spark: SparkSession, path: str, run_id: int | None = None,
                    exported_at: datetime | None = None) -> DataFrame:
    """Crawler CSV files as export-table rows, ready for cleaning and validation.

    Empty fields become NULL and the skill count is parsed as an integer.  The
    files carry neither their run nor their time: ``run_id`` is needed for files
    outside ``run_id=<id>/`` folders, and ``exported_at`` is NULL unless given.
    """
    raw = read_posting_csv_files(spark, path, run_id)
    return _export_rows(raw.withColumn("exported_at", F.lit(exported_at).cast("timestamp_ntz")))


def _export_rows(raw: DataFrame, *more: str) -> DataFrame:
    cols = [F.when(F.col(n) != "", F.col(n)).alias(n) for n, _ in EXPORT_COLUMNS]
    typed = raw.select("run_id", "exported_at", *more, *cols)
    return typed.select("run_id", "exported_at", *more, *[
        F.col(n).try_cast("int").alias(n) if n == "skill_count" else F.col(n) for n, _ in EXPORT_COLUMNS])


def read_listed_csv(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """Export-table rows of the crawler CSV files under ``path`` that ``files`` lists.

    ``files`` (file, run_id, exported_at) gives each file's run and time; ``file`` is
    its full path as Spark's ``_metadata.file_path`` has it.  Folder names say nothing.
    Malformed lines are rows too, with their text in ``malformed_line``.
    """
    lines = read_csv_lines(spark, path, recursiveFileLookup="true")
    return _export_rows(lines.join(files, "file"), "malformed_line")
