"""Repair of relational tables that break the keys, domains, lengths or references of their schema.

Every row is first marked: ``failed_rule`` says why it can't stay, and ``kept_id`` names
the row that stands for it, which its children follow.  Marked tables are stored once;
the repaired tables and the rows set aside are two filters over them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.rules import (COMPANY_SIZES, EMPLOYMENT_TYPES, POSITION_CATEGORIES, RUN_STATUSES,
                                      company_size_class, position_category_class)
from hirelake.operators.load import TEXT_LIMITS

DEFAULT_STATUS = "success"
#: Texts that identify a row: cutting them would make another row of it.
IDENTIFYING = {"company": "company_name", "job_posting": "url", "job_skill": "skill_name"}


def _fail(rows: DataFrame, rule: str, broken: Column) -> DataFrame:
    """Mark the rows that break a rule, unless an earlier rule failed."""
    return rows.withColumn("failed_rule", F.coalesce("failed_rule", F.when(broken, F.lit(rule))))


def _distinct_ids(rows: DataFrame) -> DataFrame:
    """Distinct rows; of different rows with one id, the smallest by its columns stays."""
    rows = rows.distinct()
    whole = F.struct(*[c for c in rows.columns if c != "id"])
    shared = rows.groupBy("id").agg(F.min(whole).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    marked = rows.withColumn("failed_rule", F.lit(None).cast("string")).join(shared, "id", "left")
    return _fail(marked, "primary_key", F.col("first").isNotNull() & ~whole.eqNullSafe(F.col("first"))).drop("first")


def _identified(rows: DataFrame, table: str) -> DataFrame:
    """Mark rows whose identifying text is missing or too long."""
    text = IDENTIFYING[table]
    rows = _fail(rows, f"missing_{text}", F.col(text).isNull())
    return _fail(rows, f"length_{text}", F.length(text) > TEXT_LIMITS[table][text])


def _with_parent(rows: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Point ``key`` at the parent row that stays; mark rows that have none."""
    kept = parent.filter("kept_id IS NOT NULL").select(F.col("id").alias(key), F.col("kept_id").alias("parent_id"))
    rows = _fail(rows.join(kept, key, "left"), f"fk_{key}", F.col("parent_id").isNull())
    return rows.withColumn(key, F.coalesce("parent_id", key)).drop("parent_id")


def _merged(rows: DataFrame, rule: str, *keys: str) -> DataFrame:
    """Let the smallest id stand for all sound rows with the same ``keys``."""
    sound = F.col("failed_rule").isNull()
    shared = (rows.filter(sound).groupBy(*keys).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    rows = rows.join(shared, list(keys), "left").withColumn("kept_id", F.when(sound, F.coalesce("first_id", "id")))
    return _fail(rows, rule, F.col("kept_id") != F.col("id")).drop("first_id")


def marked_tables(company: DataFrame, crawl_log: DataFrame, job_posting: DataFrame, job_skill: DataFrame,
                  stored: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """All distinct rows of the four tables with ``failed_rule`` and ``kept_id``.

    Parents are marked before their children, so a row falls with its parent and follows
    a merged one.  ``stored`` writes a table and reads it back.  Rows without an
    identifying text are set aside like those with one that is too long.
    """
    companies = stored("company", _merged(_identified(_distinct_ids(company), "company"), "unique_name", "company_name"))
    runs = stored("crawl_log", _distinct_ids(crawl_log).withColumn("kept_id", F.when(F.col("failed_rule").isNull(), F.col("id"))))
    postings = _with_parent(_identified(_distinct_ids(job_posting), "job_posting"), "company_id", companies)
    postings = stored("job_posting", _merged(_with_parent(postings, "crawl_log_id", runs), "unique_url", "url"))
    skills = _with_parent(_identified(_distinct_ids(job_skill), "job_skill"), "posting_id", postings)
    skills = stored("job_skill", _merged(skills, "unique_posting_skill", "posting_id", "skill_name"))
    return {"company": companies, "crawl_log": runs, "job_posting": postings, "job_skill": skills}


def _in_domain(column: str, domain: list[str], otherwise: Column) -> Column:
    value = F.col(column)
    return F.when(value.isNull() | value.isin(domain), value).otherwise(otherwise)


def repaired(table: str, marked: DataFrame) -> DataFrame:
    """The rows of a marked table that stay, with values in their domains and within their lengths."""
    domains = {
        "company": {"company_size": _in_domain("company_size", COMPANY_SIZES, company_size_class("company_name"))},
        "crawl_log": {"status": _in_domain("status", RUN_STATUSES, F.lit(DEFAULT_STATUS))},
        "job_posting": {
            "position_category": _in_domain("position_category", POSITION_CATEGORIES, position_category_class("position")),
            "employment_type": _in_domain("employment_type", EMPLOYMENT_TYPES, F.lit(None))},
        "job_skill": {},
    }
    cut = {c: F.substring(c, 1, n) for c, n in TEXT_LIMITS[table].items() if c != IDENTIFYING.get(table)}
    return marked.filter("failed_rule IS NULL").withColumns(domains[table] | cut).drop("failed_rule", "kept_id")
