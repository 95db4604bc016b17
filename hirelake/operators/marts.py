"""The five marts over the relational layer.

Inputs are the relational tables as stored, which may carry exact repeated
rows (a retried insert).  Because a row is fully determined by its ``id``,
each mart first projects the columns it needs together with ``id`` and takes
``distinct`` of that narrow projection: a map-side partial de-duplication
followed by one shuffle of a few columns, never of whole rows.

Joins are inner equi-joins and left to the optimizer: ``company`` and
``crawl_log`` are small dimensions and AQE turns their joins into broadcast
hash joins once their real size is known, falling back to sort-merge joins
(with skew splitting for the busiest company) when they are not small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.rules import COMPANY_SIZES, POSITION_CATEGORIES
from hirelake.functions.text import domain_position, mean_half_up, ratio_half_up


def distinct_postings(job_posting: DataFrame, *cols: str) -> DataFrame:
    """Postings once each, keeping ``id`` and the named columns."""
    keep = ["id"] + [c for c in cols if c != "id"]
    return job_posting.select(*keep).distinct()


def distinct_skills(job_skill: DataFrame) -> DataFrame:
    """Skill rows once each (a row is identified by its ``id``)."""
    return job_skill.select("id", "posting_id", "skill_name").distinct()


def posting_total(job_posting: DataFrame):
    """Number of distinct postings, as a scalar subquery column."""
    return job_posting.select(F.count_distinct("id")).scalar()


def postings_with_company(job_posting: DataFrame, company: DataFrame, *cols: str,
                          company_cols: tuple[str, ...] = ("company_size",)) -> DataFrame:
    """Distinct postings inner-joined to their company."""
    p = distinct_postings(job_posting, "company_id", *cols)
    c = company.select(F.col("id").alias("_cid"), *company_cols)
    return p.join(c, p["company_id"] == c["_cid"]).drop("_cid")


def mart_skill_demand(job_skill: DataFrame, job_posting: DataFrame) -> DataFrame:
    """Per skill: distinct postings asking for it, share of all postings, rank with gaps.

    No join is made: skill rows count even when their posting is missing,
    while the denominator counts every posting, skill-less ones included.
    """
    counts = job_skill.groupBy("skill_name").agg(
        F.count_distinct("posting_id").alias("posting_count"))
    total = posting_total(job_posting)
    # The ranking window runs over one row per skill, after aggregation.
    rank_w = Window.orderBy(F.desc("posting_count"))
    return (counts
            .withColumn("demand_rate_pct", ratio_half_up("posting_count", total))
            .withColumn("skill_rank", F.rank().over(rank_w).cast("int"))
            .select("skill_name", "posting_count", "demand_rate_pct", "skill_rank")
            .orderBy(F.desc("posting_count"), "skill_name"))


def mart_job_summary(job_posting: DataFrame, company: DataFrame) -> DataFrame:
    """Counts, shares and mean skill counts by category, employment type, city and size."""
    keys = ["position_category", "employment_type", "city", "company_size"]
    joined = postings_with_company(job_posting, company, "position_category",
                                   "employment_type", "city", "skill_count")
    g = joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("posting_count"),
                                  F.sum("skill_count").alias("_skills"),
                                  F.count("skill_count").alias("_n"))
    # Whole-result total over the aggregated groups (bounded by the domains).
    total = F.sum("posting_count").over(Window.partitionBy())
    return (g.withColumn("_total", total)
             .withColumn("share_pct", ratio_half_up("posting_count", "_total"))
             .withColumn("avg_skill_count", mean_half_up("_skills", "_n"))
             .select(*keys, "posting_count", "share_pct", "avg_skill_count")
             .orderBy(F.desc("posting_count"), *[F.asc_nulls_first(k) for k in keys]))


def mart_skill_by_position(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """Per role category and skill: joined skill rows and rank within the category."""
    p = distinct_postings(job_posting, "position_category")
    s = distinct_skills(job_skill)
    joined = p.join(s, p["id"] == s["posting_id"]).select("position_category", "skill_name")
    g = joined.groupBy("position_category", "skill_name").agg(
        F.count(F.lit(1)).alias("posting_count"))
    w = Window.partitionBy("position_category").orderBy(F.desc("posting_count"))
    return (g.withColumn("rank_within_category", F.rank().over(w).cast("int"))
             .orderBy(domain_position("position_category", POSITION_CATEGORIES),
                      "position_category", F.desc("posting_count"), "skill_name"))


ENTRY_LEVEL = ["인턴", "신입"]


def mart_entry_level_postings(job_posting: DataFrame, company: DataFrame,
                              crawl_log: DataFrame) -> DataFrame:
    """Intern and new-graduate postings with company and crawl time, newest crawl first."""
    p = distinct_postings(job_posting.filter(F.col("employment_type").isin(ENTRY_LEVEL)),
                          "company_id", "crawl_log_id", "position", "position_category",
                          "employment_type", "city", "salary", "skill_count", "url")
    c = company.select(F.col("id").alias("_cid"), "company_name", "company_size")
    r = crawl_log.select(F.col("id").alias("_rid"), "crawled_at")
    joined = (p.join(c, p["company_id"] == c["_cid"])
               .join(r, p["crawl_log_id"] == r["_rid"]))
    return (joined.select("id", "company_name", "company_size", "position",
                          "position_category", "employment_type", "city", "salary",
                          "skill_count", "url", "crawled_at")
                  .orderBy(F.desc("crawled_at"), "id"))


def ordered_categories(values, domain: list[str]):
    """Sort an array of strings by domain order, then by code point."""
    keyed = F.transform(values, lambda v: F.struct(domain_position(v, domain).alias("k"),
                                                    v.alias("v")))
    return F.transform(F.array_sort(keyed), lambda s: s["v"])


def mart_company_hiring_volume(company: DataFrame, job_posting: DataFrame) -> DataFrame:
    """Per company name and size: postings, role variety, mean skills and role list."""
    joined = postings_with_company(job_posting, company, "position_category", "skill_count",
                                   company_cols=("company_name", "company_size"))
    g = joined.groupBy("company_name", "company_size").agg(
        F.count(F.lit(1)).alias("total_postings"),
        F.collect_set("position_category").alias("_cats"),
        F.sum("skill_count").alias("_skills"),
        F.count("skill_count").alias("_n"))
    return (g.select("company_name", "company_size", "total_postings",
                     F.size("_cats").cast("long").alias("position_variety"),
                     mean_half_up("_skills", "_n").alias("avg_skill_count"),
                     F.array_join(ordered_categories("_cats", POSITION_CATEGORIES), ",")
                      .alias("position_categories"))
             .orderBy(F.desc("total_postings"), "company_name", "company_size"))


def size_order(c):
    return domain_position(c, COMPANY_SIZES)
