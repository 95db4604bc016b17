"""Analytical queries and dashboard report tables over the relational layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.rules import (CITIES, COMPANY_SIZES, EMPLOYMENT_TYPES,
                                      POSITION_CATEGORIES)
from hirelake.functions.text import collapse_ws, is_blank, mean_half_up, ratio_half_up
from hirelake.operators.marts import (distinct_postings, distinct_skills, posting_total,
                                      postings_with_company, size_order)

CORE_SKILLS = ["Python", "SQL", "머신러닝", "PyTorch", "Airflow"]
UNKNOWN_EMPLOYMENT = "기타(미표기)"

# Skill families shown on the dashboard, each in display order.
SKILL_GROUPS = [
    ("프로그래밍", ["Python", "SQL", "R"]),
    ("딥러닝/ML", ["머신러닝", "딥러닝", "PyTorch", "TensorFlow"]),
    ("데이터 분석", ["데이터 분석", "통계", "시각화", "Tableau", "Excel"]),
    ("데이터 인프라", ["데이터 파이프라인", "Airflow", "Spark", "ETL"]),
    ("클라우드", ["AWS", "GCP", "BigQuery", "Azure"]),
]

# Dimensions of the distribution report and their known values.
DISTRIBUTION_DOMAINS = [
    ("position_category", POSITION_CATEGORIES),
    ("employment_type", EMPLOYMENT_TYPES),
    ("company_size", COMPANY_SIZES),
    ("city", CITIES),
]


def skill_top10(job_skill: DataFrame, job_posting: DataFrame, k: int = 10) -> DataFrame:
    """The k skills named in the most skill rows, with their share of all postings."""
    counts = distinct_skills(job_skill).groupBy("skill_name").agg(
        F.count(F.lit(1)).alias("posting_count"))
    total = posting_total(job_posting)
    return (counts.orderBy(F.desc("posting_count"), "skill_name").limit(k)
                  .select("skill_name", "posting_count",
                          ratio_half_up("posting_count", total).alias("pct")))


def size_skill_demand(job_posting: DataFrame, company: DataFrame, job_skill: DataFrame,
                      skills: list[str] | None = None) -> DataFrame:
    """Joined skill rows per company size for the core skills."""
    skills = skills or CORE_SKILLS
    p = postings_with_company(job_posting, company)
    s = distinct_skills(job_skill.filter(F.col("skill_name").isin(skills)))
    g = (p.join(s, p["id"] == s["posting_id"])
          .groupBy("company_size", "skill_name").agg(F.count(F.lit(1)).alias("cnt")))
    return g.orderBy(size_order("company_size"), "company_size", F.desc("cnt"), "skill_name")


def size_skill_pivot(size_skill: DataFrame) -> DataFrame:
    """Skill-by-size matrix of the size demand counts, gaps as zero."""
    names = ["large_firm", "midsize_firm", "foreign_firm", "startup_firm"]
    wide = size_skill.groupBy("skill_name").pivot("company_size", COMPANY_SIZES).sum("cnt")
    return wide.select("skill_name", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(n)
                                       for s, n in zip(COMPANY_SIZES, names)])


def employment_distribution(job_posting: DataFrame) -> DataFrame:
    """Postings per employment type, NULL shown as 기타(미표기), with percentages."""
    p = distinct_postings(job_posting, "employment_type")
    g = p.groupBy(F.coalesce("employment_type", F.lit(UNKNOWN_EMPLOYMENT))
                  .alias("employment_type")).agg(F.count(F.lit(1)).alias("posting_count"))
    total = F.sum("posting_count").over(Window.partitionBy())
    return (g.withColumn("_total", total)
             .select("employment_type", "posting_count",
                     ratio_half_up("posting_count", "_total").alias("pct"))
             .orderBy(F.desc("posting_count"), "employment_type"))


def city_skill_stats(job_posting: DataFrame) -> DataFrame:
    """Postings per known city and their mean skill count (2 decimals)."""
    p = distinct_postings(job_posting.filter(F.col("city").isNotNull()), "city", "skill_count")
    g = p.groupBy("city").agg(F.count(F.lit(1)).alias("posting_count"),
                              F.sum("skill_count").alias("_s"), F.count("skill_count").alias("_n"))
    return (g.select("city", "posting_count", mean_half_up("_s", "_n", 2).alias("avg_skill_count"))
             .orderBy(F.desc("posting_count"), "city"))


def _domain_frame(spark: SparkSession, domains) -> DataFrame:
    rows = [(dim, v) for dim, values in domains for v in values]
    schema = T.StructType([T.StructField("dimension", T.StringType(), False),
                           T.StructField("value", T.StringType(), False)])
    return spark.createDataFrame(rows, schema)


def distribution(job_posting: DataFrame, company: DataFrame, domains=None) -> DataFrame:
    """Counts and shares per dimension value, with zero rows for unseen domain values."""
    domains = domains or DISTRIBUTION_DOMAINS
    dims = [d for d, _ in domains]
    joined = postings_with_company(job_posting, company, *[d for d in dims if d != "company_size"])
    stacked = joined.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("kv"))
    g = stacked.groupBy("kv.dimension", "kv.value").agg(F.count(F.lit(1)).alias("postings"))
    known = _domain_frame(job_posting.sparkSession, domains)
    full = (g.join(F.broadcast(known), ["dimension", "value"], "full")
             .withColumn("postings", F.coalesce("postings", F.lit(0)).cast("long")))
    # Each joined row gives exactly one value (NULL included) per dimension, so a
    # dimension's counts sum to the joined row count: no second pass over the join.
    total = F.sum("postings").over(Window.partitionBy("dimension"))
    return (full.withColumn("_total", total)
                .select("dimension", "value", "postings",
                        ratio_half_up("postings", "_total").alias("share_pct"))
                .orderBy("dimension", F.desc("postings"), F.asc_nulls_first("value")))


def top_companies(job_posting: DataFrame, company: DataFrame, k: int = 10) -> DataFrame:
    """The k companies with most postings; ties by name, then id."""
    joined = postings_with_company(job_posting, company,
                                   company_cols=("company_name", "company_size"))
    g = joined.groupBy(F.col("company_id"), "company_name", "company_size").agg(
        F.count(F.lit(1)).alias("postings"))
    order = [F.desc("postings"), F.asc("company_name"), F.asc("company_id")]
    top = g.orderBy(*order).limit(k)
    return top.withColumn("company_rank", F.row_number().over(Window.orderBy(*order)))


def skill_leaderboard(skill_demand: DataFrame, k: int = 20) -> DataFrame:
    """Top k skills with share of postings and count relative to the leader."""
    order = [F.desc("posting_count"), F.asc("skill_name")]
    top = skill_demand.orderBy(*order).limit(k)
    leader = F.max("posting_count").over(Window.partitionBy())
    return (top.withColumn("_leader", leader)
               .select("skill_name", "posting_count", "demand_rate_pct",
                       ratio_half_up("posting_count", "_leader").alias("pct_of_leader"),
                       F.row_number().over(Window.orderBy(*order)).alias("board_rank"))
               .orderBy("board_rank"))


def skill_group_demand(skill_demand: DataFrame, groups=None) -> DataFrame:
    """Skill counts of the dashboard's skill families, ranked within each family."""
    groups = groups or SKILL_GROUPS
    spark = skill_demand.sparkSession
    rows = [(g, s, i) for g, names in groups for i, s in enumerate(names)]
    members = spark.createDataFrame(rows, "skill_group string, skill_name string, pos int")
    d = skill_demand.select("skill_name", "posting_count")
    j = members.join(d, "skill_name", "left").withColumn(
        "posting_count", F.coalesce("posting_count", F.lit(0)).cast("long"))
    w = Window.partitionBy("skill_group").orderBy(F.desc("posting_count"))
    group_pos = {g: i for i, (g, _) in enumerate(groups)}
    gpos = F.create_map(*[x for g, i in group_pos.items() for x in (F.lit(g), F.lit(i))])
    return (j.withColumn("rank_in_group", F.rank().over(w).cast("int"))
             .orderBy(gpos[F.col("skill_group")], "rank_in_group", "pos")
             .select("skill_group", "skill_name", "posting_count", "rank_in_group"))


def salary_disclosure_by_size(job_posting: DataFrame, company: DataFrame) -> DataFrame:
    """How often postings disclose a salary, per company size and role category."""
    joined = postings_with_company(job_posting, company, "position_category", "salary")
    g = joined.groupBy("company_size", "position_category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(~is_blank("salary")).alias("with_salary"))
    return (g.withColumn("salary_pct", ratio_half_up("with_salary", "postings"))
             .orderBy(size_order("company_size"), "company_size", "position_category"))


def repost_candidates(job_posting: DataFrame) -> DataFrame:
    """Company titles published under two or more URLs: likely reposts.

    Aggregated in two steps, first per (company, title, url) and then per
    (company, title), so no distinct aggregate expands the rows.
    """
    p = distinct_postings(job_posting, "company_id", "position", "url", "created_at")
    p = p.withColumn("title", collapse_ws("position"))
    per_url = p.groupBy("company_id", "title", "url").agg(
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"),
        F.collect_set("id").alias("_ids"))
    g = per_url.groupBy("company_id", "title").agg(
        F.count(F.lit(1)).alias("urls"), F.min("_first").alias("first_created_at"),
        F.max("_last").alias("last_created_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_ids")))).alias("ids"))
    return g.filter(F.col("urls") >= 2).orderBy("company_id", "title")


def market_kpis(job_posting: DataFrame, company: DataFrame) -> DataFrame:
    """Dashboard headline figures over postings joined to their company."""
    joined = postings_with_company(job_posting, company, "city", "employment_type",
                                   "skill_count")
    n = F.count(F.lit(1))

    def share(cond):
        return ratio_half_up(F.count_if(cond), n)

    return joined.agg(
        F.when(n > 0, n).alias("total_postings"),
        mean_half_up(F.sum("skill_count"), F.count("skill_count")).alias("avg_skills"),
        share(F.col("city") == "서울").alias("seoul_pct"),
        share(F.col("city").isin("서울", "경기")).alias("capital_pct"),
        share(F.col("company_size") == "스타트업").alias("startup_pct"),
        share(F.col("employment_type").isin("인턴", "신입")).alias("entry_pct"))


def skill_demand_by_month(job_posting: DataFrame, job_skill: DataFrame,
                          crawl_log: DataFrame) -> DataFrame:
    """Per month of first crawl: each skill's share of the month's new postings and rank."""
    p = distinct_postings(job_posting, "crawl_log_id")
    r = crawl_log.select(F.col("id").alias("_rid"),
                         F.trunc("crawled_at", "month").cast("date").alias("month"))
    pm = p.join(r, p["crawl_log_id"] == r["_rid"]).select("id", "month")
    month_totals = pm.groupBy("month").agg(F.count(F.lit(1)).alias("month_postings"))
    s = job_skill.select("posting_id", "skill_name").distinct()
    g = (pm.join(s, pm["id"] == s["posting_id"])
           .groupBy("month", "skill_name").agg(F.count(F.lit(1)).alias("postings")))
    w = Window.partitionBy("month").orderBy(F.desc("postings"))
    return (g.join(month_totals, "month")
             .withColumn("share_pct", ratio_half_up("postings", "month_postings"))
             .withColumn("skill_rank", F.rank().over(w).cast("int"))
             .select("month", "skill_name", "postings", "month_postings", "share_pct",
                     "skill_rank")
             .orderBy("month", "skill_rank", "skill_name"))


def skill_pair_cooccurrence(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """Postings per role category asking for both skills of each pair.

    Postings are first collapsed to their sorted skill set and counted per
    (category, skill set), so pairs are generated once per distinct skill set
    with its posting count as a weight rather than once per posting.
    """
    p = distinct_postings(job_posting, "position_category")
    s = job_skill.select("posting_id", "skill_name").distinct()
    sets = s.groupBy("posting_id").agg(F.array_sort(F.collect_list("skill_name")).alias("skills"))
    weighted = (p.join(sets, p["id"] == sets["posting_id"])
                 .filter(F.size("skills") >= 2)
                 .groupBy("position_category", "skills").agg(F.count(F.lit(1)).alias("w")))
    arr = F.col("skills")
    n = F.size(arr)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.sequence(i + 1, n - 1),
                              lambda j: F.struct(F.element_at(arr, i + 1).alias("a"),
                                                 F.element_at(arr, j + 1).alias("b")))))
    exploded = weighted.select("position_category", "w", F.explode(pairs).alias("pr"))
    g = exploded.groupBy("position_category", F.col("pr.a").alias("skill_a"),
                         F.col("pr.b").alias("skill_b")).agg(F.sum("w").alias("postings"))
    w = Window.partitionBy("position_category").orderBy(F.desc("postings"))
    return (g.withColumn("pair_rank", F.rank().over(w).cast("int"))
             .orderBy("position_category", "pair_rank", "skill_a", "skill_b"))


def approx_skill_demand(job_skill: DataFrame, job_posting: DataFrame, log2_entries: int = 16) -> DataFrame:
    """Skill demand with sketched distinct posting counts.

    One pass builds a theta sketch per skill instead of shuffling every (skill,
    posting) pair.  A sketch holds 2 ** ``log2_entries`` hashes: it is exact until
    it is full, and off by about 0.4% from there.  The denominator stays exact.
    """
    sketch = F.theta_sketch_agg("posting_id", log2_entries)
    counts = job_skill.groupBy("skill_name").agg(F.theta_sketch_estimate(sketch).alias("posting_count"))
    total = posting_total(job_posting)
    w = Window.orderBy(F.desc("posting_count"))
    return (counts.withColumn("demand_rate_pct", ratio_half_up("posting_count", total))
                  .withColumn("skill_rank", F.rank().over(w).cast("int"))
                  .orderBy(F.desc("posting_count"), "skill_name"))


def skill_count_quantiles(job_posting: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of skill counts per role category (approximate)."""
    p = distinct_postings(job_posting, "position_category", "skill_count")
    q = F.percentile_approx("skill_count", [0.5, 0.9], accuracy)
    g = p.groupBy("position_category").agg(F.count(F.lit(1)).alias("postings"), q.alias("_q"))
    return (g.select("position_category", "postings",
                     F.col("_q")[0].cast("int").alias("p50"),
                     F.col("_q")[1].cast("int").alias("p90"))
             .orderBy("position_category"))

