"""Mart jobs over the relational tables under a root folder.

Each job reads what it needs and returns the mart as a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over tables of the
same names; the test-suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import marts
from hirelake.sources.tables import Tables


def mart_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.mart_skill_demand(t.job_skill, t.job_posting)


def mart_job_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.mart_job_summary(t.job_posting, t.company)


def mart_skill_by_position(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.mart_skill_by_position(t.job_posting, t.job_skill)


def mart_entry_level_postings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.mart_entry_level_postings(t.job_posting, t.company, t.crawl_log)


def mart_company_hiring_volume(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.mart_company_hiring_volume(t.company, t.job_posting)


# Half-up rounding of 100 * n / d to one decimal, on integers.
_PCT = "((2000 * ({n}) + ({d})) // (2 * ({d}))) / 10.0"


def _pct(n: str, d: str) -> str:
    return _PCT.format(n=n, d=d)


def _mean(s: str, n: str, digits: int = 1) -> str:
    p = 10 ** digits
    return f"((2 * {p} * ({s}) + ({n})) // (2 * ({n}))) / {float(p)}"


SKILL_DEMAND_SQL = f"""
WITH counts AS (
  SELECT skill_name, CAST(count(DISTINCT posting_id) AS BIGINT) AS posting_count
  FROM job_skill GROUP BY skill_name
), total AS (SELECT count(DISTINCT id) AS n FROM job_posting)
SELECT skill_name, posting_count,
       {_pct('posting_count', '(SELECT n FROM total)')} AS demand_rate_pct,
       CAST(rank() OVER (ORDER BY posting_count DESC) AS INTEGER) AS skill_rank
FROM counts ORDER BY posting_count DESC, skill_name
"""

JOB_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM job_posting),
j AS (SELECT p.*, c.company_size FROM p JOIN company c ON p.company_id = c.id),
g AS (
  SELECT position_category, employment_type, city, company_size,
         CAST(count(*) AS BIGINT) AS posting_count,
         CAST(sum(skill_count) AS BIGINT) AS s, count(skill_count) AS n
  FROM j GROUP BY ALL
)
SELECT position_category, employment_type, city, company_size, posting_count,
       {_pct('posting_count', 'sum(posting_count) OVER ()')} AS share_pct,
       {_mean('s', 'n')} AS avg_skill_count
FROM g ORDER BY posting_count DESC
"""

_CATEGORY_ORDER = """CASE {c} WHEN '데이터분석가' THEN 1 WHEN '데이터사이언티스트' THEN 2
  WHEN 'DE/ML엔지니어' THEN 3 WHEN '기획/전략' THEN 4 WHEN '리서치/컨설팅' THEN 5
  WHEN '기타' THEN 6 ELSE 7 END"""

SKILL_BY_POSITION_SQL = f"""
WITH p AS (SELECT DISTINCT id, position_category FROM job_posting),
s AS (SELECT DISTINCT id, posting_id, skill_name FROM job_skill),
g AS (
  SELECT p.position_category, s.skill_name, CAST(count(*) AS BIGINT) AS posting_count
  FROM p JOIN s ON p.id = s.posting_id GROUP BY ALL
)
SELECT position_category, skill_name, posting_count,
       CAST(rank() OVER (PARTITION BY position_category ORDER BY posting_count DESC)
            AS INTEGER) AS rank_within_category
FROM g
ORDER BY {_CATEGORY_ORDER.format(c='position_category')}, position_category,
         posting_count DESC, skill_name
"""

ENTRY_LEVEL_SQL = """
WITH p AS (SELECT DISTINCT * FROM job_posting WHERE employment_type IN ('인턴', '신입'))
SELECT p.id, c.company_name, c.company_size, p.position, p.position_category,
       p.employment_type, p.city, p.salary, p.skill_count, p.url, l.crawled_at
FROM p JOIN company c ON p.company_id = c.id JOIN crawl_log l ON p.crawl_log_id = l.id
ORDER BY l.crawled_at DESC, p.id
"""

COMPANY_HIRING_VOLUME_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM job_posting),
j AS (SELECT c.company_name, c.company_size, p.id, p.position_category, p.skill_count
      FROM company c JOIN p ON c.id = p.company_id),
cats AS (SELECT DISTINCT company_name, company_size, position_category FROM j),
lists AS (
  SELECT company_name, company_size,
         string_agg(position_category, ',' ORDER BY
             {_CATEGORY_ORDER.format(c='position_category')}, position_category)
           AS position_categories
  FROM cats GROUP BY ALL
),
g AS (
  SELECT company_name, company_size, CAST(count(DISTINCT id) AS BIGINT) AS total_postings,
         CAST(count(DISTINCT position_category) AS BIGINT) AS position_variety,
         sum(skill_count) AS s, count(skill_count) AS n
  FROM j GROUP BY ALL
)
SELECT g.company_name, g.company_size, total_postings, position_variety,
       {_mean('s', 'n')} AS avg_skill_count, l.position_categories
FROM g JOIN lists l USING (company_name, company_size)
ORDER BY total_postings DESC, company_name
"""
