"""Analytical and dashboard report jobs over the relational tables.

The ``*_SQL`` constants state each result in plain SQL over tables of the
same names, as an independent check run in DuckDB by the test-suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import dashboard, learning, marts, reports, salaries
from hirelake.plans.marts import _mean, _pct
from hirelake.sources.storage import new_work_dir
from hirelake.sources.tables import Tables


def skill_top10(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.skill_top10(t.job_skill, t.job_posting)


def size_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.size_skill_demand(t.job_posting, t.company, t.job_skill)


def size_skill_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.size_skill_pivot(size_skill_demand(spark, root))


def employment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.employment_distribution(Tables(spark, root).job_posting)


def city_skill_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_skill_stats(Tables(spark, root).job_posting)


def distribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.distribution(t.job_posting, t.company)


def top_companies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_companies(t.job_posting, t.company, k)


def skill_leaderboard(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    t = Tables(spark, root)
    return reports.skill_leaderboard(marts.mart_skill_demand(t.job_skill, t.job_posting), k)


def skill_group_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.skill_group_demand(marts.mart_skill_demand(t.job_skill, t.job_posting))


def skill_learning_path(spark: SparkSession, root: str) -> DataFrame:
    """Per role category, the order of learning skills that opens postings soonest."""
    t = Tables(spark, root)
    return learning.skill_learning_path(t.job_posting, t.job_skill)


def dashboard_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All panels of the dashboard, written as one file of JSON lines for its page and read back."""
    t = Tables(spark, root)
    out_dir = out_dir or new_work_dir(spark, "dashboard")
    panels = dashboard.dashboard_panels(t.job_posting, t.company, t.job_skill)
    panels.coalesce(1).write.json(out_dir)
    return spark.read.schema(panels.schema).json(out_dir)


def salary_levels(spark: SparkSession, root: str) -> DataFrame:
    """Yearly pay by role category and company size, from the postings' salary texts."""
    t = Tables(spark, root)
    return salaries.salary_levels(t.job_posting, t.company)


def salary_disclosure_by_size(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.salary_disclosure_by_size(t.job_posting, t.company)


def repost_candidates(spark: SparkSession, root: str) -> DataFrame:
    return reports.repost_candidates(Tables(spark, root).job_posting)


def market_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.market_kpis(t.job_posting, t.company)


def skill_demand_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.skill_demand_by_month(t.job_posting, t.job_skill, t.crawl_log)


def skill_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.skill_pair_cooccurrence(t.job_posting, t.job_skill)


def approx_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.approx_skill_demand(t.job_skill, t.job_posting)


def skill_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.skill_count_quantiles(Tables(spark, root).job_posting)


_SIZE_ORDER = """CASE {c} WHEN '대기업' THEN 1 WHEN '중견기업' THEN 2 WHEN '외국계' THEN 3
  WHEN '스타트업' THEN 4 ELSE 5 END"""

_WS = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

SKILL_TOP10_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM job_skill),
g AS (SELECT skill_name, CAST(count(*) AS BIGINT) AS posting_count FROM s GROUP BY skill_name),
total AS (SELECT count(DISTINCT id) AS n FROM job_posting)
SELECT skill_name, posting_count, {_pct('posting_count', '(SELECT n FROM total)')} AS pct
FROM g ORDER BY posting_count DESC, skill_name LIMIT 10
"""

SIZE_SKILL_DEMAND_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM job_posting), s AS (SELECT DISTINCT * FROM job_skill),
g AS (
  SELECT c.company_size, s.skill_name, CAST(count(*) AS BIGINT) AS cnt
  FROM p JOIN company c ON p.company_id = c.id JOIN s ON p.id = s.posting_id
  WHERE s.skill_name IN ('Python', 'SQL', '머신러닝', 'PyTorch', 'Airflow')
  GROUP BY ALL
)
SELECT * FROM g
ORDER BY {_SIZE_ORDER.format(c='company_size')}, company_size, cnt DESC, skill_name
"""

SIZE_SKILL_PIVOT_SQL = """
WITH p AS (SELECT DISTINCT * FROM job_posting), s AS (SELECT DISTINCT * FROM job_skill),
d AS (
  SELECT c.company_size, s.skill_name, count(*) AS cnt
  FROM p JOIN company c ON p.company_id = c.id JOIN s ON p.id = s.posting_id
  WHERE s.skill_name IN ('Python', 'SQL', '머신러닝', 'PyTorch', 'Airflow')
  GROUP BY ALL
)
SELECT skill_name,
       CAST(coalesce(sum(cnt) FILTER (WHERE company_size = '대기업'), 0) AS BIGINT) AS large_firm,
       CAST(coalesce(sum(cnt) FILTER (WHERE company_size = '중견기업'), 0) AS BIGINT) AS midsize_firm,
       CAST(coalesce(sum(cnt) FILTER (WHERE company_size = '외국계'), 0) AS BIGINT) AS foreign_firm,
       CAST(coalesce(sum(cnt) FILTER (WHERE company_size = '스타트업'), 0) AS BIGINT) AS startup_firm
FROM d GROUP BY skill_name ORDER BY skill_name
"""

EMPLOYMENT_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM job_posting),
g AS (SELECT coalesce(employment_type, '기타(미표기)') AS employment_type,
             CAST(count(*) AS BIGINT) AS posting_count FROM p GROUP BY 1)
SELECT employment_type, posting_count,
       {_pct('posting_count', 'sum(posting_count) OVER ()')} AS pct
FROM g ORDER BY posting_count DESC, employment_type
"""

CITY_SKILL_STATS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM job_posting WHERE city IS NOT NULL)
SELECT city, CAST(count(DISTINCT id) AS BIGINT) AS posting_count,
       {_mean('sum(skill_count)', 'count(skill_count)', 2)} AS avg_skill_count
FROM p GROUP BY city ORDER BY posting_count DESC, city
"""

DISTRIBUTION_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM job_posting),
j AS (SELECT p.position_category, p.employment_type, p.city, c.company_size
      FROM p JOIN company c ON p.company_id = c.id),
stacked AS (
  SELECT 'position_category' AS dimension, position_category AS value FROM j
  UNION ALL SELECT 'employment_type', employment_type FROM j
  UNION ALL SELECT 'company_size', company_size FROM j
  UNION ALL SELECT 'city', city FROM j
),
g AS (SELECT dimension, value, count(*) AS postings FROM stacked GROUP BY ALL),
known(dimension, value) AS (VALUES
  ('position_category', '데이터분석가'), ('position_category', '데이터사이언티스트'),
  ('position_category', 'DE/ML엔지니어'), ('position_category', '기획/전략'),
  ('position_category', '리서치/컨설팅'), ('position_category', '기타'),
  ('employment_type', '인턴'), ('employment_type', '신입'), ('employment_type', '정규직'),
  ('employment_type', '계약직'), ('employment_type', '경력'),
  ('company_size', '대기업'), ('company_size', '중견기업'), ('company_size', '외국계'),
  ('company_size', '스타트업'),
  ('city', '서울'), ('city', '경기'), ('city', '인천'), ('city', '부산'), ('city', '대전'),
  ('city', '대구'), ('city', '광주'), ('city', '제주'), ('city', '원격'), ('city', '기타')
),
f AS (
  SELECT coalesce(g.dimension, k.dimension) AS dimension,
         CASE WHEN g.dimension IS NULL THEN k.value ELSE g.value END AS value,
         CAST(coalesce(g.postings, 0) AS BIGINT) AS postings
  FROM g FULL JOIN known k ON g.dimension = k.dimension AND g.value = k.value
)
SELECT dimension, value, postings,
       CASE WHEN (SELECT count(*) FROM j) > 0
            THEN {_pct('postings', '(SELECT count(*) FROM j)')} END AS share_pct
FROM f ORDER BY dimension, postings DESC, value NULLS FIRST
"""

TOP_COMPANIES_SQL = """
WITH p AS (SELECT DISTINCT * FROM job_posting),
g AS (
  SELECT c.id AS company_id, c.company_name, c.company_size,
         CAST(count(DISTINCT p.id) AS BIGINT) AS postings
  FROM p JOIN company c ON p.company_id = c.id GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (ORDER BY postings DESC, company_name, company_id)
               AS INTEGER) AS company_rank
FROM g ORDER BY company_rank LIMIT 10
"""

SKILL_LEADERBOARD_SQL = f"""
WITH m AS (
  SELECT skill_name, CAST(count(DISTINCT posting_id) AS BIGINT) AS posting_count
  FROM job_skill GROUP BY skill_name
), total AS (SELECT count(DISTINCT id) AS n FROM job_posting),
top AS (SELECT * FROM m ORDER BY posting_count DESC, skill_name LIMIT 20)
SELECT skill_name, posting_count,
       {_pct('posting_count', '(SELECT n FROM total)')} AS demand_rate_pct,
       {_pct('posting_count', 'max(posting_count) OVER ()')} AS pct_of_leader,
       CAST(row_number() OVER (ORDER BY posting_count DESC, skill_name) AS INTEGER) AS board_rank
FROM top ORDER BY board_rank
"""

SKILL_GROUP_DEMAND_SQL = """
WITH m AS (
  SELECT skill_name, count(DISTINCT posting_id) AS posting_count
  FROM job_skill GROUP BY skill_name
),
groups(skill_group, skill_name, gpos, pos) AS (VALUES
  ('프로그래밍', 'Python', 0, 0), ('프로그래밍', 'SQL', 0, 1), ('프로그래밍', 'R', 0, 2),
  ('딥러닝/ML', '머신러닝', 1, 0), ('딥러닝/ML', '딥러닝', 1, 1), ('딥러닝/ML', 'PyTorch', 1, 2),
  ('딥러닝/ML', 'TensorFlow', 1, 3),
  ('데이터 분석', '데이터 분석', 2, 0), ('데이터 분석', '통계', 2, 1), ('데이터 분석', '시각화', 2, 2),
  ('데이터 분석', 'Tableau', 2, 3), ('데이터 분석', 'Excel', 2, 4),
  ('데이터 인프라', '데이터 파이프라인', 3, 0), ('데이터 인프라', 'Airflow', 3, 1),
  ('데이터 인프라', 'Spark', 3, 2), ('데이터 인프라', 'ETL', 3, 3),
  ('클라우드', 'AWS', 4, 0), ('클라우드', 'GCP', 4, 1), ('클라우드', 'BigQuery', 4, 2),
  ('클라우드', 'Azure', 4, 3)
),
j AS (SELECT g.*, CAST(coalesce(m.posting_count, 0) AS BIGINT) AS posting_count
      FROM groups g LEFT JOIN m USING (skill_name))
SELECT skill_group, skill_name, posting_count,
       CAST(rank() OVER (PARTITION BY skill_group ORDER BY posting_count DESC) AS INTEGER)
         AS rank_in_group
FROM j ORDER BY gpos, rank_in_group, pos
"""

SALARY_DISCLOSURE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM job_posting),
j AS (SELECT c.company_size, p.position_category, p.salary
      FROM p JOIN company c ON p.company_id = c.id),
g AS (
  SELECT company_size, position_category, CAST(count(*) AS BIGINT) AS postings,
         CAST(count(*) FILTER (WHERE regexp_replace(salary, '^{_WS}+|{_WS}+$', '', 'g') <> '')
              AS BIGINT) AS with_salary
  FROM j GROUP BY ALL
)
SELECT *, {_pct('with_salary', 'postings')} AS salary_pct
FROM g ORDER BY {_SIZE_ORDER.format(c='company_size')}, company_size, position_category
"""

REPOST_CANDIDATES_SQL = f"""
WITH p AS (
  SELECT DISTINCT id, company_id, url, created_at,
         regexp_replace(regexp_replace(position, '^{_WS}+|{_WS}+$', '', 'g'),
                        '{_WS}+', ' ', 'g') AS title
  FROM job_posting
)
SELECT company_id, title, CAST(count(DISTINCT url) AS BIGINT) AS urls,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       list_sort(list_distinct(list(id))) AS ids
FROM p GROUP BY company_id, title HAVING count(DISTINCT url) >= 2
ORDER BY company_id, title
"""

MARKET_KPIS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM job_posting),
j AS (SELECT p.*, c.company_size FROM p JOIN company c ON p.company_id = c.id),
a AS (
  SELECT count(*) AS n, count(DISTINCT id) AS ids, sum(skill_count) AS s,
         count(skill_count) AS ns,
         count(*) FILTER (WHERE city = '서울') AS seoul,
         count(*) FILTER (WHERE city IN ('서울', '경기')) AS capital,
         count(*) FILTER (WHERE company_size = '스타트업') AS startup,
         count(*) FILTER (WHERE employment_type IN ('인턴', '신입')) AS entry
  FROM j
)
SELECT CASE WHEN n > 0 THEN CAST(ids AS BIGINT) END AS total_postings,
       CASE WHEN ns > 0 THEN {_mean('s', 'ns')} END AS avg_skills,
       CASE WHEN n > 0 THEN {_pct('seoul', 'n')} END AS seoul_pct,
       CASE WHEN n > 0 THEN {_pct('capital', 'n')} END AS capital_pct,
       CASE WHEN n > 0 THEN {_pct('startup', 'n')} END AS startup_pct,
       CASE WHEN n > 0 THEN {_pct('entry', 'n')} END AS entry_pct
FROM a
"""

SKILL_DEMAND_BY_MONTH_SQL = f"""
WITH p AS (SELECT DISTINCT id, crawl_log_id FROM job_posting),
pm AS (SELECT p.id, CAST(date_trunc('month', l.crawled_at) AS DATE) AS month
       FROM p JOIN crawl_log l ON p.crawl_log_id = l.id),
totals AS (SELECT month, count(DISTINCT id) AS month_postings FROM pm GROUP BY month),
g AS (
  SELECT pm.month, s.skill_name, count(DISTINCT pm.id) AS postings
  FROM pm JOIN job_skill s ON pm.id = s.posting_id GROUP BY ALL
)
SELECT g.month, g.skill_name, CAST(g.postings AS BIGINT) AS postings,
       CAST(t.month_postings AS BIGINT) AS month_postings,
       {_pct('g.postings', 't.month_postings')} AS share_pct,
       CAST(rank() OVER (PARTITION BY g.month ORDER BY g.postings DESC) AS INTEGER) AS skill_rank
FROM g JOIN totals t USING (month)
ORDER BY month, skill_rank, skill_name
"""

SKILL_PAIR_COOCCURRENCE_SQL = """
WITH p AS (SELECT DISTINCT id, position_category FROM job_posting),
s AS (SELECT DISTINCT posting_id, skill_name FROM job_skill),
ps AS (SELECT p.id, p.position_category, s.skill_name FROM p JOIN s ON p.id = s.posting_id),
g AS (
  SELECT a.position_category, a.skill_name AS skill_a, b.skill_name AS skill_b,
         count(DISTINCT a.id) AS postings
  FROM ps a JOIN ps b ON a.id = b.id AND a.skill_name < b.skill_name
  GROUP BY ALL
)
SELECT position_category, skill_a, skill_b, CAST(postings AS BIGINT) AS postings,
       CAST(rank() OVER (PARTITION BY position_category ORDER BY postings DESC) AS INTEGER)
         AS pair_rank
FROM g ORDER BY position_category, pair_rank, skill_a, skill_b
"""
