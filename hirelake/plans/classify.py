"""Rule classification jobs and the fetch-health summary.

Classification is a pure projection with ``CASE WHEN`` chains, compiled once
and run inside whole-stage code generation; the only shuffles are the
de-duplications of repeated input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.rules import (city_class, company_size_class, employment_class,
                                      employment_input, position_category_class)
from hirelake.sources.tables import Tables


def classify_employment(spark: SparkSession, root: str) -> DataFrame:
    """Employment class of each exported posting: its field, else its title when empty."""
    rows = Tables(spark, root).posting_export.select("run_id", "url", "employment_type",
                                                     "position").distinct()
    return rows.select("run_id", "url", employment_class(
        employment_input("employment_type", "position")).alias("employment_class"))


def classify_city(spark: SparkSession, root: str) -> DataFrame:
    rows = Tables(spark, root).job_posting.select("id", "location").distinct()
    return rows.select("id", "location", city_class("location").alias("city_class"))


def classify_company_size(spark: SparkSession, root: str) -> DataFrame:
    c = Tables(spark, root).company
    size = company_size_class("company_name")
    return c.select("id", "company_name", size.alias("size_class"),
                    F.coalesce(size == F.col("company_size"), F.lit(False)).alias("agrees"))


def classify_position_category(spark: SparkSession, root: str) -> DataFrame:
    rows = Tables(spark, root).job_posting.select("id", "position").distinct()
    return rows.select("id", "position", position_category_class("position")
                       .alias("category_class"))


def fetch_health(detail_page: DataFrame) -> DataFrame:
    """Per crawl run: fetch outcomes, distinct URLs and the share of good fetches.

    Only a per-row emptiness flag of the page body is computed; the HTML
    itself never leaves the scan.
    """
    status = F.col("http_status")
    has_body = F.coalesce(F.length("html") > 0, F.lit(False))
    rows = detail_page.select("run_id", "url", status.alias("s"), has_body.alias("b"))
    s, b = F.col("s"), F.col("b")
    g = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if((s == 200) & b).alias("ok"),
        F.count_if((s == 200) & ~b).alias("empty"),
        F.count_if(s == 404).alias("not_found"),
        F.count_if(s == 429).alias("throttled"),
        F.count_if(s.isNull()).alias("timeouts"),
        F.count_if(s.isNotNull() & ~s.isin(200, 404, 429)).alias("other"),
        F.count_distinct("url").alias("distinct_urls"))
    return g.withColumn("ok_share", F.col("ok") / F.col("fetches")).orderBy("run_id")


def fetch_health_by_run(spark: SparkSession, root: str) -> DataFrame:
    return fetch_health(Tables(spark, root).detail_page)


def retry_outcomes(detail_page: DataFrame) -> DataFrame:
    """Per crawl run: throttled or timed-out fetches and whether their urls recovered.

    A url recovers when a later fetch of it in the same run (higher
    ``fetch_id``) returned a non-empty page.  One aggregation per (run, url)
    on narrow columns, then one per run.
    """
    s = F.col("http_status")
    failed = s.isNull() | (s == 429)
    good = (s == 200) & F.coalesce(F.length("html") > 0, F.lit(False))
    per_url = (detail_page.select("run_id", "url", "fetch_id", failed.alias("f"), good.alias("g"))
               .groupBy("run_id", "url")
               .agg(F.count_if("f").alias("failures"),
                    F.min(F.when(F.col("f"), F.col("fetch_id"))).alias("first_fail"),
                    F.max(F.when(F.col("g"), F.col("fetch_id"))).alias("last_ok"))
               .filter(F.col("failures") > 0))
    recovered = F.coalesce(F.col("last_ok") > F.col("first_fail"), F.lit(False))
    g = per_url.groupBy("run_id").agg(
        F.sum("failures").alias("failed_fetches"),
        F.count(F.lit(1)).alias("urls_with_failure"),
        F.count_if(recovered).alias("recovered_urls"))
    return (g.select("run_id", "failed_fetches", "urls_with_failure", "recovered_urls",
                     (F.col("urls_with_failure") - F.col("recovered_urls")).alias("unrecovered_urls"))
             .orderBy("run_id"))


def fetch_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return retry_outcomes(Tables(spark, root).detail_page)


_WS = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

CLASSIFY_EMPLOYMENT_SQL = f"""
WITH r AS (SELECT DISTINCT run_id, url, employment_type, position FROM posting_export),
t AS (SELECT run_id, url,
             CASE WHEN coalesce(regexp_replace(employment_type, '^{_WS}+|{_WS}+$', '', 'g'), '') = ''
                  THEN position
                  ELSE regexp_replace(employment_type, '^{_WS}+|{_WS}+$', '', 'g') END AS x
      FROM r)
SELECT run_id, url, CASE
  WHEN regexp_matches(x, '(?i)인턴|intern') THEN '인턴'
  WHEN regexp_matches(x, '신입|전환형|공채') THEN '신입'
  WHEN regexp_matches(x, '정규직|Regular') THEN '정규직'
  WHEN regexp_matches(x, '(?i)계약직|contract') THEN '계약직'
  WHEN regexp_matches(x, '(?i)경력|career') THEN '경력'
  END AS employment_class
FROM t
"""

CLASSIFY_CITY_SQL = """
WITH r AS (SELECT DISTINCT id, location FROM job_posting),
t AS (SELECT id, location, coalesce(location, '') AS x FROM r)
SELECT id, location, CASE
  WHEN contains(x, '서울') THEN '서울'
  WHEN regexp_matches(x, '경기|판교|수원|성남|분당|광교|용인|안양|평촌') THEN '경기'
  WHEN contains(x, '인천') THEN '인천' WHEN contains(x, '부산') THEN '부산'
  WHEN contains(x, '대전') THEN '대전' WHEN contains(x, '대구') THEN '대구'
  WHEN contains(x, '광주') THEN '광주' WHEN contains(x, '제주') THEN '제주'
  WHEN regexp_matches(x, '원격|재택|Remote') THEN '원격'
  ELSE '기타' END AS city_class
FROM t
"""

CLASSIFY_COMPANY_SIZE_SQL = """
WITH t AS (SELECT id, company_name, company_size, CASE
  WHEN regexp_matches(company_name, '삼성|현대|LG|SK텔레콤|카카오|네이버|롯데|포스코|KT|신한|하나은행|우리은행|KB|IBK|한국전력|POSCO|CJ|LX인터내셔널|42dot') THEN '대기업'
  WHEN regexp_matches(company_name, 'KMAC|한국전파|코스맥스|이마트|GS리테일') THEN '중견기업'
  WHEN regexp_matches(company_name, 'Ackerton|PTKOREA|McKinsey|BCG|Deloitte') THEN '외국계'
  ELSE '스타트업' END AS size_class FROM company)
SELECT id, company_name, size_class, coalesce(size_class = company_size, false) AS agrees FROM t
"""

CLASSIFY_POSITION_CATEGORY_SQL = """
WITH r AS (SELECT DISTINCT id, position FROM job_posting),
t AS (SELECT id, position, lower(coalesce(position, '')) AS x FROM r)
SELECT id, position, CASE
  WHEN regexp_matches(x, '데이터분석|데이터 분석|data anal|analyst') THEN '데이터분석가'
  WHEN regexp_matches(x, '사이언티스트|scientist|ml engineer') THEN '데이터사이언티스트'
  WHEN regexp_matches(x, '엔지니어|engineer|pipeline|etl|dba') THEN 'DE/ML엔지니어'
  WHEN regexp_matches(x, '기획|pm |po |product|전략|planning') THEN '기획/전략'
  WHEN regexp_matches(x, '리서치|research|컨설') THEN '리서치/컨설팅'
  ELSE '기타' END AS category_class
FROM t
"""

FETCH_HEALTH_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS fetches,
  CAST(count(*) FILTER (WHERE http_status = 200 AND coalesce(length(html), 0) > 0) AS BIGINT) AS ok,
  CAST(count(*) FILTER (WHERE http_status = 200 AND coalesce(length(html), 0) = 0) AS BIGINT) AS empty,
  CAST(count(*) FILTER (WHERE http_status = 404) AS BIGINT) AS not_found,
  CAST(count(*) FILTER (WHERE http_status = 429) AS BIGINT) AS throttled,
  CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS timeouts,
  CAST(count(*) FILTER (WHERE http_status NOT IN (200, 404, 429)) AS BIGINT) AS other,
  CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls,
  count(*) FILTER (WHERE http_status = 200 AND coalesce(length(html), 0) > 0) / count(*) AS ok_share
FROM detail_page GROUP BY run_id ORDER BY run_id
"""

FETCH_RETRY_OUTCOMES_SQL = """
WITH u AS (
  SELECT run_id, url,
         count(*) FILTER (WHERE http_status IS NULL OR http_status = 429) AS failures,
         min(fetch_id) FILTER (WHERE http_status IS NULL OR http_status = 429) AS first_fail,
         max(fetch_id) FILTER (WHERE http_status = 200 AND coalesce(length(html), 0) > 0) AS last_ok
  FROM detail_page GROUP BY run_id, url
)
SELECT run_id, CAST(sum(failures) AS BIGINT) AS failed_fetches,
       CAST(count(*) AS BIGINT) AS urls_with_failure,
       CAST(count(*) FILTER (WHERE coalesce(last_ok > first_fail, false)) AS BIGINT) AS recovered_urls,
       CAST(count(*) FILTER (WHERE NOT coalesce(last_ok > first_fail, false)) AS BIGINT)
         AS unrecovered_urls
FROM u WHERE failures > 0 GROUP BY run_id ORDER BY run_id
"""
