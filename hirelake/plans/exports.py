"""Jobs over the crawler's export table: cleaning, latest state, summaries, features.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect)
over tables of the same names, as independent checks for the test-suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import evaluation, exports, features, history
from hirelake.operators.run_summaries import RunSummaries
from hirelake.plans.marts import _mean, _pct
from hirelake.sources.storage import new_work_dir
from hirelake.sources.tables import Tables


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return exports.clean_exports(Tables(spark, root).posting_export)


def read_posting_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned and valid postings of the export.

    Invalid rows are written with their ``failed_rule`` to the shared work folder.
    """
    valid, rejected = exports.validate_exports(_cleaned(spark, root))
    rejected.write.parquet(new_work_dir(spark, "rejected_postings"))
    return valid


def skill_demand_any_period(spark: SparkSession, root: str, days: int = 90, summaries: str | None = None) -> DataFrame:
    """Skill demand among the postings listed in the ``days`` before each run.

    Runs that ``summaries`` (a folder) lacks are summarised first; the answer comes
    from the summaries alone.
    """
    stored = RunSummaries(spark, summaries or new_work_dir(spark, "run_summaries"))
    stored.add(exports.clean_exports(stored.unknown(Tables(spark, root).posting_export)))
    return stored.demand(days)


def export_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Export rows set aside by validation, each with the first rule it fails."""
    _, rejected = exports.validate_exports(_cleaned(spark, root))
    return rejected.select(*exports.CLEAN_COLUMNS, "failed_rule")


def latest_posting_values(spark: SparkSession, root: str) -> DataFrame:
    return exports.latest_posting_values(_cleaned(spark, root))


def posting_history(spark: SparkSession, root: str) -> DataFrame:
    """Every exported version of each posting with the period it was valid."""
    export = Tables(spark, root).posting_export
    return history.posting_history(exports.clean_exports(export, clean_url=False))


def company_dimension(spark: SparkSession, root: str) -> DataFrame:
    return exports.company_dimension(_cleaned(spark, root))


def skill_bridge(spark: SparkSession, root: str) -> DataFrame:
    return exports.skill_bridge(_cleaned(spark, root))


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return exports.top_values(_cleaned(spark, root))


def top_skill_tokens(spark: SparkSession, root: str) -> DataFrame:
    return exports.top_skill_tokens(Tables(spark, root).posting_export)


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    return exports.collection_summary(_cleaned(spark, root))


def reclassify_export(spark: SparkSession, root: str) -> DataFrame:
    return exports.reclassify_export(_cleaned(spark, root))


def company_name_matching(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exports.company_name_matching(t.posting_export, t.company)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return exports.column_profile(Tables(spark, root).posting_export)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return exports.latest_posting_values(_cleaned(spark, root), features.SOURCE_COLUMNS)


def binary_target(spark: SparkSession, root: str) -> DataFrame:
    return features.binary_target(_latest(spark, root)).select("url", "employment_type", "target")


def skill_flags(spark: SparkSession, root: str) -> DataFrame:
    return features.skill_flags(features.binary_target(_latest(spark, root)))


def size_ordinal(spark: SparkSession, root: str) -> DataFrame:
    return features.size_ordinal(features.binary_target(_latest(spark, root)))


def label_codes(spark: SparkSession, root: str) -> DataFrame:
    return features.label_codes(features.binary_target(_latest(spark, root)))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_matrix(_latest(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return features.class_balance(features.binary_target(_latest(spark, root)))


def _rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    return features.rule_predictions(feature_matrix(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.confusion_matrix(_rule_predictions(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.classification_report(_rule_predictions(spark, root))


def cv_score(spark: SparkSession, root: str) -> DataFrame:
    """Leave-one-out score of the skill-count rule: each model row is its own fold."""
    pred = _rule_predictions(spark, root).withColumn("fold", F.col("url"))
    return evaluation.cv_score(pred, model="skill_count_ge_4")


# ---------------------------------------------------------------- SQL checks

_WS = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(c: str) -> str:
    return f"nullif({_trim(c)}, '')"


CLEANED_CTE = f"""
cleaned AS (
  SELECT DISTINCT run_id, exported_at,
    nfc_normalize({_clean('company')}) AS company, {_clean('position')} AS position,
    {_clean('employment_type')} AS employment_type, {_clean('location')} AS location,
    {_clean('city')} AS city, {_clean('duration')} AS duration, {_clean('salary')} AS salary,
    CASE WHEN skills IS NULL THEN CAST([] AS VARCHAR[]) ELSE
      list_filter(list_transform(string_split({_trim('skills')}, ', '), lambda x: {_trim('x')}),
                  lambda x: x <> '') END AS skills,
    skill_count, {_clean('company_size')} AS company_size,
    {_clean('position_category')} AS position_category, {_clean('url')} AS url
  FROM posting_export
)"""

_VALID = """url LIKE 'http%'
  AND (employment_type IS NULL OR employment_type IN ('인턴', '신입', '정규직', '계약직', '경력'))
  AND (city IS NULL OR city IN ('서울', '경기', '인천', '부산', '대전', '대구', '광주', '제주', '원격', '기타'))
  AND (company_size IS NULL OR company_size IN ('대기업', '중견기업', '외국계', '스타트업'))
  AND (position_category IS NULL OR position_category IN
       ('데이터분석가', '데이터사이언티스트', 'DE/ML엔지니어', '기획/전략', '리서치/컨설팅', '기타'))"""

EXPORT_REJECTIONS_SQL = f"""
WITH {CLEANED_CTE},
r AS (SELECT DISTINCT run_id, company, position, employment_type, location, city, duration,
             salary, skills, skill_count, company_size, position_category, url FROM cleaned)
SELECT *, CASE
  WHEN url IS NULL OR url NOT LIKE 'http%' THEN 'url_not_http'
  WHEN employment_type NOT IN ('인턴', '신입', '정규직', '계약직', '경력') THEN 'employment_type_domain'
  WHEN city NOT IN ('서울', '경기', '인천', '부산', '대전', '대구', '광주', '제주', '원격', '기타')
    THEN 'city_domain'
  WHEN company_size NOT IN ('대기업', '중견기업', '외국계', '스타트업') THEN 'company_size_domain'
  WHEN position_category NOT IN ('데이터분석가', '데이터사이언티스트', 'DE/ML엔지니어', '기획/전략',
                                 '리서치/컨설팅', '기타') THEN 'position_category_domain'
  END AS failed_rule
FROM r WHERE NOT ({_VALID.replace("url LIKE", "coalesce(url, '') LIKE")})
"""

READ_POSTING_CSV_SQL = f"""
WITH {CLEANED_CTE}
SELECT DISTINCT run_id, company, position, employment_type, location, city, duration, salary,
       skills, skill_count, company_size, position_category, url
FROM cleaned WHERE {_VALID}
"""

LATEST_CTE = """
latest AS (
  SELECT *, count(*) OVER (PARTITION BY url) AS runs_seen,
         min(exported_at) OVER (PARTITION BY url) AS first_exported_at
  FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY exported_at DESC, run_id DESC) = 1
)"""

LATEST_POSTING_VALUES_SQL = f"""
WITH {CLEANED_CTE}, {LATEST_CTE}
SELECT url, run_id, company, position, employment_type, location, city, duration, salary,
       skills, skill_count, company_size, position_category, CAST(runs_seen AS BIGINT) AS runs_seen,
       first_exported_at
FROM latest
"""

COMPANY_DIMENSION_SQL = f"""
WITH {CLEANED_CTE},
c AS (SELECT * FROM cleaned WHERE company IS NOT NULL),
firsts AS (
  SELECT company, run_id AS first_run_id FROM c
  QUALIFY row_number() OVER (PARTITION BY company ORDER BY exported_at, run_id, url) = 1
),
sizes AS (
  SELECT company, company_size FROM c WHERE company_size IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company ORDER BY exported_at, run_id, url) = 1
),
counts AS (SELECT company, count(DISTINCT url) AS postings FROM c GROUP BY company)
SELECT f.company AS company_name, coalesce(s.company_size, '스타트업') AS company_size,
       f.first_run_id, CAST(n.postings AS BIGINT) AS postings
FROM firsts f JOIN counts n USING (company) LEFT JOIN sizes s USING (company)
"""

SKILL_BRIDGE_SQL = f"""
WITH {CLEANED_CTE},
first AS (
  SELECT url, skills FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY exported_at, run_id) = 1
)
SELECT DISTINCT url, unnest(skills) AS skill_name FROM first
"""

TOP_VALUES_SQL = f"""
WITH {CLEANED_CTE},
stacked AS (
  SELECT run_id, 'employment_type' AS column_name, employment_type AS value, 5 AS k FROM cleaned
  UNION ALL SELECT run_id, 'city', city, 5 FROM cleaned
  UNION ALL SELECT run_id, 'company_size', company_size, 4 FROM cleaned
  UNION ALL SELECT run_id, 'position_category', position_category, 5 FROM cleaned
),
g AS (SELECT run_id, column_name, value, k, count(*) AS rows FROM stacked
      WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, column_name ORDER BY rows DESC, value)
             AS value_rank FROM g)
SELECT run_id, column_name, CAST(value_rank AS INTEGER) AS value_rank, value,
       CAST(rows AS BIGINT) AS rows
FROM r WHERE value_rank <= k ORDER BY run_id, column_name, value_rank
"""

TOP_SKILL_TOKENS_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM posting_export),
tokens AS (SELECT run_id, {_trim('t')} AS token
           FROM (SELECT run_id, unnest(string_split(skills, ', ')) AS t FROM rows
                 WHERE skills IS NOT NULL)),
g AS (SELECT run_id, token, count(*) AS mentions FROM tokens WHERE token <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mentions DESC, token)
             AS token_rank FROM g)
SELECT run_id, token, CAST(token_rank AS INTEGER) AS token_rank, CAST(mentions AS BIGINT) AS mentions
FROM r WHERE token_rank <= 10 ORDER BY run_id, token_rank
"""

COLLECTION_SUMMARY_SQL = f"""
WITH {CLEANED_CTE},
g AS (SELECT run_id, count(*) AS postings, count(salary) AS with_salary,
             sum(coalesce(skill_count, 0)) AS s FROM cleaned GROUP BY run_id)
SELECT run_id, CAST(postings AS BIGINT) AS postings, CAST(with_salary AS BIGINT) AS with_salary,
       {_pct('with_salary', 'postings')} AS salary_pct, {_mean('s', 'postings')} AS avg_skills
FROM g ORDER BY run_id
"""

_RULE_SIZE = """CASE
  WHEN {c} SIMILAR TO '.*(삼성|현대|LG|SK텔레콤|카카오|네이버|롯데|포스코|KT|신한|하나은행|우리은행|KB|IBK|한국전력|POSCO|CJ|LX인터내셔널|42dot).*' THEN '대기업'
  WHEN {c} SIMILAR TO '.*(KMAC|한국전파|코스맥스|이마트|GS리테일).*' THEN '중견기업'
  WHEN {c} SIMILAR TO '.*(Ackerton|PTKOREA|McKinsey|BCG|Deloitte).*' THEN '외국계'
  ELSE '스타트업' END"""

_RULE_CATEGORY = """CASE
  WHEN regexp_matches(lower({c}), '데이터분석|데이터 분석|data anal|analyst') THEN '데이터분석가'
  WHEN regexp_matches(lower({c}), '사이언티스트|scientist|ml engineer') THEN '데이터사이언티스트'
  WHEN regexp_matches(lower({c}), '엔지니어|engineer|pipeline|etl|dba') THEN 'DE/ML엔지니어'
  WHEN regexp_matches(lower({c}), '기획|pm |po |product|전략|planning') THEN '기획/전략'
  WHEN regexp_matches(lower({c}), '리서치|research|컨설') THEN '리서치/컨설팅'
  ELSE '기타' END"""

RECLASSIFY_EXPORT_SQL = f"""
WITH {CLEANED_CTE},
r AS (
  SELECT run_id, url, company_size AS stored_size,
         {_RULE_SIZE.format(c="coalesce(company, '')")} AS rule_size,
         position_category AS stored_category,
         {_RULE_CATEGORY.format(c="coalesce(position, '')")} AS rule_category
  FROM cleaned WHERE company_size IS NOT NULL OR position_category IS NOT NULL
)
SELECT * FROM r
WHERE stored_size IS DISTINCT FROM rule_size OR stored_category IS DISTINCT FROM rule_category
ORDER BY run_id, url
"""

COLUMN_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS rows FROM posting_export),
m AS (
  SELECT 1 AS column_position, 'run_id' AS column_name, count(*) FILTER (WHERE run_id IS NULL) AS missing FROM posting_export
  UNION ALL SELECT 2, 'exported_at', count(*) FILTER (WHERE exported_at IS NULL) FROM posting_export
  UNION ALL SELECT 3, 'company', count(*) FILTER (WHERE company IS NULL OR company = '') FROM posting_export
  UNION ALL SELECT 4, 'position', count(*) FILTER (WHERE position IS NULL OR position = '') FROM posting_export
  UNION ALL SELECT 5, 'employment_type', count(*) FILTER (WHERE employment_type IS NULL OR employment_type = '') FROM posting_export
  UNION ALL SELECT 6, 'location', count(*) FILTER (WHERE location IS NULL OR location = '') FROM posting_export
  UNION ALL SELECT 7, 'city', count(*) FILTER (WHERE city IS NULL OR city = '') FROM posting_export
  UNION ALL SELECT 8, 'duration', count(*) FILTER (WHERE duration IS NULL OR duration = '') FROM posting_export
  UNION ALL SELECT 9, 'salary', count(*) FILTER (WHERE salary IS NULL OR salary = '') FROM posting_export
  UNION ALL SELECT 10, 'skills', count(*) FILTER (WHERE skills IS NULL OR skills = '') FROM posting_export
  UNION ALL SELECT 11, 'skill_count', count(*) FILTER (WHERE skill_count IS NULL) FROM posting_export
  UNION ALL SELECT 12, 'company_size', count(*) FILTER (WHERE company_size IS NULL OR company_size = '') FROM posting_export
  UNION ALL SELECT 13, 'position_category', count(*) FILTER (WHERE position_category IS NULL OR position_category = '') FROM posting_export
  UNION ALL SELECT 14, 'url', count(*) FILTER (WHERE url IS NULL OR url = '') FROM posting_export
)
SELECT CAST(column_position AS INTEGER) AS column_position, column_name,
       CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing,
       CASE WHEN rows > 0 THEN missing / rows END AS missing_rate
FROM m, n ORDER BY column_position
"""

MODEL_ROWS_CTE = f"""{CLEANED_CTE}, {LATEST_CTE},
model AS (
  SELECT *, CASE WHEN employment_type IN ('인턴', '신입') THEN 0 ELSE 1 END AS target
  FROM latest WHERE employment_type IN ('인턴', '신입', '정규직', '계약직', '경력')
)"""

BINARY_TARGET_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT url, employment_type, CAST(target AS INTEGER) AS target FROM model
"""

_FLAGS = [("skill_python", "Python"), ("skill_sql", "SQL"), ("skill_data_analysis", "데이터 분석"),
          ("skill_statistics", "통계"), ("skill_deep_learning", "딥러닝"), ("skill_r", "R"),
          ("skill_ml", "ML"), ("skill_machine_learning", "머신러닝"), ("skill_excel", "Excel"),
          ("skill_tableau", "Tableau")]
_FLAG_SQL = ",\n       ".join(
    f"CAST(contains(array_to_string(skills, ', '), '{t}') AS INTEGER) AS {c}" for c, t in _FLAGS)
_SIZE_ORD_SQL = ("CAST(CASE company_size WHEN '스타트업' THEN 1 WHEN '중소기업' THEN 2 "
                 "WHEN '중견기업' THEN 3 WHEN '대기업' THEN 4 ELSE 0 END AS INTEGER)")

SKILL_FLAGS_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT url, {_FLAG_SQL} FROM model
"""

SIZE_ORDINAL_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT url, company_size, {_SIZE_ORD_SQL} AS size_ord FROM model
"""

_CODES_CTE = """
cats AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM
         (SELECT DISTINCT coalesce(position_category, '미분류') AS v FROM model)),
cities AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM
           (SELECT DISTINCT coalesce(city, '미분류') AS v FROM model)),
coded AS (
  SELECT m.*, a.code AS category_code, b.code AS city_code FROM model m
  JOIN cats a ON coalesce(m.position_category, '미분류') = a.v
  JOIN cities b ON coalesce(m.city, '미분류') = b.v
)"""

LABEL_CODES_SQL = f"""
WITH {MODEL_ROWS_CTE}, {_CODES_CTE}
SELECT url, category_code, city_code FROM coded
"""

FEATURES_CTE = f"""{MODEL_ROWS_CTE}, {_CODES_CTE},
features AS (
  SELECT url, CAST(coalesce(skill_count, 0) AS INTEGER) AS skill_count,
         {_SIZE_ORD_SQL} AS size_ord, category_code, city_code,
         {_FLAG_SQL}, CAST(target AS INTEGER) AS target
  FROM coded
)"""

FEATURE_MATRIX_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM features
"""

CLASS_BALANCE_SQL = f"""
WITH {MODEL_ROWS_CTE},
g AS (SELECT CAST(target AS INTEGER) AS target, count(*) AS rows FROM model GROUP BY 1)
SELECT target, CAST(rows AS BIGINT) AS rows,
       (sum(rows) OVER ()) / ((count(*) OVER ()) * rows) AS weight
FROM g ORDER BY target
"""

_PRED_CTE = f"""{FEATURES_CTE},
pred AS (SELECT url, target AS label, CAST(skill_count >= 4 AS INTEGER) AS prediction
         FROM features)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_PRED_CTE},
grid(label, prediction) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT CAST(g.label AS INTEGER) AS label, CAST(g.prediction AS INTEGER) AS prediction,
       CAST(count(p.url) AS BIGINT) AS rows
FROM grid g LEFT JOIN pred p ON g.label = p.label AND g.prediction = p.prediction
GROUP BY ALL ORDER BY 1, 2
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_PRED_CTE},
a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0,
         count(*) FILTER (WHERE prediction = 0) AS pp0, count(*) FILTER (WHERE label = 0) AS ap0,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
         count(*) FILTER (WHERE prediction = 1) AS pp1, count(*) FILTER (WHERE label = 1) AS ap1
  FROM pred
),
c AS (
  SELECT '0' AS report_row, CASE WHEN pp0 > 0 THEN tp0 / pp0 ELSE 0.0 END AS p,
         CASE WHEN ap0 > 0 THEN tp0 / ap0 ELSE 0.0 END AS r, ap0 AS support, n FROM a
  UNION ALL
  SELECT '1', CASE WHEN pp1 > 0 THEN tp1 / pp1 ELSE 0.0 END,
         CASE WHEN ap1 > 0 THEN tp1 / ap1 ELSE 0.0 END, ap1, n FROM a
),
cf AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f FROM c)
SELECT report_row, p AS precision, r AS recall, f AS f1, CAST(support AS BIGINT) AS support FROM cf
UNION ALL
SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN correct / n ELSE 0.0 END, CAST(n AS BIGINT) FROM a
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), CAST(max(n) AS BIGINT) FROM cf
UNION ALL
SELECT 'weighted avg',
       CASE WHEN max(n) > 0 THEN sum(p * support) / max(n) ELSE 0.0 END,
       CASE WHEN max(n) > 0 THEN sum(r * support) / max(n) ELSE 0.0 END,
       CASE WHEN max(n) > 0 THEN sum(f * support) / max(n) ELSE 0.0 END,
       CAST(max(n) AS BIGINT) FROM cf
"""

CV_SCORE_SQL = f"""
WITH {_PRED_CTE},
s AS (SELECT CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END AS score FROM pred)
SELECT 'skill_count_ge_4' AS model, CAST(count(*) AS BIGINT) AS folds,
       avg(score) AS mean_macro_f1, stddev_pop(score) AS std_macro_f1
FROM s
"""
