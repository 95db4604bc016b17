"""The crawler's classification rules and vocabularies as Spark expressions.

Every rule set is ordered: the first rule that matches anywhere in the text
wins, wherever its match lies.  Vocabularies are plain module constants so a
caller can pass its own; the defaults below are the values the job board's
data team uses and must stay as written for results to agree.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.text import col_of, strip_ws

# Value domains, in declaration order.
COMPANY_SIZES = ["대기업", "중견기업", "외국계", "스타트업"]
POSITION_CATEGORIES = ["데이터분석가", "데이터사이언티스트", "DE/ML엔지니어", "기획/전략", "리서치/컨설팅", "기타"]
EMPLOYMENT_TYPES = ["인턴", "신입", "정규직", "계약직", "경력"]
CITIES = ["서울", "경기", "인천", "부산", "대전", "대구", "광주", "제주", "원격", "기타"]
RUN_STATUSES = ["success", "partial", "failed"]
DEFAULT_COMPANY_SIZE = "스타트업"
DEFAULT_POSITION_CATEGORY = "기타"

# Skill dictionary, in output order (34 terms); a case-sensitive substring
# test decides each term.
SKILL_KEYWORDS = [
    "데이터 파이프라인", "데이터 분석", "머신러닝", "딥러닝", "시각화", "A/B 테스트", "A/B테스트",
    "Python", "SQL", "R언어", "Tableau", "Power BI", "Excel", "통계", "Spark", "Hadoop",
    "Airflow", "dbt", "ETL", "TensorFlow", "PyTorch", "Pandas", "NumPy", "Looker",
    "BigQuery", "Redshift", "MySQL", "PostgreSQL", "MongoDB", "ElasticSearch", "AWS",
    "GCP", "Azure", "EDA",
]
# Stored names that differ from the dictionary term.
SKILL_ALIASES = {"R언어": "R"}

# Employment-type rules: (class, regular expression), first match wins.
EMPLOYMENT_RULES = [
    ("인턴", "(?iu)인턴|intern"),
    ("신입", "신입|전환형|공채"),
    ("정규직", "정규직|Regular"),
    ("계약직", "(?iu)계약직|contract"),
    ("경력", "(?iu)경력|career"),
]

# City rules on location text, case-sensitive, first match wins; no match is 기타.
CITY_RULES = [
    ("서울", ["서울"]),
    ("경기", ["경기", "판교", "수원", "성남", "분당", "광교", "용인", "안양", "평촌"]),
    ("인천", ["인천"]),
    ("부산", ["부산"]),
    ("대전", ["대전"]),
    ("대구", ["대구"]),
    ("광주", ["광주"]),
    ("제주", ["제주"]),
    ("원격", ["원격", "재택", "Remote"]),
]
CITY_FALLBACK = "기타"

# Company-size keyword lists, case-sensitive substrings; unlisted is 스타트업.
COMPANY_SIZE_RULES = [
    ("대기업", ["삼성", "현대", "LG", "SK텔레콤", "카카오", "네이버", "롯데", "포스코", "KT", "신한",
             "하나은행", "우리은행", "KB", "IBK", "한국전력", "POSCO", "CJ", "LX인터내셔널", "42dot"]),
    ("중견기업", ["KMAC", "한국전파", "코스맥스", "이마트", "GS리테일"]),
    ("외국계", ["Ackerton", "PTKOREA", "McKinsey", "BCG", "Deloitte"]),
]

# Role-category keywords, matched in the lower-cased title; no match is 기타.
# 'pm ' and 'po ' carry a trailing space.
POSITION_RULES = [
    ("데이터분석가", ["데이터분석", "데이터 분석", "data anal", "analyst"]),
    ("데이터사이언티스트", ["사이언티스트", "scientist", "ml engineer"]),
    ("DE/ML엔지니어", ["엔지니어", "engineer", "pipeline", "etl", "dba"]),
    ("기획/전략", ["기획", "pm ", "po ", "product", "전략", "planning"]),
    ("리서치/컨설팅", ["리서치", "research", "컨설"]),
]


def _contains_any(c: Column, terms: list[str]) -> Column:
    return reduce(or_, [c.contains(t) for t in terms])


def _first_match(c: Column, rules: list[tuple[str, Column]], default=None) -> Column:
    expr = F.lit(default).cast("string")
    for label, cond in reversed(rules):
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def employment_class(text: str | Column, rules=None) -> Column:
    """Employment type of a text, NULL when no rule matches or text is NULL."""
    t = col_of(text)
    rules = rules or EMPLOYMENT_RULES
    return F.when(t.isNotNull(), _first_match(t, [(k, t.rlike(p)) for k, p in rules]))


def employment_input(field: str | Column, title: str | Column) -> Column:
    """The field stripped of white space, or the title when the field is NULL or empty."""
    f = strip_ws(field)
    return F.when(f.isNull() | (f == ""), col_of(title)).otherwise(f)


def city_class(text: str | Column, rules=None, fallback: str = CITY_FALLBACK) -> Column:
    """City of a location text by ordered place rules; 기타 when nothing matches."""
    t = F.coalesce(col_of(text), F.lit(""))
    rules = rules or CITY_RULES
    return _first_match(t, [(k, _contains_any(t, terms)) for k, terms in rules], fallback)


def company_size_class(name: str | Column, rules=None,
                       default: str = DEFAULT_COMPANY_SIZE) -> Column:
    """Company size from its name by case-sensitive keyword lists."""
    n = F.coalesce(col_of(name), F.lit(""))
    rules = rules or COMPANY_SIZE_RULES
    return _first_match(n, [(k, _contains_any(n, terms)) for k, terms in rules], default)


def position_category_class(title: str | Column, rules=None,
                            default: str = DEFAULT_POSITION_CATEGORY) -> Column:
    """Role category from the lower-cased title."""
    t = F.lower(F.coalesce(col_of(title), F.lit("")))
    rules = rules or POSITION_RULES
    return _first_match(t, [(k, _contains_any(t, terms)) for k, terms in rules], default)


def skill_tags(text: str | Column, keywords=None, aliases=None) -> Column:
    """Dictionary terms found in the text as substrings, in dictionary order, each once.

    Unrolled into one ``array`` of ``when`` branches so it stays inside
    whole-stage code generation instead of running a lambda per element.
    """
    t = col_of(text)
    keywords = keywords or SKILL_KEYWORDS
    aliases = SKILL_ALIASES if aliases is None else aliases
    found = F.array(*[F.when(t.contains(k), F.lit(aliases.get(k, k))) for k in keywords])
    return F.when(t.isNull(), F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.array_compact(found)))
