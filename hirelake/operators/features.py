"""Model rows and features for the employment-type classifier.

Model rows are the latest exported state of each posting whose employment
type is known.  Features are plain integer columns computed with built-in
expressions; label codes are fitted on the distinct values only, so no
window ever spans the model rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Employment types mapped to the binary target: entry level 0, the rest 1.
TARGET_MAP = {"인턴": 0, "신입": 0, "정규직": 1, "계약직": 1, "경력": 1}

# Skill flags: (column, term); each set by a case-sensitive substring test
# on the joined skill list, so Redshift sets skill_r and MySQL sets skill_sql.
SKILL_FLAGS = [
    ("skill_python", "Python"), ("skill_sql", "SQL"), ("skill_data_analysis", "데이터 분석"),
    ("skill_statistics", "통계"), ("skill_deep_learning", "딥러닝"), ("skill_r", "R"),
    ("skill_ml", "ML"), ("skill_machine_learning", "머신러닝"), ("skill_excel", "Excel"),
    ("skill_tableau", "Tableau"),
]

# Ordinal company-size codes; any other value, 외국계 and NULL included, is 0.
SIZE_ORDINALS = {"스타트업": 1, "중소기업": 2, "중견기업": 3, "대기업": 4}
UNLABELLED = "미분류"
#: Code of a role category or city that no model row has.
UNSEEN = -1

#: Columns of a posting that targets and features are made from.
SOURCE_COLUMNS = ["employment_type", "skills", "skill_count", "company_size", "position_category", "city"]
FEATURE_COLUMNS = ["skill_count", "size_ord", "category_code", "city_code"] + [
    c for c, _ in SKILL_FLAGS]


def binary_target(latest: DataFrame, mapping=None) -> DataFrame:
    """Model rows with a known employment type and their 0/1 target."""
    mapping = mapping or TARGET_MAP
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    rows = latest.filter(F.col("employment_type").isin(list(mapping)))
    return rows.withColumn("target", m[F.col("employment_type")].cast("int"))


def skill_flag_columns(flags=None) -> list:
    flags = flags or SKILL_FLAGS
    text = F.array_join(F.coalesce("skills", F.array().cast("array<string>")), ", ")
    return [text.contains(t).cast("int").alias(c) for c, t in flags]


def size_ord_column(order=None):
    order = order or SIZE_ORDINALS
    m = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[F.col("company_size")], F.lit(0)).cast("int").alias("size_ord")


def skill_flags(rows: DataFrame, flags=None) -> DataFrame:
    return rows.select("url", *skill_flag_columns(flags))


def size_ordinal(rows: DataFrame, order=None) -> DataFrame:
    return rows.select("url", "company_size", size_ord_column(order))


def _codes(rows: DataFrame, column: str, fill: str) -> DataFrame:
    """Codes 0.. for the distinct filled values of ``column``, in code-point order.

    The window numbers distinct values only (bounded by the column's
    vocabulary), never the model rows themselves.
    """
    values = rows.select(F.coalesce(F.col(column), F.lit(fill)).alias("_v")).distinct()
    return values.withColumn("_code", (F.row_number().over(Window.orderBy("_v")) - 1)
                             .cast("int"))


def code_tables(rows: DataFrame, fill: str = UNLABELLED) -> tuple[DataFrame, DataFrame]:
    """Codes of the role categories and of the cities in ``rows``."""
    return (_codes(rows, "position_category", fill).withColumnsRenamed({"_v": "_cat", "_code": "category_code"}),
            _codes(rows, "city", fill).withColumnsRenamed({"_v": "_city", "_code": "city_code"}))


def _with_codes(rows: DataFrame, fill: str, codes: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Attach category and city codes; the code tables are small and broadcast by AQE."""
    cat, city = codes or code_tables(rows, fill)
    keyed = rows.withColumns({"_cat": F.coalesce("position_category", F.lit(fill)),
                              "_city": F.coalesce("city", F.lit(fill))})
    return (keyed.join(cat, "_cat", "left").join(city, "_city", "left")
            .fillna(UNSEEN, ["category_code", "city_code"]))


def label_codes(rows: DataFrame, fill: str = UNLABELLED) -> DataFrame:
    """Integer codes for role category and city, fitted on the model rows."""
    return _with_codes(rows, fill).select("url", "category_code", "city_code")


def feature_matrix(latest: DataFrame, fill: str = UNLABELLED) -> DataFrame:
    """Fourteen integer features in fixed order plus the target, one row per model row."""
    return _features(_with_codes(binary_target(latest), fill), "target")


def coded_features(rows: DataFrame, codes: tuple[DataFrame, DataFrame], fill: str = UNLABELLED) -> DataFrame:
    """The same features of any postings, under codes fitted before."""
    return _features(_with_codes(rows, fill, codes))


def _features(coded: DataFrame, *more: str) -> DataFrame:
    return coded.select("url", F.coalesce("skill_count", F.lit(0)).cast("int").alias("skill_count"),
                        size_ord_column(), "category_code", "city_code", *skill_flag_columns(), *more)


def class_balance(rows: DataFrame, label: str = "target") -> DataFrame:
    """Class sizes and balanced weights ``n / (classes * rows)``."""
    g = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy()
    n = F.sum("rows").over(whole)
    c = F.count(F.lit(1)).over(whole)
    return g.select(label, "rows", (n / (c * F.col("rows"))).alias("weight")).orderBy(label)


def with_class_weights(rows: DataFrame, label: str = "target",
                       weight_col: str = "weight") -> DataFrame:
    """Attach each row's balanced class weight (the class table is tiny)."""
    w = class_balance(rows, label).select(label, F.col("weight").alias(weight_col))
    return rows.join(F.broadcast(w), label)


def rule_predictions(features: DataFrame, min_skills: int = 4) -> DataFrame:
    """A fixed stand-in predictor: 1 when the posting names at least ``min_skills`` skills."""
    return features.select("url", F.col("target").alias("label"),
                           (F.col("skill_count") >= min_skills).cast("int").alias("prediction"))

