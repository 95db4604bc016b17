"""Crawler exports: cleaning, validation, latest state and per-run summaries.

An export holds one row per posting per crawl run.  Cleaning trims every
string of Unicode white space, turns empty strings into NULL, puts company
names in NFC and splits the joined skill string into a list.  Rows of one
(run, url) are copies of each other, so de-duplication is keyed on that pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.rules import (CITIES, COMPANY_SIZES, DEFAULT_COMPANY_SIZE,
                                      EMPLOYMENT_TYPES, POSITION_CATEGORIES, company_size_class,
                                      position_category_class)
from hirelake.functions.text import blank_as_null, mean_half_up, ratio_half_up, strip_ws
from hirelake.functions.unicode import name_key, nfc

TEXT_COLUMNS = ["company", "position", "employment_type", "location", "city", "duration",
                "salary", "company_size", "position_category", "url"]
CLEAN_COLUMNS = ["run_id", "company", "position", "employment_type", "location", "city",
                 "duration", "salary", "skills", "skill_count", "company_size",
                 "position_category", "url"]
SKILL_SEPARATOR = ", "

# Validity rules, checked in this order; the first failing one is reported.
VALIDITY_RULES = [
    ("url_not_http", lambda: ~F.coalesce(F.col("url").startswith("http"), F.lit(False))),
    ("employment_type_domain", lambda: _outside("employment_type", EMPLOYMENT_TYPES)),
    ("city_domain", lambda: _outside("city", CITIES)),
    ("company_size_domain", lambda: _outside("company_size", COMPANY_SIZES)),
    ("position_category_domain", lambda: _outside("position_category", POSITION_CATEGORIES)),
]


def _outside(c: str, domain: list[str]):
    return F.col(c).isNotNull() & ~F.col(c).isin(domain)


def split_skills(joined) -> F.Column:
    """Split a joined skill string into stripped, non-empty items, order kept."""
    trimmed = strip_ws(joined)
    items = F.transform(F.split(trimmed, SKILL_SEPARATOR), lambda x: strip_ws(x))
    return F.when(joined.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(items, lambda x: x != ""))


def clean_exports(export: DataFrame, clean_url: bool = True) -> DataFrame:
    """Cleaned export rows, each (run, url) once; keeps ``exported_at``.

    Without ``clean_url``, urls stay as they are stored.
    """
    stored = [] if clean_url else ["url"]
    cleaned = export.select(
        "run_id", "exported_at",
        *[F.col(c) if c in stored else blank_as_null(c).alias(c) for c in TEXT_COLUMNS],
        split_skills(F.col("skills")).alias("skills"), "skill_count")
    # An export repeats whole rows only, so any row of a (run, url) will do; and unlike a
    # distinct over all columns, columns that nobody uses are never read.
    once = cleaned.groupBy("run_id", "url").agg(
        *[F.first(c).alias(c) for c in cleaned.columns if c not in ("run_id", "url")])
    return nfc_column(once.select(*cleaned.columns), "company")


def nfc_column(df: DataFrame, column: str) -> DataFrame:
    """Put ``column`` in Unicode NFC, running the Python normaliser on distinct values only.

    The distinct values (company names: a small set next to the rows) are
    normalised once and joined back; AQE broadcasts them when they are small.
    """
    values = df.select(F.col(column).alias("_raw")).filter(F.col("_raw").isNotNull()).distinct()
    mapped = values.withColumn("_nfc", nfc(F.col("_raw")))
    joined = df.join(mapped, df[column] == mapped["_raw"], "left")
    return joined.withColumn(column, F.col("_nfc")).drop("_raw", "_nfc").select(*df.columns)


def failed_rule() -> F.Column:
    """The first validity rule that a cleaned row fails, else NULL."""
    failed = F.lit(None).cast("string")
    for name, rule in reversed(VALIDITY_RULES):
        failed = F.when(rule(), F.lit(name)).otherwise(failed)
    return failed


def validate_exports(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned rows into valid rows and rows set aside with their failed rule."""
    tagged = cleaned.withColumn("failed_rule", failed_rule())
    valid = tagged.filter(F.col("failed_rule").isNull()).select(*CLEAN_COLUMNS)
    rejected = tagged.filter(F.col("failed_rule").isNotNull())
    return valid, rejected


def read_postings(export: DataFrame) -> DataFrame:
    """Typed, cleaned, valid postings from an export table."""
    valid, _ = validate_exports(clean_exports(export))
    return valid


def latest_posting_values(cleaned: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """One row per url with the ``columns`` of its latest run (greatest exported_at, run_id)."""
    latest = F.max_by(F.struct(*columns), F.struct("exported_at", "run_id"))
    g = cleaned.groupBy("url").agg(latest.alias("r"),
                                   F.count_distinct("run_id").alias("runs_seen"),
                                   F.min("exported_at").alias("first_exported_at"))
    return g.select("url", *[F.col(f"r.{c}").alias(c) for c in columns if c != "url"],
                    "runs_seen", "first_exported_at")


def first_posting_values(cleaned: DataFrame) -> DataFrame:
    """One row per url with the values of its earliest run (least exported_at, run_id)."""
    first = F.min_by(F.struct(*CLEAN_COLUMNS, "exported_at"), F.struct("exported_at", "run_id"))
    g = cleaned.groupBy("url").agg(first.alias("r"))
    return g.select("url", *[F.col(f"r.{c}").alias(c)
                             for c in CLEAN_COLUMNS + ["exported_at"] if c != "url"])


def company_dimension(cleaned: DataFrame, default_size: str = DEFAULT_COMPANY_SIZE) -> DataFrame:
    """One row per cleaned company name with its first known size.

    Rows are ordered by exported_at, run_id, url; the size is the first
    non-NULL one in that order, else the default.
    """
    rows = cleaned.filter(F.col("company").isNotNull())
    order = F.struct("exported_at", "run_id", "url")
    sized = F.when(F.col("company_size").isNotNull(),
                   F.struct("exported_at", "run_id", "url", "company_size"))
    g = rows.groupBy("company").agg(
        F.min(sized).alias("_sized"),
        F.min_by("run_id", order).alias("first_run_id"),
        F.count_distinct("url").alias("postings"))
    return g.select(F.col("company").alias("company_name"),
                    F.coalesce(F.col("_sized.company_size"), F.lit(default_size))
                     .alias("company_size"),
                    "first_run_id", "postings")


def skill_bridge(cleaned: DataFrame) -> DataFrame:
    """One row per distinct (url, skill) of each url's earliest-run skill list."""
    first = cleaned.groupBy("url").agg(
        F.min_by("skills", F.struct("exported_at", "run_id")).alias("skills"))
    return (first.select("url", F.explode(F.array_distinct("skills")).alias("skill_name"))
                 .distinct())


TOP_VALUE_LIMITS = [("employment_type", 5), ("city", 5), ("company_size", 4),
                    ("position_category", 5)]


def top_values(cleaned: DataFrame, limits=None) -> DataFrame:
    """Per run and column, the commonest non-NULL values (ties by value)."""
    limits = limits or TOP_VALUE_LIMITS
    stacked = cleaned.select("run_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 F.lit(k).alias("k")) for c, k in limits])).alias("kv"))
    g = (stacked.select("run_id", "kv.*").filter(F.col("value").isNotNull())
                .groupBy("run_id", "column_name", "value", "k")
                .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("run_id", "column_name").orderBy(F.desc("rows"), "value")
    return (g.withColumn("value_rank", F.row_number().over(w))
             .filter(F.col("value_rank") <= F.col("k"))
             .select("run_id", "column_name", "value_rank", "value", "rows")
             .orderBy("run_id", "column_name", "value_rank"))


def top_skill_tokens(export: DataFrame, k: int = 10) -> DataFrame:
    """Per run, the k skills most often listed in the joined skill strings."""
    rows = export.select("run_id", "url", "skills").distinct()
    tokens = rows.select("run_id", F.explode(F.split("skills", SKILL_SEPARATOR)).alias("t"))
    tokens = tokens.select("run_id", strip_ws("t").alias("token")).filter(F.col("token") != "")
    g = tokens.groupBy("run_id", "token").agg(F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("run_id").orderBy(F.desc("mentions"), "token")
    return (g.withColumn("token_rank", F.row_number().over(w)).filter(F.col("token_rank") <= k)
             .select("run_id", "token", "token_rank", "mentions")
             .orderBy("run_id", "token_rank"))


def collection_summary(cleaned: DataFrame) -> DataFrame:
    """Per run: postings, postings with a salary and their share, mean skill count."""
    g = cleaned.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary").alias("with_salary"),
        F.sum(F.coalesce("skill_count", F.lit(0))).alias("_skills"))
    return g.select("run_id", "postings", "with_salary",
                    ratio_half_up("with_salary", "postings").alias("salary_pct"),
                    mean_half_up("_skills", "postings").alias("avg_skills")).orderBy("run_id")


def reclassify_export(cleaned: DataFrame) -> DataFrame:
    """Rows whose stored size or category disagrees with the rules applied again."""
    rows = cleaned.filter(F.col("company_size").isNotNull()
                          | F.col("position_category").isNotNull())
    out = rows.select("run_id", "url",
                      F.col("company_size").alias("stored_size"),
                      company_size_class("company").alias("rule_size"),
                      F.col("position_category").alias("stored_category"),
                      position_category_class("position").alias("rule_category"))
    differs = (~F.col("stored_size").eqNullSafe(F.col("rule_size"))
               | ~F.col("stored_category").eqNullSafe(F.col("rule_category")))
    return out.filter(differs).orderBy("run_id", "url")


def company_name_matching(export: DataFrame, company: DataFrame) -> DataFrame:
    """Match raw export company names to the company master, exactly or normalised."""
    raw = export.select(F.col("company").alias("raw_name")).distinct()
    raw = raw.withColumn("_key", name_key(F.col("raw_name")))
    master = company.select("id", "company_name").withColumn("_key", name_key("company_name"))
    exact = (master.groupBy(F.col("company_name").alias("raw_name"))
                   .agg(F.min("id").alias("_exact_id")))
    by_key = master.groupBy("_key").agg(F.min("id").alias("_norm_id"),
                                        F.count(F.lit(1)).alias("candidates"))
    j = raw.join(exact, "raw_name", "left").join(by_key, "_key", "left")
    kind = (F.when(F.col("_exact_id").isNotNull(), F.lit("exact"))
             .when(F.col("_norm_id").isNotNull(), F.lit("normalized"))
             .otherwise(F.lit("none")))
    return j.select("raw_name", kind.alias("match_kind"),
                    F.coalesce("_exact_id", "_norm_id").alias("company_id"),
                    F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))


def column_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column in table order, the number and rate of missing values.

    One aggregation pass over the table; NULL is missing, and so is the empty
    string for string columns (white space alone is a value).
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        miss = c.isNull() | (c == "") if f.dataType.simpleString() == "string" else c.isNull()
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    one = df.agg(*aggs)
    stacked = one.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("column_position"), F.lit(f.name).alias("column_name"),
                 F.col(f"_m{i}").alias("missing")) for i, f in enumerate(fields)])).alias("c"))
    return stacked.select(
        "c.column_position", "c.column_name", F.col("_rows").alias("rows"), "c.missing",
        F.when(F.col("_rows") > 0, F.col("c.missing") / F.col("_rows")).alias("missing_rate"))
