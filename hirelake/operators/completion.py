"""Details of stored postings that were missing at their load, taken from pages fetched since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.rules import city_class, employment_class
from hirelake.operators import pages

#: Columns that a page can fill, in the order in which they are reported.
DETAILS = ["city", "duration", "employment_type", "location", "salary"]


def incomplete_postings(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """Distinct postings that lack a detail or have no skill row, with their ``stored_skills``."""
    skills = job_skill.groupBy(F.col("posting_id").alias("id")).agg(
        F.array_sort(F.collect_set("skill_name")).alias("stored_skills"))
    lacking = F.col("stored_skills").isNull()
    for name in DETAILS:
        lacking = lacking | F.col(name).isNull()
    return job_posting.distinct().join(skills, "id", "left").filter(lacking)


def current_pages(detail_page: DataFrame, urls: DataFrame) -> DataFrame:
    """The newest fetch with content of each of these urls, parsed.

    The newest is chosen on narrow columns, so only pages that are needed are parsed.
    """
    filled = detail_page.filter((F.col("http_status") == 200) & (F.length("html") > 0))
    newest = (filled.select("url", "fetched_at", "fetch_id").join(urls.select("url").distinct(), "url", "left_semi")
              .groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("newest")).select("newest.fetch_id"))
    return pages.parsed_details(filled.join(newest, "fetch_id", "left_semi")).drop("run_id", "skill_count")


def completed_details(incomplete: DataFrame, current: DataFrame) -> DataFrame:
    """``incomplete`` postings that their current page completes.

    ``filled`` names the completed columns, which hold their new values; ``skills``
    lists all skills afterwards.  Stored values, empty texts included, stay.
    """
    page = current.select("url", F.struct(*[c for c in current.columns if c != "url"]).alias("page"))
    new = {"city": city_class(F.coalesce("page.location", "page.text_head")),
           "employment_type": employment_class(F.coalesce("page.employment_field", "position"))}
    new |= {name: F.col(f"page.{name}") for name in DETAILS if name not in new}
    fills = {name: F.col(name).isNull() & value.isNotNull() for name, value in new.items()}
    fills["skills"] = F.col("stored_skills").isNull() & (F.size("page.skills") > 0)
    filled = F.array_compact(F.array(*[F.when(fills[name], F.lit(name)) for name in sorted(fills)]))
    skills = F.when(fills["skills"], F.array_sort("page.skills")).otherwise(
        F.coalesce("stored_skills", F.array().cast("array<string>")))
    return (incomplete.join(page, "url")
            .withColumns({"filled": filled, "skills": skills, "fetch_id": F.col("page.fetch_id"),
                          "skill_count": F.when(fills["skills"], F.size("page.skills")).otherwise(F.col("skill_count")),
                          **{name: F.coalesce(name, value) for name, value in new.items()}})
            .filter(F.size("filled") > 0).drop("page", "stored_skills"))


def with_completed(job_posting: DataFrame, completed: DataFrame) -> DataFrame:
    """All distinct postings, the completed ones in their new form."""
    rest = job_posting.distinct().join(completed.select("id"), "id", "left_anti")
    return rest.unionByName(completed.select(*job_posting.columns))
