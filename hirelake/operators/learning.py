"""In which order to learn skills, so that each one opens the most further postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import ratio_half_up
from hirelake.operators.marts import distinct_postings
from hirelake.sources.storage import shared_root


def skill_sets(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """(position_category, skills, postings): how many postings require exactly these skills."""
    skills = (job_skill.filter("skill_name IS NOT NULL").select("posting_id", "skill_name").distinct()
              .groupBy("posting_id").agg(F.array_sort(F.collect_list("skill_name")).alias("skills")))
    postings = distinct_postings(job_posting, "position_category")
    return (postings.join(skills, postings["id"] == skills["posting_id"])
            .groupBy("position_category", "skills").agg(F.count(F.lit(1)).alias("postings")))


def next_skills(sets: DataFrame, learned: DataFrame) -> DataFrame:
    """The best next skill of each role category that still has closed postings.

    A skill ``opens`` the postings that lack nothing else.  The most wins, then the
    skill that most closed postings require, then the first in code-point order.
    """
    known = F.coalesce("learned", F.array().cast("array<string>"))
    closed = (sets.join(learned, sets["position_category"].eqNullSafe(learned["category"]), "left")
              .select("position_category", "postings", F.array_except("skills", known).alias("missing")))
    offers = (closed.select("position_category", "postings", (F.size("missing") == 1).alias("last"),
                            F.explode("missing").alias("skill_name"))
              .groupBy("position_category", "skill_name")
              .agg(F.sum(F.when(F.col("last"), F.col("postings")).otherwise(0)).alias("opens"),
                   F.sum("postings").alias("required")))
    best = F.min(F.struct(-F.col("opens"), -F.col("required"), "skill_name", "opens"))
    return (offers.groupBy("position_category").agg(best.alias("best"))
            .select("position_category", "best.skill_name", "best.opens"))


def skill_learning_path(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """One row per role category and step, until all its postings are open.

    Postings are first counted by their set of skills.  Each step is one job over
    those counts for all categories at once; only the chosen skills, one for each
    category, return to the driver.  There are as many steps as a category has skills.
    """
    spark = job_posting.sparkSession
    shared_root(spark)
    sets = skill_sets(job_posting, job_skill).checkpoint()
    learned: dict[str | None, list[str]] = {}
    steps = []
    while chosen := next_skills(sets, spark.createDataFrame(
            list(learned.items()), "category string, learned array<string>")).collect():
        for category, skill, opened in chosen:
            learned.setdefault(category, []).append(skill)
            steps.append((category, len(learned[category]), skill, opened))

    path = spark.createDataFrame(steps, "position_category string, step int, skill_name string, opened long")
    category = Window.partitionBy("position_category")
    return (path.withColumn("open_postings", F.sum("opened").over(category.orderBy("step")))
            .withColumn("all_postings", F.sum("opened").over(category))
            .select("position_category", "step", "skill_name", "opened", "open_postings",
                    ratio_half_up("open_postings", "all_postings").alias("open_pct")))
