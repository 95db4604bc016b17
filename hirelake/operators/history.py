"""Postings over time: the versions that exports saw, and the gaps before reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import collapse_ws
from hirelake.operators.marts import distinct_postings

#: Columns whose change starts another version of a posting, in output order.
VERSIONED = ["company", "position", "employment_type", "location", "city", "duration", "salary",
             "skills", "skill_count", "company_size", "position_category"]


def posting_history(cleaned: DataFrame) -> DataFrame:
    """One row per url and version: its values, its period, its runs and what changed.

    Exports of a url are read in order of export time and run.  Each that differs
    from the one before starts a version, which lasts until the next one begins;
    the newest has no end.  Rows without company size and role category come from
    postings whose page was not fetched and are left out.

    All steps work by url, so the rows are shuffled once.
    """
    seen = cleaned.filter(F.col("company_size").isNotNull() | F.col("position_category").isNotNull())
    in_time = Window.partitionBy("url").orderBy("exported_at", "run_id")
    before = F.lag(F.struct(*VERSIONED)).over(in_time)
    changed = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(VERSIONED)]),
        lambda c: c.isNotNull())
    compared = (seen.withColumn("before", before).withColumn("changed", F.when(
        F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed)))
    starts = F.col("before").isNull() | (F.size("changed") > 0)
    numbered = compared.withColumn("version", F.sum(starts.cast("int")).over(in_time).cast("int"))

    first = F.min_by(F.struct("changed", *VERSIONED), F.struct("exported_at", "run_id"))
    versions = numbered.groupBy("url", "version").agg(
        F.min("exported_at").alias("valid_from"), F.count(F.lit(1)).alias("runs"), first.alias("v"))
    next_from = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select("url", "version", "valid_from", next_from.alias("valid_to"), "runs", "v.*")


def repost_lags(job_posting: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per company, days between a posting's last listing and its repost under a new url.

    Urls with the same company and title belong together.  A url is a repost if
    another one was last listed before it first was; the latest such listing
    counts.  Both kinds of moments are put in one order of time, so that a running
    maximum finds it and no pairs of urls are formed.
    """
    titled = (distinct_postings(job_posting, "company_id", "position", "url")
              .select("company_id", collapse_ws("position").alias("title"), "url").distinct())
    listed = titled.join(lifecycle.select("url", "first_seen", "last_seen"), "url")
    moments = listed.select("company_id", "title", F.explode(F.array(
        F.struct(F.col("first_seen").alias("at"), F.lit(0).alias("ends")),
        F.struct(F.col("last_seen").alias("at"), F.lit(1).alias("ends")))).alias("m"))
    # At equal times first listings come first, so only earlier ends lie before them.
    earlier = (Window.partitionBy("company_id", "title").orderBy("m.at", "m.ends")
               .rowsBetween(Window.unboundedPreceding, -1))
    ended = F.max(F.when(F.col("m.ends") == 1, F.col("m.at"))).over(earlier)
    reposts = (moments.withColumn("ended", ended)
               .filter((F.col("m.ends") == 0) & F.col("ended").isNotNull())
               .select("company_id", (F.timestamp_diff("MICROSECOND", F.col("ended"), F.col("m.at"))
                                      / 86_400_000_000).alias("days")))
    return reposts.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("reposts"), F.min("days").alias("min_lag_days"),
        F.avg("days").alias("avg_lag_days"), F.max("days").alias("max_lag_days"))
