"""Where postings of a crawl run were lost between listing, fetching, export and storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import strip_ws
from hirelake.operators.pages import ok_pages

STEPS = ("listed", "fetched", "exported")


def posting_key(url: str = "url") -> Column:
    """``url`` without white space around it, fragment and trailing slashes."""
    return F.regexp_replace(F.substring_index(strip_ws(url), "#", 1), "/+$", "")


def traced_postings(links: DataFrame, detail_page: DataFrame, export: DataFrame, job_posting: DataFrame) -> DataFrame:
    """One row per run and posting: whether it was listed, fetched and exported in the run, and is stored.

    All sources are brought to one form and grouped once, so no run or url is
    repeated, however often a source names it.
    """
    sources = zip(STEPS, (links, ok_pages(detail_page), export))
    seen = None
    for step, rows in sources:
        part = rows.select("run_id", posting_key().alias("url"), F.lit(step).alias("step"))
        seen = part if seen is None else seen.unionByName(part)
    traced = seen.groupBy("run_id", "url").agg(*[F.bool_or(F.col("step") == step).alias(step) for step in STEPS])
    stored = job_posting.select(posting_key().alias("url")).distinct().withColumn("stored", F.lit(True))
    return traced.join(stored, "url", "left").withColumn("stored", F.coalesce("stored", F.lit(False)))


def lost() -> Column:
    """Whether a listed posting is neither exported nor stored."""
    return F.col("listed") & ~F.col("exported") & ~F.col("stored")


def reconciled_runs(traced: DataFrame, runs: DataFrame, crawl_log: DataFrame) -> DataFrame:
    """Per run of ``runs`` or the log: listed, fetched, exported, stored, lost, unlisted and logged_rows.

    ``fetched``, ``exported`` and ``stored`` count listed postings; ``unlisted`` those fetched
    or exported in the run without being listed in it.
    """
    listed = F.col("listed")
    counts = traced.groupBy("run_id").agg(
        F.count_if(listed).alias("listed"), F.count_if(listed & F.col("fetched")).alias("fetched"),
        F.count_if(listed & F.col("exported")).alias("exported"), F.count_if(listed & F.col("stored")).alias("stored"),
        F.count_if(lost()).alias("lost"), F.count_if(~listed).alias("unlisted"))
    log = crawl_log.select(F.col("id").alias("run_id"), "total_rows").distinct()
    every = runs.select("run_id").unionByName(log.select("run_id")).distinct()
    numbers = [c for c in counts.columns if c != "run_id"]
    return (every.join(counts, "run_id", "left").fillna(0, numbers).join(log, "run_id", "left")
            .select("run_id", *numbers, F.col("total_rows").alias("logged_rows")))
