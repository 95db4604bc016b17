"""Jobs over stored crawl pages: link discovery, page text, fields, skills, postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import exports, history, keywords, pages, reconciliation
from hirelake.sources import csv as export_csv
from hirelake.sources.storage import new_work_dir
from hirelake.sources.tables import Tables
from hirelake.streaming.jobs import stream_current_postings


def _anchors(spark: SparkSession, root: str) -> DataFrame:
    return pages.posting_anchors(Tables(spark, root).listing_page)


def collect_posting_links(spark: SparkSession, root: str) -> DataFrame:
    return pages.posting_links(_anchors(spark, root)).orderBy("run_id", "link_order")


def link_rejection_report(spark: SparkSession, root: str) -> DataFrame:
    return pages.link_rejections(_anchors(spark, root))


def fragment_duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    return pages.fragment_duplicates(pages.kept_links(_anchors(spark, root)))


def unfetched_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pages.unfetched_links(pages.kept_links(_anchors(spark, root)), t.detail_page)


def posting_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    links = pages.kept_links(_anchors(spark, root))
    return pages.posting_lifecycle(links, pages.run_times(t.listing_page))


def posting_repost_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the days between a posting's last listing and its repost."""
    return history.repost_lags(Tables(spark, root).job_posting, posting_lifecycle(spark, root))


def new_postings_per_run(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    links = pages.kept_links(_anchors(spark, root))
    runs = pages.run_times(t.listing_page)
    return pages.new_postings_per_run(links, runs, pages.posting_lifecycle(links, runs))


def run_reconciliation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How many postings of each crawl run reached every step, and how many were lost.

    The lost ones are written with their run and url to ``<out_dir>/lost``.
    """
    t = Tables(spark, root)
    out_dir = out_dir or new_work_dir(spark, "run_reconciliation")
    reconciliation.traced_postings(pages.kept_links(_anchors(spark, root)), t.detail_page, t.posting_export,
                                   t.job_posting).write.parquet(f"{out_dir}/traced")
    traced = spark.read.parquet(f"{out_dir}/traced")
    traced.filter(reconciliation.lost()).select("run_id", "url").write.parquet(f"{out_dir}/lost")
    runs = t.listing_page.select("run_id").unionByName(t.detail_page.select("run_id")).unionByName(
        t.posting_export.select("run_id"))
    return reconciliation.reconciled_runs(traced, runs, t.crawl_log)


def detail_main_text(spark: SparkSession, root: str) -> DataFrame:
    return pages.main_texts(Tables(spark, root).detail_page)


def extract_labelled_fields(spark: SparkSession, root: str) -> DataFrame:
    texts = pages.main_texts(Tables(spark, root).detail_page)
    return pages.labelled_fields(texts).select("fetch_id", "employment_field", "location",
                                               "duration", "salary")


def tag_skills(spark: SparkSession, root: str) -> DataFrame:
    texts = pages.main_texts(Tables(spark, root).detail_page)
    return pages.with_skills(texts).select("fetch_id", "skills", "skill_count")


def crawl_postings(listing_page: DataFrame, detail_page: DataFrame) -> DataFrame:
    """Flat posting records of every crawl run found in the page tables."""
    links = pages.kept_links(pages.posting_anchors(listing_page))
    return pages.build_postings(links, detail_page)


def run_summaries(postings: DataFrame) -> dict[str, DataFrame]:
    """The crawler's closing report per run, computed from its posting records."""
    joined = postings.withColumn("skills", F.array_join("skills", export_csv.SKILL_SEPARATOR))
    return {
        "collection_summary": exports.collection_summary(postings),
        "top_values": exports.top_values(postings),
        "top_skill_tokens": exports.top_skill_tokens(joined),
    }


def crawl_to_postings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse every run's pages into postings, write one CSV export per run, return the postings.

    The records are written once as Parquet under the work folder and read
    back, so the CSV export and the result share one computation.
    """
    t = Tables(spark, root)
    out_dir = out_dir or new_work_dir(spark, "crawl_to_postings")
    postings = crawl_postings(t.listing_page, t.detail_page)
    postings.write.mode("errorifexists").parquet(f"{out_dir}/postings")
    stored = spark.read.parquet(f"{out_dir}/postings")
    export_csv.write_posting_csv(stored, f"{out_dir}/csv")
    for name, summary in run_summaries(stored).items():
        summary.write.mode("errorifexists").parquet(f"{out_dir}/summary/{name}")
    return stored


def role_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The words that set each role category's stored postings apart, from their current pages."""
    t = Tables(spark, root)
    current = stream_current_postings(spark, root).select("url", "fetch_id")
    texts = pages.main_texts(t.detail_page.join(current.select("fetch_id"), "fetch_id", "left_semi"))
    stored = t.job_posting.groupBy("url").agg(
        F.min_by(F.struct("position_category", "position"), "id").alias("p")).select("url", "p.*")
    return keywords.role_keywords(stored.join(texts, "url"))
