"""Whole jobs over a made-up job board of three crawl runs, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hirelake.plans import load, pages
from hirelake.sources import csv as export_csv
from hirelake.sources.tables import SCHEMAS
from support import rows_of

SITE = "https://jobs.example.com/archives"
DAY = {1: datetime(2026, 1, 2), 2: datetime(2026, 1, 1), 3: datetime(2026, 1, 3)}


def listing(*numbers: str) -> str:
    return "".join(f'<a href="/archives/{n}">가상회사{n[0]}｜데이터 분석가 신입</a>' for n in numbers)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Run 2 came first, then run 1, then run 3, whose only page was throttled.  Run 1 is loaded already."""
    body = '<div class="entry-content">고용형태: 신입\n자격요건: {}</div>'
    tables = {
        "listing_page": [(1, 2, 1, "u", DAY[2], 200, listing("1", "2")),
                         (2, 1, 1, "u", DAY[1], 200, listing("2", "3", "2#comment-5")),
                         (3, 3, 1, "u", DAY[3], 429, None)],
        "detail_page": [(1, 2, f"{SITE}/1", DAY[2], 200, body.format("SQL, Python")),
                        (2, 2, f"{SITE}/2", DAY[2], 200, body.format("Tableau"))],
        "company": [(1, "가상회사2", "스타트업", DAY[1])],
        "crawl_log": [(1, DAY[1], "u", 1, 1, "success", None)],
        "job_posting": [(1, 1, 1, "데이터 분석가 신입", "데이터분석가", "신입", "서울", None, None, None, 1,
                         f"{SITE}/2", DAY[1])],
        "job_skill": [(1, 1, "SQL")],
        "posting_export": [],
    }
    root = str(tmp_path_factory.mktemp("site"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_posting_lifecycle(spark, site):
    assert sorted(rows_of(pages.posting_lifecycle(spark, site))) == [
        (f"{SITE}/1", 2, 2, DAY[2], DAY[2], 1),
        (f"{SITE}/2", 2, 1, DAY[2], DAY[1], 2),
        (f"{SITE}/2#comment-5", 1, 1, DAY[1], DAY[1], 1),
        (f"{SITE}/3", 1, 1, DAY[1], DAY[1], 1)]


def test_new_postings_per_run(spark, site):
    assert sorted(rows_of(pages.new_postings_per_run(spark, site))) == [
        (1, DAY[1], 3, 2), (2, DAY[2], 2, 2), (3, DAY[3], 0, 0)]


def test_fragment_duplicate_links(spark, site):
    assert rows_of(pages.fragment_duplicate_links(spark, site)) == [
        (1, f"{SITE}/2", 2, (f"{SITE}/2", f"{SITE}/2#comment-5"))]


def test_refresh_loads_new_runs_once(spark, site, tmp_path):
    warehouse = load.Warehouse(spark, str(tmp_path), site)
    for _ in range(2):  # the second refresh finds nothing to do
        skills = load.end_to_end_refresh(spark, site, warehouse)
        # Posting 2 was there before and keeps its row and its skill; posting 1 is new.
        assert sorted(rows_of(skills)) == [("Python", 1, 50.0, 2), ("SQL", 2, 100.0, 1)]
        tables = warehouse.tables()
        assert sorted(r.url for r in tables["job_posting"].collect()) == [f"{SITE}/1", f"{SITE}/2"]
        assert sorted((r.id, r.status) for r in tables["crawl_log"].filter("id <> 2").collect()) == [
            (1, "success"), (3, "failed")]


def test_catalog_views_outlive_the_session(spark, site):
    spark.sql("CREATE DATABASE IF NOT EXISTS hiring")
    spark.range(1).createOrReplaceTempView("company")  # a user's own view stays as it is
    counts = {r.view_name: r.row_count for r in load.publish_mart_views(spark, site, "hiring").collect()}
    assert counts["hiring.mart_skill_demand"] == counts["hiring.mart_entry_level_postings"] == 1
    assert spark.table("company").columns == ["id"]
    later = spark.newSession()
    assert rows_of(later.table("hiring.mart_skill_demand")) == [("SQL", 1, 100.0, 1)]
    spark.catalog.dropTempView("company")


def test_plain_csv_file_takes_run_and_time(spark, tmp_path):
    header = export_csv.BOM + ",".join(title for _, title in export_csv.EXPORT_COLUMNS)
    row = f'가상회사,"분석가, 신입",신입,서울 중구,서울,,,"Python, SQL",2,스타트업,데이터분석가,{SITE}/1'
    (tmp_path / "jobs.csv").write_text(f"{header}\n{row}\n", encoding="utf-8")
    rows = export_csv.read_export_csv(spark, f"{tmp_path}/jobs.csv", run_id=7, exported_at=DAY[1])
    assert rows.columns == SCHEMAS["posting_export"].names
    assert rows_of(rows) == [(7, DAY[1], "가상회사", "분석가, 신입", "신입", "서울 중구", "서울", None, None,
                              "Python, SQL", 2, "스타트업", "데이터분석가", f"{SITE}/1")]
    assert rows.filter(F.col("duration").isNull()).count() == 1
