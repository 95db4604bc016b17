"""Versions, reposts, learning paths, salaries and panels on made-up postings, worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import chain

import pytest
from pyspark.sql import functions as F

from hirelake.operators import exports, history, learning, salaries
from hirelake.plans import load, reports
from hirelake.sources.tables import SCHEMAS, Tables
from support import data_dir, rows_of

DAY = [datetime(2026, 1, 1) + timedelta(days=i) for i in range(20)]


def exported(run, company="가상회사", salary=None, url="http://x/1", size="스타트업", category="기타"):
    return (run, DAY[run], company, "분석가", "신입", None, "서울", None, salary, "SQL, Python", 2, size, category, url)


def test_posting_history(spark):
    rows = [exported(1), exported(1), exported(2, company=" 가상회사\t"), exported(3, salary="월 1원"),
            exported(4, size=None, category=None), exported(5), exported(3, url="http://x/1 ")]
    export = spark.createDataFrame(rows, SCHEMAS["posting_export"])
    versions = history.posting_history(exports.clean_exports(export, clean_url=False))
    got = rows_of(versions.orderBy("url", "version")
                  .select("url", "version", "valid_from", "valid_to", "runs", "changed", "salary"))
    assert got == [("http://x/1", 1, DAY[1], DAY[3], 2, (), None),
                   ("http://x/1", 2, DAY[3], DAY[5], 1, ("salary",), "월 1원"),
                   ("http://x/1", 3, DAY[5], None, 1, ("salary",), None),
                   ("http://x/1 ", 1, DAY[3], None, 1, (), None)]


def posting(number, company=1, title="분석가", url=None, category="기타", salary=None):
    return (number, company, 1, title, category, None, None, None, None, salary, 0, url or f"u{number}", DAY[0])


def test_repost_lags(spark):
    postings = spark.createDataFrame([posting(1), posting(2, title="분석가 "), posting(3), posting(4, company=2),
                                      posting(5, url="u3"), posting(6), posting(7)], SCHEMAS["job_posting"])
    half = timedelta(hours=12)
    # u2 starts when u1 ends, so it is no repost; u3 follows u2 after 1.5 days; u6 runs beside u3; u7 is not listed.
    seen = [("u1", DAY[0], DAY[2]), ("u2", DAY[2], DAY[4]), ("u3", DAY[5] + half, DAY[9]), ("u4", DAY[15], DAY[15]),
            ("u6", DAY[6], DAY[8])]
    lifecycle = spark.createDataFrame(seen, "url string, first_seen timestamp_ntz, last_seen timestamp_ntz")
    assert rows_of(history.repost_lags(postings, lifecycle)) == [(1, 2, 1.5, 1.75, 2.0)]


def greedy(required):
    """The learning path of one category by trying every skill at every step."""
    path, known = [], set()
    while closed := [s for s in required if not s <= known]:
        def rank(skill):
            return (-sum(s <= known | {skill} for s in closed), -sum(skill in s for s in closed), skill)
        best = min(set(chain(*closed)) - known, key=rank)
        known.add(best)
        path.append((len(path) + 1, best, sum(s <= known for s in closed)))
    return path


def test_learning_path_equals_trying_every_skill(spark):
    t = Tables(spark, data_dir("odd"))
    path = learning.skill_learning_path(t.job_posting, t.job_skill)
    required = {}
    pairs = (t.job_posting.select(F.col("id").alias("posting_id"), "position_category").distinct()
             .join(t.job_skill.select("posting_id", "skill_name"), "posting_id"))
    for number, category, skill in pairs.collect():
        required.setdefault(category, {}).setdefault(number, set()).add(skill)
    got = {}
    for r in path.orderBy("step").collect():
        got.setdefault(r.position_category, []).append((r.step, r.skill_name, r.opened))
    assert got == {category: greedy(list(sets.values())) for category, sets in required.items()}
    assert {r.m for r in path.groupBy("position_category").agg(F.max("open_pct").alias("m")).collect()} == {100.0}


@pytest.mark.parametrize("text,won", [
    ("연봉 3,600만원", 36_000_000), ("월 2,500,000원", 30_000_000), ("시급 10,000원", 25_080_000),
    ("연봉 4,200만원 이상 (경력에 따라 협의)", 42_000_000), ("협의", None), (None, None), ("연봉 ,원", None)])
def test_yearly_pay(spark, text, won):
    row = spark.createDataFrame([(text,)], "salary string").select(salaries.yearly_pay("salary")).first()
    assert row[0] == won


@pytest.mark.parametrize("text,low,high", [
    ("연봉 3,600~4,200만원", 36_000_000, 42_000_000), ("연봉 3,000만원 ~ 연봉 4,000만원", 30_000_000, 40_000_000),
    ("월 2,500,000원 - 3,000,000원", 30_000_000, 36_000_000), ("연봉 8,000만원~1억 2,000만원", 80_000_000, 120_000_000),
    ("연봉 1~2억원", 100_000_000, 200_000_000), ("연봉 3,600만원 (수습 월 200~250만원)", 36_000_000, 36_000_000)])
def test_both_ends_of_a_pay_range(spark, text, low, high):
    row = spark.createDataFrame([(text,)], "salary string").select(
        salaries.yearly_pay("salary"), salaries.yearly_pay("salary", upper=True)).first()
    assert tuple(row) == (low, high)


def test_salary_levels_use_both_ends(spark):
    # Made-up postings of one company.
    t = Tables(spark, data_dir("sf0.01"))
    company = spark.createDataFrame([(1, "A", "대기업", None)], t.company.schema)
    rows = [(i, 1, 1, "p", "기타", None, None, None, None, pay, 0, f"u{i}", None)
            for i, pay in enumerate(["연봉 3,000~5,000만원", "연봉 3,000~5,000만원", "연봉 3,500만원"])]
    row = salaries.salary_levels(spark.createDataFrame(rows, t.job_posting.schema), company).first()
    assert (row.lowest, row.median, row.highest) == (30_000_000, 40_000_000, 50_000_000)


def test_salary_levels_count_every_posting(spark):
    t = Tables(spark, data_dir("sf0.01"))
    levels = reports.salary_levels(spark, data_dir("sf0.01")).collect()
    joined = t.job_posting.distinct().join(t.company.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    assert sum(r.postings for r in levels) == joined.count()
    assert 0 < sum(r.with_amount for r in levels) < sum(r.postings for r in levels)


def test_dashboard_panels_equal_their_reports(spark):
    root = data_dir("odd")
    panels = {}
    for r in reports.dashboard_refresh(spark, root).orderBy("panel", "item_order").collect():
        panels.setdefault(r.panel, []).append((r.item_order, r.label, r.value))
    kpis = reports.market_kpis(spark, root).first().asDict()
    assert panels["kpi"] == [(i, k, v) for i, (k, v) in enumerate(kpis.items(), 1)]
    board = reports.skill_leaderboard(spark, root).collect()
    assert panels["skills"] == [(r.board_rank, r.skill_name, r.posting_count) for r in board]
    top = reports.top_companies(spark, root, 15).orderBy("company_rank").collect()
    assert panels["companies"] == [(r.company_rank, r.company_name, r.postings) for r in top]
    assert [label for _, label, _ in panels["languages"]] == ["Python", "SQL", "R", "TensorFlow", "PyTorch"]
    for name in ("city", "employment_type", "company_size", "position_category"):
        shares = reports.distribution(spark, root).filter(F.col("dimension") == name).collect()
        items = sorted(((r.value or "기타(미표기)", r.postings) for r in shares), key=lambda x: (-x[1], x[0]))
        assert panels[name] == [(i, *item) for i, item in enumerate(items, 1)]


def test_catalog_views_ignore_temporary_ones(spark):
    root = data_dir("sf0.001")
    expected = {r.view_name: r.row_count for r in load.publish_mart_views(spark, root).collect()}
    spark.range(3).createOrReplaceTempView("company")
    try:
        for _ in range(2):
            rows = load.catalog_mart_views(spark, root, "published_marts").collect()
            assert {r.view_name: r.row_count for r in rows} == expected
        before = spark.table("published_marts.mart_skill_demand").count()
        added = spark.createDataFrame([(-1, 1, "made-up skill")], SCHEMAS["job_skill"])
        added.write.insertInto("published_marts.job_skill")
        assert spark.newSession().table("published_marts.mart_skill_demand").count() == before + 1
        again = {r.view_name: r.row_count for r in load.catalog_mart_views(spark, root, "published_marts").collect()}
        assert again["mart_skill_demand"] == before + 1  # publishing keeps the rows added since
        files = spark.table("published_marts.job_skill").inputFiles()
        assert files and all("/published_marts.db/" in f for f in files)
    finally:
        spark.catalog.dropTempView("company")
