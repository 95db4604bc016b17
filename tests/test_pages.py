"""Link discovery, page text, labelled fields, skills and rules on small made-up pages."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from hirelake.functions import html as page_html
from hirelake.functions.rules import (city_class, company_size_class, employment_class,
                                      employment_input, position_category_class, skill_tags)
from hirelake.operators import exports, pages
from hirelake.plans import pages as page_jobs
from hirelake.sources.tables import DETAIL_PAGE, LISTING_PAGE
from support import data_dir


def listing(spark, rows):
    return spark.createDataFrame(rows, LISTING_PAGE)


# Made-up listing page: every anchor below is invented for the test.
LISTING_HTML = """<html><head><script>var s="<a href='/archives/7'>가짜｜스크립트</a>";</script></head>
<body><!-- <a href="/archives/8">숨김｜공고</a> -->
<a href="/archives/1">가나랩 ｜ Data Analyst</a>
<a href="/archives/2"><img src="/t.jpg"></a>
<a href="/archives/2"><span>LG가상</span>｜<b>ML Engineer｜인턴</b></a>
<a href="/archives/1">다른회사｜다른 직무</a>
<a href="/archives/1#comment-9">가나랩｜Data Analyst</a>
<a href="/archives/3">가｜나</a>
<a href="/about">가나랩｜회사 소개</a>
<a href="//jobs.example.com/archives/4/">다온｜PM 모집</a>
</body></html>"""


def test_links_follow_discovery_rules(spark):
    df = listing(spark, [(1, 10, 1, "u", None, 200, LISTING_HTML),
                         (2, 10, 2, "u", None, 429, None)])
    anchors = pages.posting_anchors(df)
    links = pages.posting_links(anchors).orderBy("link_order").collect()
    got = [(r.link_order, r.url, r.company, r.position) for r in links]
    base = "https://jobs.example.com"
    assert got == [
        (1, f"{base}/archives/1", "가나랩", "Data Analyst"),
        (2, f"{base}/archives/2", "LG가상", "ML Engineer｜인턴"),
        (3, f"{base}/archives/1#comment-9", "가나랩", "Data Analyst"),
        (4, "https://jobs.example.com/archives/4/", "다온", "PM 모집"),
    ]
    outcomes = {(r.outcome, r.anchors) for r in pages.link_rejections(anchors).collect()}
    assert outcomes == {("kept", 4), ("bad_title", 2), ("repeat_url", 1)}


def test_link_order_spans_pages(spark):
    p1 = '<a href="/archives/5">A사｜첫 공고</a><a href="/archives/6">B사｜둘째 공고</a>'
    p2 = '<a href="/archives/5">A사｜첫 공고</a><a href="/archives/9">C사｜셋째 공고</a>'
    df = listing(spark, [(11, 1, 2, "u", None, 200, p2), (10, 1, 1, "u", None, 200, p1)])
    links = pages.posting_links(pages.posting_anchors(df)).orderBy("link_order").collect()
    assert [(r.link_order, r.url[-10:]) for r in links] == [
        (1, "archives/5"), (2, "archives/6"), (3, "archives/9")]


MAIN_CASES = [
    ('<div class="a entry-content"><div>x</div><p>y</p></div><p>z</p>', "x\ny"),
    ('<div class="post-content">first</div><div class="entry-content">second</div>', "first"),
    ("<p>only</p><p>text</p>", "only\ntext"),
    ('<div class="entry-content"></div><p>later</p>', ""),
    ('<div class="entry-content"><script>var a="</p>";</script>t</div>', "t"),
    ('<div class="entry-content">a &amp; b &lt;c&gt;</div>', "a & b <c>"),
    ('<div class="entry-content"><b>open<p>still</p></div><p>out</p>', "open\nstill"),
    ('<div class="entry-content">a<!-- hidden -->b</div>', "a\nb"),
    ("", ""),
]


@pytest.mark.parametrize("html,expected", MAIN_CASES)
def test_main_text(html, expected):
    assert page_html.main_text(html) == expected


FIELD_CASES = [
    ("급여: 협의\n연봉: 4000만원", "salary", "4000만원"),
    ("급여: 협의\n급여: 월 300만원", "salary", None),
    ("급여:\n근무지역: 서울 중구", "salary", "근무지역: 서울 중구"),
    ("급여 ：　월 300만원\r\n", "salary", "월 300만원"),
    ("근무  위치: 판교 오피스", "location", "판교 오피스"),
    ("주소: " + "가" * 130, "location", "가" * 120),
    ("고용형태: 정규직", "employment_field", None),
]


@pytest.mark.parametrize("text,field,expected", FIELD_CASES)
def test_labelled_fields(spark, text, field, expected):
    df = spark.createDataFrame([(text,)], "main_text string")
    assert pages.labelled_fields(df).select(field).first()[0] == expected


def test_employment_uses_title_only_when_field_empty(spark):
    rows = [("정규직", "분석 인턴"), ("정규직 (수습 3개월)", "분석 인턴"), ("", "분석 인턴"),
            ("주 5일 출근", "신입 채용"), (None, "International Sales"),
            (None, "regular staff"), (" 　", "Contract 분석")]
    df = spark.createDataFrame(rows, "field string, title string")
    got = [r[0] for r in df.select(employment_class(employment_input("field", "title"))).collect()]
    assert got == ["정규직", "정규직", "인턴", None, "인턴", None, "계약직"]


def test_field_then_rule(spark):
    df = spark.createDataFrame([("고용형태: 정규직 (수습 3개월)",), ("고용형태: 정규직",)], "main_text string")
    out = pages.labelled_fields(df).select(
        employment_class(F.coalesce("employment_field", F.lit("분석 인턴")))).collect()
    assert [r[0] for r in out] == ["정규직", "인턴"]


def test_city_rules(spark):
    rows = ["판교 또는 서울", "경기도 광주시", "remote", "Remote 근무", None, "", "제주시"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    assert [r[0] for r in df.select(city_class("t")).collect()] == [
        "서울", "경기", "기타", "원격", "기타", "기타", "제주"]


def test_size_and_category_rules(spark):
    names = spark.createDataFrame([("LG가상",), ("lg가상",), ("GS리테일 A",), ("BCG 서울",)], "n string")
    assert [r[0] for r in names.select(company_size_class("n")).collect()] == [
        "대기업", "스타트업", "중견기업", "외국계"]
    titles = ["Data Analytics Engineer", "ML Engineer", "Machine Learning Engineer", "PM 모집",
              "서비스 PM", "UX Research", "영업관리"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert [r[0] for r in df.select(position_category_class("t")).collect()] == [
        "데이터분석가", "데이터사이언티스트", "DE/ML엔지니어", "기획/전략", "기타", "리서치/컨설팅", "기타"]


def test_skill_tags(spark):
    df = spark.createDataFrame([("MySQL, R언어, python",), ("Excellent A/B테스트 A/B 테스트",),
                                ("",), (None,)], "t string")
    got = [r[0] for r in df.select(skill_tags("t")).collect()]
    assert got == [["SQL", "R", "MySQL"], ["A/B 테스트", "A/B테스트", "Excel"], [], []]


def test_unfetched_link_keeps_only_link_fields(spark):
    links = spark.createDataFrame([(1, 1, "https://x/archives/1", "가나랩", "데이터 분석가 신입"),
                                   (1, 2, "https://x/archives/2", "다온", "PM 모집")],
                                  "run_id long, link_order int, url string, company string, position string")
    # Made-up detail pages: one good fetch, one throttled fetch.
    detail = spark.createDataFrame(
        [(1, 1, "https://x/archives/1", None, 200,
          '<div class="entry-content">고용형태: 신입 공채\n근무지역: 서울 강남구\n자격요건: SQL, Python</div>'),
         (2, 1, "https://x/archives/2", None, 429, None)], DETAIL_PAGE)
    out = {r.url: r for r in pages.build_postings(links, detail).collect()}
    a, b = out["https://x/archives/1"], out["https://x/archives/2"]
    assert (a.employment_type, a.city, a.skills, a.skill_count) == ("신입", "서울", ["Python", "SQL"], 2)
    assert (b.employment_type, b.city, b.company_size, b.skills, b.skill_count) == (
        None, None, None, [], 0)
    queue = pages.unfetched_links(links, detail).collect()
    assert [(r.url, r.attempts, r.last_status) for r in queue] == [("https://x/archives/2", 1, 429)]


def test_drop_fragment_merges_comment_links(spark):
    df = listing(spark, [(1, 10, 1, "u", None, 200, LISTING_HTML)])
    links = pages.posting_links(pages.posting_anchors(df, drop_fragment=True)).collect()
    assert [r.url for r in sorted(links, key=lambda r: r.link_order)] == [
        "https://jobs.example.com/archives/1", "https://jobs.example.com/archives/2",
        "https://jobs.example.com/archives/4/"]


def test_crawl_writes_one_csv_per_run_and_summaries(spark):
    out = tempfile.mkdtemp(prefix="crawl-")
    postings = page_jobs.crawl_to_postings(spark, data_dir("sf0.01"), out_dir=out)
    runs = sorted(r.run_id for r in postings.select("run_id").distinct().collect())
    files = sorted(glob.glob(f"{out}/csv/run_id=*/*.csv"))
    assert [int(f.split("run_id=")[1].split("/")[0]) for f in files] == runs
    for f in files:
        with open(f, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == (
                "﻿회사명,직무/포지션,고용형태,근무지역(상세),근무지역(도시),근무기간,급여,요구스킬,스킬수,"
                "기업규모,직무카테고리,공고URL")
    summary = spark.read.parquet(f"{out}/summary/collection_summary")
    expected = exports.collection_summary(postings)
    assert summary.exceptAll(expected).count() == 0 and expected.exceptAll(summary).count() == 0
    for name in ("top_values", "top_skill_tokens"):
        assert spark.read.parquet(f"{out}/summary/{name}").count() > 0


def test_listing_pages_are_parsed_once(spark):
    for job in (page_jobs.collect_posting_links, page_jobs.unfetched_links, page_jobs.posting_lifecycle):
        links = job(spark, data_dir("sf0.001"))
        links.collect()
        plan = links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert sum("EvalPython" in line or "MapInPandas" in line for line in plan.splitlines()) == 1, job.__name__


def test_pages_reach_python_a_few_at_a_time(spark):
    """Arrow batches hold 10,000 rows, however long; plain Python UDFs get a hundred."""
    details, listings = spark.createDataFrame([], DETAIL_PAGE), listing(spark, [])
    for df in (pages.main_texts(details), pages.posting_anchors(listings)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
