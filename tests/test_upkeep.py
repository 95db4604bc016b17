"""Repair, completion and compaction of the relational tables, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from hirelake.operators import completion, load as load_ops
from hirelake.plans import load, upkeep
from hirelake.sources.tables import RELATIONAL_TABLES, SCHEMAS

AT = dt.datetime(2025, 3, 1)


def tables(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in RELATIONAL_TABLES}


def posting(id, url, company=1, run=1, position="Data Analyst", category="데이터분석가", employment="신입",
            city="서울", location="서울", duration="1년", salary="협의", skills=1):
    return (id, company, run, position, category, employment, city, location, duration, salary, skills, url, AT)


def test_broken_tables_are_repaired(spark, tmp_path):
    broken = tables(
        spark,
        company=[(1, "가상", "스타트업", AT), (1, "가상", "스타트업", AT), (2, "가상", "대기업", AT),
                 (3, "LG가상", "거대", AT), (4, "긴" * 121, "스타트업", AT)],
        crawl_log=[(1, AT, "u" * 300, 1, 1, "done", None)],
        job_posting=[posting(1, "a", company=2, employment="알바"), posting(2, "a", company=1),
                     posting(3, "b", company=3, category="영업", city="서" * 31), posting(3, "b", company=3, category="영업", city="서" * 31),
                     posting(4, "c", company=4), posting(5, "d", company=9), posting(6, "e", run=7), posting(7, "f" * 513)],
        job_skill=[(1, 1, "SQL"), (2, 2, "SQL"), (3, 2, "R"), (4, 4, "R"), (5, 99, "R"), (6, 3, "x" * 61), (7, 3, "EDA"), (7, 3, "EDA")])
    out = f"{tmp_path}/repaired"
    upkeep.repair_tables(broken, out)
    after = {n: load_ops.read_snapshot_table(spark, out, n) for n in RELATIONAL_TABLES}
    assert load_ops.constraint_audit(*[after[n] for n in RELATIONAL_TABLES]).filter("violations > 0").collect() == []

    assert sorted(tuple(r)[:3] for r in after["company"].collect()) == [(1, "가상", "스타트업"), (3, "LG가상", "대기업")]
    assert [(len(r.source_url), r.status) for r in after["crawl_log"].collect()] == [(255, "success")]
    listed = upkeep.with_skill_lists(after["job_posting"], after["job_skill"])
    got = {r.id: (r.company_id, r.position_category, r.employment_type, r.city, r.skills) for r in listed.collect()}
    assert got == {1: (1, "데이터분석가", None, "서울", ["R", "SQL"]), 3: (3, "데이터분석가", "신입", "서" * 30, ["EDA"])}

    aside = {n: sorted((r.id, r.failed_rule) for r in spark.read.parquet(f"{out}/marked/{n}")
                       .filter("failed_rule IS NOT NULL").collect()) for n in RELATIONAL_TABLES}
    assert aside == {
        "company": [(2, "unique_name"), (4, "length_company_name")], "crawl_log": [],
        "job_posting": [(2, "unique_url"), (4, "fk_company_id"), (5, "fk_company_id"), (6, "fk_crawl_log_id"), (7, "length_url")],
        "job_skill": [(2, "unique_posting_skill"), (4, "fk_posting_id"), (5, "fk_posting_id"), (6, "length_skill_name")]}

    upkeep.repair_tables(after, f"{tmp_path}/again")
    for name in RELATIONAL_TABLES:
        again = load_ops.read_snapshot_table(spark, f"{tmp_path}/again", name)
        assert sorted(map(repr, again.collect())) == sorted(map(repr, after[name].collect()))


def test_missing_details_are_filled_once(spark, tmp_path):
    root = str(tmp_path)
    stored = tables(
        spark,
        job_posting=[posting(1, "a", employment=None, city=None, location=None, skills=0), posting(2, "b", salary=None, duration=""),
                     posting(3, "c", salary=None), posting(4, "a", salary="면접 후")],
        job_skill=[(5, 2, "SQL"), (6, 3, "R"), (7, 4, "R")])
    for name, rows in stored.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    page = "<div class='entry-content'>{}</div>".format
    spark.createDataFrame([
        (1, 1, "a", AT + dt.timedelta(1), 200, page("근무지역: 판교역 근처\n근무형태: 정규직 채용\nSpark, Python")),
        (2, 1, "a", AT, 200, page("근무지역: 부산 해운대\n")),
        (3, 1, "a", AT + dt.timedelta(2), 500, page("근무지역: 제주 서귀포\n")),
        (4, 1, "b", AT, 200, page("급여: 4,000만원\n근무기간: 12개월\nPython")),
        (5, 1, "c", AT, 200, ""),
    ], SCHEMAS["detail_page"]).write.parquet(f"{root}/detail_page.parquet")

    warehouse = load.Warehouse(spark, f"{root}/warehouse", root)
    rows = {r.id: r for r in upkeep.fill_missing_details(spark, root, warehouse).collect()}
    assert sorted(rows) == [1, 2]
    first, second = rows[1], rows[2]
    assert first.filled == ["city", "employment_type", "location", "skills"] and first.fetch_id == 1
    assert (first.city, first.employment_type, first.location) == ("경기", "정규직", "판교역 근처")
    assert (first.skills, first.skill_count) == (["Python", "Spark"], 2)
    assert (second.filled, second.salary, second.duration, second.skills) == (["salary"], "4,000만원", "", ["SQL"])

    after = warehouse.tables()
    assert {r.id: r.salary for r in after["job_posting"].collect()} == {1: "협의", 2: "4,000만원", 3: None, 4: "면접 후"}
    assert sorted(tuple(r) for r in after["job_skill"].collect()) == [
        (5, 2, "SQL"), (6, 3, "R"), (7, 4, "R"), (8, 1, "Python"), (9, 1, "Spark")]
    left = completion.incomplete_postings(after["job_posting"], after["job_skill"])
    pages = completion.current_pages(spark.read.parquet(f"{root}/detail_page.parquet"), left)
    assert completion.completed_details(left, pages).count() == 0


def test_small_files_are_merged_once(spark, tmp_path):
    root = str(tmp_path)
    for name, rows in tables(spark, job_skill=[(1, 1, "SQL")]).items():
        rows.write.parquet(f"{root}/{name}.parquet")
    warehouse = load.Warehouse(spark, f"{root}/warehouse", root)
    for i in (2, 3):
        warehouse.append({"job_skill": spark.createDataFrame([(i, 1, f"새 기술 {i}")], SCHEMAS["job_skill"])})
    before = warehouse.tables()["job_skill"].orderBy("id").collect()
    rows = {r.table_name: r for r in upkeep.compact_tables(warehouse).collect()}
    assert set(rows) == set(RELATIONAL_TABLES)
    assert rows["job_skill"].row_count == 3 and rows["job_skill"].files_before >= 3 and rows["job_skill"].files_after == 1
    assert warehouse.tables()["job_skill"].orderBy("id").collect() == before
    state = warehouse.current()
    assert all(r.files_before == r.files_after for r in upkeep.compact_tables(warehouse).collect())
    assert warehouse.current() == state
    assert warehouse.compact(min_folders=1, file_bytes=1) is None
