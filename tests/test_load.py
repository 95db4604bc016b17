"""Relational layer: SQL agreement, cascade invariants, idempotent merges, CSV round trips."""

from __future__ import annotations

import datetime as dt
import filecmp
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir
from hirelake.operators import exports, load as load_ops
from hirelake.plans import load
from hirelake.sources import csv as export_csv
from hirelake.sources.tables import RELATIONAL_TABLES, SCHEMAS, Tables

CASES = [
    (load.constraint_audit, load.CONSTRAINT_AUDIT_SQL),
    (load.cascade_delete, load.CASCADE_DELETE_SQL),
    (load.relational_snapshot, load.RELATIONAL_SNAPSHOT_SQL),
    (load.incremental_run_load, load.INCREMENTAL_RUN_LOAD_SQL),
    (load.export_postings_csv, load.EXPORT_POSTINGS_CSV_SQL),
    (load.publish_mart_views, load.PUBLISH_MART_VIEWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, scale, job, sql):
    df = job(spark, data_dir(scale))
    cols, rows = duck(scale, sql)
    assert_same_rows(df, cols, rows)


def test_cascade_leaves_no_dangling_rows(spark):
    t = Tables(spark, data_dir("odd"))
    tabs = {n: getattr(t, n) for n in RELATIONAL_TABLES}
    runs = spark.createDataFrame([(1,)], "id long")
    after = load_ops.cascade_delete(*[tabs[n] for n in RELATIONAL_TABLES], company_ids=[1, 2],
                                    run_ids=runs)
    p, s = after["job_posting"], after["job_skill"]
    assert p.filter(F.col("company_id").isin(1, 2) | (F.col("crawl_log_id") == 1)).count() == 0
    removed = tabs["job_posting"].select("id").subtract(p.select("id"))
    assert s.join(removed, s["posting_id"] == removed["id"], "left_semi").count() == 0
    # Orphans that existed before stay.
    orphans_before = tabs["job_skill"].join(tabs["job_posting"].select(F.col("id").alias("pid")),
                                            F.col("posting_id") == F.col("pid"), "left_anti")
    assert orphans_before.distinct().subtract(s).count() == 0


def test_merge_twice_changes_nothing(spark):
    root = data_dir("sf0.01")
    wh = load.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), root)
    first = load.load_postings_to_tables(spark, root, warehouse=wh)
    snap1 = wh.current()
    tables1 = {n: load_ops.read_snapshot_table(spark, snap1, n) for n in RELATIONAL_TABLES}
    load.load_postings_to_tables(spark, root, warehouse=wh)
    snap2 = wh.current()
    assert snap2 != snap1
    for n in RELATIONAL_TABLES:
        t2 = load_ops.read_snapshot_table(spark, snap2, n)
        assert t2.exceptAll(tables1[n]).count() == 0 and tables1[n].exceptAll(t2).count() == 0
    merged = tables1["job_posting"]
    # Every cleaned export url is present once, ids are unique, new ids follow the old ones.
    assert first.count() == first.select("url").distinct().count()
    assert merged.select("id").distinct().count() == merged.distinct().count()
    export_urls = exports.clean_exports(Tables(spark, root).posting_export).select("url").distinct()
    assert export_urls.subtract(merged.select("url")).count() == 0
    # Each new posting has one skill row per distinct skill of its record.
    old_ids = Tables(spark, root).job_posting.select("id")
    new = merged.join(old_ids, "id", "left_anti")
    skills = tables1["job_skill"].join(new.select(F.col("id").alias("posting_id")), "posting_id")
    total = new.agg(F.sum("skill_count")).first()[0] or 0
    assert skills.count() == total


def test_interrupted_load_is_invisible(spark):
    root = data_dir("sf0.001")
    wh = load.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), root)
    # A snapshot folder without its commit marker, as a stopped job leaves it.
    t = Tables(spark, root)
    t.company.write.parquet(f"{wh.next_version()}/company.parquet")
    assert wh.current() is None
    load.incremental_run_load(spark, root, warehouse=wh)
    logged = load_ops.read_snapshot_table(spark, wh.current(), "crawl_log")
    assert logged.count() == logged.select("id").distinct().count()
    again = load.incremental_run_load(spark, root, warehouse=wh)
    assert again.count() == 0


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(F.format_string("k%04d", (F.col("id") * 7919) % 1000).alias("k"))
    out = load_ops.number_rows(df, ["k"], F.lit(41).cast("long"), "id", partitions=7)
    rows = sorted((r.k, r.id) for r in out.collect())
    assert [i for _, i in rows] == list(range(42, 1042))


def test_csv_round_trip_is_identical(spark):
    root = data_dir("odd")
    a, b = tempfile.mkdtemp(prefix="csv-a-"), tempfile.mkdtemp(prefix="csv-b-")
    export_csv.write_posting_csv(Tables(spark, root).posting_export, f"{a}/out")
    back = export_csv.read_posting_csv_files(spark, f"{a}/out")
    export_csv.write_posting_csv(back, f"{b}/out")
    files_a = sorted(glob.glob(f"{a}/out/run_id=*/*.csv"))
    files_b = sorted(glob.glob(f"{b}/out/run_id=*/*.csv"))
    runs = Tables(spark, root).posting_export.select("run_id").distinct().count()
    assert len(files_a) == len(files_b) == runs
    for fa, fb in zip(files_a, files_b):
        assert os.path.dirname(fa)[-10:] == os.path.dirname(fb)[-10:]
        assert filecmp.cmp(fa, fb, shallow=False)
        with open(fa, encoding="utf-8") as fh:
            assert fh.readline().startswith("﻿회사명,직무/포지션,고용형태")


def test_views_see_appended_rows(spark):
    root = tempfile.mkdtemp(prefix="views-")
    src = Tables(spark, data_dir("sf0.001"))
    for n in RELATIONAL_TABLES:
        getattr(src, n).write.parquet(f"{root}/{n}.parquet")
    before = {r.view_name: r.row_count for r in load.publish_mart_views(spark, root).collect()}
    extra = spark.createDataFrame([(999999, 1, "새 기술")], "id long, posting_id long, skill_name string")
    extra.write.mode("append").parquet(f"{root}/job_skill.parquet")
    assert spark.table("mart_skill_demand").count() == before["mart_skill_demand"] + 1


def test_csv_files_read_back_as_export_rows(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="csv-rows-")
    src = Tables(spark, root).posting_export
    export_csv.write_posting_csv(src, f"{out}/x")
    back = export_csv.read_export_csv(spark, f"{out}/x")
    cleaned_src = exports.clean_exports(src).drop("exported_at")
    cleaned_back = exports.clean_exports(back).drop("exported_at")
    assert cleaned_src.exceptAll(cleaned_back).count() == 0
    assert cleaned_back.exceptAll(cleaned_src).count() == 0


def test_new_tables_from_csv_files_alone(spark):
    # Made-up export: two runs, untrimmed and rejected lines, a size known only from a later line.
    root = tempfile.mkdtemp(prefix="csv-import-")
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)

    def line(run, at, company, position, url, skills=None, size=None, city=None):
        return (run, at, company, position, None, None, city, None, None, skills, None, size, None, url)

    rows = [line(2, early, "A", "first", "http://x/1", "SQL, R, SQL"), line(1, late, "A", "later", "http://x/1", size="대기업"),
            line(1, late, " B ", "second", "http://x/2 "), line(1, late, "B", "untrimmed first", " http://x/2"),
            line(1, late, None, "no company", "http://x/3"), line(2, early, "C", "bad", "ftp://x/4"),
            line(2, early, "D", "bad city", "http://x/5", city="nowhere")]
    spark.createDataFrame(rows, SCHEMAS["posting_export"]).write.parquet(f"{root}/posting_export.parquet")
    wh = load.Warehouse(spark, f"{root}/wh", f"{root}/missing")
    for _ in range(2):  # importing again changes nothing
        got = sorted((r.url, r.crawl_log_id, r.company_name, r.company_size, r.position, r.position_category, r.skills,
                      r.skill_count) for r in load.warehouse_from_csv(spark, root, wh).collect())
        assert got == [("http://x/1", 2, "A", "대기업", "first", "기타", ["R", "SQL"], 0),
                       ("http://x/2", 1, "B", "스타트업", "untrimmed first", "기타", [], 0)]
        assert sorted((r.id, r.crawled_at, r.total_rows) for r in wh.tables()["crawl_log"].collect()) == [
            (1, late, 4), (2, early, 3)]
        assert {n: wh.tables()[n].count() for n in ("company", "job_skill")} == {"company": 2, "job_skill": 2}


def test_append_new_is_idempotent(spark):
    existing = spark.createDataFrame([("u1", 1), ("u2", 2)], "url string, v int")
    batch = spark.createDataFrame([("u2", 9), ("u3", 3), ("u3", 3)], "url string, v int")
    new = load_ops.append_new(existing, batch, ["url"])
    assert sorted(map(tuple, new.collect())) == [("u3", 3), ("u3", 3)]
    merged = existing.unionByName(new.distinct())
    assert load_ops.append_new(merged, batch, ["url"]).count() == 0


def test_independent_loads_give_identical_tables(spark):
    root = data_dir("odd")
    snaps = []
    for _ in range(2):
        wh = load.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), root)
        load.incremental_run_load(spark, root, warehouse=wh)
        snaps.append({n: load_ops.read_snapshot_table(spark, wh.current(), n)
                      for n in RELATIONAL_TABLES})
    for n in RELATIONAL_TABLES:
        a, b = snaps[0][n], snaps[1][n]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compaction_keeps_rows_and_merges_folders(spark):
    root = data_dir("sf0.001")
    wh = load.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), root)
    extra = spark.createDataFrame([], Tables(spark, root).job_skill.schema)
    for i in range(3):
        rows = spark.createDataFrame([(900_000 + i, 1, f"새 기술 {i}")],
                                     "id long, posting_id long, skill_name string")
        wh.append({"job_skill": rows.unionByName(extra)})
    before = {n: load_ops.read_folders(spark, f, n) for n, f in wh.folders().items()}
    assert len(wh.folders()["job_skill"]) == 4
    assert wh.compact(min_folders=8) is None
    snap = wh.compact(min_folders=3)
    after = load_ops.snapshot_manifest(spark, snap)
    assert len(after["job_skill"]) == 1 and after["company"] == [f"{root}/company.parquet"]
    for n in RELATIONAL_TABLES:
        a = load_ops.read_snapshot_table(spark, snap, n)
        assert a.exceptAll(before[n]).count() == 0 and before[n].exceptAll(a).count() == 0


def test_unreadable_history_stops_a_load(spark, tmp_path):
    wh = load.Warehouse(spark, str(tmp_path), data_dir("sf0.001"))
    assert wh.current() is None
    with pytest.raises(Exception, match="no such scheme|No FileSystem|UnsupportedFileSystem"):
        load.Warehouse(spark, "nosuchscheme://store", data_dir("sf0.001")).current()


def test_ids_of_deleted_rows_are_not_used_again(spark, tmp_path):
    root = data_dir("sf0.001")
    wh = load.Warehouse(spark, str(tmp_path), root)
    load.load_postings_to_tables(spark, root, wh)
    tables = wh.tables()
    top = tables["job_posting"].agg({"id": "max"}).first()[0]
    left = tables | {"job_posting": tables["job_posting"].filter(f"id < {top}"),
                     "job_skill": tables["job_skill"].filter(f"posting_id < {top}")}
    load_ops.write_snapshot(left, wh.next_version(), issued=wh.issued())
    load.load_postings_to_tables(spark, root, wh)
    ids = [r.id for r in wh.tables()["job_posting"].select("id").collect()]
    assert top not in ids and max(ids) > top


def test_logged_runs_add_no_postings(spark, tmp_path):
    root = data_dir("sf0.001")
    wh = load.Warehouse(spark, str(tmp_path), root)
    assert load.incremental_run_load(spark, root, wh).count() > 0
    before = wh.tables()["job_posting"].count()
    assert load.incremental_run_load(spark, root, wh).count() == 0
    assert wh.tables()["job_posting"].count() == before


def test_runs_without_postings_are_logged_as_failed(spark):
    t = Tables(spark, data_dir("sf0.001"))
    # A made-up run of which no page could be read.
    runs = spark.sql("SELECT 990099L AS run_id, TIMESTAMP_NTZ '2026-06-01 00:00:00' AS exported_at")
    log = load_ops.run_log_rows(exports.clean_exports(t.posting_export.limit(0)), t.crawl_log, runs).collect()
    assert [(r.id, r.status, r.total_rows) for r in log] == [(990099, "failed", 0)]


def test_csv_files_with_carriage_returns_and_short_lines(spark, tmp_path):
    # Made-up crawler files: Windows line ends, a field with a line break, and lines with too few fields.
    header = ",".join(h for _, h in export_csv.EXPORT_COLUMNS)
    line = "A사,{},정규직,서울 중구,서울,,,SQL,1,스타트업,기타,http://x/{}"
    text = "\r\n".join([header, line.format("분석가", 1), "A사,분석가", line.format('"두 줄\n분석가"', 2), "B사", line.format("기획", 3)])
    for run in (7, 8):
        (tmp_path / f"{run}.csv").write_bytes(b"\xef\xbb\xbf" + text.encode() + b"\r\n")
    rows = export_csv.read_export_csv(spark, f"{tmp_path}/7.csv", run_id=7).orderBy("url").collect()
    assert [(r.url, r.position) for r in rows] == [("http://x/1", "분석가"), ("http://x/2", "두 줄\n분석가"), ("http://x/3", "기획")]

    files = (spark.read.format("binaryFile").load(f"{tmp_path}/*.csv").select(F.col("_metadata.file_path").alias("file"))
             .withColumn("run_id", F.regexp_extract("file", "([0-9]+).csv$", 1).cast("long"))
             .withColumn("exported_at", F.lit("2026-01-01").cast("timestamp_ntz")))
    warehouse = load.Warehouse(spark, f"{tmp_path}/warehouse", "")
    rejected = load.import_csv_files(spark, str(tmp_path), files, warehouse).collect()
    assert sorted((r.run_id, r.failed_rule, r.malformed_line.strip()) for r in rejected) == [
        (run, "malformed_line", text) for run in (7, 8) for text in ("A사,분석가", "B사")]
    assert sorted(r.url for r in warehouse.tables()["job_posting"].collect()) == ["http://x/1", "http://x/2", "http://x/3"]


def test_a_second_load_leaves_stored_postings_where_they_are(spark, tmp_path):
    root = data_dir("sf0.01")
    warehouse = load.Warehouse(spark, f"{tmp_path}/warehouse", root, url_buckets=4)
    cleaned = exports.clean_exports(Tables(spark, root).posting_export).checkpoint()
    half = F.pmod(F.xxhash64("url"), F.lit(2))

    def merge(batch):
        tables = warehouse.tables()
        return load_ops.merge_postings(batch, *[tables[n] for n in ("company", "job_posting", "job_skill", "crawl_log")],
                                       issued=warehouse.issued(), only_new=warehouse.only_new)

    warehouse.append(merge(cleaned.filter(half == 0)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        urls = cleaned.select("url").distinct()
        new = warehouse.only_new(urls)
        new.collect()
        plan = new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        stored = plan[plan.rindex("Sort ["):]  # the right side of the join
        assert "SortMergeJoin" in plan and "posting_urls" in stored and "Exchange" not in stored
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

    warehouse.append(merge(cleaned))
    assert all(df.count() == 0 for n, df in merge(cleaned).items())
    at_once = load.Warehouse(spark, f"{tmp_path}/at_once", root)
    load.load_postings_to_tables(spark, root, at_once)
    urls = [sorted(r.url for r in w.tables()["job_posting"].select("url").collect()) for w in (warehouse, at_once)]
    assert urls[0] == urls[1]
    warehouse.compact(min_folders=2)
    assert warehouse.only_new(cleaned).count() == 0 and len(warehouse.folders()["job_posting"]) == 1
