"""Streaming jobs: batch boundaries and restarts change nothing; results equal batch answers."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir
from hirelake.operators import pages
from hirelake.sources.tables import Tables
from hirelake.streaming import jobs
from hirelake.streaming.fetch_stream import BatchTable, first_fetches


def split_log(spark, scale: str, parts: int):
    """Copy a detail-page table into `parts` files by fetch_id range, in arrival order."""
    src = Tables(spark, data_dir(scale)).detail_page
    root = tempfile.mkdtemp(prefix="stream-src-")
    hi = src.agg(F.max("fetch_id")).first()[0]
    bounds = [int(hi * i / parts) for i in range(parts + 1)]
    chunks = [src.filter((F.col("fetch_id") > a) & (F.col("fetch_id") <= b))
              for a, b in zip(bounds, bounds[1:])]
    return src, root, chunks


def add_chunk(root, chunk, i):
    chunk.coalesce(1).write.parquet(f"{root}/staging/{i}")
    # Publish the finished file into the watched folder in one step, as a fetcher would.
    f = glob.glob(f"{root}/staging/{i}/part-*.parquet")[0]
    os.makedirs(f"{root}/detail_page.parquet", exist_ok=True)
    os.rename(f, f"{root}/detail_page.parquet/part-{i:05d}.parquet")


def run_in_two_sessions(spark, job, parts=4):
    src, root, chunks = split_log(spark, "sf0.01", parts)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i, c in enumerate(chunks[: parts // 2]):
        add_chunk(root, c, i)
    job(spark, root, out_dir=out, max_files=1)
    for i, c in enumerate(chunks[parts // 2:], start=parts // 2):
        add_chunk(root, c, i)
    result = job(spark, root, out_dir=out, max_files=1)
    return src, result


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_detail_parse_exactly_once(spark):
    src, out = run_in_two_sessions(spark, jobs.stream_detail_parse)
    assert out.count() == out.select("fetch_id").distinct().count()
    texts = pages.main_texts(src, keep=("fetch_id", "run_id", "url", "fetched_at"))
    expected = pages.with_skills(pages.labelled_fields(texts)).drop("main_text")
    same(out, expected.select(*out.columns))


def test_first_seen_urls(spark):
    src, out = run_in_two_sessions(spark, jobs.stream_first_seen_urls)
    expected = src.groupBy("url").agg(F.min_by(F.struct("fetch_id", "run_id", "fetched_at",
                                                         "http_status"), "fetch_id").alias("f"))
    same(out, expected.select("url", "f.*"))


def test_current_postings(spark):
    src, out = run_in_two_sessions(spark, jobs.stream_current_postings)
    texts = pages.main_texts(src.filter("http_status = 200 AND length(html) > 0"),
                             keep=("url", "fetch_id", "run_id", "fetched_at"))
    order = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    expected = (pages.with_skills(pages.labelled_fields(texts)).withColumn("n", F.row_number().over(order))
                .filter("n = 1"))
    same(out, expected.select(*out.columns))


def test_fetch_status_hourly(spark):
    src, out = run_in_two_sessions(spark, jobs.stream_fetch_status_hourly)
    ok = (F.col("http_status") == 200) & F.coalesce(F.length("html") > 0, F.lit(False))
    expected = src.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(ok).alias("ok"))
    expected = expected.withColumn("failed", F.col("fetches") - F.col("ok"))
    same(out, expected.select(*out.columns))
    assert out.agg(F.sum("fetches")).first()[0] == src.count()


def test_skill_mentions_daily(spark):
    src, out = run_in_two_sessions(spark, jobs.stream_skill_mentions_daily)
    tagged = pages.with_skills(pages.main_texts(src, keep=("url", "fetched_at")))
    expected = (tagged.select(F.to_date("fetched_at").alias("day"), "url",
                              F.explode("skills").alias("skill_name"))
                      .groupBy("day", "skill_name").agg(F.count_distinct("url").alias("postings")))
    same(out, expected)


def test_run_progress(spark):
    src, out = run_in_two_sessions(spark, jobs.stream_run_progress)
    ok = (F.col("http_status") == 200) & F.coalesce(F.length("html") > 0, F.lit(False))
    expected = src.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(ok).alias("ok"),
        F.count_distinct("url").alias("distinct_urls"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    same(out, expected)


def test_replayed_batch_writes_nothing(spark):
    t = BatchTable(spark, tempfile.mkdtemp(prefix="bt-"))
    df = spark.createDataFrame([(1, "a")], "run_id long, url string")
    t.write(df, 0)
    t.write(spark.createDataFrame([(2, "b")], "run_id long, url string"), 0)
    assert [tuple(r) for r in t.read(df.schema).collect()] == [(1, "a")]


CASES = [
    (jobs.stream_first_seen_urls, jobs.FIRST_SEEN_URLS_SQL),
    (jobs.stream_fetch_status_hourly, jobs.FETCH_STATUS_HOURLY_SQL),
    (jobs.stream_run_progress, jobs.RUN_PROGRESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, scale, job, sql):
    df = job(spark, data_dir(scale))
    cols, rows = duck(scale, sql)
    assert_same_rows(df, cols, rows)


def test_final_hours_emitted_once_when_closed(spark):
    src, root, chunks = split_log(spark, "sf0.1", 6)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i, c in enumerate(chunks):
        add_chunk(root, c, i)
    totals = jobs.stream_fetch_status_hourly(spark, root, out_dir=out, max_files=1)
    final = jobs.final_hours(spark, out)
    assert 0 < final.count() < totals.count()
    assert final.count() == final.select("window_start").distinct().count()
    same(final.join(totals.select("window_start"), "window_start", "left_semi"), final)
    newest = src.agg(F.max("fetched_at")).first()[0]
    assert final.filter(F.col("window_start") + F.expr("INTERVAL 1 HOUR")
                        > F.lit(newest) - F.expr("INTERVAL 72 HOURS")).count() == 0
    # A final hour's counts equal its total over the whole log.
    same(final, totals.join(final.select("window_start"), "window_start", "left_semi"))


def test_first_seen_urls_are_emitted_once_whatever_the_clock_says(spark):
    # Made-up fetches, whose urls return in later files.
    plan = first_fetches(spark.createDataFrame([], "fetch_id long, run_id long, url string, fetched_at timestamp_ntz, "
                                                   "http_status int"))._jdf.queryExecution().toString()
    assert "current_timestamp" not in plan

    def fetches(first, urls):
        rows = [(first + i, 1, u, None, 200, "<p>x</p>") for i, u in enumerate(urls)]
        return spark.createDataFrame(rows, "fetch_id long, run_id long, url string, fetched_at timestamp_ntz, "
                                           "http_status int, html string")

    root, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    add_chunk(root, fetches(1, ["a", "b", "a"]), 0)
    jobs.stream_first_seen_urls(spark, root, out, max_files=1)
    add_chunk(root, fetches(4, ["a", "c"]), 1)
    add_chunk(root, fetches(6, ["c", "b", "d"]), 2)
    rows = jobs.stream_first_seen_urls(spark, root, out, max_files=1).collect()
    assert sorted((r.url, r.fetch_id) for r in rows) == [("a", 1), ("b", 2), ("c", 5), ("d", 8)]


def test_a_batch_is_read_without_the_others(spark):
    t = BatchTable(spark, tempfile.mkdtemp(prefix="bt-"))
    for i in range(3):
        t.write(spark.createDataFrame([(i, "a")], "run_id long, url string"), i)
    one = t.read_batch(t.read(spark.createDataFrame([], "run_id long, url string").schema).schema, 1)
    assert [tuple(r) for r in one.collect()] == [(1, "a")] and all("batch_id=1/" in f for f in one.inputFiles())
    assert t.read_batch(one.schema, 7).count() == 0
