"""Runnable streaming jobs over ``<root>/detail_page.parquet``.

``start_*`` functions start a continuous query with its checkpoint under a
work folder; the ``(spark, root)`` jobs run the same query over everything
available now (``Trigger.AvailableNow``) and return the final result.  Run
again with the same ``out_dir``, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hirelake.sources.storage import new_work_dir
from hirelake.sources.tables import stream_table
from hirelake.streaming import fetch_stream as fs


def _writer(df: DataFrame, out_dir: str, available_now: bool, mode: str = "append"):
    w = df.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").outputMode(mode)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


def _fetches(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, root, "detail_page", max_files_per_trigger=max_files)


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ----------------------------------------------------------------- detail parse

def start_detail_parse(spark: SparkSession, root: str, out_dir: str, available_now: bool = False,
                       max_files: int | None = None) -> StreamingQuery:
    parsed = fs.detail_parse(_fetches(spark, root, max_files))
    return _writer(parsed, out_dir, available_now).format("parquet") \
        .start(f"{out_dir}/output")


def stream_detail_parse(spark: SparkSession, root: str, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "stream_detail_parse")
    _finish(start_detail_parse(spark, root, out_dir, True, max_files))
    return spark.read.parquet(f"{out_dir}/output")


# ----------------------------------------------------------------- first seen

def start_first_seen_urls(spark: SparkSession, root: str, out_dir: str,
                          available_now: bool = False, max_files: int | None = None):
    firsts = fs.first_fetches(_fetches(spark, root, max_files))
    table = fs.BatchTable(spark, f"{out_dir}/first_seen")
    newest = fs.BatchTable(spark, f"{out_dir}/newest")

    def per_batch(df, batch_id):
        if table.committed(batch_id):  # a replay, which must still bring the state forward
            df.write.format("noop").mode("overwrite").save()
            return
        df = df.persist()
        before = newest.read_batch(fs.NEWEST_ID_SCHEMA, batch_id - 1)
        newest.write(df.select("newest_id").unionByName(before).agg(F.max("newest_id").alias("newest_id")), batch_id)
        table.write(fs.new_urls(df, before), batch_id)
        df.unpersist()

    return _writer(firsts, out_dir, available_now, "update").foreachBatch(per_batch).start()


def stream_first_seen_urls(spark: SparkSession, root: str, out_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "stream_first_seen_urls")
    _finish(start_first_seen_urls(spark, root, out_dir, True, max_files))
    return fs.BatchTable(spark, f"{out_dir}/first_seen").read(fs.FIRST_SEEN_SCHEMA)


# ----------------------------------------------------------------- current content

def start_current_postings(spark: SparkSession, root: str, out_dir: str,
                           available_now: bool = False, max_files: int | None = None):
    table = fs.BatchTable(spark, f"{out_dir}/contents")

    def per_batch(df, batch_id):
        parsed = fs.detail_parse(df.filter(fs.good_body()))
        table.write(fs.newest_contents(parsed), batch_id)

    return _writer(_fetches(spark, root, max_files), out_dir, available_now) \
        .foreachBatch(per_batch).start()


def current_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every posting's newest page content so far, also while the stream runs."""
    contents = fs.BatchTable(spark, f"{out_dir}/contents").read(T.StructType.fromDDL(fs.CONTENT_SCHEMA))
    return fs.newest_contents(contents)


def stream_current_postings(spark: SparkSession, root: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "stream_current_postings")
    _finish(start_current_postings(spark, root, out_dir, True, max_files))
    return current_postings(spark, out_dir)


# ----------------------------------------------------------------- hourly status

def start_fetch_status_hourly(spark: SparkSession, root: str, out_dir: str,
                              available_now: bool = False, max_files: int | None = None):
    """Hourly fetch outcomes: partial counts per batch, final hours emitted once."""
    fetches = _fetches(spark, root, max_files).select("fetched_at", "http_status", "html")
    partials = fs.BatchTable(spark, f"{out_dir}/partials")
    newest = fs.BatchTable(spark, f"{out_dir}/newest")
    still_open = fs.BatchTable(spark, f"{out_dir}/open")
    finals = fs.BatchTable(spark, f"{out_dir}/final")

    def per_batch(df, batch_id):
        partials.write(fs.hourly_partials(df), batch_id)
        before = newest.read_batch(fs.NEWEST_SCHEMA, batch_id - 1)
        latest = before.unionByName(df.agg(F.max("fetched_at").alias("newest")))
        newest.write(latest.agg(F.max("newest").alias("newest")), batch_id)
        # Rows for hours that were final before come too late for the final table.
        counted = partials.read_batch(fs.HOURLY_PARTIAL_SCHEMA, batch_id).filter(~fs.is_final(before))
        hours = fs.hourly_totals(counted.unionByName(still_open.read_batch(fs.HOURLY_PARTIAL_SCHEMA, batch_id - 1)))
        final = fs.is_final(newest.read_batch(fs.NEWEST_SCHEMA, batch_id))
        still_open.write(hours.filter(~final).drop("failed"), batch_id)
        finals.write(hours.filter(final), batch_id)

    return _writer(fetches, out_dir, available_now).foreachBatch(per_batch).start()


def final_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hours emitted as final so far: no later fetch can fall in them."""
    return fs.BatchTable(spark, f"{out_dir}/final").read(fs.HOURLY_SCHEMA).orderBy("window_start")


def stream_fetch_status_hourly(spark: SparkSession, root: str, out_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Counts of every hour with a fetch once the available log has been read."""
    out_dir = out_dir or new_work_dir(spark, "stream_fetch_status_hourly")
    _finish(start_fetch_status_hourly(spark, root, out_dir, True, max_files))
    return fs.hourly_totals(fs.BatchTable(spark, f"{out_dir}/partials")
                            .read(fs.HOURLY_PARTIAL_SCHEMA))


# ----------------------------------------------------------------- daily skills

def start_skill_mentions_daily(spark: SparkSession, root: str, out_dir: str,
                               available_now: bool = False, max_files: int | None = None):
    fetches = _fetches(spark, root, max_files)
    table = fs.BatchTable(spark, f"{out_dir}/facts")

    def per_batch(df, batch_id):
        table.write(fs.skill_mention_facts(df), batch_id)

    return _writer(fetches, out_dir, available_now) \
        .foreachBatch(per_batch).start()


def stream_skill_mentions_daily(spark: SparkSession, root: str, out_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "stream_skill_mentions_daily")
    _finish(start_skill_mentions_daily(spark, root, out_dir, True, max_files))
    facts = fs.BatchTable(spark, f"{out_dir}/facts").read(fs.SKILL_FACT_SCHEMA)
    return fs.skill_mentions_daily(facts)


# ----------------------------------------------------------------- run progress

def start_run_progress(spark: SparkSession, root: str, out_dir: str,
                       available_now: bool = False, max_files: int | None = None):
    fetches = _fetches(spark, root, max_files).select("run_id", "url", "fetched_at",
                                                      "http_status", "html")
    partials = fs.BatchTable(spark, f"{out_dir}/partials")
    pairs = fs.BatchTable(spark, f"{out_dir}/pairs")

    def per_batch(df, batch_id):
        p, u = fs.run_progress_facts(df)
        pairs.write(u, batch_id)
        partials.write(p, batch_id)

    return _writer(fetches, out_dir, available_now) \
        .foreachBatch(per_batch).start()


def stream_run_progress(spark: SparkSession, root: str, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "stream_run_progress")
    _finish(start_run_progress(spark, root, out_dir, True, max_files))
    partials = fs.BatchTable(spark, f"{out_dir}/partials").read(fs.RUN_PARTIAL_SCHEMA)
    pairs = fs.BatchTable(spark, f"{out_dir}/pairs").read(fs.RUN_PAIR_SCHEMA)
    return fs.run_progress(partials, pairs)


# ---------------------------------------------------------------- SQL checks
# The final results of three streams stated over the whole table at once.

FIRST_SEEN_URLS_SQL = """
SELECT url, fetch_id, run_id, fetched_at, http_status FROM detail_page
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id) = 1
"""

FETCH_STATUS_HOURLY_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start, CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE http_status = 200 AND coalesce(length(html), 0) > 0) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE NOT (http_status = 200 AND coalesce(length(html), 0) > 0)
                              OR http_status IS NULL) AS BIGINT) AS failed
FROM detail_page GROUP BY 1 ORDER BY 1
"""

RUN_PROGRESS_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE http_status = 200 AND coalesce(length(html), 0) > 0) AS BIGINT) AS ok,
       CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM detail_page GROUP BY run_id ORDER BY run_id
"""
