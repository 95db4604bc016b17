"""Structured Streaming jobs over the detail-page fetch log.

Fetches arrive as Parquet files in ``fetch_id`` order.  Each job keeps its
progress in a checkpoint folder, so stopping and restarting it resumes from
the last committed micro-batch without losing or repeating rows:

* ``detail_parse`` is stateless and writes to Spark's file sink, whose
  commit log makes the output exactly-once;
* ``first_seen_urls`` keeps each url's first fetch in the state store and
  appends the urls new to a micro-batch to a :class:`BatchTable`;
* ``current_postings`` appends each micro-batch's newest content of its urls;
* ``fetch_status_hourly``, ``skill_mentions_daily`` and ``run_progress``
  append each micro-batch's partial counts or de-duplicated facts to a
  :class:`BatchTable` (idempotent per batch id) and aggregate that table,
  so results do not depend on how the stream was cut into batches and no
  late row is ever dropped.  Distinct counts stay exact, which streaming
  aggregations do not offer.  Hourly counts are also emitted once as final
  when no later row can fall in their hour (rows arrive at most three days
  late); a batch carries over only the hours still open from the one before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.sources.storage import if_present
from hirelake.operators import pages

LATENESS_HOURS = 72


def ok_fetch() -> F.Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def good_body() -> F.Column:
    return (F.col("http_status") == 200) & F.coalesce(F.length("html") > 0, F.lit(False))


# ----------------------------------------------------------------- transforms

def detail_parse(fetches: DataFrame) -> DataFrame:
    """Labelled fields and skills of every successful fetch."""
    texts = pages.main_texts(fetches, keep=("fetch_id", "run_id", "url", "fetched_at"))
    parsed = pages.with_skills(pages.labelled_fields(texts))
    return parsed.select("fetch_id", "run_id", "url", "fetched_at", "employment_field",
                         "location", "duration", "salary", "skills", "skill_count")


NEWEST_ID_SCHEMA = T.StructType([T.StructField("newest_id", T.LongType())])
FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType())])


def first_fetches(fetches: DataFrame) -> DataFrame:
    """The first fetch of every url that a micro-batch brings, and the url's newest fetch (update mode)."""
    first = {c: F.min_by(c, "fetch_id").alias(c) for c in ("run_id", "fetched_at", "http_status")}
    return fetches.groupBy("url").agg(F.min("fetch_id").alias("fetch_id"), *first.values(),
                                      F.max("fetch_id").alias("newest_id"))


def new_urls(firsts: DataFrame, before: DataFrame) -> DataFrame:
    """Of a batch's ``first_fetches``, the urls that no earlier batch had.

    Fetches arrive in the order of their ids, so those are first seen after the
    newest fetch of the batches ``before``.
    """
    last = before.select(F.max("newest_id")).scalar()
    return firsts.filter(last.isNull() | (F.col("fetch_id") > last)).drop("newest_id")


def hourly_partials(fetches: DataFrame) -> DataFrame:
    """Fetches and good fetches per calendar hour of ``fetched_at`` in one batch."""
    return fetches.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(good_body()).alias("ok"))


def hourly_totals(partials: DataFrame) -> DataFrame:
    g = partials.groupBy("window_start").agg(F.sum("fetches").alias("fetches"),
                                             F.sum("ok").alias("ok"))
    return g.select("window_start", "fetches", "ok",
                    (F.col("fetches") - F.col("ok")).alias("failed")).orderBy("window_start")


def is_final(newest: DataFrame, lateness_hours: int = LATENESS_HOURS) -> F.Column:
    """Whether an hour ended ``lateness_hours`` or more before the ``newest`` fetch seen.

    Rows arrive at most that late, so no other can fall in it.
    """
    bound = newest.select(F.max("newest") - F.make_interval(hours=F.lit(lateness_hours))).scalar()
    return F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= bound, F.lit(False))


CONTENT_SCHEMA = ("url string, fetch_id long, run_id long, fetched_at timestamp_ntz, employment_field string, "
                  "location string, duration string, salary string, skills array<string>, skill_count int")


def newest_contents(parsed: DataFrame) -> DataFrame:
    """Of each url, the parsed fetch with the greatest fetch time, then id."""
    fields = [c for c in parsed.columns if c != "url"]
    newest = F.max_by(F.struct(*fields), F.struct("fetched_at", "fetch_id"))
    return parsed.groupBy("url").agg(newest.alias("f")).select("url", "f.*")


def skill_mention_facts(fetches: DataFrame) -> DataFrame:
    """Distinct (day, skill, url) facts of successful fetches."""
    texts = pages.main_texts(fetches.filter(ok_fetch()), keep=("url", "fetched_at"))
    tagged = pages.with_skills(texts)
    return (tagged.select(F.to_date("fetched_at").alias("day"), "url",
                          F.explode("skills").alias("skill_name"))
                  .distinct())


def run_progress_facts(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-batch partial counts per run, and the batch's distinct (run, url) pairs."""
    partial = fetches.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(good_body()).alias("ok"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    pairs = fetches.select("run_id", "url").distinct()
    return partial, pairs


# ----------------------------------------------------------------- batch table

class BatchTable:
    """An append-only table written once per micro-batch id.

    Each attempt writes its rows under a fresh attempt folder and then a
    commit marker naming it.  A batch replayed after a restart finds its
    marker and writes nothing; rows of an attempt without a marker are never
    read.  Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame | None:
        schema = "committed boolean, batch_id long, attempt string"
        return if_present(lambda: self.spark.read.schema(schema).parquet(f"{self.path}/commits"))

    def _attempt(self, batch_id: int) -> str | None:
        """The attempt that counts for a batch; only that batch's markers are listed."""
        folder = f"{self.path}/commits/batch_id={batch_id}"
        marks = if_present(lambda: self.spark.read.schema("committed boolean, attempt string").parquet(folder))
        return None if marks is None else marks.agg(F.min("attempt")).first()[0]

    def committed(self, batch_id: int) -> bool:
        return self._attempt(batch_id) is not None

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{self.path}/data/batch_id={batch_id}/attempt={attempt}")
        marker = self.spark.createDataFrame([(True,)], "committed boolean")
        marker.coalesce(1).write.parquet(
            f"{self.path}/commits/batch_id={batch_id}/attempt={attempt}")

    def read(self, schema: T.StructType) -> DataFrame:
        """Committed rows of every batch."""
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], schema)
        first = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()),
                                             T.StructField("attempt", T.StringType())])
        data = self.spark.read.schema(full).parquet(f"{self.path}/data")
        return data.join(first, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")

    def read_batch(self, schema: T.StructType, batch_id: int) -> DataFrame:
        """Committed rows of one batch; the folders of others are not looked at."""
        attempt = self._attempt(batch_id)
        if attempt is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/data/batch_id={batch_id}/attempt={attempt}")


HOURLY_PARTIAL_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                                      T.StructField("fetches", T.LongType()),
                                      T.StructField("ok", T.LongType())])
NEWEST_SCHEMA = T.StructType([T.StructField("newest", T.TimestampNTZType())])
HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                              T.StructField("fetches", T.LongType()),
                              T.StructField("ok", T.LongType()),
                              T.StructField("failed", T.LongType())])
SKILL_FACT_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                                  T.StructField("url", T.StringType()),
                                  T.StructField("skill_name", T.StringType())])
RUN_PARTIAL_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("fetches", T.LongType()),
    T.StructField("ok", T.LongType()), T.StructField("first_fetched_at", T.TimestampNTZType()),
    T.StructField("last_fetched_at", T.TimestampNTZType())])
RUN_PAIR_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()),
                                T.StructField("url", T.StringType())])


def skill_mentions_daily(facts: DataFrame) -> DataFrame:
    """Distinct urls per (day, skill) whose fetched page mentions the skill."""
    return (facts.groupBy("day", "skill_name").agg(F.count_distinct("url").alias("postings"))
                 .orderBy("day", "skill_name"))


def run_progress(partials: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per run: fetches, successes, distinct urls and first and last fetch time."""
    sums = partials.groupBy("run_id").agg(
        F.sum("fetches").alias("fetches"), F.sum("ok").alias("ok"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"))
    urls = pairs.groupBy("run_id").agg(F.count_distinct("url").alias("distinct_urls"))
    return (sums.join(urls, "run_id")
                .select("run_id", "fetches", "ok", "distinct_urls", "first_fetched_at",
                        "last_fetched_at")
                .orderBy("run_id"))
