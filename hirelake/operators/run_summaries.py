"""Small summaries of every crawl run, from which skill demand of any period follows.

A summary holds theta sketches of a run's posting urls: one for each skill and one for
all.  Sketches of several runs merge into that of their union, so a posting listed in
many runs counts once, and no export is ever read again.

Each load writes its sketches to a folder of its own and then names its runs in the
list of summarised runs.  A load that stops in between leaves nothing that is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.storage import if_present

#: Urls are counted exactly up to 2 ** LOG2_ENTRIES, and within about 0.8% from there.
LOG2_ENTRIES = 14
_RUNS = "run_id long, run_at timestamp_ntz, load string"
_SKETCHES = "run_id long, skill_name string, urls binary, load string"


class RunSummaries:
    """The summaries stored under a folder."""

    def __init__(self, spark: SparkSession, path: str, log2_entries: int = LOG2_ENTRIES):
        self.spark, self.path, self.log2_entries = spark, path.rstrip("/"), log2_entries

    def _table(self, name: str, schema: str) -> DataFrame:
        stored = if_present(lambda: self.spark.read.schema(schema).parquet(f"{self.path}/{name}"))
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def runs(self) -> DataFrame:
        """(run_id, run_at, load) of every summarised run; of two loads of one run the first name counts."""
        rows = self._table("runs", _RUNS)
        return rows.groupBy("run_id").agg(F.min_by(F.struct("run_at", "load"), "load").alias("r")).select("run_id", "r.*")

    def unknown(self, export: DataFrame) -> DataFrame:
        """The export rows of runs without a summary."""
        return export.join(self.runs().select("run_id"), "run_id", "left_anti")

    def add(self, cleaned: DataFrame) -> None:
        """Summarise the runs of cleaned export rows (run_id, exported_at, url, skills)."""
        load = uuid.uuid4().hex
        # NULL stands for all postings of a run, also those without a skill.
        names = F.array_union(F.array(F.lit(None).cast("string")), F.coalesce("skills", F.array().cast("array<string>")))
        listed = cleaned.filter(F.col("url").isNotNull()).select("run_id", "url", F.explode(names).alias("skill_name"))
        sketches = listed.groupBy("run_id", "skill_name").agg(F.theta_sketch_agg("url", self.log2_entries).alias("urls"))
        sketches.write.parquet(f"{self.path}/sketches/load={load}")
        runs = cleaned.groupBy("run_id").agg(F.min("exported_at").alias("run_at"))
        runs.write.parquet(f"{self.path}/runs/load={load}")

    def demand(self, days: int = 90) -> DataFrame:
        """For each run, skill demand among the postings of the ``days`` up to its time.

        Columns: run_id, skill_name, postings, period_postings, share_pct.
        """
        runs = self.runs()
        # Runs lie in stretches of ``days``; a period reaches into its own stretch and the one before.
        stretch = F.floor(F.unix_micros(F.col("run_at").cast("timestamp")) / (days * 86_400_000_000))
        ends = runs.select(F.col("run_id").alias("period"), F.col("run_at").alias("until"),
                           F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
        members = (runs.withColumn("stretch", stretch).join(ends, "stretch")
                   .filter((F.col("run_at") <= F.col("until"))
                           & (F.col("run_at") > F.col("until") - F.make_dt_interval(F.lit(days))))
                   .select("period", "run_id", "load"))
        merged = (self._table("sketches", _SKETCHES).join(members, ["run_id", "load"]).groupBy("period", "skill_name")
                  .agg(F.theta_sketch_estimate(F.theta_union_agg("urls", self.log2_entries)).cast("double").alias("postings")))
        whole = merged.filter("skill_name IS NULL").select("period", F.col("postings").alias("period_postings"))
        return (merged.filter("skill_name IS NOT NULL").join(whole, "period")
                .select(F.col("period").alias("run_id"), "skill_name", "postings", "period_postings",
                        (100 * F.col("postings") / F.col("period_postings")).alias("share_pct")))
