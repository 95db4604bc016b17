"""Jobs that keep the relational layer in order: repair, later details, fewer files.

Like loads they never change a table in place.  What they write counts once their
snapshot is committed, so after a stop the job is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import completion, load, repair
from hirelake.plans.load import Warehouse, default_warehouse
from hirelake.sources.storage import new_work_dir
from hirelake.sources.tables import RELATIONAL_TABLES, Tables


def with_skill_lists(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """Postings with their distinct skill names in ascending order."""
    skills = job_skill.groupBy(F.col("posting_id").alias("id")).agg(
        F.array_sort(F.collect_set("skill_name")).alias("skills"))
    return job_posting.join(skills, "id", "left").withColumn(
        "skills", F.coalesce("skills", F.array().cast("array<string>")))


def repair_tables(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write repaired relational tables as a snapshot in ``out_dir``.

    ``<out_dir>/marked`` has every distinct row; those with a ``failed_rule`` were set aside.
    """
    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{out_dir}/marked/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/marked/{name}")

    marked = repair.marked_tables(*[tables[n] for n in RELATIONAL_TABLES], stored=stored)
    load.write_snapshot({n: repair.repaired(n, rows) for n, rows in marked.items()}, out_dir,
                        issued=load.highest_ids(tables))


def repair_relational_layer(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Make the relational tables fit their schema, so that a database that enforces it takes them.

    Rows without a valid key, identifying text or parent are set aside, companies of one
    name and postings of one url merged, other values corrected.  Returned are the
    repaired postings with their skills.
    """
    t = Tables(spark, root)
    out_dir = out_dir or new_work_dir(spark, "repair_relational_layer")
    repair_tables({n: getattr(t, n) for n in RELATIONAL_TABLES}, out_dir)
    return with_skill_lists(*[load.read_snapshot_table(spark, out_dir, n) for n in ("job_posting", "job_skill")])


def fill_missing_details(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Complete stored postings from their current pages; one row per completed posting.

    Loads never update a posting, so details that its page lacked then stay missing.
    """
    wh = warehouse or default_warehouse(spark, root)
    tables = wh.tables()
    work = new_work_dir(spark, "fill_missing_details")
    completion.incomplete_postings(tables["job_posting"], tables["job_skill"]).write.parquet(f"{work}/incomplete")
    incomplete = spark.read.parquet(f"{work}/incomplete")
    current = completion.current_pages(Tables(spark, root).detail_page, incomplete)
    completion.completed_details(incomplete, current).write.parquet(f"{work}/completed")
    completed = spark.read.parquet(f"{work}/completed")

    new_skills = (completed.filter(F.array_contains("filled", "skills"))
                  .select(F.col("id").alias("posting_id"), F.explode("skills").alias("skill_name")))
    wh.replace({"job_posting": completion.with_completed(tables["job_posting"], completed)},
               {"job_skill": load.numbered_skills(new_skills, tables["job_skill"], wh.issued())})
    return completed.select("id", "url", "fetch_id", "filled", "employment_type", "city", "location",
                            "duration", "salary", "skills", "skill_count")


def compact_tables(warehouse: Warehouse) -> DataFrame:
    """Merge the small files that loads left; per table its distinct rows and data files before and after."""
    before = warehouse.data_files()
    warehouse.compact(min_folders=1)
    after, tables = warehouse.data_files(), warehouse.tables()
    counts = [tables[n].distinct().select(
        F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.lit(before[n][0]).cast("long").alias("files_before"), F.lit(after[n][0]).cast("long").alias("files_after"))
        for n in RELATIONAL_TABLES]
    return reduce(DataFrame.unionByName, counts)
