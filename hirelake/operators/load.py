"""The relational layer: audits, deletes, snapshots and incremental loads.

Tables are immutable Parquet snapshots.  A job that changes tables writes a
complete new snapshot folder and marks it committed only after every table
is written, so a job stopped half-way leaves nothing a reader would pick up,
and a rerun starts again from the last committed snapshot.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.rules import (COMPANY_SIZES, DEFAULT_COMPANY_SIZE,
                                      DEFAULT_POSITION_CATEGORY, EMPLOYMENT_TYPES,
                                      POSITION_CATEGORIES, RUN_STATUSES)
from hirelake.functions.text import strip_ws
from hirelake.sources.storage import shared_root
from hirelake.sources.tables import RELATIONAL_TABLES, SCHEMAS

SOURCE_URL = "https://jobs.example.com/data"
POSTINGS_PER_PAGE = 20
COMMIT_MARKER = "_HIRELAKE_COMMITTED"

#: Most characters of each text column.
TEXT_LIMITS = {
    "company": {"company_name": 120},
    "crawl_log": {"source_url": 255},
    "job_posting": {"position": 200, "city": 30, "location": 255, "duration": 100, "salary": 100, "url": 512},
    "job_skill": {"skill_name": 60},
}

# ----------------------------------------------------------------- audit


def _scalar(df: DataFrame) -> Column:
    return df.scalar()


def _count(df: DataFrame) -> Column:
    return _scalar(df.agg(F.count(F.lit(1))))


def _dup_keys(rows: DataFrame, *keys: str) -> Column:
    """Key values held by two or more distinct rows."""
    g = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return _count(g)


def _orphans(rows: DataFrame, fk: str, parent: DataFrame) -> Column:
    ids = parent.select(F.col("id").alias("_pid")).distinct()
    return _count(rows.join(ids, rows[fk] == ids["_pid"], "left_anti"))


def _longer(c: str, n: int) -> Column:
    return F.coalesce(F.length(c) > n, F.lit(False))


def _outside(c: str, domain: list[str]) -> Column:
    return F.coalesce(~F.col(c).isin(domain), F.lit(False))


# Row-level rules per table: (rule, condition on a distinct row).
def _row_rules() -> dict[str, list[tuple[str, Column]]]:
    domains = {
        "company": [("enum_company_size", _outside("company_size", COMPANY_SIZES))],
        "crawl_log": [("enum_status", _outside("status", RUN_STATUSES))],
        "job_posting": [("enum_position_category",
                         _outside("position_category", POSITION_CATEGORIES)),
                        ("enum_employment_type", _outside("employment_type", EMPLOYMENT_TYPES))],
    }
    return {name: domains.get(name, []) + [(f"length_{c}", _longer(c, n)) for c, n in limits.items()]
            for name, limits in TEXT_LIMITS.items()}


# Report order of the rules per table.
AUDIT_RULES = {
    "company": ["repeated_rows", "primary_key", "unique_name", "enum_company_size",
                "length_company_name"],
    "crawl_log": ["repeated_rows", "primary_key", "enum_status", "length_source_url"],
    "job_posting": ["repeated_rows", "primary_key", "unique_url", "enum_position_category",
                    "enum_employment_type", "fk_company_id", "fk_crawl_log_id",
                    "length_position", "length_city", "length_location", "length_duration",
                    "length_salary", "length_url"],
    "job_skill": ["repeated_rows", "primary_key", "unique_posting_skill", "fk_posting_id",
                  "length_skill_name"],
}


def constraint_audit(company: DataFrame, crawl_log: DataFrame, job_posting: DataFrame,
                     job_skill: DataFrame) -> DataFrame:
    """Violations per (table, rule) of the schema's keys, domains, lengths and references.

    Per table, one aggregation over the de-duplicated rows counts every
    row-level rule at once; each unique key and foreign key needs its own
    grouping or anti join.  All are scalar subqueries of one plan, and every
    rule is reported, zeros included.
    """
    tables = {"company": company, "crawl_log": crawl_log, "job_posting": job_posting,
              "job_skill": job_skill}
    d = {k: v.distinct() for k, v in tables.items()}
    found: dict[tuple[str, str], Column] = {}
    for name, rules in _row_rules().items():
        stats = d[name].agg(F.struct(F.count(F.lit(1)).alias("_distinct"),
                                     *[F.count_if(c).alias(r) for r, c in rules])).scalar()
        found[(name, "repeated_rows")] = _count(tables[name]) - stats["_distinct"]
        found[(name, "primary_key")] = _dup_keys(d[name], "id")
        for r, _ in rules:
            found[(name, r)] = stats[r]
    c, r, p, s = d["company"], d["crawl_log"], d["job_posting"], d["job_skill"]
    found[("company", "unique_name")] = _dup_keys(c, "company_name")
    found[("job_posting", "unique_url")] = _dup_keys(p, "url")
    found[("job_posting", "fk_company_id")] = _orphans(p, "company_id", c)
    found[("job_posting", "fk_crawl_log_id")] = _orphans(p, "crawl_log_id", r)
    found[("job_skill", "unique_posting_skill")] = _dup_keys(s, "posting_id", "skill_name")
    found[("job_skill", "fk_posting_id")] = _orphans(s, "posting_id", p)
    rows = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(rule).alias("rule"),
                              found[(t, rule)].cast("long").alias("violations"))
                     for t in RELATIONAL_TABLES for rule in AUDIT_RULES[t]])
    return company.sparkSession.range(1).select(F.inline(rows))


# ----------------------------------------------------------------- snapshots


def write_snapshot(tables: dict[str, DataFrame], path: str,
                   base: dict[str, list[str]] | None = None,
                   partition_postings: bool = True, issued: dict[str, int] | None = None,
                   before_commit: Callable[[str], dict] | None = None) -> str:
    """Write tables as typed Parquet under ``path``, then commit a manifest.

    A snapshot's table is the union of the folders its manifest lists:
    the ``base`` folders (from an earlier snapshot or the input tables,
    referenced, never copied or changed) plus the folder written here.  An
    append therefore writes only its new rows.  ``job_posting`` is
    partitioned by crawl run; each task writes its own files per run, so a
    busy run is spread over many tasks and small runs get one file.  The manifest
    is the commit marker, written last.  It also keeps the highest id ever given
    out in each table (``issued`` and the ids written here), so that ids of
    deleted rows are not used again.  ``before_commit`` is called with ``path`` once
    all tables are written; what it returns is kept in the manifest.
    """
    manifest: dict[str, list[str]] = {}
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        if name == "job_posting" and partition_postings:
            writer = typed.hint("rebalance", "crawl_log_id").write.partitionBy("crawl_log_id")
        else:
            writer = typed.write
        writer = writer.mode("errorifexists")
        folder = f"{path}/{name}.parquet"
        writer.parquet(folder)
        written = spark.read.schema(SCHEMAS[name]).parquet(folder).limit(1).count() > 0
        # An append with no new rows adds no folder to the table.
        manifest[name] = list((base or {}).get(name, [])) + ([folder] if written else [])
    for name, folders in (base or {}).items():
        # Tables not written here keep their folders unchanged.
        manifest.setdefault(name, list(folders))
    new = highest_ids({n: read_folders(spark, [f"{path}/{n}.parquet"], n) for n in tables})
    top = {n: max(new.get(n, 0), (issued or {}).get(n, 0)) for n in {*new, *(issued or {})}}
    more = before_commit(path) if before_commit else {}
    text = json.dumps({"tables": manifest, "issued": top} | more, ensure_ascii=False)
    marker = spark.createDataFrame([(text,)], "manifest string")
    marker.coalesce(1).write.mode("errorifexists").text(f"{path}/{COMMIT_MARKER}")
    return path


def highest_ids(tables: dict[str, DataFrame]) -> dict[str, int]:
    """The largest id in each table, 0 if it is empty."""
    return {n: df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for n, df in tables.items()}


def read_manifest(spark: SparkSession, path: str) -> dict:
    return json.loads("".join(r["value"] for r in spark.read.text(f"{path}/{COMMIT_MARKER}").collect()))


def snapshot_manifest(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Folders of each table of a committed snapshot."""
    return read_manifest(spark, path)["tables"]


def issued_ids(spark: SparkSession, path: str) -> dict[str, int]:
    """Highest id ever given out in each table up to a committed snapshot."""
    return read_manifest(spark, path)["issued"]


def read_folders(spark: SparkSession, folders: list[str], name: str) -> DataFrame:
    """The union of a table's folders, columns in schema order and types."""
    schema = SCHEMAS[name]
    if not folders:
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(schema).parquet(f).select(*schema.fieldNames()) for f in folders]
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_snapshot_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of a committed snapshot."""
    return read_folders(spark, snapshot_manifest(spark, path)[name], name)


def cascade_delete(company: DataFrame, crawl_log: DataFrame, job_posting: DataFrame,
                   job_skill: DataFrame, company_ids: list[int] | None = None,
                   run_ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """Remaining rows after removing companies and runs with their postings and skills.

    ``run_ids`` is a one-column (``id``) table; by default the failed runs.
    Existing orphans are kept: only rows referring to removed rows go.
    """
    company_ids = [1] if company_ids is None else list(company_ids)
    if run_ids is None:
        run_ids = crawl_log.filter(F.col("status") == "failed").select("id")
    runs = run_ids.select(F.col("id").alias("_rid")).distinct()
    c = company.distinct().filter(~F.col("id").isin(company_ids))
    r = crawl_log.distinct().join(runs, F.col("id") == F.col("_rid"), "left_anti")
    p_all = job_posting.distinct()
    p = (p_all.filter(~F.col("company_id").isin(company_ids))
              .join(runs, F.col("crawl_log_id") == F.col("_rid"), "left_anti"))
    gone = p_all.select("id").subtract(p.select("id")).withColumnRenamed("id", "_gid")
    s = job_skill.distinct().join(gone, F.col("posting_id") == F.col("_gid"), "left_anti")
    return {"company": c, "crawl_log": r, "job_posting": p, "job_skill": s}


def delete_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Removed and remaining distinct rows per table."""
    spark = next(iter(before.values())).sparkSession
    rows = []
    for name in RELATIONAL_TABLES:
        total = _count(before[name].distinct())
        left = _count(after[name])
        rows.append(F.struct(F.lit(name).alias("table_name"),
                             (total - left).alias("removed_rows"), left.alias("remaining_rows")))
    return spark.range(1).select(F.inline(F.array(*rows)))


# ----------------------------------------------------------------- new keys


def number_rows(df: DataFrame, order: list[str], start: Column, id_col: str,
                partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without a global sort into one task.

    Rows are range-partitioned on the order, sorted within each partition and
    checkpointed, so partitions and their row order are fixed even after an
    executor is lost.  A row's number is the sizes of the partitions before
    it (a table of one row per partition) plus its position in its own
    partition, which ``monotonically_increasing_id`` gives without a shuffle.
    """
    spark = df.sparkSession
    shared_root(spark)
    # Without a fixed number, Spark merges small partitions.
    parted = (df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1
    sizes = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (parted.join(F.broadcast(offsets), "_pid")
                  .withColumn(id_col, (start + F.col("_off") + local).cast("long"))
                  .drop("_pid", "_pos", "_off"))


def max_id(df: DataFrame, issued: int = 0, children: DataFrame | None = None, key: str = "id") -> Column:
    """The highest id in use, given out before, or still referred to by ``children[key]``."""
    top = [df.select(F.max("id")).scalar()] + ([children.select(F.max(key)).scalar()] if children else [])
    return F.greatest(F.lit(issued), F.lit(0), *top).cast("long")


def numbered_skills(skills: DataFrame, job_skill: DataFrame, issued: dict[str, int]) -> DataFrame:
    """New ``job_skill`` rows for these pairs of posting_id and skill_name."""
    start = max_id(job_skill, issued.get("job_skill", 0))
    return number_rows(skills, ["posting_id", "skill_name"], start, "id").select("id", "posting_id", "skill_name")


# ----------------------------------------------------------------- runs and merges


def run_log_rows(cleaned: DataFrame, crawl_log: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Crawl-log rows for export runs not yet logged.

    ``runs`` (run_id, exported_at) lists all runs of the batch; those without a
    posting are logged as failed, so they are not tried again.
    """
    logged = crawl_log.select(F.col("id").alias("run_id")).distinct()
    new = cleaned.join(logged, "run_id", "left_anti")
    missing_size = F.coalesce(F.col("company_size").isNull(), F.lit(True))
    g = new.groupBy("run_id").agg(F.min("exported_at").alias("crawled_at"),
                                  F.count(F.lit(1)).alias("n"),
                                  F.max(missing_size.cast("int")).alias("partial"))
    if runs is not None:
        g = (runs.join(logged, "run_id", "left_anti").join(g, "run_id", "left")
                 .select("run_id", F.coalesce("crawled_at", "exported_at").alias("crawled_at"),
                         F.coalesce("n", F.lit(0)).alias("n"), "partial"))
    status = (F.when(F.col("n") == 0, F.lit("failed"))
               .when(F.col("partial") == 1, F.lit("partial")).otherwise(F.lit("success")))
    pages = ((F.col("n") + POSTINGS_PER_PAGE - 1) / POSTINGS_PER_PAGE).cast("long")
    return g.select(F.col("run_id").alias("id"), "crawled_at", F.lit(SOURCE_URL).alias("source_url"),
                    pages.cast("int").alias("total_pages"), F.col("n").cast("int").alias("total_rows"),
                    status.alias("status"), F.lit(None).cast("string").alias("note"))


def merge_postings(cleaned: DataFrame, company: DataFrame, job_posting: DataFrame,
                   job_skill: DataFrame, crawl_log: DataFrame,
                   loaded_at: dt.datetime | None = None, runs: DataFrame | None = None,
                   issued: dict[str, int] | None = None,
                   only_new: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """New rows that merge cleaned export rows into the relational tables.

    Returns, per table, only the rows to append; existing rows never change.

    A url already stored keeps its row (smallest id when stored twice);
    a new url takes its earliest run's row.  Companies are matched on the
    trimmed stored name; unmatched names become new companies.  New ids
    continue after the largest id in use, referred to or ``issued`` before;
    ``runs`` lists the batch's runs; ``loaded_at`` (by default the
    batch's newest export time) stamps new rows.  ``only_new`` may offer a quicker way to
    leave out rows whose url ``job_posting`` has.
    """
    issued = issued or {}
    if loaded_at is None:
        # The newest export time of the batch: a rerun stamps the same value.
        at = F.coalesce(cleaned.select(F.max("exported_at")).scalar(),
                        F.localtimestamp()).cast("timestamp_ntz")
    else:
        at = F.lit(loaded_at).cast("timestamp_ntz")
    rows = cleaned.filter(F.col("company").isNotNull() & F.col("url").isNotNull())
    first = rows.groupBy("url").agg(F.min_by(F.struct(*[c for c in rows.columns if c != "url"]),
                                             F.struct("exported_at", "run_id")).alias("r"))
    # One row per url, read by every later step: written once so the cleaning
    # plan is not re-run for each of them.
    shared_root(cleaned.sparkSession)
    first = first.select("url", "r.*").checkpoint(eager=True)
    new = only_new(first) if only_new else first.join(job_posting.select("url"), "url", "left_anti")

    by_name = (company.select(strip_ws("company_name").alias("company"), "id")
                      .groupBy("company").agg(F.min("id").alias("company_id")))
    new = new.join(by_name, "company", "left")
    unmatched = new.filter(F.col("company_id").isNull())
    sized = F.when(F.col("company_size").isNotNull(),
                   F.struct("exported_at", "run_id", "url", "company_size"))
    fresh_names = unmatched.groupBy("company").agg(F.min(sized).alias("_s"))
    fresh = number_rows(fresh_names.select(
        F.col("company").alias("company_name"),
        F.coalesce(F.col("_s.company_size"), F.lit(DEFAULT_COMPANY_SIZE)).alias("company_size")),
        ["company_name"], max_id(company, issued.get("company", 0), job_posting, "company_id"), "id")
    fresh_companies = fresh.select("id", "company_name", "company_size", at.alias("created_at"))

    resolved = (new.join(fresh_companies.select(F.col("company_name").alias("company"),
                                                F.col("id").alias("_new_cid")), "company", "left")
                   .withColumn("company_id", F.coalesce("company_id", "_new_cid")))
    numbered = number_rows(resolved, ["url"], max_id(job_posting, issued.get("job_posting", 0), job_skill, "posting_id"), "id")
    new_postings = numbered.select(
        "id", "company_id", F.col("run_id").alias("crawl_log_id"), "position",
        F.coalesce("position_category", F.lit(DEFAULT_POSITION_CATEGORY)).alias("position_category"),
        "employment_type", "city", "location", "duration", "salary",
        F.coalesce("skill_count", F.lit(0)).alias("skill_count"), "url", at.alias("created_at"))
    skills = numbered.select(F.col("id").alias("posting_id"),
                             F.explode(F.array_distinct("skills")).alias("skill_name"))
    new_skills = numbered_skills(skills, job_skill, issued)
    log = run_log_rows(cleaned, crawl_log, runs)
    return {"company": fresh_companies, "job_posting": new_postings, "job_skill": new_skills,
            "crawl_log": log}


def append_new(existing: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``existing``: appending them keeps keys unique.

    Existing rows win, so loading the same batch again appends nothing.
    """
    keys = existing.select(*key).distinct()
    return batch.join(keys, key, "left_anti")


def merged_postings_view(job_posting: DataFrame) -> DataFrame:
    """One row per url of a merged posting table: the stored row with the smallest id."""
    p = job_posting.distinct()
    best = p.groupBy("url").agg(F.min("id").alias("id"))
    cols = ["id", "company_id", "crawl_log_id", "url", "position", "position_category",
            "employment_type", "city", "location", "duration", "salary", "skill_count",
            "created_at"]
    return p.join(best, ["url", "id"]).select(*cols)
