"""Jobs that audit, copy, change and publish the relational layer.

Input tables are never modified.  Changed tables are written as a new
snapshot under a warehouse folder (by default in the shared work folder):
``<warehouse>/snapshots/<version>/<table>.parquet``.  A snapshot counts only
once its commit marker is written, after all of its tables; the current
state is the newest committed snapshot, else the input tables.  A job
stopped part-way therefore leaves no partial or doubled rows, and running it
again starts from the same committed state.
"""

from __future__ import annotations

import time
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import blank_as_null
from hirelake.operators import exports, load
from hirelake.operators.posting_urls import BUCKETS, PostingUrls
from hirelake.plans import pages as page_jobs
from hirelake.sources import csv as export_csv
from hirelake.sources.storage import if_present, new_work_dir
from hirelake.sources.tables import RELATIONAL_TABLES, SCHEMAS, Tables, read_table


#: Size of the files that compaction writes.
FILE_BYTES = 256 << 20


class Warehouse:
    """Committed snapshots of the relational tables, newest first."""

    def __init__(self, spark: SparkSession, base: str, initial_root: str, url_buckets: int = BUCKETS):
        self.spark = spark
        self.base = base.rstrip("/")
        self.initial_root = initial_root
        self.urls = PostingUrls(spark, f"{self.base}/posting_urls", url_buckets)

    def current(self) -> str | None:
        """Folder of the newest committed snapshot, or None before the first commit."""
        marks = if_present(lambda: self.spark.read.text(f"{self.base}/snapshots/*/{load.COMMIT_MARKER}"))
        if marks is None:
            return None
        files = [r["f"] for r in marks.select(F.input_file_name().alias("f")).distinct().collect()]
        if not files:
            return None
        # One marker per committed snapshot; version names sort by time.
        return max(files).split(f"/{load.COMMIT_MARKER}")[0]

    def folders(self) -> dict[str, list[str]]:
        """Folders making up each table of the current state."""
        snap = self.current()
        if snap is None:
            root = self.initial_root.rstrip("/")
            return {n: [f"{root}/{n}.parquet"] for n in RELATIONAL_TABLES}
        return load.snapshot_manifest(self.spark, snap)

    def issued(self) -> dict[str, int]:
        """Highest id ever given out in each table, deleted rows included."""
        snap = self.current()
        return {} if snap is None else load.issued_ids(self.spark, snap)

    def tables(self) -> dict[str, DataFrame]:
        return {n: load.read_folders(self.spark, f, n) for n, f in self.folders().items()}

    def next_version(self) -> str:
        """A new snapshot folder; names sort in commit order (nanosecond clock first)."""
        return f"{self.base}/snapshots/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _url_loads(self) -> list[str]:
        """Loads whose urls make up those of all stored postings; none before the first append."""
        snap = self.current()
        return [] if snap is None else load.read_manifest(self.spark, snap).get("url_loads", [])

    def only_new(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` whose url no stored posting has."""
        if loads := self._url_loads():
            return self.urls.unknown(rows, loads)
        return rows.join(self.tables()["job_posting"].select("url"), "url", "left_anti")

    def append(self, new_rows: dict[str, DataFrame]) -> str:
        """Commit a snapshot made of the current folders plus these new rows."""
        folders, loads = self.folders(), self._url_loads()

        def index(path: str) -> dict:
            written = [f"{path}/job_posting.parquet"] if "job_posting" in new_rows else []
            postings = load.read_folders(self.spark, written if loads else folders["job_posting"] + written, "job_posting")
            name = path.rsplit("/", 1)[-1]
            self.urls.add(postings, name)
            return {"url_loads": [*loads, name]}

        return load.write_snapshot(new_rows, self.next_version(), base=folders, issued=self.issued(), before_commit=index)

    def replace(self, whole: dict[str, DataFrame], more: dict[str, DataFrame] | None = None) -> str:
        """Commit a snapshot with ``whole`` tables written anew and ``more`` rows added to others.

        The urls of the stored postings must stay the same.
        """
        base = {n: f for n, f in self.folders().items() if n not in whole}
        loads = self._url_loads()
        return load.write_snapshot(whole | (more or {}), self.next_version(), base=base, issued=self.issued(),
                                   before_commit=lambda path: {"url_loads": loads})

    def data_files(self) -> dict[str, tuple[int, int]]:
        """Number and total bytes of the data files that readers of each table read."""
        def listed(folders: list[str]) -> tuple[int, int]:
            if not folders:
                return 0, 0
            files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                     .option("recursiveFileLookup", "true").load(folders))
            return tuple(files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first())

        return {n: listed(f) for n, f in self.folders().items()}

    def compact(self, min_folders: int = 8, file_bytes: int = FILE_BYTES) -> str | None:
        """Rewrite tables of ``min_folders`` or more folders into files of about ``file_bytes``.

        Tables with no more files than that, and those written by the last compaction,
        keep their folders.  Rows are unchanged.  Older folders stay where they are
        (earlier snapshots still list them).  Returns the new snapshot, or None when no
        table needed it.
        """
        snap, folders, busy = self.current(), self.folders(), {}
        done = load.read_manifest(self.spark, snap).get("compacted", {}) if snap else {}
        for name, (files, size) in self.data_files().items():
            wanted = max(1, -(-size // file_bytes))
            if len(folders[name]) >= min_folders and files > wanted and folders[name] != done.get(name):
                busy[name] = load.read_folders(self.spark, folders[name], name).coalesce(wanted)
        if not busy:
            return None
        rest = {n: f for n, f in folders.items() if n not in busy}
        loads = self._url_loads()
        return load.write_snapshot(
            busy, self.next_version(), base=rest, issued=self.issued(), partition_postings=False,
            before_commit=lambda path: {"url_loads": loads, "compacted": done | {n: [f"{path}/{n}.parquet"] for n in busy}})


def default_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"), root)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load.constraint_audit(t.company, t.crawl_log, t.job_posting, t.job_skill)


def cascade_delete(spark: SparkSession, root: str, company_ids: list[int] | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Remove companies (default id 1) and failed runs with their postings and skills.

    The remaining tables are written as a new committed snapshot; the report
    counts removed and remaining distinct rows per table.
    """
    t = Tables(spark, root)
    before = {n: getattr(t, n) for n in RELATIONAL_TABLES}
    after = load.cascade_delete(*[before[n] for n in RELATIONAL_TABLES], company_ids=company_ids)
    out_dir = out_dir or new_work_dir(spark, "cascade_delete")
    load.write_snapshot(after, out_dir, issued=load.highest_ids(before))
    reopened = {n: load.read_snapshot_table(spark, out_dir, n) for n in RELATIONAL_TABLES}
    return load.delete_report(before, reopened)


def relational_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Copy the relational tables, de-duplicated and typed; return job_posting reopened."""
    t = Tables(spark, root)
    out_dir = out_dir or new_work_dir(spark, "relational_snapshot")
    load.write_snapshot({n: getattr(t, n).distinct() for n in RELATIONAL_TABLES}, out_dir)
    return load.read_snapshot_table(spark, out_dir, "job_posting")


def _merge_exports(spark: SparkSession, root: str, wh: Warehouse,
                   cleaned: DataFrame, runs: DataFrame | None = None,
                   ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    before = wh.tables()
    new_rows = load.merge_postings(cleaned, before["company"], before["job_posting"],
                                   before["job_skill"], before["crawl_log"],
                                   runs=runs, issued=wh.issued(), only_new=wh.only_new)
    snap = wh.append(new_rows)
    return before, {n: load.read_snapshot_table(spark, snap, n) for n in RELATIONAL_TABLES}


def load_postings_to_tables(spark: SparkSession, root: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the export into the relational layer; one row per url of the merged postings."""
    wh = warehouse or default_warehouse(spark, root)
    cleaned = exports.clean_exports(Tables(spark, root).posting_export)
    _, after = _merge_exports(spark, root, wh, cleaned)
    return load.merged_postings_view(after["job_posting"])


def incremental_run_load(spark: SparkSession, root: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Log and load export runs absent from crawl_log; return the new log rows."""
    wh = warehouse or default_warehouse(spark, root)
    logged = wh.tables()["crawl_log"].select(F.col("id").alias("run_id")).distinct()
    fresh = Tables(spark, root).posting_export.join(logged, "run_id", "left_anti")
    before, after = _merge_exports(spark, root, wh, exports.clean_exports(fresh))
    old = before["crawl_log"].select("id").distinct()
    return after["crawl_log"].join(old, "id", "left_anti").orderBy("id")


def export_postings_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the export table as one crawler CSV per run and read the files back."""
    out_dir = out_dir or new_work_dir(spark, "export_postings_csv")
    export_csv.write_posting_csv(Tables(spark, root).posting_export, out_dir)
    return export_csv.read_posting_csv_files(spark, out_dir)


def import_csv_files(spark: SparkSession, path: str, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load crawler CSV files into a warehouse, which starts empty if nothing was committed to it.

    ``files`` lists each file's run and time, see ``read_listed_csv``.  A url takes its
    first loadable line, a company the first size that any loadable line gives.  Other
    lines are written with their ``failed_rule`` to the shared work folder, and returned.
    """
    if warehouse.current() is None:
        load.write_snapshot({n: spark.createDataFrame([], SCHEMAS[n]) for n in RELATIONAL_TABLES},
                            warehouse.next_version())
    work = new_work_dir(spark, "csv_import")
    raw = export_csv.read_listed_csv(spark, path, files)
    cleaned = exports.clean_exports(raw.filter(F.col("malformed_line").isNull()), clean_url=False)
    rule = F.coalesce(exports.failed_rule(), F.when(F.col("company").isNull(), "company_missing")
                      .when(F.col("position").isNull(), "position_missing"))
    (cleaned.withColumn("stored_url", F.col("url")).withColumn("url", blank_as_null("url"))
     .withColumn("failed_rule", rule).write.parquet(f"{work}/lines"))
    lines = spark.read.parquet(f"{work}/lines")
    malformed = (raw.filter(F.col("malformed_line").isNotNull()).select("run_id", "exported_at", "company", "malformed_line")
                 .withColumn("failed_rule", F.lit("malformed_line")))
    (lines.filter("failed_rule IS NOT NULL").unionByName(malformed, allowMissingColumns=True)
     .write.parquet(f"{work}/rejected"))

    loadable = lines.filter("failed_rule IS NULL")
    order = F.struct("exported_at", "run_id", "stored_url")
    sizes = (loadable.filter("company_size IS NOT NULL").groupBy("company")
             .agg(F.min_by("company_size", order).alias("company_size")))
    first = loadable.groupBy("url").agg(F.min_by(F.struct(*[c for c in lines.columns if c != "url"]), order).alias("r"))
    first = first.select("url", "r.*").drop("company_size", "stored_url", "failed_rule").join(sizes, "company", "left")

    before = warehouse.tables()
    new_rows = load.merge_postings(first, before["company"], before["job_posting"], before["job_skill"],
                                   before["crawl_log"], issued=warehouse.issued(),
                                   only_new=warehouse.only_new)
    new_rows["crawl_log"] = load.run_log_rows(lines, before["crawl_log"], files.select("run_id", "exported_at"))
    warehouse.append(new_rows)
    return spark.read.parquet(f"{work}/rejected")


def warehouse_from_csv(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the export as one CSV file per run and build new relational tables from the files alone.

    Returned are the stored postings with their company and skills.
    """
    wh = warehouse or default_warehouse(spark, root)
    export = Tables(spark, root).posting_export
    path = new_work_dir(spark, "plain_csv")
    export_csv.write_posting_csv(export, path)
    written = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
               .select(F.col("_metadata.file_path").alias("file")))
    run = F.regexp_extract("file", r"/run_id=(-?[0-9]+)/[^/]*$", 1).try_cast("long")
    times = export.groupBy("run_id").agg(F.min("exported_at").alias("exported_at"))
    import_csv_files(spark, path, written.withColumn("run_id", run).join(times, "run_id"), wh)

    t = wh.tables()
    skills = t["job_skill"].groupBy(F.col("posting_id").alias("id")).agg(
        F.array_sort(F.collect_set("skill_name")).alias("skills"))
    companies = t["company"].select(F.col("id").alias("company_id"), "company_name", "company_size")
    return (t["job_posting"].join(companies, "company_id").join(skills, "id", "left")
            .select("url", "crawl_log_id", "company_name", "company_size", "position", "position_category",
                    "employment_type", "city", "location", "duration", "salary",
                    F.coalesce("skills", F.array().cast("array<string>")).alias("skills"), "skill_count"))


def end_to_end_refresh(spark: SparkSession, root: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Parse unloaded runs from pages, export, merge, publish views and return skill demand."""
    wh = warehouse or default_warehouse(spark, root)
    t = Tables(spark, root)
    current = wh.tables()
    work = new_work_dir(spark, "end_to_end_refresh")
    # The few new runs, stored: Spark then knows their size and need not shuffle page HTML.
    logged = current["crawl_log"].select(F.col("id").alias("run_id")).distinct()
    (t.listing_page.select("run_id").distinct().join(logged, "run_id", "left_anti")
     .write.parquet(f"{work}/new_runs"))
    new_runs = spark.read.schema("run_id long").parquet(f"{work}/new_runs")
    listing = t.listing_page.join(new_runs, "run_id", "left_semi")
    detail = t.detail_page.join(new_runs, "run_id", "left_semi")
    records = page_jobs.crawl_postings(listing, detail)
    records.write.mode("errorifexists").parquet(f"{work}/postings")
    stored = spark.read.parquet(f"{work}/postings")
    export_csv.write_posting_csv(stored, f"{work}/csv")
    runs = listing.groupBy("run_id").agg(F.min("fetched_at").alias("exported_at"))
    as_export = stored.join(runs, "run_id").withColumn(
        "skills", F.array_join("skills", export_csv.SKILL_SEPARATOR))
    cleaned = exports.clean_exports(as_export)
    _merge_exports(spark, root, wh, cleaned, runs)
    publish_views(spark, wh.folders())
    return spark.table("mart_skill_demand")


# ------------------------------------------------------------ published views

def _pct(n: str, d: str) -> str:
    return f"CAST((2000 * ({n}) + ({d})) div (2 * ({d})) AS DOUBLE) / 10"


def _mean(s: str, n: str) -> str:
    return f"CAST((20 * ({s}) + ({n})) div (2 * ({n})) AS DOUBLE) / 10"


_CATEGORY_POS = ("CASE {c} WHEN '데이터분석가' THEN 1 WHEN '데이터사이언티스트' THEN 2 "
                 "WHEN 'DE/ML엔지니어' THEN 3 WHEN '기획/전략' THEN 4 WHEN '리서치/컨설팅' THEN 5 "
                 "WHEN '기타' THEN 6 ELSE 7 END")

# The five marts as Spark SQL over the relational table views.  Stored as
# SQL text, a view is re-analysed on every query and so sees new files.
MART_VIEW_SQL = {
    "mart_skill_demand": f"""
        SELECT skill_name, posting_count,
               {_pct('posting_count', '(SELECT count(DISTINCT id) FROM job_posting)')} AS demand_rate_pct,
               CAST(rank() OVER (ORDER BY posting_count DESC) AS INT) AS skill_rank
        FROM (SELECT skill_name, count(DISTINCT posting_id) AS posting_count
              FROM job_skill GROUP BY skill_name)""",
    "mart_job_summary": f"""
        SELECT position_category, employment_type, city, company_size, posting_count,
               {_pct('posting_count', 'sum(posting_count) OVER ()')} AS share_pct,
               {_mean('s', 'n')} AS avg_skill_count
        FROM (SELECT p.position_category, p.employment_type, p.city, c.company_size,
                     count(*) AS posting_count, sum(p.skill_count) AS s, count(p.skill_count) AS n
              FROM (SELECT DISTINCT * FROM job_posting) p JOIN company c ON p.company_id = c.id
              GROUP BY ALL)""",
    "mart_skill_by_position": """
        SELECT position_category, skill_name, posting_count,
               CAST(rank() OVER (PARTITION BY position_category ORDER BY posting_count DESC)
                    AS INT) AS rank_within_category
        FROM (SELECT p.position_category, s.skill_name, count(*) AS posting_count
              FROM (SELECT DISTINCT id, position_category FROM job_posting) p
              JOIN (SELECT DISTINCT * FROM job_skill) s ON p.id = s.posting_id GROUP BY ALL)""",
    "mart_entry_level_postings": """
        SELECT p.id, c.company_name, c.company_size, p.position, p.position_category,
               p.employment_type, p.city, p.salary, p.skill_count, p.url, l.crawled_at
        FROM (SELECT DISTINCT * FROM job_posting WHERE employment_type IN ('인턴', '신입')) p
        JOIN company c ON p.company_id = c.id JOIN crawl_log l ON p.crawl_log_id = l.id""",
    "mart_company_hiring_volume": f"""
        SELECT company_name, company_size, count(*) AS total_postings,
               CAST(size(collect_set(position_category)) AS BIGINT) AS position_variety,
               {_mean('sum(skill_count)', 'count(skill_count)')} AS avg_skill_count,
               array_join(transform(array_sort(transform(collect_set(position_category),
                   x -> named_struct('k', {_CATEGORY_POS.format(c='x')}, 'v', x))), s -> s.v), ',')
                 AS position_categories
        FROM (SELECT c.company_name, c.company_size, p.position_category, p.skill_count
              FROM company c JOIN (SELECT DISTINCT * FROM job_posting) p ON c.id = p.company_id)
        GROUP BY company_name, company_size""",
}


def register_table_views(spark: SparkSession, folders: dict[str, list[str]],
                         database: str | None = None) -> None:
    """Name each relational table as a view over its folders that re-lists files per query."""
    for name in RELATIONAL_TABLES:
        fields = SCHEMAS[name].fields
        cols = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
        parts = (" UNION ALL ".join(f"SELECT {cols} FROM parquet.`{f}`" for f in folders[name])
                 or f"SELECT {nothing} WHERE false")
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {parts}" if database is None
                  else f"CREATE OR REPLACE VIEW {database}.{name} AS {parts}")


def publish_views(spark: SparkSession, folders: dict[str, list[str]],
                  database: str | None = None) -> list[str]:
    """Create the table and mart views; returns the names of the marts.

    With a ``database`` of the catalog they are stored there and outlive the
    session.  Otherwise they are temporary views of this session.
    """
    register_table_views(spark, folders, database)
    if database is None:
        for name, sql in MART_VIEW_SQL.items():
            spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {sql}")
        return list(MART_VIEW_SQL)
    return _catalog_marts(spark, database)


def _catalog_marts(spark: SparkSession, database: str) -> list[str]:
    # Named here, the tables are those of the database, whatever temporary views exist.
    tables = ", ".join(f"{n} AS (SELECT * FROM {database}.{n})" for n in RELATIONAL_TABLES)
    for name, sql in MART_VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS WITH {tables} {sql}")
    return [f"{database}.{name}" for name in MART_VIEW_SQL]


def store_missing_tables(spark: SparkSession, root: str, database: str) -> None:
    """Copy the relational tables into a database that lacks them; those it has stay as they are.

    Each copy gets a folder of its own under the database's location.
    """
    location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    for name in RELATIONAL_TABLES:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            (read_table(spark, root, name).write.option("path", f"{location}/{name}-{uuid.uuid4().hex[:8]}")
             .saveAsTable(f"{database}.{name}"))


def default_database(root: str) -> str:
    """A database name of its own for every folder of tables."""
    return f"hirelake_marts_{zlib.crc32(root.rstrip('/').encode()):08x}"


def catalog_mart_views(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Publish the relational tables and the five mart views in a database of the catalog.

    The database is created if missing.  Tables that it already has are kept, with all
    rows added to them since; only the views are made anew.  Returned is what another
    session sees: each view's rows and columns.
    """
    database = database or default_database(root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    store_missing_tables(spark, root, database)
    other = spark.newSession()
    views = [(name, other.table(name)) for name in _catalog_marts(spark, database)]
    return spark.createDataFrame(
        [(name.removeprefix(f"{database}."), view.count(), sorted(view.columns)) for name, view in views],
        "view_name string, row_count long, columns array<string>")


def publish_mart_views(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Publish the five mart views and report how many rows each returns now."""
    base = root.rstrip("/")
    names = publish_views(spark, {n: [f"{base}/{n}.parquet"] for n in RELATIONAL_TABLES}, database)
    counts = [spark.table(n).select(F.lit(n).alias("view_name"),
                                    F.count(F.lit(1)).alias("row_count")) for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out



# ---------------------------------------------------------------- SQL checks

def _dups(table: str, keys: str) -> str:
    return (f"(SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM {table}) "
            f"GROUP BY {keys} HAVING count(*) > 1))")


def _cnt(table: str, cond: str) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {cond})"


def _orph(table: str, fk: str, parent: str) -> str:
    return (f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) t "
            f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = t.{fk}))")


def _rep(table: str) -> str:
    return (f"((SELECT count(*) FROM {table}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))")


_AUDIT_RULES = [
    ("company", "repeated_rows", _rep("company")),
    ("company", "primary_key", _dups("company", "id")),
    ("crawl_log", "repeated_rows", _rep("crawl_log")),
    ("crawl_log", "primary_key", _dups("crawl_log", "id")),
    ("job_posting", "repeated_rows", _rep("job_posting")),
    ("job_posting", "primary_key", _dups("job_posting", "id")),
    ("job_skill", "repeated_rows", _rep("job_skill")),
    ("job_skill", "primary_key", _dups("job_skill", "id")),
    ("company", "unique_name", _dups("company", "company_name")),
    ("company", "enum_company_size",
     _cnt("company", "company_size NOT IN ('대기업', '중견기업', '외국계', '스타트업')")),
    ("company", "length_company_name", _cnt("company", "length(company_name) > 120")),
    ("crawl_log", "enum_status", _cnt("crawl_log", "status NOT IN ('success', 'partial', 'failed')")),
    ("crawl_log", "length_source_url", _cnt("crawl_log", "length(source_url) > 255")),
    ("job_posting", "unique_url", _dups("job_posting", "url")),
    ("job_posting", "enum_position_category", _cnt(
        "job_posting", "position_category NOT IN ('데이터분석가', '데이터사이언티스트', "
        "'DE/ML엔지니어', '기획/전략', '리서치/컨설팅', '기타')")),
    ("job_posting", "enum_employment_type", _cnt(
        "job_posting", "employment_type NOT IN ('인턴', '신입', '정규직', '계약직', '경력')")),
    ("job_posting", "fk_company_id", _orph("job_posting", "company_id", "company")),
    ("job_posting", "fk_crawl_log_id", _orph("job_posting", "crawl_log_id", "crawl_log")),
    *[("job_posting", f"length_{c}", _cnt("job_posting", f"length({c}) > {n}"))
      for c, n in [("position", 200), ("city", 30), ("location", 255), ("duration", 100),
                   ("salary", 100), ("url", 512)]],
    ("job_skill", "unique_posting_skill", _dups("job_skill", "posting_id, skill_name")),
    ("job_skill", "fk_posting_id", _orph("job_skill", "posting_id", "job_posting")),
    ("job_skill", "length_skill_name", _cnt("job_skill", "length(skill_name) > 60")),
]

CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, CAST({q} AS BIGINT) AS violations"
    for t, r, q in _AUDIT_RULES)

CASCADE_DELETE_SQL = """
WITH runs AS (SELECT id FROM crawl_log WHERE status = 'failed'),
c AS (SELECT DISTINCT * FROM company), l AS (SELECT DISTINCT * FROM crawl_log),
p AS (SELECT DISTINCT * FROM job_posting), s AS (SELECT DISTINCT * FROM job_skill),
gone AS (SELECT id FROM p WHERE company_id = 1 OR crawl_log_id IN (SELECT id FROM runs)),
kept AS (
  SELECT 'company' AS table_name, count(*) FILTER (WHERE id <> 1) AS remaining_rows,
         count(*) AS total FROM c
  UNION ALL SELECT 'crawl_log', count(*) FILTER (WHERE id NOT IN (SELECT id FROM runs)),
         count(*) FROM l
  UNION ALL SELECT 'job_posting', count(*) FILTER (WHERE id NOT IN (SELECT id FROM gone)),
         count(*) FROM p
  UNION ALL SELECT 'job_skill', count(*) FILTER (WHERE posting_id NOT IN (SELECT id FROM gone)),
         count(*) FROM s
)
SELECT table_name, CAST(total - remaining_rows AS BIGINT) AS removed_rows,
       CAST(remaining_rows AS BIGINT) AS remaining_rows
FROM kept
"""

RELATIONAL_SNAPSHOT_SQL = """
SELECT DISTINCT id, company_id, crawl_log_id, position, position_category, employment_type,
       city, location, duration, salary, skill_count, url, created_at
FROM job_posting
"""

_WS = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

INCREMENTAL_RUN_LOAD_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM posting_export WHERE run_id NOT IN (SELECT id FROM crawl_log)),
g AS (
  SELECT run_id, min(exported_at) AS crawled_at, count(*) AS n,
         bool_or(coalesce(regexp_replace(company_size, '^{_WS}+|{_WS}+$', '', 'g'), '') = '')
           AS partial
  FROM r GROUP BY run_id
)
SELECT run_id AS id, crawled_at, 'https://jobs.example.com/data' AS source_url,
       CAST((n + 19) // 20 AS INTEGER) AS total_pages, CAST(n AS INTEGER) AS total_rows,
       CASE WHEN n = 0 THEN 'failed' WHEN partial THEN 'partial' ELSE 'success' END AS status,
       CAST(NULL AS VARCHAR) AS note
FROM g ORDER BY id
"""

EXPORT_POSTINGS_CSV_SQL = """
SELECT run_id, coalesce(company, '') AS company, coalesce(position, '') AS position,
       coalesce(employment_type, '') AS employment_type, coalesce(location, '') AS location,
       coalesce(city, '') AS city, coalesce(duration, '') AS duration,
       coalesce(salary, '') AS salary, coalesce(skills, '') AS skills,
       coalesce(CAST(skill_count AS VARCHAR), '') AS skill_count,
       coalesce(company_size, '') AS company_size,
       coalesce(position_category, '') AS position_category, coalesce(url, '') AS url
FROM posting_export
"""

PUBLISH_MART_VIEWS_SQL = """
WITH p AS (SELECT DISTINCT * FROM job_posting), s AS (SELECT DISTINCT * FROM job_skill)
SELECT 'mart_skill_demand' AS view_name,
       CAST((SELECT count(DISTINCT skill_name) FROM job_skill) AS BIGINT) AS row_count
UNION ALL SELECT 'mart_job_summary', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT p.position_category, p.employment_type, p.city, c.company_size
  FROM p JOIN company c ON p.company_id = c.id)
UNION ALL SELECT 'mart_skill_by_position', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT p.position_category, s.skill_name FROM p JOIN s ON p.id = s.posting_id)
UNION ALL SELECT 'mart_entry_level_postings', CAST(count(*) AS BIGINT) FROM p
  JOIN company c ON p.company_id = c.id JOIN crawl_log l ON p.crawl_log_id = l.id
  WHERE p.employment_type IN ('인턴', '신입')
UNION ALL SELECT 'mart_company_hiring_volume', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT c.company_name, c.company_size FROM company c JOIN p ON c.id = p.company_id)
"""
