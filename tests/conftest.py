"""Shared fixtures: one local Spark session and DuckDB checks over the same tables."""

from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from support import PROJECT_TABLES, data_dir


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="hirelake-test-")
    builder = (SparkSession.builder.master("local[*]")
               .appName("hirelake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", f"{work}/warehouse"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    duckdb = pytest.importorskip("duckdb")

    def run(scale: str, sql: str):
        con = duckdb.connect()
        root = data_dir(scale)
        for t in PROJECT_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()

    return run
