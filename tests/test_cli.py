"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import tempfile

from hirelake.__main__ import job_names, main
from hirelake.plans import marts
from support import data_dir


def test_runner_writes_job_output(spark):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/skill_demand"
    assert main(["mart_skill_demand", data_dir("sf0.01"), "--output", out]) == 0
    written = spark.read.parquet(out)
    expected = marts.mart_skill_demand(spark, data_dir("sf0.01"))
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_runner_lists_jobs_only():
    jobs = job_names()
    assert {"mart_skill_demand", "crawl_to_postings", "stream_run_progress"} <= set(jobs)
    assert "start_run_progress" not in jobs and "default_warehouse" not in jobs
