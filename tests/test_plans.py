"""Physical plans: no Python on relational jobs, pruned scans, broadcast dimension joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from hirelake.plans import classify, marts, reports
from support import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [marts.mart_skill_demand, marts.mart_job_summary, marts.mart_skill_by_position,
            marts.mart_entry_level_postings, marts.mart_company_hiring_volume,
            reports.skill_top10, reports.size_skill_demand, reports.distribution,
            reports.market_kpis, reports.skill_pair_cooccurrence, reports.repost_candidates,
            classify.classify_city, classify.classify_position_category,
            classify.fetch_health_by_run]


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_relational_jobs_stay_in_the_jvm(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark):
    df = marts.mart_skill_demand(spark, data_dir("sf0.01"))
    df.collect()
    text = plan_of(df)
    assert "ReadSchema: struct<posting_id:bigint,skill_name:string>" in text
    assert "ReadSchema: struct<id:bigint>" in text
    assert "position_category" not in text and "salary" not in text


def test_fetch_health_never_reads_whole_pages_into_a_shuffle(spark):
    df = classify.fetch_health_by_run(spark, data_dir("sf0.01"))
    df.collect()
    plan = plan_of(df)
    exchanges = [block for block in plan.split("\n\n") if ") Exchange" in block]
    assert exchanges and all("html" not in block for block in exchanges)


def test_company_dimension_is_broadcast(spark):
    df = marts.mart_job_summary(spark, data_dir("sf0.01"))
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)
