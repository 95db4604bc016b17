"""Skill demand of periods from stored run summaries, against plain sets of urls."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from support import data_dir
from hirelake.operators import exports
from hirelake.operators.run_summaries import RunSummaries
from hirelake.plans import exports as export_jobs
from hirelake.sources.tables import Tables


def expected_demand(rows, days):
    """{(run, skill): (postings, period postings)} from rows (run_id, exported_at, url, skills)."""
    times = {}
    for run, at, _, _ in rows:
        times[run] = min(at, times.get(run, at))
    found = {}
    for run, until in times.items():
        inside = [r for r in rows if until - timedelta(days=days) < times[r[0]] <= until and r[2] is not None]
        whole = {r[2] for r in inside}
        for skill in {s for r in inside for s in r[3] or []}:
            found[run, skill] = (len({r[2] for r in inside if skill in (r[3] or [])}), len(whole))
    return found


def test_periods_of_made_up_runs(spark, tmp_path):
    # Made-up runs: 2 and 3 lie exactly 10 days apart, and run 4 lists nothing with a skill.
    day = datetime(2026, 1, 1)
    rows = [(1, day, "a", ["SQL"]), (1, day, "b", None), (2, day + timedelta(3), "a", ["SQL", "R"]),
            (2, day + timedelta(3, 5), "c", ["R"]), (3, day + timedelta(13), "a", ["R"]), (3, day + timedelta(13), None, ["X"]),
            (4, day + timedelta(60), "d", [])]
    schema = "run_id long, exported_at timestamp_ntz, url string, skills array<string>"
    summaries = RunSummaries(spark, str(tmp_path))
    summaries.add(spark.createDataFrame(rows[:2], schema))
    for _ in range(2):  # the second time, every run is known
        summaries.add(summaries.unknown(spark.createDataFrame(rows, schema)))
    got = {(r.run_id, r.skill_name): (r.postings, r.period_postings) for r in summaries.demand(10).collect()}
    assert got == expected_demand(rows, 10)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_within_five_percent(spark, scale):
    cleaned = exports.clean_exports(Tables(spark, data_dir(scale)).posting_export)
    rows = [tuple(r) for r in cleaned.select("run_id", "exported_at", "url", "skills").collect()]
    got = export_jobs.skill_demand_any_period(spark, data_dir(scale)).collect()
    expected = expected_demand(rows, 90)
    assert {(r.run_id, r.skill_name) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        assert (r.postings, r.period_postings) == pytest.approx(expected[r.run_id, r.skill_name], rel=0.05)
        assert r.share_pct == pytest.approx(100 * r.postings / r.period_postings)
