"""Approximate queries stay within their stated error; results ignore partitioning."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import data_dir, rows_of
from hirelake.operators import marts, reports
from hirelake.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_skill_demand_within_five_percent(spark, scale):
    t = Tables(spark, data_dir(scale))
    exact = {r.skill_name: r for r in marts.mart_skill_demand(t.job_skill, t.job_posting).collect()}
    approx = {r.skill_name: r for r in reports.approx_skill_demand(t.job_skill, t.job_posting).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert abs(a.posting_count - e.posting_count) <= 0.05 * e.posting_count
        assert abs(a.demand_rate_pct - e.demand_rate_pct) <= 0.05 * e.demand_rate_pct + 1e-9


def test_sketched_counts_stay_within_error(spark):
    # Made-up skill rows: one skill on 1.2 million postings, another on ten.
    t = Tables(spark, data_dir("sf0.01"))
    rows = spark.range(1_500_000).select(
        "id", (F.col("id") % 1_200_000).alias("posting_id"), F.lit("SQL").alias("skill_name")).union(
        spark.range(10).select("id", "id", F.lit("Python")))
    approx = {r.skill_name: r.posting_count for r in reports.approx_skill_demand(rows, t.job_posting).collect()}
    assert approx["Python"] == 10
    assert abs(approx["SQL"] - 1_200_000) <= 0.05 * 1_200_000


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_skill_count_quantiles_rank_error(spark, scale):
    t = Tables(spark, data_dir(scale))
    got = {r.position_category: r for r in reports.skill_count_quantiles(t.job_posting).collect()}
    rows = t.job_posting.select("id", "position_category", "skill_count").distinct().collect()
    by_cat: dict = {}
    for r in rows:
        by_cat.setdefault(r.position_category, []).append(r.skill_count)
    assert set(by_cat) == set(got)
    for cat, values in by_cat.items():
        v = sorted(values)
        n = len(v)
        g = got[cat]
        assert g.postings == n and g.p50 <= g.p90
        for q, value in ((0.5, g.p50), (0.9, g.p90)):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, max(lo, math.ceil((q + 0.01) * n)))
            assert value in v[lo - 1:hi], (cat, q)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=st.integers(min_value=1, max_value=13), seed=st.integers(0, 10_000))
def test_marts_ignore_partitioning(spark, parts, seed):
    t = Tables(spark, data_dir("odd"))
    base_p, base_s, base_c = t.job_posting, t.job_skill, t.company
    shuffled_p = base_p.orderBy(F.rand(seed)).repartition(parts)
    shuffled_s = base_s.orderBy(F.rand(seed + 1)).repartition(parts)
    for build in (lambda p, s: marts.mart_skill_demand(s, p),
                  lambda p, s: marts.mart_job_summary(p, base_c),
                  lambda p, s: reports.skill_pair_cooccurrence(p, s)):
        assert sorted(rows_of(build(base_p, base_s)), key=repr) == \
            sorted(rows_of(build(shuffled_p, shuffled_s)), key=repr)
