"""Marts and report queries agree with their SQL statements run in DuckDB."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir
from hirelake.plans import marts, reports

CASES = [
    (marts.mart_skill_demand, marts.SKILL_DEMAND_SQL),
    (marts.mart_job_summary, marts.JOB_SUMMARY_SQL),
    (marts.mart_skill_by_position, marts.SKILL_BY_POSITION_SQL),
    (marts.mart_entry_level_postings, marts.ENTRY_LEVEL_SQL),
    (marts.mart_company_hiring_volume, marts.COMPANY_HIRING_VOLUME_SQL),
    (reports.skill_top10, reports.SKILL_TOP10_SQL),
    (reports.size_skill_demand, reports.SIZE_SKILL_DEMAND_SQL),
    (reports.size_skill_pivot, reports.SIZE_SKILL_PIVOT_SQL),
    (reports.employment_distribution, reports.EMPLOYMENT_DISTRIBUTION_SQL),
    (reports.city_skill_stats, reports.CITY_SKILL_STATS_SQL),
    (reports.distribution, reports.DISTRIBUTION_SQL),
    (reports.top_companies, reports.TOP_COMPANIES_SQL),
    (reports.skill_leaderboard, reports.SKILL_LEADERBOARD_SQL),
    (reports.skill_group_demand, reports.SKILL_GROUP_DEMAND_SQL),
    (reports.salary_disclosure_by_size, reports.SALARY_DISCLOSURE_SQL),
    (reports.repost_candidates, reports.REPOST_CANDIDATES_SQL),
    (reports.market_kpis, reports.MARKET_KPIS_SQL),
    (reports.skill_demand_by_month, reports.SKILL_DEMAND_BY_MONTH_SQL),
    (reports.skill_pair_cooccurrence, reports.SKILL_PAIR_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, scale, job, sql):
    df = job(spark, data_dir(scale))
    cols, rows = duck(scale, sql)
    assert len(rows) > 0
    assert_same_rows(df, cols, rows)
