"""All panels of the market dashboard as one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators import marts, reports
from hirelake.sources.storage import shared_root

DIMENSIONS = ["position_category", "employment_type", "company_size", "city"]
#: Skills of the two panels that show a fixed choice, in display order.
SKILL_PANELS = {
    "languages": ["Python", "SQL", "R", "TensorFlow", "PyTorch"],
    "infrastructure": ["Airflow", "AWS", "데이터 파이프라인", "Spark", "GCP", "BigQuery", "Azure", "ETL"],
}
NO_VALUE = "기타(미표기)"
TOP_COMPANIES = 15


def _panel(name: str | Column, order: Column, label: str, value: str, items: DataFrame) -> DataFrame:
    panel = F.lit(name) if isinstance(name, str) else name
    return items.select(panel.alias("panel"), order.cast("int").alias("item_order"),
                        F.col(label).alias("label"), F.col(value).cast("double").alias("value"))


def dashboard_panels(job_posting: DataFrame, company: DataFrame, job_skill: DataFrame) -> DataFrame:
    """One row per item of a panel: panel, item_order from 1, label, value."""
    kpis = reports.market_kpis(job_posting, company)
    figures = kpis.select(F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in kpis.columns])))
    panels = [_panel("kpi", F.col("pos") + 1, "label", "value", figures.select("pos", "col.*"))]

    shares = (reports.distribution(job_posting, company).filter(F.col("dimension").isin(DIMENSIONS))
              .withColumn("label", F.coalesce("value", F.lit(NO_VALUE))))
    by_size = Window.partitionBy("dimension").orderBy(F.desc("postings"), "label")
    panels.append(_panel(F.col("dimension"), F.row_number().over(by_size), "label", "postings", shares))

    companies = reports.top_companies(job_posting, company, TOP_COMPANIES)
    panels.append(_panel("companies", F.col("company_rank"), "company_name", "postings", companies))

    # One row per skill of the vocabulary; three panels read it.
    shared_root(job_skill.sparkSession)
    demand = marts.mart_skill_demand(job_skill, job_posting).checkpoint()
    board = reports.skill_leaderboard(demand)
    panels.append(_panel("skills", F.col("board_rank"), "skill_name", "posting_count", board))
    for name, skills in SKILL_PANELS.items():
        shown = job_skill.sparkSession.createDataFrame(list(enumerate(skills, 1)), "pos int, skill_name string")
        counts = (shown.join(demand.select("skill_name", "posting_count"), "skill_name", "left")
                  .fillna(0, ["posting_count"]))
        panels.append(_panel(name, F.col("pos"), "skill_name", "posting_count", counts))
    return reduce(DataFrame.unionByName, panels)
