"""Helpers shared by the tests: data folders and row comparison."""

from __future__ import annotations

import math
import os
from pathlib import Path

PROJECT_TABLES = ["listing_page", "detail_page", "posting_export", "company", "crawl_log",
                  "job_posting", "job_skill"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, expected_cols, expected_rows, ordered=False):
    assert df.columns == list(expected_cols)
    got = rows_of(df)
    exp = [tuple(_norm(x) for x in r) for r in expected_rows]
    if not ordered:
        key = repr
        got, exp = sorted(got, key=key), sorted(exp, key=key)
    assert got == exp
