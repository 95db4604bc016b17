"""Reconciliation of crawl runs, against plain sets of urls."""

from __future__ import annotations

import re

import pytest

from support import data_dir
from hirelake.plans import pages
from hirelake.sources.tables import Tables


def key(url):
    return re.sub("/+$", "", url.strip().split("#")[0])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_run_is_traced(spark, tmp_path, scale):
    t = Tables(spark, data_dir(scale))
    sets = {"listed": pages.collect_posting_links(spark, data_dir(scale)), "exported": t.posting_export,
            "fetched": t.detail_page.filter("http_status = 200 AND html IS NOT NULL")}
    sets = {name: {(r.run_id, key(r.url)) for r in df.select("run_id", "url").collect()} for name, df in sets.items()}
    stored = {key(r.url) for r in t.job_posting.select("url").collect()}
    logged = {r.id: r.total_rows for r in t.crawl_log.collect()}
    runs = {r.run_id for df in (t.listing_page, t.detail_page, t.posting_export) for r in df.select("run_id").distinct().collect()}
    rows = pages.run_reconciliation(spark, data_dir(scale), str(tmp_path)).collect()
    assert sorted(r.run_id for r in rows) == sorted(runs | logged.keys())
    lost = set()
    for r in rows:
        listed, fetched, exported = ({u for run, u in sets[n] if run == r.run_id} for n in ("listed", "fetched", "exported"))
        gone = listed - exported - stored
        lost |= {(r.run_id, u) for u in gone}
        assert tuple(r)[1:] == (len(listed), len(listed & fetched), len(listed & exported), len(listed & stored), len(gone),
                                len((fetched | exported) - listed), logged.get(r.run_id))
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/lost").collect()} == lost
