"""Keywords of role categories against a plain count of words."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import pytest

from support import data_dir
from hirelake.functions.rules import POSITION_CATEGORIES
from hirelake.operators import keywords
from hirelake.plans import pages
from hirelake.sources.tables import Tables
from hirelake.streaming.jobs import stream_current_postings


def words(text):
    runs = re.findall(r"(?:[^\W_]|[+#])+", unicodedata.normalize("NFC", text or "").lower())
    return {w for w in runs if any(map(str.isalpha, w))}


def test_keywords_equal_plain_counts(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    first = {}
    for r in sorted(t.job_posting.distinct().collect(), key=lambda r: r.id):
        first.setdefault(r.url, r)
    fetch = {r.url: r.fetch_id for r in stream_current_postings(spark, root).collect()}
    texts = {r.fetch_id: r.main_text for r in pages.detail_main_text(spark, root).collect()}
    rows = [(r.position_category, words(texts[fetch[u]]) - words(r.position)) for u, r in first.items()
            if u in fetch and r.position_category in POSITION_CATEGORIES]
    size, inside, anywhere = Counter(c for c, _ in rows), Counter(), Counter()
    for category, own in rows:
        inside.update((category, w) for w in own)
        anywhere.update(own)
    expected = {c: [] for c in size}
    for (category, word), n in inside.items():
        total, w, k = len(rows), anywhere[word], size[category]
        if n * total > w * k:
            cells = [(n, k, w), (k - n, k, total - w), (w - n, total - k, w), (total - k - w + n, total - k, total - w)]
            expected[category].append((-2 * sum(o * math.log(o * total / (a * b)) for o, a, b in cells if o), word, n))
    got = {(r.position_category, r.word_rank): r for r in pages.role_keywords(spark, root).collect()}
    assert len(got) == sum(min(30, len(x)) for x in expected.values()) > 0
    for category, ranked in expected.items():
        for rank, (score, _, _) in enumerate(sorted(ranked)[:30], 1):
            row = got[category, rank]
            assert row.score == pytest.approx(-score)
            assert (row.word, row.postings) in {(w, n) for s, w, n in ranked if s == pytest.approx(score)}


def test_texts_reach_python_a_few_at_a_time(spark):
    """Arrow batches hold 10,000 texts, however long; plain Python UDFs get a hundred."""
    plan = spark.createDataFrame([], "text string").select(keywords.words("text"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
