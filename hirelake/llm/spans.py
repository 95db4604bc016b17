"""Reporting spans of whole texts: counts by kind, a digest of the plain ones, and all of them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A kind, its start and its end (exclusive) in code points.
Span = tuple[str, int, int]


def listed(spans: Sequence[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of each span by start, then kind in the order of ``kinds``, comma-joined."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2])))


def span_report(docs: DataFrame, find: Callable[[str], tuple[list[Span], list[Span]]],
                counted: Sequence[str], kinds: Sequence[str]) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_<kind> for ``counted``, n_added, base_sha256, spans.

    ``find`` returns the spans that a text's patterns match directly, and those
    that the method adds.  Counts and the digest cover the direct ones, ``spans``
    lists both.  Null texts count as empty.
    """
    counts = [f"n_{kind}" for kind in counted]
    fields = ", ".join(f"{c}: long" for c in [*counts, "n_added"])

    @F.pandas_udf(f"struct<{fields}, base_sha256: string, spans: string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, added = find(text or "")
            found = [kind for kind, _, _ in base]
            rows.append((*map(found.count, counted), len(added),
                         hashlib.sha256(listed(base, kinds).encode()).hexdigest(),
                         listed(base + added, kinds)))
        return pd.DataFrame(rows, columns=[*counts, "n_added", "base_sha256", "spans"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
