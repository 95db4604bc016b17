"""Benchmark decontamination by winnowing.

A benchmark item is cut into windows of ``WINDOW`` consecutive words; an item
with fewer words is one window.  Of a window of n words, the smallest hash of
its runs of (n + 1) // 2 words is the fingerprint.  A document's windows are
fingerprinted alike, by a sliding minimum, so every shared window shares its
fingerprint.  Fingerprints found on both sides are extended: the whole window
is compared, and its words are marked.

The benchmark is sent to the tasks in blocks of a bounded number of windows; the
documents pass each block in turn, and carry along what was found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import written
from hirelake.llm.words import ASCII_PUNCTUATION, WordHasher, runs

WINDOW = 10
#: Windows in one block; a block takes about 40 bytes for each in every Python worker.
BLOCK_WINDOWS = 1_000_000
_FOUND = "struct<n_words: long, ranges: array<long>, items: array<string>>"


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, the smallest hash of its runs of (length + 1) // 2."""
    k = (length + 1) // 2
    hashes = runs(words, k)
    count = max(0, len(words) - length + 1)
    least = hashes[:count]
    for i in range(1, length - k + 1):
        least = np.minimum(least, hashes[i:i + count])
    return least


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows (item, length, fingerprint, hash): every window of every item; null texts have none."""
    hasher = WordHasher(ASCII_PUNCTUATION)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                words = hasher(text)
                if length := min(window, len(words)):
                    yield pd.DataFrame({
                        "item": item, "length": length,
                        "fingerprint": fingerprints(words, length).view(np.int64),
                        "hash": runs(words, length).view(np.int64)})

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return items.mapInPandas(cut, "item string, length int, fingerprint long, hash long").distinct()


class WindowIndex:
    """The windows of one length: a bit map and a sorted list of fingerprints, and sorted windows."""

    def __init__(self, rows: pd.DataFrame):
        self.marks = np.unique(rows["fingerprint"].to_numpy().view(np.uint64))
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self.marks >> np.uint64(44)] = True
        hashes = rows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], rows["item"].to_numpy()[order]

    def find(self, words: np.ndarray, length: int) -> tuple[np.ndarray, set[str]]:
        """Starts of the windows in ``words`` that items have too, and those items."""
        least = fingerprints(words, length)
        at = np.flatnonzero(self.bits[least >> np.uint64(44)])
        at = at[np.isin(least[at], self.marks)]
        if not len(at):
            return at, set()
        first, last = int(at[0]), int(at[-1])
        hashes = runs(words[first:last + length], length)[at - first]
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        spans = {(a, b) for a, b in zip(low.tolist(), high.tolist()) if a < b}
        return at[low < high], {x for a, b in spans for x in self.items[a:b]}


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` with one more column ``found``: n_words, ranges, items.

    ``ranges`` lists start and end (exclusive) of the runs of words that lie in
    an occurrence of a benchmark window, in order and apart from each other;
    ``items`` lists the items with such windows once each.  Words are runs of
    ASCII letters, digits and characters from U+0080 on, with A-Z lower-cased.
    Null texts have no words.  An empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    windows = written(benchmark_windows(benchmark, window), "decontaminate")
    blocks = max(1, -(-windows.count() // block_windows))
    docs = docs.withColumn("found", F.lit(None).cast(_FOUND))
    for block in range(blocks):
        if block:
            docs = written(docs, "decontaminate")
        rows = windows.filter(F.pmod("hash", F.lit(blocks)) == block).toArrow().to_pandas()
        index = spark.sparkContext.broadcast(
            {int(length): WindowIndex(part) for length, part in rows.groupby("length")})
        docs = docs.withColumn("found", _scan(index)("text", "found.ranges", "found.items"))
    return docs


def _scan(index):
    hasher = WordHasher(ASCII_PUNCTUATION)

    def merged(spans: list[tuple[int, int]]) -> list[int]:
        out: list[int] = []
        for start, end in sorted(spans):
            if out and start <= out[-1]:
                out[-1] = max(out[-1], end)
            else:
                out += [start, end]
        return out

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series, ranges: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, old, names in zip(texts, ranges, items):
            words = hasher(text)
            spans = [] if old is None else list(zip(old[::2].tolist(), old[1::2].tolist()))
            names = set() if names is None else set(names)
            for length, windows in index.value.items():
                starts, more = windows.find(words, length)
                spans += [(s, s + length) for s in starts.tolist()]
                names |= more
            rows.append((len(words), merged(spans), sorted(names)))
        return pd.DataFrame(rows, columns=["n_words", "ranges", "items"])

    return scan


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items_sha256`` digests the item ids, sorted as strings and comma-joined.
    """
    hit = F.expr("aggregate(sequence(0, size(found.ranges) - 1, 1), 0L, (n, i) -> "
                 "n + if(i % 2 = 1, found.ranges[i], -found.ranges[i]))")
    hit = F.when(F.size("found.ranges") > 0, hit).otherwise(F.lit(0).cast("long"))
    return (contamination(docs.select("doc_id", "text"), benchmark, **options)
            .select("doc_id", "found.n_words", hit.alias("n_hit"),
                    F.size("found.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
                    (hit > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, columns as they were."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return (contamination(rows, benchmark, **options)
            .filter(F.size("found.ranges") == 0).select("row.*"))
