"""Hard negatives: rows of another label that are almost as near to an anchor as its own kind.

Scores are inner products of whole numbers, so they are exact.  A set of anchors is
compared with all rows, one block of anchors of bounded size at a time:

1. Every task scores its rows against the block and keeps the nearest rows of each
   anchor's label.  Of these the first few are the anchor's positives.
2. Every positive asks for negatives within a window below its own score.  The tasks
   keep the first few rows of each window.
3. What was kept is dealt out by anchor and sorted by falling score and id within the
   partitions.  One pass over a partition then opens a window at every positive and
   hands it the negatives that follow, whatever the number of rows of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import written
from hirelake.llm.vectors import matrix, of_common_size

#: Numbers in one block of anchors, which every task holds: 32 MB.
BLOCK_NUMBERS = 4_000_000
#: Scores that a task computes at once.
_SCORES = 1 << 21
_PAIRS = "anchor long, score long, id long"
_RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


class Leaders:
    """The first ``keep`` entries of each of many lists, by falling score and then by id."""

    def __init__(self, lists: int, keep: int):
        self.keep = keep
        self.entries = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        #: Entries below this score can't enter a list any more.
        self.least = np.full(lists, -np.inf)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(lists):
            return
        lists, scores, ids = (np.concatenate(x) for x in zip(self.entries, (lists, scores, ids)))
        order = np.lexsort((ids, -scores, lists))
        lists, scores, ids = lists[order], scores[order], ids[order]
        starts = np.flatnonzero(np.diff(lists, prepend=-1))
        place = np.arange(len(lists)) - np.repeat(starts, np.diff(starts, append=len(lists)))
        self.least[lists[place == self.keep - 1]] = scores[place == self.keep - 1]
        self.entries = tuple(x[place < self.keep] for x in (lists, scores, ids))


def _scores(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple]:
    """(slice of the anchors, ids, labels, scores) for each part of the batches of (vec_id, label, x)."""
    for batch in batches:
        ids, labels = (batch.column(i).to_numpy() for i in range(2))
        x = matrix(batch.column(2), anchors.shape[1]).astype(float)
        step = max(1, _SCORES // max(1, len(ids)))
        for start in range(0, len(anchors), step):
            yield slice(start, start + step), ids, labels, anchors[start:start + step] @ x.T


def _pairs(anchors: np.ndarray, entries: tuple) -> pa.RecordBatch:
    lists, scores, ids = entries
    return pa.RecordBatch.from_arrays([pa.array(anchors[lists]), pa.array(scores.astype(np.int64)), pa.array(ids)],
                                      ["anchor", "score", "id"])


def _sorted(pairs: DataFrame) -> DataFrame:
    """``pairs`` dealt out by anchor and sorted within partitions; of equal scores, positives first."""
    order = ["anchor", F.desc("score"), *(["negative"] if "negative" in pairs.columns else []), "id"]
    return pairs.repartition("anchor").sortWithinPartitions(*order)


def _first(positives: int):
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen = None, 0
        for batch in batches:
            kept = []
            for i, own in enumerate(batch.column(0).to_pylist()):
                anchor, seen = own, seen + 1 if own == anchor else 1
                if seen <= positives:
                    kept.append(i)
            yield batch.take(pa.array(kept, pa.int64()))

    return first


def _windows(negatives: int, low: int, high: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for own, score, other, negative in zip(*(column.to_pylist() for column in batch.columns)):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    positive, top, taken = window
                    if taken < negatives and low * top <= 100 * score <= high * top:
                        window[2] += 1
                        found.append((anchor, positive, taken + 1, other, top, score))
            if found:
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), x))
                     for x in found], pa.schema([(name, pa.int32() if name == "rank" else pa.int64()) for name in (
                         "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")]))

    return emit


def _mine(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Hard negatives of one block of anchors, which fits into memory."""
    block = anchors.orderBy("vec_id").toArrow()
    names, own = (block.column(i).to_numpy() for i in range(2))
    x = np.array(block.column(2).to_pylist(), float).reshape(len(names), -1)
    shared = rows.sparkSession.sparkContext.broadcast((names, own, x))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, own, x = shared.value
        best = Leaders(len(names), positives)
        for part, ids, labels, scores in _scores(batches, x):
            fits = (own[part, None] == labels) & (scores >= best.least[part, None]) & (names[part, None] != ids)
            a, b = np.nonzero(fits)
            best.add(a + part.start, scores[a, b], ids[b])
        yield _pairs(names, best.entries)

    chosen = written(_sorted(rows.mapInArrow(nearest, _PAIRS)).mapInArrow(_first(positives), _PAIRS), "hard_negatives")
    tops = chosen.toArrow()
    lists = np.searchsorted(names, tops.column(0).to_numpy())
    order = np.argsort(lists, kind="stable")
    starts = np.searchsorted(lists[order], np.arange(len(names)))
    top = np.full((len(names), positives), np.nan)  # comparisons with NaN are false, so missing positives ask for nothing
    top[lists[order], np.arange(len(order)) - starts[lists[order]]] = tops.column(1).to_numpy()[order]
    wanted = rows.sparkSession.sparkContext.broadcast(top)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, own, x = shared.value
        top = wanted.value
        best = [Leaders(len(names), negatives) for _ in range(positives)]
        for part, ids, labels, scores in _scores(batches, x):
            scores[own[part, None] == labels] = np.nan
            for i, leaders in enumerate(best):
                limit = top[part, i, None]
                fits = ((100 * scores <= high * limit) & (100 * scores >= low * limit)
                        & (scores >= leaders.least[part, None]))
                a, b = np.nonzero(fits)
                leaders.add(a + part.start, scores[a, b], ids[b])
        entries = np.unique(np.concatenate([np.stack([l, s.astype(np.int64), i], 1) for l, s, i in
                                            (leaders.entries for leaders in best)]), axis=0)
        yield _pairs(names, tuple(entries.T))

    pairs = (chosen.withColumn("negative", F.lit(False))
             .unionByName(rows.mapInArrow(within, _PAIRS).withColumn("negative", F.lit(True))))
    return _sorted(pairs).mapInArrow(_windows(negatives, low, high), _RESULT)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """Hard negatives of the anchors among ``vectors`` (vec_id, label, x array<long>).

    An anchor's positives are the first ``positives`` other rows of its label, by falling
    score and then by vec_id.  For each positive the first ``negatives`` rows of another
    label follow whose score is between ``low`` and ``high`` percent of the positive's.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    * Rows with a null id, label or vector, a null entry, or a vector of another
      length than most take no part.
    * Of rows repeated with one id, the one with the smallest label and vector counts.
    * Anchors without another row of their label, positives with a score below 0 and
      windows without rows give no result; an empty table gives none at all.
    * Scores are exact up to 2**53 / 100.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull()
              & F.forall("x", lambda c: c.isNotNull()))
    rows = (vectors.filter(usable).select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long"), "x").alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    rows, size = of_common_size(written(rows, "hard_negatives"), "x")
    anchors = rows.filter(is_anchor)
    blocks = -(-anchors.count() * size // block_numbers)
    found = [written(_mine(rows, anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block),
                           positives, negatives, low, high), "hard_negatives") for block in range(blocks)]
    result = vectors.sparkSession.createDataFrame([], _RESULT)
    for part in found:
        result = result.unionByName(part)
    return result
