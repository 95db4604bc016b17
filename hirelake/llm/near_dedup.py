"""Near-duplicate documents by a multi-index Hamming join of minhash signatures.

A document is its set of runs of five words.  Its signature has ``CHUNKS`` times
``CHUNK`` places of 16 bits, each from one minhash; two documents agree in a place
as often as their sets overlap.  If signatures differ in fewer than 2 * CHUNKS
places, some chunk differs in one place at most.  So each chunk is indexed once
for every place left out, and documents that meet under one of these keys are
compared on their full sets.

* Documents with equal sets are one node from the start.
* All nodes under a key join the group of the smallest one.  Each node enters a
  group once, however many keys led there.
* A group is compared in tiles of two blocks of nodes.  A task stops as soon as a
  tile is connected, so copies of one text take one pass, and it reports links
  that connect nodes, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.components import components
from hirelake.llm.tables import written
from hirelake.llm.words import WHITE_SPACE, WordHasher, mix, runs

SHINGLE = 5
#: Similarity from which documents are linked, in percent.
SIMILAR = 75
#: At 75 percent a pair is missed with a chance of 0.00005, and more alike ones far less often.
CHUNKS, CHUNK = 10, 5
#: Nodes of a group in one block; a task holds the sets of two.
BLOCK = 500
_U = np.uint64
_FACTORS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=_U)) | _U(1)
_LOWEST = -(1 << 63)
_DESCRIPTION = "struct<n: long, high: long, low: long, keys: array<long>>"


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words; all words as one run if they are fewer."""
    return np.unique(runs(words, min(size, len(words)))) if len(words) else words


def signature(items: np.ndarray) -> np.ndarray:
    """16 bits of the least value of ``items`` under each of the hash functions."""
    least = np.full(len(_FACTORS), np.iinfo(_U).max, _U)
    for start in range(0, len(items), 4096):
        least = np.minimum(least, (items[start:start + 4096] * _FACTORS[:, None]).min(1))
    return (least >> _U(24)) & _U(0xFFFF)


def chunk_keys(places: np.ndarray) -> np.ndarray:
    """Keys of every chunk with each of its places left out."""
    chunks = places.reshape(CHUNKS, CHUNK)
    keys = []
    for out in range(CHUNK):
        key = np.zeros(CHUNKS, _U)
        for place in range(CHUNK):
            if place != out:
                key = (key << _U(16)) | chunks[:, place]
        keys.append(mix(key ^ mix(np.arange(CHUNKS, dtype=_U) * _U(CHUNK) + _U(out + 1))))
    return np.concatenate(keys)


def _described(texts: pd.Series) -> pd.DataFrame:
    hasher, rows = WordHasher(WHITE_SPACE), []
    for text in texts:
        items = shingles(hasher(text))
        if len(items):
            high, low = np.frombuffer(hashlib.blake2b(items.tobytes(), digest_size=16).digest(), np.int64)
            rows.append((len(items), high, low, chunk_keys(signature(items)).view(np.int64)))
        else:
            rows.append((0, 0, 0, np.zeros(0, np.int64)))
    return pd.DataFrame(rows, columns=["n", "high", "low", "keys"])


def _shingle_sets(texts: pd.Series) -> pd.Series:
    hasher = WordHasher(WHITE_SPACE)
    return pd.Series([shingles(hasher(text)).view(np.int64) for text in texts], dtype=object)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with id_key and text_key, which tell rows apart that differ in doc_id or text."""
    return docs.withColumns({"id_key": F.coalesce("doc_id", F.lit(_LOWEST)),
                             "text_key": F.xxhash64("doc_id", "text")})


def _connect(nodes: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the nodes of a tile as all similar pairs across its blocks would.

    In a tile of a single block, all its pairs count.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    items, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    marked, part = np.zeros(len(items), np.int32), np.arange(len(nodes))
    whole, later, links = blocks.min() == blocks.max(), np.ones(len(nodes), bool), []
    for i in range(len(nodes)):
        later[i] = False
        others = later & (part != part[i]) & (whole | (blocks != blocks[i]))
        if not others.any():
            continue
        own = numbers[ends[i] - sizes[i]:ends[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[numbers], ends - sizes)
        marked[own] = 0
        for j in np.flatnonzero(others & (100 * common >= SIMILAR * (sizes + sizes[i] - common))):
            if part[i] != part[j]:
                links.append((nodes[i], nodes[j]))
                part[part == part[j]] = part[i]
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) from rows (hub, tile, block, node, items) sorted by hub and tile."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            hubs, tiles, blocks, nodes = (batch.column(i).to_numpy() for i in range(4))
            items, ends = batch.column(4), batch.column(4).offsets.to_numpy()
            values = items.values.to_numpy()
            for i in range(len(batch)):
                yield (hubs[i], tiles[i]), blocks[i], nodes[i], values[ends[i]:ends[i + 1]]

    for _, tile in groupby(rows(), key=lambda row: row[0]):
        _, blocks, nodes, sets = zip(*tile)
        if found := _connect(np.array(nodes), np.array(blocks), sets):
            a, b = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _described_rows(docs: DataFrame) -> DataFrame:
    return written(_keyed(docs.select("doc_id", "text"))
                   .select("doc_id", "id_key", "text_key", F.pandas_udf(_described, _DESCRIPTION)("text").alias("d"))
                   .select("doc_id", "id_key", "text_key", "d.*")
                   .withColumn("row", F.monotonically_increasing_id()), "near_dedup")


def _grouped_rows(docs: DataFrame) -> DataFrame:
    rows = _described_rows(docs)
    # Of rows with one set, the one with the smallest id speaks for all; null ids come last.
    best = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "id_key", "text_key")
    nodes = written(rows.filter("n > 0").groupBy("high", "low")
                    .agg(F.min(best).alias("best"), F.first("n").alias("n"), F.first("keys").alias("keys"))
                    .withColumn("node", F.col("best.row")), "near_dedup")

    indexed = nodes.select("node", F.explode("keys").alias("key"))
    hubs = (indexed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .filter("hub < last").select("key", "hub"))
    members = written(indexed.join(hubs, "key").select("hub", "node").distinct(), "near_dedup")

    wanted = members.select("node").distinct().join(nodes, "node").select("node", "best.id_key", "best.text_key")
    sets = written(_keyed(docs.select("doc_id", "text")).join(wanted, ["id_key", "text_key"])
                   .groupBy("node").agg(F.first("text").alias("text"))
                   .select("node", F.pandas_udf(_shingle_sets, "array<long>")("text").alias("items")), "near_dedup")

    blocks = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("long").alias("blocks"))
    tiles = (members.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("hub", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("tile"),
                     "block", "node"))
    links = (tiles.join(sets, "node").select("hub", "tile", "block", "node", "items").repartition("hub", "tile")
             .sortWithinPartitions("hub", "tile").mapInArrow(_links, "a long, b long"))
    roots = components(written(links, "near_dedup"))

    grouped = nodes.join(roots, "node", "left").select("high", "low", "best", F.coalesce("root", "node").alias("root"))
    winners = grouped.groupBy("root").agg(F.min("best").alias("winner"))
    chosen = grouped.join(winners, "root").select("high", "low", "winner")
    return (rows.drop("keys").join(chosen, ["high", "low"], "left")
            .select("doc_id", "id_key", "text_key", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("winner.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    ((F.col("n") == 0) | (F.col("winner.row") == F.col("row"))).alias("kept")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that links lead to, and that document
    is ``kept``.  A-Z count as a-z; words are separated by white space.

    * Null texts and texts without words have no shingles and are linked with nothing.
    * Rows repeated with the same doc_id: one of them is kept.
    * Null ids come after all others; a group of only null ids keeps one row.
    """
    return _grouped_rows(docs).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns as they were."""
    kept = _grouped_rows(docs).filter("kept").select("id_key", "text_key").distinct()
    rows = _keyed(docs.select("doc_id", "text", F.struct("*").alias("document")))
    return (rows.join(kept, ["id_key", "text_key"]).select("id_key", "text_key", "document")
            .dropDuplicates(["id_key", "text_key"]).select("document.*"))
