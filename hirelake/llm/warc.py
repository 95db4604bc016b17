"""Web archives: WARC files written and read by Spark, and a fixity audit of replicas.

The audit hashes every record and combines the hashes, in order of offset, over
ranges of the file that grow from level to level, up to one hash for the file.
Replicas whose file hashes agree are equal.  Where they differ, only the ranges
under a differing range are compared, down to the records that were altered,
lost or added.  Sound records that only moved, since something before them in the
file changed its length, are told by their hashes.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.tables import written

_END = "\r\n\r\n"
_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]+)[ \t]*\r$", re.I | re.M)
_START = re.compile(rb"WARC/[0-9]\.[0-9]+\r\n")
_RECORD_ID = r"(?im)^WARC-Record-ID:[ \t]*(\S+)"
#: Offset ranges of each level as powers of two: 64 KiB, then 128 times as much each time.
LEVELS = (16, 23, 30, 37)


def write_warc(pages: DataFrame, path: str, date: str, records_per_file: int = 2_000) -> None:
    """Write (page_id, url, html) as gzip-compressed WARC files of resource records.

    ``date`` is the WARC-Date of all records.  Null url and html count as empty.
    Spark ends each line of text with a separator of one's choice; here a line is a
    whole record and the separator is the two line breaks that end it.
    """
    html, digest = F.coalesce("html", F.lit("")), F.md5(F.concat_ws("\n", "page_id", "url", "html"))
    uuid = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(html).cast("string"), F.lit(_END), html)
    (pages.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def record_starts(data: bytes) -> list[int]:
    """Where the records of an uncompressed WARC file start.

    A record whose length is missing or does not lead to the next header or the
    file's end is broken.  It ends where the next header is found.
    """
    starts, at = [], 0
    while at < len(data):
        starts.append(at)
        head = data.find(_END.encode(), at)
        length = _LENGTH.search(data, at, head + 1) if head >= 0 else None
        end = head + 4 + int(length[1]) + 4 if length else -1
        if end != len(data) and not (length and _START.match(data, end)):
            following = _START.search(data, at + 1)
            end = following.start() if following else len(data)
        at = end
    return starts


def uncompressed(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Files (path, content) in a folder, as they are stored."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def split_records(files: DataFrame) -> DataFrame:
    """Records (file, offset, record) of WARC files (path, content), compressed or not.

    ``file`` is the file's name, ``offset`` the record's place in the uncompressed
    file, and ``record`` its bytes: header, block and the line breaks at the end.
    """
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("record", pa.binary())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                data = uncompressed(content.as_py())
                starts = record_starts(data)
                for i in range(0, len(starts), 500):
                    part = starts[i:i + 500]
                    ends = [*part[1:], starts[i + 500] if i + 500 < len(starts) else len(data)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.rsplit("/", 1)[-1]] * len(part)), pa.array(part, pa.int64()),
                         pa.array([data[a:b] for a, b in zip(part, ends)], pa.binary())], schema=schema)

    return files.mapInArrow(split, "file string, offset long, record binary")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records (file, offset, record) of the WARC files in a folder, as ``split_records`` gives them."""
    return split_records(warc_files(spark, path))


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves of the trees: file, offset, length, digest and id of each record, stored."""
    header = F.substring_index(F.col("record").cast("string"), _END, 1)
    record_id = F.nullif(F.regexp_extract(header, _RECORD_ID, 1), F.lit(""))
    return written(records.select("file", "offset", record_id.alias("id"), F.octet_length("record").cast("long").alias("length"),
                                  F.sha2("record", 256).alias("digest")), "warc")


def range_hashes(below: DataFrame, position: str, shift: int) -> DataFrame:
    """(file, node, digest): one hash for all rows of ``below`` in a range, in order of ``position``."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(position).alias("at"), "digest")))
    return (below.groupBy("file", F.shiftright(position, shift).alias("node"))
            .agg(F.sha2(F.array_join(F.transform(ordered, lambda x: x.digest), ""), 256).alias("digest")))


def differences(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, original, replica): records that only one side has, altered ones in pairs.

    Equal records of a file match wherever they are, at the same offset first.  Of the
    others, those with the same id are one altered record, then those at the same offset.
    """
    names = ("original", "replica")
    sides = [side.select("file", "offset", "length", F.coalesce("digest", F.lit("")).alias("digest"), "id",
                         F.lit(name).alias("side")) for side, name in zip((original, replica), names)]

    def of_side(name: str, value: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("side") == name, F.col(value))))

    def surplus(name: str, other: str) -> Column:
        """Side and offset of one side's records without an equal one on the other."""
        offsets = F.expr(f"slice(array_except({name}, {other}), size(array_except({other}, {name})) + 1, size({name}))")
        return F.transform(offsets, lambda offset: F.struct(F.lit(name).alias("side"), offset.alias("offset")))

    equal = sides[0].union(sides[1]).groupBy("file", "digest", "length", "id").agg(
        *(of_side(name, "offset").alias(name) for name in names))
    single = equal.select("file", "digest", "length", "id", F.explode(
        F.concat(surplus(*names), surplus(*names[::-1]))).alias("at")).select(
            "file", "at.side", F.coalesce("id", F.concat(F.lit("@"), "at.offset")).alias("key"),
            F.struct("at.offset", "length", "digest").alias("record"))
    by_id = single.groupBy("file", "key").agg(*(of_side(name, "record").alias(name) for name in names)).select(
        "file", F.explode(F.arrays_zip(*names)).alias("pair")).select("file", "pair.*")
    place = F.coalesce("original.offset", "replica.offset")
    paired = F.col("original").isNotNull() & F.col("replica").isNotNull()
    return by_id.groupBy("file", paired.alias("paired"), place.alias("place")).agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in names)).select("file", *names)


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two archives differ: file, offset, status, length and digest in each.

    Both are tables (file, offset, record).  ``status`` is ``altered``, ``lost`` (not
    in the replica) or ``added`` (only there), and ``offset`` is the place in the original
    or, for added ones, in the replica.  Equal archives give no rows, and an
    empty one loses or adds everything.  A null record counts as altered unless both are null.
    """
    trees = []
    for records in (original, replica):
        levels = [record_hashes(records)]
        for low, shift in zip((0, *LEVELS), LEVELS):
            position = "node" if low else "offset"
            levels.append(written(range_hashes(levels[-1], position, shift - low), "warc"))
        trees.append(levels)

    suspects = None
    for depth in range(len(LEVELS), 0, -1):
        sides = [levels[depth] for levels in trees]
        if suspects is not None:
            up = F.shiftright("node", LEVELS[depth] - LEVELS[depth - 1]).alias("up")
            sides = [side.select("*", up).join(suspects, ["file", "up"], "left_semi").drop("up")
                     for side in sides]
        a, b = sides[0], sides[1].withColumnRenamed("digest", "other")
        suspects = written(
            a.join(b, ["file", "node"], "full").filter(~F.col("digest").eqNullSafe(F.col("other")))
            .select("file", F.col("node").alias("up")), "warc")
    at = F.shiftright("offset", LEVELS[0]).alias("up")
    left, right = (levels[0].select("*", at).join(suspects, ["file", "up"], "left_semi") for levels in trees)
    status = (F.when(F.col("replica").isNull(), "lost").when(F.col("original").isNull(), "added")
              .otherwise("altered"))
    return (differences(left, right)
            .select("file", F.coalesce("original.offset", "replica.offset").alias("offset"), status.alias("status"),
                    F.col("original.length").alias("length"), F.col("replica.length").alias("replica_length"),
                    F.col("original.digest").alias("digest"), F.col("replica.digest").alias("replica_digest")))
