"""The urls of all stored postings, kept in buckets so that loads need not shuffle them.

A load asks which of its urls are stored already.  The stored ones lie in a table
bucketed by url: Spark deals the batch out over the same buckets and leaves the table
where it is.  Every load adds a partition; those that a snapshot names are valid.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a new table.  With many billions of postings, take a few thousand.
BUCKETS = 64


class PostingUrls:
    """A table (url, load) of the catalog over files under ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = f"hirelake_posting_urls_{zlib.crc32(path.encode()):08x}"

    def _register(self) -> None:
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"CREATE TABLE {self.name} (url STRING, load STRING) USING parquet PARTITIONED BY (load) "
                           f"CLUSTERED BY (url) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def add(self, urls: DataFrame, load: str) -> None:
        """Store the ``url`` column of a load, one file for each bucket."""
        self._register()
        (urls.select("url").withColumn("load", F.lit(load)).repartition(self.buckets, "url")
         .write.insertInto(self.name))

    def read(self, loads: list[str]) -> DataFrame:
        """The urls of these loads, other sessions' included."""
        self._register()
        self.spark.catalog.recoverPartitions(self.name)
        return self.spark.table(self.name).filter(F.col("load").isin(loads)).select("url")

    def unknown(self, rows: DataFrame, loads: list[str]) -> DataFrame:
        """The ``rows`` whose url is in none of these loads.

        The rows are dealt out over the table's own buckets.  Left to Spark, the side
        with fewer partitions would be shuffled, which may be the table; and an anti
        join would be carried out before the rows are dealt out.
        """
        stored = self.read(loads).withColumn("stored", F.lit(True))
        return (rows.repartition(self.buckets, "url").join(stored, "url", "left")
                .filter(F.col("stored").isNull()).drop("stored"))
