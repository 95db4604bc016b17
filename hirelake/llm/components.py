"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import written


def _to_least(pairs: DataFrame) -> DataFrame:
    """(a, b) with b replaced by the least of all b with the same a, and of a itself; a kept apart."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the least node reachable.

    Links are turned towards smaller nodes in two alternating steps: every node
    hands its larger neighbours to its least one, then its smaller neighbours.
    Chains halve each time, and the work of a round grows with the links only.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(_to_least(both).filter("least < a").select("a", F.col("least").alias("b")))
        small = _to_least(large.distinct())
        links = written(small.select("b", "least").union(small.select("a", "least")).toDF("a", "b")
                        .filter("a <> b").distinct(), "components")
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
