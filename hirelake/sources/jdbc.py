"""Reading relational tables from an operational database over JDBC.

Large tables are read in parallel slices of a numeric key: Spark issues one
query per slice between ``lower`` and ``upper`` of ``column``.  The driver
jar must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.tables import SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, table: str, column: str = "id",
                    lower: int = 0, upper: int = 1, partitions: int = 1,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` key slices, cast to the library's schema."""
    df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
