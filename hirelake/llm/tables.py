"""Reading input tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.storage import new_work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a fresh shared folder and read again.

    Later steps then neither repeat its work nor depend on the executors that
    did it, and Spark knows its true size when it plans joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
