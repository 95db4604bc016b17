"""The shared work folder for written tables, exports and stream progress.

Jobs that write (snapshots, CSV exports, streaming sinks and checkpoints)
put their output under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="hirelake-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None if its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/hirelake/{job}/{uuid.uuid4().hex}"
