"""Where jobs keep the tables they write.

Jobs that persist results (clean bids, quarantines, the feature table, the
fitted model, stream state) write below one shared folder. On a cluster that
folder is the one the session names in ``spark.checkpoint.dir``, which every
executor can reach; it is read from the session, never invented. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "bidlab"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's outputs (a URI or a path)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="bidlab-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """``<shared folder>/bidlab/<parts...>``."""
    return "/".join([shared_dir(spark), APP_FOLDER, *parts])


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, its lineage cut.

    The rows are held in memory (spilling to disk) while they are counted and
    written, so the plan runs once rather than once for the count and once for
    the write; the in-memory copy is dropped afterwards.
    """
    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
