"""Cutting a long job into stages that survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bidlab.sources.storage import output_path


def take_small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """From now on, hand Python workers ``rows`` rows at a time.

    Spark's own 10,000 rows of whole documents take tens of megabytes, several
    times over in each worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    Later steps start from files that every executor can read, so a lost
    executor never repeats the work before them. Each call has its own folder.
    """
    path = output_path(df.sparkSession, "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
