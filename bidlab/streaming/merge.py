"""Updates of parquet tables by micro-batches.

Plain parquet has no ``MERGE``. A batch either adds a folder of its own, or the
partitions that it touches are computed again from other tables and written
with dynamic partition overwrite. A replayed batch writes the same again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds table data: a visible file or partition folder.

    Dynamic partition overwrite leaves no ``_SUCCESS`` marker at the table
    root, so the check looks for data entries instead.
    """
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hadoop_path))


def batch_folder(path: str, batch_id: int) -> str:
    """The folder of one micro-batch in the table at ``path``; readers see the column ``batch_id``."""
    return f"{path}/batch_id={batch_id}"


def in_partitions(table: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of ``table`` whose partition is listed in ``touched``.

    The listed values of each column also become a filter on the scan, so only
    their folders are read. They are calendar days and hash buckets: few.
    """
    rows = [tuple(r) for r in touched.collect()]
    for i, column in enumerate(touched.columns):
        table = table.where(F.col(column).isin(sorted({r[i] for r in rows})))
    listed = table.sparkSession.createDataFrame(rows, touched.schema)
    return table.join(F.broadcast(listed), touched.columns, "left_semi")


def replace_partitions(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``rows`` over the partitions they belong to, one task each; others stay.

    The number of tasks is given, so that adaptive execution does not merge many
    small partitions into one task that writes all their files in turn.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.repartition(tasks, *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
