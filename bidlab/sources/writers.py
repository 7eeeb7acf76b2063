"""Table writers and the spreadsheet export.

Writes always replace earlier output (``mode("overwrite")``): rerunning a job
never appends a second copy. A written table is read back before it is used,
which also cuts the lineage, so a lost executor recomputes from the table and
not from the raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet"
) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there, and read it back."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def register_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Publish ``df`` under ``name``, replacing any earlier table of that name.

    The rows are written to ``path`` and the view points at the written copy,
    so later queries read files rather than recompute the pipeline.
    """
    table = write_table(df, path)
    table.createOrReplaceTempView(name)
    return table


def _is_double(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def export_csv(df: DataFrame, path: str, sep: str = ";", decimal: str = ",", na: str = "NA") -> None:
    """Write a spreadsheet-friendly text file set with one header line.

    Numbers use ``decimal`` as the decimal mark, missing values are written as
    ``na`` and there are no row numbers. Text keeps its leading and trailing
    spaces. Array columns must be widened first.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if _is_double(field.dataType):
            c = F.translate(c.cast("string"), ".", decimal)
        cols.append(c.alias(field.name))
    (
        df.select(*cols)
        .write.mode("overwrite")
        .option("sep", sep)
        .option("header", True)
        .option("nullValue", na)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType, sep: str = ";", decimal: str = ",", na: str = "NA"
) -> DataFrame:
    """Read a file set written by :func:`export_csv` back into ``schema``."""
    text = (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("nullValue", na)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if _is_double(field.dataType):
            c = F.translate(c, decimal, ".").cast(field.dataType)
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return text.select(*cols)
