"""Table readers.

Every reader takes an explicit path and applies a declared schema. Parquet is
the default format; CSV is accepted for hand-made feeds and calendars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidlab.sources.schemas import BIDS_SCHEMA, HOLIDAYS_SCHEMA, SCORES_SCHEMA


def _read(spark: SparkSession, path: str, schema: StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format: {fmt}")


def table_path(base_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def load_bids(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw bid feed, with its declared schema."""
    return _read(spark, path, BIDS_SCHEMA, fmt)


def load_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Delivered daily marginal-cost estimates, with their declared schema."""
    return _read(spark, path, SCORES_SCHEMA, fmt)


def read_holiday_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The holiday workbook as delivered: one row per listing, dirty rows included."""
    if fmt == "xlsx":
        from bidlab.sources.workbook import read_holiday_workbook

        return read_holiday_workbook(spark, path)
    return _read(spark, path, HOLIDAYS_SCHEMA, fmt)


def load_holidays(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Distinct holiday dates of the calendar workbook.

    Rows without a date are dropped; a date listed several times (national and
    regional, two regions, repeated rows) appears once, whatever its kind.
    The calendar is a few hundred rows per year, so it is safe to broadcast.
    """
    rows = read_holiday_rows(spark, path, fmt)
    return rows.where(F.col("holiday").isNotNull()).select("holiday").distinct()
