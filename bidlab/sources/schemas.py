"""Declared input schemas.

Inputs are always read with these schemas instead of inferring them, so a
malformed file fails loudly at the scan and column types never drift.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIDS_SCHEMA = StructType(
    [
        StructField("bid_id", LongType()),
        StructField("Date", StringType()),
        StructField("Hour", IntegerType()),
        StructField("Company", StringType()),
        StructField("PP", StringType()),
        StructField("Fuel", StringType()),
        StructField("Price", DoubleType()),
        StructField("Energy", DoubleType()),
        StructField("MC", DoubleType()),
        StructField("Clearing", DoubleType()),
        StructField("received_at", TimestampType()),
    ]
)
"""Raw hourly bids as delivered by the market feed."""

HOLIDAYS_SCHEMA = StructType(
    [
        StructField("holiday", DateType()),
        StructField("kind", StringType()),
        StructField("region", StringType()),
        StructField("name", StringType()),
    ]
)
"""Holiday calendar workbook: one row per listed date and kind/region."""

SCORES_SCHEMA = StructType(
    [
        StructField("score_id", LongType()),
        StructField("company", StringType()),
        StructField("PP", StringType()),
        StructField("date", DateType()),
        StructField("Mc", DoubleType()),
        StructField("prediction", DoubleType()),
    ]
)
"""Delivered model estimates of daily marginal cost."""

CLEAN_BIDS_SCHEMA = StructType(
    [
        StructField("bid_id", LongType()),
        StructField("date", DateType()),
        StructField("Hour", IntegerType()),
        StructField("Company", StringType()),
        StructField("PP", StringType()),
        StructField("Fuel", StringType()),
        StructField("Price", DoubleType()),
        StructField("Energy", DoubleType()),
        StructField("MC", DoubleType()),
        StructField("Clearing", DoubleType()),
        StructField("received_at", TimestampType()),
    ]
)
"""Validated bids written by ingest: a parsed market date, NaN turned into null."""
