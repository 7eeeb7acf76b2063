"""Feed audits: repeated deliveries, late records, clearing conflicts, fuel
label variants and plant activity.

These reports are for the feed's owners and for operations. Each is one
aggregation over the bid table, written so the map side shrinks the data
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlab import FUELS, PLANT
from bidlab.functions import parse_market_date, unix_day_end_seconds
from bidlab.operators.bids import dedupe_deliveries
from bidlab.operators.profiles import plant_window


def duplicate_deliveries(bids: DataFrame, key: str = "bid_id") -> DataFrame:
    """Delivery ids that occur in more than one row, with their row count."""
    return (
        bids.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_bids(bids: DataFrame) -> DataFrame:
    """Per market day: records, records received at or after the day's end
    (midnight UTC after it), and the longest delay in whole hours."""
    dated = bids.select(
        "bid_id", parse_market_date("Date").alias("date"), "received_at"
    ).where(F.col("date").isNotNull())
    delay = F.unix_seconds("received_at") - unix_day_end_seconds("date")
    late = delay >= 0
    return (
        dedupe_deliveries(dated)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_bids"),
            F.count_if(late).alias("n_late"),
            F.max(F.when(late, F.floor(delay / 3600))).cast("long").alias("max_delay_hours"),
        )
    )


def clearing_conflicts(bids: DataFrame) -> DataFrame:
    """Market hours whose bids report more than one clearing price, any fuel.

    Only distinct values matter, so repeated deliveries need no separate
    de-duplication: the distinct runs map-side before the shuffle.
    """
    c = F.col("Clearing")
    values = (
        bids.select(parse_market_date("Date").alias("date"), "Hour", "Clearing")
        .where(F.col("date").isNotNull() & c.isNotNull() & ~F.isnan(c))
        .distinct()
    )
    return (
        values.groupBy("date", "Hour")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.min(c).alias("min_clearing"),
            F.max(c).alias("max_clearing"),
        )
        .where(F.col("n_values") >= 2)
    )


def normalise_label(c: str) -> F.Column:
    """Trim, collapse inner white space to one space and lower-case."""
    trimmed = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def fuel_label_variants(bids: DataFrame, fuels=FUELS) -> DataFrame:
    """Fuel labels that miss an exact spelling in ``fuels`` but match one after
    trimming, collapsing spaces and lower-casing; with their record counts."""
    canon = {f.lower(): f for f in fuels}
    norm = normalise_label("Fuel")
    canonical = None
    for low, exact in canon.items():
        canonical = (F.when(norm == low, F.lit(exact)) if canonical is None
                     else canonical.when(norm == low, F.lit(exact)))
    variants = (
        bids.select("bid_id", "Fuel")
        .where(~F.col("Fuel").isin(list(fuels)) & norm.isin(list(canon)))
        .withColumn("canonical", canonical)
    )
    return dedupe_deliveries(variants).groupBy("Fuel", "canonical").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def plant_activity(dense: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per plant: calendar days, days with bids, plant-hours with bids and the
    longest run of consecutive calendar days without bids.

    The run length at each idle day is its distance from the last day with
    bids, a running maximum over the plant's dates; the plant's longest run is
    the largest such distance.
    """
    w = plant_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idx = F.row_number().over(plant_window())
    last_seen = F.max(F.when(F.col("observed"), F.col("_idx"))).over(w)
    runs = (
        dense.withColumn("_idx", idx)
        .withColumn("_run", F.when(~F.col("observed"), F.col("_idx") - F.coalesce(last_seen, F.lit(0))))
        .groupBy(*PLANT)
        .agg(
            F.count(F.lit(1)).alias("calendar_days"),
            F.count_if(F.col("observed")).alias("bid_days"),
            F.coalesce(F.max("_run"), F.lit(0)).cast("long").alias("longest_gap"),
        )
    )
    hours = (
        hourly.where(F.col("company").isNotNull() & F.col("PP").isNotNull())
        .groupBy(*PLANT)
        .agg(F.count(F.lit(1)).alias("bid_hours"))
    )
    return runs.join(hours, list(PLANT), "left").select(
        *PLANT,
        "calendar_days",
        "bid_days",
        F.coalesce("bid_hours", F.lit(0)).alias("bid_hours"),
        "longest_gap",
    )

