"""Monitoring reports over the daily label and the feature table.

They help a data team review the cost feed and the model inputs before a
retrain: a plant's daily cost against its own recent level, and monthly
spread of the main features per fuel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlab import PLANT

COST_WINDOW_DAYS = 30
"""Length of the trailing window of a plant's cost history, in calendar days."""


def plant_cost_history(daily: DataFrame, days: int = COST_WINDOW_DAYS) -> DataFrame:
    """Each plant-day's cost next to the plant's mean cost over the trailing
    ``days`` calendar days (the day itself included) and the gap between them.

    The window is a range over calendar days within one plant, so its size
    follows the calendar, not the bid volume.
    """
    w = (
        Window.partitionBy(*PLANT)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return (
        daily.select(*PLANT, "date", "Mc")
        .withColumn("trailing_mean", F.avg("Mc").over(w))
        .withColumn("trailing_days", F.count("Mc").over(w))
        .withColumn("deviation", F.col("Mc") - F.col("trailing_mean"))
    )


def feature_drift(features: DataFrame) -> DataFrame:
    """Per fuel and month: feature rows, and mean and population spread of the
    row price mean and of the daily mean clearing price."""
    return features.groupBy("fuel", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("pr_mean").alias("pr_mean_avg"),
        F.stddev_pop("pr_mean").alias("pr_mean_sd"),
        F.avg("mean_clr").alias("mean_clr_avg"),
        F.stddev_pop("mean_clr").alias("mean_clr_sd"),
    )


def cost_label_coverage(profiles: DataFrame) -> DataFrame:
    """Per plant and month, how many of its bid days have a cost label and all 24 prices."""
    complete = F.forall("prices", lambda p: p.isNotNull())
    counts = profiles.groupBy(*PLANT, F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("bid_days"), F.count("Mc").alias("labelled_days"),
        F.count_if(complete).alias("complete_days"),
    )
    return counts.withColumns({
        "label_share": F.col("labelled_days") / F.col("bid_days"),
        "complete_share": F.col("complete_days") / F.col("bid_days"),
    })
