"""Clearing-price statistics per fuel and market day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.operators.sizing import broadcast_if_small

CLEARING_DECIMALS = 8
"""Hourly clearing means are rounded before de-duplication, so a price shared
by many plants (whose float means differ in the last bits) counts once."""


def distinct_clearing(hourly: DataFrame, decimals: int = CLEARING_DECIMALS) -> DataFrame:
    """Distinct ``(fuel, date, Hour, Clearing)``; a null clearing counts as one value.

    The distinct runs as a partial aggregation before its shuffle, so each map
    task sends at most one row per fuel, hour and value.
    """
    return hourly.select(
        "fuel", "date", "Hour", F.round("Clearing", decimals).alias("Clearing")
    ).distinct()


def daily_clearing_stats(distinct: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Daily minimum, mean and maximum clearing price per fuel.

    By default a fuel-day with any null clearing value gets null for all three;
    ``skip_nulls=True`` ignores null values instead.
    """
    c = F.col("Clearing")
    stats = {"min_clr": F.min(c), "mean_clr": F.avg(c), "max_clr": F.max(c)}
    if not skip_nulls:
        complete = F.count(c) == F.count(F.lit(1))
        stats = {k: F.when(complete, v) for k, v in stats.items()}
    return distinct.groupBy("fuel", "date").agg(*[v.alias(k) for k, v in stats.items()])


def attach_clearing(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add each fuel-day's clearing statistics to plant-day rows (left join).

    The statistics hold one row per fuel and day, a calendar-sized table, so
    after a size check they are broadcast and the wide plant-day rows are not
    shuffled.
    """
    return df.join(broadcast_if_small(stats), ["fuel", "date"], "left")
