"""Plant-day profiles, the dense daily grid, day numbering and price lags.

A plant's day is kept as one row with an ``array<double>`` of hourly prices,
so the 24 slots and the 240 lagged slots never become hundreds of columns
until the model needs them. Lags are computed with one window partitioned by
plant and ordered by date; a window partition holds one row per calendar day
of one plant, so its size follows the length of the calendar, not the bid
volume, and the hot plant weighs the same as any other here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlab import LAGS, PLANT, SLOTS
from bidlab.functions import coalesce_array, null_doubles
from bidlab.operators.sizing import broadcast_if_small


def plant_window() -> Window:
    """Each plant's rows in date order."""
    return Window.partitionBy(*PLANT).orderBy("date")


def _known_plants(hourly: DataFrame) -> DataFrame:
    return hourly.where(F.col("company").isNotNull() & F.col("PP").isNotNull())


def daily_profiles(hourly: DataFrame, slots: int = SLOTS, align: str = "position") -> DataFrame:
    """One row per plant-day: the daily marginal cost ``Mc`` and ``prices``.

    ``Mc`` is the mean of the day's non-null hourly ``MC`` means, so every
    hour weighs the same whatever its number of bids; hours past ``slots``
    count toward it.

    ``align="position"`` fills ``prices`` with the day's hourly price means
    in hour order, the i-th surviving hour in entry i, padded with nulls;
    ``align="hour"`` puts hour h in entry h and drops hours outside 1..slots.
    """
    hours = F.sort_array(F.collect_list(F.struct("Hour", "Price")))
    grouped = (
        _known_plants(hourly)
        .groupBy(*PLANT, "date")
        .agg(F.avg("MC").alias("Mc"), hours.alias("_hours"))
    )
    idx = F.sequence(F.lit(1), F.lit(slots))
    if align == "position":
        prices = F.transform(idx, lambda i: F.try_element_at("_hours", i)["Price"])
    elif align == "hour":
        by_hour = F.map_from_entries("_hours")
        prices = F.transform(idx, lambda i: F.try_element_at(by_hour, i))
    else:
        raise ValueError(f"align must be 'position' or 'hour', not {align!r}")
    return grouped.select(*PLANT, "date", "Mc", prices.alias("prices"))


def daily_marginal_cost(hourly: DataFrame) -> DataFrame:
    """The daily label alone: mean of the day's hourly ``MC`` means per plant."""
    return _known_plants(hourly).groupBy(*PLANT, "date").agg(F.avg("MC").alias("Mc"))


def fuel_month_ranges(hourly: DataFrame, start: str | Mapping[str, str] = "month_start") -> DataFrame:
    """Each fuel's market days as ranges: for every month in which the fuel has
    an hourly row, ``first_day`` (the 1st, or with ``start="first_seen"`` the
    first day seen) and ``last_day`` (the last day seen that month).

    ``start`` may also name the rule fuel by fuel; fuels it leaves out start on
    the 1st. One row per fuel and month, so it stays tiny however large the feed.
    """
    from bidlab.operators.bids import month_day_bounds

    rules = {start} if isinstance(start, str) else set(start.values())
    if not rules <= {"month_start", "first_seen"}:
        raise ValueError(f"start must be 'month_start' or 'first_seen', not {start!r}")
    if isinstance(start, str):
        seen = F.lit(start == "first_seen")
    else:
        seen = F.col("fuel").isin([fuel for fuel, rule in start.items() if rule == "first_seen"])
    first = F.when(seen, F.col("first_day")).otherwise(F.col("month_start"))
    return month_day_bounds(hourly).select("fuel", first.alias("first_day"), "last_day")


def _range_days() -> F.Column:
    return F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY")))


def fuel_calendar(hourly: DataFrame, start: str | Mapping[str, str] = "month_start") -> DataFrame:
    """Each fuel's market days, one row per fuel and day (see :func:`fuel_month_ranges`)."""
    return fuel_month_ranges(hourly, start).select("fuel", _range_days().alias("date"))


def densify_days(daily: DataFrame, ranges: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Every plant gets a row on every day of its fuel's calendar.

    ``ranges`` holds the calendar as ``fuel, first_day, last_day`` rows (see
    :func:`fuel_month_ranges`). Observed plant-days keep ``Mc`` and
    ``prices``; the others get a null ``Mc`` and ``slots`` null prices;
    ``observed`` tells which. Observed days outside the calendar are left out.

    The distinct plants are joined to the month ranges (one row per fuel and
    month, broadcast after a size check) and the days are generated after the
    join, inside the tasks that hold the plants. Observed rows and calendar
    rows are then appended and, per plant-day, the observed row wins, by a
    window partitioned by plant and day. Nothing here is keyed by the day
    alone: when ``daily`` arrives partitioned by plant (as
    :func:`plant_partitioned` leaves it), the grid and the later per-plant
    windows reuse that partitioning and add no shuffle.
    """
    plants = daily.select(*PLANT).distinct()
    grid = plants.join(broadcast_if_small(ranges), "fuel").select(
        *PLANT,
        _range_days().alias("date"),
        F.lit(False).alias("observed"),
        F.lit(None).cast("double").alias("Mc"),
        F.lit(None).cast("array<double>").alias("prices"),
    )
    seen = daily.select(*PLANT, "date", F.lit(True).alias("observed"), "Mc", "prices")
    day = Window.partitionBy(*PLANT, "date")
    pick = F.row_number().over(day.orderBy(F.desc("observed")))
    on_calendar = F.max((~F.col("observed")).cast("int")).over(day)
    return (
        seen.unionByName(grid)
        .withColumns({"_pick": pick, "_on_calendar": on_calendar})
        .where((F.col("_pick") == 1) & (F.col("_on_calendar") == 1))
        .select(
            *PLANT,
            "date",
            "observed",
            "Mc",
            coalesce_array("prices", slots).alias("prices"),
        )
    )


def plant_partitioned(hourly: DataFrame) -> DataFrame:
    """Hourly rows hash-partitioned by plant.

    Every later step of the daily chain is keyed by plant (daily profiles by
    plant and day, the dense grid, the lag window), so one exchange here
    serves all of them. A plant contributes at most one row per market hour,
    so a plant with many bid steps weighs no more than any other.
    """
    return hourly.repartition(*PLANT)


def day_index(dense: DataFrame) -> DataFrame:
    """Number each plant's days by date from 1, with no gaps."""
    return dense.withColumn("day_index", F.row_number().over(plant_window()).cast("int"))


def lag_profiles(dense: DataFrame, lags: int = LAGS, slots: int = SLOTS) -> DataFrame:
    """Add ``day_index`` and ``lag_prices``: the prices of the plant's previous
    ``lags`` rows, most recent first, ``slots`` nulls where a row is missing.

    ``Mc`` is not lagged. All lags and the day number share one window, so the
    plan has a single shuffle by plant and a single sort by date.
    """
    w = plant_window()
    blank = null_doubles(slots)
    lagged = [F.coalesce(F.lag("prices", k).over(w), blank) for k in range(1, lags + 1)]
    return dense.withColumns(
        {
            "day_index": F.row_number().over(w).cast("int"),
            "lag_prices": F.concat(*lagged) if lagged else F.array().cast("array<double>"),
        }
    )


def trim_warmup(lagged: DataFrame, lags: int = LAGS) -> DataFrame:
    """Drop each plant's first ``lags`` days, which lack a full history."""
    return lagged.where(F.col("day_index") > lags)
