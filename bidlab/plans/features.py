"""The feature pipeline: from raw bids to the model's feature table.

Order matters and follows the data: hourly means, daily profiles, the dense
calendar grid, lags, the warm-up cut, the label split, the row-mean fill, the
clearing statistics and the calendar indicators. Unlabelled days are removed
only after lagging, so their prices still feed later days' history, and the
fill never leaks into a lag.

Both fuels run through one plan keyed on ``fuel``. The hourly table feeds three
branches (profiles, the calendar and the clearing statistics); the written
build materialises it once so the raw feed is scanned and shuffled once.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab import FUELS, LAGS, PLANT, SLOTS
from bidlab.operators.bids import hourly_means
from bidlab.operators.calendars import with_calendar
from bidlab.operators.clearing import attach_clearing, daily_clearing_stats, distinct_clearing
from bidlab.operators.profiles import (
    daily_profiles,
    densify_days,
    fuel_month_ranges,
    lag_profiles,
    plant_partitioned,
    trim_warmup,
)
from bidlab.operators.quality import (
    impute_row_mean,
    labelled_plant_days,
    row_price_mean,
    unlabelled_plant_days,
)
from bidlab.operators.sizing import is_large, spread
from bidlab.sources.storage import output_path
from bidlab.sources.writers import write_table

FEATURE_COLUMNS = (
    "fuel", "company", "PP", "date", "Mc", "prices", "lag_prices", "pr_mean",
    "min_clr", "mean_clr", "max_clr",
    "winter", "spring", "summer", "autumn", "workday", "holiday", "coal", "gas",
)
"""Columns of the feature table, in order."""

PLANT_DAYS_A_TASK = 50_000
"""Feature rows that one task sorts by month to write them; it holds about 5 KB of memory for each."""


def dense_plant_days(hourly: DataFrame, slots: int = SLOTS, start: str | Mapping[str, str] = "month_start") -> DataFrame:
    """Every coal or gas plant on every day of its fuel's calendar.

    ``start`` says how each fuel's months begin (see :func:`fuel_month_ranges`).
    """
    daily = daily_profiles(plant_partitioned(hourly), slots)
    return densify_days(daily, fuel_month_ranges(hourly, start), slots)


def lagged_history(
    hourly: DataFrame, lags: int = LAGS, slots: int = SLOTS, start: str | Mapping[str, str] = "month_start"
) -> DataFrame:
    """Dense plant-days after the warm-up, each with ``lags`` days of prices."""
    dense = dense_plant_days(hourly, slots, start)
    return trim_warmup(lag_profiles(dense, lags, slots), lags).select(
        *PLANT, "date", "day_index", "Mc", "prices", "lag_prices"
    )


def fuel_indicators(df: DataFrame) -> DataFrame:
    """0/1 ``coal`` and ``gas`` from the ``fuel`` key."""
    return df.withColumns(
        {
            "coal": (F.col("fuel") == F.lit("Coal")).cast("int"),
            "gas": (F.col("fuel") == F.lit("Natural Gas")).cast("int"),
        }
    )


def union_fuels(*frames: DataFrame) -> DataFrame:
    """Append feature tables built separately (one per fuel), matching columns
    by name and keeping every row."""
    if not frames:
        raise ValueError("union_fuels needs at least one table")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def imputed_plant_days(lagged: DataFrame) -> DataFrame:
    """Labelled lagged rows with ``pr_mean`` and every missing price filled."""
    return impute_row_mean(row_price_mean(labelled_plant_days(lagged)))


def clearing_stats(hourly: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Daily clearing statistics per fuel from the hourly rows."""
    return daily_clearing_stats(distinct_clearing(hourly), skip_nulls)


def feature_rows(lagged: DataFrame, hourly: DataFrame, holidays: DataFrame) -> DataFrame:
    """The feature rows from the lagged history, hourly rows and holidays."""
    return predictor_rows(labelled_plant_days(lagged), hourly, holidays)


def predictor_rows(lagged: DataFrame, hourly: DataFrame, holidays: DataFrame) -> DataFrame:
    """Predictors of all given plant-days, labelled or not, in the feature table's columns."""
    feats = attach_clearing(impute_row_mean(row_price_mean(lagged)), clearing_stats(hourly))
    feats = fuel_indicators(with_calendar(feats, holidays))
    return feats.select(*FEATURE_COLUMNS)


def build_features(
    bids: DataFrame,
    holidays: DataFrame,
    fuels: Sequence[str] = FUELS,
    lags: int = LAGS,
    slots: int = SLOTS,
    share_hourly: bool = True,
) -> DataFrame:
    """The feature table as a plan (the feature rows are not written).

    The hourly table feeds three branches (profiles, the calendar, the
    clearing statistics), each of which Spark would otherwise compute from
    the raw feed on its own; with ``share_hourly`` it is written once below the
    shared folder, so the feed is scanned and shuffled once and each branch
    reads only its columns. ``share_hourly=False`` keeps the whole chain lazy, for inspecting
    its plan.
    """
    hourly = hourly_means(bids, fuels)
    if share_hourly:
        hourly = write_table(hourly, output_path(bids.sparkSession, "stages", f"hourly-{uuid.uuid4().hex}"))
    return feature_rows(lagged_history(hourly, lags, slots), hourly, holidays)


@dataclass
class FeatureBuild:
    """What a written feature build produced."""

    features: DataFrame
    """The feature table as written (partitioned by ``month``)."""
    unlabelled: DataFrame
    """Lagged plant-days without a label, set aside for review."""
    n_unlabelled: int
    """How many rows were set aside; also written as table ``unlabelled_count``."""
    lagged: DataFrame
    """The lagged history that both come from."""


def write_features(
    bids: DataFrame,
    holidays: DataFrame,
    out_dir: str,
    fuels: Sequence[str] = FUELS,
    lags: int = LAGS,
    slots: int = SLOTS,
    hourly: DataFrame | None = None,
    start: str | Mapping[str, str] = "month_start",
) -> FeatureBuild:
    """Build and write the feature table below ``out_dir``.

    Intermediate tables (hourly means, lagged history) are written once and
    read back, which bounds recomputation if an executor is lost and lets the
    three consumers of the hourly table share one scan of the feed. Pass an
    already materialised ``hourly`` table to reuse it. The feature table is
    partitioned by month, so a month split reads only the months it needs.
    Unlabelled rows go to their own table and are counted. For ``start``
    see :func:`dense_plant_days`.
    """
    if hourly is None:
        hourly = write_table(hourly_means(bids, fuels), f"{out_dir}/hourly")
    lagged = write_table(lagged_history(hourly, lags, slots, start), f"{out_dir}/lagged")
    unlabelled = write_table(unlabelled_plant_days(lagged), f"{out_dir}/unlabelled")
    feats = feature_rows(lagged, hourly, holidays).withColumn("month", F.month("date"))
    rows = lagged.count()
    if is_large(lagged, rows, PLANT_DAYS_A_TASK):
        feats = spread(feats, rows, *PLANT, "date", rows_a_task=PLANT_DAYS_A_TASK)
    table = write_table(feats, f"{out_dir}/features", partition_by=["month"])
    count = write_table(unlabelled.agg(F.count("*").alias("n_unlabelled")), f"{out_dir}/unlabelled_count")
    return FeatureBuild(table, unlabelled, count.first()[0], lagged)
