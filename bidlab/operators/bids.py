"""Bid-level operators: fuel selection, offered prices, date parsing, hourly means.

The hourly mean is the first aggregation of the pipeline and the only one over
raw bids, so it is written to shuffle the feed once: filters and the column
projection reach the parquet scan, and the raw rows cross the network in a
single exchange keyed by plant-hour and a salt drawn from ``bid_id``. Copies
of a delivery share their id, so they meet in one task and are removed there;
a busy plant-hour is spread over :data:`HOURLY_SALT` tasks, so even a plant
holding a large share of the feed never lands in one. Per-salt sums and
counts then travel in a second exchange of at most ``HOURLY_SALT`` rows per
plant-hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab import FUELS
from bidlab.functions import is_offered, nan_to_null, parse_market_date
from bidlab.operators.ranking import number_in_order
from bidlab.operators.sizing import is_large, spread

MEASURES = ("Price", "Energy", "MC", "Clearing")
"""The four numeric measures of a bid."""


def filter_fuels(bids: DataFrame, fuels: Sequence[str] = FUELS) -> DataFrame:
    """Keep bids whose ``Fuel`` equals one of ``fuels`` exactly (case and spaces matter)."""
    return bids.where(F.col("Fuel").isin(list(fuels)))


def fuel_flags(df: DataFrame) -> DataFrame:
    """Add 0/1 ``coal`` and ``gas`` columns from the exact fuel label."""
    fuel = F.col("Fuel")
    return df.withColumns(
        {
            "coal": F.coalesce((fuel == F.lit("Coal")).cast("int"), F.lit(0)),
            "gas": F.coalesce((fuel == F.lit("Natural Gas")).cast("int"), F.lit(0)),
        }
    )


def nan_to_null_measures(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """Turn NaN into null in the given double columns."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def drop_zero_bids(bids: DataFrame) -> DataFrame:
    """Keep offered bids (price not null, not NaN, not zero; negatives stay).

    NaN in the other measures of the kept rows becomes null.
    """
    return nan_to_null_measures(bids.where(is_offered("Price")), ("Energy", "MC", "Clearing"))


def select_fuel(bids: DataFrame, fuel: str = "Coal") -> DataFrame:
    """One fuel's offered bids, for per-fuel work."""
    return bids.where((F.col("Fuel") == F.lit(fuel)) & is_offered("Price"))


def with_market_date(bids: DataFrame, text_col: str = "Date") -> DataFrame:
    """Add the parsed ``market_date`` with its ``month`` and ``day`` of month.

    Spark resolves names without regard to case, so the parsed day must not be
    added as ``date`` beside the feed's ``Date``: that would replace it.
    """
    d = parse_market_date(text_col)
    return bids.withColumns({"market_date": d, "month": F.month(d), "day": F.dayofmonth(d)})


def dedupe_deliveries(bids: DataFrame) -> DataFrame:
    """Count a record delivered several times once.

    The feed repeats a record as an identical copy, delivery id included, so
    one row per distinct projected row is one row per delivery id. Writing it
    as ``distinct`` keeps it a hash aggregation (``dropDuplicates`` on the id
    would need ``first`` over strings, which Spark runs as a sort aggregation),
    and the shuffle key contains the id, so it spreads evenly however skewed
    the plants are. Project to the needed columns first: the shuffle carries
    only them.
    """
    return bids.distinct()


def dated_bids(bids: DataFrame) -> DataFrame:
    """Distinct bids of all fuels with a real market date, missing measures as null."""
    named = nan_to_null_measures(bids).withColumn("_date", parse_market_date("Date")).where(F.col("_date").isNotNull())
    rows = named.select("bid_id", F.col("_date").alias("date"), "Hour", "Company", "PP", "Fuel", *MEASURES)
    return dedupe_deliveries(rows)


def offered_plant_rows(bids: DataFrame, fuels: Sequence[str] = FUELS) -> DataFrame:
    """Offered coal and gas bid rows with a real market date, repeated
    deliveries not yet removed.

    Output columns: ``bid_id, fuel, company, PP, date, Hour, Price, Energy,
    Clearing, MC``. Copies share every column, so filtering before the
    de-duplication removes the same rows as filtering after.
    """
    return (
        filter_fuels(bids, fuels)
        .where(is_offered("Price"))
        .select(
            "bid_id",
            F.col("Fuel").alias("fuel"),
            F.col("Company").alias("company"),
            "PP",
            parse_market_date("Date").alias("date"),
            "Hour",
            "Price",
            nan_to_null("Energy").alias("Energy"),
            nan_to_null("Clearing").alias("Clearing"),
            nan_to_null("MC").alias("MC"),
        )
        .where(F.col("date").isNotNull())
    )


def offered_plant_bids(bids: DataFrame, fuels: Sequence[str] = FUELS) -> DataFrame:
    """Distinct offered coal and gas bids with a real market date.

    Output columns: ``fuel, company, PP, date, Hour, Price, Energy, Clearing, MC``.
    """
    return dedupe_deliveries(offered_plant_rows(bids, fuels)).drop("bid_id")


HOURLY_KEYS = ("fuel", "company", "PP", "date", "Hour")
"""One plant's market hour."""

HOURLY_MEASURES = ("Price", "Energy", "Clearing", "MC")
"""Measures of the hourly table, in output order."""

HOURLY_SALT = 32
"""Tasks a single plant-hour may be spread over in the hourly-mean exchange."""


def hourly_means(bids: DataFrame, fuels: Sequence[str] = FUELS, salt: int = HOURLY_SALT) -> DataFrame:
    """Mean offered bid per plant, market day and hour.

    One row per ``(fuel, company, PP, date, Hour)``; null company or plant
    values form their own groups. Each measure is the unweighted mean of its
    own non-null values over the distinct deliveries, null when there are none.

    Plan: one exchange of the raw rows by plant-hour and ``pmod(xxhash64(bid_id),
    salt)``; the de-duplication and the per-salt sums and counts reuse that
    partitioning, so they add no exchange; the per-salt partials are then
    combined per plant-hour. The tasks of a large feed are as many as its bids need.
    """
    keys = list(HOURLY_KEYS)
    salted = offered_plant_rows(bids, fuels).withColumn("_salt", F.pmod(F.xxhash64("bid_id"), F.lit(salt)))
    rows = bids.count()
    dealt = spread(salted, rows, *keys, "_salt") if is_large(bids, rows) else salted.repartition(*keys, "_salt")
    partial = dealt.distinct().groupBy(*keys, "_salt").agg(
        *[F.sum(m).alias(f"_sum_{m}") for m in HOURLY_MEASURES],
        *[F.count(m).alias(f"_n_{m}") for m in HOURLY_MEASURES],
    )
    return partial.groupBy(*keys).agg(
        *[F.try_divide(F.sum(f"_sum_{m}"), F.sum(f"_n_{m}")).alias(m) for m in HOURLY_MEASURES]
    )


def plant_roster(hourly: DataFrame) -> DataFrame:
    """Distinct ``(fuel, company, PP)`` with a known company and plant."""
    return (
        hourly.where(F.col("company").isNotNull() & F.col("PP").isNotNull())
        .select("fuel", "company", "PP")
        .distinct()
    )


def month_day_bounds(hourly: DataFrame) -> DataFrame:
    """First and last market day with an offered bid, per fuel and observed month."""
    return (
        hourly.groupBy("fuel", F.trunc("date", "month").alias("month_start"))
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    )


def category_codes(bids: DataFrame, cols: Sequence[str] = ("Company", "PP")) -> DataFrame:
    """Number each column's distinct non-null values from 1 in byte order.

    Values that differ only in case, spacing or Unicode form are separate
    levels. The levels are numbered over range slices of the sorted levels
    (:func:`~bidlab.operators.ranking.number_in_order`), so no column's
    levels have to fit in one task.
    """
    levels = None
    for c in cols:
        part = bids.select(F.lit(c).alias("column"), F.col(c).alias("value")).where(
            F.col("value").isNotNull()
        )
        levels = part if levels is None else levels.unionByName(part)
    return number_in_order(levels.distinct(), "column", "value", "code").select(
        "column", "value", "code"
    )
