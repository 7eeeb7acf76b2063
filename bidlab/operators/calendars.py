"""Calendar features: holiday flags, seasons, day types and 0/1 indicators.

The holiday calendar holds one row per listed date (a few dozen per year), so
after a size check it is broadcast to whatever it is joined with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.functions import day_type, fold_to_year, parse_market_date, season
from bidlab.operators.sizing import broadcast_if_small


def _holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct non-null dates of a holiday table (raw rows or a loaded calendar)."""
    return holidays.where(F.col("holiday").isNotNull()).select("holiday").distinct()


def mark_holidays(df: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``listed``: whether the row's date is in the holiday calendar.

    Joins to distinct dates, so repeated holiday rows never duplicate a row.
    """
    listed = _holiday_dates(holidays).select(
        F.col("holiday").alias("_holiday"), F.lit(True).alias("_listed")
    )
    joined = df.join(broadcast_if_small(listed), F.col(date_col) == F.col("_holiday"), "left")
    return joined.withColumn("listed", F.coalesce("_listed", F.lit(False))).drop(
        "_holiday", "_listed"
    )


def exclude_holidays(bids: DataFrame, holidays: DataFrame, text_col: str = "Date") -> DataFrame:
    """Remove bids whose text date reads as a listed holiday.

    Bids with an unreadable or null date are kept; repeated rows stay repeated.
    """
    dates = _holiday_dates(holidays)
    cond = parse_market_date(F.col(text_col)) == F.col("holiday")
    return bids.join(broadcast_if_small(dates), cond, "left_anti")


def rebuild_date(df: DataFrame, year: int = 2018, text_col: str = "Date") -> DataFrame:
    """Add ``folded_date``: the bid's month and day placed in ``year``, null where
    that day does not exist (29 February of a common year) or the text is
    unreadable."""
    parsed = parse_market_date(F.col(text_col))
    return df.withColumn("folded_date", fold_to_year(F.month(parsed), F.dayofmonth(parsed), year))


def in_model_year(bids: DataFrame, year: int = 2018) -> DataFrame:
    """Bids of several market years as if all were from ``year``: same month and day.

    Bids without a readable date, and those of a day that ``year`` lacks, are dropped.
    """
    folded = rebuild_date(bids, year).where(F.col("folded_date").isNotNull())
    return folded.withColumn("Date", F.date_format("folded_date", "yyyy/MM/dd")).drop("folded_date")


def season_labels(dates: DataFrame) -> DataFrame:
    """Add ``season`` (``wint``, ``spr``, ``sum``, ``aut``)."""
    return dates.withColumn("season", season("date"))


def day_types(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``daytype``: ``wrkday`` Monday to Friday unless listed, else ``hlday``."""
    return mark_holidays(dates, holidays).withColumn(
        "daytype", day_type("date", "listed")
    ).drop("listed")


def calendar_indicators(df: DataFrame) -> DataFrame:
    """Six 0/1 columns from ``season`` and ``daytype``; no level is dropped."""
    s, d = F.col("season"), F.col("daytype")

    def flag(cond):
        return F.coalesce(cond.cast("int"), F.lit(0))

    return df.withColumns(
        {
            "winter": flag(s == "wint"),
            "summer": flag(s == "sum"),
            "autumn": flag(s == "aut"),
            "spring": flag(s == "spr"),
            "workday": flag(d == "wrkday"),
            "holiday": flag(d == "hlday"),
        }
    )


def with_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the six calendar indicators to rows keyed by ``date``."""
    labelled = day_types(season_labels(df), holidays)
    return calendar_indicators(labelled).drop("season", "daytype")
