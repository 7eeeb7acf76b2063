"""Scalar and array column expressions.

These are the small building blocks of the pipeline. Each returns a
``pyspark.sql.Column`` made of built-in functions, so the optimizer can fold,
push down and code-generate them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_DATE_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
"""Text form of a market day in the bid feed: four-digit year, then one- or
two-digit month and day, separated by slashes (``2018/3/7``, ``2018/03/07``)."""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, including null, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_offered(price: str | Column) -> Column:
    """True for a bid that offers a price: not null, not NaN and not zero.

    Negative prices are real offers and stay.
    """
    p = _col(price)
    return p.isNotNull() & ~F.isnan(p) & (p != F.lit(0.0))


def parse_market_date(text: str | Column) -> Column:
    """Read ``yyyy/M/d`` text as a date.

    Null, empty, other layouts and impossible days (``2018/02/29``) give null;
    nothing raises, even with ANSI mode on.
    """
    t = _col(text)
    return F.when(t.rlike(MARKET_DATE_PATTERN), F.try_to_date(t, "yyyy/M/d"))


def fold_to_year(month: str | Column, day: str | Column, year: int = 2018) -> Column:
    """The date ``year-month-day``, or null when it does not exist in that year."""
    m, d = _col(month), _col(day)
    text = F.concat_ws("-", F.lit(str(year)), m.cast("string"), d.cast("string"))
    return F.when(m.isNotNull() & d.isNotNull(), F.try_to_date(text, "yyyy-M-d"))


def season(date: str | Column) -> Column:
    """Meteorological season label: ``wint`` Dec-Feb, ``spr`` Mar-May,
    ``sum`` Jun-Aug, ``aut`` Sep-Nov; null for a null date."""
    m = F.month(_col(date))
    return (
        F.when(m.isin(12, 1, 2), F.lit("wint"))
        .when(m.isin(3, 4, 5), F.lit("spr"))
        .when(m.isin(6, 7, 8), F.lit("sum"))
        .when(m.isin(9, 10, 11), F.lit("aut"))
    )


def day_type(date: str | Column, listed: str | Column) -> Column:
    """``wrkday`` for Monday to Friday when the date is not a listed holiday,
    otherwise ``hlday`` (weekends, holidays and unknown dates)."""
    d = _col(date)
    is_workday = (F.weekday(d) < 5) & ~F.coalesce(_col(listed), F.lit(False))
    return F.when(d.isNotNull() & is_workday, F.lit("wrkday")).otherwise(F.lit("hlday"))


def null_doubles(n: int) -> Column:
    """An ``array<double>`` of ``n`` nulls."""
    return F.array_repeat(F.lit(None).cast("double"), n)


def coalesce_array(c: str | Column, n: int) -> Column:
    """The array itself, or ``n`` typed nulls where the whole array is null."""
    return F.coalesce(_col(c), null_doubles(n))


def array_mean(arr: str | Column) -> Column:
    """Mean of the non-null entries of a double array; null when there are none."""
    acc0 = F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("n"))
    total = F.aggregate(
        _col(arr),
        acc0,
        lambda acc, x: F.when(
            x.isNull(), acc
        ).otherwise(F.struct((acc["s"] + x).alias("s"), (acc["n"] + 1).alias("n"))),
    )
    return F.try_divide(total["s"], total["n"])


def fill_nulls(arr: str | Column, value: str | Column) -> Column:
    """Replace every null entry of an array with ``value``; others are kept."""
    v = _col(value)
    return F.transform(_col(arr), lambda x: F.coalesce(x, v))


def squared_correlation(y: str | Column, p: str | Column) -> Column:
    """Squared Pearson correlation from population moments, as an aggregate.

    Null when either column is constant (a zero variance), where ``corr``
    would raise under ANSI mode.
    """
    y, p = _col(y), _col(p)
    return F.try_divide(F.pow(F.covar_pop(y, p), 2), F.var_pop(y) * F.var_pop(p))


def unix_day_end_seconds(date: str | Column) -> Column:
    """Seconds since the epoch of midnight UTC after ``date`` (end of the market day)."""
    return (F.unix_date(_col(date)).cast("long") + 1) * 86400
