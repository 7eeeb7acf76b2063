"""Missing-data audits, the label split and row-mean imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab import PLANT
from bidlab.functions import array_mean, fill_nulls


def complete_day_split(dense: DataFrame) -> DataFrame:
    """Flag each plant-day ``complete`` when ``Mc`` and every price are known."""
    complete = F.col("Mc").isNotNull() & F.forall("prices", lambda x: x.isNotNull())
    return dense.withColumn("complete", complete)


def completeness_counts(flagged: DataFrame) -> DataFrame:
    """Complete (``not_na``) and incomplete (``na``) plant-days per fuel and company."""
    return flagged.groupBy("fuel", "company").agg(
        F.count_if(F.col("complete")).alias("not_na"),
        F.count_if(~F.col("complete")).alias("na"),
    )


def company_missing_rate(counts: DataFrame, how: str = "inner") -> DataFrame:
    """Share of incomplete plant-days per fuel and company.

    ``how="inner"`` keeps only companies with both kinds of day, as an inner
    join of the two counts would; ``how="full"`` keeps every company, so
    rates of exactly 0 and 1 appear too.
    """
    if how == "inner":
        counts = counts.where((F.col("na") > 0) & (F.col("not_na") > 0))
    elif how != "full":
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    rate = F.col("na") / (F.col("na") + F.col("not_na"))
    return counts.select("fuel", "company", "not_na", "na", rate.cast("double").alias("na_rate"))


def all_prices() -> F.Column:
    """Current and lagged prices of a row as one array."""
    return F.concat("prices", "lag_prices")


def overall_missing_rate(lagged: DataFrame) -> DataFrame:
    """Per fuel, the share of labelled rows missing any current or lagged price."""
    incomplete = F.exists(all_prices(), lambda x: x.isNull())
    return (
        lagged.where(F.col("Mc").isNotNull())
        .groupBy("fuel")
        .agg(F.count("*").alias("n_rows"), F.count_if(incomplete).alias("n_incomplete"))
        .withColumn("missing_rate", (F.col("n_incomplete") / F.col("n_rows")).cast("double"))
    )


def labelled_plant_days(lagged: DataFrame) -> DataFrame:
    """Rows that carry a marginal-cost label."""
    return lagged.where(F.col("Mc").isNotNull())


def unlabelled_plant_days(lagged: DataFrame) -> DataFrame:
    """Rows without a label, with the count of their known current prices."""
    n_prices = F.size(F.filter("prices", lambda x: x.isNotNull())).cast("int")
    return lagged.where(F.col("Mc").isNull()).select(*PLANT, "date", n_prices.alias("n_prices"))


def row_price_mean(labelled: DataFrame) -> DataFrame:
    """Add ``pr_mean``: the mean of a row's known current and lagged prices."""
    return labelled.withColumn("pr_mean", array_mean(all_prices()))


def impute_row_mean(df: DataFrame) -> DataFrame:
    """Fill every missing current or lagged price with the row's ``pr_mean``.

    One mean per row, taken before filling, so observed cells and the mean
    itself are unchanged.
    """
    return df.withColumns(
        {
            "prices": fill_nulls("prices", "pr_mean"),
            "lag_prices": fill_nulls("lag_prices", "pr_mean"),
        }
    )
