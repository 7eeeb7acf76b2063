"""Who sets the price of a market hour, and with how much market power.

The reports look at all fuels, since they clear in one market. A feed of any
size covers few market hours, so no step keeps an hour's bids together: offers
are combined by plant, company or cost before they travel, and what is known
about a whole hour comes from a table with one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlab.functions import is_offered
from bidlab.operators.sizing import broadcast_if_small

HOUR = ("date", "Hour")
ENERGY_DECIMALS = 3
"""Energy totals are rounded to this many decimals, so that the order in which
they were summed decides nothing."""


def hourly_clearing(bids: DataFrame) -> DataFrame:
    """The clearing price of each market hour: the one most of its bids report.

    ``bids`` has one row per delivery, with missing prices as null. On a tie
    the lower price counts; hours without a reported price have no row.
    """
    reported = bids.where(F.col("Clearing").isNotNull()).groupBy(*HOUR, "Clearing").agg(F.count(F.lit(1)).alias("_n"))
    return reported.groupBy(*HOUR).agg(F.max(F.struct("_n", -F.col("Clearing"), "Clearing"))["Clearing"].alias("clearing"))


def _with_clearing(offers: DataFrame, bids: DataFrame) -> DataFrame:
    """``offers`` with the hour's one ``clearing`` price in place of the reported ones."""
    return offers.drop("Clearing").join(broadcast_if_small(hourly_clearing(bids)), list(HOUR))


def price_setting_plants(bids: DataFrame) -> DataFrame:
    """Plants whose offer set the price of a market hour.

    That is the dearest offer at or below the hour's clearing price, over all
    fuels; plants that tie all appear, each once. ``bids`` has one row per
    delivery with a market date, and missing values as null. Only plants with a
    known company and code make offers. Returns ``date, Hour, fuel, company,
    PP, price, clearing``; hours without such an offer have no row.

    Each plant's best offer is found first, so the comparison within an hour
    sees one row per plant however many bids there are.
    """
    offers = bids.where(F.col("Company").isNotNull() & F.col("PP").isNotNull() & is_offered("Price"))
    best = (
        _with_clearing(offers, bids).where(F.col("Price") <= F.col("clearing"))
        .groupBy(*HOUR, F.col("Fuel").alias("fuel"), F.col("Company").alias("company"), "PP", "clearing")
        .agg(F.max("Price").alias("price"))
    )
    highest = best.groupBy(*HOUR).agg(F.max("price").alias("price"))
    return best.join(highest, [*HOUR, "price"]).select(*HOUR, "fuel", "company", "PP", "price", "clearing")


def _energy(total) -> F.Column:
    return F.round(total, ENERGY_DECIMALS)


def cleared_offers(bids: DataFrame) -> DataFrame:
    """Offers with an energy, each with the ``clearing`` price of its hour."""
    return _with_clearing(bids.where(is_offered("Price") & (F.col("Energy") > 0)), bids)


def accepted_energy(offers: DataFrame) -> DataFrame:
    """Per hour its ``clearing`` price, the ``accepted_energy`` priced at or below it, and the ``offered`` total.

    Hours in which nothing was accepted are left out.
    """
    in_merit = F.when(F.col("Price") <= F.col("clearing"), F.col("Energy"))
    hours = offers.groupBy(*HOUR, "clearing").agg(
        _energy(F.coalesce(F.sum(in_merit), F.lit(0.0))).alias("accepted_energy"), F.sum("Energy").alias("offered")
    )
    return hours.where("accepted_energy > 0")


def competitive_benchmark(bids: DataFrame) -> DataFrame:
    """The clearing price of each hour against that of plants offering at cost.

    ``competitive_price`` is the lowest cost at which offers, each taken at its
    marginal cost (at its price where the cost is unknown), add up to the energy
    that was accepted. ``markup`` is what the clearing price lies above it, and
    ``lerner`` the markup's share of the clearing price (null if that is zero).
    ``bids`` are clean bids of all fuels.

    Supply is added up by whole euros first, and by exact cost only within the
    euro that reaches the accepted energy, so no task sorts an hour's bids.
    """
    offers = cleared_offers(bids)
    hours = broadcast_if_small(accepted_energy(offers).drop("offered"))
    cost = F.coalesce("MC", "Price")
    supply = offers.groupBy(*HOUR, cost.alias("cost")).agg(F.sum("Energy").alias("energy"))
    supply = supply.withColumn("euro", F.floor("cost"))
    rising = Window.partitionBy(*HOUR)
    reached = F.col("accepted_energy") <= _energy(F.col("up_to"))
    euros = (
        supply.groupBy(*HOUR, "euro").agg(F.sum("energy").alias("energy"))
        .withColumn("up_to", F.sum("energy").over(rising.orderBy("euro"))).join(hours, list(HOUR)).where(reached)
        .groupBy(*HOUR, "clearing", "accepted_energy")
        .agg(F.min(F.struct("euro", (F.col("up_to") - F.col("energy")).alias("below"))).alias("_first"))
        .select(*HOUR, "clearing", "accepted_energy", "_first.*")
    )
    priced = (
        supply.join(broadcast_if_small(euros), [*HOUR, "euro"])
        .withColumn("up_to", F.col("below") + F.sum("energy").over(rising.orderBy("cost"))).where(reached)
        .groupBy(*HOUR, "clearing", "accepted_energy").agg(F.min("cost").alias("competitive_price"))
    )
    markup = F.col("clearing") - F.col("competitive_price")
    return priced.withColumns({"markup": markup, "lerner": F.try_divide(markup, F.col("clearing"))})


def pivotal_companies(bids: DataFrame) -> DataFrame:
    """Companies without which an hour's accepted energy could not have been supplied.

    ``residual_supply`` is what all others offered in the hour, at any price,
    over the accepted energy; a company is ``pivotal`` if that is below 1.
    ``bids`` are clean bids of all fuels with one spelling per company. Offers
    without a company count as others' supply.
    """
    offers = cleared_offers(bids)
    companies = offers.where(F.col("Company").isNotNull()).groupBy(*HOUR, F.col("Company").alias("company")).agg(
        F.sum("Energy").alias("own")
    )
    others = _energy(F.col("offered") - F.col("own"))
    return companies.join(broadcast_if_small(accepted_energy(offers)), list(HOUR)).select(
        *HOUR, "company", _energy(F.col("own")).alias("offered_energy"), "accepted_energy",
        (others / F.col("accepted_energy")).alias("residual_supply"), (others < F.col("accepted_energy")).alias("pivotal"),
    )
