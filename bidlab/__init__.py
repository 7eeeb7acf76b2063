"""bidlab: estimate power plants' daily marginal cost from day-ahead market bids, on Spark.

The package turns a raw hourly bid feed into one row per plant and market day
(a 24-slot price profile plus the day's marginal cost), audits and fills the
gaps, adds ten days of price history, clearing-price statistics and calendar
indicators, and trains gradient-boosted trees that estimate the cost.

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the whole chain and nothing is collected to
the driver except bounded aggregates and the fitted model.

Sub-packages:

* ``sources``   -- declared schemas, readers, table writers, batch ingest, CSV export
* ``functions`` -- column expressions (date parsing, NaN handling, seasons, row means)
* ``operators`` -- bid filters and hourly means, profiles, lags, quality audits,
                   clearing statistics, calendars and feed audits
* ``modeling``  -- MLlib feature assembly, boosted-tree fitting and scoring, metrics
* ``plans``     -- composed pipelines (feature table, model run) and named jobs
* ``streaming`` -- Structured Streaming ingest, running hourly means and table upserts
"""

__version__ = "0.1.0"

SLOTS = 24
"""Price slots per market day."""

LAGS = 10
"""Days of price history attached to each plant-day."""

FUELS = ("Coal", "Natural Gas")
"""Fuel labels kept by the cost model, matched exactly."""

PLANT = ("fuel", "company", "PP")
"""Columns that identify one plant's daily series."""
