"""Small hand-built inputs for operator tests.

All rows here are made up for the tests; plant and company names are
placeholders, not real market participants.
"""

from __future__ import annotations

import datetime as dt

from bidlab.sources.schemas import BIDS_SCHEMA

RECEIVED = dt.datetime(2018, 1, 1, 9, 0, 0)


def bid_rows(spark, rows):
    """Bids from dicts; missing fields get neutral defaults."""
    out = []
    for i, r in enumerate(rows):
        out.append((
            r.get("bid_id", i + 1),
            r.get("Date", "2018/01/02"),
            r.get("Hour", 1),
            r.get("Company", "Alpha"),
            r.get("PP", "P1"),
            r.get("Fuel", "Coal"),
            r.get("Price", 10.0),
            r.get("Energy", 1.0),
            r.get("MC", 5.0),
            r.get("Clearing", 50.0),
            r.get("received_at", RECEIVED),
        ))
    return spark.createDataFrame(out, BIDS_SCHEMA)


def holiday_rows(spark, dates):
    return spark.createDataFrame(
        [(d, "national", None, "test holiday") for d in dates],
        "holiday date, kind string, region string, name string",
    )
