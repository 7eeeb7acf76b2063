"""Batch ingest of the bid feed: validate, de-duplicate, write, quarantine.

A record is accepted when it names a plant (``PP``) and its ``Date`` reads as
a real ``yyyy/M/d`` day. Accepted rows get the parsed ``date`` and NaN turned
into null in the four measures; text is copied as delivered. Rejected rows go
to a quarantine table with a reason, for the feed's owners to fix. Every
distinct ``bid_id`` ends up in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.functions import nan_to_null, parse_market_date
from bidlab.operators.bids import dedupe_deliveries
from bidlab.operators.sizing import is_large, spread
from bidlab.sources.writers import write_table

CLEAN_COLUMNS = (
    "bid_id", "date", "Hour", "Company", "PP", "Fuel",
    "Price", "Energy", "MC", "Clearing", "received_at",
)
REJECT_COLUMNS = ("bid_id", "Date", "PP", "reason")


def classify_bids(bids: DataFrame) -> DataFrame:
    """Add the parsed ``market_date`` and a rejection ``reason`` (null when accepted).

    ``no_plant`` when ``PP`` is null, otherwise ``bad_date`` when ``Date`` does
    not read as a real day.
    """
    date = parse_market_date("Date")
    reason = F.when(F.col("PP").isNull(), F.lit("no_plant")).when(date.isNull(), F.lit("bad_date"))
    return bids.withColumns({"market_date": date, "reason": reason})


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Clean bid rows from :func:`classify_bids` output."""
    measures = {c: nan_to_null(c) for c in ("Price", "Energy", "MC", "Clearing")}
    kept = classified.where(F.col("reason").isNull()).drop("Date").withColumns(measures)
    return kept.withColumnRenamed("market_date", "date").select(*CLEAN_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Quarantine rows from :func:`classify_bids` output."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def validate_bids(bids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) distinct bids, lazily.

    A record's verdict depends on the record alone and repeated deliveries
    are identical copies, so each side is filtered first and de-duplicated
    after: the accepted side carries the one large de-duplication shuffle,
    the rejected side shuffles only the rare rejected rows (four columns).
    A large feed is dealt by ``bid_id`` to as many tasks as its bids need.
    """
    classified = classify_bids(bids)
    accepted, rows = accepted_rows(classified), bids.count()
    return (
        dedupe_deliveries(spread(accepted, rows, "bid_id") if is_large(bids, rows) else accepted),
        dedupe_deliveries(rejected_rows(classified)),
    )


def ingest_bids(bids: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean bid table and its quarantine, replacing earlier runs.

    Nothing is held in memory between the two writes: the quarantine re-reads
    only the three columns it needs from the feed, which costs less than
    keeping a second copy of the whole de-duplicated feed. Returns both
    tables as written.
    """
    accepted, rejected = validate_bids(bids)
    return write_table(accepted, clean_path), write_table(rejected, quarantine_path)
