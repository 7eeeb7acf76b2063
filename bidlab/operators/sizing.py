"""Broadcast hints behind a checked size, and tasks of a bounded size.

A join side is broadcast only after its rows have been counted, the count
stopping one row past the limit, so a table that has grown past what fits in
every executor's memory is never shipped there. Beyond the limit the side is
returned without a hint and Spark plans an ordinary shuffle join (which
adaptive execution may still turn into a broadcast once it has seen the real
size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000
"""Largest join side broadcast by :func:`broadcast_if_small`: far above the
calendar-sized tables it is used for (one row per fuel and day, or per listed
holiday), far below what would strain executor memory (a few tens of bytes a
row)."""


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` rows.

    The rows are fetched no further than one past the limit. A small table goes
    on as these rows, so the join does not compute them again and nothing stays
    cached; a larger one is returned as it was.

    Streaming frames cannot be counted ahead of time and are returned as they
    are.
    """
    if df.isStreaming:
        return df
    rows = df.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


BIDS_A_TASK = 250_000
"""Bids that one task de-duplicates; it holds about 1 KB of memory for each."""


def spread(df: DataFrame, rows: int, *keys: str, rows_a_task: int = BIDS_A_TASK) -> DataFrame:
    """``df`` dealt by ``keys`` to so many tasks that each gets about ``rows_a_task`` of its ``rows``.

    The number of tasks grows with the table and the memory of one task does
    not, whatever the session's number of shuffle partitions.
    """
    return df.repartition(max(1, -(-rows // rows_a_task)), *keys)


def is_large(df: DataFrame, rows: int, rows_a_task: int = BIDS_A_TASK) -> bool:
    """Whether ``rows`` are too many for one task on each core."""
    return rows > rows_a_task * df.sparkSession.sparkContext.defaultParallelism
