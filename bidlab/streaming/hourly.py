"""Running plant-hour means over the bid stream.

Offered coal and gas bids with a real market date are averaged per plant,
market day and hour, each delivery counted once. The bids are kept in a store
by market day, and the hours a batch touches are computed again from it, so a
record may arrive at any time and no watermark can drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidlab.streaming.store import fold_batch, hourly, offered_bids


def start_hourly_means(
    stream: DataFrame,
    store_path: str,
    table_path: str,
    checkpoint_dir: str,
    staging_root: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running means; updated hours replace theirs in ``table_path``.

    Nothing is staged any more; ``staging_root`` is accepted for existing callers.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fold_batch(offered_bids(batch), batch_id, store_path, table_path, hourly)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_means(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored means in their published column order."""
    return spark.read.parquet(table_path).select(
        "fuel", "company", "PP", "date", "Hour", "Price", "Energy", "Clearing", "MC"
    )
