"""Fold newly arrived and late bids into the stored plant-day profile table.

Every plant-day that a batch touches is recomputed from all of its stored bids
(see ``store``), never from the new ones alone, so after the last batch the
table equals a full rebuild. The stream checkpoint makes a restart resume after
the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidlab import PLANT
from bidlab.operators.profiles import daily_profiles
from bidlab.streaming.store import fold_batch, hourly, offered_bids


def start_profile_upsert(
    stream: DataFrame,
    store_path: str,
    profile_path: str,
    checkpoint_dir: str,
    staging_root: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start folding the bid stream into the profile table.

    Nothing is staged any more; ``staging_root`` is accepted for existing callers.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        known = offered_bids(batch).where(F.col("company").isNotNull() & F.col("PP").isNotNull())
        fold_batch(known, batch_id, store_path, profile_path, lambda bids: daily_profiles(hourly(bids)))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_profiles(spark: SparkSession, profile_path: str) -> DataFrame:
    """The stored profile table in its published column order."""
    return spark.read.parquet(profile_path).select(*PLANT, "date", "Mc", "prices")
