"""Streaming ingest of the bid feed.

The feed lands as parquet files in a folder, in any order. The stream reads
them with the declared schema, validates each record as batch ingest does, and
appends accepted rows to the clean bid table and rejected rows to the
quarantine.

Repeated deliveries are identical copies, ``received_at`` included. A batch is
compared with the stored bids that were received in its own span of time, so a
copy is recognised however late its file comes, and no record is ever dropped
for lateness. The stored files know the times they hold, so others are skipped.

In both tables each micro-batch has its own ``batch_id`` folder: a batch replayed
after a failure leaves its earlier output out of the comparison and replaces it.
The checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidlab.operators.sizing import broadcast_if_small, is_large, spread
from bidlab.sources.ingest import REJECT_COLUMNS, accepted_rows, classify_bids
from bidlab.sources.schemas import BIDS_SCHEMA
from bidlab.streaming.merge import batch_folder, table_exists


def read_bid_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw bids, with the declared schema."""
    reader = spark.readStream.schema(BIDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _append_new(rows: DataFrame, span: Row, path: str, batch_id: int) -> None:
    """Write the rows, received within ``span``, whose ``bid_id`` no other batch has stored."""
    spark = rows.sparkSession
    if table_exists(spark, path):
        stored = spark.read.parquet(path).where(
            (F.col("batch_id") != batch_id) & F.col("received_at").between(span.first, span.last)
        )
        rows = rows.join(broadcast_if_small(stored.select("bid_id")), "bid_id", "left_anti")
    rows.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def _write_batch(clean_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
        classified, rows = classify_bids(batch), batch.count()
        accepted = accepted_rows(classified)
        accepted = spread(accepted, rows, "bid_id") if is_large(batch, rows) else accepted
        rejected = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS, "received_at")
        for kept, path in ((accepted, clean_path), (rejected, quarantine_path)):
            # by id alone: grouping by a measure would turn -0.0 into 0.0
            _append_new(kept.dropDuplicates(["bid_id"]), span, path, batch_id)

    return write


def start_bid_ingest(
    spark: SparkSession,
    source_dir: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the files
    present at start are consumed (rerun it to pick up later files)."""
    stream = read_bid_stream(spark, source_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(_write_batch(clean_path, quarantine_path))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean_bids(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean bid table written by the stream, without its partition column."""
    return spark.read.parquet(clean_path).drop("batch_id")
