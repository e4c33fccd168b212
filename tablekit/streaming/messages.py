"""Streaming extraction of the price amount from arriving messages.

Files are read as they arrive with a declared schema; repeated deliveries of
a message are dropped across the whole stream with keyed state; results go
to a Parquet sink whose commit log, together with the checkpoint, makes a
restart resume without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import json_field
from ..sources.tables import SCHEMAS


def message_amounts(df: DataFrame) -> DataFrame:
    """``msg_id, received_at, amount`` where amount is the text at
    ``price.amount`` or '' when absent (works on batch and streaming input)."""
    return df.select("msg_id", "received_at", json_field(F.col("data"), "$.price.amount", "").alias("amount"))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_message_amount_stream(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                                files_per_batch: int = 4, watermark: str | None = None,
                                available_now: bool = True, rocksdb_state: bool = True):
    """Start the job; returns the ``StreamingQuery``.

    Without ``watermark`` a msg_id is remembered for the life of the stream
    (exact). With ``watermark`` (e.g. ``'7 days'``) state is dropped once
    ``received_at`` is that far behind, which bounds state when copies are
    known to arrive within that delay. ``rocksdb_state`` keeps the seen ids
    in RocksDB on local disk instead of the JVM heap, so a large key set
    does not exhaust executor memory (it must be chosen before the first run
    of a checkpoint).
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = (spark.readStream.schema(SCHEMAS["status_messages"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(input_dir))
    if watermark:
        deduped = stream.withWatermark("received_at", watermark).dropDuplicatesWithinWatermark(["msg_id"])
    else:
        deduped = stream.dropDuplicates(["msg_id"])
    writer = (message_amounts(deduped).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", output_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_message_amount_stream(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                              **kw) -> DataFrame:
    """Process everything that has arrived, then return the output table."""
    query = start_message_amount_stream(spark, input_dir, output_dir, checkpoint_dir, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema("msg_id bigint, received_at timestamp_ntz, amount string").parquet(output_dir)
