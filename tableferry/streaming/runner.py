"""Start streaming queries that write each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableferry.session import fork_session
from tableferry.sources.store import IdempotencyKey

# Without a watermark, state grows with the number of distinct keys, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CheckpointConfig(NamedTuple):
    """Checkpoint location and trigger interval. With no ``interval``, the query processes available data and stops."""

    checkpoint: str
    interval: str | None = None


def create_streaming_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Create a session for stateful streaming. A query's state partition count is fixed when it first starts."""
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    return fork_session(spark, {**STATE_SETTINGS, **partition_settings})


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read the Parquet files that arrive in a folder or its subfolders as a stream.

    ``options`` are passed to Spark's file source. ``maxBytesPerTrigger`` keeps a backlog from becoming one huge batch.
    """
    return spark.readStream.load(
        path, "parquet", schema, recursiveFileLookup="true", **options
    )


def start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, IdempotencyKey], None],
    config: CheckpointConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, with an idempotency key that is stable when Spark replays it."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, IdempotencyKey(config.checkpoint, batch_id)
            )
        )
        .outputMode(output_mode)
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
        .start()
    )
