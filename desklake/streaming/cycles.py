"""Exactly-once micro-batch processing.

Changes may arrive months late and must still be applied, so no watermark could safely evict these jobs'
state. It is kept in warehouse tables instead of the executors' state store. Each micro-batch reads and
rewrites only the range partitions that contain its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from desklake.sources.lookup import BatchKeys
from desklake.sources.scratch import materialize, work_scope
from desklake.sources.warehouse import Release, Warehouse, range_layout
from desklake.streaming.sizing import limit_task_size, scale_shuffle_partitions

DEFAULT_TRIGGER_INTERVAL = "45 minutes"
DEFAULT_BATCH_BYTES = 4 << 30
# Tables that are range-partitioned by time have one partition per 32 days.
TIME_RANGE_BITS = 5

BatchHandler = Callable[[Release, DataFrame, int], None]


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory recursively, with a soft limit of ``max_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(str(input_dir))


def scheduled(
    stream: DataFrame, checkpoint: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Return a stream writer that triggers at the given interval or, if unset, processes available data and stops."""
    writer = stream.writeStream.option("checkpointLocation", str(checkpoint))
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def apply_batch_once(
    warehouse: Warehouse,
    source_id: str,
    handler: BatchHandler,
    df: DataFrame,
    batch_id: int,
) -> None:
    """Run the handler on a micro-batch and commit its changes, skipping batches already applied for this source."""
    if warehouse.current().has_applied(source_id, batch_id):
        # Upstream stateful operators only commit their state if the batch is consumed.
        df.count()
        return
    with limit_task_size(df.sparkSession), work_scope():
        # Materialize to avoid rereading every column from the source on each use. Caching would store each split
        # decompressed as a single, much larger block that a task must read in full even for a count.
        materialized_df = materialize(df)
        with scale_shuffle_partitions(materialized_df), warehouse.release() as release:
            handler(release, materialized_df, batch_id)
            release.mark_applied(source_id, batch_id)


def start_micro_batch_query(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    handler: BatchHandler,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that publishes one release per micro-batch and resumes from the checkpoint on restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Use the query id as the source id because, like batch ids, it is scoped to the checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_batch_once(warehouse, query_id, handler, batch_df, batch_id)

    return (
        scheduled(stream, checkpoint, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


@dataclass(frozen=True)
class StateTable:
    """An append-only table that stores a streaming job's state, with one row per ``key``.

    The key includes ``id`` and the ``time`` column, both non-null. The table is range-partitioned by the
    ``time`` column, and a lookup reads only the partitions that the batch touches.
    """

    name: str
    key: Sequence[str]
    time: str

    def lookup(self, release: Release, df: DataFrame) -> DataFrame:
        """Return the stored rows that match ``df`` on ``id`` and the ``time`` column."""
        return (
            release.read(self.name, BatchKeys(df.select(self.time, "id")))
            if self.name in release
            else df.limit(0)
        )

    def add(self, release: Release, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Append and return the rows whose key is not in ``existing_df``, the result of :meth:`lookup`.

        ``df`` must already be deduplicated by key.
        """
        join_conditions = [
            col(f"new.{column}").eqNullSafe(col(f"seen.{column}"))
            for column in self.key
        ]
        new_df = df.alias("new").join(
            existing_df.alias("seen"), join_conditions, "left_anti"
        )
        release.append(self.name, new_df, range_layout(self.time, TIME_RANGE_BITS))
        return release.appended(self.name)
