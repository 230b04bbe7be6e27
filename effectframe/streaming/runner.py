"""Helpers for writing streams to versioned tables with exactly-once semantics.

On restart, Spark replays the interrupted micro-batch. Each write is labelled with the batch ID, and tables skip labels
they have already committed, so replays are idempotent and only apply the missing writes.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from effectframe.functions.sql_text import text
from effectframe.sources.tables import stream_table
from effectframe.storage.scratch import scratch_scope, stage
from effectframe.storage.tables import format_batch_label
from effectframe.storage.upserts import (
    DEFAULT_PARTITIONS,
    create_upsert_table,
    read_upserted,
    upsert,
)

# State never expires, so store it on disk rather than on the heap. Explicit session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size options. By default, a stream processes all available input and then stops.

    :param interval: keep running and poll for new input at this interval, for example "1 minute".
    :param files_per_batch: limit micro-batches by file count instead of by size.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def seconds(self, spark: SparkSession) -> float:
        return (
            spark.sql(f"SELECT INTERVAL {text(self.interval)}")
            .first()[0]
            .total_seconds()
        )


@contextmanager
def _rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, str], object],
    options: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that calls ``write_batch(df, label)`` with the new or updated rows of each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Stateful operators need the batch evaluated exactly once. Staging ensures this, even if the writer
            # reads it several times or not at all.
            write_batch(stage(batch_df).frame, format_batch_label(batch_id))

    trigger = (
        {"availableNow": True}
        if options.interval is None
        else {"processingTime": options.interval}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with _settings_lock, _rocksdb_state_store(stream.sparkSession):
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


def await_any_termination(
    *queries: StreamingQuery,
    chore: Callable[[], object] | None = None,
    pause: float = 0,
) -> None:
    """Block until any query terminates or fails, then stop all of them.

    :param chore: callback to run periodically while waiting, with ``pause`` seconds (at least one) between calls.
    """
    next_run_at = time.monotonic()
    try:
        while not any(query.awaitTermination(1) for query in queries):
            if chore and time.monotonic() >= next_run_at:
                chore()
                next_run_at = time.monotonic() + pause
    finally:
        for query in queries:
            query.stop()


def run_stream(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, str], object],
    options: Pace,
) -> None:
    """Run a job's only stream until it terminates, resuming from the checkpoint in ``folder`` if there is one."""
    await_any_termination(start(stream, f"{folder}/checkpoint", write_batch, options))


def upsert_stream_to_table(
    updates: DataFrame,
    folder: str,
    table_name: str,
    keys: Sequence[str],
    options: Pace,
    n_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Upsert a streaming aggregation into a table by ``keys``, and return the table after the stream terminates.

    Spark's state store holds the aggregates. Each micro-batch upserts only the rows that it changed.
    """
    spark = updates.sparkSession
    path = f"{folder}/{table_name}"
    create_upsert_table(spark, path, updates.schema, n_partitions)
    run_stream(
        updates, folder, lambda df, label: upsert(df, path, keys, label=label), options
    )
    return read_upserted(spark, path)


def read_deduplicated_messages(
    spark: SparkSession, data_dir: str, options: Pace
) -> DataFrame:
    """Stream the rating feed deduplicated by ``event_id``. Uses no watermark, as duplicates can be arbitrarily late."""
    feed = stream_table(spark, data_dir, "rating_feed", options.files_per_batch)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
            )

    # Streaming dropDuplicates has no map-side step. Deduplicate before the shuffle so a hot key cannot overload one task.
    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["event_id"]
    )
