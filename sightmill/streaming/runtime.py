"""Shared streaming utilities: file sources, triggers, state store configuration and deduplication."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from sightmill.operators.arrow import dedupe_within_batches
from sightmill.schemas import Schema, to_ddl
from sightmill.sources import folders

Trigger = Mapping[str, object]

EVERY_10_SECONDS: Trigger = {"processingTime": "10 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

MAX_BYTES_PER_BATCH = 64 * 2**30

# By default, Spark ignores files that are more than a week older than the newest file.
_MAX_FILE_AGE = "100000d"

# Streams without a watermark never evict keys, so their state must be kept off the JVM heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a directory or a single file as a stream with an explicit schema.

    Each file is read once regardless of age, so producers must write new files and never append to existing ones.
    Backlogs are processed in batches of ``MAX_BYTES_PER_BATCH`` unless ``options`` sets another limit.
    """
    options.setdefault("maxFileAge", _MAX_FILE_AGE)
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # The file source requires a literal path to be a directory, but a glob can match a file or a directory.
    parent, name = folders.escape_glob(folders.qualify_path(spark, path)).rsplit("/", 1)
    return (
        spark.readStream.schema(to_ddl(schema))
        .format(file_format)
        .options(**options)
        .load(f"{parent}/{{{name}}}")
    )


def deduplicate_stream(
    df: DataFrame,
    key_cols: Sequence[str],
    remember_for: str | None = None,
    is_thinned: bool = False,
) -> DataFrame:
    """Keep the first row for each key in a stream, however late its duplicates arrive.

    State is unbounded by default. ``remember_for`` sets a state TTL, such as ``"14 days"``; a duplicate that arrives
    after its key is evicted is emitted again. The TTL uses processing time rather than event time, so late rows are
    never dropped and bad event timestamps cannot expire the state.
    Set ``is_thinned`` if an upstream Python step already deduplicates locally.
    """
    # Unlike batch deduplication, streaming deduplication shuffles every row. Deduplicate locally first so that a
    # row delivered millions of times does not cause skew.
    pre_deduped_df = df if is_thinned else dedupe_within_batches(df, key_cols)
    if remember_for is None:
        return pre_deduped_df.dropDuplicates(list(key_cols))
    return (
        pre_deduped_df.withColumn("_arrived_at", current_timestamp())
        .withWatermark("_arrived_at", remember_for)
        .dropDuplicatesWithinWatermark(list(key_cols))
        .drop("_arrived_at")
    )


def get_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a name for the current micro-batch that is unique across queries and stable across restarts."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}_{batch_id:010d}"


def start(
    df: DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that writes to a Parquet directory or a ``foreachBatch`` function.

    State is stored in RocksDB unless the session already configures a state store provider.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    writer = (
        writer.foreachBatch(sink)
        if callable(sink)
        else writer.format("parquet").option("path", sink)
    )

    with _use_rocksdb_state_store(df.sparkSession):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults. A query copies the config on start, so it is safe to restore right after."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _ROCKSDB_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
