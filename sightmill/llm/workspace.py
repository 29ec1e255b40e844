"""Materialize intermediate results in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sightmill.operators.relational import checkpoint_rows
from sightmill.session import settings
from sightmill.sources.folders import escape_glob, temporary_folder

Store = Callable[[DataFrame], DataFrame]

# Once a result is in shared storage, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_LOCK = threading.Lock()
_CONF_OVERRIDES: WeakKeyDictionary[SparkSession, list[ExitStack]] = WeakKeyDictionary()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Thread-safe: each exit reverts the most recent override, so the last exit restores the original session config.
    """
    with _LOCK:
        overrides = _CONF_OVERRIDES.setdefault(spark, [])
        overrides.append(ExitStack())
        overrides[-1].enter_context(settings(spark, _SHUFFLE_CLEANUP_CONF))
    try:
        yield
    finally:
        with _LOCK:
            overrides.pop().close()


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and delete its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        # A DataFrame reads the config at creation time, so derive a new one.
        return checkpoint_rows(df.select("*"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Unlike checkpoints, these tables support column pruning. They are deleted on exit, so pass any result that
    outlives the block through ``checkpoint_and_free_shuffles``.
    """
    table_ids = itertools.count()
    with temporary_folder(spark) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            with _shuffle_cleanup_enabled(spark):
                df.write.option("parquet.block.size", 2**24).parquet(
                    path, compression="zstd"
                )
            return spark.read.schema(df.schema).parquet(escape_glob(path))

        yield materialize
