"""General-purpose join, deduplication and materialisation helpers that tolerate key skew."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from sightmill.functions.text import named
from sightmill.schemas import Schema, to_ddl
from sightmill.session import get_shared_folder

# Limits on data sent to every task: broadcast join sides, 8-byte key hashes, and pushdown filter values or ranges.
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_HASHES = 2_000_000
MAX_PUSHDOWN_VALUES = 500
MAX_PUSHDOWN_RANGES = 32


class SplitResult(NamedTuple):
    """The valid rows of an input and the rejected rows, separated so that a job can continue without the latter."""

    rows: DataFrame
    set_aside: DataFrame


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    df = checkpoint_rows(df)
    return df, df.count()


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is at most ``max_bytes``; otherwise the join shuffles.

    Spark cannot estimate the size of a filter, an aggregate or a table created in Python, so it would start
    shuffling the large side before finding that the other is small. Measuring triggers an action, so call
    ``checkpoint_rows`` on expensive inputs first.
    """
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect a lookup table, or return None if it exceeds ``max_rows`` and the caller must join instead."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(data_type).alias(name) for name, data_type in schema.items())
    )


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Embed a few rows in the query plan. Unlike with ``createDataFrame``, reading them starts no Python worker."""
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{to_ddl(schema)}>>"))
    )


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null is treated as a regular key value.

    Spark runs this as a window group limit before and after the shuffle, so each task emits one row per key
    regardless of how many duplicates it read.
    """
    # Spark sorts on an 8-byte prefix of the leading column where it can, and a hash resolves almost all comparisons.
    columns = [named(name) for name in key_cols]
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*columns), *columns).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def null_safe_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on identically named key columns using null-safe equality.

    A null-safe join never reuses the partitioning of its inputs. Both sides therefore come directly from a
    shuffle, which lets adaptive query execution split the skewed partition of a hot key.
    """
    aliases = {name: f"_key_{index}" for index, name in enumerate(key_cols)}
    conditions = [named(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def anti_join_stored(
    batch: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    batch_rows: int | None = None,
) -> DataFrame:
    """Return the batch rows whose key is not in the stored table.

    Pass the row count as ``batch_rows`` if the batch is materialised. For a small batch, its key hashes are
    broadcast to filter the stored table during the scan, so a load avoids shuffling the whole target table.
    """
    existing_keys = stored.select(*key_cols)
    if batch_rows is not None and batch_rows <= MAX_BROADCAST_HASHES:
        # Cast to the stored types, because equal numbers of different types hash differently.
        typed_key = (
            named(field.name).try_cast(field.dataType) for field in existing_keys.schema
        )
        hashes = batch.select(xxhash64(*typed_key).alias("_hash"))
        existing_keys = existing_keys.join(
            broadcast(hashes), xxhash64(*key_cols) == col("_hash"), "left_semi"
        )
    return null_safe_join(batch, existing_keys.distinct(), key_cols, "left_anti")


def find_skewed_keys(
    df: DataFrame, key_cols: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows, each with a unique id in ``crowd``, or None if there are none."""
    frequent_keys = df.groupBy(*key_cols).count().where(col("count") > threshold)
    skewed_keys = checkpoint_rows(
        frequent_keys.select(*key_cols, monotonically_increasing_id().alias("crowd"))
    )
    return None if skewed_keys.isEmpty() else broadcast_if_small(skewed_keys)


def prune_to_values(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter stored rows to the batch's values of ``column``, or return all rows if there are too many values.

    The filter is pushed down to the Parquet reader, which uses statistics to skip row groups from other loads.
    """
    distinct_rows = collect_if_small(
        batch.select(column).distinct(), MAX_PUSHDOWN_VALUES
    )
    if distinct_rows is None:
        return stored
    values = [value for (value,) in distinct_rows if value is not None]
    predicate = named(column).isin(values)
    return stored.where(
        predicate
        if len(values) == len(distinct_rows)
        else predicate | named(column).isNull()
    )


def prune_to_ranges(
    stored: DataFrame, batch: DataFrame, column: str, family: str
) -> DataFrame:
    """Like ``prune_to_values``, but for a high-cardinality string column whose values cluster by ``family``.

    Filters on the min/max range of each ``family`` group. If there are too many ranges, the closest are merged.
    """
    value = named(column)
    bounds = batch.groupBy(family).agg(
        F.min(value), F.max(value), bool_or(value.isNull())
    )
    bound_rows = collect_if_small(bounds, MAX_PUSHDOWN_VALUES)
    if bound_rows is None:
        return stored
    lows, highs = (
        sorted(row[index] for row in bound_rows if row[index] is not None)
        for index in (1, 2)
    )
    gaps = [i for i in range(1, len(lows)) if highs[i - 1] < lows[i]]
    split_points = sorted(
        sorted(gaps, key=lambda i: len(commonprefix([highs[i - 1], lows[i]])))[
            : MAX_PUSHDOWN_RANGES - 1
        ]
    )
    predicate = value.isNull() & lit(any(row[3] for row in bound_rows))
    for start, end in (
        zip([0, *split_points], [*split_points, len(lows)]) if lows else ()
    ):
        predicate |= value.between(lows[start], highs[end - 1])
    return stored.where(predicate)


def estimate_task_count(scan: DataFrame) -> int:
    """Estimate the task count for work proportional to a scan: one per input split, and at least one per core."""
    return max(
        scan.rdd.getNumPartitions(), scan.sparkSession.sparkContext.defaultParallelism
    )


def ensure_min_parallelism(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition expensive work across all cores if the scan has too few splits; large inputs are not shuffled.

    Pass ``scan`` if ``df`` comes from a shuffle, since counting its own partitions would trigger that shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(num_cores) if num_splits < num_cores else df
