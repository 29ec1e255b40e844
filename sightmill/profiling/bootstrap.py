"""Bootstrap confidence intervals for group means. Resampling cost scales with distinct values, not row count."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    length,
    lit,
    percentile,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sightmill.functions.text import named
from sightmill.operators.arrow import portable
from sightmill.operators.relational import (
    checkpoint_rows,
    ensure_min_parallelism,
    null_safe_join,
)
from sightmill.profiling.columns import numeric_value_counts, drop_missing_rows

VALUES_PER_SHARD = 2048


def _sample_shard_counts(
    shard: int, node_sizes: np.ndarray, num_resamples: int, group_seed: Sequence[int]
) -> np.ndarray:
    """Sample how many of a group's n draws are assigned to this shard in each resample.

    Shards are the leaves of a binary tree, and ``node_sizes`` holds the row count of each node from the root to this
    shard. Each node splits its draws with a separately seeded binomial, so all shards under it compute the same split.
    """
    draw_counts = np.full(num_resamples, node_sizes[0])
    for level, parent_size, child_size in zip(
        reversed(range(len(node_sizes) - 1)), node_sizes, node_sizes[1:]
    ):
        node, is_right = divmod(shard >> level, 2)
        rng = np.random.default_rng([*group_seed, level + 1, node])
        left_counts = rng.binomial(
            draw_counts,
            (parent_size - child_size if is_right else child_size) / parent_size,
        )
        draw_counts = draw_counts - left_counts if is_right else left_counts
    return draw_counts


def compute_resample_sums(
    counts_df: DataFrame,
    by: Sequence[str],
    num_resamples: int,
    seed: int = 0,
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return the sample size (``drawn``, always the group's row count) and sum per group and ``resample``.

    ``counts_df`` must hold checkpointed value counts of ``number``.
    """
    group_cols = [named(name) for name in by]
    group_col_names = list(by)
    num_shards_df = counts_df.groupBy(*group_cols).agg(
        ceil(count("*") / values_per_shard).alias("shards")
    )
    shards_df = (
        null_safe_join(counts_df, num_shards_df, by)
        .groupBy(
            *group_cols, "shards", pmod(xxhash64("number"), "shards").alias("shard")
        )
        .agg(
            sort_array(collect_list(struct("number", "tally"))).alias("tallies"),
            F.sum("tally").alias("size"),
        )
        .withColumn(
            "level", explode(sequence(lit(0), length(F.bin(col("shards") - 1))))
        )
        .withColumn("tallies", when(col("level") == 0, col("tallies")))
        .withColumn(
            "size",
            F.sum("size").over(
                Window.partitionBy(
                    *group_cols, "level", expr("shiftright(shard, level)")
                )
            ),
        )
        .groupBy(*group_cols, "shard")
        .agg(
            sort_array(collect_list("size"), False).alias("sizes"),
            first("tallies", True).alias("tallies"),
        )
        .select(
            *group_cols,
            "shard",
            "sizes",
            xxhash64(lit(seed), *group_cols).alias("stream"),
            "tallies",
        )
    )

    @portable
    def resample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                numbers, weights = (
                    field.to_numpy() for field in batch["tallies"][i].values.flatten()
                )
                shard = batch["shard"][i].as_py()
                group_seed = divmod(batch["stream"][i].as_py() % 2**64, 2**32)
                draw_counts = _sample_shard_counts(
                    shard,
                    batch["sizes"][i].values.to_numpy(),
                    num_resamples,
                    group_seed,
                )
                sampled_counts = np.random.default_rng(
                    [*group_seed, 0, shard]
                ).multinomial(draw_counts, weights / weights.sum())
                output = batch.select(group_col_names).take(np.full(num_resamples, i))
                sums = (sampled_counts * numbers).sum(axis=1)
                for name, values in (
                    ("resample", np.arange(num_resamples)),
                    ("drawn", draw_counts),
                    ("drawn_sum", sums),
                ):
                    output = output.append_column(name, pa.array(values))
                yield output

    resample_schema = StructType.fromDDL(
        "resample bigint, drawn bigint, drawn_sum double"
    )
    return (
        ensure_min_parallelism(shards_df, scan=counts_df)
        .mapInArrow(
            resample_shards,
            StructType([*(counts_df.schema[name] for name in by), *resample_schema]),
        )
        .groupBy(*group_cols, "resample")
        .agg(F.sum("drawn").alias("drawn"), F.sum("drawn_sum").alias("drawn_sum"))
    )


def bootstrap_mean_intervals(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return each group's exact mean and its percentile bootstrap confidence interval.

    Sampling n rows with replacement is equivalent to a multinomial draw over the group's distinct values, so only
    value counts are resampled. They are split into shards whose draws total exactly n. Sampling depends only on the
    seed and the data, so task retries are deterministic. Single-row groups get a null interval.
    """
    group_cols = [named(name) for name in by]
    counts_df = checkpoint_rows(
        numeric_value_counts(drop_missing_rows(df, by), [column], by).drop(
            "column_name"
        )
    )
    means_df = counts_df.groupBy(*group_cols).agg(
        F.sum("tally").alias("row_count"),
        (F.sum(col("number") * col("tally")) / F.sum("tally")).alias("mean_value"),
    )
    bounds_df = (
        compute_resample_sums(counts_df, by, num_resamples, seed, values_per_shard)
        .groupBy(*group_cols)
        .agg(
            percentile(
                col("drawn_sum") / col("drawn"),
                [(1 - confidence) / 2, (1 + confidence) / 2],
            ).alias("bounds")
        )
    )
    interval = when(col("row_count") > 1, col("bounds"))
    return null_safe_join(means_df, bounds_df, by).select(
        *group_cols,
        "row_count",
        "mean_value",
        interval[0].alias("ci_low"),
        interval[1].alias("ci_high"),
    )
