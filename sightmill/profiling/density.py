"""Gaussian kernel density estimation (KDE) with Scott's bandwidth. Each group needs at least two distinct values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
)

from sightmill.functions.text import named
from sightmill.operators.relational import checkpoint_rows, null_safe_join
from sightmill.profiling.columns import (
    unpivot_numeric,
    numeric_value_counts,
    drop_missing_rows,
)

NEGLIGIBLE_DENSITY = 1e-30

# Replacing the values in a bin 1/64 of a bandwidth wide with their mean changes a kernel by under 0.25% within
# nine bandwidths. All kernels beyond that cutoff contribute less than 0.03% of the peak, for up to 1e14 values.
_BINS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 9


def _compute_kde_parameters(
    values_df: DataFrame, by: Sequence[str], num_points: int, margin: float
) -> DataFrame:
    """Compute each group's size, bandwidth and a grid extending ``margin`` bandwidths beyond its min and max.

    The result is checkpointed because recomputing the sums in a different order could shift the grid through
    floating-point rounding.
    """
    count = F.count("*")
    bandwidth = stddev_samp("number") * F.pow(count, -0.2)
    return checkpoint_rows(
        values_df.groupBy(*map(named, by))
        .agg(
            count.alias("size"),
            bandwidth.alias("bandwidth"),
            (F.min("number") - margin * bandwidth).alias("grid_start"),
            (F.max("number") + margin * bandwidth).alias("grid_end"),
            (F.min("number") < F.max("number")).alias("varies"),
        )
        .where("varies")
        .withColumn(
            "grid_step", (col("grid_end") - col("grid_start")) / (num_points - 1)
        )
    )


def _sum_kernels(
    contributions_df: DataFrame, by: Sequence[str], num_points: int
) -> DataFrame:
    """Sum the kernels per group and ``point_no``. Input rows hold ``number``, ``tally`` and the KDE parameters."""
    point_idx = col("point_no")
    bandwidth = col("bandwidth")
    grid_value = when(point_idx == num_points - 1, col("grid_end")).otherwise(
        col("grid_start") + point_idx * col("grid_step")
    )
    z = (grid_value - col("number")) / bandwidth
    density = F.sum(col("tally") * exp(-z * z / 2)) / F.max(
        col("size") * bandwidth * math.sqrt(2 * math.pi)
    )
    return contributions_df.groupBy(*map(named, by), "point_no").agg(
        F.max(grid_value).alias("grid_value"),
        F.max(bandwidth).alias("bandwidth"),
        when(density >= NEGLIGIBLE_DENSITY, density).otherwise(0.0).alias("density"),
    )


def kernel_density(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    num_points: int = 100,
    margin: float = 2.0,
) -> DataFrame:
    """Compute the exact KDE of a column per group, as used in violin plots.

    Each distinct value is evaluated once per grid point. Use ``binned_density`` for high-cardinality columns.
    """
    df = drop_missing_rows(df, by)
    group_keys = [*by, "column_name"]
    params_df = _compute_kde_parameters(
        unpivot_numeric(df, [column], by), group_keys, num_points, margin
    )
    contributions_df = null_safe_join(
        numeric_value_counts(df, [column], by), params_df, group_keys
    ).withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
    return _sum_kernels(contributions_df, by, num_points)


def binned_density(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Approximate each column's KDE between its min and max, with error within 1% of the peak density.

    Values are first aggregated into narrow bins, and each bin contributes only to nearby grid points. The broadcast
    KDE parameters have one row per column.
    """
    values_df = unpivot_numeric(df, columns)
    params_df = _compute_kde_parameters(
        values_df, ["column_name"], num_points, margin=0.0
    )
    offset = col("number") - col("grid_start")
    bandwidth = col("bandwidth")
    bins_df = (
        values_df.join(broadcast(params_df), "column_name")
        .groupBy("column_name", floor(offset / bandwidth * _BINS_PER_BANDWIDTH))
        .agg(avg("number").alias("number"), F.count("*").alias("tally"))
        .select("column_name", "number", "tally")
    )

    first_point = greatest(
        floor((offset - _KERNEL_CUTOFF * bandwidth) / col("grid_step")), lit(0)
    )
    last_point = least(
        ceil((offset + _KERNEL_CUTOFF * bandwidth) / col("grid_step")),
        lit(num_points - 1),
    )
    contributions_df = bins_df.join(broadcast(params_df), "column_name").withColumn(
        "point_no", explode(sequence(first_point.cast("int"), last_point.cast("int")))
    )
    full_grid_df = params_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(num_points - 1)))
    )
    return _sum_kernels(
        contributions_df.unionByName(full_grid_df, allowMissingColumns=True),
        ["column_name"],
        num_points,
    )
