"""Exact quartiles for groups of any size, and the summary statistics and box plots built on them.

Spark's ``percentile`` collects all distinct values of a group in one task's memory. This module aggregates
to value counts first, computes cumulative counts over evenly sized partitions, and interpolates each quartile
between the two values on either side of its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    stack,
    stddev_samp,
    when,
)

from sightmill.functions.text import named
from sightmill.operators.ordering import with_running_totals
from sightmill.operators.relational import (
    broadcast_if_small,
    checkpoint_rows,
    null_safe_join,
)
from sightmill.profiling.columns import (
    complete_column_results,
    unpivot_numeric,
    numeric_value_counts,
    numeric_columns,
    drop_missing_rows,
)

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
OVERALL_GROUP_LABEL = "all"


def _quantile(fraction: float) -> Column:
    """Return the linearly interpolated value at zero-based sorted position ``fraction * (n - 1)``."""

    def value_at(index: Column) -> Column:
        return F.min(when(col("running") > index, col("number")))

    position = fraction * (col("total") - 1)
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def summarize(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, min, max and exact quartiles per group from ``numeric_value_counts`` output."""
    return (
        with_running_totals(counts_df, by, ["number"], "tally")
        .groupBy(*map(named, by))
        .agg(
            F.sum("tally").alias("value_count"),
            (F.sum(col("number") * col("tally")) / F.sum("tally")).alias("mean_value"),
            F.min("number").alias("min_value"),
            *(_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            F.max("number").alias("max_value"),
        )
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    columns = columns or numeric_columns(df)
    # Merging the partial means of a constant column leaves floating-point error where the stddev should be 0.
    stddev = stddev_samp("number") * (F.min("number") < F.max("number")).cast("int")
    stddev_df = (
        unpivot_numeric(df, columns)
        .groupBy("column_name")
        .agg(stddev.alias("std_value"))
    )
    stats_df = summarize(numeric_value_counts(df, columns), ["column_name"]).join(
        stddev_df, "column_name"
    )
    return complete_column_results(stats_df, columns, ["value_count"]).select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _with_fences(stats_df: DataFrame) -> DataFrame:
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return stats_df.withColumns(
        {"low_fence": col("q1") - fence_offset, "high_fence": col("q3") + fence_offset}
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics for each numeric column, overall and per value of each group column.

    A whisker ends at the furthest value inside its fence, and values beyond the fences are outliers.
    """
    groupings = [lit(OVERALL_GROUP_LABEL), lit(OVERALL_GROUP_LABEL)]
    for name in group_columns:
        groupings += [lit(name), named(name).cast("string")]
    group_keys = ["group_column", "group_value", "measure_name"]
    # Pre-aggregate by all group columns at once, so only the counts are replicated for each grouping.
    counts_df = checkpoint_rows(
        numeric_value_counts(df, columns, group_columns)
        .select(
            stack(lit(len(group_columns) + 1), *groupings).alias(
                "group_column", "group_value"
            ),
            col("column_name").alias("measure_name"),
            "number",
            "tally",
        )
        .where(col("group_value").isNotNull())
        .groupBy(*group_keys, "number")
        .agg(F.sum("tally").alias("tally"))
    )
    stats_df = _with_fences(summarize(counts_df, group_keys)).drop(
        "min_value", "max_value"
    )

    value = col("number")
    low_fence = col("low_fence")
    high_fence = col("high_fence")
    return (
        null_safe_join(counts_df, stats_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            *(
                F.max(name).alias(name)
                for name in stats_df.columns
                if name not in group_keys
            ),
            least(F.min(when(value >= low_fence, value)), F.max("q1")).alias(
                "low_whisker"
            ),
            greatest(F.max(when(value <= high_fence, value)), F.max("q3")).alias(
                "high_whisker"
            ),
            F.sum(
                when(value.between(low_fence, high_fence), 0).otherwise(col("tally"))
            ).alias("outlier_count"),
        )
    )


def box_outliers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return every value strictly outside its group's IQR fences, with the ``keep`` columns of its row."""
    df = drop_missing_rows(df, by)
    group_keys = [*by, "column_name"]
    fences_df = _with_fences(
        summarize(numeric_value_counts(df, columns, by), group_keys)
    )
    fences_df = broadcast_if_small(
        checkpoint_rows(
            fences_df.select(*map(named, group_keys), "low_fence", "high_fence")
        )
    )
    is_low = col("number") < col("low_fence")
    return (
        null_safe_join(
            unpivot_numeric(df, columns, [*keep, *by]), fences_df, group_keys
        )
        .where(is_low | (col("number") > col("high_fence")))
        .select(
            *map(named, keep),
            col("column_name").alias("measure_name"),
            *map(named, by),
            col("number").alias("measure_value"),
            when(is_low, "low").otherwise("high").alias("side"),
            when(is_low, col("low_fence")).otherwise(col("high_fence")).alias("fence"),
        )
    )


def approx_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quartiles within ``rank_error`` in one scan, shuffling only a sketch per group and column."""
    # Request a quarter of the allowed error to leave room for the error added by merging many sketches.
    estimates = percentile_approx(
        "number", list(QUARTILES.values()), round(4 / rank_error)
    )
    return (
        unpivot_numeric(df, columns, by, infinite=True)
        .groupBy(*map(named, by), col("column_name").alias("measure_name"))
        .agg(
            count("*").alias("value_count"),
            F.min("number").alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("number").alias("max_value"),
        )
    )
