"""1D and 2D histograms with equal-width bins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    stack,
    when,
)

from sightmill.functions.numeric import finite_or_null
from sightmill.functions.text import named
from sightmill.operators.relational import create_literal_df
from sightmill.profiling.columns import (
    unpivot_numeric,
    numeric_value_counts,
    numeric_columns,
    drop_missing_rows,
)
from sightmill.profiling.quantiles import summarize

DEFAULT_BINS = 30

_BINS_PER_BLOCK = 4096
_BINS_PER_TASK = 16 * _BINS_PER_BLOCK


class _Axis(NamedTuple):
    low: float
    high: float
    bins: int


def _bin_edge(bin_idx: Column, low: Column | float, width: Column | float) -> Column:
    return bin_idx * width + low


def _bin_number(
    value: Column, low: Column | float, width: Column | float, bins: Column | int
) -> Column:
    """Return the index of the last bin whose lower edge is at most ``value``, or null for null input.

    Floating-point division can be off by one bin for a value on an edge, so the result is checked against the edges.
    """
    last_bin = lit(bins) - 1
    estimate = least(floor((value - low) / width), last_bin).cast("int")
    too_high = value < _bin_edge(estimate, low, width)
    too_low = (value >= _bin_edge(estimate + 1, low, width)) & (estimate < last_bin)
    return estimate - too_high.cast("int") + too_low.cast("int")


def _compute_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return each column's finite min and max, omitting columns with no finite values."""
    bounds = (
        array(F.min(value), F.max(value))
        for value in (finite_or_null(named(name)) for name in columns)
    )
    return {
        name: (low, high)
        for name, (low, high) in zip(columns, df.agg(*bounds).first())
        if low is not None
    }


def _make_axis(low: float, high: float, bins: int) -> _Axis:
    return _Axis(low, high, bins) if low < high else _Axis(low - 0.5, high + 0.5, bins)


def _count_bins(counts_df: DataFrame, axes: Mapping[str, _Axis]) -> DataFrame:
    """Return the edges and count of every bin for each column. The broadcast axes have one row per column."""
    axes_schema = {
        "column_name": "string",
        "low": "double",
        "high": "double",
        "bins": "int",
    }
    low = col("low")
    width = col("step")
    bins = col("bins")
    bin_idx = col("bin_no")
    axes_df = create_literal_df(
        counts_df.sparkSession,
        axes_schema,
        [(name, *axis) for name, axis in axes.items()],
    )
    axes_df = axes_df.withColumn("step", (col("high") - low) / bins)

    binned_df = counts_df.join(broadcast(axes_df), "column_name").select(
        "column_name",
        _bin_number(col("number"), low, width, bins).alias("bin_no"),
        "tally",
    )
    # An extreme outlier can produce millions of automatic bins, so generate them in blocks spread across tasks.
    blocks_df = axes_df.withColumn(
        "start", explode(sequence(lit(0), bins - 1, lit(_BINS_PER_BLOCK)))
    )
    num_partitions = math.ceil(
        sum(axis.bins for axis in axes.values()) / _BINS_PER_TASK
    )
    blocks_df = (
        blocks_df.repartition(num_partitions, "column_name", "start")
        if num_partitions > 1
        else blocks_df
    )
    block_bins = sequence("start", least(col("start") + _BINS_PER_BLOCK, bins) - 1)
    return (
        binned_df.union(blocks_df.select("column_name", explode(block_bins), lit(0)))
        .groupBy("column_name", "bin_no")
        .agg(F.sum("tally").alias("value_count"))
        .join(broadcast(axes_df), "column_name")
        .select(
            "column_name",
            "bin_no",
            _bin_edge(bin_idx, low, width).alias("bin_low"),
            when(bin_idx + 1 < bins, _bin_edge(bin_idx + 1, low, width))
            .otherwise(col("high"))
            .alias("bin_high"),
            "value_count",
        )
    )


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute each column's histogram from min to max, including empty bins. The last bin includes its upper edge."""
    axes = {
        name: _make_axis(low, high, bins)
        for name, (low, high) in _compute_column_ranges(df, columns).items()
    }
    return _count_bins(unpivot_numeric(df, columns).withColumn("tally", lit(1)), axes)


def auto_bin_count(count: int, value_range: float, iqr: float) -> int:
    """Return the number of bins using the smaller of the Sturges and Freedman-Diaconis bin widths."""
    if value_range == 0:
        return 1
    sturges_width = value_range / (math.log2(count) + 1)
    return math.ceil(
        value_range
        / (min(sturges_width, 2 * iqr / count ** (1 / 3)) if iqr else sturges_width)
    )


def auto_histogram(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute a ``histogram`` with each column's bin count chosen by ``auto_bin_count``, with no upper limit."""
    columns = columns or numeric_columns(df)
    axes = {}
    for stats in summarize(
        numeric_value_counts(df, columns), ["column_name"]
    ).collect():
        bins = auto_bin_count(
            stats.value_count, stats.max_value - stats.min_value, stats.q3 - stats.q1
        )
        axes[stats.column_name] = _make_axis(stats.min_value, stats.max_value, bins)
    return _count_bins(unpivot_numeric(df, columns).withColumn("tally", lit(1)), axes)


def _build_bin_columns(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, Column]:
    """Build a bin index expression for each column over its own range. A constant column maps to bin 0."""
    ranges = _compute_column_ranges(df, columns)

    def build_bin_expr(name: str) -> Column:
        value, (low, high) = finite_or_null(named(name)), ranges.get(name, (0.0, 0.0))
        return (
            _bin_number(value, low, (high - low) / bins, bins)
            if low < high
            else when(value.isNotNull(), 0)
        )

    return {name: build_bin_expr(name) for name in columns}


def pair_density(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a 2D histogram with the ``row_count`` of each non-empty cell. All groups share one grid."""
    for name in (x, y):
        df = df.where(finite_or_null(named(name)).isNotNull())
    df = drop_missing_rows(df, by)
    bin_cols = (
        bin_idx.alias(f"{name}_bin")
        for name, bin_idx in _build_bin_columns(df, [x, y], bins).items()
    )
    return df.groupBy(*map(named, by), *bin_cols).agg(F.count("*").alias("row_count"))


def pair_grid(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return the non-empty 2D histogram cells for every pair of columns, counted in a single pass."""
    columns = columns or numeric_columns(df)
    pairs = list(combinations(columns, 2))
    stack_args = [
        arg
        for pair_idx, (a, b) in enumerate(pairs)
        for arg in (lit(pair_idx), named(a), named(b))
    ]
    column_a, column_b = (lit(list(names))[col("pair")] for names in zip(*pairs))
    return (
        df.select(
            *(
                bin_idx.alias(name)
                for name, bin_idx in _build_bin_columns(df, columns, bins).items()
            )
        )
        .select(stack(lit(len(pairs)), *stack_args).alias("pair", "bin_a", "bin_b"))
        .dropna()
        .groupBy("pair", "bin_a", "bin_b")
        .agg(F.count("*").alias("row_count"))
        .select(
            column_a.alias("column_a"),
            column_b.alias("column_b"),
            "bin_a",
            "bin_b",
            "row_count",
        )
    )
