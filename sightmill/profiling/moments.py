"""Means, skewness and correlation: single-pass statistics with a small aggregation state per group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    signum,
    skewness,
    sqrt,
    stack,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from sightmill.functions.numeric import finite_or_null
from sightmill.functions.text import named
from sightmill.operators.relational import null_safe_join, create_literal_df
from sightmill.profiling.columns import (
    complete_column_results,
    unpivot_numeric,
    numeric_columns,
    missing_to_null,
    drop_missing_rows,
)
from sightmill.profiling.frequencies import modes

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def column_skew(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute each column's bias-corrected skewness: null for fewer than three values, 0 for a constant column."""
    columns = columns or numeric_columns(df)
    n = count("*").cast("double")
    skew = (
        when(n < 3, None)
        .when(F.min("number") == F.max("number"), 0.0)
        .otherwise(skewness("number") * sqrt(n * (n - 1)) / (n - 2))
    )
    grouped = unpivot_numeric(df, columns).groupBy("column_name")
    skew_df = grouped.agg(count("*").alias("value_count"), skew.alias("skew_value"))
    return complete_column_results(skew_df, columns, ["value_count"])


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both are finite.

    The result is null if either column is constant on those rows. The matrix is symmetric, so only half is computed.
    """
    columns = columns or numeric_columns(df)
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    stack_args = [
        arg
        for pair_idx, pair in enumerate(pairs)
        for arg in (lit(pair_idx), *(col(f"_{i}") for i in pair))
    ]
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    correlations_df = (
        df.select(
            *(
                finite_or_null(named(name)).alias(f"_{i}")
                for i, name in enumerate(columns)
            )
        )
        .select(stack(lit(len(pairs)), *stack_args).alias("pair", "a", "b"))
        .dropna()
        .groupBy("pair")
        .agg(count("*").alias("pair_count"), when(both_vary, pearson).alias("pearson"))
    )

    pair_to_idx = {pair: pair_idx for pair_idx, pair in enumerate(pairs)}
    matrix_df = create_literal_df(
        df.sparkSession,
        {"column_a": "string", "column_b": "string", "pair": "int"},
        [
            (a, b, pair_to_idx[min(i, j), max(i, j)])
            for (i, a), (j, b) in product(enumerate(columns), repeat=2)
        ],
    )
    pearson = col("pearson")
    should_clamp = (col("column_a") == col("column_b")) | (F.abs(pearson) > 1)
    return matrix_df.join(correlations_df, "pair", "left").select(
        "column_a",
        "column_b",
        coalesce("pair_count", lit(0)).alias("pair_count"),
        when(should_clamp, signum(pearson)).otherwise(pearson).alias("correlation"),
    )


def group_means(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return each group's ``row_count`` and ``mean_<column>``, skipping missing values independently per column."""
    return (
        drop_missing_rows(df, by)
        .groupBy(*map(named, by))
        .agg(
            count("*").alias("row_count"),
            *(avg(missing_to_null(df, name)).alias(f"mean_{name}") for name in columns),
        )
    )


def group_profile(
    df: DataFrame,
    by: Sequence[str],
    mean_columns: Sequence[str],
    mode_columns: Sequence[str],
) -> DataFrame:
    """Extend ``group_means`` with each group's ``share`` of the rows and its modes as ``top_<column>``."""
    means_df = group_means(df, by, mean_columns)
    total_rows = drop_missing_rows(df, by).agg(count("*")).scalar()
    modes_df = modes(df, mode_columns, by).withColumnsRenamed(
        {name: f"top_{name}" for name in mode_columns}
    )
    return null_safe_join(means_df, modes_df, by, "left").select(
        *map(named, by),
        "row_count",
        (col("row_count") / total_rows).alias("share"),
        *(named(f"mean_{name}") for name in mean_columns),
        *(named(f"top_{name}") for name in mode_columns),
    )


def faceted_means(
    df: DataFrame,
    measure: str,
    hue: str,
    x_columns: Sequence[str],
    facet_columns: Sequence[str],
) -> DataFrame:
    """Compute each bar's mean and normal 95% confidence interval, with one chart per (x, facet) column pair."""
    charts = list(product(x_columns, facet_columns))
    stack_args = [
        arg
        for x, facet in charts
        for arg in (lit(x), lit(facet), named(x), named(facet))
    ]
    stack_cols = ("x_column", "facet_column", "x_value", "facet_value")
    mean = avg("number")
    margin = Z_95 * stddev_samp("number") / sqrt(count("*"))
    return (
        drop_missing_rows(df, [measure, hue])
        .select(
            named(hue),
            named(measure).alias("number"),
            stack(lit(len(charts)), *stack_args).alias(*stack_cols),
        )
        .dropna(subset=["x_value", "facet_value"])
        .groupBy(*stack_cols[:3], named(hue), "facet_value")
        .agg(
            count("*").alias("row_count"),
            mean.alias("mean_value"),
            (mean - margin).alias("ci_low"),
            (mean + margin).alias("ci_high"),
        )
    )
