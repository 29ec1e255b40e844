"""Basic table profiling: shape, missing values, distinct counts, duplicates, and head and tail rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sightmill.functions.text import named
from sightmill.operators.relational import create_literal_df
from sightmill.profiling.columns import missing_to_null, text_columns, text_value_counts

# 2 ** 16 registers give HyperLogLog sketches a standard error of 0.4%.
SKETCH_BITS = 16


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``kind`` and exact counts of missing, non-missing and distinct values."""
    column_names = df.columns
    text_cols = text_columns(df)
    metadata_df = create_literal_df(
        df.sparkSession,
        {"column_name": "string", "column_no": "int", "kind": "string"},
        [
            (name, position, "text" if name in text_cols else "numeric")
            for position, name in enumerate(column_names, 1)
        ],
    )
    counts_df = (
        text_value_counts(df, column_names)
        .groupBy("column_name")
        .agg(
            F.sum("tally").alias("row_count"),
            F.sum(when(col("value_text").isNull(), col("tally"))).alias("null_count"),
            count("value_text").alias("distinct_count"),
        )
    )
    return (
        metadata_df.join(counts_df, "column_name", "left")
        .fillna(0)
        .select(
            *metadata_df.columns,
            "row_count",
            lit(len(column_names)).alias("column_count"),
            (col("row_count") - col("null_count")).alias("non_null_count"),
            "null_count",
            "distinct_count",
        )
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **agg_funcs: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate each column in a single pass, treating NaN as null, and return one row per column."""
    result_structs = (
        struct(
            lit(name).alias("column_name"),
            *(
                agg_func(missing_to_null(df, name)).alias(alias)
                for alias, agg_func in agg_funcs.items()
            ),
        )
        for name in columns
    )
    return df.agg(array(*result_structs).alias("results")).select(
        inline_outer("results")
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the null or NaN values in each column."""
    return _aggregate_per_column(
        df, columns or df.columns, null_count=lambda value: count_if(value.isNull())
    )


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Estimate each column's distinct count in a single scan, shuffling only per-column HyperLogLog sketches."""

    def estimate_cardinality(value: Column) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        )

    return _aggregate_per_column(
        df,
        columns or df.columns,
        value_count=count,
        approx_distinct=estimate_cardinality,
    )


def missing_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count null or NaN values per row across ``columns``. Pairwise summation keeps a wide table's plan shallow."""
    if len(columns) == 1:
        return missing_to_null(df, columns[0]).isNull().cast("int")
    mid = len(columns) // 2
    return missing_cells(df, columns[:mid]) + missing_cells(df, columns[mid:])


def null_audit(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return a single row with the count and percentage of missing cells."""
    columns = columns or df.columns
    null_cells = col("null_cells")
    total_cells = col("total_cells")
    return df.agg(
        coalesce(F.sum(missing_cells(df, columns)), lit(0)).alias("null_cells"),
        (count("*") * len(columns)).alias("total_cells"),
    ).withColumns(
        {
            "null_pct": try_divide(100.0 * null_cells, total_cells),
            "has_nulls": null_cells > 0,
        }
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return a single row with total, distinct and duplicate row counts. All nulls and NaNs are treated as equal."""
    grouped = df.groupBy(
        *(missing_to_null(df, name).alias(f"_{i}") for i, name in enumerate(df.columns))
    )
    return (
        grouped.count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            count("*").alias("distinct_rows"),
        )
        .withColumn("duplicate_rows", col("row_count") - col("distinct_rows"))
    )


def head_tail(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    """Return the first and last ``num_rows`` rows by ``order_by``, each with its ``side`` and position within it."""

    def select_side(side: str, sort_order: Column) -> DataFrame:
        entries = collect_list(
            struct(named(order_by).alias("order"), struct("*").alias("row"))
        )
        return (
            df.orderBy(sort_order)
            .limit(num_rows)
            .agg(sort_array(entries).alias("entries"))
            .select(posexplode("entries").alias("place", "entry"))
            .select(
                lit(side).alias("side"),
                (col("place") + 1).alias("place_no"),
                "entry.row.*",
            )
        )

    return select_side("head", named(order_by).asc()).union(
        select_side("tail", named(order_by).desc())
    )
