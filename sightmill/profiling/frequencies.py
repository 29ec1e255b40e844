"""Value frequencies. Strings are compared exactly and sorted by code point; missing values are skipped.

A column's cardinality can be as high as the row count, so totals are joined back and ranks are computed across
partitions. No column's values are ever collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    nullif,
    row_number,
    struct,
    when,
)

from sightmill.functions.text import named
from sightmill.operators.ordering import with_running_totals
from sightmill.operators.relational import (
    broadcast_if_small,
    checkpoint_rows,
    null_safe_join,
    create_literal_df,
)
from sightmill.profiling.columns import (
    complete_column_results,
    numeric_columns,
    text_columns,
    text_value_counts,
    drop_missing_rows,
)


def _non_null_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return text_value_counts(drop_missing_rows(df, by), columns, by, missing=False)


def _with_column_total(counts_df: DataFrame, df: DataFrame) -> DataFrame:
    """Join each column's ``total`` count onto ``df``. The broadcast side has one row per column."""
    totals_df = counts_df.groupBy("column_name").agg(F.sum("tally").alias("total"))
    return df.join(broadcast(totals_df), "column_name")


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each distinct value per column, with its count and its share of the column's non-missing values."""
    counts_df = _non_null_value_counts(df, columns or df.columns)
    share = col("tally") / col("total")
    return _with_column_total(counts_df, counts_df).select(
        "column_name",
        "value_text",
        col("tally").alias("row_count"),
        share.alias("share"),
        (100 * share).alias("pct"),
    )


def describe_categorical(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each string column's count, distinct count and mode. Ties go to the value that sorts first."""
    columns = columns or text_columns(df)
    summary_df = (
        _non_null_value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("tally").alias("value_count"),
            count("*").alias("distinct_count"),
            min_by("value_text", struct(-col("tally"), "value_text")).alias(
                "top_value"
            ),
            F.max("tally").alias("top_count"),
        )
    )
    return complete_column_results(
        summary_df, columns, ["value_count", "distinct_count"]
    )


def modes(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return the mode of each column per group, preserving its data type. Ties go to the smallest value."""
    numeric_cols = numeric_columns(df)
    value_text = col("value_text")

    def build_mode_expr(name: str) -> Column:
        value = value_text.cast(df.schema[name].dataType)
        sort_key = struct(
            (-col("tally")).alias("rarity"),
            (value if name in numeric_cols else value_text).alias("value"),
        )
        return F.min(when(col("column_name") == name, sort_key)).value.cast(
            df.schema[name].dataType
        )

    grouped = _non_null_value_counts(df, columns, by).groupBy(*map(named, by))
    return grouped.agg(*(build_mode_expr(name).alias(name) for name in columns))


def top_categories(df: DataFrame, columns: Sequence[str], top_n: int = 10) -> DataFrame:
    """Return each column's most frequent values, numbered in label order, with their percentage of all rows."""
    counts_df = text_value_counts(df, columns)
    column_window = Window.partitionBy("column_name")
    frequency_window = column_window.orderBy(
        col("value_text").isNull(), desc("tally"), "value_text"
    )
    top_df = counts_df.withColumn("place", row_number().over(frequency_window)).where(
        col("place") <= top_n
    )
    return _with_column_total(
        counts_df, top_df.where(col("value_text").isNotNull())
    ).select(
        "column_name",
        "value_text",
        col("tally").alias("row_count"),
        (100.0 * col("tally") / col("total")).alias("pct_of_rows"),
        row_number().over(column_window.orderBy("value_text")).alias("label_no"),
    )


def ranked_group_counts(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Count each column's (group, value) combinations and assign unique ranks by descending ``row_count``."""
    sort_cols = [desc("tally"), named(group_column).cast("string"), "value_text"]
    return with_running_totals(
        _non_null_value_counts(df, columns, [group_column]),
        ["column_name"],
        sort_cols,
        "tally",
    ).select(
        "column_name",
        named(group_column),
        "value_text",
        col("tally").alias("row_count"),
        col("place").cast("int").alias("rank_no"),
    )


def counts_by_level(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per level, numbered in declared order and followed by any undeclared values."""
    zero_counts = [(level, 0) for level in levels]
    declared_df = create_literal_df(
        df.sparkSession, {"value_text": "string", "tally": "bigint"}, zero_counts
    )
    observed_df = df.select(named(column).cast("string"), lit(1)).where(
        named(column).isNotNull()
    )
    counts_df = (
        declared_df.union(observed_df)
        .groupBy("value_text")
        .agg(F.sum("tally").alias("row_count"))
    )
    declared_position = nullif(
        array_position(lit(list(levels)), col("value_text")), lit(0)
    )
    indexed_df = counts_df.withColumn("declared", declared_position)
    return with_running_totals(
        indexed_df, [], [asc_nulls_last("declared"), "value_text"], "row_count"
    ).select(
        col("value_text").alias(column),
        col("place").cast("int").alias("level_no"),
        "row_count",
    )


def cross_counts(df: DataFrame, group_column: str, columns: Sequence[str]) -> DataFrame:
    """Cross-tabulate each column against ``group_column``. Empty cells have a ``row_count`` of 0.

    Empty cells are generated from the distinct groups and values after aggregation, so their cost scales with the
    output size.
    """
    counts_df = checkpoint_rows(_non_null_value_counts(df, columns, [group_column]))
    groups_df, values_df = (
        counts_df.select("column_name", dimension).distinct()
        for dimension in (named(group_column), "value_text")
    )
    return (
        null_safe_join(values_df, broadcast_if_small(groups_df), ["column_name"])
        .join(counts_df, ["column_name", group_column, "value_text"], "left")
        .select(
            "column_name",
            named(group_column),
            "value_text",
            coalesce("tally", lit(0)).alias("row_count"),
        )
    )
