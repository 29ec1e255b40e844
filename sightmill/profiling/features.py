"""Impute missing values and one-hot encode categorical columns.

Fitting is separate from transforming, so fill values and levels from one DataFrame can be applied to another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    lit,
    sequence,
    struct,
    transform,
)

from sightmill.functions.text import named
from sightmill.operators.ordering import with_running_totals
from sightmill.operators.relational import broadcast_if_small, checkpoint_and_count
from sightmill.profiling.columns import numeric_value_counts, missing_to_null
from sightmill.profiling.frequencies import modes
from sightmill.profiling.quantiles import summarize

# Schemas are held on the driver, so the wide format is capped. The list format has no limit.
MAX_WIDE_COLUMNS = 10_000


class ColumnLevels(NamedTuple):
    """A column's distinct values (``_level``) with their zero-based sort index (``_place``), and its cardinality."""

    rows: DataFrame
    size: int


Levels = Mapping[str, ColumnLevels]


def compute_fill_values(
    df: DataFrame,
    mean: Sequence[str] = (),
    median: Sequence[str] = (),
    mode: Sequence[str] = (),
) -> dict[str, Column]:
    """Return each given column's mean, exact median or mode as a literal, or null if all its values are missing."""
    numeric_stats = dict.fromkeys(median)
    if mean:
        numeric_stats.update(
            zip(
                mean, df.agg(*(avg(missing_to_null(df, name)) for name in mean)).first()
            )
        )
    if median:
        summary_df = summarize(numeric_value_counts(df, median), ["column_name"])
        numeric_stats.update(summary_df.select("column_name", "median_value").collect())
    fill_values = {
        name: lit(stat).cast("double") for name, stat in numeric_stats.items()
    }
    if mode:
        for name, value in zip(mode, modes(df, mode).first()):
            fill_values[name] = lit(value).cast(df.schema[name].dataType)
    return fill_values


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN with each column's fill value. An integer column filled with a double becomes double."""
    return df.withColumns(
        {
            name: coalesce(missing_to_null(df, name), lit(value))
            for name, value in fill_values.items()
        }
    )


def find_levels(df: DataFrame, columns: Sequence[str]) -> Levels:
    """Index each column's distinct values without collecting them to the driver, regardless of cardinality."""

    def index_levels(name: str) -> ColumnLevels:
        counts_df = (
            df.groupBy(missing_to_null(df, name).alias("_level")).count().dropna()
        )
        indexed_df = with_running_totals(counts_df, [], ["_level"], "count").selectExpr(
            "_level", "place - 1 AS _place"
        )
        return ColumnLevels(*checkpoint_and_count(indexed_df))

    return {name: index_levels(name) for name in columns}


def _build_indicator_names(name: str, column_levels: ColumnLevels) -> DataFrame:
    """Add an ``_indicator`` name to each level, dropping the first level because the others imply it."""
    indicator_name = concat(lit(f"{name}_"), col("_level").cast("string"))
    return column_levels.rows.where("_place > 0").withColumn(
        "_indicator", indicator_name
    )


def one_hot_encode(df: DataFrame, levels: Levels) -> DataFrame:
    """Replace each categorical column with boolean ``<column>_<level>`` columns. Null is encoded as all false."""
    if (
        sum(column_levels.size - 1 for column_levels in levels.values())
        > MAX_WIDE_COLUMNS
    ):
        raise ValueError(
            f"More than {MAX_WIDE_COLUMNS} indicators cannot be columns; use one_hot_lists"
        )
    indicator_cols = (
        named(name).eqNullSafe(level).alias(indicator_name)
        for name, column_levels in levels.items()
        for level, _, indicator_name in _build_indicator_names(name, column_levels)
        .sort("_place")
        .collect()
    )
    return df.select(
        *(named(name) for name in df.columns if name not in levels), *indicator_cols
    )


def one_hot_lists(df: DataFrame, levels: Levels) -> DataFrame:
    """Encode like ``one_hot_encode``, but with a fixed schema.

    ``indicators`` is an array of booleans, and ``true_indicators`` lists the names of those that are true.
    """
    passthrough_cols = [named(name) for name in df.columns if name not in levels]
    indicator_arrays = [array()]
    indicator_names = []
    for i, (name, column_levels) in enumerate(levels.items()):
        matched_level = col(f"_found_{i}")
        lookup_df = _build_indicator_names(name, column_levels).select(
            struct("*").alias(f"_found_{i}")
        )
        df = df.join(
            broadcast_if_small(lookup_df),
            named(name) == matched_level["_level"],
            "left",
        )
        if column_levels.size > 1:
            indicator_arrays.append(
                transform(
                    sequence(lit(1), lit(column_levels.size - 1)),
                    matched_level["_place"].eqNullSafe,
                )
            )
            indicator_names.append(matched_level["_indicator"])
    return df.select(
        *passthrough_cols,
        concat(*indicator_arrays).cast("array<boolean>").alias("indicators"),
        array_compact(array(*indicator_names).cast("array<string>")).alias(
            "true_indicators"
        ),
    )


class PreparedFeatures(NamedTuple):
    """An imputed DataFrame and the levels of its categorical columns."""

    filled: DataFrame
    levels: Levels

    def wide(self) -> DataFrame:
        return one_hot_encode(self.filled, self.levels)

    def as_lists(self) -> DataFrame:
        return one_hot_lists(self.filled, self.levels)


def prepare_features(
    df: DataFrame,
    categorical_columns: Sequence[str],
    median: Sequence[str] = (),
    constants: Mapping[str, object] | None = None,
) -> PreparedFeatures:
    """Impute missing values with medians and constants, then find the levels to encode."""
    filled_df = fill_missing(
        df, {**compute_fill_values(df, median=median), **(constants or {})}
    )
    return PreparedFeatures(filled_df, find_levels(filled_df, categorical_columns))
