"""Helpers for unpivoting to long format, so one aggregation can cover any number of columns in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, stack
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from sightmill.functions.numeric import is_finite, nan_to_null
from sightmill.functions.text import named
from sightmill.operators.relational import create_literal_df


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def missing_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN converted to null, so all missing values are null."""
    is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
    return nan_to_null(named(name)) if is_float else named(name)


def drop_missing_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    for name in columns:
        df = df.where(missing_to_null(df, name).isNotNull())
    return df


def complete_column_results(
    results_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each ``column_name`` missing from the results, with 0 in ``count_columns`` and null elsewhere."""
    names_df = create_literal_df(
        results_df.sparkSession, {"column_name": "string"}, [[name] for name in columns]
    )
    return names_df.join(results_df, "column_name", "left").fillna(
        0, subset=list(count_columns)
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    infinite: bool = False,
) -> DataFrame:
    """Unpivot to one row per value, with the ``id_columns``, ``column_name`` and ``number`` (a double).

    Null and NaN are always dropped. Infinite values are dropped unless ``infinite`` is set.
    """
    stack_args = [
        arg for name in columns for arg in (lit(name), named(name).cast("double"))
    ]
    long_df = df.select(
        *map(named, id_columns),
        stack(lit(len(columns)), *stack_args).alias("column_name", "number"),
    )
    return long_df.where(
        nan_to_null(col("number")).isNotNull() if infinite else is_finite(col("number"))
    )


def numeric_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count (``tally``) of each distinct finite ``number``, per group and ``column_name``."""
    return (
        unpivot_numeric(df, columns, by)
        .groupBy(*map(named, by), "column_name", "number")
        .agg(count("*").alias("tally"))
    )


def text_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), missing: bool = True
) -> DataFrame:
    """Return the count (``tally``) of each distinct ``value_text``, per group and ``column_name``.

    If ``missing`` is set, missing values are counted under null. Integers and doubles are grouped as numbers, so
    only their distinct values are cast to string.
    """
    value_types = ("bigint", "double", "string")
    typed_nulls = {value_type: lit(None).cast(value_type) for value_type in value_types}
    stack_args = []
    for i, name in enumerate(columns):
        data_type = df.schema[name].dataType
        value_type = (
            "bigint"
            if isinstance(data_type, IntegralType)
            else "double" if data_type == DoubleType() else "string"
        )
        # Add zero to normalize -0.0 to 0.0 before casting a float to string.
        value = (
            missing_to_null(df, name) + lit(0).cast("float")
            if data_type == FloatType()
            else missing_to_null(df, name)
        )
        stack_args += [
            lit(i),
            *{**typed_nulls, value_type: value.cast(value_type)}.values(),
        ]
    stack_cols = ("_place", *(f"_{value_type}" for value_type in value_types))
    long_df = df.select(
        *map(named, by), stack(lit(len(columns)), *stack_args).alias(*stack_cols)
    )
    return (
        (long_df if missing else long_df.dropna("all", subset=stack_cols[1:]))
        .groupBy(*map(named, by), *stack_cols)
        .agg(count("*").alias("tally"))
        .select(
            *map(named, by),
            lit(list(columns))[col("_place")].alias("column_name"),
            coalesce(
                *(col(f"_{value_type}").cast("string") for value_type in value_types)
            ).alias("value_text"),
            "tally",
        )
    )
