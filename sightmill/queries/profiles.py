"""Table-level data profiling queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sightmill.operators.relational import stack
from sightmill.profiling import frequencies, overview
from sightmill.sources.dataset import read_table

# Maps each profiled table to the columns that only record row position.
ROW_POSITION_COLUMNS = {
    "staged_detections": ("staging_file", "line_no"),
    "fitness_buyers": ("row_no",),
    "gemstones": ("row_no",),
}


def _describe_tables(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    profile_dfs = [
        profile_fn(read_table(spark, data_dir, name), name).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ROW_POSITION_COLUMNS
    ]
    return stack(profile_dfs)


def _cast_to_string_sql(table: str) -> str:
    """Build SQL that casts every column to string, normalizing NaN to null and negative zero to zero."""
    return f"""(
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN COLUMNS(*)::VARCHAR
                WHEN COLUMNS(*)::VARCHAR = '-0.0' THEN '0.0'
                WHEN COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*)::VARCHAR END
    FROM {table})"""


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled table's shape, with the type category, null count and distinct count of each column."""
    return _describe_tables(spark, data_dir, lambda df, _: overview.profile_table(df))


PROFILE_TABLE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, column_no, kind, row_count, column_count,
        count(cell) AS non_null_count, row_count - count(cell) AS null_count,
        count(DISTINCT cell) AS distinct_count
    FROM (
        SELECT column_name, (row_number() OVER ())::INT AS column_no, (count(*) OVER ())::INT AS column_count,
            if(column_type = 'VARCHAR', 'text', 'numeric') AS kind, (SELECT count(*) FROM {table}) AS row_count
        FROM (DESCRIBE {table}))
    LEFT JOIN (UNPIVOT {_cast_to_string_sql(table)} ON COLUMNS(*) INTO NAME column_name VALUE cell) USING (column_name)
    GROUP BY column_name, column_no, kind, row_count, column_count"""
    for table in ROW_POSITION_COLUMNS
)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each profiled table, ignoring row position columns."""
    return _describe_tables(
        spark,
        data_dir,
        lambda df, name: overview.duplicate_rows(df.drop(*ROW_POSITION_COLUMNS[name])),
    )


DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
        row_count - distinct_rows AS duplicate_rows
    FROM (SELECT * EXCLUDE ({", ".join(position_columns)}) FROM {_cast_to_string_sql(table)}) content"""
    for table, position_columns in ROW_POSITION_COLUMNS.items()
)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and most frequent value of each event log column."""
    return frequencies.describe_categorical(
        read_table(spark, data_dir, "infraction_log")
    )


DESCRIBE_CATEGORICAL_SQL = """
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(n) AS distinct_count,
    first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count
FROM (SELECT column_name FROM (DESCRIBE infraction_log)) LEFT JOIN (
    SELECT column_name, cell, count(*) AS n
    FROM (UNPIVOT infraction_log ON COLUMNS(*) INTO NAME column_name VALUE cell) GROUP BY ALL
) USING (column_name) GROUP BY column_name"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent staged classes and sources in label order, with their percentage of all rows."""
    return frequencies.top_categories(
        read_table(spark, data_dir, "staged_detections"), ["class_name", "source_id"]
    )


TOP_CATEGORIES_SQL = """
SELECT *, 100 * row_count / (SELECT count(*) FROM staged_detections) AS pct_of_rows,
    (row_number() OVER (PARTITION BY column_name ORDER BY value_text))::INT AS label_no
FROM (
    SELECT column_name, value_text, count(*) AS row_count
    FROM (UNPIVOT staged_detections ON class_name, source_id INTO NAME column_name VALUE value_text)
    GROUP BY column_name, value_text
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value_text) <= 10)"""
