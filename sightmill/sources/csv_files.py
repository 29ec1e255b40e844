"""Read CSV files whose headers differ from file to file.

Spark's CSV reader maps fields by position and applies one header to all files, so it silently swaps
reordered columns. This module reads files as numbered lines (``file_path``, ``line_no``, ``line_text``) and joins
each line to its own file's header. Large files are still split across tasks. Multiline records are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_count,
    size,
    struct,
    transform,
    when,
)

from sightmill.functions.text import (
    csv_fields,
    is_decimal_number,
    is_integer,
    parse_field,
    path_from_uri,
)
from sightmill.operators.relational import (
    SplitResult,
    broadcast_if_small,
    checkpoint_rows,
)
from sightmill.schemas import Schema
from sightmill.sources import folders

# Options that make Spark read and write the same dialect as ``csv_fields``.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WITH_HEADER_OPTIONS = {**CSV_DIALECT, "header": "true"}

# Inferred types from narrowest to widest, mapped to their Spark SQL types.
INFERRED_TYPES = {"integer": "bigint", "double": "double", "string": "string"}


def with_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Add each line's file URI and split offset to a batch or streaming text scan, excluding subfolders."""
    uri = col("_metadata.file_path")
    segment_pattern = "[^/]+"
    folder_depth = len(
        re.findall(segment_pattern, folders.qualify_path(text_df.sparkSession, folder))
    )
    return text_df.where(
        regexp_count(uri, lit(segment_pattern)) <= folder_depth + 1
    ).select(
        uri.alias("file_uri"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file to ``with_file_metadata`` output, using cumulative line counts over splits."""
    # Split size depends on the available cores, so a rescan after executor loss might change the split boundaries.
    lines_with_ids = checkpoint_rows(
        lines.withColumn("row_id", monotonically_increasing_id())
    )
    split_key = ["file_uri", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_uri").orderBy("split_start")
    )
    split_offsets = checkpoint_rows(
        lines_with_ids.groupBy(*split_key)
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .withColumns(
            {
                "file_path": path_from_uri(col("file_uri")),
                "shift": cumulative_lines - col("last_id"),
            }
        )
    )
    return lines_with_ids.join(broadcast_if_small(split_offsets), split_key).select(
        "file_path", (col("row_id") + col("shift")).alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every top-level file in a folder as numbered lines, regardless of extension.

    As usual in Spark, files whose names start with a dot or an underscore are skipped.
    """
    return with_line_numbers(
        with_file_metadata(spark.read.text(folder, recursiveFileLookup=True), folder)
    )


def _with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns in a generator so that Spark does not copy them into every pushed-down filter."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = lines.where(col("line_no") == 1)
    return checkpoint_rows(
        header_lines.select("file_path", csv_fields(col("line_text")).alias("names"))
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((col("line_no") > 1) & (col("line_text") != ""))


def _parse_records(
    lines: DataFrame, headers: DataFrame, lenient: bool = False
) -> SplitResult:
    """Split each non-empty data line into ``fields`` and join it to its file's row in ``headers``."""
    headers = broadcast_if_small(
        headers.withColumn("header_width", size("names")).drop("names")
    )
    records = (
        _filter_data_lines(lines)
        .withColumn("fields", csv_fields(col("line_text")))
        .join(headers, "file_path")
    )
    is_valid = lit(True) if lenient else size("fields") <= col("header_width")
    return SplitResult(
        records.where(is_valid),
        records.where(~is_valid).select("file_path", "line_no", "line_text"),
    )


def parse_by_header(
    lines: DataFrame,
    schema: Schema,
    keep: Sequence[str] = ("file_path", "line_no"),
    normalize_header: Callable[[Column], Column] | None = None,
    lenient: bool = False,
) -> SplitResult:
    """Parse lines into typed rows, resolving ``schema`` columns by header name and passing ``keep`` columns through.

    Missing columns and missing trailing fields are null, and unknown columns are ignored. A line with more
    fields than its header is rejected as malformed. ``normalize_header`` maps header variants to canonical names.

    If ``lenient``, extra fields are ignored instead, and a missing column is resolved by position when the header
    has an unknown name there.
    """
    headers = _parse_headers(lines)
    if normalize_header:
        headers = headers.withColumn("names", transform("names", normalize_header))
    # One loop per type keeps the generated code small. With one expression per column, the method would exceed
    # the JVM's JIT compilation size limit and be interpreted for every line.
    columns_by_type = {
        dtype: [name for name in schema if schema[name] == dtype]
        for dtype in schema.values()
    }

    def resolve_index(name: Column) -> Column:
        header_index = array_position("names", name).cast("int") - 1
        if not lenient:
            return header_index
        schema_index = array_position(lit(list(schema)), name).cast("int") - 1
        return when(
            (header_index >= 0) | get("names", schema_index).isin(*schema), header_index
        ).otherwise(schema_index)

    def parse_values(dtype: str) -> Column:
        return transform(
            f"{dtype}_places", lambda index: parse_field(get("fields", index), dtype)
        )

    indexed_headers = headers.withColumns(
        {
            f"{dtype}_places": transform(lit(columns_by_type[dtype]), resolve_index)
            for dtype in columns_by_type
        }
    )
    records, malformed = _parse_records(lines, indexed_headers, lenient)
    typed_records = records.select(
        *keep,
        _with_pushdown_barrier(
            {f"{dtype}_values": parse_values(dtype) for dtype in columns_by_type}
        ),
    ).selectExpr(
        *keep,
        *(
            f"get({dtype}_values, {columns_by_type[dtype].index(name)})"
            for name, dtype in schema.items()
        ),
    )
    return SplitResult(typed_records.toDF(*keep, *schema), malformed)


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type in ``INFERRED_TYPES`` that fits all values, per file and column.

    Empty fields and ``nan`` are treated as missing, and a column with no values defaults to string.
    """
    headers = _parse_headers(lines)
    records = _parse_records(lines, headers).rows
    text = col("text")
    type_rank = when(is_integer(text), 0).when(is_decimal_number(text), 1).otherwise(2)
    column_stats = (
        records.select("file_path", posexplode_outer("fields").alias("place", "text"))
        .where(~text.isin("", "nan"))
        .groupBy("file_path", "place")
        .agg(F.max(type_rank).alias("widest"), count("*").alias("value_count"))
    )
    header_columns = headers.select(
        "file_path", posexplode("names").alias("place", "column_name")
    )
    return header_columns.join(column_stats, ["file_path", "place"], "left").select(
        "file_path",
        (col("place") + 1).alias("column_no"),
        "column_name",
        coalesce(get(lit(list(INFERRED_TYPES)), "widest"), lit("string")).alias(
            "inferred_type"
        ),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def read_with_inferred_schema(
    lines: DataFrame, file_path: str | None = None
) -> DataFrame:
    """Parse one file, or all files aligned by column name, using inferred types.

    A column whose type differs between files is promoted to the widest of those types.
    """
    if file_path is not None:
        lines = lines.where(col("file_path") == file_path)
    type_rank = array_position(lit(list(INFERRED_TYPES)), col("inferred_type"))
    columns = (
        infer_schemas(lines)
        .groupBy("column_name")
        .agg(
            F.min("column_no").alias("column_no"),
            max_by("inferred_type", when(col("value_count") > 0, type_rank)).alias(
                "inferred_type"
            ),
        )
        .collect()
    )
    schema = {
        column.column_name: INFERRED_TYPES[column.inferred_type or "string"]
        for column in sorted(
            columns, key=lambda column: (column.column_no, column.column_name)
        )
    }
    return parse_by_header(lines, schema, keep=()).rows
