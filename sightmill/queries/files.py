"""Queries on raw CSV files, stored one row per line in ``csv_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightmill.operators.relational import stack
from sightmill.plans.event_load import send_device_lines
from sightmill.plans.revenue import parse_sales, publish_revenue
from sightmill.queries.infractions import copy_ledger
from sightmill.schemas import EVENTS_SCHEMA, STAGING_SCHEMA
from sightmill.sources import csv_files
from sightmill.sources.dataset import read_table
from sightmill.sources.events import normalize_events
from sightmill.sources.folders import create_temp_folder
from sightmill.sources.staging import parse_staging
from sightmill.sources.tables import event_table

_DECIMAL_SQL = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

_SPLIT_LINES_SQL = """(
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%'
            THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"') ELSE field END) AS fields
    FROM csv_lines)"""

_RECORDS_SQL = f"""(
    SELECT line.*, header.fields AS header
    FROM {_SPLIT_LINES_SQL} line JOIN {_SPLIT_LINES_SQL} header USING (file_path)
    WHERE header.line_no = 1 AND line.line_no > 1 AND line.line_text <> '')"""


def _safe_cast_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return f"nullif({expr}, '')"
    double_expr = f"try_cast({expr} AS DOUBLE)"
    cast_expr = (
        double_expr
        if data_type == "double"
        else f"try_cast(trunc({double_expr}) AS {data_type})"
    )
    return f"CASE WHEN regexp_full_match({expr}, {_DECIMAL_SQL}) AND isfinite({double_expr}) THEN {cast_expr} END"


def read_folder_lines(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Read the lines of all CSV files in the given folders."""
    return read_table(spark, data_dir, "csv_lines").where(col("folder").isin(*folders))


def scan_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staging files into one typed DataFrame, allowing reordered or missing columns."""
    staged_df = parse_staging(read_folder_lines(spark, data_dir, "staging")).rows
    return staged_df.select(col("staging_file").alias("file_path"), *STAGING_SCHEMA)


_STAGING_FIELDS_SQL = ", ".join(
    _safe_cast_sql(f"fields[list_position(header, '{name}')]", data_type)
    + f" AS {name}"
    for name, data_type in STAGING_SCHEMA.items()
)

STAGED_LINES_SQL = f"""
SELECT file_path AS staging_file, line_no, {_STAGING_FIELDS_SQL}
FROM {_RECORDS_SQL} WHERE folder = 'staging' AND len(fields) <= len(header)"""

SCAN_STAGING_FILES_SQL = f"SELECT staging_file AS file_path, {', '.join(STAGING_SCHEMA)} FROM ({STAGED_LINES_SQL})"


def conform_infraction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform device event files to the six-column event schema and normalize path separators."""
    return normalize_events(read_folder_lines(spark, data_dir, "infractions")).rows


_EVENT_FIELDS_SQL = ", ".join(
    f"replace(nullif(fields[list_position(standard, '{name}')], ''), '\\', '/') AS {name}"
    for name in EVENTS_SCHEMA
)

CONFORM_INFRACTION_FILES_SQL = f"""
SELECT file_path, {_EVENT_FIELDS_SQL}
FROM (
    SELECT *, [regexp_replace(trim(name, ' '), '^nombreimagencapturada$', 'imagen') FOR name IN header] AS standard
    FROM {_RECORDS_SQL} WHERE folder = 'infractions' AND len(fields) <= len(header))"""


def device_files_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize device file headers, load events not yet in the ledger, and return the event table."""
    table = event_table(spark, f"{create_temp_folder(spark)}/events")
    send_device_lines(
        read_folder_lines(spark, data_dir, "infractions"),
        copy_ledger(spark, data_dir),
        table,
    )
    return table.read()


def overlong_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging and event lines rejected for having more fields than their header."""
    staging = parse_staging(read_folder_lines(spark, data_dir, "staging"))
    events = normalize_events(read_folder_lines(spark, data_dir, "infractions"))
    return stack([staging.set_aside, events.set_aside])


OVERLONG_LINES_SQL = f"""
SELECT file_path, line_no, line_text FROM {_RECORDS_SQL}
WHERE folder IN ('staging', 'infractions') AND len(fields) > len(header)"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each revenue and staging file to reveal schema drift."""
    return csv_files.infer_schemas(
        read_folder_lines(spark, data_dir, "revenue", "staging")
    )


INFER_CSV_SCHEMA_SQL = f"""
WITH declared AS (
    SELECT file_path, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM {_SPLIT_LINES_SQL} WHERE line_no = 1 AND folder IN ('revenue', 'staging')),
cells AS (
    SELECT file_path, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
    FROM {_RECORDS_SQL} WHERE len(fields) <= len(header))
SELECT file_path, column_no, column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(cell, '[+-]?\\d+') AND try_cast(cell AS BIGINT) IS NOT NULL)
         THEN 'integer'
         WHEN bool_and(regexp_full_match(cell, {_DECIMAL_SQL})) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(cell) AS value_count
FROM declared LEFT JOIN (FROM cells WHERE cell NOT IN ('', 'nan')) USING (file_path, column_no)
GROUP BY file_path, column_no, column_name"""


def inferred_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all revenue files using schema inference."""
    return csv_files.read_with_inferred_schema(
        read_folder_lines(spark, data_dir, "revenue")
    )


def avg_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean positive revenue per region to a single Parquet file and read it back."""
    sales_df = parse_sales(read_folder_lines(spark, data_dir, "revenue"))
    return publish_revenue(sales_df, f"{create_temp_folder(spark)}/revenue")


AVG_REVENUE_BY_REGION_SQL = f"""
SELECT region, avg(revenue) AS avg_revenue
FROM (
    SELECT nullif(fields[2], '') AS region, {_safe_cast_sql("fields[3]", "double")} AS revenue
    FROM {_SPLIT_LINES_SQL} WHERE folder = 'revenue' AND line_no > 1)
WHERE revenue > 0 GROUP BY region"""
