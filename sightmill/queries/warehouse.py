"""Warehouse load queries, each run against a temporary copy of ``warehouse_objects``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightmill.plans import repair, reporting, warehouse_load, windowed_load
from sightmill.queries.cleaning import (
    CLEAN_DETECTIONS_SQL,
    cleaned_sql,
    box_key_match_sql,
)
from sightmill.queries.files import STAGED_LINES_SQL, read_folder_lines
from sightmill.queries.reports import union_reports_sql
from sightmill.sources.dataset import read_table
from sightmill.sources.folders import create_temp_folder
from sightmill.sources.staging import parse_staging
from sightmill.sources.tables import ExternalTable, warehouse_table


def copy_warehouse(spark: SparkSession, data_dir: str) -> ExternalTable:
    """Create a temporary copy of the dataset's warehouse table that jobs can modify."""
    table = warehouse_table(spark, f"{create_temp_folder(spark)}/objects")
    table.file_writer(read_table(spark, data_dir, "warehouse_objects")).save(
        table.location
    )
    return table.create()


def _read_staged_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_detections")


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the external table over the same files, and return all its rows."""
    return copy_warehouse(spark, data_dir).recreate().read()


REOPEN_WAREHOUSE_SQL = "SELECT * FROM warehouse_objects"


def staging_files_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table with cleaned rows from the raw staging files, and read them back."""
    table = copy_warehouse(spark, data_dir)
    staging = parse_staging(read_folder_lines(spark, data_dir, "staging"))
    load_result = warehouse_load.refresh_from_files(staging, table)
    return reporting.Reports(load_result, table).loaded_rows()


STAGING_FILES_TO_WAREHOUSE_SQL = cleaned_sql(f"({STAGED_LINES_SQL})")


def staging_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the staged detections and return the union of the five reports."""
    return reporting.staging_to_reports(
        _read_staged_detections(spark, data_dir), copy_warehouse(spark, data_dir)
    ).stacked()


STAGING_TO_REPORTS_SQL = union_reports_sql(CLEAN_DETECTIONS_SQL)


def append_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned detections from frames not yet in the table, and return the appended rows."""
    return warehouse_load.append_new_frames_with_metrics(
        _read_staged_detections(spark, data_dir), copy_warehouse(spark, data_dir)
    ).rows


APPEND_WAREHOUSE_SQL = f"""
SELECT * FROM ({CLEAN_DETECTIONS_SQL}) WHERE detection_id NOT IN (SELECT detection_id FROM warehouse_objects)"""


def append_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new frames and return the union of the five reports, covering both existing and new rows."""
    return reporting.append_to_reports(
        _read_staged_detections(spark, data_dir), copy_warehouse(spark, data_dir)
    ).stacked()


APPEND_TO_REPORTS_SQL = union_reports_sql(
    f"SELECT * FROM warehouse_objects UNION ALL {APPEND_WAREHOUSE_SQL}"
)


def merge_new_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert cleaned detections whose box key is not yet in the table, and return the full table."""
    table = copy_warehouse(spark, data_dir)
    warehouse_load.merge_new_boxes(_read_staged_detections(spark, data_dir), table)
    return table.read()


NEW_BOXES_SQL = f"""
SELECT * FROM ({CLEAN_DETECTIONS_SQL}) c
WHERE NOT EXISTS (FROM warehouse_objects w WHERE {box_key_match_sql("w", "c")})"""

MERGE_NEW_BOXES_SQL = f"SELECT * FROM warehouse_objects UNION ALL {NEW_BOXES_SQL}"


def load_by_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new frames in one batch per 10-second window of media time, and return per-batch metrics."""
    table = copy_warehouse(spark, data_dir)
    return windowed_load.load_by_time_window(
        _read_staged_detections(spark, data_dir), table, create_temp_folder(spark)
    )


LOAD_BY_TIME_WINDOW_SQL = f"""
SELECT time_window_10s, (row_number() OVER in_time)::INT AS batch_no, count(*) AS rows_loaded,
    count(DISTINCT detection_id) AS frames_loaded,
    ((SELECT count(*) FROM warehouse_objects) + sum(count(*)) OVER in_time)::BIGINT AS table_rows
FROM ({APPEND_WAREHOUSE_SQL}) GROUP BY time_window_10s
WINDOW in_time AS (ORDER BY time_window_10s NULLS LAST)"""


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by box key, keeping the earliest row, then compact the files and return the full table."""
    table = copy_warehouse(spark, data_dir)
    repair.repair_warehouse(spark, table.location)
    return table.read()


REPAIR_WAREHOUSE_SQL = """
SELECT * FROM warehouse_objects
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_type, source_id, frame_number, class_id, x_min, y_min, x_max, y_max
    ORDER BY ingestion_date, timestamp_sec, detection_id, class_name, confidence, width, height, area_pixels,
        frame_width, frame_height, bbox_area_ratio, center_x, center_y, center_x_norm, center_y_norm, position_region,
        dominant_color_name, dom_r, dom_g, dom_b, is_large_object, is_high_conf, time_window_10s)"""
