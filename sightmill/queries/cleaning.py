"""Cleaning queries and data quality checks for the staged detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightmill.operators import audits, cleaning
from sightmill.plans.warehouse_load import quarantine_rejects
from sightmill.profiling import overview
from sightmill.schemas import BOX_KEY, STAGING_SCHEMA, WAREHOUSE_SCHEMA
from sightmill.sources.dataset import read_table
from sightmill.sources.folders import create_temp_folder

BOX_KEY_SQL = ", ".join(BOX_KEY)

REJECTION_REASON_SQL = """
CASE WHEN detection_id IS NULL OR x_min IS NULL OR y_min IS NULL OR x_max IS NULL OR y_max IS NULL
     THEN 'null_keys'
     WHEN x_min >= x_max OR y_min >= y_max THEN 'invalid_box'
     WHEN NOT isnan(confidence) AND (confidence < 0 OR confidence > 1) THEN 'confidence_range'
     WHEN confidence IS NULL OR isnan(confidence) OR confidence < 0.5 THEN 'low_confidence'
END"""


def box_key_match_sql(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in BOX_KEY
    )


def warehouse_rows_sql(valid_relation: str) -> str:
    """Build SQL that normalises and casts valid rows and adds the derived warehouse columns."""
    rounded_columns_sql = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN (round_even({name} * 1000, 0) / 1000)::FLOAT::DOUBLE END AS {name}"
        for name in cleaning.ROUNDED_COLUMNS
    )
    return f"""
    SELECT {", ".join(WAREHOUSE_SCHEMA)} FROM (
        SELECT *,
            coalesce(bbox_area_ratio::FLOAT > 0.3::FLOAT, false)::TINYINT AS is_large_object,
            (confidence::FLOAT >= 0.7::FLOAT)::TINYINT AS is_high_conf,
            CASE WHEN source_type = 'image' THEN 0
                 ELSE try_cast(floor(timestamp_sec / 10) AS INT) END AS time_window_10s
        FROM (
            SELECT * REPLACE (
                CASE WHEN detection_id = ' ' THEN '_' ELSE lower(detection_id) END AS detection_id,
                coalesce(class_name, 'unknown') AS class_name,
                confidence::FLOAT::DOUBLE AS confidence,
                {rounded_columns_sql},
                CASE WHEN regexp_full_match(ingestion_date, '\\d{{4}}-\\d\\d-\\d\\d')
                     THEN try_strptime(ingestion_date, '%Y-%m-%d') END AS ingestion_date)
            FROM {valid_relation}))"""


def cleaned_sql(staged_relation: str) -> str:
    """Build SQL that validates, deduplicates and normalises staged rows."""
    return warehouse_rows_sql(
        f"""(
        SELECT * FROM {staged_relation} WHERE {REJECTION_REASON_SQL} IS NULL
        QUALIFY row_number() OVER (PARTITION BY {BOX_KEY_SQL} ORDER BY staging_file, line_no) = 1)"""
    )


def _read_staged_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_detections")


def clean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid row per box key, normalised and with the three derived warehouse columns."""
    return cleaning.clean_detections(_read_staged_detections(spark, data_dir))


CLEAN_DETECTIONS_SQL = cleaned_sql("staged_detections")


def rejected_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows and return each with its staging file and the rule it failed."""
    rejected_df = quarantine_rejects(
        _read_staged_detections(spark, data_dir), create_temp_folder(spark)
    )
    return rejected_df.select(
        "staging_file", "line_no", "detection_id", "source_id", "rule_name"
    )


REJECTED_DETECTIONS_SQL = f"""
SELECT staging_file, line_no, detection_id, source_id, coalesce(fault, 'duplicate') AS rule_name
FROM (SELECT *, {REJECTION_REASON_SQL} AS fault FROM staged_detections)
QUALIFY fault IS NOT NULL
     OR row_number() OVER (PARTITION BY fault, {BOX_KEY_SQL} ORDER BY staging_file, line_no) > 1"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule and the rows remaining after it."""
    return cleaning.cleaning_funnel(_read_staged_detections(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH rules(step_no, rule_name) AS (
    VALUES (1, 'null_keys'), (2, 'invalid_box'), (3, 'confidence_range'), (4, 'low_confidence'),
           (5, 'duplicate')),
steps AS (
    SELECT step_no, rule_name, count(line_no) AS rows_removed,
        (SELECT count(*) FROM staged_detections) - sum(count(line_no)) OVER (ORDER BY step_no) AS rows_left
    FROM rules LEFT JOIN ({REJECTED_DETECTIONS_SQL}) USING (rule_name) GROUP BY step_no, rule_name)
SELECT step_no, rule_name, (rows_left + rows_removed)::BIGINT AS rows_in, rows_removed,
    rows_left::BIGINT AS rows_left
FROM steps"""


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values in the staged data before cleaning."""
    return overview.null_audit(
        _read_staged_detections(spark, data_dir), list(STAGING_SCHEMA)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or NaN values in each staging column."""
    return overview.null_counts(
        _read_staged_detections(spark, data_dir), list(STAGING_SCHEMA)
    )


NULL_COUNTS_SQL = " UNION ALL ".join(f"""SELECT '{name}' AS column_name,
        count(*) FILTER ({name} IS NULL{f" OR isnan({name})" if dtype == "double" else ""}) AS null_count
    FROM staged_detections""" for name, dtype in STAGING_SCHEMA.items())

NULL_AUDIT_SQL = f"""
SELECT sum(null_count)::BIGINT AS null_cells, (SELECT 28 * count(*) FROM staged_detections) AS total_cells,
    100 * null_cells / nullif(28 * (SELECT count(*) FROM staged_detections), 0) AS null_pct,
    null_cells > 0 AS has_nulls
FROM ({NULL_COUNTS_SQL})"""


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection count, classes, source types, mean confidence and frame range of each detector run."""
    return audits.summarize_detections(_read_staged_detections(spark, data_dir))


DETECTION_SUMMARY_SQL = """
SELECT staging_file, count(*) AS total_detections, count(DISTINCT class_name) AS unique_classes,
    list_sort(list_distinct(list(class_name))) AS classes_detected,
    list_sort(list_distinct(list(source_type))) AS source_types,
    avg(confidence) FILTER (NOT isnan(confidence)) AS avg_confidence,
    min(frame_number) AS first_frame, max(frame_number) AS last_frame
FROM staged_detections GROUP BY staging_file"""


def detection_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detection ids shared by multiple runs or sources."""
    return audits.find_detection_id_collisions(_read_staged_detections(spark, data_dir))


DETECTION_ID_COLLISIONS_SQL = """
SELECT lower(detection_id) AS detection_id, count(*) AS row_count,
    count(DISTINCT staging_file) AS file_count, count(DISTINCT source_id) AS source_count,
    min(staging_file) AS first_file, max(staging_file) AS last_file
FROM staged_detections WHERE detection_id IS NOT NULL
GROUP BY 1 HAVING file_count > 1 OR source_count > 1"""


def warehouse_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate box keys in the warehouse."""
    return audits.find_duplicate_boxes(read_table(spark, data_dir, "warehouse_objects"))


WAREHOUSE_DUPLICATE_AUDIT_SQL = f"""
SELECT {BOX_KEY_SQL}, count(*) AS copies, count(DISTINCT stored) AS versions
FROM warehouse_objects stored GROUP BY {BOX_KEY_SQL} HAVING copies > 1"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boxes per source that are already loaded, are new, or would be dropped by a load keyed on frame."""
    return audits.reconcile_load(
        _read_staged_detections(spark, data_dir),
        read_table(spark, data_dir, "warehouse_objects"),
    )


LOAD_RECONCILIATION_SQL = f"""
SELECT source_type, source_id, count(*) FILTER (state = 'staged') AS staged_rows,
    count(*) FILTER (state <> 'staged') AS clean_boxes, count(*) FILTER (state = 'loaded') AS loaded_boxes,
    count(*) FILTER (state = 'blocked') AS blocked_boxes, count(*) FILTER (state = 'new') AS new_boxes
FROM (
    SELECT source_type, source_id, 'staged' AS state FROM staged_detections
    UNION ALL
    SELECT source_type, source_id,
        CASE WHEN EXISTS (FROM warehouse_objects w WHERE {box_key_match_sql("w", "c")}) THEN 'loaded'
             WHEN detection_id IN (SELECT detection_id FROM warehouse_objects) THEN 'blocked'
             ELSE 'new' END
    FROM ({CLEAN_DETECTIONS_SQL}) c)
GROUP BY source_type, source_id"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each staging column."""
    return overview.approx_distinct_counts(
        _read_staged_detections(spark, data_dir), list(STAGING_SCHEMA)
    )
