"""Streaming queries. Each processes all available files of its source table and returns the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightmill.models.markers import load_detector
from sightmill.queries.cameras import DISTINCT_FRAMES_SQL, IN_ZONE_OBJECTS_SQL
from sightmill.queries.cleaning import REJECTION_REASON_SQL, warehouse_rows_sql
from sightmill.queries.infractions import copy_ledger
from sightmill.queries.media import RUN_TIME
from sightmill.queries.warehouse import copy_warehouse
from sightmill.schemas import (
    CAMERA_FRAMES_SCHEMA,
    EVENTS_SCHEMA,
    MEDIA_FILES_SCHEMA,
    STAGED_LINES_SCHEMA,
    STAGING_SCHEMA,
    WAREHOUSE_SCHEMA,
    to_ddl,
)
from sightmill.sources.csv_files import CSV_WITH_HEADER_OPTIONS
from sightmill.sources.dataset import read_table, table_path
from sightmill.sources.events import read_event_log
from sightmill.sources.folders import make_folder, create_temp_folder
from sightmill.sources.staging import unescape_line_breaks
from sightmill.sources.tables import event_table
from sightmill.streaming import camera, infractions, media, warehouse, zones
from sightmill.streaming.runtime import AVAILABLE_NOW, read_file_stream


def _read_frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(
        spark, table_path(data_dir, "camera_frames"), CAMERA_FRAMES_SCHEMA
    )


def _read_staged_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(
        spark, table_path(data_dir, "staged_detections"), STAGED_LINES_SCHEMA
    )


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(
        spark, table_path(data_dir, "infraction_log"), EVENTS_SCHEMA
    )


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    temp_dir = create_temp_folder(spark)
    make_folder(spark, f"{temp_dir}/output")
    return f"{temp_dir}/output", f"{temp_dir}/checkpoint"


def stream_camera_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marker detector on the camera stream and return the staged rows."""
    staging_dir, checkpoint_dir = _create_stream_paths(spark)
    classes_df = read_table(spark, data_dir, "object_classes")
    camera.start_camera_staging(
        _read_frame_stream(spark, data_dir),
        classes_df,
        staging_dir,
        checkpoint_dir,
        load_detector,
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    return unescape_line_breaks(
        spark.read.schema(to_ddl(STAGING_SCHEMA))
        .options(**CSV_WITH_HEADER_OPTIONS)
        .csv(staging_dir)
    )


def stream_media_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage images and videos as they arrive, and return the processed-file log showing what each file added."""
    temp_dir = create_temp_folder(spark)
    classes_df = read_table(spark, data_dir, "object_classes")
    config = media.MediaIngest(
        classes_df, load_detector, f"{temp_dir}/staging", f"{temp_dir}/record", RUN_TIME
    )
    files_df = read_file_stream(
        spark, table_path(data_dir, "media_files"), MEDIA_FILES_SCHEMA
    )
    media.start_media_ingest(
        files_df, config, f"{temp_dir}/checkpoint", trigger=AVAILABLE_NOW
    ).awaitTermination()
    return media.read_processed_files(spark, config.record_folder)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged detections into a copy of the warehouse and return the appended rows."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    warehouse.start_warehouse_load(
        _read_staged_stream(spark, data_dir),
        copy_warehouse(spark, data_dir),
        checkpoint_dir,
        AVAILABLE_NOW,
        on_append=lambda report: report.rows.write.mode("append").parquet(output_dir),
    ).awaitTermination()
    return spark.read.schema(to_ddl(WAREHOUSE_SCHEMA)).parquet(output_dir)


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of valid objects per source and 10-second window of media time."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    counts_table = warehouse.window_count_table(spark, output_dir)
    warehouse.start_window_counts(
        _read_staged_stream(spark, data_dir),
        counts_table,
        checkpoint_dir,
        AVAILABLE_NOW,
    ).awaitTermination()
    return counts_table.read()


WINDOW_COUNTS_SQL = f"""
SELECT source_id, source_type, time_window_10s,
    count(DISTINCT row(frame_number, class_id, x_min, y_min, x_max, y_max)) AS count_objects
FROM ({warehouse_rows_sql(f"(FROM staged_detections WHERE {REJECTION_REASON_SQL} IS NULL)")}) GROUP BY ALL"""


def stream_zone_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the camera stream and return one infraction per device, run and label."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    store = zones.InfractionStore(spark, output_dir)
    zones_df = read_table(spark, data_dir, "camera_zones")
    zones.start_zone_monitor(
        _read_frame_stream(spark, data_dir),
        zones_df,
        store,
        checkpoint_dir,
        AVAILABLE_NOW,
    ).awaitTermination()
    return store.infractions()


def stream_zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and forbidden objects in each camera's zone per 10-second window of capture time."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    occupancy_table = zones.occupancy_table(spark, output_dir)
    zones_df = read_table(spark, data_dir, "camera_zones")
    zones.start_zone_occupancy(
        _read_frame_stream(spark, data_dir),
        zones_df,
        occupancy_table,
        checkpoint_dir,
        AVAILABLE_NOW,
    ).awaitTermination()
    return occupancy_table.read()


ZONE_OCCUPANCY_SQL = f"""
SELECT dispositivo, window_start, count(*) AS frame_count, sum(people)::BIGINT AS person_sightings,
    max(people) AS peak_people, sum(forbidden)::BIGINT AS infraction_sightings
FROM (
    SELECT frame_id, dispositivo, time_bucket(INTERVAL 10 SECONDS, captured_at) AS window_start,
        count(*) FILTER (NOT is_infraction) AS people, count(*) FILTER (is_infraction) AS forbidden
    FROM {DISTINCT_FRAMES_SQL} JOIN camera_zones USING (dispositivo)
        LEFT JOIN ({IN_ZONE_OBJECTS_SQL}) USING (frame_id, dispositivo)
    GROUP BY ALL)
GROUP BY ALL"""


def stream_infraction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logged infractions not yet in the ledger into the event table and return its rows."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    table = event_table(spark, output_dir)
    infractions.start_infraction_load(
        _read_event_stream(spark, data_dir),
        copy_ledger(spark, data_dir),
        table,
        checkpoint_dir,
        AVAILABLE_NOW,
    ).awaitTermination()
    return table.read()


def stream_dedupe_infractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the infraction stream, regardless of how often or how late duplicates arrive."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    infractions.start_event_dedupe(
        _read_event_stream(spark, data_dir), output_dir, checkpoint_dir, AVAILABLE_NOW
    ).awaitTermination()
    return read_event_log(spark, output_dir, "parquet")


def stream_dedupe_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the infraction stream, expiring each event's state two weeks after it arrives."""
    output_dir, checkpoint_dir = _create_stream_paths(spark)
    infractions.start_bounded_event_dedupe(
        _read_event_stream(spark, data_dir),
        output_dir,
        checkpoint_dir,
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    return read_event_log(spark, output_dir, "parquet")


DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM infraction_log"
