"""Read tables from a dataset: a folder with one Parquet file, or folder of Parquet files, per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightmill import schemas

TABLE_SCHEMAS = {
    "media_files": schemas.MEDIA_FILES_SCHEMA,
    "detector_frames": schemas.DETECTOR_FRAMES_SCHEMA,
    "object_classes": schemas.OBJECT_CLASSES_SCHEMA,
    "csv_lines": schemas.CSV_LINES_SCHEMA,
    "staged_detections": schemas.STAGED_LINES_SCHEMA,
    "warehouse_objects": schemas.WAREHOUSE_SCHEMA,
    "camera_frames": schemas.CAMERA_FRAMES_SCHEMA,
    "camera_zones": schemas.CAMERA_ZONES_SCHEMA,
    "infraction_log": schemas.EVENTS_SCHEMA,
    "infraction_ledger": schemas.EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job. Infer it if none is declared."""
    reader = (
        spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name]))
        if name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))
