"""Table schemas and the key columns that identify their rows."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Mapping of column name to Spark SQL type, in table order."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


# One row per detected object, as written to staging by the detector.
STAGING_SCHEMA: Schema = {
    "detection_id": "string",
    "source_type": "string",
    "source_id": "string",
    "frame_number": "int",
    "class_id": "bigint",
    "class_name": "string",
    "confidence": "double",
    "x_min": "int",
    "y_min": "int",
    "x_max": "int",
    "y_max": "int",
    "width": "int",
    "height": "int",
    "area_pixels": "int",
    "frame_width": "int",
    "frame_height": "int",
    "bbox_area_ratio": "double",
    "center_x": "int",
    "center_y": "int",
    "center_x_norm": "double",
    "center_y_norm": "double",
    "position_region": "string",
    "dominant_color_name": "string",
    "dom_r": "int",
    "dom_g": "int",
    "dom_b": "int",
    "timestamp_sec": "double",
    "ingestion_date": "string",
}

# A staged detection with its source file and line number.
STAGED_LINES_SCHEMA: Schema = {
    **STAGING_SCHEMA,
    "staging_file": "string",
    "line_no": "int",
}

WAREHOUSE_SCHEMA: Schema = {
    **STAGING_SCHEMA,
    "ingestion_date": "timestamp_ntz",
    "is_large_object": "tinyint",
    "is_high_conf": "tinyint",
    "time_window_10s": "int",
}

BBOX_COLUMNS = ("x_min", "y_min", "x_max", "y_max")

# ``detection_id`` identifies a frame and is shared by all its boxes, so a box needs this eight-column composite key.
BOX_KEY = ("source_type", "source_id", "frame_number", "class_id", *BBOX_COLUMNS)
FRAME_KEY = ("detection_id",)
LINE_KEY = ("staging_file", "line_no")

# An infraction event: device, type, evidence image, location, risk level and timestamp.
EVENTS_SCHEMA: Schema = {
    "dispositivo": "string",
    "tipoinfraccion": "string",
    "imagen": "string",
    "ubicacion": "string",
    "zonainteres": "string",
    "fechahora": "string",
}

TYPED_EVENTS_SCHEMA: Schema = {
    "dispositivo": "string",
    "tipoinfraccion": "string",
    "nombreimagencapturada": "string",
    "fechahora": "timestamp_ntz",
    "ubicacion": "string",
    "zonainteres": "string",
}

USED_CARS_SCHEMA: Schema = {
    "year": "int",
    "modelo": "string",
    "precio": "int",
    "millaje": "int",
    "color": "string",
    "transmision": "string",
}

REVENUE_SCHEMA: Schema = {"ventas": "bigint", "region": "string", "revenue": "double"}

OBJECT_CLASSES_SCHEMA: Schema = {
    "class_id": "bigint",
    "class_name": "string",
    "is_allowed": "boolean",
    "display_b": "int",
    "display_g": "int",
    "display_r": "int",
}

# Raw model outputs for one frame.
BOXES_TYPE = (
    "array<struct<x1:float,y1:float,x2:float,y2:float,score:float,class_id:bigint>>"
)
POSES_TYPE = "array<array<float>>"
_REGION_FIELDS = "x:int,y:int,w:int,h:int,weight:double"
FACES_TYPE = f"array<struct<{_REGION_FIELDS},eyes:array<struct<{_REGION_FIELDS}>>,smiles:array<struct<{_REGION_FIELDS}>>>>"

CAMERA_FRAMES_SCHEMA: Schema = {
    "frame_id": "bigint",
    "dispositivo": "string",
    "run_id": "bigint",
    "frame_number": "int",
    "captured_at": "timestamp_ntz",
    "uploaded_at": "timestamp_ntz",
    "png": "binary",
    "boxes": BOXES_TYPE,
    "poses": POSES_TYPE,
    "faces": FACES_TYPE,
}

# Zone, box and face coordinates refer to the camera frame resized to these dimensions.
CAMERA_WIDTH = 640
CAMERA_HEIGHT = 480
CAMERA_FPS = 30.0

# A camera's device, location, risk level and monitored polygon.
CAMERA_ZONES_SCHEMA: Schema = {
    "dispositivo": "string",
    "ubicacion": "string",
    "zonainteres": "string",
    "vertices": "array<struct<x:int,y:int>>",
}

# One row per object detection inference on a frame.
DETECTOR_FRAMES_SCHEMA: Schema = {
    "inference_id": "bigint",
    "source_type": "string",
    "file_path": "string",
    "frame_number": "int",
    "fps": "double",
    "frame_width": "int",
    "frame_height": "int",
    "boxes": BOXES_TYPE,
}

MEDIA_FILES_SCHEMA: Schema = {
    "file_path": "string",
    "source_type": "string",
    "fps": "double",
    "file_bytes": "binary",
}

PROCESSED_FILES_SCHEMA: Schema = {
    "file_path": "string",
    "source_type": "string",
    "frame_count": "bigint",
    "staged_rows": "bigint",
    "frames_with_objects": "bigint",
    "last_object_sec": "double",
}

CSV_LINES_SCHEMA: Schema = {
    "file_path": "string",
    "line_no": "int",
    "folder": "string",
    "line_text": "string",
}
