"""Queries over the recorded object detector output in ``detector_frames``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightmill.operators import boxes
from sightmill.sources.dataset import read_table

FINITE_CORNERS_SQL = (
    "isfinite(box.x1) AND isfinite(box.y1) AND isfinite(box.x2) AND isfinite(box.y2)"
)


def integer_boxes_sql(frames_relation: str) -> str:
    """Build SQL that explodes frames into one indexed row per finite box, with corners truncated to integers."""
    return f"""(
    SELECT *, trunc(box.x1)::INT AS x_min, trunc(box.y1)::INT AS y_min,
        trunc(box.x2)::INT AS x_max, trunc(box.y2)::INT AS y_max, box.class_id AS class_id
    FROM (SELECT *, generate_subscripts(boxes, 1)::INT - 1 AS box_no, unnest(boxes) AS box FROM {frames_relation})
    WHERE {FINITE_CORNERS_SQL})"""


_ALLOWED_BOXES_SQL = f"""(
    SELECT *, ceil(box.score * 100::FLOAT)::DOUBLE / 100 + 0 AS confidence
    FROM {integer_boxes_sql("detector_frames")} JOIN object_classes USING (class_id)
    WHERE is_allowed AND isfinite(box.score))"""


def _read_frames_and_classes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "detector_frames"), read_table(
        spark, data_dir, "object_classes"
    )


def allowed_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detections of allowed classes with class name, integer pixel coordinates, source, id and timestamp."""
    return boxes.allowed_detections(*_read_frames_and_classes(spark, data_dir))


ALLOWED_DETECTIONS_SQL = f"""
SELECT inference_id, box_no, source_id || '_' || frame_number AS detection_id, source_type, source_id,
    frame_number, class_id, class_name, confidence, x_min, y_min, x_max, y_max,
    CASE WHEN source_type = 'image' THEN 0
         WHEN isfinite(fps) AND fps > 0 THEN frame_number / fps END AS timestamp_sec
FROM (
    SELECT *, string_split(file_path, CASE WHEN contains(file_path, '\\') THEN '\\' ELSE '/' END)[-1] AS source_id
    FROM {_ALLOWED_BOXES_SQL})"""


def box_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bounding box's size, centre, fraction of the frame area and region in a 3 x 3 grid."""
    return boxes.box_geometry(read_table(spark, data_dir, "detector_frames"))


BOX_GEOMETRY_SQL = f"""
SELECT inference_id, box_no, x_min, y_min, x_max, y_max,
    x_max - x_min AS width, y_max - y_min AS height, width * height AS area_pixels,
    x_min + floor(width / 2)::INT AS center_x, y_min + floor(height / 2)::INT AS center_y,
    CASE WHEN frame_width > 0 THEN center_x / frame_width ELSE 0 END AS center_x_norm,
    CASE WHEN frame_height > 0 THEN center_y / frame_height ELSE 0 END AS center_y_norm,
    CASE WHEN frame_width * frame_height > 0 THEN area_pixels / (frame_width * frame_height)
         ELSE 0 END AS bbox_area_ratio,
    CASE WHEN center_y_norm < 0.33 THEN 'top-' WHEN center_y_norm < 0.67 THEN 'middle-' ELSE 'bottom-' END
        || CASE WHEN center_x_norm < 0.33 THEN 'left' WHEN center_x_norm < 0.67 THEN 'center' ELSE 'right' END
        AS position_region
FROM {integer_boxes_sql("detector_frames")}"""


def overlay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overlay annotations for each frame: clamped bounding box, label and class colour."""
    return boxes.build_overlay_table(*_read_frames_and_classes(spark, data_dir))


OVERLAY_TABLE_SQL = f"""
SELECT inference_id, box_no, low_x AS x_min, low_y AS y_min,
    greatest(low_x + 1, least(x_max, frame_width)) AS x_max,
    greatest(low_y + 1, least(y_max, frame_height)) AS y_max,
    printf('%s %.2f', class_name, confidence) AS label,
    if(has_color, display_b, 255) AS color_b, if(has_color, display_g, 0) AS color_g,
    if(has_color, display_r, 255) AS color_r
FROM (
    SELECT *, greatest(0, least(x_min, frame_width - 1)) AS low_x,
        greatest(0, least(y_min, frame_height - 1)) AS low_y,
        display_b + display_g + display_r IS NOT NULL AS has_color
    FROM {_ALLOWED_BOXES_SQL})"""


def frame_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's class names, class ids, confidences and boxes as arrays, plus its first detection."""
    return boxes.frame_detections(*_read_frames_and_classes(spark, data_dir))


FRAME_DETECTIONS_SQL = f"""
SELECT inference_id, coalesce(labels, []) AS class_names, coalesce(ids, []) AS class_ids,
    coalesce(scores, []) AS confidences, coalesce(places, []) AS corners,
    labels[1] AS first_class_name, scores[1] AS first_confidence, places[1] AS first_corners
FROM detector_frames LEFT JOIN (
    SELECT inference_id, list(class_name ORDER BY box_no) AS labels, list(class_id ORDER BY box_no) AS ids,
        list(confidence ORDER BY box_no) AS scores,
        list([x_min, y_min, x_max, y_max] ORDER BY box_no) AS places
    FROM {_ALLOWED_BOXES_SQL} GROUP BY inference_id) USING (inference_id)"""


def class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the labels for each detected class id and count its bounding boxes."""
    return boxes.class_labels(*_read_frames_and_classes(spark, data_dir))


ZONE_LABEL_SQL = """
CASE class_id WHEN 0 THEN 'persona' WHEN 41 THEN 'objetomano' WHEN 63 THEN 'laptop' WHEN 67 THEN 'celular' END"""

CLASS_LABELS_SQL = f"""
SELECT class_id, known_as AS class_name, coalesce(is_allowed, false) AS is_allowed,
    coalesce({ZONE_LABEL_SQL}, 'desconocido') AS zone_label,
    coalesce((SELECT min(c.class_id) FROM object_classes c WHERE c.class_name = known_as), 0) AS id_from_name,
    box_count
FROM (
    SELECT class_id, coalesce(class_name, class_id::VARCHAR) AS known_as, is_allowed, count(*) AS box_count
    FROM (SELECT unnest(boxes).class_id AS class_id FROM detector_frames)
        LEFT JOIN object_classes USING (class_id)
    WHERE class_id IS NOT NULL GROUP BY ALL)"""
