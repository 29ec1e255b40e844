"""Convert a model's raw per-frame ``boxes`` into detections with class names, integer coordinates and metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from sightmill.functions.color import color_name
from sightmill.functions.geometry import Box, box_metrics, has_finite_corners
from sightmill.functions.numeric import ceil_hundredths, is_finite
from sightmill.functions.temporal import frame_seconds
from sightmill.functions.text import detection_id, source_name
from sightmill.operators.relational import broadcast_if_small, collect_if_small
from sightmill.operators.zones import zone_label
from sightmill.schemas import BBOX_COLUMNS, STAGING_SCHEMA

# Fallback BGR colour (magenta) for classes without a display colour.
DEFAULT_COLOR = (255, 0, 255)
UNKNOWN_COLOR = "unknown"
UNKNOWN_ZONE_LABEL = "desconocido"

# Class tables up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_CLASSES = 1000


def _allowed_classes(classes_df: DataFrame) -> DataFrame:
    """Return ``class_id`` and a ``style`` struct (name and display colour) for each allowed class."""
    display_color = array("display_b", "display_g", "display_r")
    color = when(forall(display_color, isnotnull), display_color).otherwise(
        lit(list(DEFAULT_COLOR))
    )
    return classes_df.where("is_allowed").select(
        "class_id", struct("class_name", color.alias("color")).alias("style")
    )


def allowed_class_ids(classes_df: DataFrame) -> frozenset[int] | None:
    """Collect the allowed class ids, or return None if there are too many to serialize with every task."""
    rows = collect_if_small(
        classes_df.where("is_allowed").select("class_id"), MAX_INLINE_CLASSES
    )
    return None if rows is None else frozenset(row.class_id for row in rows)


def _is_complete(box: Column) -> Column:
    return has_finite_corners(box) & is_finite(box.score)


def _detection_columns(box: Column, style: Column) -> list[Column]:
    return [
        box.class_id.alias("class_id"),
        style.class_name.alias("class_name"),
        ceil_hundredths(box.score).alias("confidence"),
        *Box.truncated(box).columns(),
        style.color.alias("color"),
    ]


def explode_boxes(frames_df: DataFrame) -> DataFrame:
    """Explode ``boxes`` into one row per raw ``box``, with its array index as ``box_no``."""
    return frames_df.select("*", posexplode("boxes").alias("box_no", "box")).drop(
        "boxes"
    )


def _allowed_boxes(frames_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    box = col("box")
    boxes_df = explode_boxes(frames_df).where(_is_complete(box))
    return boxes_df.join(
        broadcast_if_small(_allowed_classes(classes_df)),
        box.class_id == col("class_id"),
    ).select(*boxes_df.drop("box").columns, *_detection_columns(box, col("style")))


def with_detection_lists(
    frames_df: DataFrame,
    classes_df: DataFrame,
    inline_classes: int = MAX_INLINE_CLASSES,
) -> DataFrame:
    """Add each frame's allowed ``detections`` as an array in model output order, empty if there are none.

    A small class table is inlined as a map lookup to avoid a shuffle. A large one requires a join and re-aggregation.
    """
    allowed_df = _allowed_classes(classes_df)
    class_rows = collect_if_small(
        allowed_df.select(to_json(struct("*"))), inline_classes
    )
    if class_rows is None:
        boxes_df = _allowed_boxes(frames_df.select("inference_id", "boxes"), classes_df)
        sorted_boxes = sort_array(
            collect_list(struct(*boxes_df.drop("inference_id").columns))
        )
        detection_lists_df = boxes_df.groupBy("inference_id").agg(
            transform(sorted_boxes, lambda box: box.dropFields("box_no")).alias(
                "detections"
            )
        )
        frames_df = frames_df.join(detection_lists_df, "inference_id", "left")
        detections = col("detections")
    else:
        classes_json = "[" + ",".join(row[0] for row in class_rows) + "]"
        style_map = map_from_entries(
            from_json(lit(classes_json), ArrayType(allowed_df.schema))
        )
        valid_boxes = F.filter(
            "boxes", lambda box: _is_complete(box) & style_map[box.class_id].isNotNull()
        )
        detections = transform(
            valid_boxes,
            lambda box: struct(*_detection_columns(box, style_map[box.class_id])),
        )
    return frames_df.withColumn("detections", coalesce(detections, array()))


def with_source_columns(frames_df: DataFrame) -> DataFrame:
    """Add ``source_id`` and ``timestamp_sec`` to frames read from files."""
    return frames_df.withColumns(
        {
            "source_id": source_name(col("file_path")),
            "timestamp_sec": frame_seconds(
                col("source_type"), col("frame_number"), col("fps")
            ),
        }
    )


def _with_detection_id(frames_df: DataFrame) -> DataFrame:
    return frames_df.withColumn(
        "detection_id", detection_id(col("source_id"), col("frame_number"))
    )


def allowed_detections(frames_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return one row per complete box of an allowed class, with its class name, source, detection id and timestamp."""
    return _allowed_boxes(
        _with_detection_id(with_source_columns(frames_df)), classes_df
    ).select(
        "inference_id",
        "box_no",
        "detection_id",
        "source_type",
        "source_id",
        "frame_number",
        "class_id",
        "class_name",
        "confidence",
        *BBOX_COLUMNS,
        "timestamp_sec",
    )


def box_geometry(frames_df: DataFrame) -> DataFrame:
    """Compute each box's size, centre, frame area ratio and grid cell. Corners are never clamped or swapped."""
    box = col("box")
    return (
        explode_boxes(frames_df)
        .where(has_finite_corners(box))
        .select(
            "inference_id",
            "box_no",
            *Box.truncated(box).columns(),
            "frame_width",
            "frame_height",
        )
        .withColumns(box_metrics(Box.of(), col("frame_width"), col("frame_height")))
        .drop("frame_width", "frame_height")
    )


def color_columns(color: Column) -> dict[str, Column]:
    """Build the staging columns for a dominant colour. ``color`` is null for a zero-area box, which gets defaults."""
    name = coalesce(
        color_name(color.dom_r, color.dom_g, color.dom_b), lit(UNKNOWN_COLOR)
    )
    channel_cols = {
        channel: coalesce(color[channel], lit(0))
        for channel in ("dom_r", "dom_g", "dom_b")
    }
    return {**channel_cols, "dominant_color_name": name}


def build_staging_rows(
    frames_df: DataFrame, classes_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the 28 staging columns for each allowed box. ``frames_df`` must have ``boxes`` and matching ``colors``."""
    return (
        _allowed_boxes(_with_detection_id(frames_df), classes_df)
        .withColumns(
            {
                **box_metrics(Box.of(), col("frame_width"), col("frame_height")),
                **color_columns(get("colors", "box_no")),
            }
        )
        .select(*STAGING_SCHEMA, *extra_cols)
    )


def overlay_label(class_name: Column, confidence: Column) -> Column:
    return format_string("%s %.2f", class_name, confidence)


def build_overlay_table(frames_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return the overlay for each allowed box: its corners clamped to the frame, its label and its colour."""
    return _allowed_boxes(frames_df, classes_df).select(
        "inference_id",
        "box_no",
        *Box.of().clamped(col("frame_width"), col("frame_height")).columns(),
        overlay_label(col("class_name"), col("confidence")).alias("label"),
        *(
            col("color")[index].alias(f"color_{channel}")
            for index, channel in enumerate("bgr")
        ),
    )


def frame_detections(
    frames_df: DataFrame,
    classes_df: DataFrame,
    inline_classes: int = MAX_INLINE_CLASSES,
) -> DataFrame:
    """Return per-frame arrays of class names, class ids, confidences and corners, plus the first detection's values."""
    detection_lists_df = with_detection_lists(
        frames_df, classes_df, inline_classes
    ).select(
        "inference_id",
        col("detections.class_name").alias("class_names"),
        col("detections.class_id").alias("class_ids"),
        col("detections.confidence").alias("confidences"),
        transform("detections", lambda detection: array(*Box.inside(detection))).alias(
            "corners"
        ),
    )
    return detection_lists_df.withColumns(
        {
            "first_class_name": get("class_names", 0),
            "first_confidence": get("confidences", 0),
            "first_corners": get("corners", 0),
        }
    )


def class_labels(frames_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return each class id that the model emitted, with its labels, box count and whether it is allowed into staging.

    An unknown id is cast to a string for its name. ``id_from_name`` is a reverse lookup by name that defaults to 0.
    """
    box_counts_df = (
        frames_df.select(explode("boxes.class_id").alias("class_id"))
        .where(col("class_id").isNotNull())
        .groupBy("class_id")
        .agg(count("*").alias("box_count"))
    )
    id_by_name_df = classes_df.groupBy("class_name").agg(
        F.min("class_id").alias("id_from_name")
    )
    return (
        box_counts_df.join(classes_df, "class_id", "left")
        .withColumn(
            "class_name", coalesce("class_name", col("class_id").cast("string"))
        )
        .join(id_by_name_df, "class_name", "left")
        .select(
            "class_id",
            "class_name",
            coalesce("is_allowed", lit(False)).alias("is_allowed"),
            coalesce(zone_label(col("class_id")), lit(UNKNOWN_ZONE_LABEL)).alias(
                "zone_label"
            ),
            coalesce("id_from_name", lit(0)).alias("id_from_name"),
            "box_count",
        )
    )
