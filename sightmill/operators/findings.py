"""Combine all model detections for a camera frame into rows with a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from sightmill.functions.geometry import Box
from sightmill.operators.poses import flatten_keypoints
from sightmill.operators.relational import stack
from sightmill.operators.zones import find_zone_sightings

FINDING_COLUMNS = ("frame_id", "kind", "item_no", "keypoint_no", "x", "y", "w", "h")


def extract_scene_findings(scenes_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Flatten ``detect_zone_scenes`` into one row per monitored in-zone ``object``, ``face`` and visible ``keypoint``.

    ``item_no`` is the class ID for objects, the array index for faces and the person number for keypoints. Boxes store
    their top-left corner in ``x`` and ``y`` and have a ``keypoint_no`` of 0. Keypoints have null ``w`` and ``h``.
    """
    objects_df = (
        find_zone_sightings(scenes_df, zones_df)
        .select(
            "frame_id",
            col("box.class_id").cast("int").alias("item_no"),
            *Box.truncated(col("box")).columns(),
        )
        .selectExpr(
            "*",
            "'object' AS kind",
            "x_min AS x",
            "y_min AS y",
            "x_max - x_min AS w",
            "y_max - y_min AS h",
        )
    )
    faces_df = scenes_df.select(
        "frame_id", posexplode("faces").alias("item_no", "face")
    ).select("frame_id", "item_no", lit("face").alias("kind"), "face.*")
    keypoints_df = flatten_keypoints(scenes_df).selectExpr(
        "frame_id",
        "person_no AS item_no",
        "'keypoint' AS kind",
        "keypoint_no",
        "pixel_x AS x",
        "pixel_y AS y",
    )
    return stack(
        [stack([objects_df, faces_df]).withColumn("keypoint_no", lit(0)), keypoints_df]
    ).select(*FINDING_COLUMNS)
