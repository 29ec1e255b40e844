"""Extract keypoints and limbs from raw pose model output. Each camera frame is processed once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from sightmill.functions.geometry import Box, has_finite_corners
from sightmill.functions.numeric import is_finite
from sightmill.operators.zones import PERSON_CLASS_ID
from sightmill.schemas import CAMERA_HEIGHT, CAMERA_WIDTH

NUM_KEYPOINTS = 17
MIN_SCORE = 0.5

# The limbs of the standard 17-point body skeleton, as pairs of keypoint indices.
SKELETON = (
    (0, 1),
    (0, 2),
    (1, 3),
    (2, 4),
    (0, 5),
    (0, 6),
    (5, 7),
    (7, 9),
    (6, 8),
    (8, 10),
    (5, 6),
    (5, 11),
    (6, 12),
    (11, 12),
    (11, 13),
    (13, 15),
    (12, 14),
    (14, 16),
)

# The model input is the frame padded at the top and bottom to make it square.
_PADDING = (CAMERA_WIDTH - CAMERA_HEIGHT) // 2


class _Keypoint(NamedTuple):
    x: Column
    y: Column
    score: Column
    is_visible: Column


def _extract_keypoint(pose: Column, index: Column, min_score: float) -> _Keypoint:
    """Return a keypoint in frame pixel coordinates, truncated toward zero and not clamped."""
    y, x, score = (get(pose, 3 * index + offset) for offset in range(3))
    return _Keypoint(
        (x.cast("double") * CAMERA_WIDTH).try_cast("int"),
        (y.cast("double") * CAMERA_WIDTH - _PADDING).try_cast("int"),
        score,
        (score > min_score) & is_finite(score) & is_finite(x) & is_finite(y),
    )


def _keypoint_indices() -> Column:
    return sequence(lit(0), lit(NUM_KEYPOINTS - 1))


def _is_complete(pose: Column) -> Column:
    return size(pose) >= 3 * NUM_KEYPOINTS


def _explode_candidate_poses(frames: DataFrame) -> DataFrame:
    return frames.select(
        "frame_id", posexplode("poses").alias("person_no", "pose")
    ).where(_is_complete(col("pose")))


def _deduplicate_pose_frames(frames: DataFrame) -> DataFrame:
    return (
        frames.where(size("poses") > 0)
        .select("frame_id", "poses")
        .dropDuplicates(["frame_id"])
    )


def extract_candidate_keypoints(distinct_frames: DataFrame) -> DataFrame:
    """Return one row per candidate person, with all 17 ``keypoints`` in frame pixels regardless of visibility."""

    def to_keypoint_struct(index: Column) -> Column:
        point = _extract_keypoint(col("pose"), index, MIN_SCORE)
        return struct(
            point.x.alias("pixel_x"),
            point.y.alias("pixel_y"),
            point.score.alias("score"),
        )

    return _explode_candidate_poses(distinct_frames).select(
        "frame_id",
        "person_no",
        transform(_keypoint_indices(), to_keypoint_struct).alias("keypoints"),
    )


def flatten_keypoints(
    distinct_frames: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return one row per keypoint with a score above ``min_score``."""
    point = _extract_keypoint(col("pose"), col("keypoint_no"), min_score)
    return (
        _explode_candidate_poses(distinct_frames)
        .withColumn("keypoint_no", explode(_keypoint_indices()))
        .where(point.is_visible)
        .select(
            "frame_id",
            "person_no",
            "keypoint_no",
            point.x.alias("pixel_x"),
            point.y.alias("pixel_y"),
            point.score.alias("score"),
        )
    )


def extract_visible_keypoints(
    frames: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Deduplicate recorded camera frames by ``frame_id`` and apply ``flatten_keypoints``."""
    return flatten_keypoints(_deduplicate_pose_frames(frames), min_score)


def extract_skeleton_edges(
    frames: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return one row per limb whose endpoints are both visible."""
    limbs = array(
        *(
            struct(lit(start).alias("from_keypoint"), lit(end).alias("to_keypoint"))
            for start, end in SKELETON
        )
    )
    start, end = (
        _extract_keypoint(col("pose"), col(name), min_score)
        for name in ("from_keypoint", "to_keypoint")
    )
    return (
        _explode_candidate_poses(_deduplicate_pose_frames(frames))
        .select("*", inline(limbs))
        .where(start.is_visible & end.is_visible)
        .withColumns(
            {"from_x": start.x, "from_y": start.y, "to_x": end.x, "to_y": end.y}
        )
        .drop("pose")
    )


def match_poses_to_people(frames: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Match each detected person to the candidate pose with the most visible keypoints inside the bounding box.

    Ties go to the first candidate. A frame's boxes and poses are stored in the same row, so no join is needed.
    """

    def is_person(box: Column) -> Column:
        return (box.class_id == PERSON_CLASS_ID) & has_finite_corners(box)

    def get_visible_points(pose: Column) -> Column:
        def get_point_if_visible(index: Column) -> Column:
            point = _extract_keypoint(pose, index, min_score)
            return when(
                point.is_visible, struct(point.x.alias("x"), point.y.alias("y"))
            )

        return when(
            _is_complete(pose),
            array_compact(transform(_keypoint_indices(), get_point_if_visible)),
        )

    def count_points_in_box(points: Column) -> Column:
        return array_size(
            F.filter(points, lambda point: Box.of().holds(point.x, point.y))
        )

    max_count = coalesce(array_max("counts"), lit(0))
    return (
        frames.where(array_contains("boxes.class_id", PERSON_CLASS_ID))
        .select("frame_id", "boxes", "poses")
        .dropDuplicates(["frame_id"])
        .withColumn("candidates", transform("poses", get_visible_points))
        .select("frame_id", "candidates", posexplode("boxes").alias("box_no", "box"))
        .where(is_person(col("box")))
        .select(
            "frame_id", "box_no", "candidates", *Box.truncated(col("box")).columns()
        )
        .withColumn("counts", transform("candidates", count_points_in_box))
        .select(
            "frame_id",
            "box_no",
            when(max_count > 0, array_position("counts", max_count) - 1)
            .cast("int")
            .alias("person_no"),
            max_count.alias("keypoints_inside"),
        )
    )
