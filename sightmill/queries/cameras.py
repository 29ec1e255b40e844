"""Queries over the zone camera data in ``camera_frames``. Queries that run inference use the marker models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightmill.models import markers
from sightmill.operators import faces, inference, poses, preparation, zones
from sightmill.plans.zone_monitor import (
    analyze_frames,
    monitor_zone_pictures,
    monitor_zones,
    store_evidence,
)
from sightmill.queries.boxes import ZONE_LABEL_SQL, integer_boxes_sql
from sightmill.sources.dataset import read_table
from sightmill.sources.folders import create_temp_folder

DISTINCT_FRAMES_SQL = "(SELECT DISTINCT ON (frame_id) * FROM camera_frames)"


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "camera_frames")


def _read_frames_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_frames(spark, data_dir), read_table(spark, data_dir, "camera_zones")


def in_zone_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every monitored object whose centre lies in its camera's zone."""
    return zones.find_in_zone_objects(*_read_frames_and_zones(spark, data_dir))


IN_ZONE_OBJECTS_SQL = f"""
WITH watched AS (
    SELECT frame_id, box_no, dispositivo, {ZONE_LABEL_SQL} AS label,
        floor((x_min + x_max) / 2)::INT AS center_x, floor((y_min + y_max) / 2)::INT AS center_y
    FROM {integer_boxes_sql(DISTINCT_FRAMES_SQL)} WHERE label IS NOT NULL),
edges AS (
    SELECT dispositivo, zonainteres, unnest(vertices) AS a, unnest(vertices[2:] || vertices[:1]) AS b
    FROM camera_zones)
SELECT frame_id, box_no, dispositivo, zonainteres, label, center_x, center_y,
    label <> 'persona' AS is_infraction
FROM watched JOIN edges USING (dispositivo) GROUP BY ALL
HAVING bool_or((b.x - a.x)::BIGINT * (center_y - a.y) = (b.y - a.y)::BIGINT * (center_x - a.x)
        AND center_x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
        AND center_y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y))
    OR count(*) FILTER ((a.y > center_y) <> (b.y > center_y)
        AND center_x < a.x + (b.x - a.x)::DOUBLE * (center_y - a.y) / nullif(b.y - a.y, 0)) % 2 = 1"""


def zone_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the first infraction of each type per camera run, store its evidence, and return the events."""
    temp_dir = create_temp_folder(spark)
    return monitor_zones(
        *_read_frames_and_zones(spark, data_dir),
        f"{temp_dir}/log",
        f"{temp_dir}/evidence",
    )


ZONE_MONITOR_SQL = f"""
SELECT dispositivo, run_id, label AS tipoinfraccion, frame_id,
    'imageneseventos/' || label || '_infraccion_' || strftime(captured_at, '%Y-%m-%d_%H-%M-%S') || '.jpg'
        AS imagen,
    ubicacion, zonainteres, strftime(captured_at, '%Y-%m-%d %H:%M:%S') AS fechahora
FROM ({IN_ZONE_OBJECTS_SQL}) JOIN {DISTINCT_FRAMES_SQL} USING (frame_id, dispositivo)
    JOIN camera_zones USING (dispositivo, zonainteres)
WHERE is_infraction
QUALIFY row_number() OVER (PARTITION BY dispositivo, run_id, label ORDER BY frame_number, frame_id) = 1"""


def evidence_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the image for each infraction to the evidence table and read the table back."""
    frames_df, zones_df = _read_frames_and_zones(spark, data_dir)
    return store_evidence(
        frames_df,
        zones.find_first_infractions(frames_df, zones_df),
        create_temp_folder(spark),
    )


EVIDENCE_FRAMES_SQL = f"""
SELECT frame_id, dispositivo, run_id, captured_at, infractions, png
FROM {DISTINCT_FRAMES_SQL} JOIN (
    SELECT frame_id, string_agg(tipoinfraccion, ',' ORDER BY tipoinfraccion) AS infractions
    FROM ({ZONE_MONITOR_SQL}) GROUP BY frame_id) USING (frame_id)"""


def frames_to_infractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log infractions like ``zone_monitor``, but run the detector on each resized and masked frame."""
    temp_dir = create_temp_folder(spark)
    return monitor_zone_pictures(
        *_read_frames_and_zones(spark, data_dir),
        f"{temp_dir}/log",
        f"{temp_dir}/evidence",
        markers.load_resized_detector,
    ).rows


def analyze_camera_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each frame's in-zone objects, faces and keypoints and log infractions in a single pass."""
    temp_dir = create_temp_folder(spark)
    loaders = (
        markers.load_resized_detector,
        markers.load_pose_model,
        markers.load_face_finder,
    )
    return analyze_frames(
        *_read_frames_and_zones(spark, data_dir),
        f"{temp_dir}/log",
        f"{temp_dir}/evidence",
        *loaders,
    ).rows


def visible_keypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible body keypoints of the recorded poses in frame pixel coordinates."""
    return poses.extract_visible_keypoints(_read_frames(spark, data_dir))


VISIBLE_KEYPOINTS_SQL = f"""
SELECT frame_id, person_no, keypoint_no, trunc(640 * x::DOUBLE)::INT AS pixel_x,
    trunc(640 * y::DOUBLE - 80)::INT AS pixel_y, score
FROM (
    SELECT *, pose[3 * keypoint_no + 1] AS y, pose[3 * keypoint_no + 2] AS x, pose[3 * keypoint_no + 3] AS score
    FROM (
        SELECT *, unnest(range(17))::INT AS keypoint_no
        FROM (
            SELECT frame_id, generate_subscripts(poses, 1)::INT - 1 AS person_no, unnest(poses) AS pose
            FROM {DISTINCT_FRAMES_SQL})
        WHERE len(pose) >= 51))
WHERE isfinite(x) AND isfinite(y) AND isfinite(score) AND score > 0.5"""


def skeleton_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skeleton edges of the recorded poses where both keypoints are visible."""
    return poses.extract_skeleton_edges(_read_frames(spark, data_dir))


SKELETON_EDGES_SQL = f"""
WITH points AS ({VISIBLE_KEYPOINTS_SQL})
SELECT frame_id, person_no, a.keypoint_no AS from_keypoint, b.keypoint_no AS to_keypoint,
    a.pixel_x AS from_x, a.pixel_y AS from_y, b.pixel_x AS to_x, b.pixel_y AS to_y
FROM points a JOIN points b USING (frame_id, person_no)
WHERE (a.keypoint_no, b.keypoint_no) IN {poses.SKELETON}"""


def person_poses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each detected person to the recorded pose with the most visible keypoints inside their bounding box."""
    return poses.match_poses_to_people(_read_frames(spark, data_dir))


PERSON_POSES_SQL = f"""
SELECT b.frame_id, box_no, person_no, count(keypoint_no)::INT AS keypoints_inside
FROM {integer_boxes_sql(DISTINCT_FRAMES_SQL)} b LEFT JOIN ({VISIBLE_KEYPOINTS_SQL}) k
    ON k.frame_id = b.frame_id AND pixel_x BETWEEN x_min AND x_max AND pixel_y BETWEEN y_min AND y_max
WHERE class_id = 0 GROUP BY b.frame_id, box_no, person_no
QUALIFY row_number() OVER (PARTITION BY b.frame_id, box_no ORDER BY keypoints_inside DESC, person_no) = 1"""


def face_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded faces, eyes and smiles in frame coordinates, flagged if they meet the confidence threshold."""
    return faces.extract_face_features(_read_frames(spark, data_dir))


FACE_FEATURES_SQL = f"""
WITH found AS (
    SELECT frame_id, generate_subscripts(faces, 1)::INT - 1 AS face_no, unnest(faces) AS face
    FROM {DISTINCT_FRAMES_SQL}),
parts AS (
    SELECT *, 'face' AS feature, 3.5 AS threshold, 0 AS feature_no,
        {{x: 0, y: 0, w: face.w, h: face.h, weight: face.weight}} AS part
    FROM found WHERE face IS NOT NULL
    UNION ALL SELECT *, 'eye', 1.5, generate_subscripts(face.eyes, 1) - 1, unnest(face.eyes) FROM found
    UNION ALL SELECT *, 'smile', 2.0, generate_subscripts(face.smiles, 1) - 1, unnest(face.smiles) FROM found)
SELECT frame_id, face_no, feature, feature_no::INT AS feature_no, face.x + part.x AS x, face.y + part.y AS y,
    part.w AS w, part.h AS h, part.weight AS weight,
    coalesce(part.weight >= threshold AND NOT isnan(part.weight), false) AS passes_threshold
FROM parts WHERE part IS NOT NULL"""


def mask_zone_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each frame to 640 x 480, apply its zone mask, and report the retained pixels and mean colour."""
    return preparation.mask_zone_frames(*_read_frames_and_zones(spark, data_dir)).rows


def letterbox_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letterbox each frame to 256 x 256 and return its placement and mean colour."""
    return preparation.letterbox_frames(_read_frames(spark, data_dir)).rows


def mirror_grey_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror each frame, convert it to greyscale, and return its digest and mean intensity."""
    return preparation.mirror_grey_frames(_read_frames(spark, data_dir)).rows


def face_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a greyscale crop of each recorded face."""
    return preparation.crop_faces(_read_frames(spark, data_dir)).rows


def detect_poses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect six candidate poses per frame, each with 17 scored keypoints in frame pixel coordinates."""
    return poses.extract_candidate_keypoints(
        inference.detect_poses(_read_frames(spark, data_dir), markers.load_pose_model)
    )


def detect_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect faces and their eyes and smiles in each frame, and return them in frame coordinates."""
    return faces.flatten_faces(
        inference.detect_faces(_read_frames(spark, data_dir), markers.load_face_models)
    )


def camera_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects, poses and faces in each readable frame, running all three models in a single pass."""
    loaders = (
        markers.load_resized_detector,
        markers.load_pose_model,
        markers.load_face_models,
    )
    scenes_df = inference.detect_scenes(_read_frames(spark, data_dir), *loaders).where(
        "is_readable"
    )
    return scenes_df.selectExpr(
        "frame_id",
        "dispositivo",
        "captured_at",
        "size(boxes) AS object_count",
        "size(filter(poses, pose -> try_element_at(pose, -1) > 0)) AS pose_count",
        "size(faces) AS face_count",
    )
