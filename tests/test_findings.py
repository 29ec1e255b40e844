"""Test single-pass camera frame analysis against hand-computed rows and per-model inference."""

import numpy as np

from sightmill.models import markers
from sightmill.operators import inference, poses, zones
from sightmill.plans.zone_monitor import analyze_frames
from sightmill.queries import cameras
from sightmill.schemas import CAMERA_FRAMES_SCHEMA, CAMERA_ZONES_SCHEMA, EVENTS_SCHEMA
from sightmill.sources.dataset import read_table
from sightmill.sources.events import append_new_events, read_event_log
from tests import pictures
from tests.odd_rows import ZONE_ROWS, make_camera_frame, make_event
from tests.support import assert_same_rows, table, collect_tuples


def test_synthetic_scene_produces_expected_findings_events_and_evidence(
    spark, tmp_path
):
    def load_detector():
        def detect(masked):
            assert (
                masked.shape == (480, 640, 3)
                and not masked[0, 0].any()
                and masked[240, 320].any()
            )
            return [
                (300.9, 220, 340, 260.5, 0.1, 67),
                (310, 230, 330, 250, 1, 0),
                (0, 0, 9, 9, 1, 63),
            ]

        return detect

    def load_pose_model():
        output = np.zeros((6, 56), np.float32)
        output[1, 6:12] = 0.5, 0.25, 0.9, 0.5, 0.25, 0.5
        return lambda letterboxed: output

    def load_face_detector():
        return lambda grey: [(10, 10, 40, 50, 1.0), (400, 20, 30, 30, 1.0)]

    scene_png = pictures.write_png(pictures.make_scene(64, 48, (67, 0, 0, 9, 9)))
    rows = [
        *[make_camera_frame(1, png=scene_png)] * 2,
        make_camera_frame(2, png=scene_png, dispositivo="no zone"),
        make_camera_frame(3, png=b"damaged for the test"),
    ]
    inputs = table(spark, CAMERA_FRAMES_SCHEMA, rows), table(
        spark, CAMERA_ZONES_SCHEMA, ZONE_ROWS
    )
    log_dir = str(tmp_path / "log")
    evidence_dir = str(tmp_path / "evidence")
    for _ in range(2):
        findings, unreadable = analyze_frames(
            *inputs,
            log_dir,
            evidence_dir,
            load_detector,
            load_pose_model,
            load_face_detector
        )

    common_findings = [("face", 0, 0, 400, 20, 30, 30), ("face", 1, 0, 10, 10, 40, 50)]
    common_findings += [("keypoint", 1, 2, 160, 240, None, None)]
    zone_findings = [
        (1, "object", 67, 0, 300, 220, 40, 40),
        (1, "object", 0, 0, 310, 230, 20, 20),
    ]
    assert_same_rows(
        findings,
        [
            *zone_findings,
            *((frame_id, *row) for frame_id in (1, 2) for row in common_findings),
        ],
    )
    assert [dtype for _, dtype in findings.dtypes] == ["bigint", "string", *["int"] * 6]
    assert collect_tuples(unreadable) == [(3,)]
    assert collect_tuples(read_event_log(spark, log_dir).select("tipoinfraccion")) == [
        ("celular",)
    ]
    assert collect_tuples(
        spark.read.parquet(evidence_dir).select("frame_id", "png")
    ) == [(1, scene_png)]


def test_single_pass_findings_match_per_model_inference(spark, data_dir):
    frames, polygons = (
        read_table(spark, data_dir, name) for name in ("camera_frames", "camera_zones")
    )
    findings = cameras.analyze_camera_frames(spark, data_dir)
    objects, faces, keypoints = (
        findings.where(findings.kind == kind) for kind in ("object", "face", "keypoint")
    )

    detections = inference.detect_in_zones(
        frames, polygons, markers.load_resized_detector
    )
    expected_objects = zones.find_in_zone_objects(detections, polygons)
    assert_same_rows(
        objects.selectExpr("frame_id", "x + w DIV 2", "y + h DIV 2"),
        expected_objects.select("frame_id", "center_x", "center_y"),
    )
    expected_faces = cameras.detect_faces(spark, data_dir).where("feature = 'face'")
    assert_same_rows(
        faces.select("frame_id", *"xywh"), expected_faces.select("frame_id", *"xywh")
    )
    expected_keypoints = poses.extract_visible_keypoints(
        inference.detect_poses(frames, markers.load_pose_model)
    )
    assert_same_rows(keypoints.drop("kind", "w", "h"), expected_keypoints.drop("score"))


def test_append_new_events_is_idempotent_with_nulls_and_special_characters(
    spark, tmp_path
):
    locations = (None, "", " a ", 'say "b", \\', "two\nlines", "two\r\nlines")
    events = table(
        spark, EVENTS_SCHEMA, [make_event(ubicacion=location) for location in locations]
    )
    append_new_events(events, str(tmp_path / "log"))
    initial_files = set((tmp_path / "log").iterdir())
    append_new_events(events, str(tmp_path / "log"))
    assert set((tmp_path / "log").iterdir()) == initial_files
