"""Test camera frame image processing jobs against brute-force reference implementations."""

from functools import cache

import numpy as np
import pytest

from sightmill.imaging import png
from sightmill.imaging.pixels import polygon_mask
from sightmill.models import FaceModels, markers
from sightmill.operators import faces, inference, poses, preparation
from sightmill.operators.zones import INFRACTION_KEY
from sightmill.plans.zone_monitor import monitor_zone_pictures, monitor_zones
from sightmill.queries import cameras, streams
from sightmill.schemas import CAMERA_FRAMES_SCHEMA, CAMERA_ZONES_SCHEMA, EVENTS_SCHEMA
from sightmill.sources.dataset import read_table
from sightmill.sources.events import read_event_log
from tests import pictures
from tests.odd_rows import TRAPEZOID, ZONE_ROWS, make_box_at, make_camera_frame
from tests.support import (
    assert_same_rows,
    read_records,
    table,
    collect_tuples,
    write_table,
)


def get_readable_frames(data_dir):
    rows_by_id = {
        row["frame_id"]: row for row in read_records(data_dir, "camera_frames")
    }
    return [
        (row, frame)
        for row in rows_by_id.values()
        for frame in pictures.read_frames(row["png"])[:1]
    ]


def assert_means_within_one(result, expected):
    """Assert that rows match, with a tolerance of 1 on the last three columns (the channel means)."""
    actual, expected = sorted(collect_tuples(result)), sorted(expected)
    assert [row[:-3] for row in actual] == [row[:-3] for row in expected]
    assert np.allclose(
        [row[-3:] for row in actual], [row[-3:] for row in expected], rtol=0, atol=1.0
    )


def test_mask_zone_frames(spark, data_dir):
    zones = {
        zone["dispositivo"]: zone["vertices"]
        for zone in read_records(data_dir, "camera_zones")
    }

    @cache
    def compute_mask_area_and_weights(device, height, width):
        """Return the mask area and each source pixel's weight in the mean of the resized, masked frame."""
        mask = polygon_mask(
            [(vertex["x"], vertex["y"]) for vertex in zones[device]], 640, 480
        )
        row_weights = pictures.stretch_matrix(height, 480)
        col_weights = pictures.stretch_matrix(width, 640)
        return mask.sum(), row_weights.T @ mask @ col_weights / mask.size

    expected = []
    for row, frame in get_readable_frames(data_dir):
        if row["dispositivo"] in zones:
            mask_area, weights = compute_mask_area_and_weights(
                row["dispositivo"], *frame.shape[:2]
            )
            expected.append((row["frame_id"], mask_area, *np.tensordot(weights, frame)))
    assert_means_within_one(cameras.mask_zone_frames(spark, data_dir), expected)


def test_letterbox_frames(spark, data_dir):
    expected = []
    for row, frame in get_readable_frames(data_dir):
        width, height = (
            max(1, 256 * size // max(frame.shape[:2])) for size in frame.shape[1::-1]
        )
        means = pictures.resize_bilinear(frame, width, height).sum(axis=(0, 1)) / 256**2
        expected.append(
            (
                row["frame_id"],
                width,
                height,
                (256 - width) // 2,
                (256 - height) // 2,
                *means,
            )
        )
    assert_means_within_one(cameras.letterbox_frames(spark, data_dir), expected)


def test_mirror_grey_frames(spark, data_dir):
    expected = []
    for row, frame in get_readable_frames(data_dir):
        grey = np.fliplr(pictures.grey(frame))
        expected.append(
            (
                row["frame_id"],
                *grey.shape[::-1],
                pictures.hash_frame(grey),
                float(grey.mean()),
            )
        )
    assert_same_rows(cameras.mirror_grey_frames(spark, data_dir), expected)


def test_face_crops(spark, data_dir):
    expected = []
    for row, frame in get_readable_frames(data_dir):
        height, width, _ = frame.shape
        for face_no, face in enumerate(row["faces"] or []):
            x, y, w, h = ((face or {}).get(name) for name in "xywh")
            if None not in (x, y, w, h) and min(w, h) > 0:
                row_slice = pictures.clamp_slice(
                    y * height // 480, (y + h) * height // 480, height
                )
                crop = pictures.grey(frame)[
                    row_slice,
                    pictures.clamp_slice(
                        x * width // 640, (x + w) * width // 640, width
                    ),
                ]
                expected.append(
                    (row["frame_id"], face_no, *crop.shape[::-1], crop.tobytes())
                )
    assert_same_rows(cameras.face_crops(spark, data_dir), expected)


def test_stream_camera_staging(spark, data_dir):
    class_names = {
        row["class_id"]: row["class_name"]
        for row in read_records(data_dir, "object_classes")
        if row["is_allowed"]
    }
    expected = []
    for row, frame in get_readable_frames(data_dir):
        source = ("camera", "live_camera", row["frame_number"])
        capture_date = f"{row['captured_at']:%Y-%m-%d}"
        expected += pictures.staged_rows(
            frame, class_names, source, row["frame_number"] / 30, capture_date
        )
    assert_same_rows(streams.stream_camera_staging(spark, data_dir), expected)


def test_every_readable_frame_has_six_poses_with_seventeen_keypoints(spark, data_dir):
    expected = [
        (row["frame_id"], person_no, 17)
        for row, _ in get_readable_frames(data_dir)
        for person_no in range(6)
    ]
    actual = cameras.detect_poses(spark, data_dir).selectExpr(
        "frame_id", "person_no", "size(keypoints)"
    )
    assert_same_rows(actual, expected)


def test_detected_eyes_and_smiles_are_inside_face_box(spark, sample_dir):
    detections = cameras.detect_faces(spark, sample_dir).collect()
    faces_by_key = {
        (row.frame_id, row.face_no): row for row in detections if row.feature == "face"
    }
    assert {row.feature for row in detections} == {"face", "eye", "smile"}
    for box in detections:
        face = faces_by_key[box.frame_id, box.face_no]
        assert 0 <= face.x <= box.x < box.x + box.w <= face.x + face.w <= 640
        assert 0 <= face.y <= box.y < box.y + box.h <= face.y + face.h <= 480


def test_detected_infractions_approximately_match_device_records(spark, sample_dir):
    detected, recorded = (
        set(collect_tuples(query(spark, sample_dir).select(*INFRACTION_KEY)))
        for query in (cameras.frames_to_infractions, cameras.zone_monitor)
    )
    assert len(detected & recorded) >= 0.8 * len(detected | recorded)


def test_marker_models_are_pixel_accurate():
    for x in range(300, 304):
        frame = pictures.make_scene(640, 480, (0, x, x, x + 3, x + 5))[:, :, ::-1]
        assert [box[:4] for box in markers.load_resized_detector()(frame)] == [
            (x, x, x + 3, x + 5)
        ]
        assert markers.load_pose_model()(frame[:, :480])[
            0, 51:55
        ] * 480 == pytest.approx([x, x, x + 5, x + 3])
        assert [
            face[:4] for face in markers.load_face_models().face(pictures.grey(frame))
        ] == [(x, x, 3, 3)]


def test_single_pass_inference_matches_per_model_inference(spark, odd_dir):
    frames = read_table(spark, odd_dir, "camera_frames")
    loaders = (
        markers.load_resized_detector,
        markers.load_pose_model,
        markers.load_face_models,
    )
    scenes = inference.detect_scenes(frames, *loaders)
    assert_same_rows(
        scenes.select("frame_id", "is_readable", "poses"),
        inference.detect_poses(frames, loaders[1]),
    )
    assert_same_rows(
        scenes.select("frame_id", "is_readable", "faces"),
        inference.detect_faces(frames, loaders[2]),
    )


def test_camera_scenes_counts_objects_people_and_faces(spark, tmp_path):
    rows = [make_frame_with_objects(1, (0, 4, 8, 20, 44), (67, 30, 8, 40, 20))] * 2 + [
        make_frame_with_objects(2),
        make_camera_frame(3, png=None),
    ]
    scenes = cameras.camera_scenes(
        spark, write_table(tmp_path, "camera_frames", CAMERA_FRAMES_SCHEMA, rows)
    )
    assert_same_rows(
        scenes.drop("dispositivo", "captured_at"), [(1, 2, 1, 2), (2, 0, 0, 0)]
    )


@pytest.fixture
def zones(spark):
    return table(spark, CAMERA_ZONES_SCHEMA, ZONE_ROWS)


def make_frame_with_objects(frame_id, *objects, **overrides):
    return make_camera_frame(
        frame_id,
        png=pictures.write_png(pictures.make_scene(64, 48, *objects)),
        **overrides,
    )


def test_prepared_frames_include_pixels_when_requested(spark, zones):
    frames = table(
        spark,
        CAMERA_FRAMES_SCHEMA,
        [
            make_frame_with_objects(1),
            make_frame_with_objects(1),
            make_camera_frame(2, png=b"damaged for the test"),
        ],
    )
    background = pictures.make_scene(1, 1)[0, 0, ::-1]

    masked, unreadable = preparation.mask_zone_frames(frames, zones, pixels=True)
    expected = polygon_mask(TRAPEZOID, 640, 480)[:, :, None] * background
    assert collect_tuples(masked.select("pixels")) == [(expected.tobytes(),)]
    assert collect_tuples(unreadable) == [(2,)]

    letterboxed = np.zeros((256, 256, 3), np.uint8)
    letterboxed[32:224] = background
    assert (
        preparation.letterbox_frames(frames, pixels=True).rows.first().pixels
        == letterboxed.tobytes()
    )
    assert preparation.mirror_grey_frames(
        frames, pixels=True
    ).rows.first().pixels == bytes([78]) * (64 * 48)


def test_keypoints_are_inside_person_box_in_frame_coordinates(spark):
    frames = table(
        spark, CAMERA_FRAMES_SCHEMA, [make_frame_with_objects(1, (0, 10, 8, 26, 44))]
    )
    keypoints = poses.extract_visible_keypoints(
        inference.detect_poses(frames, markers.load_pose_model)
    ).collect()
    assert len(keypoints) == 17
    assert all(
        100 <= point.pixel_x <= 260 and 80 <= point.pixel_y <= 440
        for point in keypoints
    )


def test_facial_features_use_frame_coordinates_when_face_is_partly_out_of_bounds(spark):
    def load_models():
        return FaceModels(
            face=lambda grey: [(-20, 100, 60, 50, grey.shape[1] / 100)],
            eye=lambda face: [(5, 6, *face.shape[::-1], 1.0)],
            smile=lambda face: [],
        )

    actual = faces.flatten_faces(
        inference.detect_faces(
            table(spark, CAMERA_FRAMES_SCHEMA, [make_frame_with_objects(1)]),
            load_models,
        )
    )
    face = (1, 0, "face", 0, -20, 100, 60, 50, 6.4, True)
    eye = (1, 0, "eye", 0, 5, 106, 40, 50, 1.0, False)
    assert_same_rows(actual, [face, eye])


def test_infractions_are_detected_only_from_pixels_inside_zone(spark, zones, tmp_path):
    phone = (67, 28, 24, 36, 32)
    laptop_outside = (63, 1, 1, 9, 9)
    rows = [
        make_frame_with_objects(1, laptop_outside, (0, 20, 20, 28, 40)),
        make_camera_frame(2, make_box_at(320, 240, 41), png=None),
        make_frame_with_objects(3, phone, laptop_outside),
        make_frame_with_objects(4, phone),
        make_frame_with_objects(5, phone, dispositivo="no zone"),
    ]
    log_dir = str(tmp_path / "log")
    evidence_dir = str(tmp_path / "evidence")
    infractions, unreadable = monitor_zone_pictures(
        table(spark, CAMERA_FRAMES_SCHEMA, rows),
        zones,
        log_dir,
        evidence_dir,
        markers.load_resized_detector,
    )
    assert collect_tuples(infractions.select("tipoinfraccion", "frame_id")) == [
        ("celular", 3)
    ]
    assert collect_tuples(unreadable) == [(2,)]
    assert collect_tuples(
        spark.read.parquet(evidence_dir).select("frame_id", "png")
    ) == [(3, rows[2]["png"])]


def test_tiny_objects_are_flagged_inside_zone_and_ignored_outside(spark, tmp_path):
    positions = [(x, y) for x in range(3, 630, 53) for y in range(3, 470, 61)]
    corner_offsets = [(0, 0), (0, 5), (5, 0), (5, 5)]
    in_zone = {
        (x, y): {
            pictures.is_in_polygon(x + dx, y + dy, TRAPEZOID)
            for dx, dy in corner_offsets
        }
        for x, y in positions
    }
    rows = [
        make_camera_frame(
            run_id,
            run_id=run_id,
            png=png.encode(
                pictures.make_scene(640, 480, (67, x, y, x + 5, y + 5))[:, :, ::-1]
            ),
        )
        for run_id, (x, y) in enumerate(positions)
        if len(in_zone[x, y]) == 1
    ]
    write_table(tmp_path, "camera_zones", CAMERA_ZONES_SCHEMA, ZONE_ROWS)
    infractions = cameras.frames_to_infractions(
        spark, write_table(tmp_path, "camera_frames", CAMERA_FRAMES_SCHEMA, rows)
    )
    assert sorted(row.run_id for row in infractions.collect()) == [
        run_id for run_id, pos in enumerate(positions) if all(in_zone[pos])
    ]


def test_event_log_is_created_with_header_then_appended_to(spark, zones, tmp_path):
    log_dir = tmp_path / "log"
    evidence_dir = str(tmp_path / "evidence")
    monitor_zones(
        table(spark, CAMERA_FRAMES_SCHEMA, [make_camera_frame(1)]),
        zones,
        str(log_dir),
        evidence_dir,
    )
    assert [path.read_text() for path in log_dir.glob("*.csv")] == [
        ",".join(EVENTS_SCHEMA) + "\n"
    ]

    frames = table(
        spark,
        CAMERA_FRAMES_SCHEMA,
        [make_camera_frame(2, make_box_at(320, 240, 67), make_box_at(320, 240, 63))],
    )
    events = monitor_zones(frames, zones, str(log_dir), evidence_dir)
    assert_same_rows(read_event_log(spark, str(log_dir)), events.select(*EVENTS_SCHEMA))
    monitor_zones(frames, zones, str(log_dir), evidence_dir)
    assert collect_tuples(
        spark.read.parquet(evidence_dir).select("frame_id", "infractions")
    ) == [(2, "celular,laptop")]
