"""Test that per-frame processing uses bounded memory and exactly matches naive reference implementations."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from sightmill.imaging import pixels
from sightmill.models import markers
from sightmill.operators import inference, preparation
from sightmill.schemas import CAMERA_ZONES_SCHEMA
from tests import pictures
from tests.odd_rows import TRAPEZOID, ZONE_ROWS
from tests.support import table

RESIZED_FRAME_BYTES = 640 * 480 * 3
SCENE = np.ascontiguousarray(
    pictures.make_scene(64, 48, (0, 4, 8, 20, 44), (67, 28, 24, 36, 32))[:, :, ::-1]
)
COLORS = np.array(
    [(0, 9, 1), (160, 9, 1), (0, 8, 1), (67, 9, 255), (0, 9, 2)], np.uint8
)
SHAPE_STRATEGY = st.tuples(st.integers(1, 12), st.integers(1, 12))


def measure_peak_bytes(step, *arguments):
    """Return the peak bytes that ``step`` allocates for one frame, after a warm-up call with the same input."""
    step(*arguments)
    tracemalloc.start()
    try:
        step(*arguments)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def loaded_step(frames, outputs, load_step, *arguments, **options):
    return load_step()


def test_scene_detection_peak_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(inference, "map_camera_frames", loaded_step)
    loaders = (
        markers.load_resized_detector,
        markers.load_pose_model,
        markers.load_face_models,
    )
    assert (
        measure_peak_bytes(inference.detect_scenes(None, *loaders), SCENE)
        < 4 * RESIZED_FRAME_BYTES
    )


def test_zone_masking_and_detection_use_planar_layout_and_bounded_memory(
    spark, monkeypatch
):
    def detect(masked):
        assert masked[:, :, 0].flags.c_contiguous
        return markers.load_resized_detector()(masked)

    for module in (inference, preparation):
        monkeypatch.setattr(module, "map_camera_frames", loaded_step)
    zones = table(spark, CAMERA_ZONES_SCHEMA, ZONE_ROWS)
    vertices = [{"x": x, "y": y} for x, y in TRAPEZOID]
    loaders = (lambda: detect), markers.load_pose_model, markers.load_face_finder
    analyze = inference.detect_zone_scenes(None, zones, *loaders)
    monitor = preparation.map_masked_frames(None, zones, {}, lambda: detect)
    for step in (analyze, monitor):
        assert measure_peak_bytes(step, SCENE, vertices) < 4 * RESIZED_FRAME_BYTES


def test_detector_mutating_its_input_does_not_affect_poses_or_faces(monkeypatch):
    def zero_out_frame(frame):
        frame[:] = 0
        return []

    monkeypatch.setattr(inference, "map_camera_frames", loaded_step)
    actual, expected = (
        inference.detect_scenes(
            None, load_detector, markers.load_pose_model, markers.load_face_models
        )(SCENE)
        for load_detector in (lambda: zero_out_frame, markers.load_resized_detector)
    )
    assert np.array_equal(actual[1], expected[1]) and actual[2] == expected[2] != []


def interpolate_rows(rows, target_size):
    centres = np.clip(
        (np.arange(target_size) + 0.5) * (len(rows) / target_size) - 0.5,
        0,
        len(rows) - 1,
    )
    upper = centres.astype(int)
    lower = np.minimum(upper + 1, len(rows) - 1)
    weight = np.rint((centres - upper) * 256).astype(int)[:, None]
    return (
        rows[upper] * (256 - weight)
        + rows[lower] * weight
        + 127
        + np.arange(rows.shape[1]) % 2
    ) // 256


@pytest.mark.parametrize(
    "width, height",
    [(1, 1), (64, 48), (80, 45), (67, 41), (320, 240), (640, 480), (1280, 720)],
)
def test_reused_resizer_matches_fixed_point_interpolation(width, height):
    resize = pixels.make_resizer()
    frames = np.random.default_rng(3).integers(0, 256, (2, height, width, 3), np.uint8)
    for new_width, new_height in ((640, 480), (256, 192)):
        for frame, resized in zip(
            frames, [resize(frame, new_width, new_height) for frame in frames]
        ):
            columns = interpolate_rows(
                frame.transpose(1, 2, 0).reshape(width, -1), new_width
            )
            expected = interpolate_rows(columns.reshape(-1, height).T, new_height)
            assert np.array_equal(resized, expected.reshape(new_height, new_width, 3))


def test_greyscale_conversion_is_exact_for_all_colors():
    green, red = np.indices((256, 256))
    for blue in range(256):
        frame = np.dstack([np.full_like(red, blue), green, red]).astype(np.uint8)
        assert np.array_equal(
            pixels.to_grey(frame), (299 * red + 587 * green + 114 * blue + 500) // 1000
        )


@given(
    arrays(int, SHAPE_STRATEGY, elements=st.integers(0, len(COLORS) - 1)),
    st.integers(1, 3),
)
def test_marker_detector_finds_all_single_color_cross_patterns(tiles, tile_size):
    frame = COLORS[tiles.repeat(tile_size, axis=0).repeat(tile_size, axis=1)]
    coords_by_class = {}
    for y in range(1, len(frame) - 1):
        for x in range(1, frame.shape[1] - 1):
            cross = [(y, x), (y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)]
            if frame[y, x, 2] % 2 and len({frame[pos].tobytes() for pos in cross}) == 1:
                coords_by_class.setdefault(int(frame[y, x, 0]) % 80, set()).update(
                    cross
                )
    expected = []
    for class_id, coords in sorted(coords_by_class.items()):
        (y1, x1), (y2, x2) = (
            np.min(list(coords), axis=0),
            np.max(list(coords), axis=0) + 1,
        )
        expected.append(
            (x1, y1, x2, y2, len(coords) / ((x2 - x1) * (y2 - y1)), class_id)
        )
    assert list(markers.load_resized_detector()(frame)) == expected


@given(
    arrays(np.uint8, SHAPE_STRATEGY, fill=st.nothing()), st.sampled_from([2, 3, 8, 255])
)
def test_most_common_grey_level_breaks_ties_by_darkest(noise, num_levels):
    assert (
        markers._most_common_grey_level(noise % num_levels)
        == np.bincount(noise.ravel() % num_levels).argmax()
    )
