"""Test the NumPy imaging helpers against per-pixel reference implementations."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from sightmill.imaging import drawing, pixels, png
from sightmill.imaging.decoders import read_until_corrupt
from tests import pictures

DIMENSION_STRATEGY = st.integers(1, 9)
FRAME_STRATEGY = arrays(
    np.uint8, st.tuples(DIMENSION_STRATEGY, DIMENSION_STRATEGY, st.just(3))
)
POINT_STRATEGY = st.tuples(st.integers(-6, 18), st.integers(-6, 14))
VALID_PNG = pictures.write_png(pictures.make_scene(4, 3))


@given(
    arrays(
        np.uint8, st.tuples(DIMENSION_STRATEGY, DIMENSION_STRATEGY, st.integers(1, 4))
    ),
    st.lists(st.integers(0, 4), min_size=1),
)
def test_decode_handles_any_filter_combination(image, filters):
    expected = image[:, :, [2, 1, 0] if image.shape[2] > 2 else [0, 0, 0]]
    assert np.array_equal(png.decode(pictures.write_png(image, filters)), expected)


def test_decode_handles_tall_images_across_row_bands():
    image = np.random.default_rng(1).integers(0, 256, (1100, 3, 3), np.uint8)
    assert np.array_equal(
        png.decode(pictures.write_png(image, (4, 3, 2))), image[:, :, ::-1]
    )


@given(FRAME_STRATEGY)
def test_encoding_is_lossless(frame):
    assert np.array_equal(pictures.read_frames(png.encode(frame))[0], frame)


def test_decode_rejects_truncation_or_bit_flip_at_any_offset():
    for offset in range(len(VALID_PNG)):
        for corrupt_png in (
            VALID_PNG[:offset],
            VALID_PNG[:offset]
            + bytes([VALID_PNG[offset] ^ 1])
            + VALID_PNG[offset + 1 :],
        ):
            with pytest.raises(ValueError):
                png.decode(corrupt_png)


# Synthetic pixel data that is invalid even though every checksum passes.
@pytest.mark.parametrize(
    "packed",
    [
        b"not zlib",
        zlib.compress(b"\0\0"),
        zlib.compress(b"\0" * 99),
        zlib.compress(b"\5abc"),
        b"",
    ],
)
def test_decode_rejects_invalid_pixel_data(packed):
    with pytest.raises(ValueError):
        png.decode(pictures.build_png_container(1, 1, 2, packed))


def test_video_read_stops_at_first_corrupt_frame():
    assert list(
        read_until_corrupt(png.split, VALID_PNG * 2 + VALID_PNG[:30] + VALID_PNG)
    ) == [VALID_PNG, VALID_PNG]


def test_decoder_import_error_is_not_treated_as_corrupt_data():
    def decode(data):
        raise ImportError("no codec")

    with pytest.raises(ImportError):
        list(read_until_corrupt(decode, VALID_PNG))


@given(FRAME_STRATEGY, st.integers(1, 40), st.integers(1, 40))
def test_resize_approximates_exact_bilinear_interpolation(frame, width, height):
    assert (
        np.abs(
            pixels.resize(frame, width, height)
            - pictures.resize_bilinear(frame, width, height)
        ).max()
        <= 2
    )


@pytest.mark.parametrize("size", [(640, 480), (32, 24), (256, 144)])
def test_resize_does_not_bias_mean(size):
    frame = np.random.default_rng(2).integers(0, 256, (48, 64, 3), np.uint8)
    assert (
        abs(
            pixels.resize(frame, *size).mean()
            - pictures.resize_bilinear(frame, *size).mean()
        )
        < 0.1
    )


@given(st.lists(POINT_STRATEGY, min_size=3, max_size=7))
def test_polygon_mask_matches_point_in_polygon_reference(vertices):
    expected = [
        [pictures.is_in_polygon(x, y, vertices) for x in range(12)] for y in range(9)
    ]
    assert pixels.polygon_mask(vertices, 12, 9).tolist() == expected


@given(FRAME_STRATEGY, POINT_STRATEGY, POINT_STRATEGY)
def test_box_color_is_floored_mean_of_clamped_box(frame, top_left, bottom_right):
    *channel_means, color_name = pictures.mean_color(frame, *top_left, *bottom_right)
    assert pixels.mean_box_color(frame, (*top_left, *bottom_right)) == (
        None if color_name == "unknown" else tuple(channel_means)
    )


def test_draw_box_draws_outline_with_label_above():
    frame = np.zeros((60, 80, 3), np.uint8)
    drawing.draw_box(frame, (10, 20, 50, 40), (0, 255, 0), "cup 0.50")
    assert frame[[20, 39], 10:50, 1].all() and frame[20:40, [10, 49], 1].all()
    assert not frame[21:39, 11:49].any() and not frame[40:].any()
    assert (frame[13:20] == drawing.TEXT_COLOR).all(axis=2).any()


@given(FRAME_STRATEGY, POINT_STRATEGY, POINT_STRATEGY, st.text(max_size=12))
def test_draw_box_handles_any_frame_box_and_label(frame, top_left, bottom_right, label):
    drawing.draw_box(frame, (*top_left, *bottom_right), (-1, 2, 300), label)
    assert (frame == (0, 2, 255)).all(axis=2).any()
