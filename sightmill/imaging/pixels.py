"""Resize, pad, mask, crop and measure a single frame.

Frames are always indexed as height x width x channel. Resized frames use a planar memory layout, since NumPy is
several times faster on contiguous planes than on interleaved channels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import product

import numpy as np

Resizer = Callable[[np.ndarray, int, int], np.ndarray]

# BGR weights for greyscale conversion. The exact weighted sum is a multiple of 0.001 and the float32 error is far
# below 0.0005, so adding an extra 0.0005 makes the rounding match integer arithmetic exactly.
_GREY_WEIGHTS = np.array([0.114, 0.587, 0.299], np.float32)
_GREY_ROUNDING = np.float32(0.5005)

# Process data in strips small enough to fit the CPU cache but large enough to amortize NumPy call overhead.
_STRIP_SIZE = 120_000
_MIN_STRIP_SIZE = 4_000


def _interpolation_weights(size: int, new_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source index at or before each output pixel's centre, and the next source pixel's weight out of 256.

    Source indices are offset by 1 to account for the replicated border.
    """
    centres = (np.arange(new_size) + 0.5) * (size / new_size) - 0.5
    indices = np.floor(centres)
    return indices.astype(np.intp) + 1, np.rint((centres - indices) * 256).astype(
        np.uint16
    )


def _plan_strips(size: int, new_size: int, values_per_line: int) -> list[tuple]:
    """Group output lines into strips of (output slice, source lines, weights of the next source lines).

    If the sizes have a common divisor, the weights are periodic. Lines with the same weight then form a strip, computed
    as a slice times a scalar. With a period of 256 or more, a weight can fall on a tie and be rounded either way.
    """
    indices, weights = _interpolation_weights(size, new_size)
    num_periods = math.gcd(size, new_size)
    lines_per_strip = max(1, _STRIP_SIZE // values_per_line)
    period = new_size // num_periods
    step = size // num_periods
    if period >= 256 or num_periods * values_per_line < _MIN_STRIP_SIZE:
        dst_slices = (
            slice(start, start + lines_per_strip)
            for start in range(0, new_size, lines_per_strip)
        )
        return [
            (dst_slice, indices[dst_slice], weights[dst_slice, None, None])
            for dst_slice in dst_slices
        ]
    strips = []
    for start, phase in product(
        range(0, new_size, lines_per_strip * period), range(period)
    ):
        dst_slice = slice(start + phase, start + lines_per_strip * period, period)
        strips.append(
            (
                dst_slice,
                slice(indices[dst_slice][0], indices[dst_slice][-1] + 1, step),
                weights[dst_slice][0],
            )
        )
    return strips


def _make_interpolator(
    size: int, new_size: int, positions: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], None]:
    """Return a function that interpolates ``size`` uint8 lines into ``new_size`` lines, in 8.8 fixed point.

    ``positions`` holds the index of each value within a line. Ties round down at even positions and up at odd ones,
    so that rounding does not brighten the image.
    """
    strips = _plan_strips(size, new_size, positions.size)
    bias = (127 + positions % 2).astype(np.uint16, order="C")
    shape = len(range(new_size)[strips[0][0]]), *positions.shape
    # A view offset by one byte has the integer part of each sum in its low byte, which avoids a bit-shift pass.
    buffer = np.zeros(2 * math.prod(shape) + 1, np.uint8)
    sums, integer_parts = (
        part.view("<u2").reshape(shape) for part in (buffer[:-1], buffer[1:])
    )

    def interpolate(src: np.ndarray, dst: np.ndarray) -> None:
        padded = np.empty((size + 2, *positions.shape), np.uint16)
        padded[0], padded[1:-1], padded[-1] = src[0], src, src[-1]
        slopes = padded[1:] - padded[:-1]
        padded <<= 8
        padded += bias
        for dst_slice, src_index, weight in strips:
            strip = dst[dst_slice]
            total = np.multiply(slopes[src_index], weight, out=sums[: len(strip)])
            total += padded[src_index]
            strip[:] = integer_parts[: len(strip)]

    return interpolate


def make_resizer() -> Resizer:
    """Return a ``resize`` function for reuse within a task. It caches the weights for recently used sizes."""

    @lru_cache(maxsize=32)
    def get_interpolators(
        height: int, width: int, channels: int, new_width: int, new_height: int
    ) -> tuple[Callable, Callable]:
        interp_x = _make_interpolator(
            width, new_width, np.arange(channels * height).reshape(channels, height).T
        )
        return interp_x, _make_interpolator(
            height,
            new_height,
            np.arange(new_width * channels).reshape(new_width, channels).T,
        )

    def resize_frame(frame: np.ndarray, width: int, height: int) -> np.ndarray:
        source = np.atleast_3d(frame)
        planes = np.empty((source.shape[2], height, width), np.uint8)
        if source.shape[:2] == (height, width):
            planes[:] = source.transpose(2, 0, 1)
        else:
            interp_x, interp_y = get_interpolators(*source.shape, width, height)
            rows = np.empty((len(source), len(planes), width), np.uint8)
            interp_x(source.transpose(1, 0, 2), rows.transpose(2, 0, 1))
            interp_y(rows, planes.transpose(1, 0, 2))
        return planes.transpose(1, 2, 0) if frame.ndim == 3 else planes[0]

    return resize_frame


def resize(frame: np.ndarray, width: int, height: int) -> np.ndarray:
    """Return a resized copy using bilinear interpolation, with aligned pixel centres and replicated borders."""
    return make_resizer()(frame, width, height)


def resize_into(
    frame: np.ndarray, canvas: np.ndarray, resize: Resizer = resize
) -> np.ndarray:
    """Resize the frame to fill a canvas, or a slice of one, writing to it in place."""
    resized = (
        frame
        if frame.shape == canvas.shape
        else resize(frame, canvas.shape[1], len(canvas))
    )
    for target, plane in zip(
        np.atleast_3d(canvas).T, np.atleast_3d(resized).T, strict=True
    ):
        target[:] = plane
    return canvas


def letterbox(
    frame: np.ndarray, side: int, resize: Resizer = resize
) -> tuple[np.ndarray, tuple[int, int, int, int]]:
    """The frame centred in a black square without distortion, and its width, height, left and top there."""
    longest = max(frame.shape[:2])
    height, width = (max(1, side * size // longest) for size in frame.shape[:2])
    left = (side - width) // 2
    top = (side - height) // 2
    square = np.zeros((3, side, side), np.uint8).transpose(1, 2, 0)
    resize_into(frame, square[top : top + height, left : left + width], resize)
    return square, (width, height, left, top)


def to_grey(frame: np.ndarray) -> np.ndarray:
    planes = frame.transpose(2, 0, 1).reshape(3, -1)
    pixels_per_strip = _STRIP_SIZE // 3
    grey = np.empty(planes.shape[1], np.uint8)
    for start in range(0, len(grey), pixels_per_strip):
        strip = slice(start, start + pixels_per_strip)
        luma = _GREY_WEIGHTS @ planes[:, strip].astype(np.float32, order="C")
        luma += _GREY_ROUNDING
        grey[strip] = luma
    return grey.reshape(frame.shape[:2])


def pixel_bytes(frame: np.ndarray) -> bytes:
    """Return interleaved BGR bytes in row-major order. Plain ``tobytes`` is much slower on a resized frame."""
    return np.stack(tuple(frame.transpose(2, 0, 1)), axis=2).tobytes()


def crop(
    frame: np.ndarray, x_min: int, y_min: int, x_max: int, y_max: int
) -> np.ndarray:
    """Crop to a box clamped to the frame bounds, with a minimum width and height of one pixel."""
    left = min(max(x_min, 0), frame.shape[1] - 1)
    top = min(max(y_min, 0), frame.shape[0] - 1)
    return frame[top : max(top + 1, y_max), left : max(left + 1, x_max)]


def channel_means(frame: np.ndarray) -> list[float]:
    """Return the mean of each channel in BGR order."""
    height, width, _ = frame.shape
    return (
        frame.sum(axis=0, dtype=np.uint32).sum(axis=0, dtype=np.uint64)
        / (height * width)
    ).tolist()


def mean_box_color(
    frame: np.ndarray, corners: Sequence[float]
) -> tuple[int, int, int] | None:
    """Return a box's mean RGB colour, rounded down, or None if it has no area after truncating its coordinates."""
    x_min, y_min, x_max, y_max = map(int, corners)
    if x_min >= x_max or y_min >= y_max:
        return None
    blue, green, red = channel_means(crop(frame, x_min, y_min, x_max, y_max))
    return int(red), int(green), int(blue)


def polygon_mask(
    vertices: Sequence[tuple[int, int]], width: int, height: int
) -> np.ndarray:
    """Return a boolean mask of the pixels inside a polygon (even-odd rule) or on its boundary."""
    crossings = np.zeros((height, width + 1), bool)
    boundary = np.zeros((height, width), bool)
    for edge in zip(vertices, [*vertices[1:], vertices[0]]):
        (top, top_x), (bottom, bottom_x) = sorted((y, x) for x, y in edge)
        rows = np.arange(max(top, 0), min(bottom, height - 1) + 1)
        if top == bottom:
            boundary[rows, max(top_x, 0) : max(bottom_x + 1, 0)] = True
            continue
        offset_x, remainder = np.divmod((rows - top) * (bottom_x - top_x), bottom - top)
        x = top_x + offset_x
        on_edge = (remainder == 0) & (x >= 0) & (x < width)
        boundary[rows[on_edge], x[on_edge]] = True
        crossings[rows, np.clip(x + 1, 0, width)] ^= rows < bottom
    return np.logical_xor.accumulate(crossings, axis=1)[:, :width] | boundary
