"""Slow, per-pixel reference implementations used to independently verify the library's image operations."""

from __future__ import annotations

import hashlib
import math
import struct
import zlib
from collections.abc import Sequence
from fractions import Fraction
from functools import cache

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS_BY_COLOR_TYPE = {0: 1, 2: 3, 4: 2, 6: 4}


def _predict(filter_type: int, left: int, up: int, upper_left: int) -> int:
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda neighbour: abs(left + up - upper_left - neighbour),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def chunk(chunk_type: bytes, payload: bytes) -> bytes:
    return (
        struct.pack(">I", len(payload))
        + chunk_type
        + payload
        + struct.pack(">I", zlib.crc32(chunk_type + payload))
    )


def build_png_container(
    width: int, height: int, color_type: int, compressed: bytes
) -> bytes:
    """Build a PNG file with the compressed scanlines split across two IDAT chunks after a tEXt chunk."""
    header = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    parts = [
        (b"IHDR", header),
        (b"tEXt", b"note\0IEND"),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
        (b"IEND", b""),
    ]
    return PNG_SIGNATURE + b"".join(chunk(*part) for part in parts)


def write_png(pixels: np.ndarray, filters: Sequence[int] = (0,)) -> bytes:
    """Encode a (height, width, 1-4 channels) array in PNG channel order, cycling through the scanline filters."""
    height, width, channels = pixels.shape
    raw = bytearray()
    prev_row = [0] * ((width + 1) * channels)
    for y in range(height):
        filter_type = filters[y % len(filters)]
        row = [0] * channels + pixels[y].ravel().tolist()
        raw.append(filter_type)
        for i in range(channels, len(row)):
            raw.append(
                (
                    row[i]
                    - _predict(
                        filter_type,
                        row[i - channels],
                        prev_row[i],
                        prev_row[i - channels],
                    )
                )
                % 256
            )
        prev_row = row
    color_type = {
        count: type_code for type_code, count in CHANNELS_BY_COLOR_TYPE.items()
    }[channels]
    return build_png_container(width, height, color_type, zlib.compress(raw))


@cache
def _read_png(data: bytes) -> np.ndarray:
    offset, compressed = 8, b""
    while offset < len(data):
        length = int.from_bytes(data[offset : offset + 4])
        type_code = data[offset + 4 : offset + 8]
        payload = data[offset + 8 : offset + 8 + length]
        assert data[offset : offset + length + 12] == chunk(type_code, payload)
        compressed += payload if type_code == b"IDAT" else b""
        offset += length + 12
    width, height, _, color_type = struct.unpack(">IIBB", data[16:26])
    channels = CHANNELS_BY_COLOR_TYPE[color_type]
    raw = zlib.decompress(compressed)
    assert len(raw) == height * (1 + width * channels)
    values = iter(raw)
    rows = [[0] * ((width + 1) * channels)]
    for _ in range(height):
        type_code = next(values)
        row = [0] * channels
        prev_row = rows[-1]
        for offset in range(width * channels):
            row.append(
                (
                    next(values)
                    + _predict(
                        type_code,
                        row[offset],
                        prev_row[offset + channels],
                        prev_row[offset],
                    )
                )
                % 256
            )
        rows.append(row)
    pixels = np.array(rows, np.uint8).reshape(height + 1, width + 1, channels)[1:, 1:]
    return pixels[:, :, [2, 1, 0] if channels > 2 else [0, 0, 0]]


def read_frames(data: bytes | None) -> list[np.ndarray]:
    """Decode concatenated PNG files into BGR frames, stopping at the first corrupt file."""
    frames, end_chunk = [], chunk(b"IEND", b"")
    for segment in (data or b"").split(end_chunk)[:-1]:
        try:
            assert segment.startswith(PNG_SIGNATURE)
            frames.append(_read_png(segment + end_chunk))
        except (AssertionError, IndexError, zlib.error):
            break
    return frames


def make_scene(
    width: int, height: int, *objects: tuple[int, int, int, int, int]
) -> np.ndarray:
    """Build an RGB image with each (class_id, x1, y1, x2, y2) box filled with its class's marker color."""
    image = np.full((height, width, 3), (40, 90, 120), np.uint8)
    for class_id, x1, y1, x2, y2 in objects:
        image[y1:y2, x1:x2] = (201, 3 * class_id, class_id)
    return image


def hash_frame(frame: np.ndarray) -> str:
    return hashlib.md5(frame.tobytes()).hexdigest()


def find_marker_boxes(frame: np.ndarray) -> list[tuple]:
    """Return (class_id, x1, y1, x2, y2, score) for each class with marker pixels in the frame."""
    points_by_class = {}
    for y, row in enumerate(frame.tolist()):
        for x, (blue, _, red) in enumerate(row):
            if red % 2:
                points_by_class.setdefault(blue % 80, []).append((x, y))
    boxes = []
    for class_id, points in sorted(points_by_class.items()):
        xs, ys = zip(*points)
        x1 = min(xs)
        y1 = min(ys)
        x2 = max(xs) + 1
        y2 = max(ys) + 1
        boxes.append(
            (
                class_id,
                x1,
                y1,
                x2,
                y2,
                float(np.float32(len(points) / ((x2 - x1) * (y2 - y1)))),
            )
        )
    return boxes


def clamp_slice(start: int, stop: int, size: int) -> slice:
    start = sorted((0, start, size - 1))[1]
    return slice(start, sorted((start + 1, stop, size))[1])


def classify_color(red: int, green: int, blue: int) -> str:
    (low, low_name), (middle, _), (high, high_name) = sorted(
        [(red, "red"), (green, "green"), (blue, "blue")]
    )
    if high - low < 30:
        return "black" if high < 50 else "white" if high > 200 else "gray"
    if high > 150 and high != middle:
        return high_name
    if middle > 150 and low < 100:
        return {"blue": "yellow", "green": "magenta", "red": "cyan"}[low_name]
    return "mixed"


def mean_color(
    frame: np.ndarray, x1: int, y1: int, x2: int, y2: int
) -> tuple[int, int, int, str]:
    if x1 >= x2 or y1 >= y2:
        return 0, 0, 0, "unknown"
    pixels = (
        frame[clamp_slice(y1, y2, frame.shape[0]), clamp_slice(x1, x2, frame.shape[1])]
        .reshape(-1, 3)
        .tolist()
    )
    blue, green, red = (sum(channel) // len(pixels) for channel in zip(*pixels))
    return red, green, blue, classify_color(red, green, blue)


def staged_rows(
    frame: np.ndarray,
    class_names: dict,
    source: tuple[str, str, int],
    timestamp_sec: float | None,
    ingestion_date: str,
) -> list:
    """Build a frame's staging rows for the classes in ``class_names``; ``source`` is (type, ID, frame number)."""
    rows, (height, width, _) = [], frame.shape
    for class_id, x1, y1, x2, y2, score in find_marker_boxes(frame):
        if class_id in class_names:
            x = (x1 + x2) // 2
            y = (y1 + y2) // 2
            area = (x2 - x1) * (y2 - y1)
            grid_row = ("top", "middle", "bottom")[
                (y / height >= 0.33) + (y / height >= 0.67)
            ]
            grid_column = ("left", "center", "right")[
                (x / width >= 0.33) + (x / width >= 0.67)
            ]
            *rgb, color_name = mean_color(frame, x1, y1, x2, y2)
            id_fields = (
                f"{source[1]}_{source[2]}",
                *source,
                class_id,
                class_names[class_id],
            )
            confidence = math.ceil(np.float32(score) * np.float32(100)) / 100
            geometry = (
                x1,
                y1,
                x2,
                y2,
                x2 - x1,
                y2 - y1,
                area,
                width,
                height,
                area / (width * height),
            )
            position = (x, y, x / width, y / height, f"{grid_row}-{grid_column}")
            rows.append(
                (
                    *id_fields,
                    confidence,
                    *geometry,
                    *position,
                    color_name,
                    *rgb,
                    timestamp_sec,
                    ingestion_date,
                )
            )
    return rows


def grey(frame: np.ndarray) -> np.ndarray:
    blue, green, red = np.moveaxis(frame.astype(int), 2, 0)
    return ((299 * red + 587 * green + 114 * blue + 500) // 1000).astype(np.uint8)


@cache
def stretch_matrix(size: int, new_size: int) -> np.ndarray:
    source_coords = (np.arange(new_size) + 0.5) * size / new_size - 0.5
    return np.stack(
        [
            np.interp(source_coords, np.arange(size), basis_vector)
            for basis_vector in np.eye(size)
        ],
        axis=1,
    )


def resize_bilinear(frame: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize a frame using bilinear interpolation, without rounding the result."""
    y_weights = stretch_matrix(frame.shape[0], height)
    x_weights = stretch_matrix(frame.shape[1], width)
    return np.dstack(
        [y_weights @ frame[:, :, channel] @ x_weights.T for channel in range(3)]
    )


def is_in_polygon(x: int, y: int, vertices: Sequence[tuple[int, int]]) -> bool:
    inside = False
    for (ax, ay), (bx, by) in zip(vertices, [*vertices[1:], vertices[0]]):
        if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and (x - ax) * (x - bx) + (
            y - ay
        ) * (y - by) <= 0:
            return True
        if (ay > y) != (by > y) and x < ax + Fraction((bx - ax) * (y - ay), by - ay):
            inside = not inside
    return inside
