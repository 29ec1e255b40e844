"""Decode and encode non-interlaced 8-bit PNG images as BGR frames of shape (height, width, 3)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# The empty IEND chunk that terminates every file, and its CRC.
END_CHUNK = b"\0\0\0\0IEND"
END_CHECKSUM = struct.pack(">I", zlib.crc32(b"IEND"))

# PNG colour type (greyscale, RGB, greyscale with alpha, RGBA) -> (bytes per pixel, BGR channel indices).
_COLOR_TYPES = {
    0: (1, [0, 0, 0]),
    2: (3, [2, 1, 0]),
    4: (2, [0, 0, 0]),
    6: (4, [2, 1, 0]),
}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
_BAND_ROWS = 512


def _read_chunks(data: bytes, start: int) -> tuple[list[bytes], int]:
    """Return the IDAT payloads and end offset of the PNG at ``start``. Only chunk lengths and CRCs are validated."""
    if not data.startswith(SIGNATURE + b"\0\0\0\rIHDR", start):
        raise ValueError("Not a PNG file")
    end = start + len(SIGNATURE)
    chunk_type = b""
    idat_payloads = []
    try:
        while chunk_type != b"IEND":
            length, chunk_type = struct.unpack_from(">I4s", data, end)
            chunk, end = data[end + 4 : end + 8 + length], end + 12 + length
            if struct.unpack_from(">I", data, end - 4)[0] != zlib.crc32(chunk):
                raise ValueError("A PNG chunk fails its checksum")
            if chunk_type == b"IDAT":
                idat_payloads.append(chunk[4:])
    except struct.error as error:
        raise ValueError("The PNG file is cut short") from error
    return idat_payloads, end


def _inflate(data: bytes) -> tuple[np.ndarray, int]:
    """Validate and decompress an image, returning its filtered scanlines and colour type."""
    idat_payloads, _ = _read_chunks(data, 0)
    width, height, depth, color_type, *methods = struct.unpack_from(
        ">IIBBBBB", data, len(SIGNATURE) + 8
    )
    if (
        depth != 8
        or color_type not in _COLOR_TYPES
        or any(methods)
        or not width * height
    ):
        raise ValueError("Unsupported PNG layout")
    size = height * (1 + width * _COLOR_TYPES[color_type][0])
    decompressor = zlib.decompressobj()
    try:
        raw = decompressor.decompress(b"".join(idat_payloads), size + 1)
    except (OverflowError, zlib.error) as error:
        raise ValueError("The PNG file is damaged") from error
    if len(raw) != size or not decompressor.eof or max(raw[:: size // height]) > _PAETH:
        raise ValueError("The PNG pixels don't match the header")
    return np.frombuffer(raw, np.uint8).reshape(height, -1), color_type


def _unfilter_linear(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Reverse the Sub and Up filters using cumulative sums modulo 256."""
    if (filters == _SUB).any():
        deltas = np.where(
            (filters == _SUB)[:, None, None], deltas.cumsum(1, dtype=np.uint8), deltas
        )
    if not (filters == _UP).any():
        return deltas
    sums = deltas.cumsum(0, dtype=np.uint8)
    run_start = np.maximum.accumulate(
        np.where(filters == _UP, 0, np.arange(len(filters)))
    )
    return sums - (sums - deltas)[run_start]


def _unfilter_strip(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Unfilter one anti-diagonal at a time, since a pixel depends only on its left and upper neighbours."""
    height, width, channels = deltas.shape
    y, x = np.ogrid[:height, :width]
    sheared = np.zeros((height + width + 1, height + 1, channels), np.int16)
    sheared[x + y + 2, y + 1] = deltas
    diagonals = sheared.reshape(len(sheared), -1)
    same_row = diagonals[:, channels:]
    row_above = diagonals[:, :-channels]
    filter_types = filters.repeat(channels)
    # Weights of the left and upper neighbours for each filter type, in units of 1/2.
    left_weights, up_weights = np.array(
        [[0, 2, 0, 1, 0], [0, 0, 2, 1, 0]], np.int16
    ).take(filter_types, axis=1)
    is_paeth = filter_types == _PAETH
    has_paeth = _PAETH in filters
    for current, left, up, up_left in zip(
        same_row[2:], same_row[1:], row_above[1:], row_above
    ):
        predictor = (left * left_weights + up * up_weights) >> 1
        if has_paeth:
            up_diff, left_diff = up - up_left, left - up_left
            d_left = abs(up_diff)
            d_up = abs(left_diff)
            d_up_left = abs(up_diff + left_diff)
            nearest = np.where(
                d_up_left < np.minimum(d_left, d_up),
                up_left,
                np.where(d_left <= d_up, left, up),
            )
            np.copyto(predictor, nearest, where=is_paeth)
        np.bitwise_and(current + predictor, 255, out=current)
    return sheared[x + y + 2, y + 1]


def _unfilter_general(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Unfilter an image in bands of rows, prefixing each band with the previous unfiltered row."""
    unfiltered = np.concatenate([np.zeros_like(deltas[:1]), deltas])
    for top in range(0, len(deltas), _BAND_ROWS):
        band = unfiltered[top : top + _BAND_ROWS + 1]
        band[:] = _unfilter_strip(
            np.append(_NONE, filters[top : top + _BAND_ROWS]), band
        )
    return unfiltered[1:]


def decode(data: bytes) -> np.ndarray:
    """Decode the first PNG in ``data`` to a BGR frame. Greyscale is expanded to three channels and alpha is dropped.

    Raises ValueError if the image is truncated or invalid.
    """
    rows, color_type = _inflate(data)
    channels, bgr_indices = _COLOR_TYPES[color_type]
    filters = rows[:, 0]
    deltas = rows[:, 1:].reshape(len(rows), -1, channels)
    unfilter = _unfilter_linear if filters.max() < _AVERAGE else _unfilter_general
    return np.ascontiguousarray(unfilter(filters, deltas)[:, :, bgr_indices])


def split(data: bytes, check_pixels: bool = False) -> Iterator[bytes]:
    """Yield each of the concatenated PNG files in ``data``. Raises ValueError at the first with corrupt chunks.

    Pixel data is only decompressed if ``check_pixels`` is set; otherwise a yielded file may still fail to decode.
    """
    start = 0
    while start < len(data):
        _, end = _read_chunks(data, start)
        if check_pixels:
            _inflate(data[start:end])
        yield data[start:end]
        start = end


def encode(frame: np.ndarray) -> bytes:
    """Encode a BGR frame as an RGB PNG, favouring compression speed over file size."""
    height, width, _ = frame.shape
    rows = np.full((height, 1 + 3 * width), _NONE, np.uint8)
    rows[:, 1:] = frame[:, :, ::-1].reshape(height, -1)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(rows, 3), b"IEND")
    return SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
