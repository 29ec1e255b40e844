"""Preprocess camera frames for each model: masking, letterboxing, mirroring and face cropping.

Frames are deduplicated, and unreadable ones are returned separately by ``frame_id``. With ``pixels=True``, the
``pixels`` column holds the preprocessed frame's bytes in row-major order; otherwise tasks return only its metrics.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, size, transform

from sightmill.imaging.pixels import (
    Resizer,
    channel_means,
    crop,
    letterbox,
    pixel_bytes,
    polygon_mask,
    make_resizer,
    to_grey,
)
from sightmill.operators.frames import (
    FrameProcessorFactory,
    map_camera_frames,
    split_by_readability,
)
from sightmill.operators.relational import SplitResult
from sightmill.schemas import CAMERA_HEIGHT, CAMERA_WIDTH, Schema

POSE_SIDE = 256

_MEAN_COLOR_SCHEMA = {"mean_b": "double", "mean_g": "double", "mean_r": "double"}
_FRAME_KEY = ["frame_id"]


def make_zone_mask_builder() -> Callable[[list[dict]], tuple[np.ndarray, int]]:
    """Return a function that maps a zone's vertices to its bitmask at camera resolution and its pixel count.

    The most recent mask is cached. Frames arrive grouped by device, so a task builds each mask only once.
    """

    @lru_cache(maxsize=1)
    def build_mask(polygon: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, int]:
        is_inside = polygon_mask(polygon, CAMERA_WIDTH, CAMERA_HEIGHT)
        return is_inside[:, :, None] * np.uint8(255), int(np.count_nonzero(is_inside))

    return lambda vertices: build_mask(
        tuple((vertex["x"], vertex["y"]) for vertex in vertices)
    )


def map_masked_frames(
    frames: DataFrame,
    zones: DataFrame,
    output_schema: Schema,
    processor_factory: FrameProcessorFactory,
    keep: Sequence[str] = (),
    bulky: bool = False,
) -> DataFrame:
    """Apply ``map_camera_frames`` to frames resized to camera resolution and masked to black outside their zone.

    The output also includes the zone's pixel count as ``kept_pixels``. Frames from devices without a zone are dropped.
    """

    def make_masking_processor() -> Callable[..., tuple]:
        process_frame = processor_factory()
        build_mask = make_zone_mask_builder()
        resize = make_resizer()

        def mask_and_process(frame: np.ndarray, vertices: list[dict]) -> tuple:
            mask, zone_pixel_count = build_mask(vertices)
            resized = resize(frame, CAMERA_WIDTH, CAMERA_HEIGHT)
            resized &= mask
            return zone_pixel_count, *process_frame(resized)

        return mask_and_process

    output_schema = {"kept_pixels": "int", **output_schema}
    polygons = zones.select("dispositivo", "vertices")
    return map_camera_frames(
        frames,
        output_schema,
        make_masking_processor,
        ["vertices"],
        keep,
        polygons,
        bulky,
    )


def _split_prepared_frames(prepared: DataFrame, pixels: bool) -> SplitResult:
    return split_by_readability(
        prepared if pixels else prepared.drop("pixels"), _FRAME_KEY
    )


def mask_zone_frames(
    frames: DataFrame, zones: DataFrame, pixels: bool = False
) -> SplitResult:
    """Resize frames to the detector's input size and mask them to black outside their camera's zone."""

    def process_frame(masked: np.ndarray) -> tuple:
        return *channel_means(masked), pixel_bytes(masked) if pixels else None

    output_schema = {**_MEAN_COLOR_SCHEMA, "pixels": "binary"}
    return _split_prepared_frames(
        map_masked_frames(
            frames, zones, output_schema, lambda: process_frame, bulky=pixels
        ),
        pixels,
    )


def letterbox_frames(
    frames: DataFrame, pixels: bool = False, side: int = POSE_SIDE
) -> SplitResult:
    """Letterbox frames into a black square for pose model input, preserving the aspect ratio."""

    def process_frame(resize: Resizer, frame: np.ndarray) -> tuple:
        square, placement = letterbox(frame, side, resize)
        return (
            *placement,
            *channel_means(square),
            pixel_bytes(square) if pixels else None,
        )

    placement_schema = dict.fromkeys(
        ("content_width", "content_height", "pad_left", "pad_top"), "int"
    )
    output_schema = {**placement_schema, **_MEAN_COLOR_SCHEMA, "pixels": "binary"}
    return _split_prepared_frames(
        map_camera_frames(
            frames,
            output_schema,
            lambda: partial(process_frame, make_resizer()),
            bulky=pixels,
        ),
        pixels,
    )


def mirror_grey_frames(frames: DataFrame, pixels: bool = False) -> SplitResult:
    """Flip frames horizontally and convert them to 8-bit greyscale for face detector input."""

    def process_frame(frame: np.ndarray) -> tuple:
        grey = to_grey(frame)[:, ::-1]
        data = grey.tobytes()
        digest = hashlib.md5(data, usedforsecurity=False).hexdigest()
        return (
            grey.shape[1],
            grey.shape[0],
            digest,
            float(grey.mean()),
            data if pixels else None,
        )

    output_schema = {
        "frame_width": "int",
        "frame_height": "int",
        "grey_md5": "string",
        "mean_grey": "double",
        "pixels": "binary",
    }
    return _split_prepared_frames(
        map_camera_frames(frames, output_schema, lambda: process_frame, bulky=pixels),
        pixels,
    )


def crop_faces(frames: DataFrame) -> SplitResult:
    """Return a greyscale crop of each recorded face with a valid position and size. Frames without faces are not decoded."""

    def to_region(face: Column, index: Column) -> Column:
        return array(index, face.x, face.y, face.w, face.h)

    def is_valid_region(region: Column) -> Column:
        return (
            region[1].isNotNull()
            & region[2].isNotNull()
            & (region[3] > 0)
            & (region[4] > 0)
        )

    def process_frame(frame: np.ndarray, regions: list[list[int]]) -> tuple:
        height, width, _ = frame.shape
        crops = []
        for face_no, x, y, w, h in regions:
            left, right = (edge * width // CAMERA_WIDTH for edge in (x, x + w))
            top, bottom = (edge * height // CAMERA_HEIGHT for edge in (y, y + h))
            grey = to_grey(crop(frame, left, top, right, bottom))
            crops.append((face_no, grey.shape[1], grey.shape[0], grey.tobytes()))
        return (crops,)

    regions = F.filter(transform("faces", to_region), is_valid_region)
    with_faces = frames.where(size("faces") > 0).withColumn("regions", regions)
    output_schema = {
        "crops": "array<struct<face_no:int,crop_width:int,crop_height:int,grey_pixels:binary>>"
    }
    cropped, unreadable = split_by_readability(
        map_camera_frames(
            with_faces, output_schema, lambda: process_frame, ["regions"]
        ),
        _FRAME_KEY,
    )
    return SplitResult(cropped.select("frame_id", inline("crops")), unreadable)
