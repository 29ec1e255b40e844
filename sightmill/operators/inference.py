"""Run inference on frames with user-supplied models.

Each function returns one row per frame with ``is_readable`` and the model output. The output uses the same schema
that devices record, so the operators for recorded output work on it unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from sightmill.imaging.decoders import PNG, Decoder
from sightmill.imaging.pixels import (
    Resizer,
    mean_box_color,
    crop,
    letterbox,
    make_resizer,
    to_grey,
)
from sightmill.models import Detector, FaceModels, PoseModel, RegionDetector
from sightmill.operators.frames import (
    FrameProcessorFactory,
    map_camera_frames,
    map_frames,
)
from sightmill.operators.preparation import (
    POSE_SIDE,
    map_masked_frames,
    make_zone_mask_builder,
)
from sightmill.schemas import (
    BOXES_TYPE,
    CAMERA_HEIGHT,
    CAMERA_WIDTH,
    FACES_TYPE,
    POSES_TYPE,
)

COLORS_SCHEMA = "array<struct<dom_r:int,dom_g:int,dom_b:int>>"
FACE_BOXES_SCHEMA = "array<struct<x:int,y:int,w:int,h:int,weight:double>>"

_CAPTURE_COLUMNS = ("dispositivo", "run_id", "frame_number", "captured_at")


def _boxes(detections: Iterable[Sequence[float]]) -> list[tuple]:
    return [(*map(float, box[:5]), int(box[5])) for box in detections]


def _to_region_tuples(detections: Iterable[Sequence[float]]) -> list[tuple]:
    return [(*map(int, region[:4]), float(region[4])) for region in detections]


def _make_detector_factory(load_model: Callable[[], Detector]) -> FrameProcessorFactory:
    def make_processor() -> Callable[[np.ndarray], tuple]:
        model = load_model()
        return lambda frame: (_boxes(model(frame)),)

    return make_processor


def detect_objects(
    frames: DataFrame,
    keep: Sequence[str],
    load_model: Callable[[], Detector],
    decoder: Decoder = PNG,
) -> DataFrame:
    """Return the ``boxes`` detected in each ``picture``, without filtering by class or score."""
    return map_frames(
        frames,
        keep,
        {"boxes": BOXES_TYPE},
        _make_detector_factory(load_model),
        decoder=decoder,
    )


def detect_and_measure(
    frames: DataFrame,
    keep: Sequence[str],
    load_model: Callable[[], Detector],
    class_ids: Collection[int] | None = None,
    decoder: Decoder = PNG,
    thin_by: Sequence[str] = (),
) -> DataFrame:
    """Return each frame's dimensions, its ``boxes`` matching ``class_ids`` (all if None) and their mean ``colors``.

    Spark cannot push a filter down into a Python task, so ``class_ids`` is passed in to skip measuring other classes.
    """

    def should_keep_box(box: tuple) -> bool:
        return (class_ids is None or box[5] in class_ids) and all(
            map(math.isfinite, box[:5])
        )

    def make_processor() -> Callable[[np.ndarray], tuple]:
        model = load_model()

        def process_frame(frame: np.ndarray) -> tuple:
            boxes = list(filter(should_keep_box, _boxes(model(frame))))
            return (
                frame.shape[1],
                frame.shape[0],
                boxes,
                [mean_box_color(frame, box[:4]) for box in boxes],
            )

        return process_frame

    output_schema = {
        "frame_width": "int",
        "frame_height": "int",
        "boxes": BOXES_TYPE,
        "colors": COLORS_SCHEMA,
    }
    return map_frames(
        frames, keep, output_schema, make_processor, decoder=decoder, thin_by=thin_by
    )


def detect_in_zones(
    frames: DataFrame, zones: DataFrame, load_model: Callable[[], Detector]
) -> DataFrame:
    """Detect ``boxes`` in each camera frame after resizing it and applying its zone mask."""
    return map_masked_frames(
        frames,
        zones,
        {"boxes": BOXES_TYPE},
        _make_detector_factory(load_model),
        _CAPTURE_COLUMNS,
    ).drop("kept_pixels")


def _estimate_poses(
    model: PoseModel, resize: Resizer, frame: np.ndarray, side: int = POSE_SIDE
) -> tuple:
    letterboxed, _ = letterbox(
        resize(frame, side, side * CAMERA_HEIGHT // CAMERA_WIDTH), side, resize
    )
    return (list(np.asarray(model(letterboxed), np.float32)),)


def detect_poses(
    frames: DataFrame, load_model: Callable[[], PoseModel], side: int = POSE_SIDE
) -> DataFrame:
    """Detect candidate ``poses`` in each frame, resized to the camera's aspect ratio and letterboxed to a square."""
    return map_camera_frames(
        frames,
        {"poses": POSES_TYPE},
        lambda: partial(_estimate_poses, load_model(), make_resizer(), side=side),
    )


def _detect_faces_with_parts(models: FaceModels, grey: np.ndarray) -> tuple:
    def detect_parts(x: int, y: int, w: int, h: int, weight: float) -> tuple:
        face_crop = crop(grey, x, y, x + w, y + h)
        # Part coordinates are relative to the face's corner, which may be outside the frame and therefore the crop.
        offset_x, offset_y = max(-x, 0), max(-y, 0)
        parts = (
            [
                (part_x + offset_x, part_y + offset_y, *rest)
                for part_x, part_y, *rest in _to_region_tuples(detector(face_crop))
            ]
            for detector in (models.eye, models.smile)
        )
        return x, y, w, h, weight, *parts

    return ([detect_parts(*face) for face in _to_region_tuples(models.face(grey))],)


def detect_faces(frames: DataFrame, load_models: Callable[[], FaceModels]) -> DataFrame:
    """Detect ``faces``, with their eyes and smiles, in each resized greyscale camera frame."""

    def make_processor() -> Callable[[np.ndarray], tuple]:
        models, resize = load_models(), make_resizer()
        return lambda frame: _detect_faces_with_parts(
            models, to_grey(resize(frame, CAMERA_WIDTH, CAMERA_HEIGHT))
        )

    return map_camera_frames(frames, {"faces": FACES_TYPE}, make_processor)


def detect_scenes(
    frames: DataFrame,
    load_detector: Callable[[], Detector],
    load_pose_model: Callable[[], PoseModel],
    load_face_models: Callable[[], FaceModels],
) -> DataFrame:
    """Detect ``boxes``, ``poses`` and ``faces`` in each resized camera frame, reading and decoding it only once."""

    def make_processor() -> Callable[[np.ndarray], tuple]:
        detector = load_detector()
        pose_model = load_pose_model()
        face_models = load_face_models()
        resize = make_resizer()

        def process_frame(frame: np.ndarray) -> tuple:
            resized = resize(frame, CAMERA_WIDTH, CAMERA_HEIGHT)
            # Convert to greyscale first, since the detector may draw on the frame in place.
            grey = to_grey(resized)
            return (
                _boxes(detector(resized)),
                *_estimate_poses(pose_model, resize, frame),
                *_detect_faces_with_parts(face_models, grey),
            )

        return process_frame

    return map_camera_frames(
        frames,
        {"boxes": BOXES_TYPE, "poses": POSES_TYPE, "faces": FACES_TYPE},
        make_processor,
        keep=_CAPTURE_COLUMNS,
    )


def _detect_faces_sorted_by_brightness(
    face_detector: RegionDetector, grey: np.ndarray
) -> list[tuple]:
    def brightness_sort_key(face: tuple) -> tuple:
        x, y, w, h, _ = face
        return crop(grey, x, y, x + w, y + h).mean(), x, y, w, h

    return sorted(_to_region_tuples(face_detector(grey)), key=brightness_sort_key)


def detect_zone_scenes(
    frames: DataFrame,
    zones: DataFrame,
    load_detector: Callable[[], Detector],
    load_pose_model: Callable[[], PoseModel],
    load_face_detector: Callable[[], RegionDetector],
) -> DataFrame:
    """Run object, pose and face detection on each zone camera frame, reading and decoding it only once.

    ``boxes`` matches the output of ``detect_in_zones`` and is empty for devices without a zone. ``poses`` matches the
    output of ``detect_poses``. ``faces`` are detected in the full resized frame, without eyes or smiles, and sorted by
    mean brightness, then left to right.
    """

    def make_processor() -> Callable[..., tuple]:
        detector = load_detector()
        pose_model = load_pose_model()
        face_detector = load_face_detector()
        build_mask = make_zone_mask_builder()
        resize = make_resizer()

        def process_frame(frame: np.ndarray, vertices: list[dict] | None) -> tuple:
            resized = resize(frame, CAMERA_WIDTH, CAMERA_HEIGHT)
            faces = _detect_faces_sorted_by_brightness(face_detector, to_grey(resized))
            boxes = []
            if vertices:
                resized &= build_mask(vertices)[0]
                boxes = _boxes(detector(resized))
            return boxes, *_estimate_poses(pose_model, resize, frame), faces

        return process_frame

    output_schema = {
        "boxes": BOXES_TYPE,
        "poses": POSES_TYPE,
        "faces": FACE_BOXES_SCHEMA,
    }
    polygons_df = zones.select("dispositivo", "vertices")
    return map_camera_frames(
        frames,
        output_schema,
        make_processor,
        ["vertices"],
        _CAPTURE_COLUMNS,
        polygons_df,
        listed_only=False,
    )
