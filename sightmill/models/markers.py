"""Stub models for calibration scenes, where objects are drawn in marker colours.

A pixel with an odd red value is a marker, and its class is its blue value modulo 80. These models are
deterministic and need no weights, which makes them suitable for end-to-end tests. They do not detect objects in
real images.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sightmill.models import Detector, FaceModels, PoseModel, RegionDetector

CLASS_COUNT = 80
_BACKGROUND = -1
_PERSON = 0
_CANDIDATES = 6
_LIKELY_LEVELS = 6

# Keypoints of an upright pose as (y, x), normalized to its bounding box: the nose, then the left eye, ear, shoulder,
# elbow, wrist, hip, knee and ankle. The right side mirrors the left.
_NOSE = (0.08, 0.5)
_LEFT_KEYPOINTS = (
    (0.05, 0.56),
    (0.07, 0.63),
    (0.2, 0.75),
    (0.36, 0.86),
    (0.5, 0.9),
    (0.53, 0.65),
    (0.75, 0.66),
    (0.96, 0.67),
)
_POSE_TEMPLATE = np.array(
    [_NOSE, *(point for y, x in _LEFT_KEYPOINTS for point in ((y, x), (y, 1 - x)))]
)


def _decode_class_map(frame: np.ndarray) -> np.ndarray:
    return np.where(
        frame[:, :, 2] & 1, (frame[:, :, 0] % CLASS_COUNT).view(np.int8), _BACKGROUND
    )


def _denoised_class_map(frame: np.ndarray) -> np.ndarray:
    """Decode the class map, keeping only pixels that belong to a single-colour 3x3 cross (morphological opening).

    Resizing blends edge colours into false markers, which never form such a cross.
    """
    height, width, _ = frame.shape
    if min(height, width) < 3:
        return np.full((height, width), _BACKGROUND, np.int8)
    # In the flattened row-major planes, a pixel's neighbours are at offsets 1 and ``width``.
    blue, green, red = np.ascontiguousarray(frame.transpose(2, 0, 1)).reshape(3, -1)
    is_centre = (red[width:-width] & 1).view(bool)
    is_centre[::width] = is_centre[width - 1 :: width] = False

    def get_shifted_view(values: np.ndarray, offset: int) -> np.ndarray:
        return values[width + offset : width + offset + len(is_centre)]

    for offset in (1, width):
        matches_next = blue[offset:] == blue[:-offset]
        for plane in (green, red):
            matches_next &= plane[offset:] == plane[:-offset]
        is_centre &= get_shifted_view(matches_next, 0)
        is_centre &= get_shifted_view(matches_next, -offset)
    is_foreground = np.zeros(len(blue), bool)
    for offset in (0, -1, 1, -width, width):
        shifted_mask = get_shifted_view(is_foreground, offset)
        shifted_mask |= is_centre

    # On uint8 arrays, NumPy division is many times faster than modulo or masked selection.
    class_map = (blue - blue // CLASS_COUNT * CLASS_COUNT).view(np.int8)
    class_map -= _BACKGROUND
    class_map *= is_foreground.view(np.int8)
    class_map += _BACKGROUND
    return class_map.reshape(height, width)


def _bounding_box(mask: np.ndarray) -> tuple[int, int, int, int]:
    """Return the bounding box of a mask, or an empty box if no pixels are set."""
    (rows,) = mask.any(axis=1).nonzero()
    if not len(rows):
        return 0, 0, 0, 0
    y1, y2 = int(rows[0]), int(rows[-1]) + 1
    (columns,) = mask[y1:y2].any(axis=0).nonzero()
    return int(columns[0]), y1, int(columns[-1]) + 1, y2


def _bounding_box_with_fill_ratio(mask: np.ndarray) -> tuple[int, int, int, int, float]:
    """Return the bounding box of a mask and the fraction of the box that the mask fills."""
    x1, y1, x2, y2 = _bounding_box(mask)
    return x1, y1, x2, y2, np.count_nonzero(mask[y1:y2]) / ((x2 - x1) * (y2 - y1))


def _denoised_roi(frame: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Return the ``_denoised_class_map`` of a region containing every cross, with its left and top offsets.

    A cross's centre is a marker with the same red value as the pixel below, so the red channel alone locates the region.
    """
    red = frame[:, :, 2]
    is_candidate_centre = (red[:-1] == red[1:]).view(np.uint8)
    is_candidate_centre &= red[:-1]
    x1, y1, x2, y2 = _bounding_box(is_candidate_centre.view(bool))
    left, top = max(x1 - 1, 0), max(y1 - 1, 0)
    return _denoised_class_map(frame[top : y2 + 1, left : x2 + 1]), left, top


def _class_boxes(class_map: np.ndarray) -> Iterator[tuple]:
    flat = class_map.ravel()
    run_values = np.append(flat[:1], flat[1:][flat[1:] != flat[:-1]])
    for class_id in np.flatnonzero(
        np.bincount(run_values[run_values != _BACKGROUND])
    ).tolist():
        yield *_bounding_box_with_fill_ratio(class_map == class_id), class_id


def _column_run_boxes(mask: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield a bounding box and fill ratio for each run of consecutive non-empty columns in a mask."""
    is_occupied = np.concatenate([[False], mask.any(axis=0), [False]])
    bounds = np.flatnonzero(is_occupied[1:] != is_occupied[:-1]).tolist()
    for left, right in zip(bounds[::2], bounds[1::2]):
        _, top, _, bottom, fill_ratio = _bounding_box_with_fill_ratio(
            mask[:, left:right]
        )
        yield left, top, right, bottom, fill_ratio


def _most_common_grey_level(grey: np.ndarray) -> int:
    """Return the most frequent grey level, breaking ties in favour of the darkest.

    Counting one level is about 50 times faster than building a full histogram. Levels that are frequent in a sample of
    rows are therefore counted first, over the whole image, with an early exit once a count exceeds the pixels remaining.
    """
    candidate_levels = np.bincount(grey[:: len(grey) // 8 + 1].ravel()).argsort()[::-1][
        :_LIKELY_LEVELS
    ]
    counts = {}
    for level in candidate_levels.tolist():
        counts[level] = np.count_nonzero(grey == level)
        if max(counts.values()) > grey.size - sum(counts.values()):
            return max(sorted(counts), key=counts.get)
    return int(np.bincount(grey.ravel()).argmax())


def load_detector() -> Detector:
    """Return a detector that emits one bounding box per marker class, scored by its fill ratio."""
    return lambda frame: _class_boxes(_decode_class_map(frame))


def load_resized_detector() -> Detector:
    """Like ``load_detector``, but for frames that have been resized."""

    def detect(frame: np.ndarray) -> list[tuple]:
        class_map, left, top = _denoised_roi(frame)
        return [
            (x1 + left, y1 + top, x2 + left, y2 + top, *rest)
            for x1, y1, x2, y2, *rest in _class_boxes(class_map)
        ]

    return detect


def load_pose_model() -> PoseModel:
    """Return a model that fits an upright pose to each person marker, left to right. Unused candidates score 0."""

    def estimate_poses(padded_frame: np.ndarray) -> np.ndarray:
        class_map, left, top = _denoised_roi(padded_frame)
        output = np.zeros((_CANDIDATES, 56), np.float32)
        for candidate, (x1, y1, x2, y2, fill_ratio) in zip(
            output, _column_run_boxes(class_map == _PERSON)
        ):
            box_min, box_max = np.array(
                [[y1 + top, x1 + left], [y2 + top, x2 + left]]
            ) / len(padded_frame)
            keypoints = np.column_stack(
                [
                    box_min + _POSE_TEMPLATE * (box_max - box_min),
                    np.full(len(_POSE_TEMPLATE), fill_ratio),
                ]
            )
            candidate[:] = np.concatenate(
                [keypoints.ravel(), box_min, box_max, [fill_ratio]]
            )
        return output

    return estimate_poses


def load_face_finder() -> RegionDetector:
    """Return a detector that reports a face at the top of each foreground shape."""

    def detect_faces(grey: np.ndarray) -> Iterator[tuple]:
        for x1, y1, x2, y2, fill_ratio in _column_run_boxes(
            grey != _most_common_grey_level(grey)
        ):
            side = min(x2 - x1, y2 - y1)
            yield x1, y1, side, side, 5 * fill_ratio

    return detect_faces


def load_face_models() -> FaceModels:
    """Return the ``load_face_finder`` detector, plus eye and smile detectors that report fixed relative positions."""

    def locate_features(
        face: np.ndarray, *boxes_in_eighths: tuple[int, int, int, int]
    ) -> Iterator[tuple]:
        for x, y, w, h in np.array(boxes_in_eighths) * (min(face.shape) // 8):
            if w:
                yield x, y, w, h, face[y, x] / 64

    return FaceModels(
        face=load_face_finder(),
        eye=lambda face: locate_features(face, (1, 2, 2, 1), (5, 2, 2, 1)),
        smile=lambda face: locate_features(face, (2, 5, 4, 1)),
    )
