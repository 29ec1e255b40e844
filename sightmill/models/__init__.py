"""Interfaces for the models that callers supply to jobs.

A job takes a *loader*: a zero-argument function that returns the model. It is called once per task,
so weights are loaded on the executors and never serialized with the query plan.

Resized and padded frames are indexed like any other, but have a planar (channel-first) memory layout. A model that
reads the raw buffer as interleaved pixels should call ``np.ascontiguousarray`` on the frame first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

Detector = Callable[[np.ndarray], Iterable[Sequence[float]]]
"""Maps a BGR frame to bounding boxes (x1, y1, x2, y2, score, class_id), in frame pixel coordinates."""

PoseModel = Callable[[np.ndarray], np.ndarray]
"""Maps a padded square frame to one row per candidate person, starting with 17 (y, x, score) keypoints.

``y`` and ``x`` are normalized to the size of the padded frame.
"""

RegionDetector = Callable[[np.ndarray], Iterable[Sequence[float]]]
"""Maps a greyscale image to regions (x, y, w, h, weight), in that image's pixel coordinates."""


class FaceModels(NamedTuple):
    """``face`` runs on the full greyscale frame; ``eye`` and ``smile`` run on each face crop."""

    face: RegionDetector
    eye: RegionDetector
    smile: RegionDetector
