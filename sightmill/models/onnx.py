"""Run a single-stage object detector that was exported to ONNX. Executors need ``onnxruntime``."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sightmill.imaging.pixels import letterbox
from sightmill.models import Detector


def _non_max_suppression(
    boxes: np.ndarray, scores: np.ndarray, class_ids: np.ndarray, max_iou: float
) -> Iterator[int]:
    """Yield the indices of the boxes kept by per-class NMS at the ``max_iou`` threshold, highest score first."""
    box_min, box_max = boxes[:, :2], boxes[:, 2:]
    areas = (box_max - box_min).prod(axis=1)
    remaining = np.argsort(-scores, kind="stable")
    while remaining.size:
        best, remaining = remaining[0], remaining[1:]
        yield best
        intersection = np.maximum(
            np.minimum(box_max[remaining], box_max[best])
            - np.maximum(box_min[remaining], box_min[best]),
            0,
        ).prod(axis=1)
        remaining = remaining[
            (class_ids[remaining] != class_ids[best])
            | (
                intersection
                <= max_iou * (areas[remaining] + areas[best] - intersection)
            )
        ]


@dataclass(frozen=True)
class OnnxDetector:
    """Loader for the ONNX model at ``path``, which must be readable from every executor.

    The model takes one fixed-size square RGB image, channels first, with values from 0 to 1. It returns
    one column per candidate: centre x, centre y, width and height in input image pixels, then a score for
    each class.
    """

    path: str
    min_score: float = 0.25
    max_iou: float = 0.7

    def __call__(self) -> Detector:
        import onnxruntime

        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.path, options)
        (model_input,) = session.get_inputs()

        def detect(frame: np.ndarray) -> Iterator[tuple]:
            padded_frame, (width, height, left, top) = letterbox(
                frame, model_input.shape[-1]
            )
            input_tensor = (
                padded_frame[None, :, :, ::-1].transpose(0, 3, 1, 2).astype(np.float32)
                / 255
            )
            candidates = session.run(None, {model_input.name: input_tensor})[0][0].T
            candidates = candidates[candidates[:, 4:].max(axis=1) >= self.min_score]

            centres = candidates[:, :2] - (left, top)
            half_sizes = candidates[:, 2:4] / 2
            class_scores = candidates[:, 4:]
            frame_size = np.tile(frame.shape[1::-1], 2)
            boxes = (
                np.hstack([centres - half_sizes, centres + half_sizes])
                * frame_size
                / (width, height, width, height)
            )
            scores = class_scores.max(axis=1)
            class_ids = class_scores.argmax(axis=1)
            for index in _non_max_suppression(boxes, scores, class_ids, self.max_iou):
                yield *boxes[index].clip(0, frame_size), scores[index], class_ids[index]

        return detect
