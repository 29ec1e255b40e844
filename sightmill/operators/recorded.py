"""Join recorded detector output to its source frames for colour measurement and annotation.

Encoded frames are joined to arrays of boxes, so a frame is decoded once per inference run rather than once per
box, and each array is bounded by the output of a single run.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from sightmill.functions.geometry import Box, has_finite_corners
from sightmill.imaging import png
from sightmill.imaging.decoders import PNG, Decoder
from sightmill.imaging.drawing import draw_box
from sightmill.imaging.pixels import mean_box_color
from sightmill.operators.boxes import color_columns, overlay_label, with_detection_lists
from sightmill.operators.frames import (
    map_frames,
    extract_png_frames,
    split_by_readability,
)
from sightmill.operators.relational import (
    SplitResult,
    find_skewed_keys,
    null_safe_join,
    estimate_task_count,
)

HOT_FRAME_RUN_THRESHOLD = 256

_FRAME_KEY = ["file_path", "frame_number"]
_COPIES_PER_TASK = 16


def _join_frames_to_runs(
    files: DataFrame, runs: DataFrame, how: str, decoder: Decoder
) -> DataFrame:
    """Join frames to their inference runs in balanced partitions, shuffling the image data only once.

    Skewed keys are salted: a frame with many runs is replicated to every task, and its runs are spread over the replicas.
    """
    frames, num_tasks = extract_png_frames(files, decoder), estimate_task_count(files)

    def repartition_and_join(
        frames: DataFrame, runs: DataFrame, key_cols: list[str]
    ) -> DataFrame:
        return frames.repartition(num_tasks, *key_cols).join(
            runs.repartition(num_tasks, *key_cols), key_cols, how
        )

    skewed_keys = find_skewed_keys(runs, _FRAME_KEY, HOT_FRAME_RUN_THRESHOLD)
    if skewed_keys is None:
        return repartition_and_join(frames, runs, _FRAME_KEY)

    num_salts = when(col("crowd").isNull(), 1).otherwise(_COPIES_PER_TASK * num_tasks)
    frames, runs = (
        null_safe_join(df, skewed_keys, _FRAME_KEY, "left") for df in (frames, runs)
    )
    frames = frames.withColumn("copy", explode(sequence(lit(0), num_salts - 1)))
    runs = runs.withColumn("copy", pmod(F.hash("inference_id"), num_salts)).drop(
        "crowd"
    )
    return repartition_and_join(frames, runs, [*_FRAME_KEY, "copy"]).where(
        "crowd IS NULL OR inference_id IS NOT NULL"
    )


def compute_box_mean_colors(
    detector_frames: DataFrame, files: DataFrame, decoder: Decoder = PNG
) -> DataFrame:
    """Compute the mean colour and its name for each recorded box in a readable frame."""

    def to_indexed_box(box: Column, box_no: Column) -> Column:
        return when(has_finite_corners(box), array(box_no, *Box.truncated(box)))

    def process_frame(frame: np.ndarray, boxes: list[list[int]]) -> tuple:
        return (
            [(box_no, mean_box_color(frame, corners)) for box_no, *corners in boxes],
        )

    runs = detector_frames.where(size("boxes") > 0).select(
        *_FRAME_KEY,
        "inference_id",
        array_compact(transform("boxes", to_indexed_box)).alias("boxes"),
    )
    output_schema = {
        "measured": "array<struct<box_no:int,color:struct<dom_r:int,dom_g:int,dom_b:int>>>"
    }
    frames_with_runs = _join_frames_to_runs(files, runs, "inner", decoder)
    return (
        map_frames(
            frames_with_runs,
            ["inference_id"],
            output_schema,
            lambda: process_frame,
            ["boxes"],
        )
        .select("inference_id", inline("measured"))
        .withColumns(color_columns(col("color")))
        .drop("color")
    )


def annotate_frames(
    files: DataFrame,
    detector_frames: DataFrame,
    classes: DataFrame,
    decoder: Decoder = PNG,
) -> SplitResult:
    """Render each frame as a ``png`` with its allowed detections drawn in their class colours.

    A frame with multiple inference runs appears once per ``inference_id``. A frame with no runs appears
    without annotations and with a null ``inference_id``.
    """

    def to_overlay(detection: Column) -> Column:
        return struct(
            array(*Box.inside(detection)).alias("corners"),
            detection.color.alias("color"),
            overlay_label(detection.class_name, detection.confidence).alias("label"),
        )

    def process_frame(frame: np.ndarray, overlays: list[dict] | None) -> tuple:
        canvas = frame.copy()
        for overlay in overlays or ():
            draw_box(canvas, **overlay)
        return canvas.shape[1], canvas.shape[0], len(overlays or ()), png.encode(canvas)

    runs = with_detection_lists(detector_frames, classes).select(
        *_FRAME_KEY,
        "inference_id",
        transform("detections", to_overlay).alias("overlays"),
    )
    output_schema = {
        "frame_width": "int",
        "frame_height": "int",
        "boxes_drawn": "int",
        "png": "binary",
    }
    frames_with_runs = _join_frames_to_runs(files, runs, "left", decoder)
    return split_by_readability(
        map_frames(
            frames_with_runs,
            [*_FRAME_KEY, "inference_id"],
            output_schema,
            lambda: process_frame,
            ["overlays"],
        ),
        ["file_path"],
    )
