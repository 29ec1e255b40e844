"""Track objects across frames, so that distinct objects can be counted rather than detections."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_subtract,
    when,
)

from sightmill.functions.geometry import Box
from sightmill.operators.arrow import portable
from sightmill.operators.components import connected_components
from sightmill.operators.relational import (
    checkpoint_rows,
    find_skewed_keys,
    null_safe_join,
    estimate_task_count,
)
from sightmill.schemas import BBOX_COLUMNS

MAX_FRAME_GAP = 2

# Frames with more boxes of one class than this are searched in bounded-size strips instead of joined pairwise.
DENSE_FRAME_THRESHOLD = 128
STRIP_SIZE = 32_768

_SERIES_KEY = ("source_id", "class_name")
_FRAME_KEY = (*_SERIES_KEY, "frame_number")


def _link_sparse_frames(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Build edges with a pairwise join, for earlier frames that are known to contain few boxes."""
    return (
        earlier.alias("earlier")
        .join(later.alias("later"), list(_FRAME_KEY))
        .where(Box.of("earlier.").shares_half_with(Box.of("later.")))
        .select(col("earlier.node").alias("low"), col("later.node").alias("high"))
    )


def _search_strips(strips: pa.Table) -> pa.Table:
    """Return a minimal edge set that preserves the connected components between an earlier and a later strip.

    A breadth-first search compares each box only with unvisited boxes whose centre lies between its top and
    bottom edges, which is a necessary condition for IoU >= 0.5.
    """
    corners = np.column_stack([strips[name] for name in BBOX_COLUMNS]).astype(float)
    offset = np.where(strips["is_later"], 2.0**33, -(2.0**33))
    sort_key = offset + (corners[:, 1] + corners[:, 3]) / 2
    order = sort_key.argsort()
    mins = corners[order, :2]
    maxs = corners[order, 2:]
    offset = offset[order]
    sort_key = sort_key[order]
    start = sort_key.searchsorted(mins[:, 1] - offset)
    stop = sort_key.searchsorted(maxs[:, 1] - offset, "right")
    area = (maxs - mins).prod(axis=1)

    roots = np.arange(len(order))
    is_unvisited = np.ones(len(order), bool)
    for root in range(len(order)):
        queue = [root] if is_unvisited[root] else []
        is_unvisited[root] = False
        for box in queue:
            candidates = start[box] + np.flatnonzero(
                is_unvisited[start[box] : stop[box]]
            )
            if candidates.size:
                overlap = np.maximum(
                    np.minimum(maxs[candidates], maxs[box])
                    - np.maximum(mins[candidates], mins[box]),
                    0,
                )
                matches = candidates[
                    3 * overlap[:, 0] * overlap[:, 1] >= area[candidates] + area[box]
                ]
                roots[matches], is_unvisited[matches] = root, False
                queue.extend(matches)

    nodes = strips["node"].to_numpy()[order]
    endpoints = np.sort([nodes, nodes[roots]], axis=0)
    return pa.table({"low": endpoints[0], "high": endpoints[1]}).filter(
        endpoints[0] < endpoints[1]
    )


def _link_dense_frames(
    earlier: DataFrame, later: DataFrame, strip_size: int, num_tasks: int
) -> DataFrame:
    """Build enough edges to preserve connectivity in dense frames, where similar boxes can form billions of pairs.

    Node ids increase from left to right, so a range of ids is a vertical strip of its frame. Overlapping strips
    are searched in pairs.
    """

    def split_into_strips(
        boxes: DataFrame, strip_col: str
    ) -> tuple[DataFrame, DataFrame]:
        boxes = boxes.select(
            "crowd",
            "node",
            *BBOX_COLUMNS,
            expr(f"node div {strip_size}").alias(strip_col),
        )
        span = struct(F.min("x_min").alias("start"), F.max("x_max").alias("end"))
        return boxes, boxes.groupBy("crowd", strip_col).agg(
            span.alias(f"{strip_col}_span")
        )

    (earlier, earlier_strips), (later, later_strips) = split_into_strips(
        earlier, "earlier"
    ), split_into_strips(later, "later")
    pair_key = ("crowd", "earlier", "later")
    strip_pairs = checkpoint_rows(
        earlier_strips.join(later_strips, "crowd")
        .where(
            "earlier_span.start < later_span.end AND later_span.start < earlier_span.end"
        )
        .select(*pair_key)
    )
    return (
        earlier.join(strip_pairs, ["crowd", "earlier"])
        .withColumn("is_later", lit(False))
        .unionByName(
            later.join(strip_pairs, ["crowd", "later"]).withColumn(
                "is_later", lit(True)
            )
        )
        .repartition(num_tasks, *pair_key)
        .groupBy(*pair_key)
        .applyInArrow(portable(_search_strips), "low bigint, high bigint")
    )


def _link_overlapping_boxes(
    boxes: DataFrame, max_gap: int, crowd_size: int, strip_size: int
) -> DataFrame:
    """Build edges that connect each box to the boxes with IoU >= 0.5 in the preceding ``max_gap`` frames."""
    with_gaps = boxes.withColumn("gap", explode(sequence(lit(1), lit(max_gap))))
    later = with_gaps.withColumn("frame_number", try_subtract("frame_number", "gap"))
    dense_frames = find_skewed_keys(boxes, _FRAME_KEY, crowd_size)
    if dense_frames is None:
        return _link_sparse_frames(boxes, later)
    dense_inputs = (
        null_safe_join(df, dense_frames, _FRAME_KEY) for df in (boxes, later)
    )
    dense_edges = _link_dense_frames(
        *dense_inputs, strip_size, estimate_task_count(boxes)
    )
    return _link_sparse_frames(
        null_safe_join(boxes, dense_frames, _FRAME_KEY, "left_anti"), later
    ).union(dense_edges)


def build_object_tracks(
    objects: DataFrame,
    max_gap: int = MAX_FRAME_GAP,
    crowd_size: int = DENSE_FRAME_THRESHOLD,
    strip_size: int = STRIP_SIZE,
) -> DataFrame:
    """Return one row per object track in the videos, with its first box, last frame and box count.

    Boxes of the same video and class are linked if they are at most ``max_gap`` frames apart and their
    intersection over union (IoU) is at least 0.5. A track is a connected component of boxes; it may branch, and
    an unlinked box forms its own track.
    """
    # Assign node ids in sort order, so linked boxes get nearby ids and a track's minimum id is its first box.
    boxes = checkpoint_rows(
        objects.where((col("source_type") == "video") & Box.of().has_area)
        .where(col("source_id").isNotNull() & col("frame_number").isNotNull())
        .select(*_FRAME_KEY, *BBOX_COLUMNS)
        .distinct()
        .orderBy(*_FRAME_KEY, *BBOX_COLUMNS)
        .withColumn("node", monotonically_increasing_id())
    )
    roots = connected_components(
        _link_overlapping_boxes(boxes, max_gap, crowd_size, strip_size)
    )

    def get_first_box_value(name: str) -> Column:
        return F.max(when(col("node") == col("track"), col(name)))

    return (
        boxes.join(roots, "node", "left")
        .withColumn("track", coalesce("root", "node"))
        .groupBy(*_SERIES_KEY, "track")
        .agg(
            F.min("frame_number").alias("first_frame"),
            *(get_first_box_value(name).alias(name) for name in BBOX_COLUMNS),
            F.max("frame_number").alias("last_frame"),
            count("*").alias("box_count"),
        )
        .drop("track")
    )


def summarize_tracks_per_video(tracks: DataFrame) -> DataFrame:
    """Return the track count, detection count and longest track duration in frames per video and class."""
    duration_frames = col("last_frame").cast("bigint") - col("first_frame") + 1
    return tracks.groupBy(*_SERIES_KEY).agg(
        count("*").alias("individuals"),
        F.sum("box_count").alias("sightings"),
        F.max(duration_frames).alias("longest_stay_frames"),
    )
