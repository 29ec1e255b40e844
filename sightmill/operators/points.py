"""Spatial aggregations over integer pixel coordinates that avoid pairwise point comparisons.

Both operators take rows with grouping columns, ``x``, ``y`` and ``is_asked``, which flags query points, and return
one row per distinct query point. Rows are pre-aggregated by pixel, so later work is bounded by the frame size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.types import LongType, StructField, StructType

from sightmill.operators.arrow import portable
from sightmill.operators.relational import (
    broadcast_if_small,
    checkpoint_rows,
    estimate_task_count,
)

BLOCK_PIXELS = 250_000

_TILE_SIZE = 512
_CENTRES_PER_BATCH = 1024


def _aggregate_by_pixel(
    points: DataFrame, group_cols: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in weight_cols)
    return checkpoint_rows(
        points.groupBy(*group_cols, "x", "y").agg(
            bool_or("is_asked").alias("is_asked"), *sums
        )
    )


def _apply_per_partition(
    pixels: DataFrame,
    group_cols: Sequence[str],
    partition_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    result_cols: Sequence[str],
    num_tasks: int,
) -> DataFrame:
    """Apply ``func`` to each bounded partition of each group, keeping the group, coordinate and result columns."""
    fields = [
        *(pixels.schema[name] for name in (*group_cols, "x", "y")),
        *(StructField(name, LongType()) for name in result_cols),
    ]
    output_cols = [field.name for field in fields]
    grouped = pixels.repartition(num_tasks, *group_cols, *partition_cols).groupBy(
        *group_cols, *partition_cols
    )
    return grouped.applyInArrow(
        portable(lambda table: func(table).select(output_cols)),
        StructType(fields).toNullable(),
    )


def count_within_radius(
    points: DataFrame, group_cols: Sequence[str], radius: int
) -> DataFrame:
    """Count the rows within ``radius`` of each query point as ``within_radius``, including rows at the point itself.

    Each task processes a tile plus its margin, using prefix sums to total each disc one scanline at a time.
    """
    padded_size = _TILE_SIZE + 2 * radius
    row_offsets = padded_size * np.arange(-radius, radius + 1)[:, None]
    half_widths = np.array(
        [[math.isqrt(radius**2 - dy**2)] for dy in range(-radius, radius + 1)]
    )

    def count_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("place")
        flat_indices = tile["place"].to_numpy()
        prefix_sums = np.append(0, np.cumsum(tile["rows"]))
        query_points = tile.filter(tile["is_asked"])
        totals = []
        for centres in np.array_split(
            query_points["place"].to_numpy(),
            1 + len(query_points) // _CENTRES_PER_BATCH,
        ):
            start = flat_indices.searchsorted(centres + row_offsets - half_widths)
            stop = flat_indices.searchsorted(
                centres + row_offsets + half_widths, "right"
            )
            totals.append((prefix_sums[stop] - prefix_sums[start]).sum(axis=0))
        return query_points.append_column("within_radius", pa.chunked_array(totals))

    tiled = pixels = _aggregate_by_pixel(
        points.withColumn("rows", lit(1)), group_cols, ["rows"]
    )
    for axis in "xy":
        tiles = sequence(
            floor((col(axis) - radius) / _TILE_SIZE),
            floor((col(axis) + radius) / _TILE_SIZE),
        )
        tiled = tiled.withColumn(f"tile_{axis}", explode(tiles))
    local_x, local_y = (col(axis) - col(f"tile_{axis}") * _TILE_SIZE for axis in "xy")
    is_inside = local_x.between(0, _TILE_SIZE - 1) & local_y.between(0, _TILE_SIZE - 1)
    tiled = tiled.withColumns(
        {
            "place": local_y * padded_size + local_x,
            "is_asked": is_inside & col("is_asked"),
        }
    )
    return _apply_per_partition(
        tiled,
        group_cols,
        ["tile_x", "tile_y"],
        count_tile,
        ["within_radius"],
        estimate_task_count(pixels),
    )


def _prefix_dominance_sums(y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row, sum the weights of the preceding rows whose ``y`` is less than or equal to its own.

    The rows before index n decompose into one aligned block per set bit of n. With each block sorted by ``y``,
    its contribution is the difference of two prefix sums.
    """
    size, totals = len(y), np.zeros_like(weights)
    rank = np.unique(y, return_inverse=True)[1]
    for bit in range(size.bit_length()):
        block_ids = np.arange(size) >> bit
        keys = block_ids * size + rank
        order = keys.argsort()
        prefix_sums = np.insert(weights[order].cumsum(axis=0), 0, 0, axis=0)
        is_odd = block_ids % 2 == 1
        stop = keys[order].searchsorted(keys[is_odd] - size, "right")
        totals[is_odd] += (
            prefix_sums[stop] - prefix_sums[(block_ids[is_odd] - 1) << bit]
        )
    return totals


def compute_dominance_sums(
    points: DataFrame,
    group_cols: Sequence[str],
    weight_cols: Sequence[str],
    block_pixels: int = BLOCK_PIXELS,
) -> DataFrame:
    """For each query point, sum ``weight_cols`` over the rows whose ``x`` and ``y`` are both at most its own.

    Each group is hash-partitioned into blocks. A task pairs one block's query points with one block's weights.
    """

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by([("x", "ascending"), ("is_asked", "ascending")])
        totals = _prefix_dominance_sums(
            blocks["y"].to_numpy(),
            np.column_stack([blocks[name] for name in weight_cols]),
        )
        for name, column in zip(weight_cols, totals.T):
            blocks = blocks.drop_columns(name).append_column(name, pa.array(column))
        return blocks.filter(blocks["is_asked"])

    pixels = _aggregate_by_pixel(points, group_cols, weight_cols)
    block_counts = pixels.groupBy(*group_cols).agg(
        ceil(count("*") / block_pixels).alias("blocks")
    )
    with_block_counts = pixels.join(broadcast_if_small(block_counts), list(group_cols))
    block_id = pmod(F.hash("x", "y"), "blocks")
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    query_points = (
        with_block_counts.where("is_asked")
        .withColumns({"asked_block": block_id, **dict.fromkeys(weight_cols, lit(0))})
        .withColumn("weight_block", all_block_ids)
    )
    weighted_points = (
        with_block_counts.where(" OR ".join(f"{name} <> 0" for name in weight_cols))
        .withColumns({"weight_block": block_id, "is_asked": lit(False)})
        .withColumn("asked_block", all_block_ids)
    )
    partial_sums = _apply_per_partition(
        query_points.unionByName(weighted_points),
        group_cols,
        ["asked_block", "weight_block"],
        sum_blocks,
        weight_cols,
        estimate_task_count(pixels),
    )
    return partial_sums.groupBy(*group_cols, "x", "y").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
