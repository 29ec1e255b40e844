"""Compute carried-object flags and nearby-object counts for each detected person.

Sparse frames are processed by collecting their objects into a small array. Dense frames of any size use sums
over centre and corner points to avoid pairwise comparisons. Both paths produce the same result.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exists,
    inline,
    lit,
    size,
    struct,
    when,
)

from sightmill.functions.geometry import Box
from sightmill.operators.points import count_within_radius, compute_dominance_sums
from sightmill.operators.relational import (
    checkpoint_rows,
    find_skewed_keys,
    null_safe_join,
)
from sightmill.operators.reports import PERSON
from sightmill.schemas import BBOX_COLUMNS

# Maps each flag column to an object class. The flag is set when an object of that class overlaps the person.
CARRIED_OBJECT_CLASSES = {"has_backpack": "backpack", "has_cellphone": "cell phone"}
NEARBY_RADIUS_PIXELS = 100
DENSE_FRAME_THRESHOLD = 128

_FRAME_KEY = ("source_type", "source_id", "frame_number", "ingestion_date")


def compute_person_context(
    detections_df: DataFrame,
    radius: int = NEARBY_RADIUS_PIXELS,
    crowd_size: int = DENSE_FRAME_THRESHOLD,
) -> DataFrame:
    """Return each person's ``CARRIED_OBJECT_CLASSES`` flags and the count of other centres within ``radius``.

    Objects are deduplicated by class and bounding box within each frame.
    """
    objects_df = detections_df.select(*_FRAME_KEY, "class_name", *BBOX_COLUMNS)
    skewed_keys_df = find_skewed_keys(objects_df, _FRAME_KEY, crowd_size)
    if skewed_keys_df is None:
        return _compute_sparse_frame_context(objects_df, radius)
    sparse_context_df = _compute_sparse_frame_context(
        null_safe_join(objects_df, skewed_keys_df, _FRAME_KEY, "left_anti"), radius
    )
    return sparse_context_df.unionByName(
        _compute_dense_frame_context(
            checkpoint_rows(
                null_safe_join(objects_df, skewed_keys_df, _FRAME_KEY).distinct()
            ),
            radius,
        )
    )


def _with_centres(objects_df: DataFrame) -> DataFrame:
    return objects_df.withColumns(
        {"x": Box.of().center_x.cast("bigint"), "y": Box.of().center_y.cast("bigint")}
    )


def _compute_sparse_frame_context(objects_df: DataFrame, radius: int) -> DataFrame:
    """Compute person context for frames known to contain few objects."""

    def overlaps_class(class_name: str) -> Column:
        return exists(
            "others",
            lambda other: (other.class_name == class_name)
            & Box.of().overlaps(Box.inside(other)),
        )

    def is_within_radius(other: Column) -> Column:
        dx = (other.x - col("x")).cast("double")
        dy = (other.y - col("y")).cast("double")
        return dx * dx + dy * dy <= radius**2

    return (
        _with_centres(objects_df)
        .groupBy(*_FRAME_KEY)
        .agg(collect_set(struct("class_name", *BBOX_COLUMNS, "x", "y")).alias("others"))
        .select("*", inline(F.filter("others", lambda obj: obj.class_name == PERSON)))
        .select(
            *_FRAME_KEY,
            *BBOX_COLUMNS,
            *(
                overlaps_class(class_name).alias(flag)
                for flag, class_name in CARRIED_OBJECT_CLASSES.items()
            ),
            (size(F.filter("others", is_within_radius)) - 1)
            .cast("bigint")
            .alias("nearby_objects"),
        )
    )


def _compute_dense_frame_context(objects_df: DataFrame, radius: int) -> DataFrame:
    """Compute person context for dense frames, each identified by the ``crowd`` column."""
    objects_df = _with_centres(objects_df).withColumn(
        "is_asked", col("class_name") == PERSON
    )
    return (
        objects_df.where("is_asked")
        .join(_count_overlaps(objects_df), ["crowd", *BBOX_COLUMNS], "left")
        .join(count_within_radius(objects_df, ["crowd"], radius), ["crowd", "x", "y"])
        .select(
            *_FRAME_KEY,
            *BBOX_COLUMNS,
            *(
                coalesce(col(flag) > 0, lit(False)).alias(flag)
                for flag in CARRIED_OBJECT_CLASSES
            ),
            (col("within_radius") - 1).alias("nearby_objects"),
        )
    )


def _count_overlaps(objects_df: DataFrame) -> DataFrame:
    """Count the objects overlapping each person, per class in ``CARRIED_OBJECT_CLASSES``, using only box corners.

    On one axis, the overlap count is the number of boxes that start before the person's box ends, minus those that
    end at or before its start. On two axes, inclusion-exclusion gives four signed counts of corner points.
    """

    def explode_corners(
        boxes_df: DataFrame, xs: tuple[Column, Column], ys: tuple[Column, Column]
    ) -> DataFrame:
        points = (
            struct(
                lit(index).alias("corner"),
                lit(x_sign * y_sign).alias("sign"),
                x.alias("x"),
                y.alias("y"),
            )
            for index, ((x, x_sign), (y, y_sign)) in enumerate(
                product(zip(xs, (1, -1)), zip(ys, (1, -1)))
            )
        )
        return (
            boxes_df.where(box.has_area)
            .drop("x", "y")
            .select("*", inline(array(*points)))
        )

    box, class_name = Box.of(), col("class_name")
    items_df = objects_df.where(class_name.isin(*CARRIED_OBJECT_CLASSES.values()))
    item_corners_df = explode_corners(
        items_df, (box.x_min + 1, box.x_max), (box.y_min + 1, box.y_max)
    )
    person_corners_df = explode_corners(
        objects_df.where("is_asked"), (box.x_max, box.x_min), (box.y_max, box.y_min)
    )
    weights = {
        flag: when(class_name == name, col("sign")).otherwise(0)
        for flag, name in CARRIED_OBJECT_CLASSES.items()
    }
    counts_df = compute_dominance_sums(
        item_corners_df.union(person_corners_df).withColumns(weights),
        ["crowd", "corner"],
        list(CARRIED_OBJECT_CLASSES),
    )
    return (
        null_safe_join(person_corners_df, counts_df, ["crowd", "corner", "x", "y"])
        .groupBy("crowd", *BBOX_COLUMNS)
        .agg(*(F.sum(flag).alias(flag) for flag in CARRIED_OBJECT_CLASSES))
    )
