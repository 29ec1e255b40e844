"""Audit queries on staging and warehouse data that explain what a load did or would do."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from sightmill.functions.numeric import nan_to_null
from sightmill.operators.cleaning import clean_detections
from sightmill.operators.relational import null_safe_join
from sightmill.schemas import BOX_KEY, FRAME_KEY

_SOURCE_KEY = ("source_type", "source_id")


def summarize_detections(
    staged_df: DataFrame, group_cols: Sequence[str] = ("staging_file",)
) -> DataFrame:
    """Summarize each run's detection count, classes, source types, mean confidence and frame range before cleaning."""
    class_names = sort_array(collect_set("class_name"))
    return staged_df.groupBy(*group_cols).agg(
        count("*").alias("total_detections"),
        size(class_names).cast("bigint").alias("unique_classes"),
        class_names.alias("classes_detected"),
        sort_array(collect_set("source_type")).alias("source_types"),
        avg(nan_to_null(col("confidence"))).alias("avg_confidence"),
        F.min("frame_number").alias("first_frame"),
        F.max("frame_number").alias("last_frame"),
    )


def find_detection_id_collisions(staged_df: DataFrame) -> DataFrame:
    """Find detection ids shared by multiple runs or sources, which a frame-keyed load would treat as one frame."""
    id_col, file_col, source_col = map(
        col, ("detection_id", "staging_file", "source_id")
    )
    # Pre-aggregate to one row per (id, file) and one per (id, source). min/max on strings needs a sort, which is
    # far cheaper on the aggregates than on the staged rows.
    counts_df = (
        staged_df.where(id_col.isNotNull())
        .withColumn("detection_id", lower(id_col))
        .groupingSets(
            [(id_col, file_col), (id_col, source_col)], id_col, file_col, source_col
        )
        .count()
    )
    return (
        counts_df.groupBy(id_col)
        .agg(
            F.sum(when(file_col.isNotNull(), col("count"))).alias("row_count"),
            count(file_col).alias("file_count"),
            count(source_col).alias("source_count"),
            F.min(file_col).alias("first_file"),
            F.max(file_col).alias("last_file"),
        )
        .where((col("file_count") > 1) | (col("source_count") > 1))
    )


def find_duplicate_boxes(objects_df: DataFrame) -> DataFrame:
    """Find duplicate box keys, with their total (``copies``) and distinct (``versions``) row counts."""
    return (
        objects_df.groupBy(*objects_df.columns)
        .count()
        .groupBy(*BOX_KEY)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .where(col("copies") > 1)
    )


def reconcile_load(staged_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Count each staged source's clean boxes as loaded, new, or blocked because their frame is already loaded."""
    boxes_df = clean_detections(staged_df).select(*FRAME_KEY, *BOX_KEY)
    for join_key, flag_col in ((BOX_KEY, "has_box"), (FRAME_KEY, "has_frame")):
        boxes_df = null_safe_join(
            boxes_df,
            objects_df.select(*join_key).distinct().withColumn(flag_col, lit(True)),
            join_key,
            "left",
        )
    state = (
        when(col("has_box"), "loaded")
        .when(col("has_frame"), "blocked")
        .otherwise("new")
    )

    tagged_df = boxes_df.select(*_SOURCE_KEY, state.alias("state")).union(
        staged_df.select(*_SOURCE_KEY, lit("staged"))
    )
    return tagged_df.groupBy(*_SOURCE_KEY).agg(
        count_if(col("state") == "staged").alias("staged_rows"),
        count_if(col("state") != "staged").alias("clean_boxes"),
        *(
            count_if(col("state") == name).alias(f"{name}_boxes")
            for name in ("loaded", "blocked", "new")
        ),
    )
