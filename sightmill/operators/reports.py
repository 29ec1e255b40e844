"""Reports over the warehouse table. Strings match exactly, nulls form their own group and duplicates are counted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from sightmill.functions.numeric import nan_to_null, percent_half_up
from sightmill.operators.cleaning import UNKNOWN_CLASS
from sightmill.operators.relational import stack

PERSON = "person"

# Minimum source and class coverage required of each daily load.
MIN_IMAGES = 20
MIN_IMAGE_CLASSES = 15
MIN_VIDEOS = 2
MIN_VIDEO_CLASSES = 10


def objects_per_class(objects: DataFrame) -> DataFrame:
    """Count distinct detection ids per class. An id identifies a frame, so two people in one frame count once."""
    return objects.groupBy("class_id", "class_name").agg(
        count_distinct("detection_id").alias("total_objetos")
    )


def people_per_video(objects: DataFrame) -> DataFrame:
    """Count person detections per video. One person in ten frames counts ten times."""
    return (
        objects.where((col("class_name") == PERSON) & (col("source_type") == "video"))
        .groupBy(col("source_id").alias("video_file_name"))
        .agg(F.count("*").alias("people_count"))
    )


def _compute_mean_areas(objects: DataFrame) -> DataFrame:
    return objects.groupBy("class_name").agg(
        avg("area_pixels").alias("pixels_avg_area"),
        avg(nan_to_null(col("bbox_area_ratio"))).alias("bbox_avg_area"),
    )


def mean_area_per_class(objects: DataFrame) -> DataFrame:
    """Compute the mean box area per class, in pixels and as a fraction of the frame, largest fraction first."""
    return _compute_mean_areas(objects).orderBy(
        desc_nulls_last("bbox_avg_area"), "class_name"
    )


def count_objects_by_color(objects: DataFrame) -> DataFrame:
    return objects.groupBy("class_name", "dominant_color_name").agg(
        F.count("*").alias("count_objects_per_color")
    )


def color_distribution(objects: DataFrame) -> DataFrame:
    """Compute each colour's count and percentage within its class. Each window partition has one row per colour."""
    count = col("count_objects_per_color")
    class_total = F.sum(count).over(Window.partitionBy("class_name"))
    return count_objects_by_color(objects).withColumn(
        "pct_per_class_and_color", percent_half_up(count, class_total)
    )


def objects_per_time_window(objects: DataFrame) -> DataFrame:
    """Count objects per source and 10-second window. Empty windows are omitted."""
    return objects.groupBy("source_id", "source_type", "time_window_10s").agg(
        F.count("*").alias("count_objects")
    )


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "objects_per_class": objects_per_class,
    "people_per_video": people_per_video,
    "mean_area_per_class": mean_area_per_class,
    "color_distribution": color_distribution,
    "objects_per_time_window": objects_per_time_window,
}

_STACKED_COLUMN_RENAMES = {
    "video_file_name": "source_id",
    "total_objetos": "total",
    "people_count": "total",
    "count_objects_per_color": "total",
    "count_objects": "total",
}
_STACKED_COLUMNS = (
    "report",
    "class_id",
    "class_name",
    "source_id",
    "source_type",
    "dominant_color_name",
    "time_window_10s",
    "total",
    "pixels_avg_area",
    "bbox_avg_area",
    "pct_per_class_and_color",
)


def build_report_suite(objects: DataFrame) -> dict[str, DataFrame]:
    """Build the five standard reports, keyed by name, each with its own schema."""
    return {name: build_report(objects) for name, build_report in REPORTS.items()}


def build_stacked_reports(objects: DataFrame) -> DataFrame:
    """Union the five standard reports into one unordered table. Columns that a report doesn't use are null."""
    unordered_reports = {**REPORTS, "mean_area_per_class": _compute_mean_areas}
    report_dfs = [
        build_report(objects)
        .withColumnsRenamed(_STACKED_COLUMN_RENAMES)
        .withColumn("report", lit(name))
        for name, build_report in unordered_reports.items()
    ]
    return stack(report_dfs).select(*_STACKED_COLUMNS)


def detections_per_class(objects: DataFrame) -> DataFrame:
    """Count boxes per class, most frequent first. Unlike ``objects_per_class``, two people in a frame count twice."""
    counts = objects.groupBy("class_name").agg(F.count("*").alias("total_detections"))
    return counts.orderBy(desc("total_detections"), "class_name")


def people_per_source(objects: DataFrame) -> DataFrame:
    """Count person detections per source, including images and the camera as well as videos."""
    return (
        objects.where(col("class_name") == PERSON)
        .groupBy("source_id")
        .agg(F.count("*").alias("person_count"))
    )


def objects_over_time(objects: DataFrame) -> DataFrame:
    """Count objects per 10-second window across all sources, in chronological order."""
    counts = objects.groupBy("time_window_10s").agg(
        F.count("*").alias("objects_in_window")
    )
    return counts.orderBy(asc_nulls_last("time_window_10s"))


def class_region_profile(objects: DataFrame) -> DataFrame:
    """Compute each class's distribution over frame regions, with counts of large and high-confidence detections."""
    return (
        objects.groupBy("class_name", "position_region")
        .agg(
            F.count("*").alias("detections"),
            count_if(col("is_large_object") == 1).alias("large_objects"),
            count_if(col("is_high_conf") == 1).alias("high_conf_objects"),
        )
        .withColumn(
            "total_detections",
            F.sum("detections").over(Window.partitionBy("class_name")),
        )
        .withColumn("share_of_class", col("detections") / col("total_detections"))
    )


def class_coverage(objects: DataFrame) -> DataFrame:
    """Check that each day's images and videos meet the minimum source and class counts, with people in every video."""
    class_name = col("class_name")
    source_count = col("source_count")
    class_count = col("class_count")
    meets_image_coverage = (source_count >= MIN_IMAGES) & (
        class_count >= MIN_IMAGE_CLASSES
    )
    meets_video_coverage = (
        (source_count >= MIN_VIDEOS)
        & (class_count >= MIN_VIDEO_CLASSES)
        & (col("sources_with_people") == source_count)
    )
    return (
        objects.where(col("source_type").isin("image", "video"))
        .groupBy(
            "source_type", col("ingestion_date").cast("date").alias("ingestion_day")
        )
        .agg(
            count_distinct("source_id").alias("source_count"),
            count_distinct(when(class_name == PERSON, col("source_id"))).alias(
                "sources_with_people"
            ),
            count_distinct(when(class_name != UNKNOWN_CLASS, class_name)).alias(
                "class_count"
            ),
        )
        .withColumn(
            "meets_requirement",
            when(col("source_type") == "image", meets_image_coverage).otherwise(
                meets_video_coverage
            ),
        )
    )
