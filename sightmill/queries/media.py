"""Queries on the images and videos in ``media_files``. Those that need a model use the marker detector."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightmill.functions.geometry import Box
from sightmill.models.markers import load_detector
from sightmill.operators import frames, inference, recorded
from sightmill.operators.boxes import explode_boxes
from sightmill.plans import detection, reporting
from sightmill.sources.dataset import read_table
from sightmill.sources.folders import create_temp_folder

# A fixed run time keeps the staged rows deterministic across runs.
RUN_TIME = datetime(2025, 6, 1)


def _read_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "media_files")


def _read_object_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_classes")


def scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and pixel digest of each image, flagging unreadable images."""
    return frames.decode_images(_read_media_files(spark, data_dir))


def explode_video_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video frame, with its timestamp, size and pixel digest."""
    return frames.decode_videos(_read_media_files(spark, data_dir)).rows


def unreadable_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return images and videos that have no readable frames."""
    return frames.find_unreadable_files(_read_media_files(spark, data_dir))


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding boxes detected in every image and video frame, without class or score filtering."""
    frames_df = frames.extract_media_frames(_read_media_files(spark, data_dir))
    detections_df = frames.truncate_at_unreadable_frame(
        inference.detect_objects(
            frames_df, ["file_path", "frame_number"], load_detector
        )
    )
    return explode_boxes(
        frames.split_by_readability(detections_df, ["file_path"]).rows
    ).select(
        "file_path",
        "frame_number",
        "box.class_id",
        *Box.truncated(col("box")).columns(),
        "box.score",
    )


def box_mean_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean colour and colour name of each recorded bounding box with available pixel data."""
    return recorded.compute_box_mean_colors(
        read_table(spark, data_dir, "detector_frames"),
        _read_media_files(spark, data_dir),
    )


def annotate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each frame with its recorded detections, write the images, and read them back."""
    return detection.store_annotated_frames(
        _read_media_files(spark, data_dir),
        read_table(spark, data_dir, "detector_frames"),
        _read_object_classes(spark, data_dir),
        f"{create_temp_folder(spark)}/annotated",
    )


def _stage_media(spark: SparkSession, data_dir: str, source_type: str) -> DataFrame:
    files_df = _read_media_files(spark, data_dir)
    classes_df = _read_object_classes(spark, data_dir)
    staging_dir = f"{create_temp_folder(spark)}/staging"
    return detection.stage_media(
        files_df, source_type, classes_df, staging_dir, load_detector, run_time=RUN_TIME
    ).rows


def images_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one enriched row per allowed object in the images, and return those rows."""
    return _stage_media(spark, data_dir, "image")


def videos_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one enriched row per allowed object in each video frame, and return those rows."""
    return _stage_media(spark, data_dir, "video")


def media_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage video detections, load them into a new warehouse, and return the union of its five reports."""
    files_df = _read_media_files(spark, data_dir)
    classes_df = _read_object_classes(spark, data_dir)
    temp_dir = create_temp_folder(spark)
    return reporting.media_to_reports(
        files_df,
        classes_df,
        f"{temp_dir}/staging",
        f"{temp_dir}/objects",
        load_detector,
        run_time=RUN_TIME,
    ).stacked()
