"""Read image and video folders into DataFrames of files or frames.

Each reader loads all files in its folder, or only the full paths listed in ``paths`` if given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    least,
    lit,
    replace,
    startswith,
    substr,
    when,
)

from sightmill.functions.text import path_from_uri, source_name
from sightmill.imaging import png
from sightmill.operators.relational import broadcast_if_small, checkpoint_rows, stack
from sightmill.schemas import Schema
from sightmill.sources.csv_files import with_line_numbers, with_file_metadata
from sightmill.sources.folders import escape_glob

DEFAULT_FPS = 30.0

# Schema of Spark's binaryFile source.
BINARY_FILES_SCHEMA: Schema = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def _build_source_columns(source_type: str, fps: float | None) -> tuple[Column, Column]:
    frame_rate = lit(fps if source_type == "video" else None).cast("double")
    return lit(source_type).alias("source_type"), frame_rate.alias("fps")


def _path(uri: Column) -> Column:
    return replace(path_from_uri(uri), lit(":///"), lit(":/")).alias("file_path")


def _get_input_paths(folder: str, paths: Sequence[str]) -> list[str]:
    return [escape_glob(path) for path in paths or [folder]]


def find_empty_files(
    spark: SparkSession, folder: str, paths: Sequence[str] = ()
) -> DataFrame:
    """Return the ``file_path`` of each zero-byte file. Spark lists these files but produces no rows for them."""
    files = spark.read.format("binaryFile").load(_get_input_paths(folder, paths))
    input_files = spark.createDataFrame(
        [(uri,) for uri in files.inputFiles()], "uri string"
    ).select(_path(col("uri")))
    return checkpoint_rows(
        input_files.join(
            files, input_files["file_path"] == files["path"], "left_anti"
        ).hint("rebalance")
    )


def read_media_folder(
    spark: SparkSession,
    folder: str,
    source_type: str,
    fps: float = DEFAULT_FPS,
    paths: Sequence[str] = (),
) -> DataFrame:
    """Read an ``image`` or ``video`` folder as one row per file, regardless of extension.

    Empty files have null ``file_bytes``. ``fps`` applies to all videos in the folder; see ``with_frame_rates``.
    """
    files = spark.read.format("binaryFile").load(_get_input_paths(folder, paths))
    files = stack(
        [
            files.selectExpr("path AS file_path", "content AS file_bytes"),
            find_empty_files(spark, folder, paths),
        ]
    )
    return files.select(
        "file_path", *_build_source_columns(source_type, fps), "file_bytes"
    )


def read_bitmap_folder(
    spark: SparkSession, folder: str, paths: Sequence[str] = ()
) -> DataFrame:
    """Decode a folder of JPEG, PNG, BMP or GIF images with Spark's image source, for the ``BITMAP`` decoder.

    No Python codec is required. Files that are empty or that Java cannot decode have null ``file_bytes``.
    """
    image = col("image")
    shape_header = format_string(
        "%d %d %d\n", image.height, image.width, image.nChannels
    ).cast("binary")
    bitmap = when(image.height > 0, concat(shape_header, image.data)).alias(
        "file_bytes"
    )
    files = (
        spark.read.format("image")
        .load(_get_input_paths(folder, paths))
        .select(_path(image.origin), bitmap)
    )
    return stack([files, find_empty_files(spark, folder, paths)]).select(
        "file_path", *_build_source_columns("image", None), "file_bytes"
    )


def read_png_videos(
    spark: SparkSession,
    folder: str,
    fps: float = DEFAULT_FPS,
    paths: Sequence[str] = (),
) -> DataFrame:
    """Read videos stored as concatenated PNG files, returning one ``picture`` per ``frame_number``.

    Files are read as text with the PNG end chunk as the line separator, so Spark can split a video of any size
    across tasks and no row holds more than one frame. The first segment not followed by a complete end chunk gets
    a null ``picture``, as does an empty file. Decoding treats that null as the end of the video.
    """
    segments = with_line_numbers(
        with_file_metadata(
            spark.read.text(
                _get_input_paths(folder, paths), lineSep=png.END_CHUNK.decode()
            ),
            folder,
        )
    )
    frame_number = (col("line_no") - 1).cast("int")
    segment_bytes = col("line_text").cast("binary")
    lacks_checksum = (frame_number > 0) & ~startswith(
        segment_bytes, lit(png.END_CHECKSUM)
    )
    first_incomplete_frame = least(
        F.max(frame_number), F.min(when(lacks_checksum, frame_number - 1))
    )
    frame_cutoffs = checkpoint_rows(
        segments.groupBy("file_path").agg(first_incomplete_frame.alias("unfinished"))
    )

    frame_bytes = when(frame_number == 0, segment_bytes).otherwise(
        substr(segment_bytes, lit(len(png.END_CHECKSUM) + 1))
    )
    png_bytes = when(
        frame_number < col("unfinished"),
        concat(frame_bytes, lit(png.END_CHUNK + png.END_CHECKSUM)),
    )
    frames = (
        segments.join(broadcast_if_small(frame_cutoffs), "file_path")
        .where(frame_number <= col("unfinished"))
        .select(
            "file_path", frame_number.alias("frame_number"), png_bytes.alias("picture")
        )
    )
    empty_files = find_empty_files(spark, folder, paths).withColumn(
        "frame_number", lit(0)
    )
    return stack([frames, empty_files]).select(
        "file_path", *_build_source_columns("video", fps), "frame_number", "picture"
    )


def with_frame_rates(videos: DataFrame, frame_rates: DataFrame) -> DataFrame:
    """Override each video's ``fps`` from a lookup table, joining on only the file name in ``file_path``.

    Unmatched videos keep their frame rate. Duplicate lookup entries resolve to the highest rate.
    """
    file_name = source_name(col("file_path"))
    fps_lookup = frame_rates.groupBy(file_name.alias("_name")).agg(
        F.max(col("fps").cast("double")).alias("_fps")
    )
    joined = videos.join(
        broadcast_if_small(fps_lookup), file_name == col("_name"), "left"
    )
    return joined.withColumn("fps", coalesce("_fps", "fps")).select(*videos.columns)
