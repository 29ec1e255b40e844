"""Frame extraction and the shared Python map stage used for all pixel processing.

Frames stay encoded in the ``picture`` column and are decoded inside the task that uses them. Raw pixels are
hundreds of times larger, so they are never shuffled and are only sent to the JVM if the caller requests them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sightmill.functions.temporal import frame_seconds
from sightmill.functions.text import source_name
from sightmill.imaging import png
from sightmill.imaging.decoders import PNG, Decoder, read_until_corrupt
from sightmill.operators.arrow import flat_map_rows
from sightmill.operators.relational import (
    SplitResult,
    broadcast_if_small,
    checkpoint_rows,
    ensure_min_parallelism,
    stack,
    estimate_task_count,
)
from sightmill.schemas import Schema

MEDIA_TYPES = ("image", "video")
MEDIA_FRAME_COLUMNS = ("file_path", "source_type", "fps", "frame_number")

FrameProcessorFactory = Callable[[], Callable[..., tuple]]


def map_frames(
    frames_df: DataFrame,
    keep: Sequence[str],
    output_schema: Schema,
    make_processor: FrameProcessorFactory,
    input_cols: Sequence[str] = (),
    decoder: Decoder = PNG,
    thin_by: Sequence[str] = (),
) -> DataFrame:
    """Decode each ``picture`` and return the ``keep`` columns, ``is_readable`` and the ``output_schema`` columns.

    ``make_processor`` is called once per task. It returns a function that takes a frame and the row's ``input_cols``
    and returns the outputs in schema order. An unreadable picture yields one row with null outputs. A picture
    containing a whole video yields one row per frame, with an incrementing ``frame_number``.
    """
    unreadable_row = (0, False, *[None] * len(output_schema))

    def make_row_mapper() -> Callable[..., Iterator[tuple]]:
        process_frame = make_processor()

        def decode_and_process(picture: bytes | None, *args: object) -> Iterator[tuple]:
            offset = None
            for offset, frame in enumerate(read_until_corrupt(decoder.frames, picture)):
                yield offset, True, *process_frame(frame, *args)
            if offset is None:
                yield unreadable_row

        return decode_and_process

    mapper_schema = {"_offset": "int", "is_readable": "boolean", **output_schema}
    mapped_df = flat_map_rows(
        frames_df,
        keep,
        ["picture", *input_cols],
        mapper_schema,
        make_row_mapper,
        thin_by,
    )
    if "frame_number" in keep:
        mapped_df = mapped_df.withColumn(
            "frame_number", col("frame_number") + col("_offset")
        )
    return mapped_df.drop("_offset")


def map_camera_frames(
    frames_df: DataFrame,
    output_schema: Schema,
    make_processor: FrameProcessorFactory,
    input_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
    devices_df: DataFrame | None = None,
    bulky: bool = False,
    listed_only: bool = True,
) -> DataFrame:
    """Apply ``map_frames`` to the ``png`` column of camera frames, deduplicating by ``frame_id``.

    By default, the output is deduplicated to avoid shuffling images. Set ``bulky`` when the output is larger than the
    images to deduplicate the input instead. If ``devices_df`` is given, its columns can be used in ``input_cols`` and
    each partition is sorted by device. Frames with no matching device are dropped if ``listed_only`` is set, and
    otherwise get null device columns.
    """
    key_cols = ["frame_id"]
    images_df = ensure_min_parallelism(
        frames_df.dropDuplicates(key_cols) if bulky else frames_df, scan=frames_df
    )
    if devices_df is not None:
        join_type = "inner" if listed_only else "left"
        images_df = images_df.join(
            broadcast_if_small(devices_df), "dispositivo", join_type
        ).sortWithinPartitions("dispositivo")
    images_df = images_df.withColumnRenamed("png", "picture")
    mapped_df = map_frames(
        images_df,
        [*key_cols, *keep],
        output_schema,
        make_processor,
        input_cols,
        thin_by=key_cols,
    )
    return mapped_df if bulky else mapped_df.dropDuplicates(key_cols)


def split_by_readability(mapped_df: DataFrame, key_cols: Sequence[str]) -> SplitResult:
    """Split the output of ``map_frames`` into readable frames and the keys of unreadable frames."""
    is_readable = col("is_readable")
    return SplitResult(
        mapped_df.where(is_readable).drop("is_readable"),
        mapped_df.where(~is_readable).select(*key_cols),
    )


def truncate_at_unreadable_frame(mapped_df: DataFrame) -> DataFrame:
    """Checkpoint the output of ``map_frames`` and truncate each video before its first unreadable frame.

    Frames are decoded across many tasks, so the cutoff is only known after decoding. An unreadable first frame is
    kept so that its file still appears in the output.
    """
    mapped_df = checkpoint_rows(mapped_df)
    frame_number = col("frame_number")
    corrupt_files_df = (
        mapped_df.groupBy("file_path")
        .agg(
            F.min(when(~col("is_readable"), frame_number)).alias("_damaged"),
            F.max(frame_number).alias("_last"),
        )
        .where("_damaged IS NOT NULL AND _last > 0")
    )
    if corrupt_files_df.isEmpty():
        return mapped_df
    return (
        mapped_df.join(
            broadcast_if_small(checkpoint_rows(corrupt_files_df)), "file_path", "left"
        )
        .where(
            col("_damaged").isNull()
            | (frame_number < col("_damaged"))
            | (frame_number == 0)
        )
        .select(*mapped_df.columns)
    )


def filter_by_source_type(files_df: DataFrame, *source_types: str) -> DataFrame:
    return files_df.where(col("source_type").isin(*source_types))


def _files_as_single_frames(files_df: DataFrame) -> DataFrame:
    return files_df.withColumns(
        {"frame_number": lit(0), "picture": col("file_bytes")}
    ).select(*MEDIA_FRAME_COLUMNS, "picture")


def _split_videos_into_frames(videos_df: DataFrame, decoder: Decoder) -> DataFrame:
    """Return one row per frame. A video with no frames gets a placeholder row that decoding marks as unreadable."""

    def split_video(data: bytes | None) -> Iterator[tuple]:
        encoded_frames = read_until_corrupt(decoder.split, data)
        yield 0, next(encoded_frames, None)
        yield from enumerate(encoded_frames, 1)

    output_schema = {"frame_number": "int", "picture": "binary"}
    return flat_map_rows(
        videos_df,
        ["file_path", "source_type", "fps"],
        ["file_bytes"],
        output_schema,
        lambda: split_video,
    )


def extract_media_frames(
    files_df: DataFrame,
    decoder: Decoder = PNG,
    source_types: Sequence[str] = MEDIA_TYPES,
) -> DataFrame:
    """Return ``MEDIA_FRAME_COLUMNS`` and an encoded ``picture`` for each frame of the given images and videos.

    Images stay in their input partitions. Videos are split into frames and repartitioned evenly so that a long video
    does not cause a straggler task. If the decoder cannot split videos, each remains one row until it is decoded.
    Frames already split by ``read_png_videos`` pass through unchanged. Apply ``truncate_at_unreadable_frame`` to
    results computed from video frames.
    """
    if "picture" in files_df.columns:
        return ensure_min_parallelism(filter_by_source_type(files_df, *source_types))

    def extract_frames(source_type: str) -> DataFrame:
        filtered_df = filter_by_source_type(files_df, source_type)
        if source_type == "video" and decoder.split:
            return _split_videos_into_frames(filtered_df, decoder).repartition(
                estimate_task_count(filtered_df), "file_path", "frame_number"
            )
        return ensure_min_parallelism(_files_as_single_frames(filtered_df))

    return stack([extract_frames(source_type) for source_type in source_types])


def extract_png_frames(files_df: DataFrame, decoder: Decoder = PNG) -> DataFrame:
    """Return one PNG ``picture`` per frame, regardless of codec, for jobs that join frames to other tables.

    These jobs may decode only a subset of frames, so videos are truncated here before their first corrupt frame.
    """
    if decoder is PNG and "file_bytes" in files_df.columns:
        validating_decoder = PNG._replace(split=partial(png.split, check_pixels=True))
        return stack(
            [
                _files_as_single_frames(filter_by_source_type(files_df, "image")),
                _split_videos_into_frames(
                    filter_by_source_type(files_df, "video"), validating_decoder
                ),
            ]
        )

    def encode_frame(frame: np.ndarray) -> tuple:
        return (png.encode(frame),)

    encoded_df = map_frames(
        extract_media_frames(files_df, decoder),
        MEDIA_FRAME_COLUMNS,
        {"png": "binary"},
        lambda: encode_frame,
        decoder=decoder,
    )
    return truncate_at_unreadable_frame(encoded_df).select(
        *MEDIA_FRAME_COLUMNS, col("png").alias("picture")
    )


def _decode_with_metadata(
    frames_df: DataFrame, decoder: Decoder, pixels: bool
) -> DataFrame:
    def extract_metadata(frame: np.ndarray) -> tuple:
        data = frame.tobytes()
        digest = hashlib.md5(data, usedforsecurity=False).hexdigest()
        return frame.shape[1], frame.shape[0], digest, data if pixels else None

    output_schema = {
        "frame_width": "int",
        "frame_height": "int",
        "pixels_md5": "string",
        "pixels": "binary",
    }
    decoded_df = map_frames(
        frames_df,
        MEDIA_FRAME_COLUMNS,
        output_schema,
        lambda: extract_metadata,
        decoder=decoder,
    ).select(
        "file_path",
        source_name(col("file_path")).alias("source_id"),
        "frame_number",
        frame_seconds(col("source_type"), col("frame_number"), col("fps")).alias(
            "timestamp_sec"
        ),
        "is_readable",
        *output_schema,
    )
    return decoded_df if pixels else decoded_df.drop("pixels")


def decode_images(
    files_df: DataFrame, decoder: Decoder = PNG, pixels: bool = False
) -> DataFrame:
    """Return one row per image with its dimensions and pixel hash, or ``is_readable`` false if decoding fails.

    If ``pixels`` is set, include a ``pixels`` column of BGR bytes in row-major order.
    """
    return _decode_with_metadata(
        extract_media_frames(files_df, decoder, ["image"]), decoder, pixels
    ).drop("timestamp_sec")


def decode_videos(
    files_df: DataFrame, decoder: Decoder = PNG, pixels: bool = False
) -> SplitResult:
    """Decode videos to one row per frame, as in ``decode_images``, truncating each before its first corrupt frame."""
    return split_by_readability(
        truncate_at_unreadable_frame(
            _decode_with_metadata(
                extract_media_frames(files_df, decoder, ["video"]), decoder, pixels
            )
        ),
        ["file_path"],
    )


def find_unreadable_files(files_df: DataFrame, decoder: Decoder = PNG) -> DataFrame:
    """Return the files that have no readable frames, with their sizes. Only the first frame of each is decoded."""

    def check_file(source_type: str, data: bytes | None) -> Iterator[tuple]:
        first_picture = data
        if source_type == "video" and decoder.split:
            first_picture = next(read_until_corrupt(decoder.split, data), None)
        if next(read_until_corrupt(decoder.frames, first_picture), None) is None:
            yield (None if data is None else len(data),)

    media_df = ensure_min_parallelism(filter_by_source_type(files_df, *MEDIA_TYPES))
    return flat_map_rows(
        media_df,
        ["file_path", "source_type"],
        ["source_type", "file_bytes"],
        {"size_bytes": "bigint"},
        lambda: check_file,
    )
