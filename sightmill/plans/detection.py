"""Detection jobs that read media and write CSV staging files, without accessing the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from sightmill.imaging.decoders import BITMAP, PNG, Decoder
from sightmill.models import Detector
from sightmill.operators.boxes import (
    allowed_class_ids,
    build_staging_rows,
    with_source_columns,
)
from sightmill.operators.frames import (
    MEDIA_FRAME_COLUMNS,
    MEDIA_TYPES,
    truncate_at_unreadable_frame,
    extract_media_frames,
    split_by_readability,
    find_unreadable_files,
)
from sightmill.operators.inference import detect_and_measure
from sightmill.operators.recorded import annotate_frames
from sightmill.operators.relational import SplitResult, checkpoint_rows
from sightmill.schemas import CAMERA_FRAMES_SCHEMA, STAGING_SCHEMA
from sightmill.sources.media import (
    DEFAULT_FPS,
    read_bitmap_folder,
    read_media_folder,
    read_png_videos,
    with_frame_rates,
)
from sightmill.sources.staging import (
    generate_run_name,
    quarantine_unreadable,
    write_staging,
)
from sightmill.streaming.camera import start_camera_staging
from sightmill.streaming.runtime import read_file_stream

MODES = (*MEDIA_TYPES, "live_camera")


def default_decoder(mode: str) -> Decoder:
    """Return the Java decoder (all common formats) for images, or the PNG decoder for video and camera frames."""
    return BITMAP if mode == "image" else PNG


def read_media(
    spark: SparkSession,
    folder: str,
    source_type: str,
    decoder: Decoder,
    fps: float = DEFAULT_FPS,
    frame_rates: DataFrame | None = None,
    include_files: Sequence[str] = (),
) -> DataFrame:
    """Read a folder's media files, or only ``include_files``, in the format the decoder expects.

    Videos missing from ``frame_rates`` default to ``fps``.
    """
    if decoder is BITMAP:
        if source_type != "image":
            raise ValueError(
                "Java decodes only images; videos need a decoder of their own"
            )
        return read_bitmap_folder(spark, folder, include_files)
    if source_type == "video" and decoder is PNG:
        files = read_png_videos(spark, folder, fps, include_files)
    else:
        files = read_media_folder(spark, folder, source_type, fps, include_files)
    return (
        files
        if frame_rates is None or source_type == "image"
        else with_frame_rates(files, frame_rates)
    )


def measure_media(
    files: DataFrame,
    source_type: str,
    classes: DataFrame,
    load_model: Callable[[], Detector],
    decoder: Decoder,
) -> DataFrame:
    """Return the boxes and colours of allowed objects in every image or video frame, plus a row per unreadable file.

    Inference is expensive, so the result is checkpointed to avoid running the model again.
    """
    if source_type not in MEDIA_TYPES:
        raise ValueError(
            f"Only image and video files can be staged, not {source_type!r}"
        )
    frames = extract_media_frames(files, decoder, [source_type])
    return truncate_at_unreadable_frame(
        detect_and_measure(
            frames, MEDIA_FRAME_COLUMNS, load_model, allowed_class_ids(classes), decoder
        )
    )


def stage_measured(
    measurements: DataFrame,
    classes: DataFrame,
    staging_folder: str,
    run_name: str,
    run_time: datetime,
) -> DataFrame:
    """Stage the output of ``measure_media`` under ``run_name`` and return the rows with their ``file_path``."""
    readable = split_by_readability(measurements, ["file_path"]).rows
    enriched = with_source_columns(readable).withColumn(
        "ingestion_date", lit(f"{run_time:%Y-%m-%d}")
    )
    detections = build_staging_rows(enriched, classes, "file_path", "box_no")
    write_staging(
        detections, staging_folder, run_name, ("file_path", "frame_number", "box_no")
    )
    return detections


def stage_media(
    files: DataFrame,
    source_type: str,
    classes: DataFrame,
    staging_folder: str,
    load_model: Callable[[], Detector],
    decoder: Decoder = PNG,
    run_time: datetime | None = None,
) -> SplitResult:
    """Detect objects in every frame of the images or videos, and stage one row per allowed object.

    Returns the staged rows and the unreadable files. Rows are written in file path order so that
    deduplication is deterministic when files with the same name produce the same box.
    """
    run_time = run_time or datetime.now()
    measurements = measure_media(files, source_type, classes, load_model, decoder)
    run_name = generate_run_name(run_time)
    detections = stage_measured(
        measurements, classes, staging_folder, run_name, run_time
    )
    unreadable = split_by_readability(measurements, ["file_path"]).set_aside
    quarantine_unreadable(unreadable, staging_folder, run_name)
    return SplitResult(detections.select(*STAGING_SCHEMA), unreadable)


def run_detection(
    mode: str,
    input_folder: str,
    classes: DataFrame,
    staging_folder: str,
    load_model: Callable[[], Detector],
    decoder: Decoder | None = None,
    fps: float = DEFAULT_FPS,
    run_time: datetime | None = None,
    frame_rates: DataFrame | None = None,
) -> SplitResult | StreamingQuery:
    """Stage detections from a folder: as a batch for images or videos, or as a stream for live camera frames."""
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {', '.join(MODES)}, not {mode!r}")
    spark = classes.sparkSession
    decoder = decoder or default_decoder(mode)
    if mode == "live_camera":
        frames = read_file_stream(spark, input_folder, CAMERA_FRAMES_SCHEMA)
        checkpoint = f"{staging_folder}/_camera_checkpoint"
        return start_camera_staging(
            frames, classes, staging_folder, checkpoint, load_model, decoder
        )
    files = read_media(spark, input_folder, mode, decoder, fps, frame_rates)
    return stage_media(
        files, mode, classes, staging_folder, load_model, decoder, run_time
    )


def store_annotated_frames(
    files: DataFrame,
    detector_frames: DataFrame,
    classes: DataFrame,
    folder: str,
    decoder: Decoder = PNG,
) -> DataFrame:
    """Write every readable frame, annotated with its detections, to a new table and return that table.

    Files with no readable frames are recorded in the table's quarantine folder (see ``get_quarantine_folder``).
    """
    annotated = annotate_frames(files, detector_frames, classes, decoder).rows
    annotated.write.parquet(folder)
    quarantine_unreadable(
        checkpoint_rows(find_unreadable_files(files, decoder)),
        folder,
        generate_run_name(datetime.now()),
    )
    return files.sparkSession.read.schema(annotated.schema).parquet(folder)
