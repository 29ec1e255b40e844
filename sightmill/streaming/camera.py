"""Detect objects in a live stream of camera frames and write them to staging."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from sightmill.imaging.decoders import PNG, Decoder
from sightmill.models import Detector
from sightmill.operators.boxes import allowed_class_ids, build_staging_rows
from sightmill.operators.frames import split_by_readability
from sightmill.operators.inference import detect_and_measure
from sightmill.operators.relational import checkpoint_rows
from sightmill.schemas import CAMERA_FPS
from sightmill.sources.staging import quarantine_unreadable, write_staging
from sightmill.streaming.runtime import (
    EVERY_10_SECONDS,
    Trigger,
    get_batch_name,
    deduplicate_stream,
    start,
)

CAMERA_SOURCE_ID = "live_camera"


def start_camera_staging(
    frames: DataFrame,
    classes: DataFrame,
    staging_folder: str,
    checkpoint: str,
    load_model: Callable[[], Detector],
    decoder: Decoder = PNG,
    trigger: Trigger = EVERY_10_SECONDS,
    remember_for: str | None = None,
) -> StreamingQuery:
    """Stage each frame's detections of allowed classes exactly once, even if the frame is late or duplicated.

    Inference runs in the tasks that read the images, and only its small output is deduplicated, so images are never
    shuffled. ``remember_for`` sets the TTL of the deduplication state. Each micro-batch's output is named by query ID
    and batch ID, so replaying a batch after a restart is idempotent.
    """
    key_cols = ["frame_id"]
    passthrough_cols = ("frame_id", "frame_number", "captured_at")
    images = frames.withColumnRenamed("png", "picture")
    inference_results = detect_and_measure(
        images,
        passthrough_cols,
        load_model,
        allowed_class_ids(classes),
        decoder,
        thin_by=key_cols,
    )
    measurements = deduplicate_stream(
        inference_results, key_cols, remember_for, is_thinned=True
    ).withColumns(
        {
            "source_type": lit("camera"),
            "source_id": lit(CAMERA_SOURCE_ID),
            "timestamp_sec": col("frame_number") / CAMERA_FPS,
            "ingestion_date": col("captured_at").cast("date").cast("string"),
        }
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_name = f"detections_camera_{get_batch_name(batch_df, batch_id)}"
        readable_df, unreadable_df = split_by_readability(
            checkpoint_rows(batch_df), ["frame_id"]
        )
        write_staging(
            build_staging_rows(readable_df, classes), staging_folder, output_name
        )
        quarantine_unreadable(unreadable_df, staging_folder, output_name)

    return start(measurements, process_batch, checkpoint, trigger)
