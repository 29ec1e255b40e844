"""Stage detections from incoming images and videos, and maintain a manifest of processed files.

These streams are stateless: the checkpoint tracks discovered files, and the manifest tracks processed ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from sightmill.imaging.decoders import BITMAP, PNG, Decoder
from sightmill.models import Detector
from sightmill.operators.frames import MEDIA_TYPES, filter_by_source_type
from sightmill.operators.relational import (
    anti_join_stored,
    broadcast_if_small,
    checkpoint_rows,
    checkpoint_and_count,
    create_empty_df,
    prune_to_values,
    stack,
)
from sightmill.plans.detection import measure_media, read_media, stage_measured
from sightmill.schemas import PROCESSED_FILES_SCHEMA, to_ddl
from sightmill.sources import folders
from sightmill.sources.delivery import FileCommitter
from sightmill.sources.media import BINARY_FILES_SCHEMA, DEFAULT_FPS, find_empty_files
from sightmill.streaming.runtime import (
    EVERY_10_SECONDS,
    Trigger,
    get_batch_name,
    read_file_stream,
    start,
)

FILES_PER_BATCH = 50_000


def read_processed_files(spark: SparkSession, record_folder: str) -> DataFrame:
    """Read the manifest: readable frame count and staging metrics per processed file. Empty if it does not exist."""
    if not folders.exists(spark, record_folder):
        return create_empty_df(spark, PROCESSED_FILES_SCHEMA)
    return spark.read.schema(to_ddl(PROCESSED_FILES_SCHEMA)).parquet(
        folders.escape_glob(record_folder)
    )


def _summarize_files(measurements: DataFrame, detections: DataFrame) -> DataFrame:
    """Build one manifest row per file. Every file appears in ``measurements``, even if it is unreadable."""
    frame_counts = measurements.groupBy("file_path", "source_type").agg(
        count_if("is_readable").alias("frame_count")
    )
    detection_stats = detections.groupBy("file_path", "source_type").agg(
        count("*").alias("staged_rows"),
        count_distinct("frame_number").alias("frames_with_objects"),
        F.max("timestamp_sec").alias("last_object_sec"),
    )
    summaries = frame_counts.join(detection_stats, ["file_path", "source_type"], "left")
    return summaries.fillna(0, ["staged_rows", "frames_with_objects"]).select(
        *PROCESSED_FILES_SCHEMA
    )


@dataclass(frozen=True)
class MediaIngest:
    """Detection settings and staging and manifest paths. ``run_time`` dates the rows and defaults to the batch time."""

    classes: DataFrame
    load_model: Callable[[], Detector]
    staging_folder: str
    record_folder: str
    run_time: datetime | None = None

    def unfinished(self, incoming_df: DataFrame) -> DataFrame:
        """Return the ``file_path`` and ``source_type`` of images and videos that are not yet in the manifest."""
        paths_df, path_count = checkpoint_and_count(
            filter_by_source_type(incoming_df, *MEDIA_TYPES)
            .select("file_path", "source_type")
            .distinct()
        )
        if not folders.exists(incoming_df.sparkSession, self.record_folder):
            return paths_df
        processed_df = prune_to_values(
            read_processed_files(incoming_df.sparkSession, self.record_folder),
            paths_df,
            "file_path",
        )
        return checkpoint_rows(
            anti_join_stored(paths_df, processed_df, ["file_path"], path_count)
        )

    def process(
        self, inputs: Mapping[str, tuple[DataFrame, Decoder]], batch_name: str
    ) -> None:
        """Stage detections from the files of each source type, then add the files to the manifest.

        Both writes are idempotent per batch name, so a batch replayed after a restart writes only the missing output.
        """
        measurements = stack(
            [
                measure_media(
                    files, source_type, self.classes, self.load_model, decoder
                )
                for source_type, (files, decoder) in inputs.items()
            ]
        )
        run_time = self.run_time or datetime.now()
        detections = stage_measured(
            measurements,
            self.classes,
            self.staging_folder,
            f"detections_media_{batch_name}",
            run_time,
        )
        manifest_df = _summarize_files(measurements, detections).sort("file_path")
        FileCommitter(
            measurements.sparkSession, self.record_folder, f"files_{batch_name}"
        ).deliver(manifest_df.write.parquet)


def start_media_ingest(
    files: DataFrame,
    config: MediaIngest,
    checkpoint: str,
    decoder: Decoder = PNG,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Process a stream of ``MEDIA_FILES_SCHEMA`` rows, skipping paths already processed in an earlier batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = config.unfinished(batch_df)
        if not pending_df.isEmpty():
            new_files = batch_df.join(
                broadcast_if_small(pending_df),
                ["file_path", "source_type"],
                "left_semi",
            )
            config.process(
                dict.fromkeys(MEDIA_TYPES, (new_files, decoder)),
                get_batch_name(batch_df, batch_id),
            )

    return start(files, process_batch, checkpoint, trigger)


def watch_media_folders(
    image_folder: str,
    video_folder: str,
    config: MediaIngest,
    checkpoint: str,
    video_decoder: Decoder = PNG,
    image_decoder: Decoder = BITMAP,
    fps: float = DEFAULT_FPS,
    frame_rates: DataFrame | None = None,
    trigger: Trigger = EVERY_10_SECONDS,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Process every file that arrives in the image or video directory, regardless of its age.

    Files must be added atomically, e.g. by a rename. Videos not listed in ``frame_rates`` default to ``fps``. Only
    paths are streamed, up to ``files_per_batch`` per directory per trigger. Unprocessed files are then loaded with a
    batch read, so processed files are never reopened and long videos are split across tasks.
    """
    spark = config.classes.sparkSession
    sources = {
        "image": (image_folder, image_decoder),
        "video": (video_folder, video_decoder),
    }

    def read_path_stream(source_type: str, folder: str) -> DataFrame:
        files = read_file_stream(
            spark,
            folder,
            BINARY_FILES_SCHEMA,
            "binaryFile",
            maxFilesPerTrigger=files_per_batch,
        )
        return files.select(
            col("path").alias("file_path"), lit(source_type).alias("source_type")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # An empty file triggers a micro-batch but produces no row in it.
        empty_file_dfs = (
            find_empty_files(spark, sources[source_type][0]).withColumn(
                "source_type", lit(source_type)
            )
            for source_type in sources
        )
        pending_files = config.unfinished(stack([batch_df, *empty_file_dfs])).collect()
        inputs = {}
        for source_type, (folder, decoder) in sources.items():
            if paths := [
                file.file_path
                for file in pending_files
                if file.source_type == source_type
            ]:
                inputs[source_type] = (
                    read_media(
                        spark, folder, source_type, decoder, fps, frame_rates, paths
                    ),
                    decoder,
                )
        if inputs:
            config.process(inputs, get_batch_name(batch_df, batch_id))

    return start(
        stack(
            [
                read_path_stream(source_type, folder)
                for source_type, (folder, _) in sources.items()
            ]
        ),
        process_batch,
        checkpoint,
        trigger,
    )
