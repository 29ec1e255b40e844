"""Streaming jobs that monitor zone infractions and occupancy from camera frames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct
from pyspark.sql.streaming import StreamingQuery

from sightmill.operators.arrow import dedupe_within_batches
from sightmill.operators.relational import (
    broadcast_if_small,
    checkpoint_rows,
    deduplicate_by_key,
    prune_to_values,
)
from sightmill.operators.zones import (
    INFRACTION_COLUMNS,
    INFRACTION_KEY,
    SIGHTING_ORDER,
    select_evidence_frames,
    find_first_infractions,
    compute_frame_occupancy,
    aggregate_window_occupancy,
)
from sightmill.plans.zone_monitor import store_evidence
from sightmill.schemas import EVENTS_SCHEMA, Schema, to_ddl
from sightmill.sources import folders
from sightmill.sources.latest import UpsertTable
from sightmill.streaming.runtime import (
    EVERY_10_SECONDS,
    Trigger,
    deduplicate_stream,
    start,
)

_FRAME_SCHEMA: Schema = {
    "frame_id": "bigint",
    "dispositivo": "string",
    "run_id": "bigint",
    "captured_at": "timestamp_ntz",
}
_DETECTIONS_SCHEMA: Schema = {**_FRAME_SCHEMA, **EVENTS_SCHEMA, "frame_number": "int"}
_IMAGES_SCHEMA: Schema = {**_FRAME_SCHEMA, "png": "binary"}

_OCCUPANCY_SCHEMA: Schema = {
    "dispositivo": "string",
    "window_start": "timestamp_ntz",
    "frame_count": "bigint",
    "person_sightings": "bigint",
    "peak_people": "bigint",
    "infraction_sightings": "bigint",
}


@dataclass(frozen=True)
class InfractionStore:
    """An append-only store of infractions and their evidence images under one directory.

    A detection is appended if it is the earliest seen so far for its key, and reads return the earliest per key.
    Results are therefore independent of arrival order and unaffected by replays.
    """

    spark: SparkSession
    folder: str

    def _read(self, subfolder: str, schema: Schema) -> DataFrame:
        folders.make_folder(self.spark, f"{self.folder}/{subfolder}")
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.folder}/{subfolder}"
        )

    def record(self, frames: DataFrame, zones: DataFrame) -> None:
        """Store infractions from ``frames`` that have a new key or precede the stored detection for their key."""
        candidates = checkpoint_rows(find_first_infractions(frames, zones))
        sort_key = struct(*SIGHTING_ORDER)
        existing_df = (
            prune_to_values(
                self._read("events", _DETECTIONS_SCHEMA), candidates, "run_id"
            )
            .join(
                broadcast_if_small(candidates.select(*INFRACTION_KEY)),
                list(INFRACTION_KEY),
                "left_semi",
            )
            .groupBy(*INFRACTION_KEY)
            .agg(F.min(sort_key).alias("stored"))
        )
        updates = checkpoint_rows(
            candidates.join(existing_df, list(INFRACTION_KEY), "left")
            .where(col("stored").isNull() | (sort_key < col("stored")))
            .select(*_DETECTIONS_SCHEMA)
        )
        if not updates.isEmpty():
            # Write images first so that a failure between the writes cannot leave an event without evidence.
            store_evidence(frames, updates, f"{self.folder}/evidence")
            updates.sortWithinPartitions("run_id").write.mode("append").parquet(
                f"{self.folder}/events"
            )

    def infractions(self) -> DataFrame:
        detections = self._read("events", _DETECTIONS_SCHEMA)
        return deduplicate_by_key(detections, INFRACTION_KEY, SIGHTING_ORDER).select(
            *INFRACTION_COLUMNS
        )

    def evidence(self) -> DataFrame:
        """Return the evidence image for each current infraction, excluding superseded detections."""
        return select_evidence_frames(
            self._read("evidence", _IMAGES_SCHEMA), self.infractions()
        )


def start_zone_monitor(
    frames: DataFrame,
    zones: DataFrame,
    store: InfractionStore,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Track the earliest infraction per device, run and label, replacing it if an earlier detection arrives late."""
    projected_df = frames.select(*_IMAGES_SCHEMA, "frame_number", "boxes")
    return start(
        projected_df,
        lambda batch_df, _: store.record(batch_df, zones),
        checkpoint,
        trigger,
    )


def occupancy_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the target table for ``start_zone_occupancy``."""
    return UpsertTable(
        spark, folder, _OCCUPANCY_SCHEMA, ["dispositivo", "window_start"]
    )


def start_zone_occupancy(
    frames: DataFrame,
    zones: DataFrame,
    target_table: UpsertTable,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Upsert counts of frames, people and forbidden objects per zone and 10-second window of capture time.

    Each frame is reduced to two counts before deduplication to minimize the shuffle. Uploads can arrive days late
    and are always counted by default. With ``watermark_delay``, such as ``"14 days"``, windows that far behind the
    latest one are finalized: their state is evicted, and late data for them is dropped.
    """
    frame_occupancy = compute_frame_occupancy(frames, zones)
    watermark_cols = []
    if watermark_delay is None:
        frame_occupancy = deduplicate_stream(frame_occupancy, ["frame_id"])
    else:
        # Watermarks require a timestamp with a time zone. Any fixed offset works.
        watermark_cols = ["window_utc"]
        frame_occupancy = (
            dedupe_within_batches(frame_occupancy, ["frame_id"])
            .withColumn(
                "window_utc",
                concat(col("window_start").cast("string"), lit("Z")).cast("timestamp"),
            )
            .withWatermark("window_utc", watermark_delay)
            .dropDuplicates(["frame_id", "window_utc"])
        )
    return start(
        aggregate_window_occupancy(frame_occupancy, *watermark_cols),
        target_table.update,
        checkpoint,
        trigger,
        "update",
    )
