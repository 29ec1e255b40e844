"""Log the first infraction of each type per zone camera run and store its image as evidence."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sightmill.models import Detector, PoseModel, RegionDetector
from sightmill.operators.findings import extract_scene_findings
from sightmill.operators.frames import split_by_readability
from sightmill.operators.inference import detect_in_zones, detect_zone_scenes
from sightmill.operators.relational import SplitResult, checkpoint_rows
from sightmill.operators.zones import (
    INFRACTION_COLUMNS,
    select_evidence_frames,
    find_first_infractions,
)
from sightmill.sources.events import append_new_events
from sightmill.sources.tables import append_missing


def store_evidence(frames: DataFrame, infractions: DataFrame, folder: str) -> DataFrame:
    """Append infraction images that are not yet in the evidence table, and return that table."""
    return append_missing(
        select_evidence_frames(frames, infractions), folder, ["run_id", "frame_id"]
    )


def _record_infractions(
    infractions: DataFrame, frames: DataFrame, event_log: str, evidence_folder: str
) -> DataFrame:
    """Store the evidence, then log the infractions, so that every logged event has an image.

    This is idempotent: reprocessing the same frames adds no events or evidence.
    """
    infractions = checkpoint_rows(infractions)
    store_evidence(frames, infractions, evidence_folder)
    append_new_events(infractions, event_log)
    return infractions.select(*INFRACTION_COLUMNS)


def monitor_zones(
    frames: DataFrame, zones: DataFrame, event_log: str, evidence_folder: str
) -> DataFrame:
    """Record and return infractions from the ``boxes`` produced by on-device detectors."""
    return _record_infractions(
        find_first_infractions(frames, zones), frames, event_log, evidence_folder
    )


def monitor_zone_pictures(
    frames: DataFrame,
    zones: DataFrame,
    event_log: str,
    evidence_folder: str,
    load_model: Callable[[], Detector],
) -> SplitResult:
    """Record infractions from raw images: resize each frame, mask it to its zone and run the model.

    Returns the infractions and the unreadable frames.
    """
    detections, unreadable = split_by_readability(
        checkpoint_rows(detect_in_zones(frames, zones, load_model)), ["frame_id"]
    )
    return SplitResult(
        _record_infractions(
            find_first_infractions(detections, zones),
            frames,
            event_log,
            evidence_folder,
        ),
        unreadable,
    )


def analyze_frames(
    frames: DataFrame,
    zones: DataFrame,
    event_log: str,
    evidence_folder: str,
    load_detector: Callable[[], Detector],
    load_pose_model: Callable[[], PoseModel],
    load_face_detector: Callable[[], RegionDetector],
) -> SplitResult:
    """Record infractions like ``monitor_zone_pictures`` and also detect faces and poses, decoding each frame once.

    Returns the output of ``extract_scene_findings`` and the unreadable frames.
    """
    detections = detect_zone_scenes(
        frames, zones, load_detector, load_pose_model, load_face_detector
    )
    scenes, unreadable = split_by_readability(checkpoint_rows(detections), ["frame_id"])
    _record_infractions(
        find_first_infractions(scenes, zones), frames, event_log, evidence_folder
    )
    return SplitResult(extract_scene_findings(scenes, zones), unreadable)
