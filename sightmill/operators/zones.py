"""Find objects inside camera zones and the infractions they trigger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    translate,
    when,
)

from sightmill.functions.geometry import (
    Box,
    has_finite_corners,
    in_polygon,
    polygon_edges,
)
from sightmill.functions.temporal import format_event_time, window_start
from sightmill.operators.relational import (
    broadcast_if_small,
    checkpoint_rows,
    deduplicate_by_key,
)

# Monitored classes by class ID. Every class except person is forbidden inside a zone.
ZONE_LABELS = {0: "persona", 41: "objetomano", 63: "laptop", 67: "celular"}
PERSON_CLASS_ID = 0

EVIDENCE_PREFIX = "imageneseventos/"

INFRACTION_KEY = ("dispositivo", "run_id", "tipoinfraccion")
SIGHTING_ORDER = ("frame_number", "frame_id")
INFRACTION_COLUMNS = (
    *INFRACTION_KEY,
    "frame_id",
    "imagen",
    "ubicacion",
    "zonainteres",
    "fechahora",
)


def zone_label(class_id: Column) -> Column:
    """Return the label of a monitored class, or null for any other class."""
    return coalesce(
        *(
            when(class_id == monitored_id, label)
            for monitored_id, label in ZONE_LABELS.items()
        )
    )


def _prepare_zone_edges(zones: DataFrame) -> DataFrame:
    edges = polygon_edges(col("vertices"))
    return broadcast_if_small(
        zones.select("dispositivo", "ubicacion", "zonainteres", edges.alias("edges"))
    )


def _is_monitored(box: Column) -> Column:
    return box.class_id.isin(*ZONE_LABELS) & has_finite_corners(box)


def find_zone_sightings(frames: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every monitored box whose centre is in its zone, without deduplicating redelivered frames."""
    box = col("box")
    corners = Box.truncated(box)
    return (
        frames.select("*", posexplode("boxes").alias("box_no", "box"))
        .where(_is_monitored(box))
        .withColumns(
            {
                "label": zone_label(box.class_id),
                "center_x": corners.center_x,
                "center_y": corners.center_y,
                "is_infraction": box.class_id != PERSON_CLASS_ID,
            }
        )
        .join(_prepare_zone_edges(zones), "dispositivo")
        .where(in_polygon(col("center_x"), col("center_y"), col("edges")))
    )


def find_in_zone_objects(frames: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the monitored boxes whose centre is inside or on the edge of their device's polygon.

    Redelivered frames are deduplicated last, when only a few narrow rows are left to shuffle.
    """
    return (
        find_zone_sightings(frames, zones)
        .select(
            "frame_id",
            "box_no",
            "dispositivo",
            "zonainteres",
            "label",
            "center_x",
            "center_y",
            "is_infraction",
        )
        .distinct()
    )


def find_first_infractions(
    frames: DataFrame, zones: DataFrame, evidence_prefix: str = EVIDENCE_PREFIX
) -> DataFrame:
    """Return an event for the first sighting of each forbidden label per device and run.

    The output contains ``INFRACTION_COLUMNS`` plus the frame's ``frame_number`` and ``captured_at``.
    """
    sightings = (
        find_zone_sightings(frames, zones)
        .where("is_infraction")
        .withColumnRenamed("label", "tipoinfraccion")
    )
    event_time = format_event_time(col("captured_at"))
    file_name = concat(
        "tipoinfraccion",
        lit("_infraccion_"),
        translate(event_time, " :", "_-"),
        lit(".jpg"),
    )
    return (
        deduplicate_by_key(sightings, INFRACTION_KEY, SIGHTING_ORDER)
        .withColumns(
            {"imagen": concat(lit(evidence_prefix), file_name), "fechahora": event_time}
        )
        .select(*INFRACTION_COLUMNS, "frame_number", "captured_at")
    )


def select_evidence_frames(frames: DataFrame, infractions: DataFrame) -> DataFrame:
    """Return one row per frame with an infraction, containing its stored image and infraction labels.

    If the set of frame IDs is small enough to broadcast, all other images are filtered out in the scan stage.
    """
    labels = array_join(sort_array(collect_set("tipoinfraccion")), ",")
    labels_by_frame = checkpoint_rows(
        infractions.groupBy("frame_id").agg(labels.alias("infractions"))
    )
    return (
        frames.join(broadcast_if_small(labels_by_frame), "frame_id")
        .select(
            "frame_id", "dispositivo", "run_id", "captured_at", "infractions", "png"
        )
        .dropDuplicates(["frame_id"])
    )


def compute_frame_occupancy(frames: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the in-zone ``people`` and ``forbidden`` objects per frame, for devices that have a zone."""

    def is_in_zone(box: Column) -> Column:
        corners = Box.truncated(box)
        return _is_monitored(box) & in_polygon(
            corners.center_x, corners.center_y, col("edges")
        )

    in_zone_class_ids = coalesce(F.filter("boxes", is_in_zone).class_id, array())
    forbidden_count = size(array_remove("seen", PERSON_CLASS_ID))
    return (
        frames.join(_prepare_zone_edges(zones), "dispositivo")
        .withColumn("seen", in_zone_class_ids)
        .select(
            "frame_id",
            "dispositivo",
            window_start(col("captured_at")).alias("window_start"),
            (size("seen") - forbidden_count).cast("bigint").alias("people"),
            forbidden_count.cast("bigint").alias("forbidden"),
        )
    )


def aggregate_window_occupancy(
    distinct_frames: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Aggregate the output of ``compute_frame_occupancy`` by device and 10-second window of capture time."""
    return distinct_frames.groupBy(
        "dispositivo", "window_start", *extra_group_columns
    ).agg(
        count("*").alias("frame_count"),
        F.sum("people").alias("person_sightings"),
        F.max("people").alias("peak_people"),
        F.sum("forbidden").alias("infraction_sightings"),
    )
