"""Flatten face, eye and smile detections into rows in frame coordinates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnan,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_add,
    when,
)

# Minimum confidence weight required to label each feature.
LABEL_WEIGHTS = {"face": 3.5, "eye": 1.5, "smile": 2.0}


def flatten_faces(
    distinct_frames_df: DataFrame, min_weights: Mapping[str, float] = LABEL_WEIGHTS
) -> DataFrame:
    """Return one row per face, eye and smile. Low-confidence rows are kept with ``passes_threshold`` false."""
    face = col("face")

    def build_row(
        feature: str, index: Column, region: Column, x: Column, y: Column
    ) -> Column:
        passes_threshold = (region.weight >= min_weights[feature]) & ~isnan(
            region.weight
        )
        fields = {
            "feature": lit(feature),
            "feature_no": index,
            "x": x,
            "y": y,
            "w": region.w,
            "h": region.h,
            "weight": region.weight,
            "passes_threshold": coalesce(passes_threshold, lit(False)),
        }
        return when(
            region.isNotNull(),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def build_part_rows(feature: str, regions: Column) -> Column:
        rows = transform(
            regions,
            lambda part, index: build_row(
                feature, index, part, try_add(face.x, part.x), try_add(face.y, part.y)
            ),
        )
        return coalesce(rows, array())

    rows = concat(
        array(build_row("face", lit(0), face, face.x, face.y)),
        build_part_rows("eye", face.eyes),
        build_part_rows("smile", face.smiles),
    )
    return (
        distinct_frames_df.select(
            "frame_id", posexplode("faces").alias("face_no", "face")
        )
        .select("frame_id", "face_no", inline(rows))
        .where(col("feature").isNotNull())
    )


def extract_face_features(
    frames_df: DataFrame, min_weights: Mapping[str, float] = LABEL_WEIGHTS
) -> DataFrame:
    """Deduplicate recorded camera frames by ``frame_id`` and apply ``flatten_faces``."""
    distinct_frames_df = (
        frames_df.where(size("faces") > 0)
        .select("frame_id", "faces")
        .dropDuplicates(["frame_id"])
    )
    return flatten_faces(distinct_frames_df, min_weights)
