"""Transform staged detections into warehouse rows: validate, deduplicate, normalise, cast and add features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnan,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from sightmill.functions.geometry import Box
from sightmill.functions.numeric import float32, nan_to_null, round_half_even
from sightmill.functions.temporal import parse_iso_date, time_window
from sightmill.operators.relational import (
    broadcast_if_small,
    checkpoint_rows,
    deduplicate_by_key,
    null_safe_join,
)
from sightmill.schemas import (
    BOX_KEY,
    BBOX_COLUMNS,
    LINE_KEY,
    STAGING_SCHEMA,
    WAREHOUSE_SCHEMA,
)

MIN_CONFIDENCE = 0.5
HIGH_CONFIDENCE = 0.7
LARGE_AREA_RATIO = 0.3
UNKNOWN_CLASS = "unknown"

ROUNDED_COLUMNS = ("bbox_area_ratio", "center_x_norm", "center_y_norm", "timestamp_sec")
ROUNDED_PLACES = 3

DUPLICATE = "duplicate"


def validation_rules(min_confidence: float = MIN_CONFIDENCE) -> dict[str, Column]:
    """Return the conditions a staged row must satisfy, keyed by rejection reason, in evaluation order."""
    confidence = col("confidence")
    has_keys = col("detection_id").isNotNull()
    for bbox_col in BBOX_COLUMNS:
        has_keys &= col(bbox_col).isNotNull()
    has_confidence = confidence.isNotNull() & ~isnan(confidence)
    return {
        "null_keys": has_keys,
        "invalid_box": Box.of().has_area,
        "confidence_range": ~has_confidence | confidence.between(0, 1),
        "low_confidence": has_confidence & (confidence >= min_confidence),
    }


def first_failed_rule(min_confidence: float = MIN_CONFIDENCE) -> Column:
    """Return the name of the first validation rule a row fails, or null for a valid row."""
    return coalesce(
        *(
            when(~condition, name)
            for name, condition in validation_rules(min_confidence).items()
        )
    )


def filter_valid_detections(
    staged_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep rows that pass all ``validation_rules``, using separate filters to allow predicate pushdown."""
    for condition in validation_rules(min_confidence).values():
        staged_df = staged_df.where(condition)
    return staged_df


def dedupe_detections(
    staged_df: DataFrame, order_by: Sequence[Column | str] = LINE_KEY
) -> DataFrame:
    """Keep the first row per box according to ``order_by``, as duplicates may differ in confidence and time."""
    return deduplicate_by_key(staged_df, BOX_KEY, order_by)


def normalize_detections(staged_df: DataFrame) -> DataFrame:
    """Lowercase the detection ID, fill null class names and round the ratio and timestamp columns."""
    detection_id = col("detection_id")
    return staged_df.withColumns(
        {
            "detection_id": when(detection_id == " ", "_").otherwise(
                lower(detection_id)
            ),
            "class_name": coalesce("class_name", lit(UNKNOWN_CLASS)),
            **{
                name: round_half_even(nan_to_null(col(name)), ROUNDED_PLACES)
                for name in ROUNDED_COLUMNS
            },
        }
    )


def cast_detections(staged_df: DataFrame) -> DataFrame:
    """Cast to warehouse types: doubles get float32 precision and the date becomes a midnight timestamp."""
    double_cols = [
        name for name, data_type in STAGING_SCHEMA.items() if data_type == "double"
    ]
    return staged_df.withColumns(
        {
            **{name: col(name).cast("float").cast("double") for name in double_cols},
            "ingestion_date": parse_iso_date(col("ingestion_date")),
        }
    )


def add_features(
    detections_df: DataFrame,
    large_area_ratio: float = LARGE_AREA_RATIO,
    high_confidence: float = HIGH_CONFIDENCE,
) -> DataFrame:
    """Add the size and confidence flags and the 10-second window. A flag is 0 if its input is null or NaN."""

    def to_flag(condition: Column) -> Column:
        return coalesce(condition, lit(False)).cast("tinyint")

    ratio, confidence, seconds = (
        nan_to_null(col(name))
        for name in ("bbox_area_ratio", "confidence", "timestamp_sec")
    )
    return detections_df.withColumns(
        {
            "is_large_object": to_flag(ratio.cast("float") > float32(large_area_ratio)),
            "is_high_conf": to_flag(
                confidence.cast("float") >= float32(high_confidence)
            ),
            "time_window_10s": time_window(col("source_type"), seconds),
        }
    )


def to_warehouse_rows(valid_df: DataFrame) -> DataFrame:
    """Build the 31 warehouse columns. All transformations are row-level, so streaming input is supported."""
    return add_features(cast_detections(normalize_detections(valid_df))).select(
        *WAREHOUSE_SCHEMA
    )


def clean_detections(
    staged_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Run the full cleaning pipeline with a single shuffle, keeping the earliest valid line for each box."""
    return to_warehouse_rows(
        dedupe_detections(filter_valid_detections(staged_df, min_confidence))
    )


def rejected_detections(
    staged_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the staged rows that cleaning drops, unchanged, with the rejection reason in ``rule_name``."""
    line_key = struct(*LINE_KEY)
    # Aggregate only keys and line numbers. Grouping by a hash first makes the underlying sort cheap.
    duplicate_keys_df = checkpoint_rows(
        filter_valid_detections(staged_df, min_confidence)
        .groupBy(xxhash64(*BOX_KEY), *BOX_KEY)
        .agg(F.min(line_key).alias("_kept_line"), count("*").alias("_copies"))
        .where(col("_copies") > 1)
        .select(*BOX_KEY, "_kept_line")
    )
    rule_name = coalesce(
        first_failed_rule(min_confidence), when(line_key > col("_kept_line"), DUPLICATE)
    )
    return (
        null_safe_join(
            staged_df, broadcast_if_small(duplicate_keys_df), BOX_KEY, "left"
        )
        .select(*staged_df.columns, rule_name.alias("rule_name"))
        .where(col("rule_name").isNotNull())
    )


def cleaning_funnel(
    staged_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Count the input, removed and remaining rows for each rule in a single scan."""
    rule_names = list(validation_rules(min_confidence))
    failed_rule = col("fault")
    row_count = col("count")
    # Group valid rows by box key to count duplicates, and invalid rows only by the rule they failed.
    counts_df = (
        staged_df.withColumn("fault", first_failed_rule(min_confidence))
        .groupBy(
            failed_rule,
            *(when(failed_rule.isNull(), col(name)).alias(name) for name in BOX_KEY),
        )
        .count()
    )
    removed = {name: when(failed_rule == name, row_count) for name in rule_names}
    removed[DUPLICATE] = when(failed_rule.isNull(), row_count - 1)
    totals_df = counts_df.agg(
        *(
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in {"staged": row_count, **removed}.items()
        )
    )

    steps, rows_in = [], col("staged")
    for step_no, name in enumerate(removed, 1):
        rows_left = rows_in - col(name)
        steps.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(name).alias("rule_name"),
                rows_in.alias("rows_in"),
                col(name).alias("rows_removed"),
                rows_left.alias("rows_left"),
            )
        )
        rows_in = rows_left
    return totals_df.select(inline(array(*steps)))
