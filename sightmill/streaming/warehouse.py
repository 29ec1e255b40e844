"""Incrementally update the warehouse and its window counts as detections are staged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from sightmill.operators.cleaning import to_warehouse_rows, filter_valid_detections
from sightmill.plans.warehouse_load import (
    AppendReport,
    merge_new_boxes,
    quarantine_overlong_lines,
)
from sightmill.schemas import BOX_KEY
from sightmill.sources.csv_files import with_line_numbers, with_file_metadata
from sightmill.sources.latest import UpsertTable
from sightmill.sources.staging import parse_escaped_staging
from sightmill.sources.tables import ExternalTable
from sightmill.streaming.runtime import (
    EVERY_10_SECONDS,
    Trigger,
    deduplicate_stream,
    read_file_stream,
    start,
)

_WINDOW_KEY_SCHEMA = {
    "source_id": "string",
    "source_type": "string",
    "time_window_10s": "int",
}


def start_warehouse_load(
    staging_df: DataFrame,
    table: ExternalTable,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
    on_append: Callable[[AppendReport], None] = lambda report: None,
) -> StreamingQuery:
    """Append each valid box in a staging stream to the table exactly once, reporting each batch to ``on_append``.

    Batches are deduplicated against the target table. Late rows are therefore always accepted, a frame split across
    batches keeps all its boxes, and a replayed or partially written batch appends only the missing rows.
    """
    table.create()
    # Filter before foreachBatch: predicates are only pushed down to the scan from the streaming plan.
    valid_df = filter_valid_detections(staging_df)
    return start(
        valid_df,
        lambda batch_df, _: on_append(merge_new_boxes(batch_df, table)),
        checkpoint,
        trigger,
    )


def start_staging_folder_load(
    staging_folder: str,
    table: ExternalTable,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Load raw CSV files like ``start_warehouse_load``, mapping columns by header and quarantining overlong lines."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_new_boxes(
            quarantine_overlong_lines(
                parse_escaped_staging(with_line_numbers(batch_df)), table.location
            ),
            table,
        )

    lines = read_file_stream(
        table.create().spark, staging_folder, {"value": "string"}, "text"
    )
    return start(
        with_file_metadata(lines, staging_folder), process_batch, checkpoint, trigger
    )


def window_count_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the target table for ``start_window_counts``."""
    return UpsertTable(
        spark,
        folder,
        {**_WINDOW_KEY_SCHEMA, "count_objects": "bigint"},
        list(_WINDOW_KEY_SCHEMA),
    )


def start_window_counts(
    staging_df: DataFrame,
    target_table: UpsertTable,
    checkpoint: str,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Upsert running counts of distinct valid boxes per source and 10-second window of media time.

    Media time starts at 0 for every source, so it cannot be used for a watermark. Late rows are always counted.
    """
    key_cols = [*BOX_KEY, "time_window_10s"]
    boxes = deduplicate_stream(
        to_warehouse_rows(filter_valid_detections(staging_df)).select(*key_cols),
        key_cols,
    )
    running_counts = boxes.groupBy(*_WINDOW_KEY_SCHEMA).agg(
        count("*").alias("count_objects")
    )
    return start(running_counts, target_table.update, checkpoint, trigger, "update")
