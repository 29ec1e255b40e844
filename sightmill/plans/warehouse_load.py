"""Load staged detections into the warehouse table, as a full refresh or incrementally by frame or box key."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from sightmill.operators.cleaning import (
    DUPLICATE,
    MIN_CONFIDENCE,
    clean_detections,
    first_failed_rule,
    rejected_detections,
    validation_rules,
)
from sightmill.operators.relational import (
    SplitResult,
    anti_join_stored,
    checkpoint_and_count,
    prune_to_values,
    prune_to_ranges,
)
from sightmill.profiling.overview import missing_cells
from sightmill.schemas import BOX_KEY, FRAME_KEY, LINE_KEY, STAGING_SCHEMA
from sightmill.sources.staging import read_staging
from sightmill.sources.tables import ExternalTable, append_missing, warehouse_table

log = logging.getLogger(__name__)

# Appends of up to this many rows are sorted into a single file, which avoids a shuffle.
SINGLE_FILE_MAX_ROWS = 200_000


@dataclass(frozen=True)
class CleaningReport:
    """Data quality metrics for staged rows, including the number of rows ``removed`` by each rule."""

    staged_rows: int
    missing_cells: int
    removed: dict[str, int]


@dataclass(frozen=True)
class RefreshReport(CleaningReport):
    """Cleaning metrics and the loaded row count for a full refresh."""

    loaded_rows: int


@dataclass(frozen=True)
class AppendReport:
    """The result of an incremental load: row counts, the appended ``rows`` and optional ``cleaning`` metrics."""

    offered: int
    appended: int
    rows: DataFrame
    cleaning: CleaningReport | None = None

    @property
    def already_present(self) -> int:
        return self.offered - self.appended


class _ObservedCleaning:
    """Clean staged data into ``rows``, collecting metrics with an ``Observation`` to avoid a second scan.

    Partitions recomputed after an executor loss may be counted twice in the report.
    """

    def __init__(self, staged: DataFrame, min_confidence: float) -> None:
        self._counts = [
            count("*").alias("staged_rows"),
            zeroifnull(F.sum("_missing")).alias("missing_cells"),
            *(
                count_if(col("_fault") == rule).alias(rule)
                for rule in validation_rules()
            ),
        ]
        validation_columns = {
            "_fault": first_failed_rule(min_confidence),
            "_missing": missing_cells(staged, [*STAGING_SCHEMA]),
        }
        self._judged = staged.withColumns(validation_columns)
        self._passing = Observation()
        self.rows = clean_detections(
            self._judged.observe(self._passing, *self._counts), min_confidence
        )

    def report(self, clean_count: int) -> CleaningReport:
        """Return the cleaning metrics. Call only after an action on ``rows``, passing its row count."""
        # Spark drops the observation when it optimizes away an empty plan.
        metrics = (
            self._passing.get
            if clean_count
            else self._judged.agg(*self._counts).first().asDict()
        )
        removed_counts = {rule: metrics[rule] for rule in validation_rules()}
        removed_counts[DUPLICATE] = (
            metrics["staged_rows"] - sum(removed_counts.values()) - clean_count
        )
        return CleaningReport(
            metrics["staged_rows"], metrics["missing_cells"], removed_counts
        )


def refresh_warehouse(
    staged: DataFrame, table: ExternalTable, min_confidence: float = MIN_CONFIDENCE
) -> RefreshReport:
    """Overwrite the table with the cleaned staged rows, leaving it unchanged if none are valid or the write fails.

    The staged rows are scanned once. After an executor loss the report may count some of them twice, but
    ``loaded_rows`` is always exact.
    """
    cleaning = _ObservedCleaning(staged, min_confidence)
    loaded_count = table.create().replace(cleaning.rows, unless_empty=True)
    report = RefreshReport(
        **vars(cleaning.report(loaded_count)), loaded_rows=loaded_count
    )
    log.info(
        "%s %s: %s",
        "Refreshed" if loaded_count else "No clean rows for",
        table.name,
        report,
    )
    return report


def overlong_folder(table_location: str) -> str:
    """Return the quarantine path for unparseable lines, located next to the table."""
    return f"{table_location.rstrip('/')}_overlong_lines"


def quarantine_overlong_lines(
    parse_result: SplitResult, table_location: str
) -> DataFrame:
    """Idempotently append overlong lines to ``overlong_folder`` and return the remaining rows."""
    append_missing(
        parse_result.set_aside,
        overlong_folder(table_location),
        parse_result.set_aside.columns,
    )
    return parse_result.rows


def refresh_from_files(
    parse_result: SplitResult,
    table: ExternalTable,
    min_confidence: float = MIN_CONFIDENCE,
) -> RefreshReport:
    """Run ``refresh_warehouse`` on parsed staging files, quarantining overlong lines."""
    return refresh_warehouse(
        quarantine_overlong_lines(parse_result, table.location), table, min_confidence
    )


def load_staging_folder(
    spark: SparkSession, staging_folder: str, table_location: str
) -> RefreshReport:
    """Fully refresh the table at ``table_location`` with the cleaned rows of every file in the staging folder."""
    return refresh_from_files(
        read_staging(spark, staging_folder), warehouse_table(spark, table_location)
    )


def read_pruned_table(
    table: ExternalTable, batch: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Read only the rows whose keys could match the batch, skipping the files of other sources."""
    if "source_id" in key_columns:
        return prune_to_values(table.read(), batch, "source_id")
    return prune_to_ranges(table.read(), batch, "detection_id", family="source_id")


def append_new_keys(
    candidates: DataFrame, table: ExternalTable, key_columns: Sequence[str]
) -> AppendReport:
    """Append the candidates whose frame or box key is not yet in the table. Existing rows are never modified."""
    candidates, candidate_count = checkpoint_and_count(candidates)
    existing_rows = read_pruned_table(table.create(), candidates, key_columns)
    # Checkpoint before writing, since recomputing the anti join after the append would return no rows.
    new_rows, new_count = checkpoint_and_count(
        anti_join_stored(candidates, existing_rows, key_columns, candidate_count)
    )
    report = AppendReport(candidate_count, new_count, new_rows)
    if report.appended:
        table.append(
            new_rows.coalesce(1) if new_count <= SINGLE_FILE_MAX_ROWS else new_rows
        )
    log.info(
        "%s: %d rows offered, %d already present, %d appended",
        table.name,
        report.offered,
        report.already_present,
        report.appended,
    )
    return report


def append_new_frames_with_metrics(
    staged: DataFrame, table: ExternalTable, min_confidence: float = MIN_CONFIDENCE
) -> AppendReport:
    """Append the cleaned boxes of every frame that is not yet in the table.

    New boxes in already loaded frames are skipped, as are camera frames that reuse a frame number from an earlier
    run. Use ``merge_new_boxes`` to keep those.
    """
    return append_new_keys(clean_detections(staged, min_confidence), table, FRAME_KEY)


def append_and_count(
    staged: DataFrame, table: ExternalTable, min_confidence: float = MIN_CONFIDENCE
) -> AppendReport:
    """Append like ``append_new_frames_with_metrics``, also reporting missing cells and rows removed per rule."""
    cleaning = _ObservedCleaning(staged, min_confidence)
    append_report = append_new_keys(cleaning.rows, table, FRAME_KEY)
    report = replace(append_report, cleaning=cleaning.report(append_report.offered))
    log.info("%s: %s", table.name, report.cleaning)
    return report


def merge_new_boxes(
    staged: DataFrame, table: ExternalTable, min_confidence: float = MIN_CONFIDENCE
) -> AppendReport:
    """Append every cleaned box that is not yet in the table. Rerunning completes a partial write."""
    return append_new_keys(clean_detections(staged, min_confidence), table, BOX_KEY)


def quarantine_rejects(
    staged: DataFrame, folder: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Idempotently append full rejected rows, with the rule they failed, to a quarantine table and return it."""
    return append_missing(rejected_detections(staged, min_confidence), folder, LINE_KEY)
