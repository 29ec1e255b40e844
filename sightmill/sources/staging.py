"""Read and write staging: CSV files with headers, the only interface between the detector and the warehouse load."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from sightmill.operators.relational import SplitResult
from sightmill.schemas import STAGED_LINES_SCHEMA, STAGING_SCHEMA
from sightmill.sources.csv_files import (
    CSV_WITH_HEADER_OPTIONS,
    parse_by_header,
    read_lines,
)
from sightmill.sources.delivery import FileCommitter

# Each record must fit on one line, so line breaks in strings are escaped with U+241B, as is U+241B itself.
_ESCAPES = {"\u241b": "\u241be", "\n": "\u241bn", "\r": "\u241br"}


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_columns = {
        name: col(name) for name, dtype in STAGING_SCHEMA.items() if dtype == "string"
    }
    for old, new in replacements:
        string_columns = {
            name: replace(column, lit(old), lit(new))
            for name, column in string_columns.items()
        }
    return df.withColumns(string_columns)


def unescape_line_breaks(detections: DataFrame) -> DataFrame:
    """Reverse the escaping applied by ``write_staging``."""
    return _replace_in_string_columns(
        detections, ((escaped, char) for char, escaped in reversed(_ESCAPES.items()))
    )


def parse_staging(lines: DataFrame) -> SplitResult:
    """Parse staged detections with their ``staging_file`` and ``line_no``, rejecting lines with too many fields."""
    detections, malformed = parse_by_header(lines, STAGING_SCHEMA)
    return SplitResult(
        detections.withColumnRenamed("file_path", "staging_file").select(
            *STAGED_LINES_SCHEMA
        ),
        malformed,
    )


def parse_escaped_staging(lines: DataFrame) -> SplitResult:
    """Apply ``parse_staging`` and reverse any escaping applied by ``write_staging``."""
    detections, malformed = parse_staging(lines)
    return SplitResult(unescape_line_breaks(detections), malformed)


def read_staging(spark: SparkSession, folder: str) -> SplitResult:
    """Read every top-level file in a folder and apply ``parse_escaped_staging``."""
    return parse_escaped_staging(read_lines(spark, folder))


def generate_run_name(run_time: datetime) -> str:
    """Generate a name that sorts by run time and is unique even for runs that start in the same second."""
    return f"detections_{run_time:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def write_staging(
    detections: DataFrame, folder: str, run_name: str, order_by: Sequence[str] = ()
) -> None:
    """Write one run's detections, if any, to the staging folder. The write is idempotent per ``run_name``."""
    if not detections.isEmpty():
        sorted_df = detections.orderBy(*order_by) if order_by else detections
        escaped_df = _replace_in_string_columns(
            sorted_df.select(*STAGING_SCHEMA), _ESCAPES.items()
        )
        FileCommitter(detections.sparkSession, folder, run_name).deliver(
            escaped_df.write.options(**CSV_WITH_HEADER_OPTIONS).csv
        )


def get_quarantine_folder(staging_folder: str) -> str:
    """Return the folder where the detector records unreadable inputs, a sibling of the staging folder."""
    return f"{staging_folder.rstrip('/')}_unreadable"


def quarantine_unreadable(
    unreadable_df: DataFrame, staging_folder: str, run_name: str
) -> None:
    """Record one run's unreadable files or frames, if any, as JSON Lines in the quarantine folder."""
    if not unreadable_df.isEmpty():
        FileCommitter(
            unreadable_df.sparkSession, get_quarantine_folder(staging_folder), run_name
        ).deliver(unreadable_df.write.json)
