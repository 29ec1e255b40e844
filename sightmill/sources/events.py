"""Read and write event logs: CSV files with headers in which devices record infractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, trim, when

from sightmill.operators.infractions import normalize_path_separators
from sightmill.operators.relational import (
    SplitResult,
    anti_join_stored,
    checkpoint_rows,
    checkpoint_and_count,
)
from sightmill.schemas import EVENTS_SCHEMA, to_ddl
from sightmill.sources import folders
from sightmill.sources.csv_files import (
    CSV_WITH_HEADER_OPTIONS,
    parse_by_header,
    read_lines,
)


def _normalize_header(header: Column) -> Column:
    name = trim(header)
    return when(name == "nombreimagencapturada", "imagen").otherwise(name)


def parse_events(lines: DataFrame) -> SplitResult:
    """Parse lines into the six raw event columns plus ``file_path``, tolerating schema drift.

    Header names may be padded, reordered or missing, or use the legacy name for the image column.
    """
    return parse_by_header(lines, EVENTS_SCHEMA, ["file_path"], _normalize_header)


def normalize_events(lines: DataFrame) -> SplitResult:
    """Apply ``parse_events`` and normalize path separators."""
    events, malformed = parse_events(lines)
    return SplitResult(normalize_path_separators(events), malformed)


def read_device_files(spark: SparkSession, folder: str) -> SplitResult:
    """Read every top-level file in a folder and apply ``normalize_events``."""
    return normalize_events(read_lines(spark, folder))


def get_log_read_options(file_format: str) -> dict[str, str]:
    """Return reader options for a log. A mismatched CSV header raises an error instead of swapping columns."""
    return (
        {**CSV_WITH_HEADER_OPTIONS, "enforceSchema": "false"}
        if file_format == "csv"
        else {}
    )


def read_event_log(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read a log with the standard schema of six string columns, leaving values unchanged."""
    return (
        spark.read.schema(to_ddl(EVENTS_SCHEMA))
        .format(file_format)
        .options(**get_log_read_options(file_format))
        .load(path)
    )


def append_event_log(events: DataFrame, folder: str) -> None:
    """Append events to a CSV log, creating it with a header if it does not exist."""
    events.select(*EVENTS_SCHEMA).write.mode("append").options(
        **CSV_WITH_HEADER_OPTIONS
    ).csv(folder)


def append_new_events(events: DataFrame, folder: str) -> None:
    """Append only the events that are not already in the log. The log treats empty strings as null."""
    spark = events.sparkSession
    if folders.exists(spark, folder):
        reader = spark.read.schema(to_ddl(EVENTS_SCHEMA)).options(
            **CSV_WITH_HEADER_OPTIONS, multiLine=True
        )
        events, event_count = checkpoint_and_count(
            events.select(
                *(nullif(name, lit("")).alias(name) for name in EVENTS_SCHEMA)
            )
        )
        events = checkpoint_rows(
            anti_join_stored(
                events,
                reader.csv(folders.escape_glob(folder)),
                list(EVENTS_SCHEMA),
                event_count,
            )
        )
        if events.isEmpty():
            return
    append_event_log(events, folder)
