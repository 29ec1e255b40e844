"""Load logged infractions into the event table exactly once, tracking loaded events in a ledger."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from sightmill.functions.temporal import parse_event_time
from sightmill.operators.infractions import distinct_events, normalize_path_separators
from sightmill.operators.relational import (
    anti_join_stored,
    checkpoint_and_count,
    create_empty_df,
    estimate_task_count,
)
from sightmill.plans.warehouse_load import quarantine_overlong_lines
from sightmill.schemas import EVENTS_SCHEMA, to_ddl
from sightmill.sources import folders
from sightmill.sources.csv_files import read_lines
from sightmill.sources.delivery import FileCommitter
from sightmill.sources.events import parse_events, read_event_log
from sightmill.sources.tables import ExternalTable

log = logging.getLogger(__name__)


def _event_day_partition() -> Column:
    return coalesce(
        parse_event_time(col("fechahora")).cast("date").cast("string"),
        lit("unreadable"),
    )


def write_ledger(events: DataFrame, folder: str) -> None:
    """Write events partitioned by day, using Parquet to preserve their text exactly.

    Unparseable timestamps get their own partition. Low-volume days produce one file, and high-volume days are
    split across tasks.
    """
    events_with_day = events.select(*EVENTS_SCHEMA, _event_day_partition().alias("day"))
    events_with_day.repartitionByRange(
        estimate_task_count(events), "day", xxhash64(*EVENTS_SCHEMA)
    ).write.partitionBy("day").parquet(folder)


def read_ledger(
    spark: SparkSession, folder: str, like: DataFrame | None = None
) -> DataFrame:
    """Read previously loaded events in their raw form, pruned to the days present in ``like`` if given.

    Files in pruned partitions are never listed, so the cost of a poll depends on the days it covers rather than
    the full history. Unpartitioned files in the root folder, such as those of a migrated ledger, are always read.
    """
    partition_paths = folders.glob_paths(spark, folder, "day=*")
    if partition_paths and like is not None:
        event_days = {
            day for (day,) in like.select(_event_day_partition()).distinct().collect()
        }
        partition_paths = [
            path for path in partition_paths if path.rpartition("=")[2] in event_days
        ]
    paths = [*folders.glob_paths(spark, folder, "*.parquet"), *partition_paths]
    reader = spark.read.schema(to_ddl(EVENTS_SCHEMA)).option(
        "recursiveFileLookup", True
    )
    return (
        reader.parquet(*map(folders.escape_glob, paths))
        if paths
        else create_empty_df(spark, EVENTS_SCHEMA)
    )


def _commit_ledger_entry(
    entry: FileCommitter, table: ExternalTable, events: DataFrame | None = None
) -> None:
    """Copy a prepared ledger entry to the table, then commit it to the ledger. This is idempotent.

    If ``events`` is not provided, the events are read from the prepared entry.
    """

    def write_table_files(path: str) -> None:
        entry_events = (
            read_ledger(table.spark, entry.prepared_at()) if events is None else events
        )
        table.file_writer(normalize_path_separators(entry_events)).save(path)

    FileCommitter(table.spark, table.location, entry.name).deliver(write_table_files)
    entry.release()


def send_new_events(
    events: DataFrame, ledger_folder: str, table: ExternalTable
) -> DataFrame:
    """Append distinct events that are not yet in the ledger to the table, and return the appended rows.

    Events are compared as raw text; path separators are normalized only in the table. The table and the ledger
    cannot be updated atomically, so new events are first persisted in a hidden, pending ledger entry. Pending
    entries left by a crash are committed before any new events are processed.
    """
    spark = table.create().spark
    for entry in FileCommitter.unreleased(spark, ledger_folder):
        _commit_ledger_entry(entry, table)

    unique_events, unique_count = checkpoint_and_count(distinct_events(events))
    ledger = read_ledger(spark, ledger_folder, like=unique_events)
    new_events, new_count = checkpoint_and_count(
        anti_join_stored(unique_events, ledger, list(EVENTS_SCHEMA), unique_count)
    )
    if new_count:
        entry = FileCommitter(spark, ledger_folder, f"poll_{uuid.uuid4().hex}")
        entry.prepare(lambda path: write_ledger(new_events, path))
        _commit_ledger_entry(entry, table, new_events)
    log.info("%s: %d new events", table.name, new_count)
    return normalize_path_separators(new_events)


def load_infractions(
    log_path: str, ledger_folder: str, table: ExternalTable, log_format: str = "csv"
) -> DataFrame:
    """Poll the event log once for new events. A missing ledger is treated as empty; a missing log loads nothing."""
    if not folders.exists(table.spark, log_path):
        log.warning("There is no event log at %s, so nothing was loaded", log_path)
        return create_empty_df(table.spark, EVENTS_SCHEMA)
    return send_new_events(
        read_event_log(table.spark, log_path, log_format), ledger_folder, table
    )


def send_device_lines(
    lines: DataFrame, ledger_folder: str, table: ExternalTable
) -> DataFrame:
    """Run ``send_new_events`` on CSV lines with schema drift, quarantining overlong lines next to the table."""
    return send_new_events(
        quarantine_overlong_lines(parse_events(lines), table.location),
        ledger_folder,
        table,
    )


def load_device_files(
    folder: str, ledger_folder: str, table: ExternalTable
) -> DataFrame:
    """Poll a folder of device files once and load the new events. Each file may have a different header."""
    return send_device_lines(read_lines(table.spark, folder), ledger_folder, table)
