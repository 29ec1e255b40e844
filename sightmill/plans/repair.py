"""Deduplicate the warehouse table by box key and compact the small files created by loads."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64

from sightmill.operators.relational import (
    MAX_BROADCAST_HASHES,
    broadcast_if_small,
    checkpoint_and_count,
    deduplicate_by_key,
    create_empty_df,
)
from sightmill.schemas import BOX_KEY, WAREHOUSE_SCHEMA, to_ddl
from sightmill.sources import folders
from sightmill.sources.tables import ExternalTable, warehouse_table
from sightmill.sources.versions import generate_timestamped_name

log = logging.getLogger(__name__)

ROWS_PER_FILE = 4_000_000

_TIME_ORDER_COLUMNS = ("ingestion_date", "timestamp_sec")
DEDUP_ORDER = (
    *_TIME_ORDER_COLUMNS,
    *(
        name
        for name in WAREHOUSE_SCHEMA
        if name not in (*BOX_KEY, *_TIME_ORDER_COLUMNS)
    ),
)

# File path and row index distinguish identical rows and are stable across task retries.
_ROW_ID_COLUMNS = ["file_path", "row_index"]

# Spark's readers skip names that start with an underscore.
_PENDING_REMOVED_FOLDER = "_removed_rows"


@dataclass(frozen=True)
class RepairReport:
    """Row and file counts before and after a repair."""

    rows_before: int
    removed: int
    files_before: int
    files_after: int

    @property
    def kept(self) -> int:
        return self.rows_before - self.removed


def removed_folder(table_location: str) -> str:
    """Return the archive path for removed rows, located next to the table with one subfolder per repair."""
    return f"{table_location.rstrip('/')}_removed_rows"


def read_removed_rows(spark: SparkSession, table_location: str) -> DataFrame:
    """Read all rows that repairs have removed from a table."""
    folder = removed_folder(table_location)
    reader = spark.read.schema(to_ddl(WAREHOUSE_SCHEMA)).option(
        "recursiveFileLookup", True
    )
    return (
        reader.parquet(folders.escape_glob(folder))
        if folders.exists(spark, folder)
        else create_empty_df(spark, WAREHOUSE_SCHEMA)
    )


def _find_duplicate_rows(existing_rows: DataFrame, max_hashes: int) -> DataFrame:
    """Return all rows except the first for each box key. The input must include ``_ROW_ID_COLUMNS``.

    If few keys are duplicated, a broadcast semi join on their hashes filters out other rows before the shuffles.
    Skewed keys cannot overload a task: each task emits only its top row per key, and the anti join uses unique row IDs.
    """
    key_hash = xxhash64(*BOX_KEY)
    duplicate_hashes, hash_count = checkpoint_and_count(
        existing_rows.groupBy(key_hash.alias("_hash"))
        .count()
        .where("count > 1")
        .select("_hash")
    )
    if hash_count <= max_hashes:
        existing_rows = existing_rows.join(
            broadcast(duplicate_hashes), key_hash == col("_hash"), "left_semi"
        )
    deduplicated_rows = deduplicate_by_key(
        existing_rows, BOX_KEY, [*map(asc_nulls_last, DEDUP_ORDER), *_ROW_ID_COLUMNS]
    )
    return existing_rows.join(
        deduplicated_rows.select(*_ROW_ID_COLUMNS), _ROW_ID_COLUMNS, "left_anti"
    )


def _archive_removed_rows(table: ExternalTable) -> None:
    pending_folder = f"{table.location}/{_PENDING_REMOVED_FOLDER}"
    archive_folder = removed_folder(table.location)
    if folders.exists(table.spark, pending_folder):
        folders.make_folder(table.spark, archive_folder)
        folders.move(
            table.spark,
            pending_folder,
            f"{archive_folder}/{generate_timestamped_name('repair')}",
        )


def repair_warehouse(
    spark: SparkSession,
    location: str,
    rows_per_file: int = ROWS_PER_FILE,
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> RepairReport:
    """Keep the first row per box key by ``DEDUP_ORDER`` (ascending, nulls last) and archive the duplicates.

    The table is rewritten as clustered files of about ``rows_per_file`` rows. Removed rows are written to the same
    draft folder, so one rename commits both: a failed repair changes nothing, and an interrupted one is completed by
    the next run. The rewrite is skipped if there are no duplicates or excess files. Do not run concurrently with a load.
    """
    table = warehouse_table(spark, location).create()
    _archive_removed_rows(table)
    existing_rows = table.read().select(
        "*", *(f"_metadata.{name}" for name in _ROW_ID_COLUMNS)
    )
    rows_before = existing_rows.count()
    files_before = table.file_count()
    duplicates, duplicate_count = checkpoint_and_count(
        _find_duplicate_rows(existing_rows, max_hashes)
    )

    target_file_count = max(
        1, math.ceil((rows_before - duplicate_count) / rows_per_file)
    )
    if duplicate_count or files_before > target_file_count:
        deduplicated_rows = existing_rows.join(
            broadcast_if_small(duplicates.select(*_ROW_ID_COLUMNS)),
            _ROW_ID_COLUMNS,
            "left_anti",
        )
        draft_path, written_count = table.write_draft(
            deduplicated_rows, target_file_count
        )
        if written_count + duplicate_count != table.read().count():
            raise RuntimeError(
                f"The table at {location} changed during its repair, and was left as it is"
            )
        if duplicate_count:
            table.file_writer(duplicates).save(
                f"{draft_path}/{_PENDING_REMOVED_FOLDER}"
            )
        table.commit(draft_path)
        _archive_removed_rows(table)

    report = RepairReport(
        rows_before, duplicate_count, files_before, table.file_count()
    )
    log.info(
        "%s: %d rows before, %d removed, %d kept",
        table.name,
        report.rows_before,
        report.removed,
        report.kept,
    )
    return report
