"""Tests for warehouse repair: deduplication, archiving of removed rows and recovery from failures and interruptions."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sightmill.plans.repair import RepairReport, read_removed_rows, repair_warehouse
from sightmill.schemas import WAREHOUSE_SCHEMA
from sightmill.sources import folders
from sightmill.sources.tables import ExternalTable, warehouse_table
from tests.odd_rows import corners, stored
from tests.support import Stopped, make_arrow_table, assert_same_rows

RETAINED_ROWS = [
    stored(0),
    stored(0, **corners(20, 20, 30, 30)),
    stored(1, ingestion_date=datetime(2025, 1, 1), timestamp_sec=9.0),
    stored(2, timestamp_sec=math.nan),
    stored(3, class_name="Zebra"),
    stored(4, source_id=None, frame_number=None),
]
REMOVED_ROWS = [
    *[stored(0)] * 3,
    stored(1, timestamp_sec=1.0),
    stored(1, ingestion_date=None),
    stored(2, timestamp_sec=None),
    stored(3, class_name="ant", confidence=0.5),
    stored(4, source_id=None, frame_number=None, confidence=math.nan),
]


@pytest.fixture
def location(tmp_path):
    """Return the path of a table whose duplicate box rows are spread across three small files."""
    table_dir = tmp_path / "objects"
    rows = [*REMOVED_ROWS, *RETAINED_ROWS]
    table_dir.mkdir()
    for part in range(3):
        pq.write_table(
            make_arrow_table(WAREHOUSE_SCHEMA, rows[part::3]),
            table_dir / f"load {part}.parquet",
        )
    return str(table_dir)


def assert_repair_result(spark, location, retained_rows, removed_rows):
    assert_same_rows(
        warehouse_table(spark, location).create().read(),
        make_arrow_table(WAREHOUSE_SCHEMA, retained_rows),
    )
    assert_same_rows(
        read_removed_rows(spark, location),
        make_arrow_table(WAREHOUSE_SCHEMA, removed_rows),
    )


@pytest.mark.parametrize(
    "options, files", [({}, 1), ({"max_hashes": 0, "rows_per_file": 3}, 2)]
)
def test_repair_keeps_earliest_row_per_box_and_is_idempotent(
    spark, location, options, files
):
    assert repair_warehouse(spark, location, **options) == RepairReport(14, 8, 3, files)
    repaired_files = set(Path(location).iterdir())
    assert repair_warehouse(spark, location, **options) == RepairReport(
        6, 0, files, files
    )
    assert set(Path(location).iterdir()) == repaired_files
    assert_repair_result(spark, location, RETAINED_ROWS, REMOVED_ROWS)


@pytest.mark.parametrize("good_renames", range(4))
def test_interrupted_repair_does_not_lose_or_duplicate_rows(
    spark, location, monkeypatch, good_renames
):
    original_move, completed_moves = folders.move, []

    def move_until_interrupted(*args):
        if len(completed_moves) == good_renames:
            raise Stopped
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(folders, "move", move_until_interrupted)
        repair_warehouse(spark, location)
    if not good_renames:
        assert_repair_result(spark, location, [*RETAINED_ROWS, *REMOVED_ROWS], [])
    assert repair_warehouse(spark, location).kept == 6
    assert_repair_result(spark, location, RETAINED_ROWS, REMOVED_ROWS)


def test_concurrent_load_aborts_repair(spark, location, monkeypatch):
    original_write_draft = ExternalTable.write_draft

    def write_draft_with_concurrent_load(*args):
        draft = original_write_draft(*args)
        pq.write_table(
            make_arrow_table(WAREHOUSE_SCHEMA, [stored(9)]), f"{location}/late.parquet"
        )
        return draft

    monkeypatch.setattr(ExternalTable, "write_draft", write_draft_with_concurrent_load)
    with pytest.raises(RuntimeError, match="changed during its repair"):
        repair_warehouse(spark, location)
    assert_repair_result(
        spark, location, [*RETAINED_ROWS, *REMOVED_ROWS, stored(9)], []
    )
