"""Tests for the warehouse table and its loads, including recovery from interruptions."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from sightmill.operators.cleaning import clean_detections
from sightmill.plans import reporting, warehouse_load
from sightmill.plans.windowed_load import load_by_time_window
from sightmill.schemas import STAGED_LINES_SCHEMA, WAREHOUSE_SCHEMA
from sightmill.sources import folders
from sightmill.sources.tables import ExternalTable, warehouse_table
from tests.odd_rows import to_staged_lines, corners, make_detection, stored
from tests.support import Stopped, assert_same_rows, table, collect_tuples

OTHER_BOX = corners(20, 20, 30, 30)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse table seeded with one bounding box for frame 0."""
    objects_table = warehouse_table(spark, str(tmp_path / "it's a table")).create()
    objects_table.append(table(spark, WAREHOUSE_SCHEMA, [stored(0)]))
    return objects_table


def staged(spark, *rows):
    return table(spark, STAGED_LINES_SCHEMA, to_staged_lines(list(rows)))


def boxes(warehouse):
    return sorted(collect_tuples(warehouse.read().select("frame_number", "x_min")))


def test_create_registers_database_and_external_table(spark, tmp_path):
    objects_table = (
        warehouse_table(spark, str(tmp_path / "objects"), "plant_7.objects")
        .create()
        .create()
    )
    assert spark.catalog.databaseExists("plant_7")
    assert spark.catalog.getTable("plant_7.objects").tableType == "EXTERNAL"
    assert objects_table.read().dtypes == list(WAREHOUSE_SCHEMA.items())


def test_create_rejects_table_name_registered_at_another_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="is defined over"):
        warehouse_table(spark, str(tmp_path / "elsewhere"), warehouse.name).create()


def test_recreate_preserves_data_and_clear_preserves_schema(warehouse):
    assert boxes(warehouse.recreate().recreate()) == [(0, 0)]
    warehouse.clear()
    assert boxes(warehouse) == []
    assert warehouse.read().dtypes == list(WAREHOUSE_SCHEMA.items())


def test_recreate_rejects_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("managed_objects")
    with pytest.raises(ValueError, match="not external"):
        warehouse_table(spark, str(tmp_path), "managed_objects").recreate()


def test_refresh_overwrites_table_and_reports_removed_counts_per_rule(spark, warehouse):
    staged_df = staged(
        spark,
        make_detection(1),
        make_detection(1),
        make_detection(2, confidence=0.1),
        make_detection(3, x_min=None),
    )
    for _ in range(2):
        result = reporting.staging_to_reports(staged_df, warehouse)
        assert boxes(warehouse) == [(1, 0)]
    removed_by_rule = {
        "null_keys": 1,
        "invalid_box": 0,
        "confidence_range": 0,
        "low_confidence": 1,
        "duplicate": 1,
    }
    assert result.load == warehouse_load.RefreshReport(
        4, 4 * 11 + 1, removed_by_rule, 1
    )
    assert collect_tuples(result.by_name()["people_per_video"]) == [("Clip 1.mp4", 1)]


def test_refresh_with_no_valid_rows_leaves_table_unchanged(spark, warehouse):
    result = reporting.staging_to_reports(
        staged(spark, make_detection(1, confidence=0.1)), warehouse
    )
    assert result.stacked().isEmpty()
    assert boxes(warehouse) == [(0, 0)]


def test_failed_write_preserves_existing_rows(spark, warehouse, monkeypatch):
    original_writer = ExternalTable.file_writer
    error_expr = raise_error("The disk is full").cast("int")
    monkeypatch.setattr(
        ExternalTable,
        "file_writer",
        lambda self, df: original_writer(self, df.withColumn("dom_r", error_expr)),
    )
    with pytest.raises(SparkRuntimeException, match="disk is full"):
        warehouse_load.refresh_warehouse(staged(spark, make_detection(1)), warehouse)
    assert boxes(warehouse) == [(0, 0)]


@pytest.mark.parametrize("good_renames, frame", [(0, 0), (1, 1), (2, 1)])
def test_interrupted_swap_recovers_to_old_or_new_rows(
    spark, warehouse, monkeypatch, good_renames, frame
):
    original_move, completed_moves = folders.move, []

    def move_until_interrupted(*args):
        if len(completed_moves) == good_renames:
            raise Stopped
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(folders, "move", move_until_interrupted)
        warehouse_load.refresh_warehouse(staged(spark, make_detection(1)), warehouse)
    assert boxes(warehouse.create()) == [(frame, 0)]


def test_reloading_folder_does_not_duplicate_quarantined_lines(spark, tmp_path):
    (tmp_path / "staging").mkdir()
    (tmp_path / "staging" / "a.csv").write_text(
        "detection_id,x_min,y_min,x_max,y_max,confidence\na,0,0,5,5,1\n,,,,,,"
    )
    location = str(tmp_path / "objects")
    first, second = (
        warehouse_load.load_staging_folder(spark, str(tmp_path / "staging"), location)
        for _ in range(2)
    )
    assert first == second and (
        first.staged_rows,
        first.missing_cells,
        first.loaded_rows,
    ) == (1, 22, 1)
    assert spark.read.parquet(warehouse_load.overlong_folder(location)).count() == 1


def test_append_skips_loaded_frames_and_is_idempotent(spark, warehouse):
    staged_df = staged(
        spark,
        make_detection(0, **OTHER_BOX),
        make_detection(1),
        make_detection(1, **OTHER_BOX),
    )
    first, second = (
        warehouse_load.append_new_frames_with_metrics(staged_df, warehouse)
        for _ in range(2)
    )
    assert (first.offered, first.already_present, first.appended) == (3, 1, 2)
    assert (second.offered, second.already_present, second.appended) == (3, 3, 0)
    assert boxes(warehouse) == [(0, 0), (1, 0), (1, 20)]
    assert first.rows.count() == 2


def test_append_to_reports_counts_removed_rows_per_rule(spark, warehouse):
    staged_df = staged(
        spark,
        make_detection(0),
        make_detection(1),
        make_detection(1),
        make_detection(2, confidence=0.1),
        make_detection(3, x_min=None),
    )
    removed_by_rule = {
        "null_keys": 1,
        "invalid_box": 0,
        "confidence_range": 0,
        "low_confidence": 1,
        "duplicate": 1,
    }
    for expected_appended in (1, 0):
        result = reporting.append_to_reports(staged_df, warehouse)
        assert (result.load.offered, result.load.appended) == (2, expected_appended)
        assert result.load.cleaning == warehouse_load.CleaningReport(
            5, 5 * 11 + 1, removed_by_rule
        )
    assert collect_tuples(result.by_name()["people_per_video"]) == [("Clip 1.mp4", 2)]


def test_merge_inserts_missing_boxes_of_partially_loaded_frame(spark, warehouse):
    staged_df = staged(
        spark, make_detection(0, confidence=0.6), make_detection(0, **OTHER_BOX)
    )
    assert [
        warehouse_load.merge_new_boxes(staged_df, warehouse).appended for _ in range(2)
    ] == [1, 0]
    assert boxes(warehouse) == [(0, 0), (0, 20)]
    assert warehouse.read().where("x_min = 0").first().confidence == 0.9


def test_merge_matches_existing_boxes_with_widened_key_type(spark, warehouse):
    staged_df = staged(spark, make_detection(0))
    widened_df = staged_df.withColumn("x_min", staged_df.x_min.cast("bigint"))
    assert warehouse_load.merge_new_boxes(widened_df, warehouse).appended == 0


def test_quarantine_is_idempotent_and_preserves_all_columns(spark, tmp_path):
    for _ in range(2):
        quarantine_df = warehouse_load.quarantine_rejects(
            staged(spark, make_detection(confidence=7.0)), str(tmp_path)
        )
    assert quarantine_df.columns == [*STAGED_LINES_SCHEMA, "rule_name"]
    assert collect_tuples(quarantine_df.select("confidence", "rule_name")) == [
        (7.0, "confidence_range")
    ]


@pytest.mark.parametrize(
    "rows_per_commit, good_writes, rows_of_last_write",
    [(None, 0, 1), (1, 1, 0), (4, 0, 9)],
)
def test_resumed_windowed_load_matches_uninterrupted_load(
    spark,
    warehouse,
    tmp_path,
    monkeypatch,
    rows_per_commit,
    good_writes,
    rows_of_last_write,
):
    cross_window_detections = [
        make_detection(5),
        make_detection(5, timestamp_sec=31.0, **OTHER_BOX),
    ]
    new_detections = [
        *cross_window_detections,
        make_detection(6),
        make_detection(7, timestamp_sec=None),
    ]
    staged_df = staged(spark, make_detection(0, **OTHER_BOX), *new_detections)
    journal_path = str(tmp_path / "journal")
    original_append = ExternalTable.append
    attempted_writes = []

    def append_until_interrupted(self, batch_df):
        attempted_writes.append(batch_df)
        original_append(
            self,
            (
                batch_df
                if len(attempted_writes) <= good_writes
                else batch_df.limit(rows_of_last_write)
            ),
        )
        if len(attempted_writes) > good_writes:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ExternalTable, "append", append_until_interrupted)
        load_by_time_window(staged_df, warehouse, journal_path, rows_per_commit)

    for _ in range(2):
        load_log = load_by_time_window(
            staged_df, warehouse, journal_path, rows_per_commit
        )
        assert_same_rows(
            load_log, [(0, 1, 2, 2, 3), (3, 2, 1, 1, 4), (None, 3, 1, 1, 5)]
        )
    assert_same_rows(
        warehouse.read().where("frame_number > 0"),
        clean_detections(staged(spark, *new_detections)),
    )
