"""Check that streaming results match batch results across micro-batches, shutdown, batch replay and restart."""

import time
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sightmill.models.markers import load_detector
from sightmill.queries import cameras, streams
from sightmill.queries.infractions import LOAD_INFRACTIONS_SQL, copy_ledger
from sightmill.queries.warehouse import MERGE_NEW_BOXES_SQL, copy_warehouse
from sightmill.schemas import (
    BOX_KEY,
    CAMERA_FRAMES_SCHEMA,
    CAMERA_ZONES_SCHEMA,
    EVENTS_SCHEMA,
    STAGED_LINES_SCHEMA,
    STAGING_SCHEMA,
)
from sightmill.sources.dataset import read_table
from sightmill.sources.events import read_event_log
from sightmill.sources.latest import UpsertTable
from sightmill.sources.staging import read_staging, get_quarantine_folder
from sightmill.sources.tables import event_table, warehouse_table
from sightmill.streaming import camera, infractions, warehouse, zones
from sightmill.streaming.runtime import AVAILABLE_NOW, read_file_stream
from tests.odd_rows import ZONE_ROWS, make_box_at, make_camera_frame, make_event
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    table,
    collect_tuples,
    write_table,
)


class StreamHarness:
    """Manages the landing, output and checkpoint directories of a streaming query under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.landing = folder / "landed [1], {a}"
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")
        self.landing.mkdir()

    def catch_up(self, schema, start_query):
        query = start_query(
            read_file_stream(
                self.spark, str(self.landing), schema, maxFilesPerTrigger=1
            )
        )
        query.awaitTermination()
        return query

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        last_commit = max(
            Path(self.checkpoint).glob("commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def run_roughly(self, data_dir, table_name, schema, start_query):
        """Stream a table in random order as three overlapping files, simulating a crash after the second."""
        rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        first, second, third = map(
            rows.take,
            np.array_split(np.random.default_rng(4).permutation(len(rows)), 3),
        )
        pq.write_table(first, self.landing / "1.parquet")
        pq.write_table(second, self.landing / "2.parquet")
        self.catch_up(schema, start_query)
        self.forget_last_commit()
        pq.write_table(pa.concat_tables([third, first]), self.landing / "3.parquet")
        assert len(self.catch_up(schema, start_query).recentProgress) >= 2


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_camera_staging(spark, odd_dir, feed):
    classes_df = read_table(spark, odd_dir, "object_classes")

    def start_query(frames_df):
        return camera.start_camera_staging(
            frames_df,
            classes_df,
            feed.output,
            feed.checkpoint,
            load_detector,
            trigger=AVAILABLE_NOW,
        )

    feed.run_roughly(odd_dir, "camera_frames", CAMERA_FRAMES_SCHEMA, start_query)
    staged_df = read_staging(spark, feed.output).rows.select(*STAGING_SCHEMA)
    assert_same_rows(staged_df, streams.stream_camera_staging(spark, odd_dir))
    assert_same_rows(
        spark.read.json(get_quarantine_folder(feed.output)), [(7,), (8,), (12,)]
    )


def test_warehouse_load(spark, sample_dir, feed):
    objects_table = copy_warehouse(spark, sample_dir)

    def start_query(staged_df):
        return warehouse.start_warehouse_load(
            staged_df, objects_table, feed.checkpoint, AVAILABLE_NOW
        )

    feed.run_roughly(sample_dir, "staged_detections", STAGED_LINES_SCHEMA, start_query)
    keys_sql = f"SELECT {', '.join(BOX_KEY)} FROM ({MERGE_NEW_BOXES_SQL})"
    assert_matches_sql(objects_table.read().select(*BOX_KEY), keys_sql, sample_dir)


def test_raw_staging_files_are_loaded_incrementally(spark, feed):
    objects_table = warehouse_table(spark, feed.output)
    for file_name, content in {
        "b.csv": "detection_id,x_min,y_min,x_max,y_max,confidence\nFirst,0,0,5,5,0.5\ntoo,many,1,2,3,4,5\n",
        "a.csv": "confidence,y_max,x_max,y_min,x_min,detection_id\n1,5,5,0,0,Repeat\n1,9,9,0,0,Second\n",
    }.items():
        (feed.landing / file_name).write_text(content)
        query = warehouse.start_staging_folder_load(
            str(feed.landing), objects_table, feed.checkpoint, AVAILABLE_NOW
        )
        query.awaitTermination()
    assert_same_rows(
        objects_table.read().select("detection_id", "x_max"),
        [("first", 5), ("second", 9)],
    )


def test_window_counts(spark, sample_dir, feed):
    counts_table = warehouse.window_count_table(spark, feed.output)

    def start_query(staged_df):
        return warehouse.start_window_counts(
            staged_df, counts_table, feed.checkpoint, AVAILABLE_NOW
        )

    feed.run_roughly(sample_dir, "staged_detections", STAGED_LINES_SCHEMA, start_query)
    assert_matches_sql(counts_table.read(), streams.WINDOW_COUNTS_SQL, sample_dir)


def test_compaction_keeps_latest_values_across_batch_replays(spark, tmp_path):
    schema = {"key": "string", "total": "int"}
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    batches = [[("a", 1), (None, 1)], [("a", 2)], [(None, 3), ("b", 3)]]
    for batch_id in (0, 0, 1, 1, 2):
        upsert_table.update(table(spark, schema, batches[batch_id]), batch_id)
    assert_same_rows(upsert_table.read(), [("a", 2), (None, 3), ("b", 3)])
    assert all(
        "generation-0000000002" in path for path in upsert_table.read().inputFiles()
    )


def test_zone_monitor(spark, sample_dir, feed):
    store = zones.InfractionStore(spark, feed.output)
    zones_df = read_table(spark, sample_dir, "camera_zones")

    def start_query(frames_df):
        return zones.start_zone_monitor(
            frames_df, zones_df, store, feed.checkpoint, AVAILABLE_NOW
        )

    feed.run_roughly(sample_dir, "camera_frames", CAMERA_FRAMES_SCHEMA, start_query)
    assert_matches_sql(store.infractions(), cameras.ZONE_MONITOR_SQL, sample_dir)
    assert_matches_sql(store.evidence(), cameras.EVIDENCE_FRAMES_SQL, sample_dir)


def test_late_arriving_earlier_detection_replaces_stored_infraction(spark, feed):
    store = zones.InfractionStore(spark, feed.output)
    zones_df = table(spark, CAMERA_ZONES_SCHEMA, ZONE_ROWS)

    def start_query(frames_df):
        return zones.start_zone_monitor(
            frames_df, zones_df, store, feed.checkpoint, AVAILABLE_NOW
        )

    for frame_id, expected_frame_id in ((20, 20), (30, 20), (10, 10)):
        write_table(
            feed.landing,
            str(frame_id),
            CAMERA_FRAMES_SCHEMA,
            [make_camera_frame(frame_id, make_box_at(320, 240, 67))],
        )
        feed.catch_up(CAMERA_FRAMES_SCHEMA, start_query)
        assert collect_tuples(store.infractions().select("frame_id")) == [
            (expected_frame_id,)
        ]
    assert collect_tuples(store.evidence().select("frame_id")) == [(10,)]


def test_zone_occupancy(spark, sample_dir, feed):
    occupancy_table = zones.occupancy_table(spark, feed.output)
    zones_df = read_table(spark, sample_dir, "camera_zones")

    def start_query(frames_df):
        return zones.start_zone_occupancy(
            frames_df, zones_df, occupancy_table, feed.checkpoint, AVAILABLE_NOW
        )

    feed.run_roughly(sample_dir, "camera_frames", CAMERA_FRAMES_SCHEMA, start_query)
    assert_matches_sql(occupancy_table.read(), streams.ZONE_OCCUPANCY_SQL, sample_dir)


def test_watermark_evicts_window_state_and_drops_late_frames(spark, feed):
    occupancy_table = zones.occupancy_table(spark, feed.output)
    zones_df = table(spark, CAMERA_ZONES_SCHEMA, ZONE_ROWS)

    def start_query(frames_df):
        return zones.start_zone_occupancy(
            frames_df,
            zones_df,
            occupancy_table,
            feed.checkpoint,
            AVAILABLE_NOW,
            "2 days",
        )

    for frame_id, day in enumerate((1, 9, 1, 8)):
        frame = make_camera_frame(frame_id, captured_at=datetime(2025, 4, day))
        write_table(feed.landing, str(frame_id), CAMERA_FRAMES_SCHEMA, [frame, frame])
        query = feed.catch_up(CAMERA_FRAMES_SCHEMA, start_query)
    assert_same_rows(
        occupancy_table.read().selectExpr("day(window_start)", "frame_count"),
        [(1, 1), (8, 1), (9, 1)],
    )
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2, 2]


def test_infraction_load(spark, odd_dir, feed):
    target_table = event_table(spark, feed.output)
    ledger = copy_ledger(spark, odd_dir)

    def start_query(events_df):
        return infractions.start_infraction_load(
            events_df, ledger, target_table, feed.checkpoint, AVAILABLE_NOW
        )

    feed.run_roughly(odd_dir, "infraction_log", EVENTS_SCHEMA, start_query)
    assert_matches_sql(target_table.read(), LOAD_INFRACTIONS_SQL, odd_dir)


@pytest.mark.parametrize(
    "job", [infractions.start_event_dedupe, infractions.start_bounded_event_dedupe]
)
def test_event_dedupe(spark, odd_dir, feed, job):
    def start_query(events_df):
        return job(events_df, feed.output, feed.checkpoint, trigger=AVAILABLE_NOW)

    feed.run_roughly(odd_dir, "infraction_log", EVENTS_SCHEMA, start_query)
    assert_matches_sql(
        read_event_log(spark, feed.output, "parquet"),
        streams.DISTINCT_EVENTS_SQL,
        odd_dir,
    )


def test_bounded_dedupe_evicts_expired_events_and_uses_rocksdb_state_store(spark, feed):
    def start_query(events_df):
        delay = "1 millisecond"
        return infractions.start_bounded_event_dedupe(
            events_df, feed.output, feed.checkpoint, delay, AVAILABLE_NOW
        )

    for file_name, event_times in (
        ("a", ["1", "1", "2", "3"]),
        ("b", ["4"]),
        ("c", ["1"]),
    ):
        write_table(
            feed.landing,
            file_name,
            EVENTS_SCHEMA,
            [make_event(event_time) for event_time in event_times],
        )
        time.sleep(0.01)
        (state,) = feed.catch_up(EVENTS_SCHEMA, start_query).lastProgress.stateOperators
    assert sorted(
        row.fechahora for row in spark.read.parquet(feed.output).collect()
    ) == ["1", "1", "2", "3", "4"]
    assert state.numRowsTotal == 1
    assert any(metric_name.startswith("rocksdb") for metric_name in state.customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
