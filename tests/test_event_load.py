"""Test that the event loader delivers each event exactly once, even after a crash at any step."""

import pytest
from py4j.protocol import Py4JJavaError

from sightmill.operators.infractions import unsent_events
from sightmill.plans.event_load import (
    load_device_files,
    load_infractions,
    read_ledger,
    send_new_events,
)
from sightmill.schemas import EVENTS_SCHEMA
from sightmill.sources import folders
from sightmill.sources.events import append_event_log
from sightmill.sources.tables import event_table
from tests.odd_rows import LOG_ROWS, make_event
from tests.support import Stopped, assert_same_rows, table, collect_tuples


@pytest.fixture
def events(spark, tmp_path):
    return event_table(spark, str(tmp_path / "events"))


def test_incremental_loads_send_only_new_events(spark, events, tmp_path):
    log_dir = str(tmp_path / "log")
    ledger_dir = str(tmp_path / "ledger")
    append_event_log(
        table(
            spark, EVENTS_SCHEMA, [make_event("1"), make_event("1"), make_event(None)]
        ),
        log_dir,
    )
    assert [
        load_infractions(log_dir, ledger_dir, events).count() for _ in range(2)
    ] == [2, 0]

    append_event_log(
        table(spark, EVENTS_SCHEMA, [make_event(None), make_event("2")]), log_dir
    )
    assert collect_tuples(
        load_infractions(log_dir, ledger_dir, events).select("fechahora")
    ) == [("2",)]
    assert collect_tuples(events.read().select("imagen")) == [("shots/a.jpg",)] * 3
    assert (
        collect_tuples(read_ledger(spark, ledger_dir).select("imagen"))
        == [("shots\\a.jpg",)] * 3
    )


def test_event_table_preserves_leading_bom_and_distinguishes_null_from_empty(
    spark, events, tmp_path
):
    log_df = table(
        spark, EVENTS_SCHEMA, [("\ufeffCAM", None, "", ' a,"b"\n', '""', "2025-04-02")]
    )
    send_new_events(log_df, str(tmp_path / "ledger"), events)
    assert_same_rows(events.read(), log_df)


def test_device_files_with_different_headers_share_ledger_with_event_log(
    spark, events, tmp_path
):
    devices_dir = tmp_path / "devices"
    ledger_dir = str(tmp_path / "ledger")
    devices_dir.mkdir()
    (devices_dir / "a.csv").write_text(
        "fechahora, nombreimagencapturada\n2025-04-02,a\\1.jpg\n4/3/2025 4:19,a\\2.jpg\n"
    )
    send_new_events(
        table(
            spark, EVENTS_SCHEMA, [{"fechahora": "2025-04-02", "imagen": "a\\1.jpg"}]
        ),
        ledger_dir,
        events,
    )
    assert [
        load_device_files(str(devices_dir), ledger_dir, events).count()
        for _ in range(2)
    ] == [1, 0]
    assert_same_rows(events.read().select("imagen"), [("a/1.jpg",), ("a/2.jpg",)])


def test_unsent_events_ignores_row_order(spark):
    assert unsent_events(
        table(spark, EVENTS_SCHEMA, LOG_ROWS),
        table(spark, EVENTS_SCHEMA, LOG_ROWS[::-1]),
    ).isEmpty()


def test_missing_event_log_loads_nothing_and_logs_message(events, tmp_path, caplog):
    assert load_infractions(
        str(tmp_path / "log"), str(tmp_path / "ledger"), events
    ).isEmpty()
    assert "no event log" in caplog.text
    assert not list(tmp_path.iterdir())


def test_event_log_with_reordered_columns_raises(events, tmp_path):
    (tmp_path / "log.csv").write_text(
        ",".join(reversed(EVENTS_SCHEMA)) + "\na,b,c,d,e,f\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        load_infractions(str(tmp_path / "log.csv"), str(tmp_path / "ledger"), events)


@pytest.mark.parametrize(
    "step, place",
    [
        ("make_folder", "ledger/_"),
        ("make_folder", "events/_"),
        ("move", "events/_"),
        ("move", "ledger/_"),
    ],
)
def test_retry_after_crash_does_not_lose_or_duplicate_events(
    spark, events, tmp_path, monkeypatch, step, place
):
    log_df = table(spark, EVENTS_SCHEMA, [make_event("1"), make_event("2")])
    ledger_dir = str(tmp_path / "ledger")
    original = getattr(folders, step)

    def inject_failure(spark, path, *args):
        if place in path:
            raise Stopped
        original(spark, path, *args)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(folders, step, inject_failure)
        send_new_events(log_df, ledger_dir, events)

    send_new_events(log_df, ledger_dir, events)
    assert_same_rows(events.read().select("fechahora"), [("1",), ("2",)])
    assert_same_rows(read_ledger(spark, ledger_dir), log_df)
