"""Test the CLI commands end to end."""

from sightmill.cli import main
from sightmill.operators.reports import REPORTS
from sightmill.sources.tables import event_table
from tests import pictures
from tests.support import collect_tuples


def command(name, *args, **options):
    main(
        [
            name,
            *args,
            *(
                token
                for option, value in options.items()
                for token in (f"--{option}", str(value))
            ),
        ]
    )


def test_video_pipeline_generates_reports_and_merges_new_videos(
    spark, tmp_path, capsys
):
    frame = pictures.write_png(pictures.make_scene(16, 12, (0, 2, 2, 8, 10)))
    for folder, filename, frame_count in (
        ("monday", "a.mpng", 3),
        ("tuesday", "b.mpng", 2),
    ):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / filename).write_bytes(frame * frame_count)
    staging_dir = tmp_path / "staging"
    objects_dir = tmp_path / "objects"
    model = "sightmill.models.markers:load_detector"

    command(
        "run",
        "video",
        input=tmp_path / "monday",
        staging=staging_dir,
        table=objects_dir,
        model=model,
    )
    assert set(REPORTS) <= set(capsys.readouterr().out.splitlines())

    command(
        "stage", "video", input=tmp_path / "tuesday", staging=staging_dir, model=model
    )
    command("merge", staging=staging_dir, table=objects_dir)
    command(
        "report",
        table=objects_dir,
        only="people_per_video",
        output=tmp_path / "reports",
    )
    people = spark.read.parquet(str(tmp_path / "reports" / "people_per_video"))
    assert sorted(collect_tuples(people)) == [("a.mpng", 3), ("b.mpng", 2)]


def test_monitor_and_send_load_infractions_into_event_table(spark, odd_dir, tmp_path):
    frames_path = f"{odd_dir}/camera_frames.parquet"
    zones_path = f"{odd_dir}/camera_zones.parquet"
    command(
        "monitor",
        frames=frames_path,
        zones=zones_path,
        log=tmp_path / "log",
        evidence=tmp_path / "evidence",
    )
    command(
        "send",
        log=tmp_path / "log",
        ledger=tmp_path / "ledger",
        table=tmp_path / "events",
    )
    assert event_table(spark, str(tmp_path / "events")).read().count() == 5


def test_profile_writes_csv_column_statistics(spark, tmp_path):
    (tmp_path / "people.csv").write_text("age,name\n30,a\n40,a\n")
    command(
        "profile",
        input=tmp_path / "people.csv",
        format="csv",
        output=tmp_path / "profile",
    )
    assert (
        spark.read.parquet(str(tmp_path / "profile" / "numbers")).first().median_value
        == 35
    )
    assert (
        spark.read.parquet(str(tmp_path / "profile" / "categories")).first().top_count
        == 2
    )


def test_query_runs_builtin_query_by_name(spark, odd_dir, capsys):
    command("query", "reports.color_distribution", input=odd_dir)
    assert "3.13" in capsys.readouterr().out
