"""Landed photos and videos are staged and recorded once, through stops, replays and new checkpoints."""

import os
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from sightmill.models.markers import load_detector
from sightmill.queries import streams
from sightmill.schemas import MEDIA_FILES_SCHEMA, PROCESSED_FILES_SCHEMA, STAGING_SCHEMA
from sightmill.sources.dataset import read_table
from sightmill.sources.delivery import FileCommitter
from sightmill.sources.staging import read_staging
from sightmill.streaming.media import (
    MediaIngest,
    read_processed_files,
    start_media_ingest,
    watch_media_folders,
)
from sightmill.streaming.runtime import AVAILABLE_NOW, read_file_stream
from tests import pictures
from tests.support import Stopped, assert_same_rows, read_records, table, write_table
from tests.test_media import decoded, expected_staged_rows_by_file

PERSON_PNG = pictures.write_png(pictures.make_scene(16, 12, (0, 2, 2, 8, 10)))
EMPTY_SCENE_PNG = pictures.write_png(pictures.make_scene(16, 12))


def test_processed_files_log_matches_brute_force(spark, data_dir):
    frame_counts = defaultdict(int)
    staged_rows_by_path = defaultdict(list)
    for source_type in ("image", "video"):
        for file, *_ in decoded(data_dir, source_type):
            frame_counts[file["file_path"]] += 1
        for path, row in expected_staged_rows_by_file(data_dir, source_type):
            staged_rows_by_path[path].append(dict(zip(STAGING_SCHEMA, row)))

    expected = []
    for file in read_records(data_dir, "media_files"):
        if file["source_type"] in ("image", "video"):
            path, rows = file["file_path"], staged_rows_by_path[file["file_path"]]
            max_timestamp = max(
                (
                    row["timestamp_sec"]
                    for row in rows
                    if row["timestamp_sec"] is not None
                ),
                default=None,
            )
            frames_with_objects = len({row["frame_number"] for row in rows})
            expected.append(
                (
                    path,
                    file["source_type"],
                    frame_counts[path],
                    len(rows),
                    frames_with_objects,
                    max_timestamp,
                )
            )
    processed_df = streams.stream_media_ingest(spark, data_dir)
    assert processed_df.dtypes == list(PROCESSED_FILES_SCHEMA.items())
    assert_same_rows(processed_df, expected)


@pytest.fixture
def ingest(spark, odd_dir, tmp_path):
    classes_df = read_table(spark, odd_dir, "object_classes")
    return MediaIngest(
        classes_df, load_detector, str(tmp_path / "staging"), str(tmp_path / "record")
    )


def without_model(config):
    def load_model():
        raise AssertionError("A finished file reached the model")

    return replace(config, load_model=load_model)


def write_blank_photo(spark, path, file_format, image_type):
    jvm = spark._jvm
    image_class = jvm.java.awt.image.BufferedImage
    blank_image = image_class(8, 8, getattr(image_class, image_type))
    assert jvm.javax.imageio.ImageIO.write(
        blank_image, file_format, jvm.java.io.File(path)
    )


def test_folder_watch_recovers_from_failure_and_handles_late_empty_and_corrupt_files(
    spark, ingest, tmp_path, monkeypatch
):
    photos_dir = tmp_path / "photos [1]"
    videos_dir = tmp_path / "videos"
    photos_dir.mkdir()
    videos_dir.mkdir()
    frame_rates_df = table(
        spark, {"file_path": "string", "fps": "double"}, [("slow {1}.mpng", 2.0)]
    )

    def process_available_files(config, checkpoint_name):
        folders = str(photos_dir), str(videos_dir)
        options = {"frame_rates": frame_rates_df, "trigger": AVAILABLE_NOW}
        watch_media_folders(
            *folders, config, str(tmp_path / checkpoint_name), **options
        ).awaitTermination()

    (photos_dir / "a b+%20ñ.png").write_bytes(PERSON_PNG)
    write_blank_photo(spark, str(photos_dir / "b.jpg"), "jpg", "TYPE_INT_RGB")
    write_blank_photo(
        spark, str(photos_dir / "palette.png"), "png", "TYPE_BYTE_INDEXED"
    )
    (photos_dir / "notes.txt").write_text("not a picture")
    (videos_dir / "slow {1}.mpng").write_bytes(
        PERSON_PNG + EMPTY_SCENE_PNG + PERSON_PNG + EMPTY_SCENE_PNG
    )
    (videos_dir / "empty.mpng").touch()
    original_release = FileCommitter.release

    def fail_before_log_commit(committer):
        if committer.folder == ingest.record_folder:
            raise Stopped
        original_release(committer)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(FileCommitter, "release", fail_before_log_commit)
        process_available_files(ingest, "checkpoint")

    (photos_dir / "empty.png").touch()
    # Deliberately truncated in the third frame, with a much older modification time than the other files.
    (videos_dir / "old.mpng").write_bytes(PERSON_PNG * 2 + PERSON_PNG[:40])
    os.utime(videos_dir / "old.mpng", (86_400, 86_400))
    process_available_files(ingest, "checkpoint")
    process_available_files(without_model(ingest), "new checkpoint")

    expected = [
        (photos_dir / "a b+%20ñ.png", "image", 1, 1, 1, 0.0),
        (photos_dir / "b.jpg", "image", 1, 0, 0, None),
        (photos_dir / "palette.png", "image", 1, 0, 0, None),
        (photos_dir / "notes.txt", "image", 0, 0, 0, None),
        (photos_dir / "empty.png", "image", 0, 0, 0, None),
        (videos_dir / "slow {1}.mpng", "video", 4, 2, 2, 1.0),
        (videos_dir / "empty.mpng", "video", 0, 0, 0, None),
        (videos_dir / "old.mpng", "video", 2, 2, 2, 1 / 30),
    ]
    processed_df = read_processed_files(spark, ingest.record_folder)
    assert_same_rows(
        processed_df, [(f"file:{path}", *fields) for path, *fields in expected]
    )
    assert read_staging(spark, ingest.staging_folder).rows.count() == 5


def test_redelivered_file_is_skipped(spark, ingest, tmp_path):
    landing_dir = tmp_path / "landing"
    checkpoint_dir = str(tmp_path / "checkpoint")
    for name, config in (("first", ingest), ("again", without_model(ingest))):
        write_table(
            landing_dir,
            name,
            MEDIA_FILES_SCHEMA,
            [("a.mpng", "video", 10.0, PERSON_PNG * 2)],
        )
        files_df = read_file_stream(spark, str(landing_dir), MEDIA_FILES_SCHEMA)
        start_media_ingest(
            files_df, config, checkpoint_dir, trigger=AVAILABLE_NOW
        ).awaitTermination()
    assert_same_rows(
        read_processed_files(spark, ingest.record_folder),
        [("a.mpng", "video", 2, 2, 2, 0.1)],
    )
