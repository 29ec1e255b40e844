"""Test the image and video jobs against brute-force reference implementations."""

import math
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from sightmill.imaging import png
from sightmill.imaging.decoders import BITMAP, PNG, Decoder
from sightmill.models.markers import load_detector
from sightmill.operators import boxes, frames, inference, recorded
from sightmill.plans import detection
from sightmill.queries import boxes as box_queries
from sightmill.queries import media
from sightmill.queries.cleaning import CLEAN_DETECTIONS_SQL
from sightmill.queries.reports import union_reports_sql
from sightmill.schemas import (
    DETECTOR_FRAMES_SCHEMA,
    MEDIA_FILES_SCHEMA,
    STAGED_LINES_SCHEMA,
)
from sightmill.session import settings
from sightmill.sources.classes import build_class_table
from sightmill.sources.dataset import read_table
from sightmill.sources.media import (
    read_bitmap_folder,
    read_media_folder,
    read_png_videos,
)
from sightmill.sources.staging import read_staging, get_quarantine_folder
from tests import odd_rows, pictures
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_records,
    run_sql,
    table,
    collect_tuples,
    write_table,
)


def get_file_name(path):
    return path.split("\\" if "\\" in path else "/")[-1]


def decoded(data_dir, *source_types):
    """Yield (file, frame number, timestamp in seconds, frame) for every readable frame."""
    for file in read_records(data_dir, "media_files"):
        if file["source_type"] in source_types:
            is_image = file["source_type"] == "image"
            fps = file["fps"] or math.nan
            for frame_number, frame in enumerate(
                pictures.read_frames(file["file_bytes"])[: 1 if is_image else None]
            ):
                yield file, frame_number, (
                    0.0
                    if is_image
                    else frame_number / fps if 0 < fps < math.inf else None
                ), frame


def expected_staged_rows_by_file(data_dir, source_type):
    class_names = {
        row["class_id"]: row["class_name"]
        for row in read_records(data_dir, "object_classes")
        if row["is_allowed"]
    }
    for file, frame_number, timestamp_sec, frame in decoded(data_dir, source_type):
        source = (source_type, get_file_name(file["file_path"]), frame_number)
        for row in pictures.staged_rows(
            frame, class_names, source, timestamp_sec, "2025-06-01"
        ):
            yield file["file_path"], row


def test_scan_images(spark, data_dir):
    frames_by_path = {
        file["file_path"]: frame for file, _, _, frame in decoded(data_dir, "image")
    }
    expected = []
    for path in (
        file["file_path"]
        for file in read_records(data_dir, "media_files")
        if file["source_type"] == "image"
    ):
        frame = frames_by_path.get(path)
        metadata = (
            (None,) * 3
            if frame is None
            else (frame.shape[1], frame.shape[0], pictures.hash_frame(frame))
        )
        expected.append((path, get_file_name(path), 0, frame is not None, *metadata))
    assert_same_rows(media.scan_images(spark, data_dir), expected)


def test_explode_video_frames(spark, data_dir):
    expected = [
        (
            file["file_path"],
            get_file_name(file["file_path"]),
            frame_number,
            timestamp_sec,
            *frame.shape[1::-1],
            pictures.hash_frame(frame),
        )
        for file, frame_number, timestamp_sec, frame in decoded(data_dir, "video")
    ]
    assert_same_rows(media.explode_video_frames(spark, data_dir), expected)


def test_unreadable_media(spark, data_dir):
    expected = [
        (
            file["file_path"],
            file["source_type"],
            None if file["file_bytes"] is None else len(file["file_bytes"]),
        )
        for file in read_records(data_dir, "media_files")
        if not pictures.read_frames(file["file_bytes"])
    ]
    assert_same_rows(media.unreadable_media(spark, data_dir), expected)


def test_detect_objects(spark, data_dir):
    expected = [
        (file["file_path"], frame_number, *box)
        for file, frame_number, _, frame in decoded(data_dir, "image", "video")
        for box in pictures.find_marker_boxes(frame)
    ]
    assert_same_rows(media.detect_objects(spark, data_dir), expected)


def test_box_mean_color(spark, data_dir):
    frames_by_key = {
        (file["file_path"], frame_number): frame
        for file, frame_number, _, frame in decoded(data_dir, "image", "video")
    }
    expected = []
    for run in read_records(data_dir, "detector_frames"):
        frame = frames_by_key.get((run["file_path"], run["frame_number"]))
        for box_no, box in enumerate(run["boxes"] or []):
            corners = [(box or {}).get(name) for name in ("x1", "y1", "x2", "y2")]
            if (
                frame is not None
                and None not in corners
                and all(map(math.isfinite, corners))
            ):
                expected.append(
                    (
                        run["inference_id"],
                        box_no,
                        *pictures.mean_color(frame, *map(int, corners)),
                    )
                )
    assert_same_rows(media.box_mean_color(spark, data_dir), expected)


@pytest.mark.parametrize(
    "source_type, query",
    [("image", media.images_to_staging), ("video", media.videos_to_staging)],
)
def test_staging(spark, data_dir, source_type, query):
    assert_same_rows(
        query(spark, data_dir),
        [row for _, row in expected_staged_rows_by_file(data_dir, source_type)],
    )


def test_media_to_reports(spark, data_dir, tmp_path):
    lines = [
        (*row, path, line_no)
        for line_no, (path, row) in enumerate(
            expected_staged_rows_by_file(data_dir, "video")
        )
    ]
    staged_dir = write_table(tmp_path, "staged_detections", STAGED_LINES_SCHEMA, lines)
    assert_matches_sql(
        media.media_to_reports(spark, data_dir),
        union_reports_sql(CLEAN_DETECTIONS_SQL),
        staged_dir,
    )


def test_annotation_draws_only_on_frames_with_detections(spark, data_dir):
    frames_by_key = {
        (file["file_path"], frame_number): frame
        for file, frame_number, _, frame in decoded(data_dir, "image", "video")
    }
    counts_sql = f"SELECT inference_id, count(*) FROM ({box_queries.OVERLAY_TABLE_SQL}) GROUP BY 1"
    box_counts = dict(collect_tuples(run_sql(counts_sql, data_dir)))
    annotated_rows = media.annotate_frames(spark, data_dir).collect()
    assert {(row.file_path, row.frame_number) for row in annotated_rows} == set(
        frames_by_key
    )
    for row in annotated_rows:
        (annotated_frame,) = pictures.read_frames(bytes(row.png))
        assert row.boxes_drawn == box_counts.get(row.inference_id, 0)
        assert np.array_equal(
            annotated_frame, frames_by_key[row.file_path, row.frame_number]
        ) == (row.boxes_drawn == 0)


def test_join_fallback_for_large_class_table_matches_sql(spark, odd_dir):
    inputs = read_table(spark, odd_dir, "detector_frames"), read_table(
        spark, odd_dir, "object_classes"
    )
    assert_matches_sql(
        boxes.frame_detections(*inputs, inline_classes=2),
        box_queries.FRAME_DETECTIONS_SQL,
        odd_dir,
    )


def test_default_classes_match_allowed_dataset_classes(spark, sample_dir):
    assert_same_rows(
        build_class_table(spark),
        read_table(spark, sample_dir, "object_classes").where("is_allowed"),
    )


def test_decode_videos_returns_requested_pixels_and_separates_unreadable_files(
    spark, odd_dir
):
    readable_df, unreadable_df = frames.decode_videos(
        read_table(spark, odd_dir, "media_files"), pixels=True
    )
    expected = [
        (file["file_path"], frame_number, frame.tobytes())
        for file, frame_number, _, frame in decoded(odd_dir, "video")
    ]
    assert_same_rows(
        readable_df.select("file_path", "frame_number", "pixels"), expected
    )
    assert_same_rows(unreadable_df, [("in/text.mpng",), ("in/null.mpng",)])


def test_long_video_is_distributed_across_partitions(spark):
    video = pictures.write_png(pictures.make_scene(4, 4)) * 5000
    frames_df = frames.extract_media_frames(
        table(spark, MEDIA_FILES_SCHEMA, [("long.mpng", "video", 30.0, video)])
    )
    partition_sizes = [
        count
        for _, count in frames_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 5000
    assert max(partition_sizes) < 2 * 5000 / spark.sparkContext.defaultParallelism


def test_hot_frame_inference_runs_are_distributed_across_partitions(spark, odd_dir):
    hot_frame_runs = [
        (inference_id, *odd_rows.DETECTOR_FRAME_ROWS[2][1:])
        for inference_id in range(recorded.HOT_FRAME_RUN_THRESHOLD + 1)
    ]
    files_df = read_table(spark, odd_dir, "media_files")
    classes_df = read_table(spark, odd_dir, "object_classes")
    annotated_df = recorded.annotate_frames(
        files_df, table(spark, DETECTOR_FRAMES_SCHEMA, hot_frame_runs), classes_df
    ).rows
    rows = collect_tuples(
        annotated_df.selectExpr("inference_id", "spark_partition_id()")
    )

    other_frame_count = len(list(decoded(odd_dir, "image", "video"))) - 1
    assert Counter(inference_id for inference_id, _ in rows) == Counter(
        [*range(len(hot_frame_runs)), *[None] * other_frame_count]
    )
    runs_per_partition = Counter(
        partition_id for inference_id, partition_id in rows if inference_id is not None
    )
    assert max(runs_per_partition.values()) < 3 * len(hot_frame_runs) / min(
        8, spark.sparkContext.defaultParallelism
    )


def test_supports_custom_decoder_and_model(spark):
    def decode_one_pixel_per_byte(data):
        return (np.full((1, 1, 3), intensity, np.uint8) for intensity in data)

    def load_model():
        return lambda frame: np.array([[0, 0, 1, 1, 0.5, frame[0, 0, 0]]])

    decoder = Decoder(decode_one_pixel_per_byte)
    files_df = table(
        spark, MEDIA_FILES_SCHEMA, [("raw.bin", "video", 1.0, bytes([7, 8, 250]))]
    )
    detections_df = inference.detect_objects(
        frames.extract_media_frames(files_df, decoder),
        ["frame_number"],
        load_model,
        decoder,
    )
    assert_same_rows(
        detections_df.select("frame_number", "boxes.class_id"),
        [(0, [7]), (1, [8]), (2, [250])],
    )

    runs_df = table(
        spark,
        DETECTOR_FRAMES_SCHEMA,
        [(1, "video", "raw.bin", 2, 1.0, 1, 1, [odd_rows.make_box_at(0, 0, 0)])],
    )
    assert collect_tuples(
        recorded.compute_box_mean_colors(runs_df, files_df, decoder)
    ) == [(1, 0, 250, 250, 250, "white")]


def test_image_folder_is_staged_as_timestamped_csv_with_header(spark, tmp_path):
    photos_dir = tmp_path / "my photos"
    staging_dir = tmp_path / "staging"
    photos_dir.mkdir()
    (photos_dir / ' a, "b" é.png').write_bytes(
        pictures.write_png(pictures.make_scene(20, 10, (41, 2, 2, 9, 8)))
    )
    (photos_dir / "notes.txt").write_text("not a picture")

    result = detection.run_detection(
        "image",
        str(photos_dir),
        build_class_table(spark),
        str(staging_dir),
        load_detector,
        run_time=datetime(2025, 6, 1, 8, 30),
    )

    (csv_path,) = staging_dir.glob("*.csv")
    assert csv_path.name.startswith("detections_20250601_083000_")
    assert csv_path.read_text().startswith("detection_id,source_type,")
    assert result.rows.first().detection_id == ' a, "b" é.png_0'
    assert_same_rows(
        read_staging(spark, str(staging_dir)).rows.select(*result.rows.columns),
        result.rows,
    )
    assert (
        spark.read.json(get_quarantine_folder(str(staging_dir)))
        .first()
        .file_path.endswith("/my photos/notes.txt")
    )


def test_run_without_detections_writes_no_output(spark, tmp_path):
    videos_dir = tmp_path / "videos"
    videos_dir.mkdir()
    (videos_dir / "blank.mpng").write_bytes(
        pictures.write_png(pictures.make_scene(4, 4)) * 3
    )
    detection.run_detection(
        "video",
        str(videos_dir),
        build_class_table(spark),
        str(tmp_path / "staging"),
        load_detector,
    )
    assert [path.name for path in tmp_path.iterdir()] == ["videos"]


def test_unknown_mode_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="live_camera"):
        detection.run_detection(
            "audio",
            str(tmp_path),
            build_class_table(spark),
            str(tmp_path),
            load_detector,
        )


def test_jvm_decodes_formats_unsupported_by_python_decoder(spark, tmp_path):
    image = pictures.make_scene(16, 8, (2, 0, 0, 16, 8))
    (tmp_path / "a b+c.png").write_bytes(pictures.write_png(image))
    (tmp_path / "junk.jpg").write_text("not a picture")
    jvm = spark.sparkContext._jvm
    buffered_image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.File(str(tmp_path / "a b+c.png"))
    )
    jvm.javax.imageio.ImageIO.write(
        buffered_image, "jpg", jvm.java.io.File(str(tmp_path / "photo.jpg"))
    )

    decoded_df = frames.decode_images(
        read_bitmap_folder(spark, str(tmp_path)), BITMAP, pixels=True
    )
    pixels_by_source = dict(collect_tuples(decoded_df.select("source_id", "pixels")))
    assert pixels_by_source["a b+c.png"] == image[:, :, ::-1].tobytes()
    assert np.allclose(
        np.frombuffer(pixels_by_source["photo.jpg"], np.uint8),
        image[:, :, ::-1].ravel(),
        atol=4,
    )
    assert pixels_by_source["junk.jpg"] is None


def test_image_detection_uses_default_decoder_and_reports_empty_files_as_unreadable(
    spark, tmp_path
):
    photos_dir = tmp_path / "my photos"
    jvm = spark.sparkContext._jvm
    photos_dir.mkdir()
    (photos_dir / "empty é%.jpg").touch()
    black_image = jvm.java.awt.image.BufferedImage(8, 6, 1)
    jvm.javax.imageio.ImageIO.write(
        black_image, "jpg", jvm.java.io.File(f"{photos_dir}/a")
    )

    def load_model():
        return lambda frame: [(0, 0, 4, 4, 0.5, 0)]

    staged_df, unreadable_df = detection.run_detection(
        "image", str(photos_dir), build_class_table(spark), f"{tmp_path}/s", load_model
    )
    assert collect_tuples(
        staged_df.select("source_id", "frame_width", "dominant_color_name")
    ) == [("a", 8, "black")]
    assert collect_tuples(unreadable_df) == [(f"file:{photos_dir}/empty é%.jpg",)]
    decoded_df = frames.decode_images(
        read_media_folder(spark, str(photos_dir), "image")
    )
    assert_same_rows(
        decoded_df.select("source_id", "is_readable"),
        [("a", False), ("empty é%.jpg", False)],
    )


def test_staging_uses_per_video_frame_rates_and_preserves_special_characters(
    spark, tmp_path
):
    videos_dir = tmp_path / "videos"
    staging_dir = str(tmp_path / "staging")
    special_char_name = "two\r\nlines \u241bn"
    videos_dir.mkdir()
    for name in ("fast", special_char_name):
        (videos_dir / name).write_bytes(
            pictures.write_png(pictures.make_scene(8, 8, (0, 1, 1, 5, 5))) * 2
        )
    frame_rates_df = table(
        spark, {"file_path": "string", "fps": "int"}, [("elsewhere/fast", 60)]
    )
    detection.run_detection(
        "video",
        str(videos_dir),
        build_class_table(spark),
        staging_dir,
        load_detector,
        fps=10,
        frame_rates=frame_rates_df,
    )
    staged_df = read_staging(spark, staging_dir).rows.select(
        "source_id", "timestamp_sec"
    )
    assert_same_rows(
        staged_df,
        [
            ("fast", 0.0),
            ("fast", 1 / 60),
            (special_char_name, 0.0),
            (special_char_name, 0.1),
        ],
    )


def test_whole_file_and_split_reads_stop_at_first_corrupt_frame(spark, tmp_path):
    valid_pngs = [
        pictures.write_png(pictures.make_scene(4 + frame_number, 4))
        for frame_number in range(60)
    ]
    # Deliberately corrupt: all checksums pass, but the pixel data is too short.
    corrupt_png = (
        valid_pngs[0][:33]
        + pictures.chunk(b"IDAT", zlib.compress(b"\0"))
        + pictures.chunk(b"IEND", b"")
    )
    videos = {
        "whole": (valid_pngs, 60),
        "middle": ([*valid_pngs[:25], corrupt_png, *valid_pngs], 25),
        "first": ([corrupt_png, *valid_pngs], 0),
        "cut": ([*valid_pngs[:3], valid_pngs[3][:-1]], 3),
        "unsealed": ([valid_pngs[0], valid_pngs[1][:-1] + b"?", *valid_pngs], 1),
        "empty": ([], 0),
    }
    for name, (encoded_frames, _) in videos.items():
        (tmp_path / name).write_bytes(b"".join(encoded_frames))
    expected = [
        (name, frame_number, 4 + frame_number)
        for name, (_, count) in videos.items()
        for frame_number in range(count)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        for files_df in (
            read_png_videos(spark, str(tmp_path)),
            read_media_folder(spark, str(tmp_path), "video"),
        ):
            readable_df, unreadable_df = frames.decode_videos(files_df)
            assert_same_rows(
                readable_df.select("source_id", "frame_number", "frame_width"), expected
            )
            assert_same_rows(
                unreadable_df,
                [(f"file:{tmp_path}/first",), (f"file:{tmp_path}/empty",)],
            )


def test_splitting_video_does_not_decompress_frames(monkeypatch):
    monkeypatch.delattr(png, "_inflate")
    assert len(list(PNG.split(pictures.write_png(pictures.make_scene(4, 4)) * 3))) == 3


def test_annotation_quarantines_unreadable_files(spark, odd_dir, tmp_path):
    inputs = (
        read_table(spark, odd_dir, name)
        for name in ("media_files", "detector_frames", "object_classes")
    )
    detection.store_annotated_frames(*inputs, f"{tmp_path}/drawn")
    quarantined_df = spark.read.json(get_quarantine_folder(f"{tmp_path}/drawn"))
    assert_same_rows(
        quarantined_df.select("file_path"),
        media.unreadable_media(spark, odd_dir).select("file_path"),
    )
