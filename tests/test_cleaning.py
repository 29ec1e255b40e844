"""Test the cleaning rules on individual rows against hand-computed results."""

from datetime import datetime

from sightmill.operators import cleaning, reports
from sightmill.schemas import STAGED_LINES_SCHEMA, WAREHOUSE_SCHEMA
from tests.odd_rows import STAGED_ROWS, to_staged_lines, corners, make_detection
from tests.support import assert_same_rows, table, collect_tuples


def run_cleaning(spark, *rows):
    return cleaning.clean_detections(
        table(spark, STAGED_LINES_SCHEMA, to_staged_lines(list(rows)))
    ).orderBy("frame_number")


def test_output_matches_warehouse_schema(spark):
    result = run_cleaning(spark, make_detection())
    assert result.dtypes == list(WAREHOUSE_SCHEMA.items())
    assert collect_tuples(result.select("confidence", "ingestion_date")) == [
        (0.8999999761581421, datetime(2025, 3, 9))
    ]


def test_only_videos_and_cameras_have_nonzero_time_windows(spark):
    overrides = {"bbox_area_ratio": 0.5, "timestamp_sec": 12.0}
    result = run_cleaning(
        spark,
        make_detection(0, source_type="image", **overrides),
        make_detection(1, **overrides),
    )
    assert collect_tuples(
        result.select("is_large_object", "is_high_conf", "time_window_10s")
    ) == [(1, 1, 0), (1, 1, 1)]


def test_thresholds_apply_to_rounded_float32_values(spark):
    result = run_cleaning(
        spark,
        make_detection(0, bbox_area_ratio=0.3, confidence=0.7, timestamp_sec=9.9994),
        make_detection(
            1, bbox_area_ratio=0.3004, confidence=0.69, timestamp_sec=9.9996
        ),
        make_detection(2, bbox_area_ratio=0.3006, confidence=0.5, timestamp_sec=None),
    )
    features = collect_tuples(
        result.select("is_large_object", "is_high_conf", "time_window_10s")
    )
    assert features == [(0, 1, 0), (0, 0, 1), (1, 0, None)]


def test_ids_are_lowercased_without_trimming_spaces(spark):
    ids = ["Clip 2.MP4_0", " ", "  ", "ALMACÉN İ ΟΔΟΣ"]
    result = run_cleaning(
        spark,
        *(
            make_detection(frame, detection_id=raw_id)
            for frame, raw_id in enumerate(ids)
        )
    )
    assert [
        cleaned_id for (cleaned_id,) in collect_tuples(result.select("detection_id"))
    ] == ["clip 2.mp4_0", "_", "  ", ids[3].lower()]


def test_two_people_in_same_frame_count_as_one_id_and_two_detections(spark):
    objects = run_cleaning(
        spark, make_detection(), make_detection(**corners(20, 20, 30, 30))
    )
    assert reports.objects_per_class(objects).first().total_objetos == 1
    assert reports.people_per_video(objects).first().people_count == 2


def test_mean_areas_are_sorted_descending_with_nulls_last(spark):
    ratios = {"cup": 0.1, "dog": None, "car": 0.6}
    rows = (
        make_detection(n, class_name=name, bbox_area_ratio=ratio)
        for n, (name, ratio) in enumerate(ratios.items())
    )
    assert [
        row[0]
        for row in collect_tuples(
            reports.mean_area_per_class(run_cleaning(spark, *rows))
        )
    ] == ["car", "cup", "dog"]


def test_results_do_not_depend_on_row_order_or_partitioning(spark):
    original_df = table(spark, STAGED_LINES_SCHEMA, STAGED_ROWS)
    reordered_df = table(spark, STAGED_LINES_SCHEMA, STAGED_ROWS[::-1]).repartition(5)
    assert_same_rows(
        cleaning.clean_detections(original_df), cleaning.clean_detections(reordered_df)
    )


def test_valid_and_rejected_counts_reconcile_with_custom_threshold(spark):
    staged = table(spark, STAGED_LINES_SCHEMA, STAGED_ROWS)
    valid_count = cleaning.clean_detections(staged, min_confidence=0.8).count()
    assert valid_count + cleaning.rejected_detections(
        staged, min_confidence=0.8
    ).count() == len(STAGED_ROWS)
    assert (
        cleaning.cleaning_funnel(staged, min_confidence=0.8).collect()[-1].rows_left
        == valid_count
    )
