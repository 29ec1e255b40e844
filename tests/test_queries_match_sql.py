"""Check that every query with a SQL equivalent matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sightmill.queries import (
    boxes,
    buyers,
    cameras,
    cleaning,
    files,
    gemstones,
    infractions,
    profiles,
    reports,
    streams,
    warehouse,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    boxes.allowed_detections: boxes.ALLOWED_DETECTIONS_SQL,
    boxes.box_geometry: boxes.BOX_GEOMETRY_SQL,
    boxes.overlay_table: boxes.OVERLAY_TABLE_SQL,
    boxes.frame_detections: boxes.FRAME_DETECTIONS_SQL,
    boxes.class_labels: boxes.CLASS_LABELS_SQL,
    files.scan_staging_files: files.SCAN_STAGING_FILES_SQL,
    files.conform_infraction_files: files.CONFORM_INFRACTION_FILES_SQL,
    files.overlong_lines: files.OVERLONG_LINES_SQL,
    files.infer_csv_schema: files.INFER_CSV_SCHEMA_SQL,
    files.avg_revenue_by_region: files.AVG_REVENUE_BY_REGION_SQL,
    cleaning.clean_detections: cleaning.CLEAN_DETECTIONS_SQL,
    cleaning.rejected_detections: cleaning.REJECTED_DETECTIONS_SQL,
    cleaning.cleaning_funnel: cleaning.CLEANING_FUNNEL_SQL,
    cleaning.null_audit: cleaning.NULL_AUDIT_SQL,
    cleaning.null_counts: cleaning.NULL_COUNTS_SQL,
    cleaning.detection_summary: cleaning.DETECTION_SUMMARY_SQL,
    cleaning.detection_id_collisions: cleaning.DETECTION_ID_COLLISIONS_SQL,
    cleaning.warehouse_duplicate_audit: cleaning.WAREHOUSE_DUPLICATE_AUDIT_SQL,
    cleaning.load_reconciliation: cleaning.LOAD_RECONCILIATION_SQL,
    warehouse.reopen_warehouse: warehouse.REOPEN_WAREHOUSE_SQL,
    warehouse.staging_files_to_warehouse: warehouse.STAGING_FILES_TO_WAREHOUSE_SQL,
    warehouse.staging_to_reports: warehouse.STAGING_TO_REPORTS_SQL,
    warehouse.append_warehouse: warehouse.APPEND_WAREHOUSE_SQL,
    warehouse.append_to_reports: warehouse.APPEND_TO_REPORTS_SQL,
    warehouse.repair_warehouse: warehouse.REPAIR_WAREHOUSE_SQL,
    warehouse.merge_new_boxes: warehouse.MERGE_NEW_BOXES_SQL,
    warehouse.load_by_time_window: warehouse.LOAD_BY_TIME_WINDOW_SQL,
    reports.objects_per_class: reports.OBJECTS_PER_CLASS_SQL,
    reports.people_per_video: reports.PEOPLE_PER_VIDEO_SQL,
    reports.mean_area_per_class: reports.MEAN_AREA_PER_CLASS_SQL,
    reports.color_distribution: reports.COLOR_DISTRIBUTION_SQL,
    reports.objects_per_time_window: reports.OBJECTS_PER_TIME_WINDOW_SQL,
    reports.detections_per_class: reports.DETECTIONS_PER_CLASS_SQL,
    reports.people_per_source: reports.PEOPLE_PER_SOURCE_SQL,
    reports.objects_over_time: reports.OBJECTS_OVER_TIME_SQL,
    reports.class_coverage: reports.CLASS_COVERAGE_SQL,
    reports.class_region_profile: reports.CLASS_REGION_PROFILE_SQL,
    reports.person_context: reports.PERSON_CONTEXT_SQL,
    reports.object_tracks: reports.OBJECT_TRACKS_SQL,
    reports.individuals_per_video: reports.INDIVIDUALS_PER_VIDEO_SQL,
    cameras.in_zone_objects: cameras.IN_ZONE_OBJECTS_SQL,
    cameras.zone_monitor: cameras.ZONE_MONITOR_SQL,
    cameras.evidence_frames: cameras.EVIDENCE_FRAMES_SQL,
    cameras.visible_keypoints: cameras.VISIBLE_KEYPOINTS_SQL,
    cameras.skeleton_edges: cameras.SKELETON_EDGES_SQL,
    cameras.person_poses: cameras.PERSON_POSES_SQL,
    cameras.face_features: cameras.FACE_FEATURES_SQL,
    infractions.unsent_events: infractions.UNSENT_EVENTS_SQL,
    infractions.load_infractions: infractions.LOAD_INFRACTIONS_SQL,
    infractions.typed_infraction_table: infractions.TYPED_INFRACTION_TABLE_SQL,
    infractions.first_infraction: infractions.FIRST_INFRACTION_SQL,
    infractions.infractions_per_zone_day: infractions.INFRACTIONS_PER_ZONE_DAY_SQL,
    infractions.ledger_reconciliation: infractions.LEDGER_RECONCILIATION_SQL,
    streams.stream_warehouse_load: warehouse.NEW_BOXES_SQL,
    streams.stream_window_counts: streams.WINDOW_COUNTS_SQL,
    streams.stream_zone_monitor: cameras.ZONE_MONITOR_SQL,
    streams.stream_zone_occupancy: streams.ZONE_OCCUPANCY_SQL,
    streams.stream_infraction_load: infractions.LOAD_INFRACTIONS_SQL,
    streams.stream_dedupe_infractions: streams.DISTINCT_EVENTS_SQL,
    streams.stream_dedupe_bounded_state: streams.DISTINCT_EVENTS_SQL,
    profiles.profile_table: profiles.PROFILE_TABLE_SQL,
    profiles.duplicate_rows: profiles.DUPLICATE_ROWS_SQL,
    profiles.describe_categorical: profiles.DESCRIBE_CATEGORICAL_SQL,
    profiles.top_categories: profiles.TOP_CATEGORIES_SQL,
    buyers.head_tail: buyers.HEAD_TAIL_SQL,
    buyers.value_counts: buyers.VALUE_COUNTS_SQL,
    buyers.ranked_group_counts: buyers.RANKED_GROUP_COUNTS_SQL,
    buyers.cross_counts: buyers.CROSS_COUNTS_SQL,
    buyers.buyer_profile_by_product: buyers.BUYER_PROFILE_BY_PRODUCT_SQL,
    buyers.column_skew: buyers.COLUMN_SKEW_SQL,
    buyers.box_stats: buyers.BOX_STATS_SQL,
    buyers.histogram_auto_bins: buyers.HISTOGRAM_AUTO_BINS_SQL,
    buyers.pair_grid: buyers.PAIR_GRID_SQL,
    buyers.faceted_means: buyers.FACETED_MEANS_SQL,
    buyers.impute_central: buyers.IMPUTE_CENTRAL_SQL,
    buyers.prepare_features: buyers.PREPARE_FEATURES_SQL,
    gemstones.describe_numeric: gemstones.DESCRIBE_NUMERIC_SQL,
    gemstones.correlation_matrix: gemstones.CORRELATION_MATRIX_SQL,
    gemstones.counts_by_level: gemstones.COUNTS_BY_LEVEL_SQL,
    gemstones.box_outliers: gemstones.BOX_OUTLIERS_SQL,
    gemstones.histogram_fixed_bins: gemstones.HISTOGRAM_FIXED_BINS_SQL,
    gemstones.pair_density: gemstones.PAIR_DENSITY_SQL,
    gemstones.density_by_group: gemstones.DENSITY_BY_GROUP_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single query on tables this small leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(query, dataset):
        assert_matches_sql(
            query(spark, data_dirs[dataset]), SQL_BY_QUERY[query], data_dirs[dataset]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["dataset"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, dataset):
    comparisons[query, dataset].result()
