"""Check physical plans for performance problems that run times on small tables would not reveal."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, rand, when

from sightmill.operators.arrow import dedupe_within_batches
from sightmill.operators.cleaning import filter_valid_detections
from sightmill.operators.relational import (
    anti_join_stored,
    broadcast_if_small,
    prune_to_values,
)
from sightmill.queries import boxes, buyers, cameras, cleaning, files, profiles, reports
from sightmill.session import settings, get_shared_folder
from sightmill.sources.dataset import read_table

NO_AUTO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df):
    """Execute the query and return its final adaptive query execution (AQE) plan as a string."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        boxes.allowed_detections,
        boxes.box_geometry,
        boxes.overlay_table,
        boxes.frame_detections,
    ],
)
def test_per_frame_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        plan = get_final_plan(query(spark, sample_dir))
    assert count_shuffles(plan) == 0 and not re.search("Python|Arrow", plan)


def test_cleaning_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, sample_dir
):
    plan = get_final_plan(cleaning.clean_detections(spark, sample_dir))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
    assert "GreaterThanOrEqual(confidence,0.5)" in plan


def test_filters_do_not_reparse_csv(spark, odd_dir):
    parsed_df = files.scan_staging_files(spark, odd_dir)
    assert (
        get_final_plan(filter_valid_detections(parsed_df)).count("RLIKE")
        == get_final_plan(parsed_df).count("RLIKE")
        == 3
    )


def test_reports_prune_columns_and_push_down_filters(spark, sample_dir):
    plan = get_final_plan(reports.people_per_video(spark, sample_dir))
    assert (
        "ReadSchema: struct<source_type:string,source_id:string,class_name:string>"
        in plan
    )
    assert "EqualTo(class_name,person)" in plan


@pytest.mark.parametrize(
    "query", [cameras.in_zone_objects, cameras.person_poses, cameras.face_features]
)
def test_recorded_output_queries_prune_image_column(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert "png" not in plan and count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "query", [buyers.value_counts, profiles.top_categories, cleaning.cleaning_funnel]
)
def test_totals_are_computed_in_single_scan(spark, sample_dir, query):
    assert get_final_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_anti_join_splits_skewed_partition(spark):
    batch_df = spark.range(0, 60_000, 1, 8).select(
        when(col("id") % 3 > 0, col("id")).alias("key"), rand(1)
    )
    aggressive_skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, {**NO_AUTO_BROADCAST_SETTINGS, **aggressive_skew_settings}):
        assert "skew=true" in get_final_plan(
            anti_join_stored(batch_df, spark.range(50_000).toDF("key"), ["key"])
        )


def test_small_batch_prefilters_stored_table_with_broadcast_semi_join(spark):
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        plan = get_final_plan(
            anti_join_stored(
                spark.range(10), spark.range(5, 100_000), ["id"], batch_rows=10
            )
        )
    assert re.search(r"BroadcastHashJoin .*LeftSemi.*\n.*Range \(5, 100000", plan)


def test_source_filter_is_pushed_down_only_for_low_cardinality_batch(spark, sample_dir):
    stored_df = read_table(spark, sample_dir, "warehouse_objects")
    few_sources_df, many_sources_df = (
        spark.range(count).select(col("id").cast("string").alias("source_id"))
        for count in (2, 5000)
    )
    assert re.search(
        r"PushedFilters: \[In\(source_id",
        get_final_plan(prune_to_values(stored_df, few_sources_df, "source_id")),
    )
    assert prune_to_values(stored_df, many_sources_df, "source_id") is stored_df


@pytest.mark.parametrize("query", [cameras.mask_zone_frames, cameras.detect_poses])
def test_images_are_not_shuffled_for_large_input(spark, odd_dir, query):
    with settings(
        spark,
        {**NO_AUTO_BROADCAST_SETTINGS, "spark.sql.files.maxPartitionBytes": "100"},
    ):
        _, upstream_plan = get_final_plan(query(spark, odd_dir)).split("MapInArrow")
    assert count_shuffles(upstream_plan) == 0 and "poses:" not in upstream_plan


@pytest.mark.parametrize(
    "max_bytes, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, max_bytes, join):
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        assert join in get_final_plan(
            spark.range(1000).join(
                broadcast_if_small(spark.range(100), max_bytes), "id"
            )
        )


def test_dedupe_within_batches_reduces_duplicates_before_shuffle(spark):
    duplicates_df = spark.range(0, 40_000, 1, 2).select(
        lit(None).cast("string").alias("key"), "id"
    )
    assert 1 <= dedupe_within_batches(duplicates_df, ["key"]).count() <= 4


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
