"""Reports on the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightmill.operators import context, reports, tracks
from sightmill.profiling import quantiles
from sightmill.sources.dataset import read_table


def _read_warehouse_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_objects")


def objects_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct detection IDs per class. Each detection ID identifies a frame."""
    return reports.objects_per_class(_read_warehouse_objects(spark, data_dir))


OBJECTS_PER_CLASS_SQL = """
SELECT class_id, class_name, count(*) AS total_objetos
FROM (SELECT DISTINCT class_id, class_name, detection_id FROM warehouse_objects) GROUP BY ALL"""


def people_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person detections per video."""
    return reports.people_per_video(_read_warehouse_objects(spark, data_dir))


PEOPLE_PER_VIDEO_SQL = """
SELECT source_id AS video_file_name, count(*) FILTER (class_name = 'person') AS people_count
FROM warehouse_objects WHERE source_type = 'video' GROUP BY source_id HAVING people_count > 0"""


def mean_area_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bounding box area per class, sorted by descending box-to-frame area ratio."""
    return reports.mean_area_per_class(_read_warehouse_objects(spark, data_dir))


MEAN_AREA_PER_CLASS_SQL = """
SELECT class_name, avg(area_pixels) AS pixels_avg_area,
    avg(bbox_area_ratio) FILTER (NOT isnan(bbox_area_ratio)) AS bbox_avg_area
FROM warehouse_objects GROUP BY ALL"""


def color_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of dominant colours within each class."""
    return reports.color_distribution(_read_warehouse_objects(spark, data_dir))


COLOR_DISTRIBUTION_SQL = """
SELECT class_name, dominant_color_name, count(*) AS count_objects_per_color,
    ((20000 * count(*) + class_rows) // (2 * class_rows)) / 100 AS pct_per_class_and_color
FROM (SELECT *, count(*) OVER (PARTITION BY class_name) AS class_rows FROM warehouse_objects)
GROUP BY class_name, dominant_color_name, class_rows"""


def objects_per_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detected objects per source and 10-second window."""
    return reports.objects_per_time_window(_read_warehouse_objects(spark, data_dir))


OBJECTS_PER_TIME_WINDOW_SQL = """
SELECT source_id, source_type, time_window_10s, count(*) AS count_objects FROM warehouse_objects GROUP BY ALL"""


def union_reports_sql(source_sql: str) -> str:
    """Build SQL that runs the five reports on the result of ``source_sql`` and unions them."""
    return f"""
    WITH warehouse_objects AS ({source_sql})
    SELECT report, class_id, class_name, source_id, source_type, dominant_color_name, time_window_10s, total,
        pixels_avg_area, bbox_avg_area, pct_per_class_and_color
    FROM (
        SELECT 'objects_per_class' AS report, *, total_objetos AS total FROM ({OBJECTS_PER_CLASS_SQL})
        UNION ALL BY NAME
        SELECT 'people_per_video' AS report, video_file_name AS source_id, people_count AS total
        FROM ({PEOPLE_PER_VIDEO_SQL})
        UNION ALL BY NAME
        SELECT 'mean_area_per_class' AS report, * FROM ({MEAN_AREA_PER_CLASS_SQL})
        UNION ALL BY NAME
        SELECT 'color_distribution' AS report, *, count_objects_per_color AS total
        FROM ({COLOR_DISTRIBUTION_SQL})
        UNION ALL BY NAME
        SELECT 'objects_per_time_window' AS report, *, count_objects AS total
        FROM ({OBJECTS_PER_TIME_WINDOW_SQL}))"""


def detections_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bounding boxes per class, most frequent first."""
    return reports.detections_per_class(_read_warehouse_objects(spark, data_dir))


DETECTIONS_PER_CLASS_SQL = "SELECT class_name, count(*) AS total_detections FROM warehouse_objects GROUP BY ALL"


def people_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person detections per source (image, video or camera)."""
    return reports.people_per_source(_read_warehouse_objects(spark, data_dir))


PEOPLE_PER_SOURCE_SQL = """
SELECT source_id, count(*) AS person_count FROM warehouse_objects WHERE class_name = 'person' GROUP BY ALL"""


def objects_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detected objects per 10-second window of media time, across all sources."""
    return reports.objects_over_time(_read_warehouse_objects(spark, data_dir))


OBJECTS_OVER_TIME_SQL = "SELECT time_window_10s, count(*) AS objects_in_window FROM warehouse_objects GROUP BY ALL"


def class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each daily load meets the minimum image, video and class counts and has people in every video."""
    return reports.class_coverage(_read_warehouse_objects(spark, data_dir))


CLASS_COVERAGE_SQL = """
SELECT source_type, ingestion_date::DATE AS ingestion_day, count(DISTINCT source_id) AS source_count,
    count(DISTINCT source_id) FILTER (class_name = 'person') AS sources_with_people,
    count(DISTINCT class_name) FILTER (class_name <> 'unknown') AS class_count,
    CASE source_type WHEN 'image' THEN source_count >= 20 AND class_count >= 15
        ELSE source_count >= 2 AND class_count >= 10 AND sources_with_people = source_count
    END AS meets_requirement
FROM warehouse_objects WHERE source_type IN ('image', 'video') GROUP BY 1, 2"""


def class_region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, large-object and high-confidence detections per class and frame region."""
    return reports.class_region_profile(_read_warehouse_objects(spark, data_dir))


CLASS_REGION_PROFILE_SQL = """
SELECT class_name, position_region, count(*) AS detections,
    count(*) FILTER (is_large_object = 1) AS large_objects,
    count(*) FILTER (is_high_conf = 1) AS high_conf_objects,
    (sum(count(*)) OVER (PARTITION BY class_name))::BIGINT AS total_detections,
    detections / total_detections AS share_of_class
FROM warehouse_objects GROUP BY class_name, position_region"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of confidence and box size per class, with at most 0.1% rank error."""
    measures = ["confidence", "area_pixels", "bbox_area_ratio"]
    return quantiles.approx_quartiles(
        _read_warehouse_objects(spark, data_dir), measures, ["class_name"]
    )


def person_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag backpack and phone overlaps and count nearby objects for each person detection."""
    return context.compute_person_context(_read_warehouse_objects(spark, data_dir))


PERSON_CONTEXT_SQL = """
WITH things AS (
    SELECT DISTINCT source_type, source_id, frame_number, ingestion_date, class_name,
        x_min, y_min, x_max, y_max,
        floor((x_min::BIGINT + x_max) / 2) AS x, floor((y_min::BIGINT + y_max) / 2) AS y,
        dense_rank() OVER (ORDER BY source_type, source_id, frame_number, ingestion_date) AS frame
    FROM warehouse_objects),
pairs AS (
    SELECT p.*, o.class_name AS other, (o.x - p.x) ** 2 + (o.y - p.y) ** 2 <= 10000 AS is_near,
        least(p.x_max, o.x_max) > greatest(p.x_min, o.x_min)
            AND least(p.y_max, o.y_max) > greatest(p.y_min, o.y_min) AS shares_area
    FROM things p JOIN things o USING (frame) WHERE p.class_name = 'person')
SELECT source_type, source_id, frame_number, ingestion_date, x_min, y_min, x_max, y_max,
    bool_or(shares_area AND other = 'backpack') AS has_backpack,
    bool_or(shares_area AND other = 'cell phone') AS has_cellphone,
    count(*) FILTER (is_near) - 1 AS nearby_objects
FROM pairs GROUP BY ALL"""


def object_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build object tracks by linking detections across the frames of each video."""
    return tracks.build_object_tracks(_read_warehouse_objects(spark, data_dir))


OBJECT_TRACKS_SQL = """
WITH RECURSIVE boxes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY frame_number, x_min, y_min, x_max, y_max) AS node,
        (x_max::HUGEINT - x_min) * (y_max::HUGEINT - y_min) AS area
    FROM (
        SELECT DISTINCT source_id, class_name, frame_number, x_min, y_min, x_max, y_max FROM warehouse_objects
        WHERE source_type = 'video' AND source_id IS NOT NULL AND frame_number IS NOT NULL
            AND x_min < x_max AND y_min < y_max)),
links AS MATERIALIZED (
    SELECT a.node, b.node AS neighbour FROM boxes a JOIN boxes b USING (source_id, class_name)
    WHERE abs(a.frame_number::BIGINT - b.frame_number) IN (1, 2)
        AND 3 * greatest(least(a.x_max, b.x_max)::HUGEINT - greatest(a.x_min, b.x_min), 0)
              * greatest(least(a.y_max, b.y_max)::HUGEINT - greatest(a.y_min, b.y_min), 0) >= a.area + b.area),
reached(origin, node) AS (
    SELECT node, node FROM boxes
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (node) WHERE neighbour > origin),
members AS (SELECT node, min(origin) AS first_node FROM reached GROUP BY node)
SELECT f.source_id, f.class_name, f.frame_number AS first_frame, f.x_min, f.y_min, f.x_max, f.y_max,
    max(b.frame_number) AS last_frame, count(*) AS box_count
FROM members JOIN boxes b USING (node) JOIN boxes f ON f.node = first_node GROUP BY ALL"""


def individuals_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count, detection count and longest track length in frames per video and class."""
    return tracks.summarize_tracks_per_video(object_tracks(spark, data_dir))


INDIVIDUALS_PER_VIDEO_SQL = f"""
SELECT source_id, class_name, count(*) AS individuals, sum(box_count)::BIGINT AS sightings,
    max(last_frame::BIGINT - first_frame + 1) AS longest_stay_frames
FROM ({OBJECT_TRACKS_SQL}) GROUP BY ALL"""
