"""Test that the dedicated code paths for crowded frames and long tracks match an all-pairs comparison."""

import random

import pytest

from sightmill.operators import components
from sightmill.operators.components import connected_components
from sightmill.operators.context import compute_person_context
from sightmill.operators.points import compute_dominance_sums
from sightmill.operators.tracks import build_object_tracks
from sightmill.queries.reports import OBJECT_TRACKS_SQL, PERSON_CONTEXT_SQL
from sightmill.schemas import WAREHOUSE_SCHEMA
from sightmill.session import settings
from sightmill.sources.dataset import read_table
from tests.odd_rows import WAREHOUSE_ROWS, corners, stored
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    table,
    collect_tuples,
    write_table,
)


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory):
    """Write the edge-case rows plus crowded frames whose variously sized boxes move, grow, touch and disappear."""
    rng, rows = random.Random(5), list(WAREHOUSE_ROWS)
    for _ in range(700):
        class_name = rng.choice(["person"] * 5 + ["backpack", "cell phone", "cup"])
        size = rng.choice([1, 2, 4, 8, 16, 16, 32, 64, 100] * 4 + [500])
        x = 20 * rng.randint(-40, 40)
        y = 4 * rng.randint(-200, 200)
        for frame in rng.sample(range(5), 3):
            left, top, right, bottom = (rng.randint(0, size // 2 + 1) for _ in range(4))
            box = corners(x - left, y - top, x + size + right, y + size + bottom)
            rows.append(stored(frame, "crowd.mp4", class_name=class_name, **box))
    return write_table(
        tmp_path_factory.mktemp("crowd"), "warehouse_objects", WAREHOUSE_SCHEMA, rows
    )


@pytest.mark.parametrize("crowd_size", [0, 60, 10_000])
def test_person_context(spark, crowd_dir, crowd_size):
    context = compute_person_context(
        read_table(spark, crowd_dir, "warehouse_objects"), crowd_size=crowd_size
    )
    assert_matches_sql(context, PERSON_CONTEXT_SQL, crowd_dir)


@pytest.mark.parametrize("crowd_size", [0, 60, 10_000])
def test_object_tracks(spark, crowd_dir, crowd_size):
    with settings(spark, NO_COALESCE_SETTINGS):
        tracks = build_object_tracks(
            read_table(spark, crowd_dir, "warehouse_objects"),
            crowd_size=crowd_size,
            strip_size=40,
        )
        assert_matches_sql(tracks, OBJECT_TRACKS_SQL, crowd_dir)


def test_dominance_sums_accumulate_across_blocks(spark):
    randint = random.Random(9).randint
    rows = [
        (
            randint(0, 1),
            randint(-9, 9),
            randint(-9, 9),
            randint(-3, 3),
            randint(0, 2) == 0,
        )
        for _ in range(900)
    ]
    expected = {
        (
            group,
            x,
            y,
            sum(
                row[3]
                for row in rows
                if row[0] == group and row[1] <= x and row[2] <= y
            ),
        )
        for group, x, y, _, is_query_point in rows
        if is_query_point
    }
    points = table(
        spark,
        {
            "frame": "int",
            "x": "int",
            "y": "int",
            "weight": "int",
            "is_asked": "boolean",
        },
        rows,
    )
    assert_same_rows(
        compute_dominance_sums(points, ["frame"], ["weight"], block_pixels=60), expected
    )


def test_candidate_search_finds_all_links_at_overlap_threshold(spark, tmp_path):
    spans = [(low, high) for low in range(-3, 6) for high in range(low + 1, 14)]
    rows = [
        stored(frame, f"{first} {second}", **corners(span[0], 0, span[1], 1))
        for first in spans
        for second in spans
        for frame, span in enumerate((first, second))
    ]
    data_dir = write_table(tmp_path, "warehouse_objects", WAREHOUSE_SCHEMA, rows)
    tracks = build_object_tracks(
        read_table(spark, data_dir, "warehouse_objects"), crowd_size=0
    )
    assert_matches_sql(tracks, OBJECT_TRACKS_SQL, data_dir)


def test_long_track_is_merged_across_partitions(spark):
    rows = [
        stored(2 * step, **corners(-step, 0, 50 - step, 50)) for step in range(20_000)
    ]
    with settings(spark, NO_COALESCE_SETTINGS):
        tracks = collect_tuples(
            build_object_tracks(table(spark, WAREHOUSE_SCHEMA, rows))
        )
    assert tracks == [("Clip 1.mp4", "person", 0, 0, 0, 50, 50, 39_998, 20_000)]


def test_connected_components_are_correct_without_edge_locality(spark):
    rng = random.Random(6)
    edges = [sorted(rng.sample(range(300), 2)) for _ in range(200)]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[low] != roots[high] for low, high in edges):
        for low, high in edges:
            roots[low] = roots[high] = min(roots[low], roots[high])
    actual = connected_components(
        table(spark, {"low": "bigint", "high": "bigint"}, edges), chunk_edges=25
    )
    assert_same_rows(actual, roots.items())


@pytest.mark.parametrize(
    "chunk_edges, most_passes", [(components.EDGES_PER_CHUNK, 1), (250, 3)]
)
def test_pass_count_on_path_graph_does_not_scale_with_partition_count(
    spark, monkeypatch, chunk_edges, most_passes
):
    solve_calls = []
    original_solve = components._solve
    monkeypatch.setattr(
        components,
        "_solve",
        lambda *args: solve_calls.append(1) or original_solve(*args),
    )
    with settings(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.shuffle.partitions": "200"}
    ):
        actual = connected_components(
            spark.range(5000).selectExpr("id AS low", "id + 1 AS high"), chunk_edges
        )
        assert_same_rows(actual, [(node, 0) for node in range(5001)])
    assert len(solve_calls) <= most_passes
