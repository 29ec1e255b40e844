"""Test column expressions on boundary values and edge cases."""

import csv
import random
from datetime import datetime
from itertools import product

import numpy as np
from pyspark.sql.functions import array, col, lit

from sightmill.functions.color import color_name
from sightmill.functions.geometry import Box, in_polygon, polygon_edges, position_region
from sightmill.functions.numeric import (
    ceil_hundredths,
    percent_half_up,
    round_half_even,
)
from sightmill.functions.temporal import (
    format_event_time,
    parse_event_time,
    window_start,
)
from sightmill.functions.text import csv_fields, parse_field, source_name
from tests import pictures
from tests.odd_rows import HORSESHOE, DST_GAP_TIME, TRAPEZOID
from tests.support import table, collect_tuples


def check(spark, func, arg_types, expected):
    """Assert that ``func`` maps each key of ``expected`` (an argument tuple or a single argument) to its value."""
    schema = {f"argument_{i}": dtype for i, dtype in enumerate(arg_types)}
    rows = [key if len(arg_types) > 1 else (key,) for key in expected]
    results = collect_tuples(table(spark, schema, rows).select(func(*map(col, schema))))
    assert {
        key: value for key, (value,) in zip(expected, results, strict=True)
    } == expected


def test_scores_are_rounded_up_in_float32(spark):
    scores = np.arange(-5, 1001, dtype=np.float32) / np.float32(1000)
    expected = {
        float(score): float(np.ceil(score * np.float32(100))) / 100 for score in scores
    }
    check(spark, ceil_hundredths, ["float"], {**expected, 0.491: 0.5, 2.0**80: 2.0**80})


def test_rounding_matches_numpy_for_every_box_area(spark):
    ratios = spark.range(640 * 480 + 1).select(
        round_half_even(col("id") / (640 * 480), 3)
    )
    assert np.array_equal(
        ratios.toArrow().column(0), np.round(np.arange(640 * 480 + 1) / (640 * 480), 3)
    )


def test_percentages_round_half_up(spark):
    expected = {
        (1, 32): 3.13,
        (201, 20_000): 1.01,
        (1, 3): 33.33,
        (7, 7): 100.0,
        (10**17, 32 * 10**17): 3.13,
    }
    check(spark, percent_half_up, ["bigint"] * 2, expected)


def test_color_names(spark):
    levels = (0, 29, 30, 49, 50, 99, 100, 150, 151, 200, 201, 255)
    expected = {
        color: pictures.classify_color(*color) for color in product(levels, repeat=3)
    }
    known_cases = {
        (200, 200, 50): "yellow",
        (201, 200, 50): "red",
        (30, 0, 0): "mixed",
        (300, 255, -9): "yellow",
    }
    check(spark, color_name, ["int"] * 3, {**expected, **known_cases})


def test_box_center_rounds_down_even_for_inverted_boxes(spark):
    check(
        spark,
        lambda low, high: Box(low, low, high, high).center_x,
        ["int"] * 2,
        {(0, 5): 2, (3, 0): 1, (-3, 0): -2},
    )


def test_position_region_lower_bounds_are_inclusive(spark):
    expected = {
        (0.329, 0.329): "top-left",
        (0.33, 0.33): "middle-center",
        (0.67, 0.1): "top-right",
    }
    check(spark, position_region, ["double"] * 2, expected)


def test_clamped_box_covers_at_least_one_pixel(spark):
    expected = {
        (-5, -5, 700, 500): [0, 0, 640, 480],
        (700, 500, 710, 510): [639, 479, 640, 480],
    }
    check(
        spark,
        lambda *corners: array(*Box(*corners).clamped(lit(640), lit(480))),
        ["int"] * 4,
        expected,
    )


def test_source_name_prefers_backslash_over_slash_as_separator(spark):
    check(
        spark,
        source_name,
        ["string"],
        {"a/b.jpg": "b.jpg", "a\\b/c.jpg": "b/c.jpg", "b.jpg": "b.jpg", "a/": ""},
    )


def test_points_in_polygons(spark):
    randint = random.Random(3).randint
    polygons = [
        tuple((randint(0, 8), randint(0, 8)) for _ in range(randint(3, 7)))
        for _ in range(30)
    ]
    points = [
        (x, y, polygon)
        for polygon in polygons
        for x in range(-1, 10)
        for y in range(-1, 10)
    ]
    expected = {point: pictures.is_in_polygon(*point) for point in points}
    expected |= {(230, 70, tuple(TRAPEZOID)): True, (300, 69, tuple(TRAPEZOID)): False}
    expected[200, 0, tuple(HORSESHOE)] = False
    arg_types = ["int", "int", "array<struct<x:int,y:int>>"]
    check(
        spark,
        lambda x, y, vertices: in_polygon(x, y, polygon_edges(vertices)),
        arg_types,
        expected,
    )


def test_csv_fields_matches_stdlib_csv_reader(spark):
    lines = [
        "".join(characters)
        for length in range(1, 7)
        for characters in product('a,"\\', repeat=length)
    ]
    lines.append('"' + 'x""' * 20_000 + '",é')
    check(
        spark,
        csv_fields,
        ["string"],
        {line: next(csv.reader([line])) for line in lines},
    )


def test_parse_field_accepts_only_well_formed_finite_in_range_numbers(spark):
    invalid_inputs = (
        "",
        "nan",
        "NaN",
        "Infinity",
        " 1",
        "1\n",
        "1d",
        "0x1p3",
        "1_0",
        "-",
        ".",
        "٣",
        "1e999",
        None,
    )
    null_cases = dict.fromkeys(invalid_inputs)
    for dtype, expected in {
        "double": {"1.5": 1.5, "-.5e1": -5.0, "+2.": 2.0, "1e-999999999": 0.0},
        "int": {"10.0": 10, "-3.9": -3, "2147483647.9": 2**31 - 1, "2147483648": None},
        "bigint": {
            "9007199254740993": 2**53 + 1,
            str(2**63 - 1) + ".5": 2**63 - 1,
            str(2**63): None,
            "1e3": 1000,
        },
    }.items():
        check(
            spark,
            lambda text, dtype=dtype: parse_field(text, dtype),
            ["string"],
            {**expected, **null_cases},
        )


def test_parse_event_time(spark):
    out_of_range = ("2025-04-02 24:00:00", "2025-04-02 04:19:60", "0000-01-01")
    malformed = ("4/2/2025 4:9", "4/2/25 4:19", "2025-04-02\n")
    expected = {
        "10/2/2024 4:19": datetime(2024, 10, 2, 4, 19),
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09 02:30:09": DST_GAP_TIME.replace(microsecond=0),
        "1582-10-10": datetime(1582, 10, 10),
    }
    check(
        spark,
        parse_event_time,
        ["string"],
        {**expected, **dict.fromkeys(out_of_range + malformed)},
    )


def test_timestamps_do_not_depend_on_session_time_zone(spark):
    check(
        spark,
        format_event_time,
        ["timestamp_ntz"],
        {DST_GAP_TIME: "2025-03-09 02:30:09"},
    )
    expected_starts = {
        DST_GAP_TIME: datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5): datetime(1969, 12, 31, 23, 59, 50),
    }
    check(spark, window_start, ["timestamp_ntz"], expected_starts)
