"""Check query results and schemas against hand-computed expectations on small inputs."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from statistics import NormalDist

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
)
from sightmill.schemas import EVENTS_SCHEMA, STAGING_SCHEMA
from tests.odd_rows import (
    ALL_SCHEMAS,
    to_staged_lines,
    make_box_at,
    make_camera_frame,
    corners,
    make_event,
    make_file_lines,
    make_detection,
    stored,
)
from tests.support import assert_same_rows, write_table

EXAMPLES = {}


def example(query, columns, expected_rows, **input_tables):
    EXAMPLES[query] = columns, expected_rows, input_tables


def make_numbered_rows(columns, *rows):
    return [
        {"row_no": 10 * index, **dict(zip(columns.split(), row))}
        for index, row in enumerate(rows, 1)
    ]


def pose(keypoints):
    """Build a pose candidate in which only the given keypoints, at (x, y) in frame pixels, are visible."""
    visible_keypoints = {
        index: ((y + 80) / 640, x / 640, 0.75) for index, (x, y) in keypoints.items()
    }
    return [
        value
        for index in range(17)
        for value in visible_keypoints.get(index, (0.5, 0.5, 0.5))
    ] + [0.0] * 5


BBOX_DDL = "x_min int, y_min int, x_max int, y_max int"
DAY = datetime(2025, 3, 9)
PLACE = ("Dock, north", "HIGH")
MODEL_OUTPUT = {
    "object_classes": [
        (0, "person", True, 1, 2, 3),
        (41, "cup", True, 9, None, 9),
        (5, "cup", False, 0, 0, 0),
    ],
    "detector_frames": [
        (
            1,
            "image",
            "a.png",
            0,
            None,
            100,
            50,
            [
                (0, 0, 5, 5, 0.5, 5),
                (-3.9, 2.9, 130.0, 20.5, 0.125, 41),
                (0, 0, math.nan, 5, 0.5, 0),
                (120.0, 30.0, 10.0, 70.0, 0.75, 0),
                (0, 0, 5, 5, None, 99),
            ],
        ),
        (2, "image", "b.png", 0, None, 100, 50, None),
    ],
}

example(
    boxes.overlay_table,
    f"inference_id bigint, box_no int, {BBOX_DDL}, label string, color_b int, color_g int, color_r int",
    [
        (1, 1, 0, 2, 100, 20, "cup 0.13", 255, 0, 255),
        (1, 3, 99, 30, 100, 50, "person 0.75", 1, 2, 3),
    ],
    **MODEL_OUTPUT,
)
example(
    boxes.frame_detections,
    "inference_id bigint, class_names array<string>, class_ids array<bigint>, confidences array<double>, "
    "corners array<array<int>>, first_class_name string, first_confidence double, first_corners array<int>",
    [
        (
            1,
            ["cup", "person"],
            [41, 0],
            [0.13, 0.75],
            [[-3, 2, 130, 20], [120, 30, 10, 70]],
        )
        + ("cup", 0.13, [-3, 2, 130, 20]),
        (2, [], [], [], [], None, None, None),
    ],
    **MODEL_OUTPUT,
)
example(
    boxes.class_labels,
    "class_id bigint, class_name string, is_allowed boolean, zone_label string, id_from_name bigint, box_count bigint",
    [
        (0, "person", True, "persona", 0, 2),
        (5, "cup", False, "desconocido", 5, 1),
        (41, "cup", True, "objetomano", 5, 1),
        (99, "99", False, "desconocido", 0, 1),
    ],
    **MODEL_OUTPUT,
)
example(
    cameras.person_poses,
    "frame_id bigint, box_no int, person_no int, keypoints_inside int",
    [(1, 0, 1, 2), (1, 2, None, 0), (2, 0, None, 0)],
    camera_frames=[
        make_camera_frame(
            1,
            make_box_at(330, 240, 0),
            make_box_at(330, 240, 67),
            make_box_at(40, 40, 0),
            poses=[
                pose({0: (320, 240)}),
                *[pose({3: (320, 240), 4: (340, 250), 5: (360, 240)})] * 2,
            ],
        ),
        *[make_camera_frame(2, make_box_at(320, 240, 0))] * 2,
    ],
)

SKELETON_EDGES = "0-1 0-2 1-3 2-4 0-5 0-6 5-7 7-9 6-8 8-10 5-6 5-11 6-12 11-12 11-13 13-15 12-14 14-16"
example(
    cameras.skeleton_edges,
    "frame_id bigint, person_no int, from_keypoint int, to_keypoint int, from_x int, from_y int, to_x int, to_y int",
    [
        (1, 0, a, b, 10 * a, 20 * a, 10 * b, 20 * b)
        for a, b in (map(int, edge.split("-")) for edge in SKELETON_EDGES.split())
    ]
    + [(1, 1, 7, 9, 0, -80, 5, 5)],
    camera_frames=[
        make_camera_frame(
            1,
            poses=[
                pose({i: (10 * i, 20 * i) for i in range(17)}),
                pose({7: (0, -80), 9: (5, 5)}),
            ],
        )
    ],
)
example(
    reports.person_context,
    f"source_type string, source_id string, frame_number int, ingestion_date timestamp_ntz, {BBOX_DDL}, "
    "has_backpack boolean, has_cellphone boolean, nearby_objects bigint",
    [
        ("video", "a", 0, DAY, 0, 0, 10, 10, True, False, 3),
        ("video", "a", 1, DAY, 0, 0, 10, 10, False, False, 0),
    ],
    warehouse_objects=[
        *[stored(0, "a")] * 2,
        stored(0, "a", class_name="backpack", **corners(9, 9, 20, 20)),
        stored(0, "a", class_name="cell phone", **corners(10, 0, 20, 10)),
        stored(0, "a", class_name="cup", **corners(60, 80, 71, 91)),
        stored(0, "a", class_name="cup", **corners(60, 80, 72, 91)),
        stored(1, "a"),
    ],
)
example(
    reports.class_coverage,
    "source_type string, ingestion_day date, source_count bigint, sources_with_people bigint, class_count bigint, "
    "meets_requirement boolean",
    [("video", DAY.date(), 2, 2, 10, True), ("image", None, 1, 0, 0, False)],
    warehouse_objects=[
        stored(0, "a"),
        stored(0, "b"),
        *(stored(0, "b", class_name=f"class {i}") for i in range(9)),
        stored(0, "c", source_type="image", class_name="unknown", ingestion_date=None),
        stored(0, "d", source_type="camera"),
    ],
)

SAMPLE_OBJECT_ROWS = [
    *[stored(is_large_object=1)] * 3,
    stored(10, position_region=None, is_high_conf=0),
]
SAMPLE_OBJECT_ROWS += [stored(0, "b", class_id=41, class_name="cup")]
example(
    reports.class_region_profile,
    "class_name string, position_region string, detections bigint, large_objects bigint, high_conf_objects bigint, "
    "total_detections bigint, share_of_class double",
    [
        ("person", "top-left", 3, 3, 3, 4, 0.75),
        ("person", None, 1, 0, 0, 4, 0.25),
        ("cup", "top-left", 1, 0, 1, 1, 1.0),
    ],
    warehouse_objects=SAMPLE_OBJECT_ROWS,
)
example(
    cleaning.warehouse_duplicate_audit,
    f"source_type string, source_id string, frame_number int, class_id bigint, {BBOX_DDL}, "
    "copies bigint, versions bigint",
    [("video", "Clip 1.mp4", 0, 0, 0, 0, 10, 10, 4, 2)],
    warehouse_objects=[*SAMPLE_OBJECT_ROWS, stored(confidence=0.6), stored(x_max=11)],
)
example(
    cleaning.detection_summary,
    "staging_file string, total_detections bigint, unique_classes bigint, classes_detected array<string>, "
    "source_types array<string>, avg_confidence double, first_frame int, last_frame int",
    [
        ("a", 3, 2, ["Person", "person"], ["video"], 2.0, 2, 7),
        ("b", 1, 0, [], [], None, None, None),
    ],
    staged_detections=[
        *to_staged_lines(
            [
                make_detection(7, confidence=3.5),
                make_detection(2, confidence=0.5, class_name="Person"),
            ],
            "a",
        ),
        *to_staged_lines([make_detection(None, confidence=math.nan)], "a"),
        *to_staged_lines([{}], "b"),
    ],
)
example(
    cleaning.detection_id_collisions,
    "detection_id string, row_count bigint, file_count bigint, source_count bigint, first_file string, "
    "last_file string",
    [("é_0", 2, 1, 2, "a", "a"), ("y_1", 3, 2, 1, "B", "a")],
    staged_detections=[
        *to_staged_lines(
            [
                make_detection(0, "É"),
                make_detection(0, "é"),
                *[make_detection(0, "x"), make_detection(1, "y")] * 2,
            ],
            "a",
        ),
        *to_staged_lines([make_detection(1, "y"), {}], "B"),
    ],
)
example(
    cleaning.load_reconciliation,
    "source_type string, source_id string, staged_rows bigint, clean_boxes bigint, loaded_boxes bigint, "
    "blocked_boxes bigint, new_boxes bigint",
    [("video", "Clip 1.mp4", 5, 4, 1, 1, 2), ("video", None, 1, 0, 0, 0, 0)],
    staged_detections=to_staged_lines(
        [
            make_detection(),
            make_detection(),
            make_detection(x_max=20),
            make_detection(1),
            make_detection(2),
            make_detection(0, None, confidence=0.1),
        ]
    ),
    warehouse_objects=SAMPLE_OBJECT_ROWS,
)
example(
    cleaning.null_audit,
    "null_cells bigint, total_cells bigint, null_pct double, has_nulls boolean",
    [(54, 2 * len(STAGING_SCHEMA), 100 * 54 / 56, True)],
    staged_detections=to_staged_lines(
        [{"confidence": math.nan}, {"class_name": "", "confidence": 7.0}]
    ),
)

LOG_ROWS = [
    *[make_event("2025-04-02 04:19:07")] * 2,
    make_event("4/2/2025 4:19", imagen=None),
    make_event("4/2/2025 4:19", imagen="z"),
    make_event("2/30/2025 9:15"),
    make_event("2025-04-02", dispositivo=None),
]
example(
    infractions.ledger_reconciliation,
    "dispositivo string, logged_rows bigint, distinct_events bigint, sent_events bigint, unsent_events bigint, "
    "ledger_only_events bigint",
    [("CAM-1", 5, 4, 1, 3, 0), (None, 1, 1, 1, 0, 0), ("gone", 0, 0, 0, 0, 1)],
    infraction_log=LOG_ROWS,
    infraction_ledger=[
        LOG_ROWS[2],
        LOG_ROWS[2],
        LOG_ROWS[5],
        make_event(dispositivo="gone"),
    ],
)
example(
    infractions.first_infraction,
    "dispositivo string, tipoinfraccion string, first_time timestamp_ntz, imagen string, ubicacion string, "
    "zonainteres string",
    [("CAM-1", "celular", datetime(2025, 4, 2, 4, 19), "z", *PLACE)],
    infraction_log=LOG_ROWS,
)
example(
    infractions.infractions_per_zone_day,
    "event_day date, ubicacion string, zonainteres string, tipoinfraccion string, event_count bigint, "
    "device_count bigint",
    [(date(2025, 4, 2), *PLACE, "celular", 4, 1), (None, *PLACE, "celular", 1, 1)],
    infraction_log=LOG_ROWS,
)
example(
    infractions.typed_infraction_table,
    "dispositivo string, tipoinfraccion string, nombreimagencapturada string, fechahora timestamp_ntz, "
    "ubicacion string, zonainteres string",
    [
        ("\ufeffCAM", ' "a", é ', "shots/a.jpg", datetime(2025, 3, 9, 2, 30), *PLACE),
        (None, None, "shots/a.jpg", None, *PLACE),
    ],
    infraction_log=[
        make_event("3/9/2025 2:30", dispositivo="\ufeffCAM", tipoinfraccion=' "a", é '),
        make_event("25/4/2025 7:05", dispositivo="", tipoinfraccion=None),
    ],
)
example(
    files.device_files_to_events,
    ", ".join(f"{name} string" for name in EVENTS_SCHEMA),
    [
        ("\ufeffCAM", None, "shots/new.jpg", None, None, None),
        ("B", None, None, None, None, "2025-04-02"),
    ],
    csv_lines=[
        *make_file_lines(
            "infractions",
            "a",
            " nombreimagencapturada,dispositivo",
            *["shots\\new.jpg,\ufeffCAM"] * 2,
        ),
        *make_file_lines(
            "infractions",
            "b",
            "dispositivo,fechahora,imagen",
            "B,2025-04-02",
            "A,,x\\y",
            "too,many,of,them",
        ),
    ],
    infraction_ledger=[{"dispositivo": "A", "imagen": "x\\y"}],
)
example(
    profiles.describe_categorical,
    "column_name string, value_count bigint, distinct_count bigint, top_value string, top_count bigint",
    [
        ("dispositivo", 5, 3, "B", 2),
        *((name, 0, 0, None, None) for name in list(EVENTS_SCHEMA)[1:]),
    ],
    infraction_log=[{"dispositivo": name} for name in ("a", "B", "a", "B", "", None)],
)
example(
    profiles.duplicate_rows,
    "table_name string, row_count bigint, distinct_rows bigint, duplicate_rows bigint",
    [
        ("staged_detections", 4, 2, 2),
        ("fitness_buyers", 0, 0, 0),
        ("gemstones", 3, 2, 1),
    ],
    staged_detections=to_staged_lines(
        [
            make_detection(),
            make_detection(),
            make_detection(),
            make_detection(class_name="Person"),
        ]
    ),
    fitness_buyers=[],
    gemstones=make_numbered_rows("carat", [math.nan], [None], [1.0]),
)
example(
    profiles.top_categories,
    "column_name string, value_text string, row_count bigint, pct_of_rows double, label_no int",
    [
        *(("class_name", name, 1, 5.0, i) for i, name in enumerate("abcdefghi", 1)),
        ("class_name", "z", 4, 20.0, 10),
    ],
    staged_detections=to_staged_lines(
        [{"class_name": name} for name in [*"kjihgfedcbazzzz", *[None] * 5]]
    ),
)

SAMPLE_BUYER_ROWS = make_numbered_rows(
    "product gender age",
    ("A", "Male", 9),
    ("A", "Male ", 10),
    ("B", "Male", 9),
    ("B", None, 9),
)
example(
    buyers.value_counts,
    "column_name string, value_text string, row_count bigint, share double, pct double",
    [
        ("product", "A", 2, 0.5, 50.0),
        ("product", "B", 2, 0.5, 50.0),
        ("gender", "Male", 2, 2 / 3, 200 / 3),
        ("gender", "Male ", 1, 1 / 3, 100 / 3),
        ("age", "9", 3, 0.75, 75.0),
        ("age", "10", 1, 0.25, 25.0),
    ],
    fitness_buyers=SAMPLE_BUYER_ROWS,
)
example(
    buyers.ranked_group_counts,
    "column_name string, product string, value_text string, buyers bigint, rank_no int",
    [("age", "B", "9", 2, 1), ("age", "A", "10", 1, 2), ("age", "A", "9", 1, 3)],
    fitness_buyers=SAMPLE_BUYER_ROWS,
)
example(
    buyers.cross_counts,
    "column_name string, product string, value_text string, buyers bigint",
    [
        ("gender", "A", "Male", 1),
        ("gender", "A", "Male ", 1),
        ("gender", "B", "Male", 1),
        ("gender", "B", "Male ", 0),
    ],
    fitness_buyers=SAMPLE_BUYER_ROWS,
)
example(
    buyers.head_tail,
    "side string, place_no int, row_no bigint, product string, age int, gender string, education int, "
    "marital_status string, weekly_usage int, fitness int, income int, miles int",
    [
        (
            side,
            position,
            10 * (position + offset),
            "abcdefg"[position + offset - 1],
            *[None] * 8,
        )
        for side, offset in (("head", 0), ("tail", 2))
        for position in range(1, 6)
    ],
    fitness_buyers=make_numbered_rows("product", *"abcdefg")[::-1],
)
example(
    buyers.faceted_means,
    "x_column string, facet_column string, x_value int, product string, facet_value string, buyers bigint, "
    "mean_income double, ci_low double, ci_high double",
    [
        ("fitness", "gender", 3, "A", "F", 2, 200.0, 4.0, 396.0),
        ("fitness", "gender", 4, "A", "F", 1, 50.0, None, None),
    ],
    fitness_buyers=make_numbered_rows(
        "product gender fitness income",
        ("A", "F", 3, 100),
        ("A", "F", 3, 300),
        ("A", "F", 4, 50),
        ("A", None, 3, 9),
    ),
)
example(
    buyers.impute_central,
    "row_no bigint, product string, age double, gender string, education double, marital_status string, "
    "weekly_usage double, fitness int, income double, miles double",
    [
        (10, "b", 20.0, None, 1.0, None, None, 5, 10.0, None),
        (20, "B", 21.0, None, 2.0, None, None, 2, 15.0, None),
        (30, "B", 90.0, None, 9.0, None, None, 2, 12.5, None),
        (40, "B", 21.0, None, 4.0, None, None, 2, 12.5, None),
    ],
    fitness_buyers=make_numbered_rows(
        "product age education fitness income",
        ("b", 20, 1, 5, 10),
        ("B", 21, 2, 2, 15),
        (None, 90, 9),
        (),
    ),
)
example(
    buyers.pair_grid,
    "column_a string, column_b string, bin_a int, bin_b int, buyers bigint",
    [("age", "miles", 0, 0, 2), ("age", "miles", 15, 0, 1)],
    fitness_buyers=make_numbered_rows(
        "age miles", (20, 7), (21, 7), (50, 7), (80, None)
    ),
)
example(
    gemstones.counts_by_level,
    "clarity string, level_no int, stones bigint",
    zip(
        "cloudy veiled speckled clean bright pure Pure ungraded".split(),
        range(1, 9),
        (0, 1, 0, 0, 0, 2, 1, 1),
    ),
    gemstones=make_numbered_rows(
        "clarity", ["ungraded"], ["pure"], ["pure"], ["Pure"], ["veiled"], [None]
    ),
)
example(
    gemstones.box_outliers,
    "row_no bigint, measure_name string, cut string, measure_value double, side string, fence double",
    [(10, "price", "a", 69.0, "low", 70.0), (90, "price", "a", 151.0, "high", 150.0)],
    gemstones=make_numbered_rows(
        "cut price",
        *(("a", price) for price in (69, 70, 100, 105, 110, 115, 120, 150, 151)),
        ("b", 1),
    ),
)
example(
    gemstones.pair_density,
    "cut string, carat_bin int, price_bin int, stones bigint",
    [("a", 0, 0, 2), ("a", 1, 10, 1), ("b", 29, 29, 1)],
    gemstones=make_numbered_rows(
        "cut carat price",
        ("a", 0, 0),
        ("a", 0.4, 9),
        ("a", 0.5, 100),
        ("b", 15, 300),
        (None, 99, 999),
    ),
)

KDE_BANDWIDTH = math.sqrt(200) * 2**-0.2
KDE_GRID = [
    -2 * KDE_BANDWIDTH + point_no * (20 + 4 * KDE_BANDWIDTH) / 99
    for point_no in range(100)
]
example(
    gemstones.density_by_group,
    "color string, point_no int, grid_price double, bandwidth double, density double",
    [
        (
            "a",
            point_no,
            price,
            KDE_BANDWIDTH,
            (
                NormalDist(0, KDE_BANDWIDTH).pdf(price)
                + NormalDist(20, KDE_BANDWIDTH).pdf(price)
            )
            / 2,
        )
        for point_no, price in enumerate(KDE_GRID)
    ],
    gemstones=make_numbered_rows(
        "color price", ("a", 0), ("a", 20), ("b", 5), ("b", 5), (None, 1)
    ),
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query."""
    examples_dir = tmp_path_factory.mktemp("examples")

    def compare(query):
        expected_ddl, expected_rows, input_tables = EXAMPLES[query]
        for table_name, rows in input_tables.items():
            write_table(
                examples_dir / query.__name__, table_name, ALL_SCHEMAS[table_name], rows
            )
        result_df = query(spark, str(examples_dir / query.__name__))
        assert (
            ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
            == expected_ddl
        )
        assert_same_rows(result_df, expected_rows)

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_rows(outcomes, query):
    outcomes[query].result()
