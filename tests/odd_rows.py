"""A small edge-case test dataset. All data is synthetic, including the corrupt files."""

from __future__ import annotations

import zlib
from datetime import datetime
from math import inf, nan

import numpy as np

from sightmill.schemas import EVENTS_SCHEMA
from sightmill.sources.dataset import TABLE_SCHEMAS
from tests.pictures import make_scene, build_png_container, write_png

BUYERS_SCHEMA = {
    "row_no": "bigint",
    "product": "string",
    "age": "int",
    "gender": "string",
    "education": "int",
    "marital_status": "string",
    **dict.fromkeys(("weekly_usage", "fitness", "income", "miles"), "int"),
}
GEMSTONES_SCHEMA = {
    "row_no": "bigint",
    "carat": "double",
    **dict.fromkeys(("cut", "color", "clarity"), "string"),
    **dict.fromkeys(("depth_pct", "table_pct"), "double"),
    "price": "int",
    **dict.fromkeys(("x_mm", "y_mm", "z_mm"), "double"),
}

# Falls in the daylight saving time gap of the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 9, 999_999)
TRAPEZOID = [(230, 70), (380, 70), (1060, 480), (-280, 480)]
HORSESHOE = [
    (0, 0),
    (100, 0),
    (100, 300),
    (300, 300),
    (300, 0),
    (400, 0),
    (400, 400),
    (0, 400),
]


def corners(x_min: int | None, y_min: int, x_max: int, y_max: int) -> dict:
    return {"x_min": x_min, "y_min": y_min, "x_max": x_max, "y_max": y_max}


def make_detection(
    frame: int | None = 0, source: str | None = "Clip 1.mp4", **overrides: object
) -> dict:
    """Build a valid staging row for a person detected in a video, with optional field overrides."""
    return {
        "detection_id": f"{source}_{frame}",
        "source_type": "video",
        "source_id": source,
        "frame_number": frame,
        "class_id": 0,
        "class_name": "person",
        "confidence": 0.9,
        **corners(0, 0, 10, 10),
        "area_pixels": 100,
        "bbox_area_ratio": 0.01,
        "position_region": "top-left",
        "dominant_color_name": "gray",
        "timestamp_sec": float(frame or 0),
        "ingestion_date": "2025-03-09",
        **overrides,
    }


def to_staged_lines(rows: list[dict], staging_file: str = "run_1.csv") -> list[dict]:
    return [
        {"staging_file": staging_file, "line_no": line_no, **row}
        for line_no, row in enumerate(rows, 2)
    ]


def stored(
    frame: int | None = 0, source: str | None = "Clip 1.mp4", **overrides: object
) -> dict:
    """Build a ``make_detection`` row as written to the warehouse by a previous load."""
    row = make_detection(frame, source)
    normalized = {
        "detection_id": row["detection_id"].lower(),
        "ingestion_date": datetime(2025, 3, 9),
    }
    return {
        **row,
        **normalized,
        "is_large_object": 0,
        "is_high_conf": 1,
        "time_window_10s": (frame or 0) // 10,
        **overrides,
    }


def make_box_at(x: float, y: float, class_id: int | None) -> tuple:
    """Build a raw 20 x 20 pixel bounding box centered on (x, y)."""
    return x - 10, y - 10, x + 10, y + 10, 0.8, class_id


def make_camera_frame(frame_id: int, *boxes: tuple | None, **overrides: object) -> dict:
    return {
        "frame_id": frame_id,
        "dispositivo": "CAM-1",
        "run_id": 1,
        "frame_number": frame_id,
        "captured_at": datetime(2025, 4, 2, 4, 19, frame_id % 60, 500_000),
        "uploaded_at": datetime(2025, 4, 3),
        "png": write_png(
            make_scene(32, 24, (0, 2, 4, 9, 22), (67, 14, 12, 20 + frame_id % 5, 18)),
            (frame_id % 5,),
        ),
        "boxes": list(boxes),
        **overrides,
    }


def make_event(
    timestamp: str | None = "2025-04-02 04:19:07", **overrides: object
) -> dict:
    return {
        **dict(
            zip(
                EVENTS_SCHEMA,
                ("CAM-1", "celular", "shots\\a.jpg", "Dock, north", "HIGH", timestamp),
            )
        ),
        **overrides,
    }


def make_file_lines(folder: str, file_name: str, *lines: str) -> list[tuple]:
    return [
        (f"{folder}/{file_name}", line_no, folder, line)
        for line_no, line in enumerate(lines, 1)
    ]


def _make_pose(x: float, y: float, score: float | None = 0.9) -> list:
    return [
        value
        for keypoint in range(17)
        for value in (y + keypoint / 200, x + keypoint / 400, score)
    ] + [0.0] * 5


STAGED_ROWS = [
    *to_staged_lines(
        [
            make_detection(0, confidence=0.49),
            make_detection(0, confidence=0.7, bbox_area_ratio=0.3),
            make_detection(0, confidence=0.95),
            make_detection(
                0, **corners(5, 5, 20, 20), bbox_area_ratio=0.3004, confidence=0.69
            ),
            make_detection(
                1, bbox_area_ratio=0.3006, timestamp_sec=9.9994, confidence=0.5
            ),
            make_detection(
                7,
                timestamp_sec=9.9996,
                confidence=1.0,
                center_x_norm=0.0005,
                center_y_norm=0.0015,
            ),
            make_detection(
                7,
                **corners(1, 1, 9, 9),
                timestamp_sec=3.0,
                class_name=None,
                dominant_color_name=None,
            ),
            *(
                make_detection(8, confidence=confidence)
                for confidence in (None, nan, inf, -0.1, 1.01, 0.0)
            ),
            *(
                make_detection(9, **corners(*box))
                for box in (
                    (None, 0, 5, 5),
                    (5, 0, 5, 5),
                    (0, 9, 5, 5),
                    (-8, -8, -2, -2),
                )
            ),
            *(
                make_detection(20 + n, timestamp_sec=seconds)
                for n, seconds in enumerate((None, nan, inf, -0.0, -0.2, 1e12))
            ),
            *(
                make_detection(30 + n, ingestion_date=date)
                for n, date in enumerate((None, "2025-02-30", "2025-3-9", "", "x"))
            ),
            make_detection(40, detection_id=None),
            make_detection(41, detection_id=" ", bbox_area_ratio=nan),
            make_detection(41, detection_id=" ", bbox_area_ratio=None),
            *[make_detection(None, None, source_type=None, class_id=None)] * 2,
            make_detection(0, "ALMACÉN Ñ.JPG", source_type="image", timestamp_sec=12.0),
            make_detection(
                0, "almacén ñ.jpg", source_type="image", class_name="Person"
            ),
            make_detection(0, "", class_name=""),
        ],
        "b.csv",
    ),
    *to_staged_lines([make_detection(1, timestamp_sec=25.0, confidence=0.6)], "B.csv"),
    *to_staged_lines(
        [make_detection(3, "live_camera", source_type="camera")], "camera.csv"
    ),
    *to_staged_lines([{}], "blank.csv"),
]

WAREHOUSE_ROWS = [
    *[stored(0)] * 2,
    stored(0, ingestion_date=datetime(2025, 3, 10), bbox_area_ratio=nan),
    stored(
        0,
        class_id=24,
        class_name="backpack",
        **corners(9, 9, 30, 30),
        dominant_color_name=None,
    ),
    stored(
        0,
        class_id=67,
        class_name="cell phone",
        **corners(10, 0, 30, 10),
        position_region=None,
    ),
    stored(
        0,
        class_id=41,
        class_name="cup",
        **corners(60, 80, 70, 90),
        area_pixels=None,
        bbox_area_ratio=None,
    ),
    stored(
        0,
        class_id=41,
        class_name="cup",
        **corners(61, 80, 71, 90),
        area_pixels=None,
        bbox_area_ratio=nan,
    ),
    stored(2, **corners(0, 0, 10, 20), is_large_object=1),
    stored(3, **corners(0, 0, 10, 41)),
    stored(6, **corners(0, 0, 10, 41), time_window_10s=None),
    stored(6, **corners(7, 7, 3, 3)),
    stored(6, **corners(-(2**31), -(2**31), 2**31 - 1, 2**31 - 1)),
    *[
        stored(
            None,
            None,
            source_type=None,
            class_id=None,
            ingestion_date=None,
            bbox_area_ratio=nan,
        )
    ]
    * 2,
    stored(
        3,
        "live_camera",
        source_type="camera",
        **corners(2, 2, 8, 8),
        class_name="unknown",
    ),
    *(
        stored(0, f"{n}.jpg", source_type="image", class_name=f"class {n % 15}")
        for n in range(20)
    ),
    *(
        stored(
            n, "car.mp4", class_name="car", dominant_color_name="red" if n else "blue"
        )
        for n in range(32)
    ),
]

_VIDEO_FRAMES = [
    write_png(
        make_scene(
            24, 16, (0, n, 2, 8 + n, 14), (41, 15, 3, 20, 7), (1, 21, 9, 23, 12)
        ),
        (n,),
    )
    for n in range(5)
]
_ALTERNATE_FRAME = make_scene(24, 16, (0, 0, 2, 8, 14))
_ALTERNATE_FRAME[4:8, 2:6] = (0, 0, 0)
_PHOTO = make_scene(30, 20, (2, 1, 1, 20, 12), (63, 8, 6, 28, 19), (2, 25, 0, 27, 2))

MEDIA_ROWS = [
    ("in/a b+é.PNG", "image", None, write_png(_PHOTO, (4, 3, 2, 1, 0))),
    (
        "D:\\in\\old/a.png",
        "image",
        None,
        write_png(np.dstack([_PHOTO, _PHOTO[:, :, 0]]), (1, 2)) + b"trailing",
    ),
    (
        "grey.png",
        "image",
        None,
        write_png(np.arange(48, dtype=np.uint8).reshape(6, 8, 1), (3,)),
    ),
    ("in/two_in_one.png", "image", None, _VIDEO_FRAMES[0] + _VIDEO_FRAMES[1]),
    ("in/blank.png", "image", None, write_png(make_scene(1, 1))),
    ("in/cut.png", "image", None, _VIDEO_FRAMES[0][:-1]),
    ("in/null.png", "image", None, None),
    ("in/empty.png", "image", None, b""),
    ("in/clip.mpng", "video", 0.25, b"".join(_VIDEO_FRAMES)),
    ("zcopy/clip.mpng", "video", 0.25, b"".join(_VIDEO_FRAMES)),
    ("again/clip.mpng", "video", 30.0, write_png(_ALTERNATE_FRAME)),
    ('in/cut, "take 2".mpng', "video", None, b"".join(_VIDEO_FRAMES[:3])[:-20]),
    (
        "in/bad_pixels.mpng",
        "video",
        0.0,
        _VIDEO_FRAMES[0]
        + build_png_container(24, 16, 2, zlib.compress(b"too few"))
        + _VIDEO_FRAMES[1],
    ),
    (
        "in/bad_checksum.mpng",
        "video",
        nan,
        _VIDEO_FRAMES[0]
        + _VIDEO_FRAMES[1].replace(b"note", b"NOTE")
        + _VIDEO_FRAMES[2],
    ),
    ("in/text.mpng", "video", 30.0, b"not a video"),
    ("in/null.mpng", "video", 30.0, None),
]

_RAW_BOXES = [
    (1.9, 2.9, 10.9, 12.1, 0.491, 0),
    None,
    (-5.5, -0.5, 700.0, 500.0, 0.7, 41),
    (700.0, 500.0, 710.0, 510.0, 0.56, 63),
    (3.0, 3.0, 0.0, 0.0, 0.07, 2),
    (4.1, 4.0, 4.9, 9.0, -0.001, 0),
    (nan, 0.0, 5.0, 5.0, 0.9, 0),
    (0.0, None, 5.0, inf, 0.9, 0),
    (0.0, 0.0, 5.0, 5.0, nan, 0),
    (0.0, 0.0, 5.0, 5.0, None, 1),
    (0.0, 0.0, 5.0, 5.0, 0.9, None),
    (0.0, 0.0, 5.0, 5.0, 0.9, 900),
    (0.0, 0.0, 5.0, 5.0, 0.9, -7),
    (0.0, 0.0, 5.0, 5.0, 0.9, 70),
]

DETECTOR_FRAME_ROWS = [
    (1, "image", "in/a b+é.PNG", 0, None, 640, 480, _RAW_BOXES),
    (2, "image", "in/a b+é.PNG", 0, None, 0, 0, _RAW_BOXES[:1] * 2),
    (
        3,
        "image",
        "D:\\in\\old/a.png",
        0,
        30.0,
        100,
        100,
        [(0.0, 0.0, 66.0, 134.0, 1.0, 0)],
    ),
    (4, "video", "in/clip.mpng", 3, 0.25, 24, 16, _RAW_BOXES),
    (5, "video", "in/clip.mpng", 9, inf, -4, -4, _RAW_BOXES[:1]),
    (6, "video", "in/bad_pixels.mpng", 2, 0.0, 24, 16, _RAW_BOXES[:1]),
    (7, "image", "in/cut.png", 0, None, 24, 16, _RAW_BOXES[:1]),
    (8, "camera", "live_camera", 45, nan, 640, 480, _RAW_BOXES[:3]),
    (9, "camera", "live_camera", 46, 30.0, 640, 480, []),
    (10, "video", "in/clip.mpng", 0, 0.25, 24, 16, None),
]

CLASS_ROWS = [
    (0, "person", True, 0, 255, 0),
    (1, "bicycle", False, None, None, None),
    (2, "car", True, 255, None, 0),
    (5, "900", False, None, None, None),
    (41, "cup", True, None, None, None),
    (63, "laptop", True, 0, 255, 255),
    (67, "cell phone", True, 255, 20, 147),
    (70, "cup", False, None, None, None),
]

_FACES = [
    (
        100,
        50,
        200,
        220,
        3.5,
        [(10, 10, 20, 20, 1.5), None, (None, 5, 9, 9, nan)],
        [(30, 90, 50, 20, 1.99)],
    ),
    None,
    (-40, 470, 30, 900, nan, None, [(1, 2, 3, None, None)]),
    (None, 3, 40, 40, 9.0, [(1, 1, 2, 2, 2.0)], None),
    (5, 5, 0, 9, None, [], []),
    (639, 0, 1, 1, 3.49, None, None),
]

CAMERA_FRAME_ROWS = [
    *[
        make_camera_frame(
            5,
            make_box_at(320, 240, 67),
            make_box_at(230, 70, 63),
            make_box_at(300, 70, 0),
            faces=_FACES,
        )
    ]
    * 3,
    make_camera_frame(
        6,
        make_box_at(300, 69, 41),
        make_box_at(100, 100, 41),
        None,
        make_box_at(nan, 1, 41),
        make_box_at(320, 240, None),
    ),
    make_camera_frame(
        7, make_box_at(320, 240, 67), make_box_at(320, 240, 2), frame_number=5, png=None
    ),
    make_camera_frame(
        8,
        make_box_at(900, 470, 41),
        (-21.5, 471.0, -0.5, 480.0, None, 0),
        png=b"\x89PNG",
        captured_at=DST_GAP_TIME,
    ),
    make_camera_frame(
        9,
        make_box_at(320, 240, 67),
        run_id=2,
        png=write_png(make_scene(2, 600, (0, 0, 9, 2, 500))),
    ),
    make_camera_frame(10, boxes=None, faces=[]),
    make_camera_frame(
        11,
        make_box_at(200, 100, 67),
        make_box_at(200, 300, 63),
        make_box_at(50, 300, 0),
        dispositivo="CAM-2",
    ),
    make_camera_frame(
        12, make_box_at(320, 240, 67), dispositivo="cam-1", faces=_FACES[:1], png=None
    ),
    *[
        make_camera_frame(
            13,
            (320.0, 240.0, 400.0, 300.0, None, 0),
            (0.0, 0.0, 5.0, 5.0, 0.9, 0),
            (-90.0, -90.0, 640.0, 480.0, 0.9, 0),
            poses=[
                None,
                _make_pose(0.5, 0.5)[:50],
                _make_pose(0.5, 0.5, 0.5),
                _make_pose(0.6, 0.55),
                _make_pose(0.5, 0.5)[:51],
            ],
        )
    ]
    * 2,
    make_camera_frame(
        14,
        poses=[
            _make_pose(-0.01, 0.1),
            _make_pose(nan, 0.5),
            _make_pose(0.5, 0.5, None),
            _make_pose(0.5, 0.5, inf),
        ],
    ),
]

ZONE_ROWS = [
    ("CAM-1", 'Dock "B", north', "HIGH", TRAPEZOID),
    ("CAM-2", None, "LOW", HORSESHOE[::-1]),
]

_TIMESTAMP_STRINGS = (
    "4/2/2025 4:19",
    "04/02/2025 04:19",
    "2025-04-02",
    "2025-03-09 02:30:00",
    "2/30/2025 9:15",
    "25/4/2025 7:05",
    "2025-04-02 25:00:00",
    "2025-04-02T04:19:07",
    " 2025-01-01",
    "2025-1-1",
    "",
    None,
)

LOG_ROWS = [
    *[make_event()] * 3,
    make_event(imagen="shots/a.jpg"),
    *(make_event(timestamp, dispositivo="CAM-2") for timestamp in _TIMESTAMP_STRINGS),
    make_event("4/2/2025 4:19", tipoinfraccion="Celular", imagen=None),
    make_event("2025-04-02 04:19:00", tipoinfraccion="Celular", imagen="z"),
    make_event("never", tipoinfraccion="laptop"),
    make_event(
        dispositivo="#3",
        ubicacion=' "quoted", then\na new line\r\n ',
        zonainteres="",
        imagen="\\N",
    ),
    *[{}] * 2,
]

LEDGER_ROWS = [
    *[make_event(imagen="shots/a.jpg")] * 2,
    make_event(None, dispositivo="CAM-2"),
    make_event(dispositivo="CAM-9"),
]

CSV_LINE_ROWS = [
    *make_file_lines(
        "staging",
        "b.csv",
        "detection_id,source_id,class_id,confidence,x_min,y_min,x_max,y_max,note,frame_number",
        'A_1,"clip, ""b"".mp4",0,0.9,1,2,10.0,2e1,,-3.9',
        "",
        "A_1,a,1e3,.75,+1,2.,30,40,nan,7",
        "A_2, a ,nan,Infinity,1d, 2,3000000000,0x10,,1e400",
        'A_3,"never closed,0,0.9',
        "A_4,a\\,0,0.9,1,2,3,4,,5,too many",
        "A_5,a,0,0.9,1,2,3,4,,5,",
        ",,,",
    ),
    *make_file_lines(
        "staging",
        "a.csv.bak",
        "y_max,x_max,y_min,x_min,confidence,source_id,detection_id,class_id,frame_number, width",
        "40,30,2,1,0.6,a,first,1000,7,99999999999999999999",
    ),
    *make_file_lines("staging", "header_only.csv", "detection_id,x_min"),
    *make_file_lines(
        "infractions",
        "1.csv",
        " fechahora ,dispositivo,nombreimagencapturada,extra, ubicacion",
        '4/2/2025 4:19, CAM-1,C:\\shots\\,x,"Dock, north"',
        '4/2/2025 4:19,CAM-1,"",x,"Dock, no',
        "a,b,c,d,e,f",
        " ",
    ),
    *make_file_lines(
        "revenue",
        "1.txt",
        "ventas,region,revenue",
        *(
            "1,Sur,2500",
            "1,Sur,2500",
            '2,"Ribera, Baja",10.5,more',
            "3,sur ,1e2",
            "4,,7",
            '5,"",9',
            "x,Sur,100",
        ),
        *(
            "6,Sur,0",
            "7,Sur,-4",
            "8,Sur,pending",
            "9,Sur,nan",
            "9,Sur,inf",
            "10,Sur",
            "11,Norte,",
            "",
        ),
    ),
]

BUYER_ROWS = [
    (3, "A", 20, "Male", 14, "Single", 3, 3, 30_000, None),
    (4, "A", 20, "Male", 14, "Single", 3, 3, 30_000, None),
    (10, "A", 100, "Male ", 14, None, 2, None, 31_000, None),
    (11, "B", 9, "female", 14, "Unión libre", 4, None, 9_000_000, None),
    (15, "B", 10, None, 14, "Single", None, None, 29_000, None),
    (-2, "b", None, None, None, None, None, None, None, None),
    (21, None, 33, "", 14, "Widowed", 5, None, -5_000, None),
]

GEMSTONE_ROWS = [
    *(
        (
            n,
            0.1 * n,
            "fine",
            "ice",
            "clean",
            60.0,
            55.0 + n % 4,
            1000 + 10 * n,
            1e9 + n,
            -0.0,
            None,
        )
        for n in range(31)
    ),
    (31, nan, "fine", "ice", "ungraded", 60.0, 95.0, 9000, inf, 0.0, None),
    (32, inf, "fine", "amber", "Clean", nan, -inf, 1, None, 0.0, 2.0),
    (33, 1.5, None, "amber", None, None, nan, 1, 1e9, None, None),
    (34, None, "rough", None, "pure", 60.0, None, None, nan, 3.0, None),
]

ALL_SCHEMAS = {
    **TABLE_SCHEMAS,
    "fitness_buyers": BUYERS_SCHEMA,
    "gemstones": GEMSTONES_SCHEMA,
}

TABLES = {
    "staged_detections": STAGED_ROWS,
    "warehouse_objects": WAREHOUSE_ROWS,
    "detector_frames": DETECTOR_FRAME_ROWS,
    "media_files": MEDIA_ROWS,
    "camera_frames": CAMERA_FRAME_ROWS,
    "camera_zones": ZONE_ROWS,
    "object_classes": CLASS_ROWS,
    "infraction_log": LOG_ROWS,
    "infraction_ledger": LEDGER_ROWS,
    "csv_lines": CSV_LINE_ROWS,
    "fitness_buyers": BUYER_ROWS,
    "gemstones": GEMSTONE_ROWS,
}
