"""Object class lookup table: class names, staging allowlist and display colours."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from sightmill.operators.relational import create_literal_df
from sightmill.schemas import OBJECT_CLASSES_SCHEMA

# Classes staged by default, keyed by their ID among the 80 COCO classes.
STAGED_CLASSES = {
    0: "person",
    2: "car",
    13: "bench",
    15: "cat",
    16: "dog",
    24: "backpack",
    28: "suitcase",
    39: "bottle",
    40: "wine glass",
    41: "cup",
    44: "spoon",
    46: "banana",
    47: "apple",
    50: "broccoli",
    56: "chair",
    60: "dining table",
    61: "toilet",
    62: "tv",
    63: "laptop",
    64: "mouse",
    65: "remote",
    66: "keyboard",
    67: "cell phone",
    68: "microwave",
    73: "book",
    74: "clock",
    79: "toothbrush",
}

# BGR values for classes with a custom display colour.
DISPLAY_COLORS = {
    "person": (0, 255, 0),
    "car": (255, 0, 0),
    "backpack": (0, 165, 255),
    "suitcase": (30, 144, 255),
    "bottle": (255, 255, 0),
    "tv": (128, 0, 128),
    "laptop": (0, 255, 255),
    "mouse": (255, 192, 203),
    "remote": (165, 42, 42),
    "keyboard": (128, 128, 128),
    "cell phone": (255, 20, 147),
    "book": (0, 128, 0),
    "toothbrush": (255, 165, 0),
}


def build_class_table(
    spark: SparkSession,
    class_names: Mapping[int, str] = STAGED_CLASSES,
    allowlist: Collection[str] | None = None,
) -> DataFrame:
    """Build the class table from a model's ID-to-name mapping. ``allowlist`` defaults to the ``STAGED_CLASSES`` names."""
    allowlist = STAGED_CLASSES.values() if allowlist is None else allowlist
    rows = [
        (
            class_id,
            name,
            name in allowlist,
            *DISPLAY_COLORS.get(name, (None, None, None)),
        )
        for class_id, name in class_names.items()
    ]
    return create_literal_df(spark, OBJECT_CLASSES_SCHEMA, rows)
