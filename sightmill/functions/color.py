"""Map RGB values to colour names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, when

# Channel thresholds (0-255) used to classify colours.
GREY_MAX_SPREAD = 30
BLACK_THRESHOLD = 50
WHITE_THRESHOLD = 200
HIGH_CHANNEL_THRESHOLD = 150
LOW_CHANNEL_THRESHOLD = 100


def color_name(red: Column, green: Column, blue: Column) -> Column:
    """Classify an RGB value as one of ten colour names, or return null for null input.

    A single dominant channel takes precedence over a secondary colour: (201, 200, 50) is red.
    """
    red, green, blue = (
        when(level < 0, 0).when(level > 255, 255).otherwise(level)
        for level in (red, green, blue)
    )
    highest = greatest(red, green, blue)
    lowest = least(red, green, blue)
    median = red + green + blue - highest - lowest
    shade = (
        when(highest < BLACK_THRESHOLD, "black")
        .when(highest > WHITE_THRESHOLD, "white")
        .otherwise("gray")
    )
    primary = (
        when(red == highest, "red").when(green == highest, "green").otherwise("blue")
    )
    secondary = (
        when(blue == lowest, "yellow")
        .when(green == lowest, "magenta")
        .otherwise("cyan")
    )
    return (
        when(highest - lowest < GREY_MAX_SPREAD, shade)
        .when((highest > median) & (highest > HIGH_CHANNEL_THRESHOLD), primary)
        .when(
            (median > HIGH_CHANNEL_THRESHOLD) & (lowest < LOW_CHANNEL_THRESHOLD),
            secondary,
        )
        .when(highest.isNotNull(), "mixed")
    )
