"""Media time offsets and timezone-naive event timestamps, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from sightmill.functions.numeric import is_finite

WINDOW_SECONDS = 10

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?: [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?\z"
)
_US_TIMESTAMP_PATTERN = (
    rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR}) ([0-9]{{1,2}}:[0-9]{{2}})\z"
)


def frame_seconds(source_type: Column, frame_number: Column, fps: Column) -> Column:
    """Return a frame's offset in seconds: 0 for an image, otherwise null if the frame rate is invalid."""
    return when(source_type == "image", 0.0).when(
        is_finite(fps) & (fps > 0), frame_number / fps
    )


def time_window(
    source_type: Column, seconds: Column, width: int = WINDOW_SECONDS
) -> Column:
    """Return the tumbling window index for a media time offset. Images are always in window 0."""
    return when(source_type == "image", 0).otherwise(
        floor(seconds / width).try_cast("int")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date as a midnight timestamp, or return null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_event_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy H:mm`` or ``yyyy-MM-dd`` timestamp, or return null if invalid."""
    iso = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_US_TIMESTAMP_PATTERN),
        regexp_replace(text, _US_TIMESTAMP_PATTERN, "$3-$1-$2 $4:00"),
    )
    return iso.try_cast("timestamp_ntz")


def format_event_time(time: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. ``date_format`` would shift times in a DST gap of the session time zone."""
    return substring_index(time.cast("string"), ".", 1)


def window_start(time: Column, width: int = WINDOW_SECONDS) -> Column:
    """Return the start of the ``width``-second tumbling window containing a timezone-naive timestamp."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    elapsed = (time - epoch).cast("decimal(20,6)")
    return epoch + expr(f"INTERVAL {int(width)} SECONDS") * floor(elapsed / width)
