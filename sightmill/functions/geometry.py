"""Bounding boxes, frame regions and polygons in pixel coordinates, with the origin at the top left."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    shiftright,
    size,
    transform,
    when,
)

from sightmill.functions.numeric import is_finite, ratio_or_zero

# Normalized boundaries of the 3 x 3 frame grid, and its row and column labels.
REGION_BOUNDARIES = (0.33, 0.67)
REGION_ROWS = ("top", "middle", "bottom")
REGION_COLUMNS = ("left", "center", "right")

_RAW_CORNERS = ("x1", "y1", "x2", "y2")


class Box(NamedTuple):
    """The four coordinate columns of a bounding box."""

    x_min: Column
    y_min: Column
    x_max: Column
    y_max: Column

    @classmethod
    def of(cls, prefix: str = "") -> Box:
        """Build a box from the columns ``x_min`` to ``y_max``, with an optional prefix such as ``other.``."""
        return cls(*(col(prefix + name) for name in cls._fields))

    @classmethod
    def inside(cls, struct: Column) -> Box:
        return cls(*(struct[name] for name in cls._fields))

    @classmethod
    def truncated(cls, raw_box: Column) -> Box:
        """Build a box from raw model output, truncating coordinates toward zero."""
        return cls(*(raw_box[name].try_cast("int") for name in _RAW_CORNERS))

    def as_long(self) -> Box:
        """Cast the coordinates to ``bigint`` so that arithmetic on extreme values cannot overflow."""
        return Box(*(coord.cast("bigint") for coord in self))

    @property
    def width(self) -> Column:
        return self.x_max - self.x_min

    @property
    def height(self) -> Column:
        return self.y_max - self.y_min

    @property
    def center_x(self) -> Column:
        return shiftright(self.x_min.cast("bigint") + self.x_max, 1).cast("int")

    @property
    def center_y(self) -> Column:
        return shiftright(self.y_min.cast("bigint") + self.y_max, 1).cast("int")

    @property
    def has_area(self) -> Column:
        return (self.x_min < self.x_max) & (self.y_min < self.y_max)

    def holds(self, x: Column, y: Column) -> Column:
        """Return whether the box contains a point, bounds inclusive."""
        return x.between(self.x_min, self.x_max) & y.between(self.y_min, self.y_max)

    def intersection(self, other: Box) -> Box:
        return Box(
            greatest(self.x_min, other.x_min),
            greatest(self.y_min, other.y_min),
            least(self.x_max, other.x_max),
            least(self.y_max, other.y_max),
        )

    def overlaps(self, other: Box) -> Column:
        """Return whether the intersection has positive area. Boxes that only touch do not overlap."""
        return self.intersection(other).has_area

    def shares_half_with(self, other: Box) -> Column:
        """Return whether the intersection over union (IoU) is at least 0.5."""

        def area(box: Box) -> Column:
            return box.as_long().width.cast("double") * box.as_long().height

        overlap = self.intersection(other)
        return overlap.has_area & (3 * area(overlap) >= area(self) + area(other))

    def clamped(self, frame_width: Column, frame_height: Column) -> Box:
        """Clamp the box to the frame bounds, with a minimum width and height of one pixel."""
        x_min = greatest(lit(0), least(self.x_min, frame_width - 1))
        y_min = greatest(lit(0), least(self.y_min, frame_height - 1))
        return Box(
            x_min,
            y_min,
            greatest(x_min + 1, least(self.x_max, frame_width)),
            greatest(y_min + 1, least(self.y_max, frame_height)),
        )

    def columns(self) -> list[Column]:
        return [coord.alias(name) for name, coord in zip(self._fields, self)]


def has_finite_corners(raw_box: Column) -> Column:
    """Return whether all coordinates of a raw model box are finite. A missing one yields null, which filters drop."""
    x1, y1, x2, y2 = (is_finite(raw_box[name]) for name in _RAW_CORNERS)
    return x1 & y1 & x2 & y2


def position_region(x_fraction: Column, y_fraction: Column) -> Column:
    """Return the label of the 3 x 3 grid cell containing a point, such as ``top-left``."""

    def bucketize(fraction: Column, labels: tuple[str, str, str]) -> Column:
        low, high = REGION_BOUNDARIES
        return (
            when(fraction < low, labels[0])
            .when(fraction < high, labels[1])
            .otherwise(labels[2])
        )

    return concat_ws(
        "-", bucketize(y_fraction, REGION_ROWS), bucketize(x_fraction, REGION_COLUMNS)
    )


def box_metrics(
    box: Box, frame_width: Column, frame_height: Column
) -> dict[str, Column]:
    """Return a box's size, centre, box-to-frame area ratio and grid cell, keyed by column name."""
    area = box.width * box.height
    center_x, center_y = box.center_x, box.center_y
    x_fraction = ratio_or_zero(center_x, frame_width)
    y_fraction = ratio_or_zero(center_y, frame_height)
    return {
        "width": box.width,
        "height": box.height,
        "area_pixels": area,
        "center_x": center_x,
        "center_y": center_y,
        "center_x_norm": x_fraction,
        "center_y_norm": y_fraction,
        "bbox_area_ratio": ratio_or_zero(
            area, frame_width.cast("bigint") * frame_height
        ),
        "position_region": position_region(x_fraction, y_fraction),
    }


def polygon_edges(vertices: Column) -> Column:
    """Return a closed polygon's edges, each as its upper endpoint ``(x, y)`` and offset ``(dx, dy)`` to the lower."""

    def build_edge(start: Column, index: Column) -> Column:
        end = vertices[(index + 1) % size(vertices)]
        upper = when(start.y <= end.y, start).otherwise(end)
        lower = when(start.y <= end.y, end).otherwise(start)
        x = upper.x.cast("bigint")
        y = upper.y.cast("bigint")
        return F.struct(
            x.alias("x"),
            y.alias("y"),
            (lower.x - x).alias("dx"),
            (lower.y - y).alias("dy"),
        )

    return transform(vertices, build_edge)


def in_polygon(x: Column, y: Column, edges: Column) -> Column:
    """Return whether an integer point is inside a polygon (even-odd rule) or on its boundary. The test is exact."""
    on_boundary = 2

    def visit_edge(state: Column, edge: Column) -> Column:
        offset_x, offset_y = x - edge.x, y - edge.y
        cross_product = edge.dx * offset_y - edge.dy * offset_x
        within_span = offset_x.between(
            least(edge.dx, lit(0)), greatest(edge.dx, lit(0))
        )
        return (
            when((state == on_boundary) | (offset_y < 0) | (offset_y > edge.dy), state)
            .when((cross_product == 0) & within_span, on_boundary)
            .when((cross_product > 0) & (offset_y < edge.dy), 1 - state)
            .otherwise(state)
        )

    return aggregate(edges, lit(0), visit_edge) > 0
