"""Missing values, rounding and safe division."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, ceil, isnan, lit, rint, when


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Apply before thresholding or averaging, as Spark orders NaN above every number."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(is_finite(number), number)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, as NumPy does.

    Spark's ``round`` and ``bround`` use a double's decimal representation and differ from NumPy near ties.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def float32(value: float) -> Column:
    """Return a float32 literal. A float32 0.7 would compare as less than the double literal 0.7."""
    return lit(value).cast("float")


def ratio_or_zero(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` if the denominator is positive, otherwise 0."""
    return when(whole > 0, part / whole).otherwise(0.0)


def ceil_hundredths(score: Column) -> Column:
    """Round a model score up to two decimal places, multiplying in float32 to match the score's precision."""
    percent = score.cast("float") * float32(100)
    # Floats this large are already integers, and ``ceil`` would clamp them to the bigint range.
    return (
        when(F.abs(percent) < 2.0**53, ceil(percent).cast("double")).otherwise(percent)
        / 100
    )


def percent_half_up(part: Column, whole: Column) -> Column:
    """Compute a percentage from two counts using exact arithmetic, rounded half up to two decimal places."""
    part = part.cast("decimal(20,0)")
    whole = whole.cast("decimal(20,0)")
    return call_function("div", part * 20000 + whole, whole * 2) / 100
