"""Parsing helpers for paths, CSV fields and numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    url_decode,
    when,
)

from sightmill.functions.numeric import finite_or_null

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def source_name(path: Column) -> Column:
    """Return the basename: the text after the last backslash or, if there is none, after the last slash."""
    return when(path.contains("\\"), substring_index(path, "\\", -1)).otherwise(
        substring_index(path, "/", -1)
    )


def path_from_uri(uri: Column) -> Column:
    """Decode a percent-encoded Spark file URI. Plus signs are preserved rather than decoded as spaces."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def normalize_slashes(text: Column) -> Column:
    return replace(text, lit("\\"), lit("/"))


def detection_id(source_id: Column, frame_number: Column) -> Column:
    """Build the id shared by all boxes in a frame."""
    return concat(source_id, lit("_"), frame_number.cast("string"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of untrimmed fields.

    Double quotes enclose a field, a doubled quote is an escaped quote, an unclosed quote runs to the end of the
    line and backslashes are literal. ``from_csv`` is not used because it needs the field count in advance.
    """

    def unquote(field: Column) -> Column:
        quoted, rest = (
            regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        unquoted = concat(replace(quoted, lit('""'), lit('"')), rest)
        return when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)')
    )
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",", -1)
    )


def is_integer(text: Column) -> Column:
    """Return whether a string is an optionally signed integer that fits in a ``bigint``."""
    return text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_decimal_number(text: Column) -> Column:
    """Return whether a string is a decimal number.

    Stricter than a cast, which also accepts padding, ``NaN``, ``Infinity`` and suffixes such as ``1d``.
    """
    return text.rlike(_DECIMAL_PATTERN)


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a CSV field as ``string``, ``double``, ``int`` or ``bigint``; null if empty, malformed or out of range.

    Integers are truncated toward zero, since tools that store them as floats write ``10.0``.
    """
    if data_type == "string":
        return when(text != "", text)
    number = text.try_cast("double")
    if data_type == "double":
        value = finite_or_null(number)
    elif data_type == "int":
        value = number.try_cast("int")
    elif data_type == "bigint":
        value = when(F.abs(number) < 2.0**53, number.try_cast("bigint")).when(
            F.abs(number) < 2.0**64, text.try_cast("decimal(38,18)").try_cast("bigint")
        )
    else:
        raise ValueError(f"Cannot parse a CSV field as {data_type}")
    return when(is_decimal_number(text), value)
