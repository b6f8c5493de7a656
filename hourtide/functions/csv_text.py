"""Strict parsing of CSV lines and field values.

Spark's CSV source applies one schema to all files by position, parses numbers and timestamps
leniently, and does not report why a line is malformed. None of that is acceptable for exports, so
they are read as text and parsed with these expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    transform,
    try_make_timestamp_ntz,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from hourtide.functions.numbers import is_finite

TimeFormat = str | Sequence[str]

EXPORT_TIME_FORMAT = "%m/%d/%Y %I:%M:%S %p"
# Sentinel for timezone-naive ISO 8601 timestamps: 'T' or space separator, optional fractional seconds.
ISO_TIME_FORMAT = "ISO"
USUAL_TIME_FORMATS = (EXPORT_TIME_FORMAT, ISO_TIME_FORMAT)

# Matches a quoted or unquoted field and its delimiter, or the rest of the line after an unclosed quote.
_FIELD = r'(?s)("(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+|".*+)(?:,|\z)'
_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)

_MONTHS = "January February March April May June July August September October November December".split()

# Supported strftime directives, mapped to (width, regex). The width is None for variable-width fields.
_DIRECTIVES = {
    "%Y": (4, r"(?!0000)\d{4}"),
    "%y": (2, r"\d\d"),
    "%m": (2, r"0[1-9]|1[0-2]"),
    "%b": (3, "|".join(month[:3] for month in _MONTHS)),
    "%B": (None, "|".join(_MONTHS)),
    "%d": (2, r"[0-3]\d"),
    "%H": (2, r"[01]\d|2[0-3]"),
    "%I": (2, r"0[1-9]|1[0-2]"),
    "%M": (2, r"[0-5]\d"),
    "%S": (2, r"[0-5]\d"),
    "%f": (None, r"\d{1,6}"),
    "%p": (2, r"[AP]M"),
}


def split_line(line: Column) -> Column:
    """Split a line into fields, keeping quotes and appending the empty sentinels that ``field_count`` checks."""
    return regexp_extract_all(concat(line, lit(",,")), lit(_FIELD))


def field_count(fields: Column) -> Column:
    """Return the number of fields in a ``split_line`` result, or null if a quote is unclosed."""
    return when(element_at(fields, -2) == "", size(fields) - 2)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    stripped = regexp_replace(field, r'(?s)\A"((?:[^"]++|"")*+)"', "$1")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)


def field_value(field: Column) -> Column:
    """Return a field's unquoted text, or null if it is empty."""
    return when(~field.isin("", '""'), unquote(field))


def field_texts(fields: Column) -> Column:
    """Return the unquoted fields of a ``split_line`` result, stopping at any unclosed quote."""
    return transform(F.slice(fields, 1, size(fields) - 2), unquote)


def is_decimal(text: Column) -> Column:
    """Check whether ``text`` is strictly a decimal number, with no spaces, separators or NaN."""
    return text.rlike(_DECIMAL)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for malformed or out-of-range values."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), value)
    if isinstance(data_type, FractionalType):
        return when(is_decimal(text) & is_finite(value), value)
    return value


def _time_fields(text: Column, time_format: str) -> tuple[str, dict[str, Column]]:
    """Return the regex for a strftime format and a column that extracts each directive from ``text``."""
    tokens = re.findall(r"%.|.", time_format)
    directives = [token for token in tokens if token.startswith("%")]
    if unsupported := [token for token in directives if token not in _DIRECTIVES]:
        raise ValueError(
            f"Unsupported directive {unsupported[0]}; use {' '.join(_DIRECTIVES)}"
        )
    has_date = all(
        choices & {*directives}
        for choices in [{"%Y", "%y"}, {"%m", "%b", "%B"}, {"%d"}]
    )
    if not has_date or ("%I" in directives) != ("%p" in directives):
        raise ValueError(
            f"The time format {time_format!r} needs a year, month and day, and %I and %p only together"
        )

    pattern = "".join(
        f"({_DIRECTIVES[token][1]})" if token in directives else re.escape(token)
        for token in tokens
    )
    pattern = rf"\A{pattern}\z"
    fields = {}
    position = 1
    for token in tokens:
        width = _DIRECTIVES[token][0] if token in directives else 1
        if token in directives and position and width:
            fields[token] = substring(text, position, width)
        elif token in directives:
            fields[token] = regexp_extract(text, pattern, directives.index(token) + 1)
        position = position + width if position and width else None
    return pattern, fields


def parse_wall_clock(
    text: Column, time_format: TimeFormat = EXPORT_TIME_FORMAT
) -> Column:
    """Parse ``text`` as ``timestamp_ntz``, returning null if it is invalid or does not match the format exactly.

    ``time_format`` is a strftime format with zero-padded fields, ``ISO_TIME_FORMAT``, or a sequence of these
    to try in order. Two-digit years map to 1969-2068.
    """
    if not isinstance(time_format, str):
        return coalesce(*[parse_wall_clock(text, fmt) for fmt in time_format])
    if time_format == ISO_TIME_FORMAT:
        return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))

    pattern, fields = _time_fields(text, time_format)
    int_fields = {
        token: fields.get(token, lit(0)).try_cast("int") for token in _DIRECTIVES
    }
    year, month, hour, second = (
        int_fields[token] for token in ("%Y", "%m", "%H", "%S")
    )
    if "%y" in fields:
        year = 1969 + (int_fields["%y"] + 31) % 100
    for token in fields.keys() & {"%b", "%B"}:
        month = array_position(
            lit([name[:3] for name in _MONTHS]), fields[token].substr(1, 3)
        ).cast("int")
    if "%I" in fields:
        hour = int_fields["%I"] % 12 + (fields["%p"] == "PM").cast("int") * 12
    if "%f" in fields:
        second = concat_ws(".", second, fields["%f"]).try_cast("decimal(8, 6)")
    return when(
        text.rlike(pattern),
        try_make_timestamp_ntz(
            year, month, int_fields["%d"], hour, int_fields["%M"], second
        ),
    )
