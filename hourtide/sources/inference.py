"""Schema inference for CSV exports without a declared schema, using every value rather than a sample."""

from __future__ import annotations

import itertools
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bit_and,
    coalesce,
    col,
    count,
    desc,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import LongType

from hourtide.functions.csv_text import (
    USUAL_TIME_FORMATS,
    TimeFormat,
    field_count,
    field_texts,
    is_decimal,
    parse_value,
    parse_wall_clock,
)
from hourtide.sources.exports import (
    LINE_KEYS,
    ExportFormat,
    Exports,
    filter_valid_headers,
    split_records,
)

# Each inferred type maps to a bitmask of the types its values can be parsed as. A column's type is
# the bitwise AND of its values' masks, so it can be aggregated in any order.
_TYPE_MASKS = {
    "text": 0b000,
    "timestamp": 0b100,
    "decimal": 0b010,
    "integer": 0b011,
    "empty": 0b111,
}
_SPARK_TYPES = {"timestamp": "timestamp_ntz", "decimal": "double", "integer": "bigint"}
MAX_COLUMNS = 10_000


def _compatible_type_mask(text: Column, time_format: TimeFormat) -> Column:
    is_integer = parse_value(text, LongType()).isNotNull()
    return (
        when(
            is_decimal(text),
            when(is_integer, _TYPE_MASKS["integer"]).otherwise(_TYPE_MASKS["decimal"]),
        )
        .when(parse_wall_clock(text, time_format).isNotNull(), _TYPE_MASKS["timestamp"])
        .otherwise(_TYPE_MASKS["text"])
    )


def _mask_to_type_name(type_mask: Column) -> Column:
    return coalesce(
        *[when(type_mask == mask, name) for name, mask in _TYPE_MASKS.items()]
    )


def _compute_column_type_stats(
    records: DataFrame, headers: DataFrame, time_format: TimeFormat
) -> DataFrame:
    type_stats = (
        records.filter(field_count(col("_fields")) == size("header"))
        .select(
            "file_id", posexplode(field_texts(col("_fields"))).alias("index", "text")
        )
        .filter(col("text") != "")
        .groupBy("file_id", "index")
        .agg(
            count("*").alias("non_null"),
            bit_and(_compatible_type_mask(col("text"), time_format)).alias(
                "readable_as"
            ),
        )
    )
    columns = headers.select(
        "file_id", posexplode("header").alias("index", "column_name")
    )
    empty_column_defaults = {"non_null": 0, "readable_as": _TYPE_MASKS["empty"]}
    return columns.join(type_stats, ["file_id", "index"], "left").fillna(
        empty_column_defaults
    )


def infer_column_types(
    exports: Exports, time_format: TimeFormat = USUAL_TIME_FORMATS
) -> DataFrame:
    """Return the non-null count and narrowest compatible type for each column of each file.

    The types are ``empty``, ``integer``, ``decimal``, ``timestamp`` and ``text``. Lines with an unclosed
    quote or a field count that differs from the header's are ignored.
    """
    return _compute_column_type_stats(
        split_records(exports.lines, exports.headers), exports.headers, time_format
    ).select(
        "file_id",
        (col("index") + 1).alias("position"),
        "column_name",
        "non_null",
        _mask_to_type_name(col("readable_as")).alias("inferred_type"),
    )


def _disambiguate_column_names(header_names: list[str]) -> dict[str, str]:
    """Map unique column names to header names. Collisions get a numeric suffix, ignoring case as Spark does."""
    used_names, column_to_header = set(LINE_KEYS), {}
    for header_name in dict.fromkeys(header_names):
        candidates = itertools.chain(
            [header_name], (f"{header_name}_{suffix}" for suffix in itertools.count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        column_to_header[name] = header_name
    return column_to_header


def infer_format(exports: Exports, export_format: ExportFormat) -> ExportFormat:
    """Return ``export_format`` with a lossless schema inferred for every header name in the accepted files.

    Repeated header lines are ignored. Station ids remain strings to preserve leading zeros, and the time
    column is always a timestamp. A less common case variant of a name becomes a separate column, such as
    ``Borough_2`` alongside ``borough``. Raises ``ValueError`` if there are more than ``MAX_COLUMNS`` names.
    """
    valid_headers = filter_valid_headers(exports.headers, export_format.roles)
    records = split_records(exports.lines, valid_headers).filter(
        field_texts(col("_fields")) != col("header")
    )
    column_stats = (
        _compute_column_type_stats(records, valid_headers, export_format.time_format)
        .filter(col("column_name") != "")
        .groupBy("column_name")
        .agg(
            _mask_to_type_name(bit_and("readable_as")),
            count("*").alias("n_files"),
            avg("index").alias("place"),
        )
        .orderBy(desc("n_files"), "place", "column_name")
        .take(MAX_COLUMNS + 1)
    )
    if len(column_stats) > MAX_COLUMNS:
        raise ValueError(
            f"The headers name over {MAX_COLUMNS} columns; declare a schema of those wanted"
        )
    types = {
        name: _SPARK_TYPES.get(inferred_type, "string")
        for name, inferred_type, _, _ in column_stats
    }
    types |= {
        export_format.roles.time: "timestamp_ntz",
        export_format.roles.station: "string",
    }
    column_to_header = _disambiguate_column_names(
        [*export_format.roles.required, *types]
    )
    ddl_fields = [
        f"`{name.replace('`', '``')}` {types.get(header_name, 'string')}"
        for name, header_name in column_to_header.items()
    ]
    return replace(
        export_format, schema=", ".join(ddl_fields), header_names=column_to_header
    )
