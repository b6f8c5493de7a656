"""Reading and parsing CSV ridership exports, which vary in column order and may contain malformed lines.

Files are read into a DataFrame of numbered lines (``file_id``, ``line_no``, ``line``). Line 1 is the
header and there are no multiline records, so large files can be split across tasks. A lightweight first scan
counts the lines per block and extracts the headers; a second scan parses. The raw text is never materialized.
"""

from __future__ import annotations

import dataclasses
import string
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from hourtide.columns import FACT_ROLES, MissingColumnsError, ColumnRoles
from hourtide.functions.csv_text import (
    EXPORT_TIME_FORMAT,
    TimeFormat,
    field_count,
    field_texts,
    field_value,
    parse_value,
    parse_wall_clock,
    split_line,
)
from hourtide.functions.numbers import evaluate_once
from hourtide.operators.checks import fail_if_any
from hourtide.operators.joins import join_lookup
from hourtide.session import checkpoint
from hourtide.sources.files import HadoopFolder
from hourtide.sources.store import JobOutput, StoredTable
from hourtide.sources.tables import EXPORT_COLUMNS

LINE_KEYS = ("file_id", "line_no")
TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


@dataclass(frozen=True)
class ExportFormat:
    """Expected schema and parsing options for CSV exports.

    ``schema`` declares types by column name; ``header_names`` maps column names to header names where they
    differ. ``time_format`` is passed to ``parse_wall_clock``. A file's id is a hash of its path, unless
    ``id_pattern`` captures a number from the path, which must be unique across files.
    """

    schema: str = EXPORT_COLUMNS
    time_format: TimeFormat = EXPORT_TIME_FORMAT
    roles: ColumnRoles = FACT_ROLES
    id_pattern: str | None = None
    header_names: Mapping[str, str] = dataclasses.field(default_factory=dict)

    def fields(self) -> list[StructField]:
        """Return the schema's fields, raising ``MissingColumnsError`` if a required column is missing."""
        schema = StructType.fromDDL(self.schema)
        if missing := [
            name for name in self.roles.required if name not in schema.names
        ]:
            raise MissingColumnsError(
                f"Columns missing from the declared schema: {', '.join(missing)}"
            )
        return schema.fields

    def parse(self, text: Column, field: StructField) -> Column:
        """Parse ``text`` as the type of ``field``, returning null for invalid values."""
        is_timestamp = field.name == self.roles.time or isinstance(
            field.dataType, TimestampNTZType
        )
        return (
            parse_wall_clock(text, self.time_format)
            if is_timestamp
            else parse_value(text, field.dataType)
        )


RIDERSHIP_EXPORT = ExportFormat()


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file path and block offset."""
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        rtrim("value", lit("\r")).alias("line"),
    )


def _is_record() -> Column:
    return (col("line_no") != 1) & (col("line") != "")


def _missing_columns(roles: ColumnRoles) -> Column:
    return array_except(lit(list(roles.required)), coalesce("header", array()))


def _parse_headers(first_lines: DataFrame) -> DataFrame:
    header = evaluate_once(field_texts(split_line(col("line"))))
    return first_lines.filter(col("line") != "").select(
        "file_id", header.alias("header")
    )


@dataclass(frozen=True)
class Exports:
    """A set of exports: numbered ``lines``, ``headers`` from non-empty first lines, and record counts in ``files``."""

    lines: DataFrame
    headers: DataFrame
    files: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Exports:
        """Build exports from a DataFrame of already numbered lines."""
        files = lines.groupBy("file_id").agg(count_if(_is_record()).alias("n_records"))
        return cls(lines, _parse_headers(lines.filter(col("line_no") == 1)), files)

    @classmethod
    def from_text(
        cls,
        text_df: DataFrame,
        export_format: ExportFormat,
        empty_paths: DataFrame | None = None,
    ) -> Exports:
        """Number the ``with_file_metadata`` lines of complete files without sorting, collecting or copying them.

        Lines are numbered within each task's block, then offset by the line count of the file's earlier
        blocks. Every scan of ``text_df`` must therefore use the same file splits, as scans of a micro-batch
        do. Empty files have no lines and are included only if listed in ``empty_paths``.
        """
        id_from_path = (
            regexp_extract("path", export_format.id_pattern, 1).try_cast("long")
            if export_format.id_pattern
            else lit(None)
        )
        file_id = coalesce(id_from_path, xxhash64("path")).alias("file_id")
        block_id = xxhash64("path", "block")
        lines = text_df.withColumn("serial", monotonically_increasing_id())
        block_stats = lines.groupBy(block_id.alias("block_id"), "block").agg(
            # collect_set makes Spark hash-aggregate each task's few blocks instead of sorting all lines.
            collect_set("path")[0].alias("path"),
            count("*").alias("n_lines"),
            count_if(col("line") != "").alias("n_filled"),
            F.max("serial").alias("last_serial"),
            when(col("block") == 0, min_by("line", "serial")).alias("line"),
        )
        blocks = checkpoint(block_stats).withColumn("file_id", file_id)

        last_line_no = F.sum("n_lines").over(
            Window.partitionBy("path").orderBy("block")
        )
        line_offset = (last_line_no - col("last_serial")).alias("shift")
        line_offsets = blocks.select("block_id", "file_id", line_offset)
        numbered_lines = join_lookup(
            lines.withColumn("block_id", block_id), line_offsets, ["block_id"]
        )
        numbered_lines = numbered_lines.select(
            "file_id", (col("serial") + col("shift")).alias("line_no"), "line", "path"
        )

        n_records = F.sum("n_filled") - count_if(col("line") != "")
        files = blocks.groupBy("file_id", "path").agg(n_records.alias("n_records"))
        if empty_paths is not None:
            files = files.union(empty_paths.select(file_id, "path", lit(0)))
        return cls(numbered_lines, _parse_headers(blocks), files)

    def check_headers(
        self, roles: ColumnRoles = FACT_ROLES, strict: bool = False
    ) -> DataFrame:
        """Report each file's column and record counts, missing required columns, ``accepted`` flag and header.

        With ``strict``, raise ``MissingColumnsError`` if any file is missing a required column.
        """
        id_columns = self.files.drop("n_records").columns
        report = self.files.join(self.headers, "file_id", "left").select(
            *id_columns,
            coalesce(array_size("header"), lit(0)).alias("n_columns"),
            "n_records",
            array_join(_missing_columns(roles), ",").alias("missing_columns"),
            (size(_missing_columns(roles)) == 0).alias("accepted"),
            "header",
        )
        if strict:
            rejected_files = report.filter(~col("accepted")).select(
                *id_columns, "missing_columns"
            )
            fail_if_any(
                rejected_files, "Exports lack required columns", MissingColumnsError
            )
        return report


def find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` of each zero-byte file, such as a failed download. Spark lists these but never scans them."""
    files = spark.read.format("binaryFile").options(**TEXT_OPTIONS).load(path)
    listed_paths = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    scanned_paths = files.select(col("_metadata.file_path").alias("path"))
    normalized_path = regexp_replace("path", r"^(\w+):///", "$1:/").alias("path")
    return listed_paths.select(normalized_path).subtract(
        scanned_paths.select(normalized_path)
    )


def read_exports(
    spark: SparkSession, path: str, export_format: ExportFormat = RIDERSHIP_EXPORT
) -> Exports:
    """Read a CSV file, or all files under a folder recursively."""
    if not HadoopFolder(spark, path).exists():
        raise FileNotFoundError(f"There are no exports at {path}")
    scan_jdf = with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(path))._jdf
    # Plan the scan once to pin its file splits, which would otherwise vary with the current cluster size.
    text_df = DataFrame(
        spark._jsparkSession.createDataFrame(scan_jdf.rdd(), scan_jdf.schema()), spark
    )
    return Exports.from_text(text_df, export_format, find_empty_files(spark, path))


def read_lines(
    spark: SparkSession, path: str, export_format: ExportFormat = RIDERSHIP_EXPORT
) -> DataFrame:
    """Return the numbered lines from ``read_exports``, each with its source ``path``."""
    return read_exports(spark, path, export_format).lines


def filter_valid_headers(
    headers: DataFrame, roles: ColumnRoles = FACT_ROLES
) -> DataFrame:
    """Return the ``headers`` that contain all required columns."""
    return headers.filter(size(_missing_columns(roles)) == 0)


def resolve_header_aliases(
    headers: DataFrame, roles: ColumnRoles, aliases: Mapping[str, str]
) -> DataFrame:
    """For each missing required column, rename the first matching header field to the required name.

    A field matches if it equals the required name or its entry in ``aliases``, ignoring ASCII case.
    """

    def to_ascii_lower(name: Column) -> Column:
        return translate(name, string.ascii_uppercase, string.ascii_lowercase)

    def rename_first_match(required_name: str) -> Column:
        candidate_names = [
            to_ascii_lower(lit(name))
            for name in (required_name, aliases.get(required_name, required_name))
        ]
        position = array_position(
            transform(
                "header", lambda name: to_ascii_lower(name).isin(*candidate_names)
            ),
            True,
        )
        renamed = transform(
            "header",
            lambda name, index: when(index + 1 == position, required_name).otherwise(
                name
            ),
        )
        return evaluate_once(
            when(array_contains("header", required_name), col("header")).otherwise(
                renamed
            )
        )

    for required_name in roles.required:
        headers = headers.withColumn("header", rename_first_match(required_name))
    return headers


def split_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join record lines to ``files`` on ``file_id`` and split each line into ``_fields``."""
    records = join_lookup(
        lines.filter(_is_record()).select(*LINE_KEYS, "line"), files, ["file_id"]
    )
    return records.withColumn("_fields", evaluate_once(split_line(col("line"))))


@dataclass(frozen=True)
class ParsedLines:
    """Parsed records, each either accepted with typed fields or rejected with a reason."""

    rows: DataFrame

    def accepted(self) -> DataFrame:
        """Return valid records with ``file_id``, ``line_no`` and the declared columns."""
        return self.rows.filter(col("_reason").isNull()).drop("_reason", "_line")

    def rejected(self) -> DataFrame:
        """Return invalid records with ``file_id``, ``line_no``, the first applicable ``reason`` and the raw ``line``."""
        rejected_rows = self.rows.filter(col("_reason").isNotNull())
        return rejected_rows.select(
            *LINE_KEYS, col("_reason").alias("reason"), col("_line").alias("line")
        )

    def store(self, output: JobOutput, mode: str, tag: str = "") -> None:
        """Write the ``rows`` and ``quarantine`` tables in ``replace`` or ``append`` mode, in one pass if possible."""
        writes = [
            (output.table("rows"), self.accepted()),
            (output.table("quarantine"), self.rejected()),
        ]
        if {"reason", "line"} & {name.lower() for name in self.rows.columns}:
            # A single write would have duplicate column names, so write each table separately.
            for table, rows in writes:
                getattr(table, mode)(rows, tag)
            return
        renamed_rows = self.rows.withColumnsRenamed(
            {"_reason": "reason", "_line": "line"}
        )
        targets = [(table, rows.columns) for table, rows in writes]
        StoredTable.write_split(
            renamed_rows, col("reason").isNotNull().cast("int"), targets, mode, tag
        )


def parse_lines(
    lines: DataFrame, headers: DataFrame, export_format: ExportFormat = RIDERSHIP_EXPORT
) -> ParsedLines:
    """Map each record's fields to the schema using its file's header, and parse them as the declared types.

    Unknown columns are ignored, missing columns and empty fields become null, and values are not trimmed.
    Rejection reasons, in order of precedence: ``file_refused``, ``field_count``, ``bad_timestamp``,
    ``no_station`` and ``bad_number``.
    """
    schema_fields = export_format.fields()
    roles = export_format.roles
    valid_headers = filter_valid_headers(headers, roles)
    header_names = lit(
        [
            export_format.header_names.get(field.name, field.name)
            for field in schema_fields
        ]
    )
    field_indices = transform(
        header_names, lambda name: (array_position("header", name) - 1).cast("int")
    )
    records = split_records(
        lines,
        valid_headers.select(
            "file_id", size("header").alias("_width"), field_indices.alias("_places")
        ),
    )
    records = records.withColumn(
        "_texts", transform("_places", lambda index: field_value(get("_fields", index)))
    )

    # Counting non-null fields with a higher-order function also excludes this projection from whole-stage
    # codegen, where its conversions would generate a method too large for the JVM to compile.
    typed_records = records.select(
        struct(*LINE_KEYS, "line").alias("_source"),
        "_width",
        field_count(col("_fields")).alias("_n_fields"),
        size(F.filter("_texts", lambda text: text.isNotNull())).alias("_n_texts"),
        *[
            export_format.parse(get("_texts", index), field).alias(field.name)
            for index, field in enumerate(schema_fields)
        ],
    )
    parsed_columns = {
        field.name: typed_records[typed_records.columns.index(field.name)]
        for field in schema_fields
    }
    n_parsed = sum(column.isNotNull().cast("int") for column in parsed_columns.values())
    reason = (
        when(col("_width").isNull(), "file_refused")
        .when(~col("_n_fields").eqNullSafe(col("_width")), "field_count")
        .when(parsed_columns[roles.time].isNull(), "bad_timestamp")
        .when(parsed_columns[roles.station].isNull(), "no_station")
        .when(n_parsed < col("_n_texts"), "bad_number")
    )
    rejected_line = when(col("_reason").isNotNull(), col("_source.line")).alias("_line")
    validated_records = typed_records.withColumn("_reason", evaluate_once(reason))
    return ParsedLines(
        validated_records.select(
            "_source.file_id",
            "_source.line_no",
            *parsed_columns.values(),
            "_reason",
            rejected_line,
        )
    )
