"""Ingestion jobs for a folder of CSV exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hourtide.functions.csv_text import USUAL_TIME_FORMATS
from hourtide.operators.joins import prefilter_by_hash, with_merge_hint
from hourtide.operators.tiers import QUARTILES, TierScheme, enrich_with_tiers
from hourtide.session import checkpoint
from hourtide.sources.exports import (
    LINE_KEYS,
    ExportFormat,
    ParsedLines,
    parse_lines,
    read_exports,
    resolve_header_aliases,
)
from hourtide.sources.inference import infer_format
from hourtide.sources.store import JobOutput

# Default ridership schema for callers that do not specify a time format.
DEFAULT_EXPORT_FORMAT = ExportFormat(time_format=USUAL_TIME_FORMATS)


def ingest_exports(
    input_dir: str,
    output: JobOutput,
    export_format: ExportFormat = DEFAULT_EXPORT_FORMAT,
    strict: bool = False,
    infer: bool = False,
) -> DataFrame:
    """Load the exports under ``input_dir`` and return the accepted rows.

    Writes ``rows`` (typed records), ``quarantine`` (rejected lines with their reason) and ``files`` (each
    file's path and header validation result). A rerun overwrites all three, so it is idempotent. With
    ``strict``, a file missing a required column fails the job before anything is written. With
    ``infer``, the schema is inferred from the data instead of using the declared one.
    """
    exports = read_exports(output.spark, input_dir, export_format)
    files = exports.check_headers(export_format.roles, strict)
    export_format = infer_format(exports, export_format) if infer else export_format
    parse_lines(exports.lines, exports.headers, export_format).store(output, "replace")
    output.table("files").replace(files)
    return output.read("rows")


def replay_quarantine(
    output: JobOutput,
    export_format: ExportFormat = DEFAULT_EXPORT_FORMAT,
    column_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Reprocess a load's quarantined lines with ``export_format`` and report the outcome of each.

    Required columns missing from a header are matched case-insensitively or through ``column_aliases``.
    Recovered lines are appended to ``rows`` idempotently, and the rest stay in ``quarantine`` with an updated
    reason. The report has each line's ``first_reason``, its current ``reason`` and, if recovered, its values.
    """
    rows_table = output.table("rows")
    quarantine = output.table("quarantine")
    line_keys = list(LINE_KEYS)
    lines = quarantine.read()
    headers = output.read("files").select("file_id", "header").dropna()
    parsed = parse_lines(
        lines,
        resolve_header_aliases(headers, export_format.roles, column_aliases or {}),
        export_format,
    )
    parsed = ParsedLines(checkpoint(parsed.rows))

    recovered = parsed.accepted()
    existing_keys = prefilter_by_hash(
        rows_table.read().select(*line_keys), recovered.select("file_id").distinct()
    )
    rows_table.append(
        recovered.join(with_merge_hint(existing_keys), line_keys, "left_anti").to(
            rows_table.read().schema
        )
    )
    quarantine.replace(parsed.rejected())
    report = lines.select(*line_keys, col("reason").alias("first_reason"))
    for outcome in (parsed.rejected().drop("line"), recovered):
        report = report.join(with_merge_hint(outcome), line_keys, "left")
    return report


def load_and_tier(
    input_dir: str,
    output: JobOutput,
    export_format: ExportFormat = DEFAULT_EXPORT_FORMAT,
    scheme: TierScheme = QUARTILES,
    strict: bool = False,
    infer: bool = False,
) -> DataFrame:
    """Ingest exports, then write and return ``facts``: every row with calendar fields, daily totals and tier."""
    rows = ingest_exports(input_dir, output, export_format, strict, infer)
    if dict(rows.dtypes)[export_format.roles.measure] == "string":
        raise ValueError(
            f"{export_format.roles.measure} holds text; declare a schema, so that such lines are quarantined"
        )
    return output.publish("facts", enrich_with_tiers(rows, scheme, export_format.roles))
