"""Streaming ingestion of CSV exports from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from hourtide.operators.rollups import station_days
from hourtide.sources.exports import (
    RIDERSHIP_EXPORT,
    TEXT_OPTIONS,
    ExportFormat,
    Exports,
    find_empty_files,
    parse_lines,
    with_file_metadata,
)
from hourtide.sources.store import JobOutput, StoredTable
from hourtide.streaming.job import StreamJob, upsert_increments


def stream_exports(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the files that land under ``folder``. Files must be fully written when they appear."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return with_file_metadata(
        spark.readStream.options(**TEXT_OPTIONS, **rate_limit_options).text(folder)
    )


class ExportIngest(StreamJob):
    """Appends to the batch loader's tables (``rows``, ``quarantine``, ``files``) and maintains ``station_days``.

    Zero-byte files produce no rows in the stream. Pass the ``landing`` folder to report them as rejected too.
    """

    def __init__(
        self,
        output: JobOutput,
        export_format: ExportFormat = RIDERSHIP_EXPORT,
        landing: str | None = None,
    ) -> None:
        super().__init__(output)
        self.export, self.landing = export_format, landing

    @property
    def table(self) -> StoredTable:
        return self.output.table(
            "station_days", [self.export.roles.station, "date"], time="date"
        )

    def _new_empty_files(self) -> DataFrame | None:
        if not self.landing:
            return None
        files_table = self.output.table("files")
        empty_files = find_empty_files(self.output.spark, self.landing)
        return (
            empty_files.join(
                files_table.read().filter("n_columns = 0"), "path", "left_anti"
            )
            if files_table.exists()
            else empty_files
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        roles, output = self.export.roles, self.output
        exports = Exports.from_text(batch, self.export, self._new_empty_files())
        parse_lines(exports.lines, exports.headers, self.export).store(
            output, "append", tag
        )
        output.table("files").append(exports.check_headers(roles), tag)
        # A file never spans micro-batches, so distinct file counts are additive across batches.
        count_aggs = {"n_lines": count("*"), "n_files": count_distinct("file_id")}
        daily_totals = station_days(
            output.table("rows").written_as(tag), count_aggs, roles=roles
        )
        daily_totals = daily_totals.select(
            *self.table.keys,
            "n_lines",
            col(roles.measure).alias("daily_ridership"),
            "n_files",
        )
        upsert_increments(self.table, daily_totals, tag)
