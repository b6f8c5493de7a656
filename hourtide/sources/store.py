"""Versioned Parquet output tables that stay consistent when a job is interrupted or retried.

Each write goes to a new ``table_version=N`` folder and is committed by creating a marker file, so readers
always see the latest committed snapshot. Each version also lists the earlier folders still in use, and
compaction limits their number. Existing files are never modified or deleted; ``StoredTable.superseded``
lists the folders that a retention job may remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import operator
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, trunc
from pyspark.sql.types import StructType

from hourtide.functions.clock import date_of
from hourtide.operators.joins import (
    broadcast_limit,
    fits_broadcast,
    join_null_safe,
    prefilter_by_hash,
    with_merge_hint,
    split_by_bloom_filter,
)
from hourtide.operators.selection import in_date_range
from hourtide.session import checkpoint, run_concurrently, make_run_path
from hourtide.sources.files import HadoopFolder

DELETED = "is_deleted"
VERSION = "table_version"
MONTH = "table_month"
# Partition value for rows with a null time. It sorts after all real months.
NO_MONTH = "none"
COMPACTION_INTERVAL = 16
REMEMBERED_TAGS = 100

logger = logging.getLogger(__name__)


class TableVersion(NamedTuple):
    """A committed ``replace``, ``append``, ``upsert`` or ``fold`` (partial compaction), with its idempotency tag."""

    number: int
    kind: str
    tag: str


class TablePart(NamedTuple):
    """One version's files for one month partition, or all of its files if the table has no ``time`` column."""

    number: int
    month: str
    size: int

    @property
    def folder(self) -> str:
        """The part's path relative to the table root."""
        return f"{VERSION}={self.number}" + (
            f"/{MONTH}={self.month}" if self.month else ""
        )


class TableState(NamedTuple):
    """Snapshot metadata for a table version: its active parts, oldest first, and recent tags with their versions."""

    number: int = 0
    keys: Sequence[str] = ()
    schema: Mapping | None = None
    parts: Sequence[TablePart] = ()
    tags: Sequence[tuple[str, int]] = ()

    def by_month(self) -> list[list[TablePart]]:
        """Group the parts by month partition."""
        parts_by_month = defaultdict(list)
        for part in self.parts:
            parts_by_month[part.month].append(part)
        return list(parts_by_month.values())


def _select_parts_to_compact(parts: Sequence[TablePart]) -> Sequence[TablePart]:
    """Select a partition's newest parts for compaction once it has ``COMPACTION_INTERVAL`` parts.

    Start at the first part that is no larger than all later parts combined, or else take the last two.
    """
    if len(parts) < COMPACTION_INTERVAL:
        return []
    start_indices = (
        i
        for i, part in enumerate(parts[:-1])
        if part.size <= sum(later.size for later in parts[i + 1 :])
    )
    return parts[next(start_indices, len(parts) - 2) :]


class StoredTable:
    """A versioned Parquet table at ``path``.

    A table with ``keys`` supports merge-on-read upserts: only changed rows are written, and reads return the
    latest row per key. If ``time`` names one of the keys, the table is partitioned by month, so lookups,
    merges and compactions touch only the relevant partitions. ``keep_deleted`` retains tombstones for
    lookups even after compaction.

    A write whose ``tag`` is among the last ``REMEMBERED_TAGS`` is skipped, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        time: str | None = None,
        keep_deleted: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self.time = time
        self.keep_deleted = keep_deleted
        self._folder = HadoopFolder(spark, path)
        self._last_taken = max(self._taken_numbers(), default=0)
        self._known = TableState()

    def state(self) -> TableState:
        """Return the latest committed snapshot, probing for newer versions instead of listing the table again."""
        while self._folder.exists(f"{VERSION}={self._last_taken + 1}"):
            self._last_taken += 1
        for version in range(self._last_taken, self._known.number, -1):
            if self._folder.glob(f"{VERSION}={version}/_COMPLETE.*"):
                state = TableState(
                    **json.loads(self._folder.read(f"{VERSION}={version}/_table.json"))
                )
                self._known = state._replace(
                    parts=[TablePart(*part) for part in state.parts]
                )
                break
        return self._known

    def versions(self) -> list[TableVersion]:
        """Return the table's commit history, oldest first."""
        markers = self._folder.glob(f"{VERSION}=*/_COMPLETE.*")
        commits = [
            re.search(r"=(\d+)/_COMPLETE\.(\w+)-([\w-]*)$", marker).groups()
            for marker in markers
        ]
        return sorted(
            TableVersion(int(version), kind, tag) for version, kind, tag in commits
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.state().number > 0

    def has(self, tag: str) -> bool:
        """Return whether a recent commit has this tag."""
        return tag in dict(self.state().tags)

    def superseded(self) -> list[str]:
        """List the folders that are no longer referenced: replaced versions and orphans from interrupted writes."""
        state = self.state()
        active_versions = {part.number for part in state.parts}
        return [
            f"{self.path}/{VERSION}={n}"
            for n in self._taken_numbers()
            if n < state.number and n not in active_versions
        ]

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, "replace", tag)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append ``rows`` to a table without keys."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; upsert into it instead")
        self._write(rows, "append", tag)
        self.compact()

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Insert or update ``rows``, which must be unique by key. Rows with ``is_deleted`` set delete their key."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        self._write(rows, "upsert", tag)
        self.compact()

    def upsert_changes(self, rows: DataFrame) -> None:
        """Upsert only new or changed ``rows``, skipping the write if there are none."""
        if self.exists():
            rows = checkpoint(rows)
            rows = checkpoint(
                rows.subtract(
                    self.lookup(rows.select(*self.keys)).select(*rows.columns)
                )
            )
            if rows.isEmpty():
                return
        self.upsert(rows)

    def compact(self) -> None:
        """Compact each month partition that has reached ``COMPACTION_INTERVAL`` parts, so none exceeds that limit."""
        state = self.state()
        parts_to_compact = [
            part
            for parts in state.by_month()
            for part in _select_parts_to_compact(parts)
        ]
        if not parts_to_compact:
            return
        rows = self._newest(self._scan(parts_to_compact))
        if self.keys and not self.keep_deleted:
            # Keep tombstones as long as an older part may still contain the deleted row.
            fully_compacted_months = [
                parts[0].month
                for parts in state.by_month()
                if parts[0] in parts_to_compact
            ]
            rows = rows.filter(
                ~col(DELETED) | ~self._month().isin(fully_compacted_months)
            )
        kind = "replace" if len(parts_to_compact) == len(state.parts) else "fold"
        self._complete(
            *self._write_files(rows),
            kind,
            state.tags[-1][0] if state.tags else "",
            parts_to_compact,
        )

    def read(self) -> DataFrame:
        """Read the current snapshot, which later writes do not affect. Unchanged partitions are not shuffled."""
        state = self.state()
        changed_partitions = [
            parts for parts in state.by_month() if self.keys and len(parts) > 1
        ]
        changed_months = {parts[0].month for parts in changed_partitions}
        rows = self._scan(
            [part for part in state.parts if part.month not in changed_months]
        ).drop(VERSION, MONTH)
        if changed_partitions:
            base_parts = [parts[0] for parts in changed_partitions]
            delta_parts = [part for parts in changed_partitions for part in parts[1:]]
            rows = rows.unionByName(self._merged(base_parts, delta_parts))
        return rows.filter(~col(DELETED)).drop(DELETED) if self.keys else rows

    def written_as(self, tag: str) -> DataFrame:
        """Return the rows written by the recent commit with this tag."""
        return self._scan([TablePart(dict(self.state().tags)[tag], "", 0)]).drop(
            VERSION, MONTH
        )

    def lookup(
        self,
        lookup_keys: DataFrame,
        include_deleted: bool = False,
        since: dt.date | None = None,
    ) -> DataFrame:
        """Return the current rows matching ``lookup_keys``, a checkpointed DataFrame of some or all key columns.

        ``since`` prunes the partitions before that date's month, but not rows with a null time.
        """
        parts = [
            part
            for part in self.state().parts
            if not since or part.month >= since.isoformat()[:7]
        ]
        if self.time in lookup_keys.columns:
            date = date_of(self.time)
            date_ranges = (
                lookup_keys.groupBy(self._month())
                .agg(F.min(date), F.max(date))
                .collect()
            )
            date_filter = reduce(
                operator.or_,
                [
                    in_date_range(self.time, first, last)
                    for _, first, last in date_ranges
                ],
                lit(False),
            )
            months = [month for month, _, _ in date_ranges]
            rows = self._scan([part for part in parts if part.month in months]).filter(
                col(MONTH).isin(months) & date_filter
            )
        else:
            rows = self._scan(parts)
        candidates = self._newest(prefilter_by_hash(rows, lookup_keys))
        matched_rows = join_null_safe(
            candidates, with_merge_hint(lookup_keys), lookup_keys.columns, "left_semi"
        )
        return (
            matched_rows
            if include_deleted
            else matched_rows.filter(~col(DELETED)).drop(DELETED)
        )

    @staticmethod
    def write_split(
        rows: DataFrame,
        target_index: Column,
        targets: Sequence[tuple[StoredTable, Sequence[str]]],
        kind: str,
        tag: str = "",
    ) -> None:
        """``replace`` or ``append`` to several unkeyed, unpartitioned tables in a single pass over ``rows``.

        ``targets`` holds (table, columns) pairs, and each row is routed to the one at its ``target_index``.
        """
        if all(table.has(tag) for table, _ in targets):
            return
        folder = targets[0][0]._folder
        with folder.staging() as staging_dir:
            rows.withColumn(VERSION, target_index).write.parquet(
                f"{folder.path}/{staging_dir}", partitionBy=VERSION
            )
            for index, (table, columns) in enumerate(targets):
                if table.has(tag):
                    continue
                table.compact()
                version = table._next_number()
                if folder.exists(partition_dir := f"{staging_dir}/{VERSION}={index}"):
                    folder.move(partition_dir, f"{table.path}/{VERSION}={version}")
                table._complete(
                    version,
                    StructType([rows.schema[name] for name in columns]),
                    kind,
                    tag,
                )

    def _taken_numbers(self) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2]) for path in self._folder.glob(f"{VERSION}=*")
        )

    def _next_number(self) -> int:
        return max(self.state().number, self._last_taken) + 1

    def _month(self) -> Column:
        if not self.time:
            return lit("")
        return coalesce(
            trunc(date_of(self.time), "month").cast("string"), lit(NO_MONTH)
        )

    def _scan(self, parts: Sequence[TablePart]) -> DataFrame:
        if not self._known.schema:
            raise FileNotFoundError(f"No complete table at {self.path}")
        schema = StructType.fromJson(self._known.schema).add(VERSION, "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{part.folder}" for part in parts]).to(
            schema.toNullable()
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Keep the latest row per key. A key has at most one row per version, so window partitions stay small."""
        if not self.keys:
            return rows.drop(VERSION, MONTH)
        is_latest = col(VERSION) == F.max(VERSION).over(Window.partitionBy(*self.keys))
        return (
            rows.withColumn("_is_newest", is_latest)
            .filter("_is_newest")
            .drop("_is_newest", VERSION, MONTH)
        )

    def _merged(
        self, base_parts: Sequence[TablePart], delta_parts: Sequence[TablePart]
    ) -> DataFrame:
        changed_rows = self._scan(delta_parts)
        changed_keys = changed_rows.select(*self.keys)
        base_size, delta_size = (
            sum(part.size for part in parts) for parts in (base_parts, delta_parts)
        )
        broadcast_threshold = broadcast_limit(self.spark)
        # Filter base parts of any size without a shuffle, unless most of their rows may have changed.
        if delta_size <= broadcast_threshold and fits_broadcast(changed_keys):
            unchanged_rows = join_null_safe(
                self._scan(base_parts), broadcast(changed_keys), self.keys, "left_anti"
            )
        elif broadcast_threshold >= 0 and delta_size < base_size:
            candidate_rows, unchanged_rows = split_by_bloom_filter(
                self._scan(base_parts), changed_keys
            )
            changed_rows = changed_rows.unionByName(candidate_rows)
        else:
            return self._newest(self._scan([*base_parts, *delta_parts]))
        return unchanged_rows.drop(VERSION, MONTH).unionByName(
            self._newest(changed_rows)
        )

    def _write(self, rows: DataFrame, kind: str, tag: str) -> None:
        if not self.has(tag):
            self._complete(*self._write_files(rows), kind, tag)

    def _write_files(self, rows: DataFrame) -> tuple[int, StructType]:
        if self.keys and DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        if self.time:
            rows = rows.withColumn(MONTH, self._month()).sortWithinPartitions(
                MONTH, self.time
            )
        version = self._next_number()
        rows.write.parquet(
            f"{self.path}/{VERSION}={version}", partitionBy=MONTH if self.time else None
        )
        return version, rows.schema

    def _complete(
        self,
        version: int,
        schema: StructType,
        kind: str,
        tag: str,
        compacted_parts: Sequence[TablePart] = (),
    ) -> None:
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-', got {tag!r}"
            )
        previous_state = self.state()
        folder = f"{VERSION}={version}"
        months = (
            [
                path.rpartition("=")[2]
                for path in self._folder.glob(f"{folder}/{MONTH}=*")
            ]
            if self.time
            else [""]
        )
        new_parts = [
            TablePart(
                version, month, self._folder.size(TablePart(version, month, 0).folder)
            )
            for month in months
        ]
        retained_parts = [
            part
            for part in previous_state.parts
            if kind != "replace" and part not in compacted_parts
        ]
        tags = (
            [*previous_state.tags, (tag, version)]
            if tag and not self.has(tag)
            else previous_state.tags
        )
        state = TableState(
            version,
            self.keys,
            schema.jsonValue(),
            [*retained_parts, *new_parts],
            tags[-REMEMBERED_TAGS:],
        )
        self._folder.create(f"{folder}/_table.json", json.dumps(state._asdict()))
        self._folder.create(f"{folder}/_COMPLETE.{kind}-{tag}")
        logger.info("Completed %s %s/%s %s", kind, self.path, folder, tag)


def to_table_name(label: str) -> str:
    """Convert a label such as 'High Variance' to a snake_case table or column name."""
    return re.sub(r"\W+", "_", label.lower())


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table using the keys recorded in its metadata."""
    table = StoredTable(spark, path)
    table.keys = tuple(table.state().keys)
    return table.read()


@dataclass(frozen=True)
class JobOutput:
    """The root folder for a job's output tables."""

    spark: SparkSession
    path: str
    held_tables: dict[str, StoredTable] | None = field(default=None, compare=False)

    @classmethod
    def for_job(
        cls, spark: SparkSession, job: str, path: str | None = None
    ) -> JobOutput:
        """Return the output at ``path``, defaulting to a new run path in the cluster's shared folder."""
        return cls(spark, path or make_run_path(spark, job))

    def __truediv__(self, name: str) -> JobOutput:
        return JobOutput(self.spark, f"{self.path}/{name}")

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        time: str | None = None,
        keep_deleted: bool = False,
    ) -> StoredTable:
        """Return a handle to the table ``name``, which need not exist yet."""
        tables = {} if self.held_tables is None else self.held_tables
        if name not in tables:
            tables[name] = StoredTable(
                self.spark, f"{self.path}/{name}", keys, time, keep_deleted
            )
        return tables[name]

    def held_open(self) -> JobOutput:
        """Return a copy that caches table handles, so the folder's single writer lists each table only once."""
        return JobOutput(self.spark, self.path, {})

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the table ``name``."""
        return open_table(self.spark, f"{self.path}/{name}")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents and read them back from storage."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish several tables concurrently."""
        published = run_concurrently(
            self.spark,
            [partial(self.publish, name, rows) for name, rows in tables.items()],
        )
        return dict(zip(tables, published, strict=True))

    def resume(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table ``name``, building and publishing it first unless an earlier run committed it."""
        table = self.table(name)
        if not table.exists():
            return self.publish(name, build())
        logger.info("Reusing %s", table.path)
        return table.read()
