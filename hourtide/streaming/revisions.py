"""Streaming upsert of the latest revision of each data point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from hourtide.columns import TIME
from hourtide.operators.joins import with_merge_hint
from hourtide.operators.revisions import COUNT_COLUMNS, POINT_KEYS, PRECEDENCE_COLUMNS
from hourtide.session import checkpoint
from hourtide.sources.store import DELETED, StoredTable
from hourtide.streaming.job import StreamJob


class RevisionUpsert(StreamJob):
    """Maintains ``latest``: the latest revision and revision count of each data point that is not withdrawn.

    Withdrawn points are kept as tombstones, so an older revision that arrives late cannot restore them.
    The ``seen`` table tracks processed revisions to deduplicate redeliveries.
    """

    @property
    def table(self) -> StoredTable:
        return self.output.table("latest", POINT_KEYS, time=TIME, keep_deleted=True)

    def apply(self, batch: DataFrame, tag: str) -> None:
        latest_table = self.table
        seen_table = self.output.table("seen", PRECEDENCE_COLUMNS, time="published_at")
        if seen_table.has(tag):
            return
        deduplicated = checkpoint(batch.distinct())
        new_revisions = deduplicated.withColumnRenamed("withdrawn", DELETED)
        revision_keys = deduplicated.select(*PRECEDENCE_COLUMNS)
        if seen_table.exists():
            new_revisions = new_revisions.join(
                with_merge_hint(seen_table.lookup(revision_keys)),
                list(PRECEDENCE_COLUMNS),
                "left_anti",
            )
        candidates = new_revisions.withColumn("n_revisions", lit(1))
        if latest_table.exists():
            candidates = latest_table.lookup(
                deduplicated.select(*POINT_KEYS), include_deleted=True
            ).unionByName(candidates)

        latest_revision = max_by(
            struct("revision_id", "published_at", *COUNT_COLUMNS, DELETED),
            struct(*PRECEDENCE_COLUMNS),
        )
        merged = candidates.groupBy(*POINT_KEYS).agg(
            latest_revision.alias("winner"), F.sum("n_revisions").alias("n_revisions")
        )
        # Write order matters: if revisions were marked as seen first, a failure between the writes would lose them.
        latest_table.upsert(merged.select(*POINT_KEYS, "winner.*", "n_revisions"), tag)
        seen_table.upsert(revision_keys, tag)
