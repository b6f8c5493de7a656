"""Tests for the table store: versioning, upserts and recovery from interrupted writes."""

from pathlib import Path

import pytest

from hourtide.session import checkpoint
from hourtide.sources import store
from hourtide.sources.files import HadoopFolder
from hourtide.sources.store import JobOutput
from tests.support import at, get_physical_plan, rows


def make_changes_df(spark, *records):
    return spark.createDataFrame(records, "key string, value long, is_deleted boolean")


def test_rerun_replaces_content_without_modifying_previous_version(spark, output):
    first_version = output.publish("numbers", spark.range(2))
    output.publish("numbers", spark.range(5, 7))
    assert rows(output.read("numbers")) == [(5,), (6,)]
    assert rows(first_version) == [(0,), (1,)]
    assert [Path(folder).name for folder in output.table("numbers").superseded()] == [
        "table_version=1"
    ]


def test_failed_write_preserves_last_committed_version(spark, output):
    output.publish("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        output.publish(
            "numbers",
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert rows(output.read("numbers")) == [(0,), (1,)]
    assert rows(output.publish("numbers", spark.range(1))) == [(0,)]
    assert len(output.table("numbers").superseded()) == 2


def test_tagged_write_is_idempotent(spark, output):
    table = output.table("log")
    for tag in ("a", "b", "a"):
        table.append(spark.range(1), tag)
    assert table.read().count() == 2


@pytest.mark.parametrize("threshold", ["1m", "-1"])
def test_upserts_insert_update_and_delete_by_key(spark, output, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    table = output.table("values", ["key"])
    table.replace(
        spark.createDataFrame(
            [("a", 1), ("b", 2), (None, 3), ("z", 0)], "key string, value long"
        )
    )
    table.upsert(
        make_changes_df(
            spark, ("a", None, False), ("b", 2, True), (None, 4, False), ("c", 5, True)
        )
    )
    table.upsert(make_changes_df(spark, ("c", 6, False)))
    expected = [(None, 4), ("a", None), ("c", 6), ("z", 0)]
    assert rows(table.read()) == rows(output.read("values")) == expected
    lookup_keys = checkpoint(
        spark.createDataFrame([(None,), ("b",), ("x",)], "key string")
    )
    assert rows(table.lookup(lookup_keys)) == [(None, 4)]
    assert rows(table.lookup(lookup_keys, include_deleted=True)) == [
        (None, 4, False),
        ("b", 2, True),
    ]


@pytest.mark.parametrize("keep_deleted", [False, True])
def test_compaction_preserves_content_and_latest_tag(
    spark, output, monkeypatch, keep_deleted
):
    monkeypatch.setattr(store, "COMPACTION_INTERVAL", 3)
    table = output.table("values", ["key"], keep_deleted=keep_deleted)
    for batch_id, change in enumerate(
        [("a", 1, False), ("b", 2, False), ("a", 1, True)]
    ):
        table.upsert(make_changes_df(spark, change), f"batch-{batch_id}")
    assert (
        table.versions()[-1] == (4, "replace", "batch-2")
        and len(table.superseded()) == 3
    )
    assert rows(table.read()) == [("b", 2)]
    lookup_keys = checkpoint(spark.createDataFrame([("a",)], "key string"))
    assert table.lookup(lookup_keys, include_deleted=True).count() == keep_deleted


def test_lookup_prunes_month_partitions(spark, output):
    table = output.table("hours", ["time"], time="time")
    hours = spark.createDataFrame(
        [(at(24 * day), day) for day in (0, 40, 80)], "time timestamp_ntz, day int"
    )
    table.replace(hours)
    result = table.lookup(checkpoint(hours.filter("day = 40").select("time")))
    assert (
        "table_month"
        in get_physical_plan(result).partition("PartitionFilters")[2].partition("]")[0]
    )
    assert rows(result) == [(at(24 * 40), 40)]


def test_many_small_upserts_keep_folders_listings_and_shuffles_bounded(
    spark, output, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(store, "COMPACTION_INTERVAL", 4)
    base = spark.range(40_000).selectExpr(
        "id", "date_add(DATE'2023-01-01', int(id % 59)) AS date", "rand(1) AS value"
    )
    output.table("days", ["id", "date"], time="date").replace(base)

    cached_output = output.held_open()
    patterns = []
    glob = HadoopFolder.glob
    monkeypatch.setattr(
        HadoopFolder,
        "glob",
        lambda folder, pattern: patterns.append(pattern) or glob(folder, pattern),
    )
    for day in range(40, 52):
        table = cached_output.table("days", ["id", "date"], time="date")
        table.upsert(
            base.filter(f"id = {day}").selectExpr(
                "id", "date", "-1D AS value", "id % 2 = 0 AS is_deleted"
            )
        )
        assert len(table.state().parts) <= 4
    assert sum(pattern.startswith("table_version=*") for pattern in patterns) == 1
    assert [part.number for part in table.state().parts[:2]] == [1, 1]

    current = table.read()
    assert current.count() == 40_000 - 6 and rows(
        current.filter("value < 0"), "id"
    ) == [(n,) for n in range(41, 52, 2)]
    unchanged_plan, merge_plan = get_physical_plan(current).split("Window")
    assert (
        unchanged_plan.count("FileScan") == merge_plan.count("FileScan") == 1
        and "Exchange" not in unchanged_plan
    )


def test_unchanged_rows_are_not_shuffled_when_changes_exceed_broadcast_threshold(
    spark, output, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    table = output.table("values", ["key"])
    base = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    table.replace(base)
    table.upsert(
        base.filter("value < 500").selectExpr(
            "key", "-1L AS value", "value % 2 = 1 AS is_deleted"
        )
    )
    current = table.read()
    updated = base.filter("value < 500 AND value % 2 = 0").selectExpr("key", "-1L")
    assert rows(current) == rows(base.filter("value >= 500").union(updated))
    unchanged_plan = get_physical_plan(current).partition("Window")[0]
    assert (
        "FileScan" in unchanged_plan
        and "Exchange hashpartitioning" not in unchanged_plan
    )


def test_appends_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(store, "COMPACTION_INTERVAL", 3)
    table = output.table("log")
    for batch_id in [*range(6), 0]:
        table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert len(table.state().parts) < 3 and rows(table.read()) == [
        (batch_id,) for batch_id in range(6)
    ]


def test_empty_table_preserves_schema(spark, output):
    table = output.table("hours", ["time"], time="time")
    table.upsert(spark.createDataFrame([], "time timestamp_ntz, day int"))
    assert table.read().dtypes == [("time", "timestamp_ntz"), ("day", "int")]


def test_only_changed_rows_are_upserted(spark, output):
    table = output.table("values", ["key"])
    for value in (1, 1, 2):
        table.upsert_changes(
            make_changes_df(spark, ("a", value, False), ("b", None, False)).drop(
                "is_deleted"
            )
        )
    assert len(table.versions()) == 2
    assert spark.read.parquet(f"{table.path}/table_version=2").count() == 1


def test_resume_skips_completed_stage(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path / "odd name"))
    output.resume("stage", lambda: spark.range(3))
    assert output.resume("stage", lambda: pytest.fail("built twice")).count() == 3


def test_reading_table_without_committed_version_raises(output):
    with pytest.raises(FileNotFoundError, match="No complete table"):
        output.read("absent")
