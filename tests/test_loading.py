"""Tests for CSV ingestion, enrichment and tiering. The malformed records are synthetic test data."""

import datetime as dt

import pytest

from hourtide import cli
from hourtide.columns import MissingColumnsError, ColumnRoles
from hourtide.operators.rollups import enrich_facts, station_days, station_hours
from hourtide.plans.loading import ingest_exports, load_and_tier, replay_quarantine
from hourtide.queries import loading
from hourtide.sources.exports import (
    RIDERSHIP_EXPORT,
    ExportFormat,
    read_exports,
    read_lines,
)
from hourtide.sources.inference import infer_column_types
from tests.support import (
    at,
    facts,
    get_physical_plan,
    recording_plans,
    rows,
    stopping_before,
)

HEADER = "transit_timestamp,station_complex_id,fare_class_category,ridership"
NOON = "02/01/2024 12:00:00 PM"


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    (export_dir / "older").mkdir(parents=True)
    (export_dir / "a.csv").write_text(
        f"{HEADER}\n{NOON},06,Full,1\n\n{NOON},6,Full,n/a\n{HEADER}\n{NOON},6,,2"
    )
    reordered_csv = "\ufeffridership,note,fare_class_category,station_complex_id,transit_timestamp\r\n"
    reordered_csv += f'3,0.5,"A,B",7,{NOON}\r\n'
    (export_dir / "older" / "b.csv").write_text(
        reordered_csv, encoding="utf-8", newline=""
    )
    (export_dir / "c.csv").write_text(
        f"transit_timestamp,station_complex_id\n{NOON},ridership\n"
    )
    return str(export_dir)


def test_ingest_maps_columns_by_header_and_quarantines_bad_lines_idempotently(
    exports, output
):
    for _ in range(2):
        loaded_df = ingest_exports(exports, output)
    columns = (
        "line_no",
        "station_complex_id",
        "fare_class_category",
        "ridership",
        "borough",
    )
    assert rows(loaded_df, *columns) == [
        (2, "06", "Full", 1, None),
        (2, "7", "A,B", 3, None),
        (6, "6", None, 2, None),
    ]
    quarantined = rows(output.read("quarantine"), "line_no", "reason")
    assert quarantined == [(2, "file_refused"), (4, "bad_number"), (5, "bad_timestamp")]
    rejected_file = output.read("files").filter("NOT accepted").first()
    assert (
        rejected_file.path.endswith("c.csv")
        and rejected_file.missing_columns == "fare_class_category,ridership"
    )


def test_strict_ingest_reports_missing_columns_and_writes_nothing(exports, output):
    with pytest.raises(MissingColumnsError, match="fare_class_category,ridership"):
        ingest_exports(exports, output, strict=True)
    assert not output.table("rows").exists()


def test_missing_path_raises_file_not_found(tmp_path, output):
    with pytest.raises(FileNotFoundError, match="no exports at"):
        ingest_exports(str(tmp_path / "absent"), output)


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "big.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 2001))
    )
    lines_df = read_lines(spark, str(tmp_path / "big.csv"))
    assert lines_df.rdd.getNumPartitions() > 10
    assert rows(lines_df, "line_no", "line") == [
        (line_no, str(line_no)) for line_no in range(1, 2001)
    ]


def test_custom_column_names_and_time_formats_load_end_to_end(tmp_path, output):
    lines = [
        f"2024-02-01 {hour:02}:00,{stop},Full,{stop},7"
        for stop in range(1, 6)
        for hour in (8, 23)
    ]
    (tmp_path / "own.csv").write_text(
        "\n".join(["at,stop,ticket,riders,Zip Code", *lines])
    )
    roles = ColumnRoles(time="at", measure="riders", station="stop", fare="ticket")
    schema = (
        "at timestamp_ntz, stop string, ticket string, riders bigint, `Zip Code` int"
    )
    loaded_df = load_and_tier(
        str(tmp_path / "own.csv"), output, ExportFormat(schema, "%Y-%m-%d %H:%M", roles)
    )
    row = loaded_df.filter("stop = '5' AND hour = 23").first()
    assert (row["at"], row["Zip Code"], row.weekday_name) == (
        dt.datetime(2024, 2, 1, 23),
        7,
        "Thursday",
    )
    assert (row.daily_ridership, row.quant_group, row.quant_lo, row.quant_hi) == (
        10,
        "(75, 100]",
        8,
        10,
    )


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    lines = [
        "a,b,c,d,e,f",
        f"007,1,{NOON},1,,1",
        f"-1,2.5,{NOON},{NOON},,{10**19}",
        "too,short",
    ]
    (tmp_path / "file.csv").write_text("\n".join(lines))
    inferred_df = infer_column_types(read_exports(spark, str(tmp_path / "file.csv")))
    types = [
        data_type for _, data_type in rows(inferred_df, "position", "inferred_type")
    ]
    assert types == ["integer", "decimal", "timestamp", "text", "empty", "decimal"]


def test_schema_inference_preserves_all_columns_and_values(exports, output):
    loaded_df = ingest_exports(exports, output, infer=True)
    expected = [
        ("06", "1", None),
        ("6", "2", None),
        ("6", "n/a", None),
        ("7", "3", 0.5),
    ]
    assert rows(loaded_df, "station_complex_id", "ridership", "note") == expected


def test_schema_inference_preserves_case_variant_columns_and_detects_iso_timestamps(
    tmp_path, output
):
    (export_dir := tmp_path / "exports").mkdir()
    for i, name in enumerate(["borough", "borough", "Borough"]):
        (export_dir / f"{i}.csv").write_text(
            f"{HEADER},{name},line\n2023-01-02T0{i}:00:00,6,Full,1,B{i},A"
        )
    loaded_df = ingest_exports(str(export_dir), output, infer=True)
    expected = [
        (at(0), "B0", None, "A"),
        (at(1), "B1", None, "A"),
        (at(2), None, "B2", "A"),
    ]
    assert (
        rows(loaded_df, "transit_timestamp", "borough", "Borough_2", "line") == expected
    )


def test_rejects_empty_file_and_quarantines_numeric_overflow(tmp_path, output):
    (export_dir := tmp_path / "new exports").mkdir()
    (export_dir / "a b.csv").write_text(
        f"{HEADER},latitude\n{NOON},6,Full,1,1e99\n{NOON},6,Full,1,1e1\n"
    )
    (export_dir / "failed.csv").touch()
    assert rows(ingest_exports(str(export_dir), output), "latitude") == [(10,)]
    assert rows(output.read("quarantine"), "line_no", "reason") == [(2, "bad_number")]
    assert rows(output.read("files"), "n_records", "accepted") == [
        (0, False),
        (2, True),
    ]
    with pytest.raises(MissingColumnsError, match="failed.csv"):
        ingest_exports(str(export_dir), output, strict=True)


def test_ingest_counts_lines_without_sort_and_parses_without_shuffle(
    spark, exports, output
):
    with recording_plans() as plans:
        ingest_exports(exports, output)
    count_plan, parse_plan = (
        plan for plan in plans[spark] if "monotonically_increasing_id" in plan
    )
    assert "ObjectHashAggregate" in count_plan and "Sort" not in count_plan
    assert "bad_number" in parse_plan and "Exchange hashpartitioning" not in parse_plan


def test_replay_recovers_alternate_formats_and_headers_exactly_once_after_interruption(
    tmp_path, output
):
    (export_dir := tmp_path / "exports").mkdir()
    timestamps = [
        NOON,
        "2023-01-02 01:00:00.5",
        "2023-01-02T01:00:00Z",
        "02-Jan-23 02:00",
    ]
    (export_dir / "a.csv").write_text(
        "\n".join([HEADER, *(f"{ts},6,Full,{n}" for n, ts in enumerate(timestamps))])
    )
    (export_dir / "b.csv").write_text(
        f"{HEADER.upper()},BOROUGH\n{NOON},6,Full,4,North\n{NOON},,Full,5,North"
    )
    (export_dir / "c.csv").write_text(
        f"{HEADER.replace('ridership', 'riders')}\n{NOON},6,Full,6"
    )
    ingest_exports(str(export_dir), output, RIDERSHIP_EXPORT)
    with stopping_before("quarantine"):
        replay_quarantine(output)
    assert rows(replay_quarantine(output), "first_reason", "reason", "ridership") == [
        ("bad_timestamp", None, 1),
        ("bad_timestamp", "bad_timestamp", None),
        ("bad_timestamp", "bad_timestamp", None),
        ("file_refused", None, 4),
        ("file_refused", "file_refused", None),
        ("file_refused", "no_station", None),
    ]
    cli.main(
        [
            "replay",
            output.path,
            "--time-format",
            "%d-%b-%y %H:%M",
            "--also",
            "ridership=riders",
        ]
    )
    assert rows(output.read("rows"), "ridership", "borough") == [
        (n, None) for n in (0, 1, 3, 4, 6)
    ]
    assert rows(output.read("quarantine"), "reason") == [
        ("bad_timestamp",),
        ("no_station",),
    ]


def test_replay_query_retries_exactly_the_rejected_lines(spark, sample_dir):
    retried_df = loading.replay_quarantine(spark, sample_dir)
    rejects = rows(
        loading.export_rejects(spark, sample_dir), "file_id", "line_no", "reason"
    )
    assert rows(retried_df, "file_id", "line_no", "first_reason") == rejects
    assert all(
        (row.reason is None) == (row.transit_timestamp is not None)
        for row in retried_df.collect()
    )


def test_cli_loads_custom_column_roles_with_inferred_schema(spark, tmp_path, output):
    (tmp_path / "own.csv").write_text(
        "\n".join(["at,stop,ticket,n", *(f"{NOON},0{n},Full,{n}" for n in range(1, 6))])
    )
    role_args = "--time-column at --station-column stop --fare-column ticket --measure-column n".split()
    cli.main(["load", str(tmp_path / "own.csv"), output.path, "--infer", *role_args])
    assert rows(output.read("facts"), "stop", "daily_ridership")[-1] == ("05", 5)


def test_enrich_facts_requires_all_four_role_columns(spark):
    with pytest.raises(MissingColumnsError, match="ticket"):
        enrich_facts(facts(spark, ("1", 0, 1)), ColumnRoles(fare="ticket"))


def test_enrich_facts_computes_daily_totals_without_shuffling_by_fare_class(
    spark, no_broadcasts
):
    fares = [("a", 1), ("a", 2), ("A", 4), ("", 8), (None, 16), ("b", None)]
    enriched_df = enrich_facts(
        facts(
            spark,
            *[
                ("1", 0, riders, {"fare_class_category": fare})
                for fare, riders in fares
            ],
        )
    )
    shuffles = [
        line
        for line in get_physical_plan(enriched_df).splitlines()
        if "Exchange" in line
    ]
    assert shuffles and not any("fare_class_category" in line for line in shuffles)
    totals = rows(
        enriched_df, "row_id", "daily_ridership", "daily_ridership_fare_class"
    )
    assert totals == [
        (row_id, 31, fare_total)
        for row_id, fare_total in enumerate([3, 3, 4, 8, None, 0])
    ]


def test_first_and_last_follow_file_order_and_skip_nulls(spark):
    facts_df = facts(
        spark,
        *[
            ("1", 0.9 - n / 10, None, {"borough": borough})
            for n, borough in enumerate([None, "z", "a", None])
        ],
    )
    extra_aggregates = {
        name: ("borough", name) for name in ("first", "last", "min", "nunique")
    }
    assert rows(station_hours(facts_df, extra_aggregates)) == [
        ("1", at(0), 0, "z", "a", "a", 2)
    ]


@pytest.mark.parametrize(
    "extra", [("borough", None), (None, "first"), "first", ("borough", "mode")]
)
def test_extra_aggregate_requires_column_and_supported_function(spark, extra):
    with pytest.raises(ValueError, match="aggregate"):
        station_hours(facts(spark, ("1", 0, 1)), {"extra": extra})


def make_days_with_means(spark, days_by_mean):
    return station_days(
        facts(
            spark,
            *[
                (str(mean), 24 * day, mean)
                for mean, n in days_by_mean
                for day in range(n)
            ],
        )
    )
