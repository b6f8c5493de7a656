"""Test queries on small inputs against results calculated by hand, independently of the reference SQL."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourtide.queries import catalog
from hourtide.sources.tables import SCHEMAS
from tests.support import at, make_fact_rows, rows

SUBWAY = {"transit_mode": "subway", "borough": "North", "station_complex": "Mill"}


def day(offset):
    return at(24 * offset).date()


@pytest.fixture
def query(spark, tmp_path):
    """Run a query by name over tables given as lists of tuples or dicts."""

    def run_query(name, **tables):
        for table, records in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
            row_dicts = [
                (
                    row
                    if isinstance(row, dict)
                    else dict(zip(schema.names, row, strict=False))
                )
                for row in records
            ]
            pq.write_table(
                pa.Table.from_pylist(row_dicts, schema), tmp_path / f"{table}.parquet"
            )
        return catalog()[name](spark, str(tmp_path))

    return run_query


def test_gap_detection(query):
    # Station 6 is missing 11:00 and 16:00; 06 is missing 10:00, 11:00 and 15:00. Other modes add no hours or dates.
    missing = {"6": (11, 16), "06": (10, 11, 15)}
    observed = [
        (station, hour, None)
        for station, gaps in missing.items()
        for hour in range(24)
        if hour not in gaps
    ]
    other_mode = {"transit_mode": "SUBWAY", "borough": None, "station_complex": "Old"}
    other_mode_rows = [("6", hour, 5, other_mode) for hour in (11, 30)]
    closures = [
        (1, "06", at(10.9), at(11)),
        (2, "06", at(10.5), at(11)),
        (3, "06", at(16), at(15)),
        (4, "6", at(12)),
    ]
    tables = {
        "hourly_ridership": make_fact_rows(*observed, *other_mode_rows, **SUBWAY),
        "station_closures": closures,
    }
    gaps = [
        (station, day(0), hour) for station in ("06", "6") for hour in missing[station]
    ]
    assert rows(query("missing_hours", **tables)) == gaps
    assert rows(query("missing_by_hour")) == [(10, 1), (11, 2), (15, 1), (16, 1)]
    assert rows(query("midday_gaps")) == [
        ("06", "North", "Mill", 2),
        ("6", None, "Old", 1),
        ("6", "North", "Mill", 1),
    ]
    assert rows(query("unexplained_gaps")) == [("06", 3, 1, 2), ("6", 2, 1, 1)]


def test_closure_sample_weights(query):
    closures = [(1, "1", at(0.25), at(0.75))] * 2 + [
        (2, "1", at(0.5), at(1)),
        (3, "1", at(2.5)),
        (4, "2", at(0)),
    ]
    weights = query(
        "closure_sample_weights",
        hourly_ridership=make_fact_rows(("1", 0, 4), ("1", 3, 6)),
        study_windows=[("P", day(0), day(1), 0)],
        station_closures=closures,
    )
    expected = [
        (at(0), 4, 2, 0.25),
        (at(1), 0, 0, 1),
        (at(2), 0, 1, 0.5),
        (at(3), 6, 1, 0),
    ]
    assert (
        rows(weights, "transit_timestamp", "ridership", "n_closures", "sample_weight")
        == expected
    )


def test_weather_ridership(query):
    readings = [
        (1, "North", at(1), 5.0, 0.0),
        (2, "North", at(1), None, 2.0),
        (3, "north", at(5), 9.0, 9.0),
    ]
    facts = make_fact_rows(
        ("1", 0.9, 1),
        ("1", 1, 2),
        ("1", 4.5, 3),
        ("1", 4, 3),
        ("1", 5, None),
        borough="North",
    )
    assert [
        row[2:]
        for row in rows(
            query(
                "weather_ridership", hourly_ridership=facts, weather_readings=readings
            )
        )
    ] == [
        (at(0), 1, None, None, None),
        (at(1), 2, 2, None, 2),
        (at(4), 6, 2, None, 2),
        (at(5), 0, None, None, None),
    ]


def test_fare_price_demand(query):
    prices = [
        (1, "Full", day(1), 250),
        (2, "Full", day(1), 275),
        (3, "Full", day(4), 300),
    ]
    facts = make_fact_rows(
        ("1", 0, 1),
        ("1", 72, 2),
        ("2", 73, 3),
        ("1", 96, 4),
        fare_class_category="Full",
    )
    expected = [
        ("Full", day(0), 1, None, None),
        ("Full", day(3), 5, 275, 2),
        ("Full", day(4), 4, 300, 0),
    ]
    assert (
        rows(query("fare_price_demand", hourly_ridership=facts, fare_prices=prices))
        == expected
    )


def test_extreme_and_outlier_days(query):
    # The five Mondays have Q1 = 10 and Q3 = 12, giving IQR bounds of 7 and 15. Tuesday ties with the lowest Monday.
    mondays = [
        ("1", 168 * week, ridership)
        for week, ridership in enumerate([10, 7, 11, 12, 15])
    ]
    facts = make_fact_rows(
        *mondays, ("1", 168 * 4, 1, {"borough": "South"}), ("1", 24, 7), borough="North"
    )
    assert rows(query("extreme_days", hourly_ridership=facts)) == [
        ("Feb 23", "North", 7, 16, day(1), day(28), "Tuesday", "Monday"),
        ("Feb 23", "South", 16, 16, day(28), day(28), "Monday", "Monday"),
    ]
    assert rows(query("outlier_days")) == [("1", day(28), "Feb 23", 16, 10, 12, "high")]


def test_station_rankings(query):
    # The data covers Sunday, Monday and Tuesday of two weeks. Park has contrasts of -0.5 and 0.5 and weekday shares
    # of 0.25, 0.75, 0.5 and 0.5. Office has a contrast of 0.6 in both weeks and weekday shares of 0.5.
    ridership_by_station = {"Park": (12, 1, 3, 2, 3, 3), "Office": (1, 2, 2, 2, 4, 4)}
    records = [
        (station, 24 * day_offset, count, {"station_complex": station})
        for station, counts in ridership_by_station.items()
        for day_offset, count in zip((6, 7, 8, 13, 14, 15), counts, strict=True)
    ]
    facts = make_fact_rows(
        *records,
        ("Park", 24 * 7, 0, {"station_complex": "Park", "borough": None}),
        borough="N",
    )
    leisure = query("top_leisure", hourly_ridership=facts)
    assert rows(leisure) == [
        ("Office", "N", 2, 0.6),
        ("Park", None, 1, 0),
        ("Park", "N", 1, 0),
    ]
    shares = (1, 0.4375, 0.5625, 0.125)
    expected = [
        ("Office", "N", 2, 0.5, 0.5, 0),
        ("Park", None, *shares),
        ("Park", "N", *shares),
    ]
    assert rows(query("top_volatile_weekdays")) == expected
    contrasts = (-0.25, 0.25, 0.5)
    expected = [
        (1, "Park", "N", *contrasts),
        (2, "Park", None, *contrasts),
        (3, "Office", "N", 0.6, 0.6, 0),
    ]
    assert rows(query("top_weekend_fluctuation")) == expected


def test_forecast_features(query):
    features = query(
        "forecast_features",
        hourly_ridership=make_fact_rows(("1", 0, 336), ("1", 24, 168), ("1", 168, 1)),
        study_windows=[("P", day(0), day(7), 0)],
        holidays=[(day(22), "Founding"), (day(22), "Harvest"), (day(-1), "New Year")],
    )
    actual = [row[3:] for row in rows(features)]
    assert actual[23:26] == [
        (0, 0, 0, 23, None, None, None),
        (168, 0, 1, 0, 21, 14, None),
        (0, 0, 1, 1, 21, 7, None),
    ]
    assert actual[168:] == [(1, 1, 0, 0, 15, 0, 3)]


def test_errors_by_day_type(query):
    # Training covers Wednesday and Thursday. Their 24 same-hour absolute differences sum to 48, so the scale is 2.
    earlier = dt.datetime(2022, 1, 1)
    later = dt.datetime(2022, 1, 2)
    forecasts = [
        (later, 104, 12.5),
        (earlier, 104, 99.0),
        (earlier, 128, 7.5),
        (later, 128, None),
        (earlier, 152, 1.0),
    ]
    errors = query(
        "errors_by_day_type",
        hourly_ridership=make_fact_rows(("1", 48, 48), ("1", 104, 10), ("1", 152, 5)),
        study_windows=[("P", day(2), day(6), 2)],
        issued_forecasts=[
            (n, "m", "1", time, at(hour), value)
            for n, (time, hour, value) in enumerate(forecasts)
        ],
    )
    assert rows(errors) == [
        ("m", "P", 0, 8, 1, 2, 2, 1, 1),
        ("m", "P", 1, 8, 2, 6, 2, 1, 3),
    ]
