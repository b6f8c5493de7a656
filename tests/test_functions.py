"""Tests for column expressions: dates and times, rounding, metrics and CSV parsing."""

import csv
import datetime as dt
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, weekday
from pyspark.sql.types import FloatType, IntegerType

from hourtide.functions import clock, csv_text, geo, metrics
from hourtide.functions.numbers import whole_forecast


def evaluate_expression(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_week_keys_and_weekday_names_match_strftime_over_calendar_cycle(spark):
    dates = [dt.date(2000, 1, 1) + dt.timedelta(days) for days in range(28 * 366)]
    assert evaluate_expression(spark, clock.week_key, dates, "date") == [
        date.strftime("%Y-%U") for date in dates
    ]
    names = evaluate_expression(
        spark, lambda date: clock.weekday_name(weekday(date)), dates[:7], "date"
    )
    assert names == [date.strftime("%A") for date in dates[:7]]


def test_dst_gap_is_treated_as_regular_hour(spark):
    dst_gap = dt.datetime(2022, 3, 13, 2, 30)
    assert evaluate_expression(spark, clock.hour_start, [dst_gap], "timestamp_ntz") == [
        dt.datetime(2022, 3, 13, 2)
    ]
    since_noon = clock.hours_between(
        clock.timestamp_ntz_literal(dt.datetime(2022, 3, 12, 12)), "x"
    )
    assert evaluate_expression(
        spark,
        lambda _: since_noon,
        [dst_gap, dt.datetime(2022, 3, 13, 12)],
        "timestamp_ntz",
    ) == [14, 24]


def test_period_label_uses_first_matching_period(spark):
    day = dt.date(2020, 5, 5)
    periods = [
        clock.Period("day", day, day),
        clock.Period("year", dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
    ]
    dates = [day, dt.date(2020, 12, 31), dt.date(2021, 1, 1)]
    assert evaluate_expression(
        spark, lambda date: clock.period_label(date, periods), dates, "date"
    ) == ["day", "year", None]


def test_forecasts_round_half_to_even_and_preserve_sign(spark):
    values = [0.5, 1.5, 2.5, -1.5, 2.0**63, -(2.0**63), float("nan"), None]
    assert evaluate_expression(spark, whole_forecast, values, "double") == [
        0,
        2,
        2,
        -2,
        None,
        -(2**63),
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("metric", "history", "expected"),
    [
        (metrics.mean_absolute_error, [1], 1.5),
        (metrics.mean_error, [1], -1.5),
        (metrics.root_mean_squared_error, [1], 2.5**0.5),
        (metrics.scaled_error(2), [1, 2, 3, 4], 0.75),
        (metrics.scaled_error(2), [3, 3, 3, 3], None),
        (metrics.scaled_error(2), [1, 2], None),
        (metrics.blended_scaled_error({1: 0.2, 2: 0.8}), [1, 2, 3, 4], 0.9),
    ],
)
def test_metrics_match_hand_computed_values(spark, metric, history, expected):
    actual = evaluate_expression(
        spark,
        lambda col: metric(lit([5, 6]), lit([4, 4]), col),
        [history],
        "array<long>",
    )[0]
    assert actual == pytest.approx(expected)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab,"é \\', max_size=6), min_size=2, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate_expression(
            spark,
            lambda line: csv_text.field_texts(csv_text.split_line(line)),
            lines,
            "string",
        )
        == records
    )


def test_field_count_is_null_for_unterminated_quote(spark):
    lines = ["a,b", "a,", '"a,b', 'a,"b""', '"a""",b', 'a"b,c']
    counts = evaluate_expression(
        spark,
        lambda line: csv_text.field_count(csv_text.split_line(line)),
        lines,
        "string",
    )
    assert counts == [2, 2, None, None, 2, 2]


def test_parse_value_accepts_only_well_formed_numbers(spark):
    texts = ["+7", "007", "7.0", " 7", "7\n", "2147483648", "1e2", "NaN", "7f"]
    integers = evaluate_expression(
        spark, lambda text: csv_text.parse_value(text, IntegerType()), texts, "string"
    )
    floats = evaluate_expression(
        spark, lambda text: csv_text.parse_value(text, FloatType()), texts, "string"
    )
    assert integers == [7, 7, *[None] * 7]
    assert floats == [7, 7, 7, None, None, 2**31, 100, None, None]


def test_timestamps_must_be_valid_and_match_format_exactly(spark):
    texts = [
        "02/01/2022 12:00:00 AM",
        "02/01/2022 12:00:00 PM",
        "03/13/2022 02:00:00 AM",
    ]
    expected = [
        dt.datetime(2022, 2, 1),
        dt.datetime(2022, 2, 1, 12),
        dt.datetime(2022, 3, 13, 2),
    ]
    texts += [
        "02/29/2023 01:00:00 PM",
        "2/01/2022 01:00:00 PM",
        "02/01/2022 13:00:00 PM",
    ]
    assert evaluate_expression(spark, csv_text.parse_wall_clock, texts, "string") == [
        *expected,
        None,
        None,
        None,
    ]
    texts = ["01.02.2022 23"]
    day_first = evaluate_expression(
        spark,
        lambda text: csv_text.parse_wall_clock(text, "%d.%m.%Y %H"),
        texts,
        "string",
    )
    assert day_first == [dt.datetime(2022, 2, 1, 23)]


@pytest.mark.parametrize("time_format", ["%Y-%j", "%Y-%m", "%Y-%m-%d %I"])
def test_rejects_unsupported_time_formats(spark, time_format):
    with pytest.raises(ValueError, match="directive|needs"):
        csv_text.parse_wall_clock(lit(""), time_format)


def test_great_circle_distance_across_antimeridian(spark):
    longitudes = [179.5, -179.5, -0.5]
    origin = lit(0), lit(179.5)
    actual = evaluate_expression(
        spark,
        lambda lon: geo.great_circle_km(*origin, lit(0), lon),
        longitudes,
        "double",
    )
    assert actual == pytest.approx([0, 111.19492664, 20015.08679602])


@pytest.mark.parametrize(
    "time_format", ["%d-%b-%y %H:%M", "%B %d, %Y %I:%M:%S.%f %p", "%y%m%d"]
)
def test_timestamp_parsing_matches_strptime(spark, time_format):
    timestamps = [
        dt.datetime(1969, 5, 1),
        dt.datetime(2024, 2, 29, 13, 5, 59, 120000),
        dt.datetime(2068, 9, 30, 12),
    ]
    texts = [ts.strftime(time_format) for ts in timestamps]
    parsed = evaluate_expression(
        spark,
        lambda text: csv_text.parse_wall_clock(text, time_format),
        [*texts, "x", None],
        "string",
    )
    assert parsed == [
        *(dt.datetime.strptime(text, time_format) for text in texts),
        None,
        None,
    ]


def test_iso_timestamps_must_be_complete_valid_and_timezone_naive(spark):
    valid = ["2022-03-13T02:30:00", "2024-02-03 14:00:00.000001"]
    invalid = [
        "2023-02-29T00:00:00",
        "2024-02-03T14:00",
        "2024-02-03T14:00:00Z",
        "2024-02-03T14:00:00.1234567",
    ]
    parsed = evaluate_expression(
        spark,
        lambda text: csv_text.parse_wall_clock(text, csv_text.ISO_TIME_FORMAT),
        valid + invalid,
        "string",
    )
    assert parsed == [*map(dt.datetime.fromisoformat, valid), *[None] * len(invalid)]
