"""Synthetic test data for a small transit network, covering the edge cases that the table schemas allow."""

import datetime as dt
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hourtide.sources.tables import SCHEMAS

NAN, HOUR = float("nan"), dt.timedelta(hours=1)
time = dt.datetime.fromisoformat
date = dt.date.fromisoformat

# (start, hours) ranges with data: across a DST transition, across a year boundary, and outside all report periods.
TIME_RANGES = [
    (time("2022-03-03 13:00"), 290),
    (time("2022-12-24 13:00"), 400),
    (time("2023-01-22 20:00"), 40),
]
TIME_RANGES += [(time("2023-01-29 22:00"), 6), (time("2023-06-01 00:00"), 30)]

# Station ID -> (name, borough, mode, riders per row, fraction of hours with data, coordinates).
STATIONS = {
    "1": ("Hub", "North", "subway", 400, 1.0, (30.2, -44.7)),
    "6": ("Twin", "North", "subway", 60, 0.95, (30.25, -44.75)),
    "06": ("Twin", "total", "subway", 25, 0.9, (30.25, -44.75)),
    "T4": ('Île "Quay", East', "Île", "tram", 90, 0.7, (30.3, -44.6)),
    " 7": ("SPARSE ", "north", "subway", 2, 0.04, (10.0, 179.99)),
    "8": ("Constant", "South", "subway", 5, 1.0, (89.9, 0.0)),
    "9": ("Zero", "South", "subway", 0, 1.0, (NAN, 5.0)),
    "10": ("Shuts early", "South", "railway", 150, 0.9, (95.0, 5.0)),
    "11": ("Opens late", None, "subway", 200, 0.9, (-30.0, 135.0)),
    "12": (None, "North", "subway", 12, 0.8, (30.21, -44.71)),
}

WINDOWS = [
    ("Mar 22", date("2022-03-01"), date("2022-03-14"), 1),
    ("Feb 23", date("2022-12-24"), date("2023-01-08"), 3),
    ("Jan 24", date("2022-12-30"), date("2023-01-09"), 0),
    ("reversed", date("2023-01-05"), date("2022-12-25"), 2),
    ("all test", date("2023-01-22"), date("2023-01-23"), 14),
    ("no test", date("2023-06-01"), date("2023-06-03"), -5),
]


def _make_ridership(rng):
    def maybe_null(value, null_rate=0.03):
        return None if rng.random() < null_rate else value

    rows = []
    for station, (
        name,
        borough,
        mode,
        base_riders,
        coverage,
        (latitude, longitude),
    ) in STATIONS.items():
        is_constant = station in ("8", "9")
        for start, n_hours in TIME_RANGES:
            hours = {"10": range(min(n_hours, 100)), "11": range(250, n_hours)}.get(
                station, range(n_hours)
            )
            for timestamp in (
                start + hour * HOUR for hour in hours if rng.random() < coverage
            ):
                demand_factor = (3 if timestamp.hour in (8, 17) else 1) * (
                    0.6 if timestamp.weekday() > 4 else 1
                )
                for _ in range(5 if station == "1" else 1):
                    riders = (
                        base_riders
                        if is_constant
                        else maybe_null(
                            int(
                                rng.gauss(
                                    base_riders * demand_factor, 2 + base_riders / 5
                                )
                            )
                        )
                    )
                    rows.append(
                        [
                            timestamp
                            + dt.timedelta(
                                seconds=rng.choice([0] * 9 + [1800, 3599.999999])
                            ),
                            maybe_null(rng.choice([mode] * 30 + [mode.upper()])),
                            station,
                            maybe_null(
                                "Renamed"
                                if station == "T4" and timestamp.year > 2022
                                else name
                            ),
                            maybe_null(
                                "South"
                                if station == "6" and rng.random() < 0.2
                                else borough
                            ),
                            maybe_null(rng.choice(["card", "phone"])),
                            maybe_null(rng.choice(["Full", "full", "Pass", ""])),
                            riders,
                            maybe_null(rng.randrange(5), 0.3),
                            maybe_null(latitude),
                            longitude,
                            rng.choice([1.0, NAN, None]),
                            maybe_null(4),
                            0,
                            "",
                        ]
                    )
    rows += rng.sample([row for row in rows if row[2] == "6"], 40)
    rows.sort(
        key=lambda row: row[0]
        + (rng.randrange(9000) * HOUR if rng.random() < 0.05 else 0 * HOUR)
    )
    return [(3 * index - 50, *row) for index, row in enumerate(rows)]


def _make_export_lines(rng):
    header = "transit_timestamp,station_complex_id,station_complex,fare_class_category,ridership,latitude,zip_codes"
    valid_lines = [
        f'02/0{day}/2024 {hour:02}:00:00 {meridiem}M,{station},"Quay, ""East""",{fare},{base_riders * day + hour},30.25,7'
        for station, (_, _, _, base_riders, _, _) in STATIONS.items()
        for day, hour, meridiem, fare in [
            (1, 12, "A", "Full"),
            (1, 12, "P", "Full"),
            (1, 1, "P", ""),
            (2, 11, "P", "Pass"),
        ]
    ]
    # Deliberately malformed synthetic lines, mixed with unusual but valid ones.
    timestamps = [
        "03/13/2022 02:30:00 AM",
        "02/29/2024 01:00:00 PM",
        "02/30/2024 01:00:00 PM",
        "02/29/1500 01:00:00 PM",
        "",
    ]
    timestamps += [
        "02/01/2024 13:00:00 PM",
        "02/01/2024 00:00:00 AM",
        "2/1/2024 01:00:00 PM",
        "02/01/2024 01:00:60 PM",
    ]
    timestamps += [
        "02/01/2024 01:00:00 pm",
        " 02/01/2024 01:00:00 PM",
        "2024-02-01T13:00:00",
        '"02/01/2024 01:00:00 PM"',
    ]
    edge_case_lines = [f"{timestamp},6,x,Full,1,1,1" for timestamp in timestamps]
    suffixes = [
        "6,x,Full,+5,.5,-007",
        "6,x,Full,,,",
        '"6","","","1","1e2","2"',
        "6,x,Full,1,5.,2147483647",
    ]
    suffixes += [",x,Full,1,1,1", "6,x,Full,n/a,1,1", "6,x,Full,\u0661,1,1"]
    suffixes += [
        '"",x,Full,1,1,1',
        "6,x,Full,1.0,1,1",
        "6,x,Full, 1,1,1",
        "6,x,Full,1,NaN,1",
        "6,x,Full,1,1f,1",
    ]
    suffixes += [
        "6,x,Full,1,1,2147483648",
        "6,x,Full,9223372036854775808,1,1",
        '6,x,Full,"1,204",1,1',
    ]
    suffixes += [
        '6,"open,Full,1,1,1',
        '6,x,Full,1,1,"1',
        '6,5" pipe,Full,1,1,1',
        "6,x,Full,1,1",
        "6,x,Full,1,1,1,",
    ]
    suffixes += [
        '6,"' + 'long"", ' * 5000 + '",Full,1,1,1',
        "6,back\\slash\u2028,Full,1,1,1",
        '6,"""",Full,1,1,1',
    ]
    edge_case_lines += [f"02/03/2024 09:00:00 AM,{suffix}" for suffix in suffixes] + [
        "",
        " ",
        ",,,,,,",
        header,
        "Error: timed out",
    ]
    files = {
        1: [header, *valid_lines[:25], *edge_case_lines, valid_lines[0]],
        2: [",".join(f'"{name}"' for name in header.split(",")), *valid_lines[20:]],
        3: [
            "ridership,ridership,fare_class_category,station_complex_id,transit_timestamp",
            f"7,x,Full,1,{timestamps[1]}",
        ],
        4: [header.replace("ridership", "Ridership"), valid_lines[0], "ridership"],
        5: ["", header, valid_lines[1]],
        -6: [header],
        8: [
            f"{header},counties,note",
            f"{valid_lines[2]},1,",
            f"{valid_lines[3]},99999999999999999999,",
        ],
    }
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rows += [(7, 3, valid_lines[2]), (2, 90, valid_lines[5])]
    return rng.sample(rows, len(rows))


def _make_revisions(rng, facts):
    point_keys = [(row[3], row[1], row[6], row[7]) for row in rng.sample(facts, 150)]
    point_keys += [
        ("new", time("2022-03-13 02:00"), None, None),
        ("6", time("2021-01-01 05:00"), "card", "Full"),
    ] * 3
    publish_times = [time("2023-07-01 06:00") + 240 * step * HOUR for step in range(8)]
    rows = [
        (
            rng.choice(publish_times),
            *point_key,
            *rng.choices([None, 0, 77], k=2),
            rng.random() < 0.3,
        )
        for point_key in rng.choices(point_keys, k=400)
    ]
    rows += [
        (publish_times[-1] + HOUR, row[3], row[1], row[6], row[7], 1, 1, True)
        for row in facts
        if row[3] == " 7"
    ][:12]
    rows = [
        (revision_id, *row)
        for revision_id, row in enumerate(rng.sample(rows, len(rows)))
    ]
    return rows + rng.sample(rows, 40)


def _make_forecasts(rng):
    target_times = [
        time(day) + hour * HOUR
        for day in ("2022-03-12", "2023-01-04", "2023-01-07")
        for hour in range(80)
    ]
    target_times += [
        time("2023-01-23 05:00"),
        time("2023-01-06 05:30"),
        time("2022-03-13 02:00"),
    ] * 10
    forecast_values = [None, NAN, float("inf"), -3.5, 0.5, 1.5, 2.5, 60.2, 400.0, 5.0]
    rows = [
        (
            forecast_id,
            rng.choice(["production", "candidate"] * 5 + ["Production"]),
            rng.choice(["1", "6", "06", "8", "10", "11", "unknown"]),
            time("2022-01-01") + rng.randrange(2) * HOUR,
            rng.choice(target_times),
            rng.choice(forecast_values),
        )
        for forecast_id in range(4000)
    ]
    return rows + rng.sample(rows, 100)


def _make_requests():
    start = date("2022-12-26")
    end = date("2023-01-02")
    return [
        (1, ["6", "06", "6"], start, end, 2, None, None),
        (2, [" 7", "T4"], start, end, 1, False, [3, None, 0, -2, 3, 25, 1000]),
        (3, ["6", "7", None, None], start, end, 2, True, [1]),
        (4, ["nowhere"], end, start, 0, True, [1]),
        (5, [], start, end, None, True, [1]),
        (6, ["1", "11"], start, end, 7, True, None),
        (7, ["10", "8"], date("1900-01-01"), date("2022-03-14"), 0, True, None),
        (8, ["12"], date("2022-03-10"), date("2023-06-01"), 3, True, []),
        (9, ["1"], date("2030-01-01"), date("2030-03-01"), None, True, [1]),
        (10, ["T4", "10"], start, start, -1, None, [24, 1]),
    ]


def _make_closures(rng):
    rows = []
    for station in rng.choices(["1", "1", "6", " 7", "11", "unknown"], k=120):
        start = rng.choice(TIME_RANGES[:2])[0] + dt.timedelta(
            minutes=rng.randrange(0, 18_000, 5)
        )
        rows.append(
            (
                station,
                start,
                start
                + dt.timedelta(minutes=rng.choice([-30, 0, 5, 20, 45, 60, 200, 900])),
            )
        )
    noon = time("2023-01-03 12:00")
    minute = dt.timedelta(minutes=1)
    rows += [
        ("06", noon + a * minute, noon + b * minute)
        for a, b in [(5, 40), (10, 15), (30, 45), (50, 50.0001)]
    ]
    rows += [
        ("06", noon + HOUR, noon + 2 * HOUR),
        ("12", noon + 30 * minute, None),
        ("12", noon + 9 * HOUR, None),
    ]
    rows += [
        ("T4", time("1900-01-01"), time("2022-03-13 02:15")),
        ("8", noon, time("9999-12-31")),
    ]
    rows = [(closure_id, *row, None, "") for closure_id, row in enumerate(rows)]
    return rows + rows[::7]


def _make_events():
    start = time("2022-03-13 01:30")
    locations = [
        (30.2, -44.7),
        (30.25, -44.75),
        (30.2, -44.7),
        (10.0, -179.99),
        (90.0, 77.0),
        (-60.0, 20.0),
        (0.0, -0.0),
    ]
    locations += [(None, 1.0), (NAN, 1.0), (91.0, 1.0), (30.0, float("inf")), None]
    end_times = [None, start - HOUR, start + 1.5 * HOUR, time("9999-01-01")]
    rows = [(location, start, end) for location in locations for end in end_times] + [
        (locations[0], time("2000-01-01"), None)
    ]
    rows = [
        (event_id, "Arena", location, None, begin, end, None)
        for event_id, (location, begin, end) in enumerate(rows)
    ]
    return rows + rows[::5]


def _make_weather(rng):
    timestamps = [
        start + dt.timedelta(minutes=30 * step)
        for start, n_hours in TIME_RANGES
        for step in range(2 * n_hours)
    ]
    rows = [
        (
            reading_id,
            rng.choice(["North", "South", "Île"]),
            timestamp,
            rng.choice([None, -3.0, 8.5]),
            rng.random(),
        )
        for reading_id, timestamp in enumerate(rng.choices(timestamps, k=900))
    ]
    return rows + rows[::9]


def make_tables():
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    facts = _make_ridership(rng)
    prices = [
        ("Full", "2022-03-10", 100),
        ("Full", "2023-01-01", 130),
        ("Full", "2023-01-01", 120),
    ]
    prices += [
        ("Pass", "2020-01-01", 50),
        ("Pass", "2022-08-01", 55),
        ("Unused", "2020-01-01", 1),
    ]
    return {
        "hourly_ridership": facts,
        "export_lines": _make_export_lines(rng),
        "ridership_revisions": _make_revisions(rng, facts),
        "issued_forecasts": _make_forecasts(rng),
        "series_requests": _make_requests(),
        "station_closures": _make_closures(rng),
        "venue_events": _make_events(),
        "study_windows": WINDOWS,
        "holidays": [
            (date("2022-12-27"), "One"),
            (date("2022-12-27"), "Two"),
            (date("2022-03-29"), "Three"),
        ],
        "weather_readings": _make_weather(rng),
        "fare_prices": [
            (price_id, fare, date(day), cents)
            for price_id, (fare, day, cents) in enumerate(prices)
        ],
    }


def _get_arrow_schema(table_name):
    ddl = (
        SCHEMAS[table_name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<string>", "string[]")
    )
    ddl = (
        ddl.replace("array<int>", "int[]")
        .replace("<", "(")
        .replace(">", ")")
        .replace(":", "")
    )
    with duckdb.connect() as connection:
        connection.sql(f"CREATE TABLE empty ({ddl})")
        return connection.table("empty").to_arrow_table().schema


def write(data_dir, tables=None):
    """Write ``tables`` (default: ``make_tables()``) to ``data_dir`` as Parquet. Omitted tables are written empty."""
    tables = make_tables() if tables is None else tables
    for name in SCHEMAS:
        schema = _get_arrow_schema(name)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
