"""Helpers for building small test inputs and comparing results."""

import datetime as dt
from collections import defaultdict
from contextlib import contextmanager
from functools import cache
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.types import StructType

from hourtide.queries.inputs import PANEL_CTES
from hourtide.session import checkpoint
from hourtide.sources.files import HadoopFolder
from hourtide.sources.tables import SCHEMAS

MONDAY = dt.datetime(2023, 1, 2)


def at(hours):
    """Return the timestamp ``hours`` hours after ``MONDAY``."""
    return MONDAY + dt.timedelta(hours=hours)


def table(spark, name, records):
    """Create a DataFrame for input table ``name`` from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.createDataFrame(records, schema)


def make_fact_rows(*records, **defaults):
    """Build fact rows, in file order, from ``(station, hours after MONDAY, ridership[, column overrides])`` tuples."""
    return [
        {
            "row_id": row_id,
            "station_complex_id": station,
            "transit_timestamp": at(hours),
            "ridership": ridership,
        }
        | defaults
        | dict(*overrides)
        for row_id, (station, hours, ridership, *overrides) in enumerate(records)
    ]


def facts(spark, *records, **defaults):
    """Create an ``hourly_ridership`` DataFrame from the output of ``make_fact_rows``."""
    return table(spark, "hourly_ridership", make_fact_rows(*records, **defaults))


def packed(spark, series, n_test, period="P"):
    """Create a packed series DataFrame from ``{station: values}``, holding out the last ``n_test`` hours."""
    rows = []
    for station, values in series.items():
        values, n_train = [int(value) for value in values], len(values) - n_test
        rows.append(
            (
                period,
                station,
                MONDAY,
                n_train,
                n_test,
                values[:n_train],
                values[n_train:],
            )
        )
    schema = """period_id string, station_complex_id string, first_hour timestamp_ntz, n_train long, n_test long,
        history array<long>, held_out array<long>"""
    return checkpoint(spark.createDataFrame(rows, schema))


def make_commuter_demand(n_hours, seed, size=100):
    """Generate hourly counts with two daily peaks, lower weekend demand and Poisson noise, starting on a Monday."""
    hour_of_day = np.arange(n_hours) % 24
    daily_profile = (
        0.1
        + np.exp(-((hour_of_day - 8) ** 2) / 4)
        + 0.8 * np.exp(-((hour_of_day - 17) ** 2) / 6)
    )
    weekend_factor = np.where(np.arange(n_hours) % 168 >= 120, 0.7, 1)
    return np.random.default_rng(seed).poisson(size * daily_profile * weekend_factor)


def rows(df, *columns):
    """Collect a DataFrame, or the given columns, as sorted tuples with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict keyed by ``keys``, which must uniquely identify each row."""
    collected = df.collect()
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in collected
    }
    assert len(rows_by_key) == len(collected)
    return rows_by_key


def fetch_sql_table(data_dir, sql):
    """Run ``sql`` in DuckDB with a view for each input table, and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    """Return the result of ``fetch_sql_table`` as a list of tuples."""
    return list(
        zip(
            *(column.to_pylist() for column in fetch_sql_table(data_dir, sql).columns),
            strict=True,
        )
    )


@cache
def series_by_sql(data_dir):
    """Return each series' train and test values keyed by ``(period, station)``, computed in DuckDB without Spark."""
    sql = f"""
        WITH {PANEL_CTES}
        SELECT period_id, station_complex_id, list(ridership ORDER BY transit_timestamp), count(*) FILTER (test_ind = 0)
        FROM panel GROUP BY ALL"""
    return {
        (period, station): np.split(np.array(values, float), [n_train])
        for period, station, values, n_train in fetch_sql_rows(data_dir, sql)
    }


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``, ignoring row order."""
    actual, expected = df.toArrow(), fetch_sql_table(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_plans():
    """Capture the physical plan of every DataFrame checkpointed or written in this context, grouped by session.

    Checkpoints and writes truncate lineage, so these plans are not visible from the final result.
    """
    plans = defaultdict(list)
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrame.write.fget

    def with_plan_recording(action):
        def record_and_run(df):
            plans[df.sparkSession].append(get_physical_plan(df))
            return action(df)

        return record_and_run

    with patch.multiple(
        DataFrame,
        checkpoint=with_plan_recording(original_checkpoint),
        write=property(with_plan_recording(original_write)),
    ):
        yield plans


@contextmanager
def stopping_before(table_name, tag=""):
    """Simulate a job failure after the table's data files are written but before its completion marker is created."""
    original_create = HadoopFolder.create

    def create_or_fail(folder, name, text=""):
        if (
            folder.path.endswith(f"/{table_name}")
            and "_COMPLETE" in name
            and name.endswith(tag)
        ):
            raise InterruptedError("stopped for the test")
        original_create(folder, name, text)

    with patch.object(HadoopFolder, "create", create_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
