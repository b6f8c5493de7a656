"""Schemas and readers for the input tables, each a ``<table>.parquet`` file or folder in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schema of a ridership export. Station ids are strings: '6' and '06' are different stations.
EXPORT_COLUMNS = """
    transit_timestamp timestamp_ntz, transit_mode string, station_complex_id string, station_complex string,
    borough string, payment_method string, fare_class_category string, ridership bigint, transfers bigint,
    latitude float, longitude float, counties float, municipal_boundaries int, zip_codes int, georeference string
"""

SCHEMAS = {
    "hourly_ridership": f"row_id bigint, {EXPORT_COLUMNS}",
    "export_lines": "file_id bigint, line_no bigint, line string",
    "ridership_revisions": """
        revision_id bigint, published_at timestamp_ntz, station_complex_id string, transit_timestamp timestamp_ntz,
        payment_method string, fare_class_category string, ridership bigint, transfers bigint, withdrawn boolean
    """,
    "issued_forecasts": """
        forecast_id bigint, model_name string, station_complex_id string, issued_at timestamp_ntz,
        target_timestamp timestamp_ntz, predicted double
    """,
    "series_requests": """
        request_id bigint, station_ids array<string>, start_date date, end_date date, test_len int,
        add_zeros boolean, horizon_steps array<int>
    """,
    "station_closures": """
        closure_id bigint, station_complex_id string, starts_at timestamp_ntz, ends_at timestamp_ntz,
        cause string, remarks string
    """,
    "venue_events": """
        venue_event_id bigint, venue_name string, venue_point struct<latitude: double, longitude: double>,
        genre string, starts_at timestamp_ntz, ends_at timestamp_ntz, attendance bigint
    """,
    "study_windows": "period_id string, start_date date, end_date date, test_len int",
    "holidays": "holiday_date date, holiday_name string",
    "weather_readings": """
        reading_id bigint, borough string, observed_at timestamp_ntz, temperature_c double, precipitation_mm double
    """,
    "fare_prices": "price_id bigint, fare_class_category string, valid_from date, price_cents bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, so timestamps stay timezone-naive under any session config."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of the input table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)
