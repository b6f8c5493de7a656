"""Queries for validating exports, enriching the fact table, and merging revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hourtide.columns import FARE, MEASURE, ROW_ORDER, STATION, TIME
from hourtide.functions.csv_text import USUAL_TIME_FORMATS
from hourtide.operators.joins import join_lookup
from hourtide.operators.revisions import split_by_publication_date
from hourtide.operators.rollups import enrich_facts
from hourtide.operators.tiers import QUARTILES, TierScheme
from hourtide.plans import loading, revisions
from hourtide.queries import inputs
from hourtide.queries.inputs import FACTS_CTES, TIERS_CTES
from hourtide.session import ensure_min_partitions
from hourtide.sources.exports import LINE_KEYS, ExportFormat, Exports, parse_lines
from hourtide.sources.store import JobOutput
from hourtide.sources.tables import read_table

REVISION_BATCHES = 2

EXPORT_FIELDS_CTES = r"""
split AS (
    SELECT file_id, line_no, line,
        regexp_full_match(line || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*') AS closed,
        [if(field LIKE '"%', replace(regexp_replace(field, '^"(([^"]|"")*)"', '\1'), '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1)] AS fields
    FROM export_lines WHERE line <> ''),
files AS (
    SELECT file_id, coalesce(fields, []) AS header,
        [name FOR name IN ['fare_class_category', 'ridership', 'station_complex_id', 'transit_timestamp']
            IF NOT list_contains(coalesce(fields, []), name)] AS missing
    FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN (FROM split WHERE line_no = 1) USING (file_id)),
records AS (FROM split JOIN files USING (file_id) WHERE line_no <> 1),
cells AS (
    SELECT *, regexp_full_match(text, '[+-]?\d+') AS is_whole,
        regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_decimal,
        coalesce(strftime(try_strptime(text, '%m/%d/%Y %I:%M:%S %p'), '%m/%d/%Y %I:%M:%S %p') = text, false) AS is_time
    FROM (
        SELECT file_id, line_no, generate_subscripts(header, 1) AS position, unnest(header) AS name,
            nullif(unnest(fields), '') AS text
        FROM records WHERE closed AND len(fields) = len(header))),
bound AS (FROM cells QUALIFY row_number() OVER (PARTITION BY file_id, line_no, name ORDER BY position) = 1),
faults AS (
    SELECT file_id, line_no,
        CASE WHEN bool_or(name = 'transit_timestamp' AND NOT is_time) THEN 'bad_timestamp'
            WHEN bool_or(name = 'station_complex_id' AND text IS NULL) THEN 'no_station'
            WHEN bool_or(text IS NOT NULL AND NOT CASE
                WHEN name IN ('ridership', 'transfers') THEN is_whole AND try_cast(text AS BIGINT) IS NOT NULL
                WHEN name IN ('municipal_boundaries', 'zip_codes') THEN is_whole AND try_cast(text AS INT) IS NOT NULL
                WHEN name IN ('latitude', 'longitude', 'counties')
                    THEN is_decimal AND isfinite(try_cast(text AS FLOAT)) IS TRUE
                ELSE true END) THEN 'bad_number'
        END AS fault
    FROM bound GROUP BY file_id, line_no),
verdicts AS (
    SELECT file_id, line_no, line,
        CASE WHEN len(missing) > 0 THEN 'file_refused'
            WHEN NOT closed OR len(fields) <> len(header) THEN 'field_count' ELSE fault END AS reason
    FROM records LEFT JOIN faults USING (file_id, line_no))
"""

WINNING_REVISIONS_CTE = """
winners AS (
    SELECT *, count(*) OVER point AS n_revisions FROM (SELECT DISTINCT * FROM ridership_revisions)
    WINDOW point AS (PARTITION BY station_complex_id, transit_timestamp, payment_method, fare_class_category)
    QUALIFY row_number() OVER (point ORDER BY published_at DESC, revision_id DESC) = 1)
"""

REVISED_POINTS_CTES = f"""{WINNING_REVISIONS_CTE},
exported AS (
    SELECT station_complex_id, transit_timestamp, payment_method, fare_class_category,
        coalesce(sum(ridership), 0)::BIGINT AS ridership, coalesce(sum(transfers), 0)::BIGINT AS transfers
    FROM hourly_ridership GROUP BY ALL),
points AS (
    SELECT coalesce(e.station_complex_id, w.station_complex_id) AS station_complex_id,
        coalesce(e.transit_timestamp, w.transit_timestamp) AS transit_timestamp,
        coalesce(e.payment_method, w.payment_method) AS payment_method,
        coalesce(e.fare_class_category, w.fare_class_category) AS fare_class_category,
        if(revision_id IS NULL, e.ridership, w.ridership) AS ridership,
        if(revision_id IS NULL, e.transfers, w.transfers) AS transfers,
        CASE WHEN revision_id IS NULL THEN 'kept' WHEN e.ridership IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
        revision_id, e.ridership AS old, withdrawn IS TRUE AS removed
    FROM exported e FULL JOIN winners w
        ON e.station_complex_id = w.station_complex_id AND e.transit_timestamp = w.transit_timestamp
        AND e.payment_method IS NOT DISTINCT FROM w.payment_method
        AND e.fare_class_category IS NOT DISTINCT FROM w.fare_class_category)
"""


def export_header_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each export's header contains the required time, measure, station and fare columns."""
    return (
        Exports.from_lines(read_table(spark, data_dir, "export_lines"))
        .check_headers(strict=strict)
        .drop("header")
    )


EXPORT_HEADER_CHECK_SQL = f"""
WITH {EXPORT_FIELDS_CTES}
SELECT file_id, len(header)::INT AS n_columns,
    (SELECT count(*) FROM records WHERE records.file_id = files.file_id) AS n_records,
    coalesce(array_to_string(missing, ','), '') AS missing_columns, len(missing) = 0 AS accepted
FROM files
"""


def export_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return rejected export lines with their rejection reasons and write them to the ``quarantine`` table."""
    exports = Exports.from_lines(read_table(spark, data_dir, "export_lines"))
    rejected = parse_lines(
        ensure_min_partitions(exports.lines), exports.headers
    ).rejected()
    return JobOutput.for_job(spark, "export_rejects", output).publish(
        "quarantine", rejected
    )


EXPORT_REJECTS_SQL = f"""
WITH {EXPORT_FIELDS_CTES} SELECT file_id, line_no, reason, line FROM verdicts WHERE reason NOT NULL
"""


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    time_formats: Sequence[str] = (),
    **aliases: str,
) -> DataFrame:
    """Reprocess quarantined export lines with ISO timestamps, extra ``time_formats`` and lenient header matching.

    Runs a strict load of the exports first, unless ``output`` already contains a quarantine table.
    """
    job_output = JobOutput.for_job(spark, "replay_quarantine", output)
    if not job_output.table("quarantine").exists():
        exports = Exports.from_lines(read_table(spark, data_dir, "export_lines"))
        job_output.table("files").replace(exports.check_headers())
        parse_lines(ensure_min_partitions(exports.lines), exports.headers).store(
            job_output, "replace"
        )
    export_format = ExportFormat(time_format=(*USUAL_TIME_FORMATS, *time_formats))
    report = loading.replay_quarantine(job_output, export_format, aliases)
    return report.select(
        *LINE_KEYS, "first_reason", "reason", STATION, TIME, FARE, MEASURE
    )


def enrich_ridership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add calendar fields and daily totals to the fact rows and write them, with all source columns, to ``facts``."""
    facts = inputs.facts(spark, data_dir)
    enriched = JobOutput.for_job(spark, "enrich_ridership", output).publish(
        "facts", enrich_facts(facts)
    )
    return enriched.select(
        ROW_ORDER, STATION, TIME, FARE, MEASURE, *enriched.columns[len(facts.columns) :]
    )


ENRICH_RIDERSHIP_SQL = f"""
WITH {FACTS_CTES}
SELECT row_id, station_complex_id, transit_timestamp, fare_class_category, ridership,
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, date, hour, weekday_name, weekday,
    sum(riders) OVER (PARTITION BY station_complex_id, date)::BIGINT AS daily_ridership,
    if(fare_class_category IS NULL, NULL, sum(riders) OVER (PARTITION BY station_complex_id, date, fare_class_category))
        ::BIGINT AS daily_ridership_fare_class
FROM facts
"""


def station_tiers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quantiles: tuple[float, ...] = QUARTILES.quantiles,
    labels: tuple[str, ...] = QUARTILES.labels,
) -> DataFrame:
    """Bin stations by mean daily ridership (quartiles by default) and write the tiered fact rows to ``facts``."""
    tiers = inputs.tiers(spark, data_dir, TierScheme(quantiles, labels))
    tiered_facts = join_lookup(
        inputs.facts(spark, data_dir), tiers.drop("n_days"), [STATION]
    )
    JobOutput.for_job(spark, "station_tiers", output).table("facts").replace(
        tiered_facts
    )
    return tiers


STATION_TIERS_SQL = f"WITH {TIERS_CTES} FROM tiers"


def merge_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all revisions into the stored ridership table in batches by publication date and return the result."""
    batches = split_by_publication_date(
        read_table(spark, data_dir, "ridership_revisions"), REVISION_BATCHES
    )
    job_output = JobOutput.for_job(spark, "merge_revisions", output)
    return revisions.merge_revisions(inputs.facts(spark, data_dir), batches, job_output)


MERGE_REVISIONS_SQL = f"WITH {REVISED_POINTS_CTES} SELECT * EXCLUDE (old, removed) FROM points WHERE NOT removed"


def refresh_station_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored station-day totals before and after revisions, rewriting only the affected days."""
    revision_log = read_table(spark, data_dir, "ridership_revisions")
    job_output = JobOutput.for_job(spark, "refresh_station_days", output)
    return revisions.refresh_station_days(
        inputs.facts(spark, data_dir), revision_log, job_output
    )


REFRESH_STATION_DAYS_SQL = f"""
WITH {REVISED_POINTS_CTES}
SELECT station_complex_id, transit_timestamp::DATE AS date, sum(old)::BIGINT AS old_ridership,
    sum(coalesce(ridership, 0)) FILTER (NOT removed)::BIGINT AS new_ridership, count(revision_id) AS n_revised_keys
FROM points GROUP BY ALL
"""
