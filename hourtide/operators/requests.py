"""Batch validation and processing of analyst requests for hourly series.

A request has ``request_id``, ``station_ids``, ``start_date``, ``end_date``, ``test_len`` (null means
14), ``add_zeros`` (null means true) and ``horizon_steps`` (null means the test hours).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from hourtide.columns import FACT_ROLES, PanelLayout, ColumnRoles
from hourtide.functions.clock import HOURS_PER_DAY, date_of
from hourtide.functions.numbers import ascending_sequence
from hourtide.operators.checks import fail_if_any
from hourtide.operators.joins import join_lookup, prefilter_by_hash
from hourtide.operators.panel import (
    DEFAULT_TEST_DAYS,
    is_reversed,
    has_no_training_data,
    prefilter_by_windows,
)
from hourtide.operators.rollups import build_day_arrays
from hourtide.operators.series import (
    pack_day_arrays,
    unpack_series,
    fill_gaps_with_zeros,
)
from hourtide.session import checkpoint

REQUEST_ID = "request_id"


@dataclass(frozen=True)
class RequestBatch:
    """A batch of requests matched against the fact table.

    ``entries`` has one row per request and distinct requested station, with the first and last date on
    which that station has data; both are null for an unknown station.
    """

    facts: DataFrame
    requests: DataFrame
    entries: DataFrame
    roles: ColumnRoles = FACT_ROLES

    @classmethod
    def match(
        cls, facts: DataFrame, requests: DataFrame, roles: ColumnRoles = FACT_ROLES
    ) -> RequestBatch:
        """Look up every requested station in the fact table."""
        requests = requests.fillna({"test_len": DEFAULT_TEST_DAYS, "add_zeros": True})
        station_ranges = facts.groupBy(roles.station).agg(
            date_of(F.min(roles.time)).alias("first_date"),
            date_of(F.max(roles.time)).alias("last_date"),
        )
        station = explode(array_distinct("station_ids")).alias(roles.station)
        request_stations = requests.select(
            REQUEST_ID, station, "start_date", "end_date", "test_len", "add_zeros"
        )
        return cls(
            facts,
            requests,
            checkpoint(
                join_lookup(request_stations, station_ranges.dropna(), [roles.station])
            ),
            roles,
        )

    @property
    def layout(self) -> PanelLayout:
        """The panel layout, with series keyed by request and station."""
        return self.roles.layout(REQUEST_ID)

    def problems(self, strict: bool = False) -> DataFrame:
        """Return one row per validation error (``unknown_station``, ``reversed_dates``) or warning (``test_too_long``).

        With ``strict``, any error fails the job.
        """
        station = self.roles.station
        unknown_stations = self.entries.filter(col("first_date").isNull())
        date_problem = when(is_reversed(), "reversed_dates").when(
            has_no_training_data(), "test_too_long"
        )
        problems = (
            unknown_stations.select(
                REQUEST_ID, lit("unknown_station").alias("problem"), station
            )
            .unionByName(
                self.requests.select(
                    REQUEST_ID, date_problem.alias("problem")
                ).dropna(),
                allowMissingColumns=True,
            )
            .withColumn(
                "severity",
                when(col("problem") == "test_too_long", "warning").otherwise("error"),
            )
        )
        if strict:
            fail_if_any(
                problems.filter(col("severity") == "error").drop("severity"),
                "Invalid requests",
            )
        return problems

    def refusals(self) -> DataFrame:
        """Return the validation errors. Any error rejects the entire request."""
        return self.problems().filter(col("severity") == "error").drop("severity")

    def warnings(self) -> DataFrame:
        """Return the IDs of requests whose test period leaves no training data."""
        return self.requests.filter(has_no_training_data()).select(REQUEST_ID)

    def _packed(self) -> DataFrame:
        """Build the packed series for all accepted requests, before zero-filling.

        Requests are joined to daily arrays of the facts on station and date. This spreads a frequently
        requested station across partitions and avoids joining a request to hours outside its range.
        """
        clipped_range = greatest("start_date", "first_date"), least(
            "end_date", "last_date"
        )
        accepted = self.entries.join(
            self.refusals().select(REQUEST_ID).distinct(), REQUEST_ID, "left_anti"
        )
        accepted = checkpoint(accepted.filter(clipped_range[0] <= clipped_range[1]))
        request_days = accepted.withColumn("date", explode(sequence(*clipped_range)))

        ranges = (
            accepted.select(*clipped_range).toDF("start_date", "end_date").distinct()
        )
        facts = prefilter_by_windows(self.facts, ranges, self.roles.time).withColumn(
            "date", date_of(self.roles.time)
        )
        facts = prefilter_by_hash(
            facts,
            checkpoint(request_days.select(self.roles.station, "date").distinct()),
        )
        days = join_lookup(
            request_days,
            build_day_arrays(facts.drop("date"), self.roles),
            [self.roles.station, "date"],
            "inner",
        )
        return pack_day_arrays(days, self.layout, constant=["add_zeros"])

    def series(self) -> DataFrame:
        """Return the hourly series for all accepted requests, zero-filled if requested, with test hours flagged."""
        value = self.layout.value
        hours = unpack_series(self._packed(), self.layout, constant=["add_zeros"])
        return (
            hours.filter(col("add_zeros") | col(value).isNotNull())
            .fillna({value: 0})
            .drop("add_zeros")
        )

    def forecast_inputs(self, min_train: int = HOURS_PER_DAY) -> DataFrame:
        """Return zero-filled packed series with at least ``min_train`` training hours, plus the requested ``steps``."""
        series = (
            fill_gaps_with_zeros(self._packed())
            .filter(col("n_train") >= min_train)
            .drop("held_out", "add_zeros")
        )
        requested_steps = array_distinct(
            F.filter("horizon_steps", lambda step: step > 0)
        ).cast("array<long>")
        series = series.join(
            self.requests.select(REQUEST_ID, requested_steps.alias("steps")),
            REQUEST_ID,
            "left",
        )
        return series.withColumn(
            "steps", coalesce("steps", ascending_sequence(1, col("n_test")))
        )
