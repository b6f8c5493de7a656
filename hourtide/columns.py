"""Column names and role mappings, so that operators work on tables with different column names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

TIME = "transit_timestamp"
MEASURE = "ridership"
STATION = "station_complex_id"
STATION_NAME = "station_complex"
BOROUGH = "borough"
FARE = "fare_class_category"
PAYMENT = "payment_method"
MODE = "transit_mode"
ROW_ORDER = "row_id"
PERIOD = "period_id"
TEST_FLAG = "test_ind"
TIER = "quant_group"


class MissingColumnsError(KeyError):
    """Raised when a table or file is missing required columns."""

    def __str__(self) -> str:
        return str(self.args[0])


@dataclass(frozen=True)
class PanelLayout:
    """Column mapping for panel data: ``keys`` identify a series, which has one ``value`` per hour of ``time``.

    The last key identifies the entity, usually a station. The preceding keys identify the group of
    series that are tuned, pooled and compared together, such as a study window or a cohort.
    """

    keys: tuple[str, ...] = (PERIOD, STATION)
    time: str = TIME
    value: str = MEASURE

    @property
    def group(self) -> tuple[str, ...]:
        """The key columns that identify a series' group."""
        return self.keys[:-1]


@dataclass(frozen=True)
class ColumnRoles:
    """Column mapping for a fact table. ``order`` is a unique sort key that determines which row comes first."""

    time: str = TIME
    measure: str = MEASURE
    station: str = STATION
    fare: str = FARE
    name: str = STATION_NAME
    borough: str = BOROUGH
    order: str = ROW_ORDER

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that every fact table must have, in alphabetical order."""
        return tuple(sorted((self.time, self.measure, self.station, self.fare)))

    def layout(self, *group_keys: str) -> PanelLayout:
        """Return a panel layout with one series per station for each combination of ``group_keys``."""
        return PanelLayout((*group_keys, self.station), self.time, self.measure)


FACT_ROLES = ColumnRoles()
PANEL_LAYOUT = PanelLayout()


def require_columns(df: DataFrame, columns: Iterable[str], table_label: str) -> None:
    """Fail fast if ``df`` is missing any of ``columns``. ``table_label`` describes it in the error message."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Columns missing from the {table_label}: {', '.join(missing)}"
        )
