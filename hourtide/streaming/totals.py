"""Running totals per station from a stream of ridership rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lead, lit, struct

from hourtide.columns import MEASURE, STATION, TIME
from hourtide.functions.clock import HOURS_PER_DAY, add_hours, hours_between
from hourtide.functions.numbers import ascending_sequence
from hourtide.operators.rollups import station_hours
from hourtide.sources.store import JobOutput, StoredTable
from hourtide.streaming.job import StreamJob, upsert_increments


class HourlyRollup(StreamJob):
    """Keeps ``station_hours``: riders, transfers and rows per station and clock hour."""

    @property
    def table(self) -> StoredTable:
        return self.output.table("station_hours", [STATION, TIME], time=TIME)

    def apply(self, batch: DataFrame, tag: str) -> None:
        upsert_increments(
            self.table,
            station_hours(
                batch, {"transfers": ("transfers", "sum"), "n_rows": count("*")}
            ),
            tag,
        )


class RunningMean(StreamJob):
    """Keeps ``windows``: each station's riders in the ``hours`` before every full hour, as a live model feature."""

    def __init__(self, output: JobOutput, hours: int = HOURS_PER_DAY) -> None:
        super().__init__(output)
        self.hours = hours

    @property
    def table(self) -> StoredTable:
        return self.output.table("windows", [STATION, "window_end"], time="window_end")

    def _window_sums(self, batch: DataFrame) -> DataFrame:
        """The batch's sum in every window that holds any of its rows.

        A sliding ``window`` would copy each hour into all of its windows. Instead an hour enters a
        running sum once and leaves it once, and the sum stands until its next change.
        """

        def change(after: int, sign: int) -> Column:
            window_end = add_hours(TIME, after).alias("window_end")
            return struct(
                window_end,
                (col(MEASURE) * sign).alias(MEASURE),
                lit(sign).alias("n_hours"),
            )

        changes = station_hours(batch).select(
            STATION, inline(array(change(1, 1), change(self.hours + 1, -1)))
        )
        order = Window.partitionBy(STATION).orderBy("window_end")
        sums = {name: F.sum(name).over(order) for name in (MEASURE, "n_hours")}
        levels = changes.withColumns(
            {
                **sums,
                "lasts": hours_between("window_end", lead("window_end").over(order)),
            }
        )
        windows = levels.filter(col("n_hours") > 0).withColumn(
            "offset", explode(ascending_sequence(0, col("lasts") - 1))
        )
        return windows.select(
            STATION, add_hours("window_end", col("offset")).alias("window_end"), MEASURE
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        upsert_increments(self.table, self._window_sums(batch), tag)

    def result(self) -> DataFrame:
        """The windows with their hourly mean, in which hours without rows count as 0."""
        return self.table.read().withColumn(
            f"mean_{self.hours}", col(MEASURE) / self.hours
        )
