"""Customers who stop coming, noticed by a timer per customer while invoice lines stream in."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tabulon.session import ship_package
from tabulon.sources.batches import read_batches, write_batch
from tabulon.streaming.common import batch_name, event_time, run_until_caught_up

LAPSE_DAYS = 180
#: How long after newer visits a visit may still arrive.
LATE_BY = "30 days"

_EPOCH = date(1970, 1, 1).toordinal()
_DAY_MS = 86_400_000


class VisitWatch(StatefulProcessor):
    """Keeps the visit days of a customer that may still turn out to be the last for a long time.

    One timer per customer goes off when its oldest such day can be judged.
    """

    def __init__(self, lapse_days: int):
        self.lapse_days = lapse_days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.days = handle.getValueState("days", "days array<int>")

    def _known(self) -> list[int]:
        return list(self.days.get()[0]) if self.days.exists() else []

    def _judged_at(self, day: int) -> int:
        """The moment, in milliseconds, at which a visit on ``day`` has been the last for too long."""
        return (day + self.lapse_days + 1) * _DAY_MS

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self._known()
        days = sorted({*before, *(row["day"] for row in rows)})
        self.days.update((days,))
        if not before or days[0] != before[0]:
            if before:
                self.handle.deleteTimer(self._judged_at(before[0]))
            self.handle.registerTimer(self._judged_at(days[0]))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now, days = timerValues.getCurrentWatermarkInMs(), self._known()
        due = sum(self._judged_at(day) <= now for day in days)
        for day, following in zip(days[:due], [*days[1:], None]):
            if following is None or following - day > self.lapse_days:
                yield Row(customerno=key[0], last_visit=date.fromordinal(day + _EPOCH))
        if due < len(days):
            self.days.update((days[due:],))
            self.handle.registerTimer(self._judged_at(days[due]))
        else:
            self.days.clear()

    def close(self) -> None:
        pass


def lapse_stream(lines: DataFrame, lapses_path: str, checkpoint: str, lapse_days: int = LAPSE_DAYS, late_by: str = LATE_BY) -> None:
    """Write each customer who has not come for over ``lapse_days`` days to ``lapses_path``, with the last visit.

    A customer who comes back can lapse again. Lines are counted per customer and day before
    they reach the timers, so an account with very many lines is a few rows a day there. Visits
    that arrive later than ``late_by`` after newer ones are left out.
    """
    ship_package(lines.sparkSession)
    visits = (
        lines.where(F.col("customerno").isNotNull())
        .select("customerno", event_time("enter_date").alias("visited")).withWatermark("visited", late_by)
        .groupBy("customerno", F.window("visited", "1 day")).count()
        .select("customerno", F.window_time("window").alias("visited"))
        .withColumn("day", F.floor(F.unix_seconds("visited") / 86_400).cast("int"))
    )
    lapses = visits.groupBy("customerno").transformWithState(
        VisitWatch(lapse_days), "customerno string, last_visit date", outputMode="Append", timeMode="EventTime")
    writer = lapses.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: write_batch(batch, lapses_path, batch_name(checkpoint, batch_id)))
    run_until_caught_up(lines.sparkSession, writer, checkpoint)


def lapsed_customers(spark: SparkSession, lapses_path: str) -> DataFrame:
    """Every lapse noticed so far: ``customerno`` and ``last_visit``."""
    return read_batches(spark, lapses_path)
