"""Streaming invoice jobs: current lines, the customer dashboard and daily revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import codes, money
from tabulon.plans import invoice
from tabulon.session import hadoop_path
from tabulon.sources.batches import write_batch
from tabulon.streaming.common import batch_name, latest_state, run_until_caught_up, write_state

SESSION_KEYS = ["customerno", "date_tag"]
# A visit day closes this many days after it ends.
DAY_CLOSES_AFTER_DAYS = 7


def upsert_stream(lines: DataFrame, extracts_path: str, checkpoint: str) -> None:
    """Add each micro-batch of extracted lines to the table of extracts at ``extracts_path``.

    The current lines (``invoice_reports.current_lines``) and their history are read from it.
    """
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(batch, extracts_path, batch_name(checkpoint, batch_id)))
    run_until_caught_up(lines.sparkSession, writer, checkpoint)


def dashboard_stream(lines: DataFrame, state_path: str, checkpoint: str, operation: str = "DHL") -> None:
    """Keep per-session dashboard state current as lines arrive.

    The state per session (revenue sums per category, fee flags, first known
    profile values) lives in the streaming state store; every micro-batch
    writes the sessions it changed. A late line therefore updates its
    session's ratio, and with it the allocation of the session's other lines.
    """
    sessions = invoice.customer_lines(lines, operation).groupBy("customerno", "date_tag").agg(
        *invoice.session_measures(), *invoice.session_profile())
    writer = sessions.writeStream.outputMode("update").foreachBatch(write_state(state_path, checkpoint))
    run_until_caught_up(lines.sparkSession, writer, checkpoint)


def dashboard_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The customer dashboard from the latest state of every session."""
    sessions = latest_state(spark, state_path, SESSION_KEYS)
    return invoice.dashboard_from_sessions(sessions)


def _day_closes(day) -> Column:
    return F.date_add(day, DAY_CLOSES_AFTER_DAYS + 1).cast("timestamp_ntz")


def daily_revenue_stream(lines: DataFrame, closed_path: str, snapshot_path: str, checkpoint: str) -> None:
    """Daily billed revenue per category; a line counts only if extracted before
    its visit day plus ``DAY_CLOSES_AFTER_DAYS`` + 1 days at 00:00.

    The state is one row per day and category, bounded by the calendar, so
    every micro-batch sees it whole (complete mode). A day and category is
    written to ``closed_path`` once, in the micro-batch whose greatest
    extraction time first passes the day's close; the full running table goes
    to ``snapshot_path`` every micro-batch. ``close_open_days`` ends the stream.
    """
    typed = invoice.typed_lines(lines)
    day = F.col("enter_date")
    counted = F.col("extracted_at") < _day_closes(day)
    daily = typed.withColumn("category", codes.category(F.col("main_category_code"), F.col("price_tag"))).groupBy(
        day.alias("day"), "category"
    ).agg(
        F.count_if(counted).alias("lines"),
        F.sum(F.when(counted, money.exact(F.coalesce(F.col("revenue"), F.lit(0.0))))).alias("revenue_exact"),
        F.count_if(~counted).alias("late_dropped"),
        F.max("extracted_at").alias("last_extracted_at"),
    )

    def emit(snapshot: DataFrame, batch_id: int) -> None:
        snapshot = snapshot.select(
            "day", "category", "lines",
            money.as_double(F.coalesce("revenue_exact", F.lit(0).cast(money.MONEY))).alias("revenue"),
            "late_dropped", "last_extracted_at",
        )
        snapshot.write.mode("overwrite").parquet(f"{snapshot_path}/batch_id={batch_id}")
        spark = lines.sparkSession
        seen, before = _seen_until(spark, snapshot_path, batch_id), _seen_until(spark, snapshot_path, batch_id - 1)
        if seen is not None:
            newly = _day_closes("day") <= F.lit(seen)
            if before is not None:
                newly &= _day_closes("day") > F.lit(before)
            write_batch(_counted_days(snapshot.where(newly)), closed_path, str(batch_id))

    writer = daily.writeStream.outputMode("complete").foreachBatch(emit)
    run_until_caught_up(lines.sparkSession, writer, checkpoint)


def close_open_days(spark: SparkSession, closed_path: str, snapshot_path: str) -> None:
    """Close the days that are still open when no more lines will come; closing them again changes nothing."""
    last = _last_snapshot(spark, snapshot_path)
    seen = _seen_until(spark, snapshot_path, last)
    still_open = spark.read.parquet(f"{snapshot_path}/batch_id={last}")
    if seen is not None:
        still_open = still_open.where(_day_closes("day") > F.lit(seen))
    write_batch(_counted_days(still_open), closed_path, "end")


def daily_revenue_result(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The latest full daily table: one row per day and category with a counted line."""
    return _counted_days(spark.read.parquet(f"{snapshot_path}/batch_id={_last_snapshot(spark, snapshot_path)}"))


def _counted_days(snapshot: DataFrame) -> DataFrame:
    return snapshot.where("lines > 0").select("day", "category", "lines", "revenue", "late_dropped")


def _seen_until(spark: SparkSession, snapshot_path: str, batch_id: int):
    """The greatest extraction time that the snapshot of ``batch_id`` had seen, if it exists."""
    path = f"{snapshot_path}/batch_id={batch_id}"
    marker, files = hadoop_path(spark, f"{path}/_SUCCESS")
    return spark.read.parquet(path).agg(F.max("last_extracted_at")).first()[0] if batch_id >= 0 and files.exists(marker) else None


def _last_snapshot(spark: SparkSession, snapshot_path: str) -> int:
    """The number of the last complete snapshot."""
    folder, files = hadoop_path(spark, snapshot_path)
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return max(int(name.removeprefix("batch_id=")) for name in names
               if name.startswith("batch_id=") and files.exists(hadoop_path(spark, f"{snapshot_path}/{name}/_SUCCESS")[0]))
