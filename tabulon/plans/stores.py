"""How stores run day by day: unusual revenue, and orders that wait for delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.plans import invoice_reports

WEEKS_COMPARED = 12
#: Standard deviations from the mean beyond which a day is unusual, and the least deviation that counts.
UNUSUAL_SPREADS, LEAST_SPREAD = 3, 0.01


def every_day(days: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row per store and day from the ``first`` to the ``last`` of each store."""
    spans = days.groupBy("store_code").agg(first.alias("first"), last.alias("last"))
    return spans.select("store_code", F.explode(F.sequence("first", "last")).alias("day"))


def store_unusual_days(lines: DataFrame, weeks: int = WEEKS_COMPARED) -> DataFrame:
    """Per store and day: allocated revenue against the same weekday of the ``weeks`` before."""
    sold = invoice_reports.store_day_revenue(lines)
    calendar = every_day(sold, F.min("day"), F.max("day"))
    daily = calendar.join(sold, ["store_code", "day"], "left").select("store_code", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    before = Window.partitionBy("store_code", F.weekday("day")).orderBy("day").rowsBetween(-weeks, -1)
    known = F.count(F.lit(1)).over(before) == weeks
    compared = daily.select("*", F.when(known, F.avg("revenue").over(before)).alias("expected"),
                            F.when(known, F.stddev_samp("revenue").over(before)).alias("spread"))
    apart = F.col("revenue") - F.col("expected")
    limit = UNUSUAL_SPREADS * F.col("spread")
    return compared.withColumn("verdict", F.when(F.col("spread") >= LEAST_SPREAD, F.when(
        apart > limit, "high").when(apart < -limit, "low").otherwise("usual")))


def store_open_orders(lines: DataFrame) -> DataFrame:
    """Per store and day: orders that begin, the most that are open at once, and those still open at midnight.

    An order is an invoice at a store, open from its first visit until its last delivery. Begins
    and ends are summed within each day, and the days' totals are carried on, so the orders of a
    large store are spread over its days.
    """
    orders = lines.where(F.col("store_code").isNotNull() & F.col("invoiceno").isNotNull()).groupBy("store_code", "invoiceno").agg(
        F.min("enter_date").alias("start"), F.max("leave_date").alias("end")).where(F.col("end") > F.col("start"))
    # What ends at midnight was open until the day before was over.
    last_moment = F.col("end") - F.expr("interval 1 microsecond")
    changes = orders.select("store_code", F.explode(F.array(
        F.struct(F.to_date("start").alias("day"), F.col("start").alias("at"), F.lit(1).alias("change"), F.to_date("end").alias("last")),
        F.struct(F.to_date(last_moment).alias("day"), F.col("end").alias("at"), F.lit(-1).alias("change"), F.to_date("end").alias("last")),
    )).alias("c")).select("store_code", "c.*")
    moments = changes.groupBy("store_code", "day", "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened"), F.max("last").alias("last"))
    within = Window.partitionBy("store_code", "day").orderBy("at")
    days = moments.withColumn("open", F.sum("change").over(within)).groupBy("store_code", "day").agg(
        F.sum("opened").alias("opened"), F.sum("change").alias("change"), F.max("open").alias("peak"), F.max("last").alias("last"))
    calendar = every_day(days, F.min("day"), F.max("last")).join(days, ["store_code", "day"], "left")
    so_far = Window.partitionBy("store_code").orderBy("day")
    at_end = F.sum(F.coalesce("change", F.lit(0))).over(so_far)
    carried = F.col("open_at_end") - F.coalesce("change", F.lit(0))
    return calendar.withColumn("open_at_end", at_end).select(
        "store_code", "day", F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
        (carried + F.greatest(F.coalesce("peak", F.lit(0)), F.lit(0))).cast("bigint").alias("peak_open"),
        F.col("open_at_end").cast("bigint").alias("open_at_end"))
