"""How late order records arrive, measured against the newest order seen by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_order_arrivals(orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Orders that arrive after later-dated ones, counted by whole hours of delay.

    An order arrives at its first delivery. Its delay is the time from its own
    order_date to the newest order_date that arrived strictly earlier. The
    newest date is kept per second first, then carried forward within each day
    and from day to day, so no task has to walk through all arrivals.
    """
    first = arrivals.groupBy("order_id").agg(F.min("received_at").alias("received_at"))
    arrived = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date").join(first, "order_id")
    seconds = arrived.groupBy("received_at").agg(F.max("order_date").alias("newest")).withColumn(
        "day", F.to_date("received_at"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy("day").agg(F.max("newest").alias("newest")).select(
        "day", F.max("newest").over(earlier.orderBy("day")).alias("days_before"))
    within = F.max("newest").over(earlier.partitionBy("day").orderBy("received_at"))
    seen = seconds.select("day", "received_at", within.alias("same_day")).join(days, "day").select(
        "received_at", F.greatest("same_day", "days_before").alias("seen"))
    late = arrived.join(seen, "received_at").where(F.col("seen") > F.col("order_date"))
    hours = late.groupBy(F.timestamp_diff("HOUR", F.col("order_date"), F.col("seen")).alias("delay_hours")).agg(
        F.count("*").alias("late_orders"))
    longer = F.sum("late_orders").over(earlier.orderBy(F.col("delay_hours").desc()))
    return hours.withColumn("longer_delays", F.coalesce(longer, F.lit(0)))
