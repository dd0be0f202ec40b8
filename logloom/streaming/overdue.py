"""Alerts on announced deliveries whose lines don't arrive in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DUE_AFTER = "90 minutes"
# Puts the announcements' own clock so far ahead that only arriving lines decide what is late.
_AHEAD = "INTERVAL 36500 DAYS"


def overdue_deliveries(log_files: DataFrame, lines: DataFrame, due_after: str = DUE_AFTER) -> DataFrame:
    """A stream of the deliveries without a line at their due time.

    log_files: a stream of announcements (delivery_id, file_name, collector,
    log_hour); a delivery is due due_after its log_hour.  lines: a stream with
    delivery_id and received_at, in order of received_at from batch to batch.
    A delivery is reported once, when a line with a later received_at has
    come; lines that come afterwards don't take it back.

    Returns delivery_id, file_name, collector and due_at.  State holds the
    deliveries not yet due and one row for each delivery that has arrived,
    however many lines it has."""
    ahead = F.col("log_hour") + F.expr(f"INTERVAL {due_after}") + F.expr(_AHEAD)
    due = F.col("ahead") - F.expr(_AHEAD)
    announced = log_files.select("delivery_id", "file_name", "collector", ahead.alias("ahead"))
    # After a restart a silent stream holds the common clock back, so lines drive this side's clock too.
    ticks = lines.select((F.col("received_at") + F.expr(_AHEAD)).alias("ahead"))
    announced = announced.unionByName(ticks, allowMissingColumns=True).withWatermark("ahead", "0 seconds")
    # Naming the clock keeps this filter behind it.
    announced = announced.where(F.col("delivery_id").isNotNull() | F.col("ahead").isNull())
    arrived = (
        lines.select(F.col("delivery_id").alias("arrived_id"), "received_at")
        # A line at the very due time is in time, so time must have passed it.
        .withWatermark("received_at", "1 millisecond")
        .dropDuplicates(["arrived_id", "received_at"])
    )
    in_time = (F.col("delivery_id") == F.col("arrived_id")) & (F.col("received_at") <= due)
    joined = announced.join(arrived, in_time, "leftOuter")
    return joined.where(F.col("arrived_id").isNull()).select("delivery_id", "file_name", "collector", due.alias("due_at"))
