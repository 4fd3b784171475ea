"""Event-time watermark per scanner message, computed exactly and in parallel.

For a message ``r`` the watermark is the greatest scan time among messages
received strictly before ``r``, minus a delay; ``r`` is late when its scan
time is behind it.  A running maximum in arrival order is a scan over the
whole feed, so it is computed in three bounded steps instead of one global
window:

1. the greatest scan time per distinct arrival time (grouped, combined
   map-side, so a burst of messages at one instant stays cheap);
2. within each arrival hour, the running maximum over earlier arrival times
   (a window partitioned by hour, at most one row per distinct arrival time);
3. across hours, the running maximum of hourly maxima (one row per hour).

The result is joined back to the messages on arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.timecalc import MICROS_PER_HOUR, micros_between


def arrival_watermarks(events: DataFrame, prior_max: Column | None = None) -> DataFrame:
    """Per distinct ``received_ts``: greatest ``event_ts`` received strictly earlier.

    ``prior_max`` adds the greatest scan time seen before these events (for
    example, in earlier micro-batches); it may depend on ``received_ts``.  Events with NULL ``event_ts`` do not
    move the watermark.
    """
    # One row per distinct arrival time; max skips NULL scan times, so an
    # arrival whose scans are all NULL keeps a NULL maximum.
    # Hours and order are counted from a zone-less instant, so the session's
    # time zone and its clock changes have no influence.
    micros = micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), "received_ts")
    scoped = events.groupBy("received_ts").agg(F.max("event_ts").alias("_m")).withColumn(
        "_hour", F.floor(micros / MICROS_PER_HOUR))
    within = Window.partitionBy("_hour").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    scoped = scoped.withColumn("_before_in_hour", F.max("_m").over(within))
    hours = scoped.groupBy("_hour").agg(F.max("_m").alias("_hm"))
    prefix = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_before_hour", F.max("_hm").over(prefix)).drop("_hm")
    seen = F.greatest(F.col("_before_in_hour"), F.col("_before_hour"))
    if prior_max is not None:
        seen = F.greatest(seen, prior_max)
    return scoped.join(hours, "_hour").select("received_ts", seen.alias("_seen_max"))


def classify_late(events: DataFrame, delay_hours: int = 48,
                  prior_max: Column | None = None) -> DataFrame:
    """Add ``watermark_ts`` and ``is_late`` to each event.

    NULL scan times are never late.  Equal arrival times do not affect each
    other's watermark.
    """
    marks = arrival_watermarks(events, prior_max)
    wm = F.timestamp_add("HOUR", F.lit(-delay_hours), F.col("_seen_max"))
    return events.join(marks, "received_ts").withColumn("watermark_ts", wm).withColumn(
        "is_late", F.coalesce(F.col("event_ts") < F.col("watermark_ts"), F.lit(False))
    ).drop("_seen_max")
