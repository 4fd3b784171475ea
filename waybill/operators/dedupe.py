"""First-row-per-key deduplication of the raw feeds.

Both operators keep one row per key chosen by an explicit ordering, using a
grouped ``min`` over a struct of the ordering columns.  Spark compares
structs field by field with NULLs first.  Orders are combined before the
shuffle; scanner messages, which hardly ever repeat, are dealt out first, so
that no task sorts all messages of a large input file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("order_id", "order_ts", "warehouse_id", "dest_region",
                 "product_category", "order_value", "units")
EVENT_COLUMNS = ("event_id", "shipment_id", "stage", "event_ts", "received_ts")


def first_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per ``key``: the smallest by ``order_by`` then the other columns.

    Ties on every column mean the rows are equal, so any one serves.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    ordering = list(order_by) + rest
    best = F.min(F.struct(*[F.col(c) for c in ordering])).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in ordering])
            .select(*df.columns))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all of ``spark.sql.shuffle.partitions``.

    Adaptive execution does not merge these partitions, so that what a task
    must hold to sort or group its rows stays a fixed share of the table.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """Keep the earliest version of each order.

    Re-sent orders repeat an ``order_id`` with a later ``order_ts``; exact
    repeats collapse.  Ties on time go to the row smallest by warehouse,
    destination, category, value and units, NULLs first.
    """
    return first_per_key(orders.select(*ORDER_COLUMNS), "order_id",
                         ["order_ts", "warehouse_id", "dest_region",
                          "product_category", "order_value", "units"])


def dedupe_event_feed(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: redelivered scanner messages collapse.

    Copies of a message are identical; should they ever differ, the earliest
    ``received_ts`` wins, then the smallest shipment, stage and scan time.
    """
    return first_per_key(spread(events.select(*EVENT_COLUMNS), "event_id"), "event_id",
                         ["received_ts", "shipment_id", "stage", "event_ts"])
