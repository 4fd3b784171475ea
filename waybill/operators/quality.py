"""The seven data-quality tests, their report, and feed diagnostics.

Tests read the base tables, not the cleaned journey view:

T1 scanner events whose shipment does not exist,
T2 shipments with a DELIVERED scan strictly before a SHIPPED scan,
T3 shipments delivered strictly before their order was placed,
T4 shipments with no carrier,
T5 repeated order ids (zero once orders are deduplicated),
T6 on-time flags that contradict delivery against promise,
T7 shipments flagged late that carry no penalty.

Each test returns its offending rows; :func:`dq_test_report` reduces them to
counts graded against expected counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill import STAGES
from waybill.functions.timecalc import seconds_between, year_month
from waybill.operators.dedupe import dedupe_event_feed, dedupe_orders
from waybill.operators.repair import flag_mismatch
from waybill.sources.tables import Tables

TEST_RULES = {
    "T1": "stage event shipment_id exists in shipments",
    "T2": "no DELIVERED scan strictly before a SHIPPED scan",
    "T3": "actual delivery not before the order time",
    "T4": "carrier_id is recorded",
    "T5": "order_id is unique after deduplication",
    "T6": "on_time_flag agrees with delivery against promise",
    "T7": "late shipments carry a late penalty",
}


def dq_orphan_events(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """T1: events (one per event id) whose shipment id matches no shipment.

    The anti-join runs first, so only orphan rows are deduplicated: the feed
    is shuffled once by shipment id and then only the orphans by event id.
    The join hashes the shipment ids and lets the scans pass, so that the many
    scans of the unreadable-label placeholder are never sorted in one task.  Copies of a message share its shipment id, so the order of
    the two steps does not change the result.
    """
    orphans = events.join(shipments.select("shipment_id").hint("shuffle_hash"), "shipment_id", "left_anti")
    return dedupe_event_feed(orphans).select(
        "event_id", "shipment_id", "stage", "event_ts", "received_ts")


def stage_order_bounds(events: DataFrame, first: str = "SHIPPED", then: str = "DELIVERED") -> DataFrame:
    """Per shipment: earliest ``then`` scan and latest ``first`` scan."""
    return events.groupBy("shipment_id").agg(
        F.min(F.when(F.col("stage") == then, F.col("event_ts"))).alias("first_delivered_ts"),
        F.max(F.when(F.col("stage") == first, F.col("event_ts"))).alias("last_shipped_ts"))


def dq_stage_order(events: DataFrame, first: str = "SHIPPED", then: str = "DELIVERED") -> DataFrame:
    """T2: shipments with some ``then`` scan strictly before some ``first`` scan.

    Such a pair exists exactly when the earliest ``then`` precedes the latest
    ``first``, so one grouped min/max replaces the pairwise self-join.
    """
    return stage_order_bounds(events, first, then).where(
        F.col("first_delivered_ts") < F.col("last_shipped_ts"))


def dq_negative_transit(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """T3: shipments whose carrier delivery precedes their (deduplicated) order."""
    o = dedupe_orders(orders).select("order_id", "order_ts")
    return shipments.join(o, "order_id").where(
        F.col("actual_delivery_ts") < F.col("order_ts")
    ).select("shipment_id", "order_id", "order_ts", "actual_delivery_ts")


def dq_missing_carrier(shipments: DataFrame) -> DataFrame:
    """T4: shipments with a NULL carrier (blank strings are not NULL)."""
    return shipments.where(F.col("carrier_id").isNull()).select("shipment_id", "order_id", "lane_id")


def dq_duplicate_orders(orders: DataFrame) -> DataFrame:
    """T5 before deduplication: order ids on more than one row, with surplus rows."""
    return orders.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_distinct("order_ts").cast("bigint").alias("distinct_order_ts"),
    ).where(F.col("copies") > 1).select(
        "order_id", "copies", (F.col("copies") - 1).alias("surplus"), "distinct_order_ts")


def dq_flag_mismatch(shipments: DataFrame) -> DataFrame:
    """T6: stored flag contradicts delivery against promise."""
    return shipments.where(flag_mismatch()).select(
        "shipment_id", "on_time_flag",
        seconds_between("promised_delivery_ts", "actual_delivery_ts").alias("late_seconds"))


def late_without_penalty() -> Column:
    return (F.col("on_time_flag") == 0) & (F.col("late_penalty_cost") == 0)


def dq_late_without_penalty(shipments: DataFrame) -> DataFrame:
    """T7: flagged late (as stored) with a zero penalty."""
    return shipments.where(late_without_penalty()).select(
        "shipment_id", "carrier_id",
        seconds_between("promised_delivery_ts", "actual_delivery_ts").alias("late_seconds"))


def dq_test_report(t: Tables, expected: dict[str, int] | None = None) -> DataFrame:
    """One row per test with its bad-row count, graded against ``expected``.

    A test passes only when its count equals the expected count (default 0),
    so fewer failures than expected also fail.  T4, T6 and T7 share one scan
    of shipments.
    """
    expected = {k: int(v) for k, v in (expected or {}).items()}
    orders = dedupe_orders(t.shop_orders)
    spark = t.shipments.sparkSession
    counts = [
        dq_orphan_events(t.stage_events, t.shipments).agg(F.count(F.lit(1)).alias("T1")),
        dq_stage_order(t.stage_events).agg(F.count(F.lit(1)).alias("T2")),
        dq_negative_transit(t.shipments, orders).agg(F.count(F.lit(1)).alias("T3")),
        t.shipments.agg(
            F.count_if(F.col("carrier_id").isNull()).alias("T4"),
            F.count_if(F.coalesce(flag_mismatch(), F.lit(False))).alias("T6"),
            F.count_if(F.coalesce(late_without_penalty(), F.lit(False))).alias("T7")),
        orders.agg((F.count(F.lit(1)) - F.count_distinct("order_id")).alias("T5")),
    ]
    frames = []
    for frame in counts:
        for test in frame.columns:
            frames.append(frame.select(F.lit(test).alias("test_id"),
                                       F.col(test).cast("bigint").alias("bad_rows")))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    rules = spark.createDataFrame(
        [(k, v, expected.get(k, 0)) for k, v in TEST_RULES.items()],
        "test_id string, rule string, expected_failures bigint")
    return result.join(rules, "test_id").select(
        "test_id", "rule", "bad_rows", "expected_failures",
        F.when(F.col("bad_rows") == F.col("expected_failures"), "PASS").otherwise("FAIL")
        .alias("status")).orderBy("test_id")


def dq_monthly_trend(t: Tables) -> DataFrame:
    """Monthly counts of shipments failing each shipment-level test, by order month."""
    orders = dedupe_orders(t.shop_orders).select("order_id", "order_ts")
    t2 = dq_stage_order(t.stage_events).select("shipment_id", F.lit(True).alias("_t2"))
    rows = (t.shipments.join(orders, "order_id")
            .join(t2, "shipment_id", "left")
            .withColumn("year_month", year_month("order_ts")))

    def flag(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")

    return rows.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        flag(F.col("_t2")).alias("t2_stage_order"),
        flag(F.col("actual_delivery_ts") < F.col("order_ts")).alias("t3_negative_transit"),
        flag(F.col("carrier_id").isNull()).alias("t4_missing_carrier"),
        flag(flag_mismatch()).alias("t6_flag_mismatch"),
        flag(late_without_penalty()).alias("t7_late_without_penalty"),
    ).orderBy("year_month")


def stage_rescan_report(events: DataFrame) -> DataFrame:
    """Shipment stages scanned under more than one event id."""
    return events.groupBy("shipment_id", "stage").agg(
        F.count_distinct("event_id").cast("bigint").alias("scans"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
    ).where(F.col("scans") > 1)


def canonical_stage(col: Column, stages=STAGES) -> Column:
    """The stage name a variant was meant to be, or NULL.

    Trims, upper-cases and turns each run of inner white space into one
    underscore, then accepts the result only if it is a stage name.
    """
    cleaned = F.upper(F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\s+", "_"))
    return F.when(cleaned.isin(*stages), cleaned)


def stage_text_anomalies(events: DataFrame, stages=STAGES) -> DataFrame:
    """Stage values that are not one of the exact stage names."""
    odd = events.where(~F.col("stage").isin(*stages) | F.col("stage").isNull())
    return odd.groupBy("stage").agg(
        F.count_distinct("event_id").cast("bigint").alias("events"),
        F.count_distinct("shipment_id").cast("bigint").alias("shipments"),
    ).withColumn("canonical_stage", canonical_stage(F.col("stage"), stages))


def hot_shipment_keys(events: DataFrame, shipments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` shipment ids with most distinct events and their share of the feed.

    The share's denominator is the sum of the per-shipment counts (each
    event id belongs to one shipment), read as a scalar subquery over the
    same aggregate, whose shuffle Spark reuses.  Only the ``k`` winners are
    broadcast to look up whether they are known shipments.
    """
    per = events.groupBy("shipment_id").agg(F.count_distinct("event_id").cast("bigint").alias("events"))
    total = per.agg(F.sum("events")).scalar()
    top = per.orderBy(F.col("events").desc(), F.col("shipment_id").asc()).limit(k)
    known = shipments.select("shipment_id").join(
        F.broadcast(top.select("shipment_id")), "shipment_id", "left_semi"
    ).distinct().withColumn("known", F.lit(True))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("events").desc(), F.col("shipment_id").asc())).cast("int"))
    return (ranked.join(known, "shipment_id", "left")
            .select("rank", "shipment_id", "events",
                    (F.col("events") / total).cast("double").alias("share"),
                    F.coalesce(F.col("known"), F.lit(False)).alias("known"))
            .orderBy("rank"))


def scan_backlog_by_day(events: DataFrame, threshold_hours: int = 1) -> DataFrame:
    """Per scan date and exact stage text: scanner messages (once per event id)
    that reached the feed more than ``threshold_hours`` after the scan, with
    the share and the longest delay, to size feed delays before they reach
    the daily mart.  Messages with no scan time are left out."""
    delay_s = F.timestamp_diff("SECOND", F.col("event_ts"), F.col("received_ts"))
    late = delay_s > threshold_hours * 3600
    per_event = events.where(F.col("event_ts").isNotNull()).groupBy("event_id").agg(
        F.min(F.struct("received_ts", "shipment_id", "stage", "event_ts")).alias("_e")
    ).select("_e.*")
    return per_event.groupBy(F.col("event_ts").cast("date").alias("scan_date"), "stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(late).cast("bigint").alias("late_scans"),
        (F.max(delay_s) / 3600.0).alias("max_delay_hours"),
    ).withColumn("late_share", F.col("late_scans") / F.col("events"))
