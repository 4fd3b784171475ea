"""One row per valid shipment journey, and what happens to the rest.

The lifecycle joins each shipment to its order, origin warehouse, lane and
carrier, and pivots its scanner events into six stage times.  A journey is
kept when it has exactly six scanner events, its DELIVERED scan is after its
SHIPPED scan, and the carrier's delivery is after the order.

Plan shape: the event pivot is a grouped aggregate (partial aggregation on
each input partition, so the unreadable-label placeholder key, which can hold
a large share of all scans, never reaches one task whole).  Shipments join
the pivot and the deduplicated orders with shuffle joins on their keys; the
three dimension tables are small and fixed, so Spark's size-checked
automatic broadcast (``spark.sql.autoBroadcastJoinThreshold``) sends them to
every task instead of shuffling the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill import STAGES
from waybill.functions.numeric import cents, exact_sum, round_ratio, rounded_mean
from waybill.functions.timecalc import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from waybill.operators.dedupe import dedupe_orders, spread
from waybill.operators.repair import repair_on_time_flag
from waybill.sources.tables import Tables

STAGE_COLUMNS = tuple(f"{s.lower()}_ts" for s in STAGES)

LIFECYCLE_COLUMNS = (
    "shipment_id", "order_id", "order_ts", "product_category", "order_value", "units",
    "warehouse_id", "warehouse_name", "origin_region", "carrier_id", "carrier_name",
    "service_level", "sla_days", "lane_id", "dest_region", "baseline_transit_days",
    *STAGE_COLUMNS,
    "promised_delivery_ts", "actual_delivery_ts", "on_time_flag", "shipping_cost",
    "late_penalty_cost", "warehouse_dwell_hours", "transit_days", "total_fulfilment_days",
    "sla_breach_days", "total_shipment_cost",
)


def pivot_stage_events(events: DataFrame, stages=STAGES) -> DataFrame:
    """One row per shipment id: latest time of each stage and the event count.

    A stage time is the latest non-NULL ``event_ts`` whose stage text equals
    the stage name exactly.  ``event_count`` counts distinct ``event_id``s, so
    a redelivered message counts once while a rescan under a new id counts
    twice.

    Two grouped aggregations: first per (shipment, event id), on messages
    dealt out by event id, which spreads even a very hot shipment id (such as
    the unreadable-label placeholder) across all partitions; then per
    shipment, which receives at most one partial row per partition and key.
    """
    stage_times = [
        F.max(F.when(F.col("stage") == s, F.col("event_ts"))).alias(f"{s.lower()}_ts")
        for s in stages
    ]
    messages = spread(events.select("shipment_id", "event_id", "stage", "event_ts"), "event_id")
    per_event = messages.groupBy("shipment_id", "event_id").agg(*stage_times)
    names = [f"{s.lower()}_ts" for s in stages]
    return per_event.groupBy("shipment_id").agg(
        *[F.max(n).alias(n) for n in names],
        F.count(F.lit(1)).cast("bigint").alias("event_count"))


def drop_orphan_events(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Keep events whose shipment exists."""
    return events.join(shipments.select("shipment_id"), "shipment_id", "left_semi")


def journey_metrics(df: DataFrame) -> DataFrame:
    """Add durations and total cost, unrounded.

    Dwell runs from the ORDERED scan to the SHIPPED scan; transit and
    fulfilment end at the DELIVERED scan; the SLA breach compares the
    carrier's recorded delivery with the promise, signed.
    """
    return df.withColumns({
        "warehouse_dwell_hours": micros_between("ordered_ts", "shipped_ts") / MICROS_PER_HOUR,
        "transit_days": micros_between("shipped_ts", "delivered_ts") / MICROS_PER_DAY,
        "total_fulfilment_days": micros_between("ordered_ts", "delivered_ts") / MICROS_PER_DAY,
        "sla_breach_days": micros_between("promised_delivery_ts", "actual_delivery_ts")
        / MICROS_PER_DAY,
        "total_shipment_cost": F.col("shipping_cost") + F.col("late_penalty_cost"),
    })


def valid_journey(n_events: int = 6):
    """The lifecycle's keep condition, on a joined journey row."""
    return ((F.col("event_count") == n_events)
            & (F.col("delivered_ts") > F.col("shipped_ts"))
            & (F.col("actual_delivery_ts") > F.col("order_ts")))


def filter_valid_journeys(df: DataFrame, n_events: int = 6) -> DataFrame:
    """Keep joined journeys with ``n_events`` events, DELIVERED after SHIPPED
    and the carrier's delivery after the order."""
    return df.where(valid_journey(n_events))


def enrich_shipments(t: Tables, shipments: DataFrame, pivot: DataFrame) -> DataFrame:
    """Join shipments to the pivot, the deduplicated order and the dimensions."""
    orders = dedupe_orders(t.shop_orders).select(
        "order_id", "order_ts", "product_category", "order_value", "units", "warehouse_id")
    warehouses = t.warehouses.select(
        "warehouse_id", "warehouse_name", F.col("region").alias("origin_region"))
    lanes = t.lanes.select("lane_id", "dest_region", "baseline_transit_days")
    carriers = t.carriers.select("carrier_id", "carrier_name", "service_level", "sla_days")
    return (shipments
            .join(pivot, "shipment_id")
            .join(orders, "order_id")
            .join(warehouses, "warehouse_id")
            .join(lanes, "lane_id")
            .join(carriers, "carrier_id", "left"))


def order_lifecycle(t: Tables, repair_flags: bool = True, n_events: int = 6) -> DataFrame:
    """The journey view: one row per valid shipment, in the documented columns.

    Orders are deduplicated, redelivered events count once, orphan events
    drop out in the inner join, and (by default) on-time flags that
    contradict delivery against promise are repaired first.
    """
    shipments = repair_on_time_flag(t.shipments) if repair_flags else t.shipments
    pivot = pivot_stage_events(t.stage_events).where(F.col("event_count") == n_events)
    rows = filter_valid_journeys(enrich_shipments(t, shipments, pivot), n_events)
    return journey_metrics(rows).select(*LIFECYCLE_COLUMNS)


def lifecycle_summary(life: DataFrame) -> DataFrame:
    """One row: clean count, on-time %, mean transit and dwell, spend, penalties."""
    m = _micro_columns(life)
    return m.agg(
        F.count(F.lit(1)).alias("total_shipments_clean"),
        round_ratio(F.sum("on_time_flag") * 100, F.count("on_time_flag"), 1).alias("on_time_pct"),
        rounded_mean(F.sum(F.col("_transit_us").cast("decimal(38,0)")), F.count("_transit_us"),
                     MICROS_PER_DAY, 2).alias("avg_transit_days"),
        rounded_mean(F.sum(F.col("_dwell_us").cast("decimal(38,0)")), F.count("_dwell_us"),
                     MICROS_PER_HOUR, 1).alias("avg_warehouse_dwell_hours"),
        round_ratio(F.sum(cents("total_shipment_cost")), F.lit(100), 0).alias("total_logistics_spend"),
        round_ratio(F.sum(cents("late_penalty_cost")), F.lit(100), 0).alias("total_late_penalties"),
    ).select(F.col("total_shipments_clean").cast("bigint"), "on_time_pct", "avg_transit_days",
             "avg_warehouse_dwell_hours", "total_logistics_spend", "total_late_penalties")


def _micro_columns(life: DataFrame) -> DataFrame:
    """Whole-microsecond durations recomputed from a lifecycle's timestamps."""
    return life.withColumns({
        "_dwell_us": micros_between("ordered_ts", "shipped_ts"),
        "_transit_us": micros_between("shipped_ts", "delivered_ts"),
        "_fulfil_us": micros_between("ordered_ts", "delivered_ts"),
        "_breach_us": micros_between("promised_delivery_ts", "actual_delivery_ts"),
    })


with_micros = _micro_columns


EXCLUSION_REASONS = (
    "missing_order", "missing_lane", "missing_warehouse", "no_events", "event_count_not_6",
    "delivered_not_after_shipped", "delivery_not_after_order", "kept",
)


def lifecycle_exclusions(t: Tables, n_events: int = 6) -> DataFrame:
    """Account for every shipment: kept, or the first reason it left the view.

    Reasons are checked in order: no order after deduplication, unknown lane,
    unknown or NULL order warehouse, no scanner events, an event count other
    than six, DELIVERED not after SHIPPED, delivery not after the order.
    """
    orders = dedupe_orders(t.shop_orders).select("order_id", "order_ts", "warehouse_id")
    warehouses = t.warehouses.select("warehouse_id").distinct().withColumn("_wh", F.lit(True))
    lanes = t.lanes.select("lane_id").distinct().withColumn("_lane", F.lit(True))
    pivot = pivot_stage_events(t.stage_events).select(
        "shipment_id", "shipped_ts", "delivered_ts", "event_count")
    rows = (t.shipments.select("shipment_id", "order_id", "lane_id", "actual_delivery_ts",
                               "late_penalty_cost")
            .join(orders.withColumn("_order", F.lit(True)), "order_id", "left")
            .join(lanes, "lane_id", "left")
            .join(warehouses, "warehouse_id", "left")
            .join(pivot, "shipment_id", "left"))
    reason = (F.when(F.col("_order").isNull(), "missing_order")
              .when(F.col("_lane").isNull(), "missing_lane")
              .when(F.col("_wh").isNull(), "missing_warehouse")
              .when(F.col("event_count").isNull(), "no_events")
              .when(F.col("event_count") != n_events, f"event_count_not_{n_events}")
              .when(~F.coalesce(F.col("delivered_ts") > F.col("shipped_ts"), F.lit(False)),
                    "delivered_not_after_shipped")
              .when(~F.coalesce(F.col("actual_delivery_ts") > F.col("order_ts"), F.lit(False)),
                    "delivery_not_after_order")
              .otherwise("kept"))
    return (rows.withColumn("reason", reason).groupBy("reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("shipments"),
                 exact_sum("late_penalty_cost").alias("late_penalty_cost")))
