"""How shipments move through the stages and pile up in warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill import STAGES
from waybill.functions.numeric import exact_sum, round_ratio, rounded_mean
from waybill.functions.timecalc import MICROS_PER_HOUR, micros_between
from waybill.operators.dedupe import dedupe_event_feed
from waybill.operators.quality import canonical_stage

OTHER = "OTHER"


def journey_path_variants(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every distinct order of stages with its share of all shipments, mean duration and penalties.

    A path names a shipment's scans by time, ties by stage order and then by
    id, each message once; text that is no stage counts as OTHER and double
    scans appear twice.  Shipments without timed scans have the empty path.
    """
    stage = F.coalesce(canonical_stage(F.col("stage")), F.lit(OTHER))
    order = F.array_position(F.array(*map(F.lit, (*STAGES, OTHER))), stage)
    scans = (dedupe_event_feed(events).where("event_ts IS NOT NULL")
             .join(shipments.select("shipment_id"), "shipment_id", "left_semi")
             .groupBy("shipment_id").agg(
                 F.array_sort(F.collect_list(F.struct("event_ts", order.alias("order"), "event_id", stage.alias("stage"))))
                 .alias("scans"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
             .select("shipment_id", F.array_join("scans.stage", " > ").alias("path"),
                     micros_between("first", "last").alias("duration")))
    total = shipments.agg(F.count(F.lit(1))).scalar()
    return (shipments.select("shipment_id", "late_penalty_cost").join(scans, "shipment_id", "left")
            .groupBy(F.coalesce("path", F.lit("")).alias("path")).agg(
                F.count(F.lit(1)).alias("shipments"),
                rounded_mean(F.sum(F.col("duration").cast("decimal(38,0)")), F.count("duration"), MICROS_PER_HOUR, 2)
                .alias("avg_hours"),
                exact_sum("late_penalty_cost").alias("late_penalty_cost"))
            .select("path", "shipments", round_ratio(F.col("shipments") * 100, total, 2).alias("share_pct"),
                    "avg_hours", "late_penalty_cost"))


def warehouse_load_at_order(life: DataFrame) -> DataFrame:
    """For each journey, the orders still open in its warehouse when it was ordered.

    An order is open after its ordering and until its shipping, both strictly.
    Openings and closings are counted along the time line: a running count
    per warehouse over whole days, and one within each day, so no task reads
    more than one warehouse's day.
    """
    was_open = F.coalesce(F.col("shipped_ts") > F.col("ordered_ts"), F.lit(False))
    def moment(at, step, change, asks):
        return F.struct(at.alias("at"), F.lit(step).alias("step"), F.lit(change).alias("change"), F.lit(asks).alias("asks"))

    opened, closed = (F.when(was_open, F.col(c)) for c in ("ordered_ts", "shipped_ts"))
    # At the same second closings come first, then the question, then openings.
    moments = F.array(moment(closed, 0, -1, False), moment(F.col("ordered_ts"), 1, 0, True), moment(opened, 2, 1, False))
    steps = life.select("shipment_id", "warehouse_id", F.inline(moments)).where("at IS NOT NULL").withColumn(
        "day", F.col("at").cast("date"))
    days = steps.groupBy("warehouse_id", "day").agg(F.sum("change").alias("change"))
    before = Window.partitionBy("warehouse_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("warehouse_id", "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("warehouse_id", "day").orderBy("at", "step")
    counted = (steps.withColumn("today", F.sum("change").over(within)).where("asks")
               .join(days, ["warehouse_id", "day"])
               .select("shipment_id", (F.col("carried") + F.col("today")).cast("bigint").alias("open_orders")))
    return life.select("shipment_id", "warehouse_id", "ordered_ts", "warehouse_dwell_hours").join(
        counted, "shipment_id", "left").select(
        "shipment_id", "warehouse_id", "ordered_ts", "open_orders", "warehouse_dwell_hours")
