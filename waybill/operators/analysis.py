"""Cross-cutting views of journey performance over lifecycle rows.

Matrices, breakdowns and trends that separate slow lanes from slow carriers
and locate where dwell and lateness accumulate.  Each is a grouped aggregate
of the lifecycle (map-side partial aggregation, one shuffle on small keys);
windows run only over already-aggregated rows partitioned by warehouse, or
over a calendar whose size is the number of days covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill import STAGES
from waybill.functions.numeric import exact_sum, round_ratio, rounded_mean
from waybill.functions.timecalc import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between, year_month
from waybill.operators.dedupe import dedupe_orders
from waybill.operators.lifecycle import with_micros
from waybill.operators.marts import mean_days, mean_hours, otd_pct
from waybill.operators.repair import repair_on_time_flag

_WIDE = "decimal(38,0)"


def _drag_us() -> Column:
    baseline_us = (F.col("baseline_transit_days").cast("decimal(38,2)") * MICROS_PER_DAY).cast(_WIDE)
    return F.col("_transit_us").cast(_WIDE) - baseline_us


def carrier_lane_matrix(life: DataFrame) -> DataFrame:
    """Transit against baseline and on-time rate per lane and carrier cell."""
    m = with_micros(life).withColumn("_drag_us", _drag_us())
    return m.groupBy("lane_id", "carrier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        mean_days("_transit_us").alias("avg_transit_days"),
        mean_days("_drag_us").alias("transit_drag_days"),
        otd_pct(2).alias("otd_pct"),
        exact_sum("late_penalty_cost").alias("penalty_paid"))


def carrier_warehouse_matrix(life: DataFrame) -> DataFrame:
    """On-time rate, signed breach days and penalties per warehouse and carrier."""
    m = with_micros(life)
    return m.groupBy("warehouse_id", "carrier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        otd_pct(2).alias("otd_pct"),
        mean_days("_breach_us").alias("avg_breach_days"),
        exact_sum("late_penalty_cost").alias("penalty_paid"))


def category_performance(life: DataFrame) -> DataFrame:
    """Volume, revenue, on-time rate and penalties per product category as stored."""
    return life.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        F.sum("units").cast("bigint").alias("units"),
        exact_sum("order_value").alias("revenue"),
        exact_sum("late_penalty_cost").alias("penalty_paid"),
        otd_pct(2).alias("otd_pct"))


def dest_region_performance(life: DataFrame) -> DataFrame:
    """Transit, fulfilment, on-time rate and penalties per lane destination region."""
    m = with_micros(life)
    return m.groupBy("dest_region").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        mean_days("_transit_us").alias("avg_transit_days"),
        mean_days("_fulfil_us").alias("avg_fulfilment_days"),
        otd_pct(2).alias("otd_pct"),
        exact_sum("late_penalty_cost").alias("penalty_paid"))


def monthly_trend_by_warehouse(life: DataFrame) -> DataFrame:
    """Monthly volume, on-time rate, dwell and penalties per warehouse."""
    m = with_micros(life).withColumn("year_month", year_month("order_ts"))
    return m.groupBy("warehouse_id", "year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        otd_pct(2).alias("otd_pct"),
        mean_hours("_dwell_us").alias("avg_dwell_hours"),
        exact_sum("late_penalty_cost").alias("penalty_paid"))


# Consecutive milestone pairs and the name of the gap between them.
STAGE_GAPS = (
    ("pick_hours", "ordered_ts", "picked_ts"),
    ("pack_hours", "picked_ts", "packed_ts"),
    ("handover_hours", "packed_ts", "shipped_ts"),
    ("first_scan_hours", "shipped_ts", "in_transit_ts"),
    ("last_leg_hours", "in_transit_ts", "delivered_ts"),
)


def stage_duration_profile(life: DataFrame) -> DataFrame:
    """Mean hours between consecutive stages per warehouse."""
    m = life.withColumns({f"_{name}": micros_between(a, b) for name, a, b in STAGE_GAPS})
    return m.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        *[rounded_mean(F.sum(F.col(f"_{name}").cast(_WIDE)), F.count(f"_{name}"),
                       MICROS_PER_HOUR, 2).alias(name) for name, _, _ in STAGE_GAPS])


def sla_breach_histogram(life: DataFrame) -> DataFrame:
    """Deliveries per carrier by whole days early (negative) or late."""
    breach_day = F.floor(micros_between("promised_delivery_ts", "actual_delivery_ts")
                         / MICROS_PER_DAY).cast("bigint")
    return life.where(F.col("carrier_id").isNotNull()).groupBy(
        "carrier_id", breach_day.alias("breach_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        F.count_if(F.col("on_time_flag") == 1).cast("bigint").alias("on_time"))


def rolling_otd_7day(life: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day on-time rate per warehouse and order date.

    Daily counts are aggregated first; the calendar-range window then runs
    over at most one row per warehouse and day.
    """
    daily = life.groupBy("warehouse_id", F.col("order_ts").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("on_time_flag").alias("ok"))
    day_number = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("warehouse_id").orderBy(day_number)
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select(
        "warehouse_id", "order_date",
        F.sum("n").over(w).cast("bigint").alias("shipments_7d"),
        F.sum("ok").over(w).cast("bigint").alias("on_time_7d"),
    ).withColumn("otd_7d", round_ratio(F.col("on_time_7d") * 100, F.col("shipments_7d"), 2))


def open_shipments_by_day(life: DataFrame) -> DataFrame:
    """Shipments in transit at the end of each day, with daily handovers and deliveries.

    A journey counts on day d when it was shipped before the midnight that
    ends d and delivered at or after it.  Lifecycle journeys are delivered
    after they ship, so that is (shipped on or before d) minus (delivered on
    or before d): a running sum over one row per day.
    """
    ends = F.array(*[
        F.struct(F.col(ts).cast("date").alias("day"), F.lit(out).alias("shipped"), F.lit(1 - out).alias("delivered"))
        for ts, out in (("shipped_ts", 1), ("delivered_ts", 0))])
    counts = life.select(F.inline(ends)).groupBy("day").agg(
        F.sum("shipped").alias("shipped"), F.sum("delivered").alias("delivered"))
    by_day = Window.orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = counts.select("*", F.sum(F.col("shipped") - F.col("delivered")).over(upto).alias("in_transit"),
                         F.lead("day").over(by_day).alias("next"))
    # A day without handovers or deliveries repeats the count of the day before.
    until_next = F.sequence("day", F.coalesce(F.date_sub("next", 1), "day"))
    days = days.select("in_transit", "shipped", "delivered", F.posexplode(until_next).alias("gap", "day"))
    return days.select(
        "day", F.col("in_transit").cast("bigint"),
        *[F.when(F.col("gap") == 0, F.col(c)).otherwise(0).cast("bigint").alias(f"{c}_on_day")
          for c in ("shipped", "delivered")])


def stage_funnel(shipments: DataFrame, orders: DataFrame, events: DataFrame,
                 stages=STAGES) -> DataFrame:
    """Per order warehouse, how many shipments reached each stage.

    Scans are reduced to one row per shipment with a seen-flag per stage
    before joining, so the feed's hot keys never meet the join.
    """
    seen = events.groupBy("shipment_id").agg(*[
        F.max((F.col("stage") == s).cast("int")).alias(f"_{s.lower()}") for s in stages])
    o = dedupe_orders(orders).select("order_id", "warehouse_id")
    rows = shipments.select("shipment_id", "order_id").join(o, "order_id", "left").join(
        seen, "shipment_id", "left")
    return rows.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        *[F.count_if(F.col(f"_{s.lower()}") == 1).cast("bigint").alias(f"with_{s.lower()}")
          for s in stages])


def lane_promise_fit(life: DataFrame) -> DataFrame:
    """Per lane and carrier, deliveries within the promise against the lane's baseline transit.

    ``slack_days`` is what the promise leaves for handling; below zero the
    baseline alone breaks the promise, which is then ``unattainable``.
    """
    punctual = F.count_if(F.col("actual_delivery_ts") <= F.col("promised_delivery_ts"))
    slack = (F.col("sla_days") - F.col("baseline_transit_days")).cast("decimal(13,2)")
    return life.where(F.col("sla_days").isNotNull()).groupBy("lane_id", "carrier_id").agg(
        F.max("baseline_transit_days").alias("baseline_transit_days"), F.max("sla_days").alias("sla_days"),
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        round_ratio(punctual * 100, F.count(F.lit(1)), 2).alias("within_promise_pct"),
    ).withColumn("slack_days", slack).withColumn("unattainable", F.col("slack_days") < 0)


def warehouse_stage_sla(life: DataFrame, pick: float = 10, pack: float = 6, handover: float = 12) -> DataFrame:
    """Per warehouse, the share of journeys whose stages finish within a target number of hours.

    A journey counts for a stage when both of its times are known, and for
    ``all_pct`` when all four are.
    """
    targets = {"pick": pick, "pack": pack, "handover": handover}
    within = {name: micros_between(start, end) <= round(targets[name] * MICROS_PER_HOUR)
              for name, start, end in (("pick", "ordered_ts", "picked_ts"), ("pack", "picked_ts", "packed_ts"),
                                       ("handover", "packed_ts", "shipped_ts"))}
    known = within["pick"].isNotNull() & within["pack"].isNotNull() & within["handover"].isNotNull()
    within["all"] = F.when(known, within["pick"] & within["pack"] & within["handover"])
    return life.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        *[round_ratio(F.count_if(ok) * 100, F.count(ok), 2).alias(f"{name}_pct") for name, ok in within.items()])


def repair_impact(life: DataFrame) -> DataFrame:
    """Per carrier, on-time rate of clean journeys before and after flag repair.

    ``life`` holds the flags as stored.
    """
    rows = repair_on_time_flag(life.select(
        "carrier_id", "on_time_flag", F.col("on_time_flag").alias("_stored"),
        "actual_delivery_ts", "promised_delivery_ts"))
    return rows.groupBy("carrier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        F.count_if(~F.col("_stored").eqNullSafe(F.col("on_time_flag"))).cast("bigint")
        .alias("repaired_flags"),
        round_ratio(F.sum("_stored") * 100, F.count("_stored"), 2).alias("otd_before"),
        round_ratio(F.sum("on_time_flag") * 100, F.count("on_time_flag"), 2).alias("otd_after"))
