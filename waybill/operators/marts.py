"""The four KPI marts: daily, carrier, warehouse and lane.

Each mart is one grouped aggregate over lifecycle rows.  Sums are kept in
integer units (cents, microseconds) and every mean or percentage is rounded
once from exact totals, half away from zero.  Durations are recomputed from
the lifecycle's timestamps rather than averaged from its double columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.numeric import cents, round_ratio, rounded_mean
from waybill.functions.timecalc import MICROS_PER_DAY, MICROS_PER_HOUR
from waybill.operators.lifecycle import with_micros

_WIDE = "decimal(38,0)"


def _sum_wide(name: str) -> Column:
    return F.sum(F.col(name).cast(_WIDE))


def otd_pct(scale: int = 2) -> Column:
    """100 x mean on-time flag."""
    return round_ratio(F.sum("on_time_flag") * 100, F.count("on_time_flag"), scale)


def mean_days(micros_col: str, scale: int = 2) -> Column:
    return rounded_mean(_sum_wide(micros_col), F.count(micros_col), MICROS_PER_DAY, scale)


def mean_hours(micros_col: str, scale: int = 2) -> Column:
    return rounded_mean(_sum_wide(micros_col), F.count(micros_col), MICROS_PER_HOUR, scale)


def money_total(col: str, scale: int) -> Column:
    """Sum of a money column rounded to ``scale`` places, as a double."""
    return round_ratio(F.sum(cents(col)), F.lit(100), scale)


def mean_money(col: str, scale: int = 2) -> Column:
    return rounded_mean(F.sum(cents(col)), F.count(col), 100, scale)


def mart_kpi_daily(life: DataFrame) -> DataFrame:
    """Volume, on-time rate, durations, costs, units and revenue per order date."""
    m = with_micros(life).withColumn("order_date", F.col("order_ts").cast("date"))
    return m.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        F.sum("on_time_flag").cast("bigint").alias("on_time_shipments"),
        otd_pct(2).alias("on_time_pct"),
        mean_days("_transit_us").alias("avg_transit_days"),
        mean_hours("_dwell_us").alias("avg_dwell_hours"),
        money_total("shipping_cost", 2).alias("daily_shipping_cost"),
        money_total("late_penalty_cost", 2).alias("daily_penalty_cost"),
        money_total("total_shipment_cost", 2).alias("daily_total_cost"),
        F.sum("units").cast("bigint").alias("units_shipped"),
        money_total("order_value", 2).alias("revenue_shipped"),
    )


def mart_carrier_performance(life: DataFrame) -> DataFrame:
    """Service and cost per carrier; shipments without a carrier are left out."""
    m = with_micros(life).where(F.col("carrier_id").isNotNull())
    return m.groupBy("carrier_id", "carrier_name", "service_level", "sla_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        F.sum("on_time_flag").cast("bigint").alias("on_time_shipments"),
        otd_pct(2).alias("on_time_pct"),
        mean_days("_transit_us").alias("avg_transit_days"),
        mean_days("_breach_us").alias("avg_breach_days"),
        mean_money("shipping_cost").alias("avg_shipping_cost"),
        money_total("shipping_cost", 0).alias("total_shipping_spend"),
        money_total("late_penalty_cost", 0).alias("total_penalty_paid"),
        round_ratio(F.sum(cents("late_penalty_cost")) * 100, F.sum(cents("shipping_cost")), 2)
        .alias("penalty_pct_of_spend"),
    )


def mart_warehouse_performance(life: DataFrame) -> DataFrame:
    """Dwell, transit, fulfilment, on-time rate and penalties per origin warehouse."""
    m = with_micros(life)
    return m.groupBy("warehouse_id", "warehouse_name", F.col("origin_region").alias("region")).agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        mean_hours("_dwell_us").alias("avg_dwell_hours"),
        mean_days("_transit_us").alias("avg_transit_days"),
        mean_days("_fulfil_us").alias("avg_total_fulfilment_days"),
        otd_pct(2).alias("on_time_pct"),
        money_total("late_penalty_cost", 0).alias("total_penalty_paid"),
    )


def mart_lane_performance(life: DataFrame) -> DataFrame:
    """Transit against baseline, on-time rate and penalties per lane and origin.

    A lane used by orders of two warehouses yields two rows.
    """
    baseline_us = (F.col("baseline_transit_days").cast("decimal(38,2)") * MICROS_PER_DAY).cast(_WIDE)
    m = with_micros(life).withColumn("_drag_us", F.col("_transit_us").cast(_WIDE) - baseline_us)
    return m.groupBy(
        "lane_id", F.col("warehouse_id").alias("origin_warehouse_id"),
        F.col("warehouse_name").alias("origin_warehouse"), "dest_region",
        "baseline_transit_days",
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        mean_days("_transit_us").alias("avg_transit_days"),
        mean_days("_drag_us").alias("transit_drag_days"),
        otd_pct(2).alias("on_time_pct"),
        money_total("late_penalty_cost", 0).alias("total_penalty_paid"),
    )


MARTS = {
    "mart_kpi_daily": mart_kpi_daily,
    "mart_carrier_performance": mart_carrier_performance,
    "mart_warehouse_performance": mart_warehouse_performance,
    "mart_lane_performance": mart_lane_performance,
}
