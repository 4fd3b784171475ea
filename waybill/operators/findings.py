"""Business findings over the marts and the lifecycle.

The ranking questions read mart rows, whose size is bounded by the number of
carriers, warehouses, lanes or days, not by shipment volume; ranking windows
over them run in one small task by design.  Values read from a mart are the
already-rounded mart values; any further mean or share is rounded once from
exact decimal arithmetic on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.numeric import cents, round_ratio, rounded_mean
from waybill.functions.timecalc import MICROS_PER_HOUR
from waybill.operators.lifecycle import with_micros

_WIDE = "decimal(38,0)"



def _all_rows() -> Window:
    """A window over all rows, for totals beside mart-sized rows."""
    return Window.partitionBy()


def _hundredths(col: str) -> Column:
    """A mart value with at most two decimals as a whole number of hundredths."""
    return (F.col(col).cast("decimal(38,2)") * 100).cast(_WIDE)


def _rank(*order: Column) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def carrier_scorecard(carrier_mart: DataFrame) -> DataFrame:
    """Carriers from best to worst on-time rate, with signed lateness and penalties."""
    return carrier_mart.select(
        _rank(F.col("on_time_pct").desc_nulls_first(), F.col("carrier_id").asc_nulls_first())
        .alias("rank"),
        "carrier_id", "carrier_name", "service_level", "shipments",
        F.col("on_time_pct").alias("otd_pct"),
        F.col("avg_breach_days").alias("avg_days_late"),
        F.col("total_penalty_paid").alias("penalty_usd"),
        F.col("penalty_pct_of_spend").alias("penalty_pct"),
    ).orderBy("rank")


def warehouse_bottleneck(warehouse_mart: DataFrame) -> DataFrame:
    """Warehouses from longest to shortest mean dwell."""
    return warehouse_mart.select(
        _rank(F.col("avg_dwell_hours").desc_nulls_first(), F.col("warehouse_id").asc_nulls_first())
        .alias("rank"),
        "warehouse_id", "warehouse_name", "region", "shipments", "avg_dwell_hours",
        "avg_transit_days", "avg_total_fulfilment_days", "on_time_pct", "total_penalty_paid",
    ).orderBy("rank")


def service_level_comparison(carrier_mart: DataFrame) -> DataFrame:
    """Cost and reliability per service level, as unweighted means over carriers."""
    grouped = carrier_mart.groupBy("service_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("carriers"),
        F.sum("shipments").cast("bigint").alias("total_shipments"),
        rounded_mean(F.sum(_hundredths("on_time_pct")), F.count("on_time_pct"), 100, 2)
        .alias("avg_otd_pct"),
        rounded_mean(F.sum(_hundredths("avg_shipping_cost")), F.count("avg_shipping_cost"), 100, 2)
        .alias("avg_cost_per_shipment"),
        F.sum("total_penalty_paid").alias("total_penalty_paid"),
    )
    return grouped.select(
        _rank(F.col("avg_otd_pct").desc_nulls_first(), F.col("service_level").asc_nulls_first())
        .alias("rank"),
        "service_level", "carriers", "total_shipments", "avg_otd_pct", "avg_cost_per_shipment",
        "total_penalty_paid",
    ).orderBy("rank")


def service_level_ratios(levels: DataFrame, a: str = "Express", b: str = "Economy") -> DataFrame:
    """How many times more level ``a`` costs than ``b``, and how many times
    better ``b`` delivers on time, from the rounded level means."""
    def pick(level: str, col: str) -> Column:
        return F.max(F.when(F.col("service_level") == level, _hundredths(col)))
    return levels.agg(
        round_ratio(pick(a, "avg_cost_per_shipment"), pick(b, "avg_cost_per_shipment"), 1)
        .alias("cost_multiple"),
        round_ratio(pick(b, "avg_otd_pct"), pick(a, "avg_otd_pct"), 1).alias("otd_multiple"),
    )


def top_penalty_lanes(lane_mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lanes that paid most penalties, with each one's share of all lanes."""
    ranked = lane_mart.select(
        "*", F.sum(_hundredths("total_penalty_paid")).over(_all_rows()).alias("_total"), _rank(F.col("total_penalty_paid").desc_nulls_last(), F.col("lane_id").asc_nulls_first(),
                   F.col("origin_warehouse_id").asc_nulls_first()).alias("rank"))
    top = ranked.where(F.col("rank") <= k)
    return top.select(
        "rank", "lane_id", "origin_warehouse_id", "origin_warehouse", "dest_region", "shipments",
        "avg_transit_days", F.col("transit_drag_days").alias("days_over_baseline"), "on_time_pct",
        F.col("total_penalty_paid").alias("penalty_usd"),
        round_ratio(_hundredths("total_penalty_paid") * 100, F.col("_total"), 2)
        .alias("pct_of_total_penalty"),
    ).orderBy("rank")


def lane_penalty_pareto(lane_mart: DataFrame, tiles: int = 5) -> DataFrame:
    """Penalty share of the worst fifth of lanes against the other four fifths."""
    tile = F.ntile(tiles).over(Window.orderBy(
        F.col("total_penalty_paid").desc_nulls_last(), F.col("lane_id").asc_nulls_first(),
        F.col("origin_warehouse_id").asc_nulls_first()))
    label = F.when(tile == 1, F.lit(f"Top {100 // tiles}% of lanes (worst)")).otherwise(
        F.lit(f"Other {100 - 100 // tiles}% of lanes"))
    grouped = lane_mart.withColumn("lane_group", label).groupBy("lane_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("lane_count"),
        F.sum("total_penalty_paid").alias("penalty_usd"),
        F.sum(_hundredths("total_penalty_paid")).alias("_p"))
    return grouped.select(
        "lane_group", "lane_count", "penalty_usd",
        round_ratio(F.col("_p") * 100, F.sum("_p").over(_all_rows()), 1).alias("pct_of_total"),
    ).orderBy(F.col("penalty_usd").desc())


def monthly_otd_trend(daily_mart: DataFrame) -> DataFrame:
    """Monthly shipments, volume-weighted on-time rate and penalties."""
    return daily_mart.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.sum("shipments").cast("bigint").alias("shipments"),
        round_ratio(F.sum("on_time_shipments") * 100, F.sum("shipments"), 2).alias("otd_pct"),
        round_ratio(F.sum(_hundredths("daily_penalty_cost")), F.lit(100), 0).alias("monthly_penalty"),
    ).orderBy("year_month")


# Average seconds per month (365.25 days / 12), for the annualised run rate.
SECONDS_PER_MONTH = 2_629_800


def headline_impact(life: DataFrame) -> DataFrame:
    """Network totals, penalties as a share of spend and the annualised
    penalty run rate over the span of order times."""
    span = F.timestamp_diff("SECOND", F.min("order_ts"), F.max("order_ts"))
    pen = F.sum(cents("late_penalty_cost"))
    ship = F.sum(cents("shipping_cost"))
    return life.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_shipments"),
        round_ratio(F.sum("on_time_flag") * 100, F.count("on_time_flag"), 1).alias("overall_otd_pct"),
        round_ratio(ship, F.lit(100), 0).alias("total_shipping_spend"),
        round_ratio(pen, F.lit(100), 0).alias("total_late_penalties"),
        round_ratio(pen * 100, ship, 1).alias("penalty_pct_of_spend"),
        round_ratio(pen.cast(_WIDE) * 12 * SECONDS_PER_MONTH, span.cast(_WIDE) * 100, 0)
        .alias("annualized_penalty_run_rate"),
    )


def warehouse_vs_fleet(life: DataFrame) -> DataFrame:
    """Each warehouse's dwell and on-time rate beside the fleet's (which
    includes it), with the percentage dwell gap."""
    m = with_micros(life)
    per = m.groupBy("warehouse_id", "warehouse_name").agg(
        F.sum(F.col("_dwell_us").cast(_WIDE)).alias("ds"), F.count("_dwell_us").alias("dn"),
        F.sum("on_time_flag").alias("fs"), F.count("on_time_flag").alias("fn"))
    # Fleet totals: each shipment belongs to exactly one warehouse row.
    fds, fdn = F.sum("ds").over(_all_rows()), F.sum("dn").over(_all_rows())
    ffs, ffn = F.sum("fs").over(_all_rows()), F.sum("fn").over(_all_rows())
    gap_num = (F.col("ds") * fdn - fds * F.col("dn")) * 100
    gap_den = F.col("dn").cast(_WIDE) * fds
    return per.select(
        "warehouse_id", "warehouse_name",
        rounded_mean(F.col("ds"), F.col("dn"), MICROS_PER_HOUR, 2).alias("avg_dwell_hours"),
        rounded_mean(fds, fdn, MICROS_PER_HOUR, 2).alias("fleet_dwell_hours"),
        F.when(F.col("dn") > 0, round_ratio(gap_num, gap_den, 1)).alias("dwell_gap_pct"),
        round_ratio(F.col("fs") * 100, F.col("fn"), 2).alias("on_time_pct"),
        round_ratio(ffs * 100, ffn, 2).alias("fleet_on_time_pct"),
    )


def worst_warehouse_by_metric(warehouse_mart: DataFrame) -> DataFrame:
    """The worst warehouse on dwell, on-time rate and fulfilment time.

    Highest is worst for the durations, lowest for the on-time rate; NULLs
    are skipped and ties go to the lowest warehouse id.
    """
    metrics = [("avg_dwell_hours", -1), ("on_time_pct", 1), ("avg_total_fulfilment_days", -1)]
    long = warehouse_mart.select(
        "warehouse_id", "warehouse_name",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"),
                     (F.col(name) * direction).cast("double").alias("sort_key"))
            for name, direction in metrics])).alias("m"),
    ).select("warehouse_id", "warehouse_name", "m.*").where(F.col("value").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.col("sort_key").asc(), F.col("warehouse_id").asc())
    return (long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("metric", "warehouse_id", "warehouse_name", "value"))


def top_penalty_warehouses(warehouse_mart: DataFrame, k: int = 2) -> DataFrame:
    """Warehouses that paid most penalties, with running total and running share."""
    order = [F.col("total_penalty_paid").desc_nulls_last(), F.col("warehouse_id").asc_nulls_first()]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = warehouse_mart.select(
        F.sum(_hundredths("total_penalty_paid")).over(_all_rows()).alias("_total"),
        _rank(*order).alias("rank"), "warehouse_id", "warehouse_name",
        F.col("total_penalty_paid").alias("penalty_usd"),
        F.sum("total_penalty_paid").over(running).alias("running_penalty_usd"),
        F.sum(_hundredths("total_penalty_paid")).over(running).alias("_run"))
    return ranked.where(F.col("rank") <= k).select(
        "rank", "warehouse_id", "warehouse_name", "penalty_usd", "running_penalty_usd",
        round_ratio(F.col("_run") * 100, F.col("_total"), 1).alias("running_pct_of_total"),
    ).orderBy("rank")


def worst_lanes_by_otd(lane_mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lanes with the lowest on-time rate."""
    ranked = lane_mart.select(
        _rank(F.col("on_time_pct").asc_nulls_last(), F.col("lane_id").asc_nulls_first(),
              F.col("origin_warehouse_id").asc_nulls_first()).alias("rank"),
        "lane_id", "origin_warehouse_id", "origin_warehouse", "dest_region", "shipments",
        "on_time_pct")
    return ranked.where(F.col("rank") <= k).orderBy("rank")


def carrier_cost_scorecard(carrier_mart: DataFrame) -> DataFrame:
    """Shipments, on-time rate, breach days, shipping cost and penalties per carrier."""
    return carrier_mart.select(
        "carrier_id", "carrier_name", "shipments", "on_time_pct", "avg_breach_days",
        "avg_shipping_cost", "total_penalty_paid").orderBy("carrier_id")
