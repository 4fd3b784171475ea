"""Approximate and sampled estimates for very large feeds.

Sketch-based aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) are mergeable, so Spark computes them per partition and combines
them after the shuffle without ever holding a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.lifecycle import drop_orphan_events, order_lifecycle
from waybill.session import checkpointed
from waybill.sources.tables import Tables


def approx_daily_distinct_shipments(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per scan date: exact event rows and approximate distinct shipments scanned.

    Redelivered copies count as rows; every shipment id, the placeholder
    included, counts toward the distinct estimate.
    """
    return events.where(F.col("event_ts").isNotNull()).groupBy(
        F.col("event_ts").cast("date").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.approx_count_distinct("shipment_id", rsd).cast("bigint").alias("approx_shipments"))


def approx_transit_quantiles_by_lane(life: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 95th percentile transit days per lane."""
    q = F.percentile_approx("transit_days", [0.5, 0.9, 0.95], accuracy)
    return life.where(F.col("transit_days").isNotNull()).groupBy("lane_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"), q.alias("_q")).select(
        "lane_id", "shipments",
        F.col("_q")[0].alias("p50_transit_days"), F.col("_q")[1].alias("p90_transit_days"),
        F.col("_q")[2].alias("p95_transit_days"))


def approx_dwell_quantiles_by_warehouse(life: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile warehouse dwell hours per warehouse."""
    q = F.percentile_approx("warehouse_dwell_hours", [0.5, 0.9], accuracy)
    return life.where(F.col("warehouse_dwell_hours").isNotNull()).groupBy("warehouse_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"), q.alias("_q")).select(
        "warehouse_id", "shipments",
        F.col("_q")[0].alias("p50_dwell_hours"), F.col("_q")[1].alias("p90_dwell_hours"))


def sampled_carrier_otd(t: Tables, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each carrier's on-time rate estimated from a Bernoulli sample of journeys,
    with a 95% normal-approximation margin.

    Shipments are sampled before anything is joined, so only their own scans
    are aggregated into journeys.
    """
    chosen = checkpointed(t.shipments.where(F.col("carrier_id").isNotNull()).sample(
        withReplacement=False, fraction=fraction, seed=seed))
    sample = order_lifecycle(t.replace(
        shipments=chosen, stage_events=drop_orphan_events(t.stage_events, chosen)))
    agg = sample.groupBy("carrier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sampled"),
        (F.avg(F.col("on_time_flag").cast("double")) * 100).alias("est_otd_pct"))
    p = F.col("est_otd_pct") / 100
    return agg.withColumn("margin_pct", 196 * F.sqrt(p * (1 - p) / F.col("sampled")))
