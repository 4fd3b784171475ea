"""How published daily figures changed afterwards, because scans arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.dedupe import dedupe_orders
from waybill.operators.lifecycle import order_lifecycle
from waybill.operators.marts import mart_kpi_daily
from waybill.sources.tables import Tables

FIGURES = {"shipments": "shipments", "on_time_pct": "on_time_pct", "avg_dwell_hours": "dwell_hours",
           "daily_total_cost": "total_cost"}


def received_in_time(t: Tables, delay_days: int) -> DataFrame:
    """Scans received before midnight ``delay_days`` days after the day of their shipment's order."""
    until = F.date_add(F.col("order_ts").cast("date"), delay_days).cast("timestamp_ntz")
    limits = t.shipments.select("shipment_id", "order_id").join(
        dedupe_orders(t.shop_orders), "order_id").select("shipment_id", until.alias("_until"))
    return t.stage_events.join(limits, "shipment_id").where("received_ts < _until").drop("_until")


def kpi_restatement(t: Tables, delay_days: int = 14) -> DataFrame:
    """Each order date's figures as published ``delay_days`` days later, beside the final ones.

    A late scan can add a journey to its day or remove one, as journeys with
    too many scans don't count.  A date without journeys has 0 shipments and no other figures.
    """
    def figures(tables, edition):
        return mart_kpi_daily(order_lifecycle(tables)).select(
            "order_date", *(F.col(c).alias(f"{edition}_{name}") for c, name in FIGURES.items()))

    both = figures(t.replace(stage_events=received_in_time(t, delay_days)), "published").join(
        figures(t, "final"), "order_date", "full").fillna(0, ["published_shipments", "final_shipments"])
    pairs = [(F.col(f"published_{name}"), F.col(f"final_{name}")) for name in FIGURES.values()]
    same = F.lit(True)
    for published, final in pairs:
        same = same & published.eqNullSafe(final)
    return both.select("order_date", *(c for pair in pairs for c in pair), (~same).alias("restated"))
