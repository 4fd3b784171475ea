"""What became of every order, across the order feed, shipments and scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.numeric import exact_sum
from waybill.functions.timecalc import year_month
from waybill.operators.dedupe import dedupe_orders
from waybill.operators.quality import canonical_stage


def order_accounts(orders: DataFrame, shipments: DataFrame, events: DataFrame) -> DataFrame:
    """One row per order id of either table, with its status, value and costs.

    The status is the first that applies: ``not_ordered`` (only in shipments),
    ``not_shipped``, ``not_scanned``, ``not_delivered`` (no DELIVERED scan) or
    ``delivered``.  Scans are reduced to one row per shipment before they meet
    the shipments, so the placeholder of unreadable labels costs one row.
    """
    scans = events.groupBy("shipment_id").agg(
        F.max(F.coalesce(canonical_stage(F.col("stage")) == "DELIVERED", F.lit(False))).alias("delivered"))
    shipped = shipments.select("shipment_id", "order_id", "shipping_cost", "late_penalty_cost").join(
        scans, "shipment_id", "left").groupBy("order_id").agg(
        F.max("delivered").alias("delivered"), F.lit(True).alias("shipped"),
        exact_sum("shipping_cost").alias("shipping_cost"), exact_sum("late_penalty_cost").alias("late_penalty_cost"))
    ordered = dedupe_orders(orders).select("order_id", "order_ts", "order_value", F.lit(True).alias("ordered"))
    status = (F.when(F.col("ordered").isNull(), "not_ordered").when(F.col("shipped").isNull(), "not_shipped")
              .when(F.col("delivered").isNull(), "not_scanned").when(~F.col("delivered"), "not_delivered")
              .otherwise("delivered"))
    return ordered.join(shipped, "order_id", "full").select(
        "order_id", year_month("order_ts").alias("year_month"), status.alias("status"),
        "order_value", "shipping_cost", "late_penalty_cost")


def order_reconciliation(accounts: DataFrame) -> DataFrame:
    """Orders, their value and their shipments' costs by order month and status."""
    def total(name):
        return F.coalesce(exact_sum(name), F.lit(0).cast("decimal(38,2)")).alias(name)

    return accounts.groupBy("year_month", "status").agg(
        F.count(F.lit(1)).alias("orders"), *map(total, ("order_value", "shipping_cost", "late_penalty_cost")))
