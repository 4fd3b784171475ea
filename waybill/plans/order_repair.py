"""Repair of warehouses, regions and categories in the order feed, with a log of every change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.dedupe import ORDER_COLUMNS, dedupe_orders
from waybill.session import checkpointed
from waybill.sources.tables import Tables

REPAIRED = ("warehouse_id", "dest_region", "product_category")


def loose(text: Column) -> Column:
    """The text in lower case, trimmed, with one space for each run of white space."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def only(name: str) -> Column:
    """The group's value where it has a single one, else NULL."""
    return F.when(F.min(name) == F.max(name), F.min(name))


def spelling_repairs(orders: DataFrame) -> DataFrame:
    """Categories to respell: each with the most frequent of the spellings that match it loosely.

    Ties go to the smallest text.  Spellings that stay are left out, which
    keeps the table free of the categories that most orders have.
    """
    spellings = orders.where("product_category IS NOT NULL").groupBy("product_category").agg(
        F.count(F.lit(1)).alias("n")).withColumn("_key", loose(F.col("product_category")))
    best = spellings.groupBy("_key").agg(
        F.min(F.struct(-F.col("n"), F.col("product_category").alias("text"))).alias("best"))
    return spellings.join(best, "_key").where("product_category != best.text").select(
        "product_category", F.col("best.text").alias("_category"))


def repaired_orders(t: Tables) -> DataFrame:
    """Every order once, with its stored values and the repaired ones in ``new_<column>``.

    A missing or unknown warehouse, and a region that no lane serves, are taken
    from the lanes of the order's shipments if these agree; a region that only
    differs in case or white space from one that lanes serve takes its text.
    Where nothing or more than one value fits, the stored one stays.
    """
    orders = dedupe_orders(t.shop_orders)
    known = t.warehouses.select("warehouse_id").distinct()
    sites = known.withColumn("_site", F.lit(True))
    origins = known.select(F.col("warehouse_id").alias("origin_warehouse_id"), F.col("warehouse_id").alias("_origin"))
    lanes = t.lanes.join(origins, "origin_warehouse_id", "left").select("lane_id", "_origin", F.col("dest_region").alias("_region"))
    shipped = t.shipments.select("order_id", "lane_id").join(lanes, "lane_id").groupBy("order_id").agg(
        only("_origin").alias("_lane_site"), only("_region").alias("_lane_region"))
    served = t.lanes.where("dest_region IS NOT NULL").select("dest_region").distinct()
    alike = served.groupBy(loose(F.col("dest_region")).alias("_loose")).agg(only("dest_region").alias("_alike"))
    rows = (orders.withColumn("_loose", loose(F.col("dest_region")))
            .join(shipped, "order_id", "left").join(sites, "warehouse_id", "left")
            .join(served.withColumn("_served", F.lit(True)), "dest_region", "left").join(alike, "_loose", "left")
            .join(spelling_repairs(orders), "product_category", "left"))
    return rows.select(
        *ORDER_COLUMNS,
        F.when(F.col("_site").isNull(), F.col("_lane_site")).alias("new_warehouse_id"),
        F.when(F.col("_served").isNull(), F.coalesce("_alike", "_lane_region")).alias("new_dest_region"),
        F.col("_category").alias("new_product_category"),
    ).withColumns({f"new_{c}": F.coalesce(f"new_{c}", c) for c in REPAIRED})


def order_repair_run(t: Tables, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the repaired orders and the log of changed values; return both, read back.

    The orders go to ``<out_path>/orders``, the changes (``order_id``,
    ``column``, ``old_value``, ``new_value``) to ``<out_path>/changes``.
    """
    spark, root = t.shop_orders.sparkSession, out_path.rstrip("/")
    rows = checkpointed(repaired_orders(t))
    rows.select(*(F.col(f"new_{c}").alias(c) if c in REPAIRED else F.col(c) for c in ORDER_COLUMNS)).write.mode(
        "overwrite").parquet(f"{root}/orders")
    changes = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("old_value"), F.col(f"new_{c}").alias("new_value"))
                        for c in REPAIRED))
    rows.select("order_id", F.inline(changes)).where("NOT old_value <=> new_value").write.mode(
        "overwrite").parquet(f"{root}/changes")
    return spark.read.parquet(f"{root}/orders"), spark.read.parquet(f"{root}/changes")
