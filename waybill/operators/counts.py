"""Row counts of loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.dedupe import dedupe_orders
from waybill.sources.tables import BASE_TABLES, Tables


def table_row_counts(t: Tables) -> DataFrame:
    """Rows per base table as loaded: orders after deduplication, events
    once per event id, the others as given."""
    frames = []
    for name in BASE_TABLES:
        df = t.get(name)
        if name == "shop_orders":
            n = dedupe_orders(df).agg(F.count(F.lit(1)).alias("row_count"))
        elif name == "stage_events":
            n = df.agg(F.count_distinct("event_id").alias("row_count"))
        else:
            n = df.agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(n.select(F.lit(name).alias("table_name"),
                               F.col("row_count").cast("bigint")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.orderBy("table_name")


def output_counts(named: dict[str, DataFrame], label: str = "table_name",
                  value: str = "row_count") -> DataFrame:
    """One row per named frame with its row count."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias(value))
              .select(F.lit(name).alias(label), value) for name, df in named.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.orderBy(label)
