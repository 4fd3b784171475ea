"""Data of the dashboard's warehouse charts: each site beside the fleet, with the bar colour of the worst."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.numeric import cents, round_ratio
from waybill.functions.timecalc import MICROS_PER_DAY, MICROS_PER_HOUR
from waybill.operators.lifecycle import with_micros

_WIDE = "decimal(38,0)"
WORST, USUAL = "#B91C1C", "#0F6E6E"


def warehouse_charts(life: DataFrame) -> DataFrame:
    """One row per metric and warehouse: its value, the fleet's, the gap between them and a colour.

    Values are those of the warehouse mart; the fleet's are the same measures
    over all journeys.  The worst warehouse of each metric is marked, and for
    penalties the worst two; equal values go to the lowest id.
    """
    whole = Window.partitionBy()
    sums = with_micros(life).groupBy("warehouse_id").agg(
        F.min("warehouse_name").alias("warehouse_name"),
        *[F.sum(F.col(c).cast(_WIDE)).alias(f"{c}_sum") for c in ("_dwell_us", "_fulfil_us", "on_time_flag")],
        *[F.count(c).alias(f"{c}_n") for c in ("_dwell_us", "_fulfil_us", "on_time_flag")],
        F.sum(cents("late_penalty_cost")).cast(_WIDE).alias("paid"))

    def measure(name, total, n, unit, scale, high_is_bad=True):
        """A mean of whole numbers, of which ``unit`` make one; a sum when ``n`` is None."""
        count = F.col(n).cast(_WIDE) if n else F.lit(1).cast(_WIDE)
        fleet_total = F.sum(total).over(whole).cast(_WIDE)
        fleet_count = F.sum(n).over(whole).cast(_WIDE) if n else count
        times, per = unit
        value = round_ratio(F.col(total) * times, count * per, scale)
        gap = round_ratio((F.col(total) * fleet_count - fleet_total * count).cast(_WIDE) * 100,
                          (count * fleet_total).cast(_WIDE), 1)
        return F.struct(
            F.lit(name).alias("metric"), value.alias("value"),
            round_ratio(fleet_total * times, fleet_count * per, scale).alias("fleet_value"),
            (gap if n else F.lit(None).cast("double")).alias("gap_pct"),
            (value if high_is_bad else -value).alias("badness"), F.lit(1 if n else 2).alias("marked"))

    rows = sums.select("warehouse_id", "warehouse_name", F.array(
        measure("avg_dwell_hours", "_dwell_us_sum", "_dwell_us_n", (1, MICROS_PER_HOUR), 2),
        measure("on_time_pct", "on_time_flag_sum", "on_time_flag_n", (100, 1), 2, high_is_bad=False),
        measure("avg_total_fulfilment_days", "_fulfil_us_sum", "_fulfil_us_n", (1, MICROS_PER_DAY), 2),
        measure("total_penalty_paid", "paid", None, (1, 100), 0)).alias("measures"))
    rows = rows.select("warehouse_id", "warehouse_name", F.inline("measures"))
    place = F.row_number().over(Window.partitionBy("metric").orderBy(F.desc_nulls_last("badness"), "warehouse_id"))
    return rows.select(
        "metric", "warehouse_id", "warehouse_name", "value", "fleet_value", "gap_pct",
        F.when((place <= F.col("marked")) & F.col("value").isNotNull(), WORST).otherwise(USUAL).alias("colour"))
