"""Dates on which a lane's transit time shifted for good."""

from __future__ import annotations

from itertools import accumulate
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.numeric import round_ratio, rounded_mean
from waybill.functions.timecalc import MICROS_PER_DAY, micros_between

_WIDE = "decimal(38,0)"
PENALTY = 3.0
SAME = 1e-12  # costs closer than this share of a lane's whole spread count as equal


def best_periods(counts: list[int], totals: list[int], squares: list[int], penalty: float = PENALTY) -> list[int]:
    """Number the period of each day, given each day's count, sum and sum of squares.

    Of all ways to cut the days into successive periods, takes the one with the
    lowest sum of squared distances to the periods' means, where each period
    after the first costs ``penalty`` times the variance times the logarithm of
    the number of values.  Equal costs go to fewer periods, then to earlier cuts.
    """
    size, days = sum(counts), len(counts)
    mean = sum(totals) // size  # whole numbers near zero, so that doubles hold their sums
    centred = [s - k * mean for k, s in zip(counts, totals)]
    spread = [q - 2 * mean * s + k * mean * mean for k, s, q in zip(counts, totals, squares)]
    if size * sum(spread) == sum(centred) ** 2:
        return [0] * days
    n, s, q = (np.array(list(accumulate(v, initial=0)), float) for v in (counts, centred, spread))
    whole = q[-1] - s[-1] ** 2 / size
    price = penalty * whole / size * log(size)
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[:days] = np.nan
    for first in reversed(range(days)):
        ends = np.arange(first + 1, days + 1)
        inside = q[ends] - q[first] - (s[ends] - s[first]) ** 2 / (n[ends] - n[first])
        options = inside + cost[ends] + np.where(ends < days, price, 0)
        lowest = options <= options.min() + SAME * whole
        lowest &= periods[ends] == periods[ends][lowest].min()
        best = int(np.argmax(lowest))
        cost[first], following[first], periods[first] = options[best], ends[best], periods[ends[best]] + 1
    numbers, first, period = [], 0, 0
    while first < days:
        numbers += [period] * (following[first] - first)
        first, period = following[first], period + 1
    return numbers


def lane_change_points(life: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each lane's periods of steady transit time, with the shift from the period before.

    Journeys are first summed per lane and day of shipping, so the search for
    the best cuts reads one row per day, however many journeys there are.
    """
    def number_periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        sums = ([int(v) for v in days[c]] for c in ("shipments", "total", "squares"))
        return days.drop(columns="squares").assign(period=best_periods(*sums, penalty))

    transit = micros_between("shipped_ts", "delivered_ts").cast(_WIDE)
    days = life.select("lane_id", F.col("shipped_ts").cast("date").alias("day"), transit.alias("transit")).where(
        "transit IS NOT NULL").groupBy("lane_id", "day").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("transit").cast(_WIDE).alias("total"),
        F.sum((F.col("transit") * F.col("transit")).cast(_WIDE)).cast(_WIDE).alias("squares"))
    periods = days.groupBy("lane_id").applyInPandas(
        number_periods, f"lane_id string, day date, shipments long, total {_WIDE}, period int").groupBy(
        "lane_id", "period").agg(
        F.min("day").alias("from_date"), F.max("day").alias("to_date"), F.sum("shipments").alias("shipments"),
        F.sum("total").cast(_WIDE).alias("total"))
    in_order = Window.partitionBy("lane_id").orderBy("period")
    before, number = F.lag("total").over(in_order), F.lag("shipments").over(in_order).cast(_WIDE)
    size = F.col("shipments").cast("decimal(18,0)")
    return periods.withColumns({"_before": before, "_number": number}).select(
        "lane_id", "from_date", "to_date", "shipments",
        rounded_mean(F.col("total"), F.col("shipments"), MICROS_PER_DAY, 2).alias("avg_transit_days"),
        round_ratio(F.col("total") * F.col("_number") - F.col("_before") * size,
                    size * F.col("_number") * MICROS_PER_DAY, 2).alias("shift_days"))
