"""On-time flag checks and repair.

A shipment is on time when the carrier's delivery is at or before the
promise.  The stored flag sometimes contradicts that; repair recomputes only
those flags (0 or 1) and leaves every other value, including flags of other
values and the penalty, as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def correct_flag() -> Column:
    """1 when delivered at or before the promise, else 0."""
    return (F.col("actual_delivery_ts") <= F.col("promised_delivery_ts")).cast("int")


def flag_mismatch() -> Column:
    """Stored flag 1 on a late delivery, or 0 on a punctual one."""
    late = F.col("actual_delivery_ts") > F.col("promised_delivery_ts")
    return (((F.col("on_time_flag") == 1) & late)
            | ((F.col("on_time_flag") == 0) & ~late))


def repair_on_time_flag(shipments: DataFrame) -> DataFrame:
    """Recompute the flag of mismatched rows; all else unchanged."""
    fixed = F.when(F.coalesce(flag_mismatch(), F.lit(False)), correct_flag()).otherwise(
        F.col("on_time_flag"))
    return shipments.withColumn("on_time_flag", fixed.cast("int"))


def flag_repair_preview(shipments: DataFrame) -> DataFrame:
    """Mismatched shipments with their current and correct flag."""
    return shipments.where(flag_mismatch()).select(
        "shipment_id",
        F.col("on_time_flag").alias("current_flag"),
        correct_flag().alias("correct_flag"),
        "order_id", "actual_delivery_ts", "promised_delivery_ts")


def flag_repair_recheck(shipments: DataFrame, test_id: str = "T6") -> DataFrame:
    """Re-run the mismatch test on (repaired) shipments; PASS at zero."""
    bad = F.count_if(F.coalesce(flag_mismatch(), F.lit(False))).cast("bigint")
    return shipments.agg(bad.alias("bad_rows")).select(
        F.lit(test_id).alias("test_id"),
        F.lit("on_time_flag agrees with delivery against promise").alias("rule"),
        "bad_rows",
        F.when(F.col("bad_rows") == 0, "PASS").otherwise("FAIL").alias("status"))
