"""Repair of the scanner feed, with an account of every message left out.

Misspelt stages and double scans push journeys out of the lifecycle, which
takes journeys with one scan of each stage only.  The repair gives each
stage its proper name and keeps the last scan of each shipment and stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.dedupe import dedupe_event_feed, spread
from waybill.operators.quality import canonical_stage

REPAIRED = ("shipment_id", "stage", "event_id", "event_ts", "received_ts")


def judged_events(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every message once, with its proper ``canonical_stage`` and the ``reason`` to remove it, or NULL.

    The first reason that applies counts: ``orphan`` (unknown shipment),
    ``unknown_stage``, or ``rescan`` (a later scan of the same shipment and
    stage exists, or one at the same time with a smaller id).  Many scans share
    the placeholder of unreadable labels.  They are never sorted in one task: the
    join hashes the shipment ids and lets the scans pass, and messages that
    already have a reason are dealt out and ranked each on its own.
    """
    known = shipments.select("shipment_id").distinct().withColumn("_known", F.lit(True)).hint("shuffle_hash")
    rows = dedupe_event_feed(events).join(known, "shipment_id", "left").withColumn(
        "canonical_stage", canonical_stage(F.col("stage")))
    faulty = F.when(F.col("_known").isNull(), "orphan").when(F.col("canonical_stage").isNull(), "unknown_stage")
    rows = rows.withColumn("_faulty", faulty).withColumn("_alone", F.when(F.col("_faulty").isNotNull(), F.col("event_id")))
    same_scan = ("shipment_id", "canonical_stage", "_alone")
    rows, scans = spread(rows, *same_scan), Window.partitionBy(*same_scan)
    place = F.row_number().over(scans.orderBy(F.desc_nulls_last("event_ts"), "event_id"))
    return rows.withColumn("reason", F.coalesce("_faulty", F.when(place > 1, "rescan"))).drop("_known", "_faulty", "_alone")


def event_faults(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count what is wrong with an event table: PASS when every message may stay as it is."""
    judged = judged_events(events, shipments)
    faults = F.count_if(F.col("reason").isNotNull() | (F.col("stage") != F.col("canonical_stage")))
    repeated = events.count() - F.count(F.lit(1))
    return judged.agg((faults + repeated).cast("bigint").alias("faults")).withColumn(
        "status", F.when(F.col("faults") == 0, "PASS").otherwise("FAIL"))


def event_repair_run(events: DataFrame, shipments: DataFrame,
                     out_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the repaired feed, the removed messages with their reason, and a check of the result.

    All messages are judged once and written to ``<out_path>/messages``, split
    into repaired and removed ones; the check goes to ``<out_path>/recheck``.
    Returns repaired feed, removed messages and check, read back.
    """
    spark = events.sparkSession
    path = f"{out_path.rstrip('/')}/messages"
    judged = judged_events(events, shipments).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "repaired").otherwise("removed"))
    judged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    written = spark.read.schema(judged.schema).parquet(path)
    repaired = written.where("outcome = 'repaired'").withColumn("stage", F.col("canonical_stage")).select(*REPAIRED)
    removed = written.where("outcome = 'removed'").select("reason", *REPAIRED)
    event_faults(repaired, shipments).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/recheck")
    return repaired, removed, spark.read.parquet(f"{out_path.rstrip('/')}/recheck")

