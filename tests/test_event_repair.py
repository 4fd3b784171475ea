"""Repair of the scanner feed: hand-made faults, the laws of the repair, and the journeys won back."""

import tempfile
from decimal import Decimal

from tests.builders import at, journey_fixture, tables
from waybill.operators.lifecycle import order_lifecycle
from waybill.plans.event_repair import event_faults, event_repair_run
from waybill.sources.tables import read_tables

SHIPMENTS = [(s, "O1", None, "LN-001", at(72), at(60), Decimal(1), Decimal(0), 1) for s in ("S1", "S2")]


def run(events, shipments):
    return event_repair_run(events, shipments, tempfile.mkdtemp(prefix="repair-"))


def test_each_message_is_kept_or_has_the_first_reason(spark):
    events = [  # deliberately faulty scans, made up for the test
        ("E1", "S1", "PICKED", at(1), at(2)), ("E2", "S1", " picked ", at(3), at(4)),       # the later scan stays
        ("E4", "S1", "IN  transit", at(5), at(6)), ("E3", "S1", "IN_TRANSIT", at(5), at(7)),  # a tie: the smaller id stays
        ("E5", "S1", "SHIPPED", None, at(6)),                                               # the only scan has no time
        ("E6", "S2", "PACKED", None, at(6)), ("E7", "S2", "PACKED", at(0), at(9)),
        ("E8", "S1", "LOST", at(1), at(2)), ("E9", "S9", "LOST", at(1), at(2)), ("E9", "S9", "LOST", at(1), at(2))]
    t = tables(spark, shipments=SHIPMENTS, events=events)
    repaired, removed, check = run(t.stage_events, t.shipments)
    assert sorted((r.shipment_id, r.stage, r.event_id) for r in repaired.collect()) == [
        ("S1", "IN_TRANSIT", "E3"), ("S1", "PICKED", "E2"), ("S1", "SHIPPED", "E5"), ("S2", "PACKED", "E7")]
    assert sorted((r.event_id, r.reason, r.stage) for r in removed.collect()) == [
        ("E1", "rescan", "PICKED"), ("E4", "rescan", "IN  transit"), ("E6", "rescan", "PACKED"),
        ("E8", "unknown_stage", "LOST"), ("E9", "orphan", "LOST")]
    assert check.first()["status"] == "PASS"
    assert event_faults(t.stage_events, t.shipments).first()["status"] == "FAIL"


def test_repairing_twice_changes_nothing_and_no_message_is_lost(spark, sf001):
    t = read_tables(spark, sf001)
    repaired, removed, _ = run(t.stage_events, t.shipments)
    again, nothing, _ = run(repaired, t.shipments)
    assert nothing.count() == 0
    assert again.exceptAll(repaired).count() == repaired.exceptAll(again).count() == 0
    assert repaired.count() + removed.count() == t.stage_events.select("event_id").distinct().count()


def test_journeys_return_to_the_lifecycle(spark):
    t = journey_fixture(spark)
    spoilt = t.stage_events.replace({"PACKED": "packed "}, subset="stage")
    extra = spark.createDataFrame([("E8000", "S01", "PICKED", at(3), at(5))], t.stage_events.schema)
    spoilt = spoilt.unionByName(extra)  # a double scan: seven messages instead of six
    clean, before = order_lifecycle(t), order_lifecycle(t.replace(stage_events=spoilt))
    after = order_lifecycle(t.replace(stage_events=run(spoilt, t.shipments)[0]))
    assert clean.count() - before.count() == 1
    assert before.where("packed_ts IS NOT NULL").count() == 0
    # S09 lacks ORDERED and has two PICKED scans, of which the repair leaves one, so it drops out.
    assert after.exceptAll(clean).count() == 0
    assert [r.shipment_id for r in clean.exceptAll(after).collect()] == ["S09"]
