"""Stage orders and warehouse load against hand-made journeys and a direct count."""

import random
from decimal import Decimal

from tests.builders import at, tables
from waybill.operators.journey_flow import journey_path_variants, warehouse_load_at_order
from waybill.sources.tables import read_tables


def test_paths_of_hand_made_journeys(spark):
    ship = [(s, "O1", None, "LN-001", at(72), at(60), Decimal(1), Decimal(p), 1)
            for s, p in (("S1", "1.50"), ("S2", "2.00"), ("S3", "0.25"), ("S4", "0.00"), ("S5", "9.00"))]
    events = [
        # At the same time stages go by their order in the journey, not by id.
        ("E1", "S1", "PICKED", at(2), at(9)), ("E2", "S1", "ORDERED", at(2), at(9)), ("E3", "S1", "packed ", at(3), at(9)),
        ("E4", "S2", "ORDERED", at(0), at(9)), ("E5", "S2", "PICKED", at(1), at(9)), ("E6", "S2", "PACKED", at(4), at(9)),
        ("E6", "S2", "PACKED", at(4), at(9)),                                            # sent twice, counts once
        ("E7", "S3", "PICKED", at(1), at(9)), ("E8", "S3", "PICKED", at(1), at(9)), ("E9", "S3", "???", at(1), at(9)),
        ("E0", "S4", "PICKED", None, at(9)), ("EA", "S9", "PICKED", at(1), at(9))]       # no time; unknown shipment
    t = tables(spark, shipments=ship, events=events)
    got = {r.path: tuple(r)[1:] for r in journey_path_variants(t.stage_events, t.shipments).collect()}
    assert got == {
        "ORDERED > PICKED > PACKED": (2, 40.0, 2.5, Decimal("3.50")),
        "PICKED > PICKED > OTHER": (1, 20.0, 0.0, Decimal("0.25")),
        "": (2, 40.0, None, Decimal("9.00"))}


def test_paths_cover_all_shipments(spark, sf001):
    t = read_tables(spark, sf001)
    assert journey_path_variants(t.stage_events, t.shipments).groupBy().sum("shipments").first()[0] == t.shipments.count()


LIFE = "shipment_id string, warehouse_id string, ordered_ts timestamp_ntz, shipped_ts timestamp_ntz, warehouse_dwell_hours double"


def test_open_orders_equal_a_direct_count(spark):
    draw = random.Random(4)
    life = [(f"S{k}", draw.choice("AB"), at(draw.randint(0, 90)), at(draw.randint(0, 140)), 1.0) for k in range(250)]
    life += [("N1", "A", None, at(5), None), ("N2", "A", at(5), None, None), ("N3", "C", at(900), at(2000), 1.0),
             ("N4", "C", at(1500), at(1600), 1.0)]
    got = {r.shipment_id: r.open_orders for r in warehouse_load_at_order(spark.createDataFrame(life, LIFE)).collect()}
    for name, site, ordered, _, _ in life:
        expected = None if ordered is None else sum(
            s == site and o is not None and e is not None and o < ordered < e for _, s, o, e, _ in life)
        assert got[name] == expected
    assert got["N4"] == 1
