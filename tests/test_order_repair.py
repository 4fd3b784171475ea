"""Repair of the order feed: hand-made faults and the laws of the repair."""

import tempfile
from decimal import Decimal

from tests.builders import at, tables
from waybill.operators.dedupe import dedupe_orders
from waybill.plans.order_repair import REPAIRED, order_repair_run
from waybill.sources.tables import read_tables


def run(t):
    return order_repair_run(t, tempfile.mkdtemp(prefix="orders-"))


def order(name, site, region, category):
    return name, at(0), site, region, category, Decimal(1), 1


def test_each_fault_is_mended_where_one_value_fits(spark):
    orders = [  # deliberately faulty orders, made up for the test
        order("O1", "W1", "North", "Toys"), order("O2", None, " NORTH", "toys"), order("O3", "W?", "No  where", "Toys "),
        order("O4", None, None, "Books"), order("O5", "W?", "east coast", "books"), order("O6", "W2", "south", None),
        order("O7", None, "Mars", "Toys")]
    lanes = [("L1", "W1", "North", Decimal(1)), ("L2", "W2", "East  Coast", Decimal(1)), ("L3", "W9", "South", Decimal(1)),
             ("L4", "W1", "SOUTH", Decimal(1))]
    ships = [("O2", "L1"), ("O3", "L2"), ("O3", "L2"), ("O4", "L1"), ("O4", "L2"), ("O5", "L3"), ("O6", "L3"), ("O7", "L?")]
    t = tables(spark, warehouses=[(w, w, "R", "AA") for w in ("W1", "W2")], lanes=lanes, orders=orders + orders[:2],
               shipments=[(f"S{k}", o, None, lane, at(1), at(1), Decimal(1), Decimal(0), 1) for k, (o, lane) in enumerate(ships)])
    repaired, changes = run(t)
    assert {r.order_id: tuple(r[c] for c in REPAIRED) for r in repaired.collect()} == {
        "O1": ("W1", "North", "Toys"), "O2": ("W1", "North", "Toys"), "O3": ("W2", "East  Coast", "Toys"),
        "O4": (None, None, "Books"),                 # two lanes that disagree
        "O5": ("W?", "East  Coast", "Books"),        # the lane's warehouse doesn't exist; a tie of spellings
        "O6": ("W2", "South", None),                 # two lanes' texts match, so the shipment's lane decides
        "O7": (None, "Mars", "Toys")}
    assert sorted(map(tuple, changes.where("order_id IN ('O2', 'O6')").collect())) == [
        ("O2", "dest_region", " NORTH", "North"), ("O2", "product_category", "toys", "Toys"),
        ("O2", "warehouse_id", None, "W1"), ("O6", "dest_region", "south", "South")]


def test_repairing_twice_changes_nothing_and_no_order_is_lost(spark, odd, sf001):
    for folder in (odd, sf001):
        t = read_tables(spark, folder)
        repaired, changes = run(t)
        again, nothing = run(t.replace(shop_orders=repaired))
        assert nothing.count() == 0 and changes.count() > 0
        assert again.exceptAll(repaired).count() == repaired.exceptAll(again).count() == 0
        kept = ["order_id", "order_ts", "order_value", "units"]
        stored = dedupe_orders(t.shop_orders).select(kept)
        assert stored.exceptAll(repaired.select(kept)).count() == 0 and stored.count() == repaired.count()
