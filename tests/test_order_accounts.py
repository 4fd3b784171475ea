"""Accounts of orders, restated daily figures and the audit of delivery times, on hand-made rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import at, journey_fixture, tables
from waybill.operators.lifecycle import order_lifecycle
from waybill.operators.marts import mart_kpi_daily
from waybill.operators.order_accounts import order_accounts, order_reconciliation
from waybill.operators.restatement import kpi_restatement
from waybill.sources.tables import read_tables


def test_each_order_has_the_first_status_that_applies(spark):
    orders = [(f"O{k}", at(24 * 20 * k), "W1", "R", "Toys", v, 1)
              for k, v in enumerate((Decimal("5.00"), Decimal("7.00"), None, Decimal("1.00"), Decimal("2.00")))]
    ships = [("S1", "O1"), ("S2", "O2"), ("S3", "O3"), ("S4", "O3"), ("S5", "O4"), ("S6", "O9")]
    events = [("E1", "S2", "SHIPPED", at(1), at(1)), ("E2", "S3", "PICKED", at(1), at(1)),
              ("E3", "S4", " delivered", None, at(1)), ("E4", "S6", "DELIVERED", at(1), at(1)), ("E5", "S5", "???", at(1), at(1))]
    t = tables(spark, orders=orders + orders[:1], events=events, shipments=[
        (s, o, None, "L1", at(1), at(1), Decimal("1.50"), Decimal("0.25"), 1) for s, o in ships])
    accounts = order_accounts(t.shop_orders, t.shipments, t.stage_events)
    assert {r.order_id: r.status for r in accounts.collect()} == {
        "O0": "not_shipped", "O1": "not_scanned", "O2": "not_delivered", "O3": "delivered", "O4": "not_delivered",
        "O9": "not_ordered"}
    rows = {(r.year_month, r.status): tuple(r)[2:] for r in order_reconciliation(accounts).collect()}
    assert rows["2024-01", "not_shipped"] == (1, Decimal("5.00"), 0, 0)
    assert rows["2024-02", "not_delivered"] == (1, 0, Decimal("1.50"), Decimal("0.25"))
    assert rows["2024-03", "delivered"] == (1, Decimal("1.00"), Decimal("3.00"), Decimal("0.50"))
    assert rows[None, "not_ordered"] == (1, 0, Decimal("1.50"), Decimal("0.25"))


def test_accounts_cover_every_order_and_cost(spark, odd):
    t = read_tables(spark, odd)
    got = order_reconciliation(order_accounts(t.shop_orders, t.shipments, t.stage_events)).agg(
        F.sum("orders"), F.sum("shipping_cost"), F.sum("late_penalty_cost")).first()
    ids = t.shop_orders.select("order_id").union(t.shipments.select("order_id")).distinct().count()
    assert tuple(got) == (ids, *t.shipments.agg(F.sum("shipping_cost"), F.sum("late_penalty_cost")).first())


def test_late_scans_restate_a_day(spark):
    t = journey_fixture(spark)
    # S01's last scan arrives at the very limit of three days, so it was not published.
    late = t.stage_events.withColumn("received_ts", F.when(
        F.expr("shipment_id = 'S01' AND stage = 'DELIVERED'"), F.lit(at(72))).otherwise(F.least("received_ts", F.lit(at(71)))))
    final = mart_kpi_daily(order_lifecycle(t)).first()
    row = kpi_restatement(t.replace(stage_events=late), delay_days=3).first()
    assert (row.published_shipments, row.final_shipments, row.restated) == (final.shipments - 1, final.shipments, True)
    assert row.final_total_cost - row.published_total_cost == 10.0
    nothing = kpi_restatement(t, delay_days=0).first()
    assert tuple(nothing)[1:4] == (0, final.shipments, None) and nothing.restated
    assert kpi_restatement(t, delay_days=9).where("restated").count() == 0
