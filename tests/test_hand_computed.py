"""Rankings, trends and rules on a few made-up rows with ties and NULLs, computed by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import at, tables
from waybill.operators import analysis, findings, quality


def rows(frame, *columns):
    return [tuple(r) for r in (frame.select(*columns) if columns else frame).collect()]


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame(
        [("W2", "Two", "R", 10, 5.0, 1.0, 3.0, 80.0, 100.0), ("W1", "One", "R", 20, 5.0, 1.0, 3.5, 70.0, 300.0),
         ("W3", "Three", "R", 5, None, 1.0, None, None, None), ("W4", "Four", "S", 5, 2.0, 1.0, 4.0, 70.0, 100.0)],
        "warehouse_id string, warehouse_name string, region string, shipments long, avg_dwell_hours double, "
        "avg_transit_days double, avg_total_fulfilment_days double, on_time_pct double, total_penalty_paid double")


@pytest.fixture(scope="module")
def carriers(spark):
    return spark.createDataFrame(
        [("C3", "Three", "Economy", 5, 90.03, -1.5, 8.0, 0.0), ("C1", "One", "Express", 10, 60.01, 0.25, 20.0, 5.0),
         ("C2", "Two", "Express", 30, 60.02, 0.5, 20.01, 7.0), ("C4", "Four", "Economy", 1, None, None, None, None),
         ("C5", "Five", "Standard", 4, 90.03, 0.0, 10.0, 1.0)],
        "carrier_id string, carrier_name string, service_level string, shipments long, on_time_pct double, "
        "avg_breach_days double, avg_shipping_cost double, total_penalty_paid double")


def test_longest_dwell_comes_first(sites):
    got = rows(findings.warehouse_bottleneck(sites.where("avg_dwell_hours IS NOT NULL")), "rank", "warehouse_id", "avg_dwell_hours")
    assert got == [(1, "W1", 5.0), (2, "W2", 5.0), (3, "W4", 2.0)]
    assert findings.warehouse_bottleneck(sites).count() == 4


def test_the_worst_warehouse_depends_on_the_metric(sites):
    assert sorted(rows(findings.worst_warehouse_by_metric(sites))) == [
        ("avg_dwell_hours", "W1", "One", 5.0), ("avg_total_fulfilment_days", "W4", "Four", 4.0), ("on_time_pct", "W1", "One", 70.0)]


def test_penalties_add_up_from_the_worst_warehouse(sites):
    assert rows(findings.top_penalty_warehouses(sites)) == [
        (1, "W1", "One", 300.0, 300.0, 60.0), (2, "W2", "Two", 100.0, 400.0, 80.0)]


def test_service_levels_weigh_carriers_alike(carriers):
    levels = findings.service_level_comparison(carriers)
    # Express: the means 60.015 and 20.005 are rounded away from zero.
    assert rows(levels) == [(1, "Economy", 2, 6, 90.03, 8.0, 0.0), (2, "Standard", 1, 4, 90.03, 10.0, 1.0),
                            (3, "Express", 2, 40, 60.02, 20.01, 12.0)]
    assert rows(findings.service_level_ratios(levels)) == [(2.5, 1.5)]
    assert rows(findings.service_level_ratios(levels.where("service_level = 'Express'"))) == [(None, None)]


def test_carriers_side_by_side(carriers):
    got = rows(findings.carrier_cost_scorecard(carriers))
    assert [r[0] for r in got] == ["C1", "C2", "C3", "C4", "C5"]
    assert got[0] == ("C1", "One", 10, 60.01, 0.25, 20.0, 5.0) and got[3] == ("C4", "Four", 1, None, None, None, None)


def test_lanes_with_the_lowest_on_time_rate(spark):
    lanes = spark.createDataFrame(
        [("L2", "W1", 50.0), ("L1", "W2", 50.0), ("L3", "W1", None), ("L0", "W1", 90.0), ("L1", "W1", 50.0)],
        "lane_id string, origin_warehouse_id string, on_time_pct double").selectExpr(
        "*", "'x' AS origin_warehouse", "'R' AS dest_region", "1L AS shipments")
    worst = findings.worst_lanes_by_otd(lanes, k=4)
    assert rows(worst, "rank", "lane_id", "origin_warehouse_id") == [(1, "L1", "W1"), (2, "L1", "W2"), (3, "L2", "W1"), (4, "L0", "W1")]


def test_months_weigh_days_by_shipments(spark):
    days = spark.createDataFrame(
        [(dt.date(2024, 2, 1), 3, 1, None), (dt.date(2024, 1, 1), 10, 5, 1.25), (dt.date(2024, 1, 31), 30, 25, 1.25)],
        "order_date date, shipments long, on_time_shipments long, daily_penalty_cost double")
    assert rows(findings.monthly_otd_trend(days)) == [("2024-01", 40, 75.0, 3.0), ("2024-02", 3, 33.33, None)]


def test_repeated_orders_are_listed_with_their_surplus(spark):
    t = tables(spark, orders=[(o, at(h), None, "R", None, None, None) for o, h in
                              (("O1", 0), ("O1", 5), ("O1", 0), ("O2", 0), ("O3", 1), ("O3", 1))])
    assert sorted(rows(quality.dq_duplicate_orders(t.shop_orders))) == [("O1", 3, 2, 2), ("O3", 2, 1, 1)]


def test_a_scan_received_within_the_hour_is_no_backlog(spark):
    t = tables(spark, events=[("E1", "S1", "PICKED", at(0), at(1)), ("E2", "S1", "PICKED", at(0), at(3)),
                              ("E2", "S1", "PICKED", at(0), at(3)), ("E3", "S1", "PICKED", None, at(9))])
    assert rows(quality.scan_backlog_by_day(t.stage_events), "scan_date", "stage", "events", "late_scans", "max_delay_hours",
                "late_share") == [(dt.date(2024, 1, 1), "PICKED", 2, 1, 3.0, 0.5)]


def test_regions_and_months_of_three_journeys(spark):
    life = spark.createDataFrame(
        [("R1", "W1", at(0), at(0), at(12), at(60), 1, Decimal("1.50")), ("R1", "W1", at(700), at(0), at(13), at(37), 0, None),
         (None, "W1", at(24 * 31), at(0), None, None, None, Decimal("2.00"))],
        "dest_region string, warehouse_id string, order_ts timestamp_ntz, ordered_ts timestamp_ntz, shipped_ts timestamp_ntz, "
        "delivered_ts timestamp_ntz, on_time_flag int, late_penalty_cost decimal(8,2)").selectExpr(
        "*", "order_ts AS promised_delivery_ts", "order_ts AS actual_delivery_ts")
    assert sorted(rows(analysis.dest_region_performance(life)), key=str) == [
        ("R1", 2, 1.5, 2.02, 50.0, Decimal("1.50")), (None, 1, None, None, None, Decimal("2.00"))]
    assert sorted(rows(analysis.monthly_trend_by_warehouse(life))) == [
        ("W1", "2024-01", 2, 50.0, 12.5, Decimal("1.50")), ("W1", "2024-02", 1, None, None, Decimal("2.00"))]
