"""Hand-computed journeys: lifecycle rules, quality tests, repair and marts."""

from decimal import Decimal
import datetime as dt
import tempfile

from pyspark.sql import functions as F
import pytest

from tests.builders import T0, at, journey_fixture, tables
from waybill.functions.timecalc import micros_between
from waybill.operators import analysis, findings, marts, quality
from waybill.operators.counts import table_row_counts
from waybill.operators.dedupe import dedupe_event_feed, dedupe_orders
from waybill.operators.lifecycle import lifecycle_summary, order_lifecycle
from waybill.operators.repair import repair_on_time_flag
from waybill.plans import refresh
from waybill.sources.tables import read_tables


@pytest.fixture(scope="module")
def fixture(spark):
    return journey_fixture(spark)


def test_load_counts(fixture):
    counts = {r.table_name: r.row_count for r in table_row_counts(fixture).collect()}
    assert counts["shop_orders"] == 11
    assert counts["shipments"] == 11
    assert counts["stage_events"] == 60


def test_quality_report(fixture):
    report = {r.test_id: r.bad_rows for r in quality.dq_test_report(fixture).collect()}
    assert report == {"T1": 1, "T2": 1, "T3": 1, "T4": 1, "T5": 0, "T6": 1, "T7": 1}


def test_expected_counts_grade_on_equality(fixture):
    graded = {r.test_id: r.status for r in
              quality.dq_test_report(fixture, {"T1": 1, "T2": 2}).collect()}
    assert graded["T1"] == "PASS"
    assert graded["T2"] == "FAIL"
    assert graded["T3"] == "FAIL"


def test_repair_changes_only_the_mismatched_flag(fixture):
    fixed = {r.shipment_id: (r.on_time_flag, r.late_penalty_cost)
             for r in repair_on_time_flag(fixture.shipments).collect()}
    assert fixed["S07"] == (1, Decimal("12.00"))
    assert fixed["S02"] == (0, Decimal("12.00"))
    assert fixed["S10"] == (0, Decimal("0.00"))


def test_lifecycle_rows(fixture):
    life = {r.shipment_id: r for r in order_lifecycle(fixture).collect()}
    assert sorted(life) == ["S01", "S02", "S03", "S04", "S09", "S10"]
    expect = {  # dwell h, transit d, fulfilment d, breach d
        "S01": (12, 2, 2.5, -0.5), "S02": (12, 4.5, 5, 2), "S03": (12, 2.5, 3, 0),
        "S04": (12, 2, 2.5, -0.5), "S09": (None, 2, None, -0.5), "S10": (12, 3.5, 4, 1),
    }
    for sid, (dwell, transit, fulfil, breach) in expect.items():
        r = life[sid]
        assert (r.warehouse_dwell_hours, r.transit_days, r.total_fulfilment_days,
                r.sla_breach_days) == (dwell, transit, fulfil, breach), sid
    assert life["S04"].carrier_name is None


def test_lifecycle_summary(fixture):
    r = lifecycle_summary(order_lifecycle(fixture)).first()
    assert (r.total_shipments_clean, r.on_time_pct, r.avg_transit_days,
            r.avg_warehouse_dwell_hours, r.total_logistics_spend, r.total_late_penalties) == (
        6, 66.7, 2.75, 12.0, 72.0, 12.0)


def test_marts(fixture):
    life = order_lifecycle(fixture)
    c = marts.mart_carrier_performance(life).first()
    assert (c.shipments, c.on_time_pct, c.avg_transit_days, c.avg_breach_days,
            c.penalty_pct_of_spend) == (5, 60.0, 2.9, 0.4, 24.0)
    w = marts.mart_warehouse_performance(life).first()
    assert w.avg_total_fulfilment_days == 3.4
    lane = marts.mart_lane_performance(life)
    assert lane.first().transit_drag_days == 0.75
    pareto = findings.lane_penalty_pareto(lane).collect()
    assert [(p.lane_group, p.pct_of_total) for p in pareto] == [("Top 20% of lanes (worst)", 100.0)]
    h = findings.headline_impact(life).first()
    assert h.penalty_pct_of_spend == 20.0
    assert h.annualized_penalty_run_rate is None


def test_marts_reconcile_with_lifecycle(spark, sf01):
    life = order_lifecycle(read_tables(spark, sf01)).cache()
    n = life.count()
    for mart in (marts.mart_kpi_daily, marts.mart_warehouse_performance, marts.mart_lane_performance):
        assert mart(life).agg(F.sum("shipments")).first()[0] == n
    life.unpersist()


def test_rounding_tie_is_exact(spark):
    rows = [(1,)] * 23 + [(0,)] * 137
    df = spark.createDataFrame(rows, "on_time_flag int")
    assert df.agg(marts.otd_pct(2)).first()[0] == 14.38


def _lane_mart(spark, penalties):
    rows = [(f"LN-{i:03d}", "WH-A", "Alpha", "R1", Decimal("2.00"), 10, 2.0, 0.0, 50.0, float(p))
            for i, p in enumerate(penalties, start=1)]
    return spark.createDataFrame(
        rows, "lane_id string, origin_warehouse_id string, origin_warehouse string, "
              "dest_region string, baseline_transit_days decimal(5,2), shipments bigint, "
              "avg_transit_days double, transit_drag_days double, on_time_pct double, "
              "total_penalty_paid double")


def test_seven_lanes_put_two_in_the_top_fifth(spark):
    pareto = {r.lane_group: r.lane_count for r in
              findings.lane_penalty_pareto(_lane_mart(spark, [70, 60, 50, 40, 30, 20, 10])).collect()}
    assert pareto == {"Top 20% of lanes (worst)": 2, "Other 80% of lanes": 5}


def test_tie_at_fifth_place_keeps_the_lower_lane_id(spark):
    top = findings.top_penalty_lanes(_lane_mart(spark, [90, 80, 70, 60, 50, 50])).collect()
    assert [r.lane_id for r in top] == ["LN-001", "LN-002", "LN-003", "LN-004", "LN-005"]
    assert top[0].pct_of_total_penalty == 22.5


def test_duplicate_order_keeps_the_earlier_version(spark):
    orders = [("O1", at(5), "WH-B", "R1", "Toys", Decimal("1.00"), 1),
              ("O1", at(1), "WH-A", "R1", "Toys", Decimal("2.00"), 1),
              ("O1", at(1), None, "R1", "Toys", Decimal("3.00"), 1)]
    t = tables(spark, orders=orders)
    rows = dedupe_orders(t.shop_orders).collect()
    assert len(rows) == 1 and rows[0].order_ts == at(1) and rows[0].warehouse_id is None
    again = dedupe_orders(dedupe_orders(t.shop_orders)).collect()
    assert again == rows


def test_delivered_twice_hits_t2_but_stays_in_lifecycle(spark):
    base = journey_fixture(spark)
    events = [("X1", "S01", "ORDERED", at(0), at(0)), ("X2", "S01", "PICKED", at(4), at(4)),
              ("X3", "S01", "SHIPPED", at(12), at(12)), ("X4", "S01", "IN_TRANSIT", at(14), at(14)),
              ("X5", "S01", "DELIVERED", at(10), at(10)), ("X6", "S01", "DELIVERED", at(60), at(60))]
    t = base.replace(stage_events=tables(spark, events=events).stage_events)
    assert [r.shipment_id for r in quality.dq_stage_order(t.stage_events).collect()] == ["S01"]
    assert [r.shipment_id for r in order_lifecycle(t).collect()] == ["S01"]


def test_flag_of_two_is_neither_reported_nor_repaired(spark):
    rows = [("S1", "O", "CR-1", "LN-001", at(72), at(100), Decimal("1.00"), Decimal("5.00"), 2)]
    t = tables(spark, shipments=rows)
    assert quality.dq_flag_mismatch(t.shipments).count() == 0
    assert repair_on_time_flag(t.shipments).first().on_time_flag == 2


def test_wrong_flag_on_a_valid_journey_changes_the_marts(spark):
    base = journey_fixture(spark)
    ships = base.shipments.withColumn(
        "on_time_flag", F.when(F.col("shipment_id") == "S01", 0).otherwise(F.col("on_time_flag")))
    t = base.replace(shipments=ships)
    assert marts.mart_carrier_performance(order_lifecycle(t)).first().on_time_pct == 60.0
    raw = marts.mart_carrier_performance(order_lifecycle(t, repair_flags=False)).first()
    assert raw.on_time_pct == 40.0


def test_durations_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 10, 12))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(micros_between("a", "b") / 3_600_000_000).first()[0] == 24
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_empty_input_gives_empty_marts_and_null_summaries(spark):
    empty = tables(spark)
    life = order_lifecycle(empty)
    assert marts.mart_kpi_daily(life).count() == 0
    s = lifecycle_summary(life).first()
    assert s.total_shipments_clean == 0 and s.on_time_pct is None and s.total_logistics_spend is None
    h = findings.headline_impact(life).first()
    assert h.total_shipments == 0 and h.overall_otd_pct is None


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = read_tables(spark, sf001)
    a = sorted(marts.mart_lane_performance(order_lifecycle(t)).collect())
    spread = t.replace(stage_events=t.stage_events.repartition(13),
                       shipments=t.shipments.repartition(3))
    b = sorted(marts.mart_lane_performance(order_lifecycle(spread)).collect())
    assert a == b
    assert T0.year == 2024


def test_ranked_outputs_come_back_in_order(spark, sf01):
    t = read_tables(spark, sf01)
    life = order_lifecycle(t)
    cm = marts.mart_carrier_performance(life)
    ranks = [r["rank"] for r in findings.carrier_scorecard(cm).collect()]
    assert ranks == sorted(ranks) and ranks[0] == 1
    otd = [r.otd_pct for r in findings.carrier_scorecard(cm).collect()]
    assert otd == sorted(otd, key=lambda v: (v is not None, -(v or 0)))
    months = [r.year_month for r in findings.monthly_otd_trend(marts.mart_kpi_daily(life)).collect()]
    assert months == sorted(months)
    pen = [r.penalty_usd for r in findings.top_penalty_lanes(marts.mart_lane_performance(life)).collect()]
    assert pen == sorted(pen, reverse=True)


def test_marts_do_not_depend_on_session_time_zone(spark, sf001):
    t = read_tables(spark, sf001)
    previous = spark.conf.get("spark.sql.session.timeZone")
    utc = sorted(marts.mart_kpi_daily(order_lifecycle(t)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        chicago = sorted(marts.mart_kpi_daily(order_lifecycle(read_tables(spark, sf001))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == chicago


def test_event_feed_dedupe_is_idempotent(spark, odd):
    events = read_tables(spark, odd).stage_events
    once = dedupe_event_feed(events)
    assert once.count() == events.select("event_id").distinct().count()
    assert sorted(dedupe_event_feed(once).collect()) == sorted(once.collect())


def test_colours_mark_the_worst_warehouse_per_metric(spark):
    rows = spark.createDataFrame([("A", 30.0, 50.0), ("B", 12.0, 20.0), ("C", 24.0, 40.0), ("D", None, None)],
                                 "warehouse_id string, dwell double, otd double")
    got = {r.warehouse_id: (r.d, r.o) for r in rows.select(
        "warehouse_id", refresh.colour_among("dwell").alias("d"),
        refresh.colour_among("otd", F.min).alias("o")).collect()}
    assert got == {"A": ("red", "green"), "B": ("green", "red"), "C": ("amber", "green"), "D": (None, None)}


def test_lane_promise_fit(fixture):
    # Promise three days, baseline two; S01, S03 and S09 arrive in time, S02 and S10 late.
    rows = [tuple(r) for r in analysis.lane_promise_fit(order_lifecycle(fixture)).collect()]
    assert rows == [("LN-001", "CR-1", Decimal("2.00"), 3, 5, 60.0, Decimal("1.00"), False)]


def test_warehouse_stage_sla(fixture):
    life = order_lifecycle(fixture)
    assert [tuple(r) for r in analysis.warehouse_stage_sla(life).collect()] == [
        ("WH-A", 6, 100.0, 100.0, 100.0, 100.0)]
    # Packing takes four hours but for S09, which takes three and has no order scan.
    assert [tuple(r) for r in analysis.warehouse_stage_sla(life, pack=3).collect()] == [
        ("WH-A", 6, 100.0, 16.67, 100.0, 0.0)]


def test_repair_impact(fixture):
    r = {x.carrier_id: x for x in analysis.repair_impact(order_lifecycle(fixture, repair_flags=False)).collect()}
    assert (r["CR-1"].shipments, r["CR-1"].repaired_flags, r["CR-1"].otd_before, r["CR-1"].otd_after) == (5, 0, 60.0, 60.0)


def test_open_shipments_fill_quiet_days(fixture):
    # Six journeys ship on 1 January; three arrive on the 3rd, then one on each of the 4th, 5th and 6th.
    rows = [tuple(r)[1:] for r in analysis.open_shipments_by_day(order_lifecycle(fixture)).orderBy("day").collect()]
    assert rows == [(6, 6, 0), (6, 0, 0), (3, 0, 3), (2, 0, 1), (1, 0, 1), (0, 0, 1)]
