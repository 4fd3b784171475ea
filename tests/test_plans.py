"""Physical plan checks: the shapes that would not survive a large cluster."""

import contextlib
import io

import pytest

from waybill import jobs
from waybill.plans.event_repair import judged_events
from waybill.sources.tables import read_tables

# Jobs that are pure DataFrame plans (no writes or streams when called).
PURE = [
    "order_lifecycle", "stage_event_pivot", "lifecycle_summary", "lifecycle_exclusions",
    "dq_test_report", "dq_orphan_events", "dq_stage_order", "dq_negative_transit",
    "dq_duplicate_orders", "dq_monthly_trend", "stage_rescan_report", "stage_text_anomalies",
    "hot_shipment_keys", "check_columns", "check_primary_keys", "check_foreign_keys",
    "table_row_counts", "dedupe_orders", "dedupe_event_feed", "assign_lane",
    "promise_recompute", "implied_surcharge", "penalty_recompute", "unpivot_milestones",
    "mart_kpi_daily", "mart_carrier_performance", "mart_warehouse_performance",
    "mart_lane_performance", "carrier_scorecard", "top_penalty_lanes", "lane_penalty_pareto",
    "monthly_otd_trend", "headline_impact", "warehouse_vs_fleet", "carrier_lane_matrix",
    "carrier_warehouse_matrix", "category_performance", "stage_duration_profile",
    "sla_breach_histogram", "rolling_otd_7day", "stage_funnel", "open_shipments_by_day",
    "approx_daily_distinct_shipments", "approx_transit_quantiles_by_lane", "repair_impact",
    "late_events", "penalty_leakage_by_carrier", "build_lanes",
    "shipping_overcharge_by_carrier", "lane_promise_fit", "warehouse_stage_sla",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_plan_has_no_cartesian_product_or_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_are_pruned_and_filtered(spark, sf001):
    text = plan_text(jobs.dq_missing_carrier(spark, sf001))
    assert "PushedFilters: [IsNull(carrier_id)]" in text
    assert "ReadSchema: struct<shipment_id:string,order_id:string,carrier_id:string,lane_id:string>" in text


def test_event_pivot_aggregates_before_each_shuffle(spark, sf001):
    text = plan_text(jobs.stage_event_pivot(spark, sf001))
    # One aggregation per event and one per shipment, each in two steps.
    assert text.count("Exchange") >= 2
    assert text.count("HashAggregate") >= 4


def test_journeys_are_read_once(spark, sf001):
    for name in ("repair_impact", "open_shipments_by_day"):
        assert plan_text(getattr(jobs, name)(spark, sf001)).count("shipments.parquet") == 1, name


def test_faulty_scans_are_dealt_out_before_they_are_ranked(spark, sf001):
    t = read_tables(spark, sf001)
    text = plan_text(judged_events(t.stage_events, t.shipments))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text
    assert text.count("REPARTITION_BY_NUM") == 2


def test_scans_of_unknown_shipments_are_not_sorted_to_be_found(spark, sf001):
    text = plan_text(jobs.dq_orphan_events(spark, sf001))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text
    assert "REPARTITION_BY_NUM" in text


def test_event_pivot_deals_out_messages_before_it_groups_them(spark, sf001):
    assert "REPARTITION_BY_NUM" in plan_text(jobs.stage_event_pivot(spark, sf001))
