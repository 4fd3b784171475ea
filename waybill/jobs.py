"""Ready-to-run jobs: each takes a Spark session and a folder of tables.

The folder holds the six base tables as ``<table>.parquet``.  Jobs that
write (exports, loads, marts, streams) put their output below the shared
folder named by ``spark.checkpoint.dir``; each returns a DataFrame of its
result.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from waybill.operators import analysis, approx, change_points, findings, journey_flow, marts, models, order_accounts
from waybill.operators import quality, restatement, rules, savings
from waybill.operators.constraints import check_columns as _check_columns
from waybill.operators.constraints import check_foreign_keys as _check_foreign_keys
from waybill.operators.constraints import check_primary_keys as _check_primary_keys
from waybill.operators.counts import table_row_counts as _table_row_counts
from waybill.operators.dedupe import dedupe_event_feed as _dedupe_event_feed
from waybill.operators.dedupe import dedupe_orders as _dedupe_orders
from waybill.operators.lifecycle import lifecycle_exclusions as _lifecycle_exclusions
from waybill.operators.lifecycle import lifecycle_summary as _lifecycle_summary
from waybill.operators.lifecycle import order_lifecycle as _order_lifecycle
from waybill.operators.lifecycle import pivot_stage_events
from waybill.operators.repair import flag_repair_preview as _flag_repair_preview
from waybill.operators.watermark import classify_late
from waybill.plans import event_repair, load, order_repair, refresh
from waybill.plans.publish import read_output
from waybill.session import checkpointed, scratch_path, work_dir
from waybill.sources.tables import Tables, read_tables
from waybill.streaming import feeds
from waybill.streaming import jobs as stream_jobs


def _t(spark: SparkSession, folder: str) -> Tables:
    return read_tables(spark, folder)


def _life(spark: SparkSession, folder: str) -> DataFrame:
    return _order_lifecycle(read_tables(spark, folder))


def _out(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/waybill/{name}"


# --- loading and export -----------------------------------------------------

def full_refresh_load(spark: SparkSession, folder: str) -> DataFrame:
    """Gate the six tables on every declared constraint; publish them only if clean."""
    return load.full_refresh_load(_t(spark, folder), _out(spark, "base"))


def quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Accept passing rows into base tables and quarantine the rest with a reason."""
    return load.quarantine_load(_t(spark, folder), _out(spark, "quarantine_load"))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the six tables as header-CSV folders and report rows written."""
    return load.export_tables(_t(spark, folder), _out(spark, "csv_export"))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per base table as loaded (orders deduplicated, events once per id)."""
    return _table_row_counts(_t(spark, folder))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL and string-length violations per column."""
    return _check_columns(_t(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated key values per table."""
    return _check_primary_keys(_t(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dangling references per declared foreign key."""
    return _check_foreign_keys(_t(spark, folder))


def dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest version of each order."""
    return _dedupe_orders(_t(spark, folder).shop_orders)


def dedupe_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per scanner message id."""
    return _dedupe_event_feed(_t(spark, folder).stage_events)


# --- shipment rules ---------------------------------------------------------

def build_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered (warehouse, region) lanes."""
    return rules.build_lanes(_t(spark, folder).warehouses)


def assign_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's lane, baseline and shipment id."""
    t = _t(spark, folder)
    return rules.assign_lane(t.shop_orders, t.lanes)


def promise_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed promise and on-time flag against the stored ones."""
    t = _t(spark, folder)
    return rules.promise_recompute(t.shipments, t.shop_orders, t.carriers)


def implied_surcharge(spark: SparkSession, folder: str) -> DataFrame:
    """Surcharge implied by the rating rule, with a range check."""
    t = _t(spark, folder)
    return rules.implied_surcharge(t.shipments, t.carriers, t.lanes)


def penalty_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed late penalty against the stored one."""
    return rules.penalty_recompute(_t(spark, folder).shipments)


def penalty_leakage_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Stored penalties that differ from the penalty rule, per carrier."""
    return rules.penalty_leakage_by_carrier(_t(spark, folder).shipments)


def shipping_overcharge_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping cost billed above the highest cost the rating rule allows, per carrier."""
    t = _t(spark, folder)
    return rules.shipping_overcharge_by_carrier(t.shipments, t.carriers, t.lanes)


def unpivot_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle milestones back as stage events."""
    return rules.unpivot_milestones(_life(spark, folder))


def raw_shipment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate and totals of raw shipments."""
    return rules.raw_shipment_summary(_t(spark, folder).shipments)


# --- lifecycle --------------------------------------------------------------

def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid shipment journey."""
    return _life(spark, folder)


def stage_event_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest time per stage and event count for every shipment id in the feed."""
    return pivot_stage_events(_t(spark, folder).stage_events)


def lifecycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of clean journeys."""
    return _lifecycle_summary(_life(spark, folder))


def lifecycle_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Every shipment: kept, or the first reason it left the lifecycle."""
    return _lifecycle_exclusions(_t(spark, folder))


# --- quality and repair -----------------------------------------------------

def dq_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """The seven quality tests graded against expected counts (default 0)."""
    return quality.dq_test_report(_t(spark, folder))


def dq_orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    """T1: scanner events whose shipment does not exist."""
    t = _t(spark, folder)
    return quality.dq_orphan_events(t.stage_events, t.shipments)


def dq_stage_order(spark: SparkSession, folder: str) -> DataFrame:
    """T2: shipments with a DELIVERED scan strictly before a SHIPPED scan."""
    return quality.dq_stage_order(_t(spark, folder).stage_events)


def dq_negative_transit(spark: SparkSession, folder: str) -> DataFrame:
    """T3: shipments delivered before their order was placed."""
    t = _t(spark, folder)
    return quality.dq_negative_transit(t.shipments, t.shop_orders)


def dq_missing_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """T4: shipments with no carrier recorded."""
    return quality.dq_missing_carrier(_t(spark, folder).shipments)


def dq_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """T5 before deduplication: repeated order ids with their surplus rows."""
    return quality.dq_duplicate_orders(_t(spark, folder).shop_orders)


def dq_flag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """T6: stored on-time flags that contradict delivery against promise."""
    return quality.dq_flag_mismatch(_t(spark, folder).shipments)


def dq_late_without_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """T7: shipments flagged late that carry no penalty."""
    return quality.dq_late_without_penalty(_t(spark, folder).shipments)


def dq_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts of shipments failing each shipment-level test."""
    return quality.dq_monthly_trend(_t(spark, folder))


def stage_rescan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment stages scanned under more than one event id."""
    return quality.stage_rescan_report(_t(spark, folder).stage_events)


def stage_text_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Stage text that is not an exact stage name, with its intended stage."""
    return quality.stage_text_anomalies(_t(spark, folder).stage_events)


def hot_shipment_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment ids carrying the most scanner events, with their share."""
    t = _t(spark, folder)
    return quality.hot_shipment_keys(t.stage_events, t.shipments)


def scan_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Scanner messages reaching the feed over an hour after the scan, per day and stage."""
    return quality.scan_backlog_by_day(_t(spark, folder).stage_events)


def flag_repair_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Mismatched on-time flags with the current and correct value."""
    return _flag_repair_preview(_t(spark, folder).shipments)


def flag_repair_run(spark: SparkSession, folder: str) -> DataFrame:
    """Repair contradicting flags, write the repaired shipments, recheck."""
    _, repaired, _ = refresh.flag_repair_run(
        _t(spark, folder).shipments, scratch_path(spark, "waybill-repaired-shipments"))
    return repaired


def event_repair_run(spark: SparkSession, folder: str) -> DataFrame:
    """Repair misspelt stages and double scans in the event feed, keep what is removed, recheck."""
    t = _t(spark, folder)
    repaired, _, _ = event_repair.event_repair_run(
        t.stage_events, t.shipments, scratch_path(spark, "waybill-repaired-events"))
    return repaired


def order_repair_run(spark: SparkSession, folder: str) -> DataFrame:
    """Repair warehouses, regions and categories in the order feed and log each change."""
    repaired, _ = order_repair.order_repair_run(_t(spark, folder), scratch_path(spark, "waybill-repaired-orders"))
    return repaired


def repair_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier, on-time rate of clean journeys before and after repair."""
    t = _t(spark, folder)
    return analysis.repair_impact(_order_lifecycle(t, repair_flags=False))


# --- marts and refresh jobs -------------------------------------------------

def mart_kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPI mart by order date."""
    return marts.mart_kpi_daily(_life(spark, folder))


def mart_carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier mart; shipments without a carrier are left out."""
    return marts.mart_carrier_performance(_life(spark, folder))


def mart_warehouse_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse mart per origin warehouse."""
    return marts.mart_warehouse_performance(_life(spark, folder))


def mart_lane_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Lane mart per lane and origin warehouse."""
    return marts.mart_lane_performance(_life(spark, folder))


def kpi_marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lifecycle once and rebuild the four marts from it."""
    return refresh.kpi_marts_refresh(_t(spark, folder), _out(spark, "marts"))


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine load, quality report, flag repair, lifecycle and marts."""
    return refresh.nightly_refresh(spark, folder, _out(spark, "nightly"))


def dashboard_dataset_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the marts, then the dashboard data model from the stored marts."""
    marts_folder = _out(spark, "marts")
    refresh.kpi_marts_refresh(_t(spark, folder), marts_folder)
    return refresh.dashboard_dataset_refresh(spark, marts_folder, _out(spark, "dashboard"))


def dashboard_warehouse_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the dashboard data and return that of its warehouse charts."""
    dashboard_dataset_refresh(spark, folder)
    return read_output(spark, _out(spark, "dashboard"), "warehouse_charts")


# --- findings ---------------------------------------------------------------

def _carrier_mart(spark, folder):
    return marts.mart_carrier_performance(_life(spark, folder))


def _warehouse_mart(spark, folder):
    return marts.mart_warehouse_performance(_life(spark, folder))


def _lane_mart(spark, folder):
    return marts.mart_lane_performance(_life(spark, folder))


def carrier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers ranked by on-time rate, with signed lateness and penalties."""
    return findings.carrier_scorecard(_carrier_mart(spark, folder))


def carrier_cost_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: volume, on-time rate, breach days, cost and penalties."""
    return findings.carrier_cost_scorecard(_carrier_mart(spark, folder))


def service_level_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and reliability per service level, as means over its carriers."""
    return findings.service_level_comparison(_carrier_mart(spark, folder))


def service_level_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """How many times more Express costs than Economy, and how much worse it delivers."""
    return findings.service_level_ratios(findings.service_level_comparison(_carrier_mart(spark, folder)))


def warehouse_bottleneck(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouses ranked by mean dwell."""
    return findings.warehouse_bottleneck(_warehouse_mart(spark, folder))


def worst_warehouse_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """The worst warehouse on dwell, on-time rate and fulfilment time."""
    return findings.worst_warehouse_by_metric(_warehouse_mart(spark, folder))


def top_penalty_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouses paying most penalties, with running totals and shares."""
    return findings.top_penalty_warehouses(_warehouse_mart(spark, folder))


def top_penalty_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """The lanes paying most penalties, with their share of all lanes."""
    return findings.top_penalty_lanes(_lane_mart(spark, folder))


def lane_penalty_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Penalty share of the worst fifth of lanes against the rest."""
    return findings.lane_penalty_pareto(_lane_mart(spark, folder))


def worst_lanes_by_otd(spark: SparkSession, folder: str) -> DataFrame:
    """The lanes with the lowest on-time rate."""
    return findings.worst_lanes_by_otd(_lane_mart(spark, folder))


def monthly_otd_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume, weighted on-time rate and penalties from the daily mart."""
    return findings.monthly_otd_trend(marts.mart_kpi_daily(_life(spark, folder)))


def headline_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Network totals, penalty share of spend and annualised penalty run rate."""
    return findings.headline_impact(_life(spark, folder))


def warehouse_vs_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Each warehouse's dwell and on-time rate beside the whole fleet's."""
    return findings.warehouse_vs_fleet(_life(spark, folder))


# --- breakdowns -------------------------------------------------------------

def carrier_lane_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Transit against baseline and on-time rate per lane and carrier."""
    return analysis.carrier_lane_matrix(_life(spark, folder))


def carrier_warehouse_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate, breach days and penalties per warehouse and carrier."""
    return analysis.carrier_warehouse_matrix(_life(spark, folder))


def lane_promise_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane and carrier, whether the lane's baseline transit allows the promise."""
    return analysis.lane_promise_fit(_life(spark, folder))


def warehouse_stage_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse, journeys picked, packed and handed over within target hours."""
    return analysis.warehouse_stage_sla(_life(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, revenue, on-time rate and penalties per product category."""
    return analysis.category_performance(_life(spark, folder))


def dest_region_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Transit, fulfilment, on-time rate and penalties per destination region."""
    return analysis.dest_region_performance(_life(spark, folder))


def monthly_trend_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume, on-time rate, dwell and penalties per warehouse."""
    return analysis.monthly_trend_by_warehouse(_life(spark, folder))


def stage_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours between consecutive stages per warehouse."""
    return analysis.stage_duration_profile(_life(spark, folder))


def sla_breach_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per carrier by whole days early or late."""
    return analysis.sla_breach_histogram(_life(spark, folder))


def rolling_otd_7day(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing on-time rate per warehouse and order date."""
    return analysis.rolling_otd_7day(_life(spark, folder))


def open_shipments_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Journeys in transit at the end of each day, with daily handovers and deliveries."""
    return analysis.open_shipments_by_day(_life(spark, folder))


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments reaching each stage, per order warehouse."""
    t = _t(spark, folder)
    return analysis.stage_funnel(t.shipments, t.shop_orders, t.stage_events)


# --- estimates and models ---------------------------------------------------

def approx_daily_distinct_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Exact scan rows and approximate distinct shipments per scan date."""
    return approx.approx_daily_distinct_shipments(_t(spark, folder).stage_events)


def approx_transit_quantiles_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate transit-day percentiles per lane."""
    return approx.approx_transit_quantiles_by_lane(_life(spark, folder))


def approx_dwell_quantiles_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate dwell-hour percentiles per warehouse."""
    return approx.approx_dwell_quantiles_by_warehouse(_life(spark, folder))


def sampled_carrier_otd(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled on-time estimate per carrier with a 95% margin."""
    return approx.sampled_carrier_otd(_t(spark, folder))


def delay_effect_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Transit days split into additive carrier and lane effects."""
    return models.delay_effect_decomposition(_life(spark, folder))


def late_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on journeys ordered before the cut-off, store the model, score the rest."""
    train, test = models.split_by_cutoff(_life(spark, folder))
    model = models.train_late_risk(train)
    path = _out(spark, "models/late_risk")
    model.write().overwrite().save(path)
    return models.score_late_risk(PipelineModel.load(path), test.where("on_time_flag in (0, 1)"))


def transit_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on journeys ordered before the cut-off, store the model, score the rest."""
    train, test = models.split_by_cutoff(_life(spark, folder))
    model = models.train_transit_model(train)
    path = _out(spark, "models/transit_days")
    model.write().overwrite().save(path)
    return models.score_transit_model(PipelineModel.load(path), test.where("transit_days is not null"))


# --- flow and savings -------------------------------------------------------

def journey_path_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of stages that shipments went through, with frequency, duration and penalties."""
    t = _t(spark, folder)
    return journey_flow.journey_path_variants(t.stage_events, t.shipments)


def warehouse_load_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Orders still open in the warehouse when each order arrived."""
    return journey_flow.warehouse_load_at_order(checkpointed(_life(spark, folder)))


def penalty_fix_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouses, carriers and lanes by the penalties that fixing their delay would save."""
    return savings.penalty_fix_ranking(checkpointed(_life(spark, folder)))


def carrier_routing_guide(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest carrier per lane and service level, penalties included."""
    return savings.carrier_routing_guide(_life(spark, folder))


def penalty_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Late penalties with all subtotals by warehouse, carrier and month."""
    return savings.penalty_rollup(_life(spark, folder))


def carrier_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers' reported delivery times against the DELIVERED scans."""
    return savings.carrier_delivery_audit(_life(spark, folder))


def lane_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a lane's transit time shifted for good."""
    return change_points.lane_change_points(_life(spark, folder))


def kpi_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures as published after two weeks, beside the final ones."""
    return restatement.kpi_restatement(_t(spark, folder))


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by month and status; those not delivered are written one by one."""
    t = _t(spark, folder)
    accounts = checkpointed(order_accounts.order_accounts(t.shop_orders, t.shipments, t.stage_events))
    accounts.where("status != 'delivered'").select("order_id", "status").write.parquet(
        scratch_path(spark, "waybill-open-orders"))
    return order_accounts.order_reconciliation(accounts)


# --- streams ----------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, f"waybill-stream-{name}")
    return f"{root}/out", f"{root}/checkpoint"


def stage_event_stream_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event feed into a per-known-shipment stage pivot."""
    out, ck = _stream_dirs(spark, "pivot")
    events = feeds.table_stream(spark, folder, "stage_events")
    return stream_jobs.run_stage_event_stream_pivot(events, _t(spark, folder).shipments, out, ck)


def shipment_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event feed into a keyed current-status table."""
    out, ck = _stream_dirs(spark, "status")
    return stream_jobs.run_shipment_status_upsert(
        feeds.table_stream(spark, folder, "stage_events"), out, ck)


def late_event_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event feed and divert events behind a 48-hour watermark."""
    out, ck = _stream_dirs(spark, "late")
    return stream_jobs.run_late_event_watermark(
        feeds.table_stream(spark, folder, "stage_events"), out, ck)


def streaming_daily_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the daily mart while the event feed streams in."""
    out, ck = _stream_dirs(spark, "daily")
    return stream_jobs.run_streaming_daily_kpi(
        feeds.table_stream(spark, folder, "stage_events"), _t(spark, folder), out, ck)


def order_stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order feed and keep each order's earliest version."""
    out, ck = _stream_dirs(spark, "orders")
    return stream_jobs.run_order_stream_dedupe(
        feeds.table_stream(spark, folder, "shop_orders"), out, ck)


def late_shipment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event feed and alert for shipments that left too late for their promise."""
    out, ck = _stream_dirs(spark, "alerts")
    t = _t(spark, folder)
    return stream_jobs.run_late_shipment_alerts(
        feeds.table_stream(spark, folder, "stage_events"), t.shipments, t.lanes, out, ck)


def scanner_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event feed and report when all scanners of a warehouse were silent."""
    out, ck = _stream_dirs(spark, "outages")
    t = _t(spark, folder)
    return stream_jobs.run_scanner_outages(
        feeds.table_stream(spark, folder, "stage_events"), t.shipments, t.lanes, out, ck)


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """The whole event feed classified against the watermark in one batch."""
    events = _dedupe_event_feed(_t(spark, folder).stage_events)
    return classify_late(events).where("is_late").drop("is_late")
