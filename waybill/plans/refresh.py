"""Refresh jobs: flag repair, KPI marts, the nightly run and incremental merges."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.numeric import round_ratio
from waybill.operators import findings
from waybill.operators.counts import output_counts
from waybill.operators.dedupe import dedupe_orders
from waybill.operators.lifecycle import order_lifecycle
from waybill.operators.marts import MARTS, mart_kpi_daily
from waybill.operators.quality import dq_test_report
from waybill.operators.repair import flag_repair_preview, flag_repair_recheck, repair_on_time_flag
from waybill.operators.warehouse_charts import warehouse_charts
from waybill.plans.load import quarantine_load, read_loaded
from waybill.plans.publish import commit, latest_run, new_run_id, output_paths, run_folder
from waybill.session import checkpointed
from waybill.sources.tables import BASE_TABLES, Tables, read_tables


def flag_repair_run(shipments: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Preview mismatched flags, repair them and check the repaired rows again.

    The preview goes to ``<out_path>_preview``, the repaired shipments to
    ``out_path`` and the check's result to ``<out_path>_recheck``.  Returns
    the three tables read back."""
    spark = shipments.sparkSession
    preview, recheck = f"{out_path}_preview", f"{out_path}_recheck"
    flag_repair_preview(shipments).write.mode("overwrite").parquet(preview)
    repair_on_time_flag(shipments).write.mode("overwrite").parquet(out_path)
    flag_repair_recheck(spark.read.parquet(out_path)).write.mode("overwrite").parquet(recheck)
    return spark.read.parquet(preview), spark.read.parquet(out_path), spark.read.parquet(recheck)


def write_marts(life: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the four marts from one lifecycle table; return them read back.

    The four writes are independent Spark jobs, so they are submitted from
    separate threads and share the cluster instead of running one by one.
    """
    spark = life.sparkSession

    def write(item):
        name, build = item
        path = f"{folder.rstrip('/')}/{name}"
        mart = build(life)
        if name == "mart_kpi_daily":
            mart = mart.orderBy("order_date")
        mart.write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=len(MARTS)) as pool:
        paths = dict(pool.map(write, MARTS.items()))
    return {name: spark.read.parquet(paths[name]) for name in MARTS}


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per mart with its row count."""
    return output_counts(marts, "mart", "rows")


def kpi_marts_refresh(t: Tables, out_root: str) -> DataFrame:
    """Evaluate the lifecycle once, store it, build the four marts from the
    stored copy and report each mart's rows.

    The five tables are one run below ``out_root``, committed together, so
    readers never see new marts beside old ones.
    """
    spark = t.shipments.sparkSession
    run_id = new_run_id()
    folder = run_folder(out_root, run_id)
    order_lifecycle(t).write.parquet(f"{folder}/order_lifecycle")
    marts = write_marts(spark.read.parquet(f"{folder}/order_lifecycle"), folder)
    commit(spark, out_root, run_id, ["order_lifecycle", *MARTS])
    return mart_row_counts(marts)


def nightly_refresh(spark: SparkSession, in_folder: str, out_folder: str,
                    expected: dict[str, int] | None = None,
                    read=None) -> DataFrame:
    """Full run: quarantine load, quality report, flag repair, lifecycle and
    marts; every output of the run is published together.

    ``read`` maps a folder to :class:`Tables` (Parquet by default).  The run
    writes below ``<out_folder>/load`` and ``<out_folder>/publish``; readers
    use the latest committed run of ``publish``, so a stopped run leaves no
    visible partial output and re-running produces a complete new run.
    """
    raw = (read or (lambda folder: read_tables(spark, folder)))(in_folder)
    load_root = f"{out_folder.rstrip('/')}/load"
    quarantine_load(raw, load_root)
    load_run = latest_run(spark, load_root)
    accepted = read_loaded(spark, load_root, load_run)

    run_id = new_run_id()
    pub = f"{out_folder.rstrip('/')}/publish"
    folder = run_folder(pub, run_id)
    loaded = output_paths(spark, load_root, load_run)
    report = dq_test_report(accepted, expected)
    report.write.mode("overwrite").parquet(f"{folder}/dq_report")
    _, repaired, _ = flag_repair_run(accepted.shipments, f"{folder}/shipments")
    clean = accepted.replace(shipments=repaired)
    life_path = f"{folder}/order_lifecycle"
    order_lifecycle(clean, repair_flags=False).write.mode("overwrite").parquet(life_path)
    write_marts(spark.read.parquet(life_path), folder)
    # Unchanged tables and the quarantine are published by reference, not copied.
    outputs = {name: loaded[name] for name in BASE_TABLES if name != "shipments"}
    outputs["quarantine"] = loaded["quarantine"]
    for name in ["shipments", "dq_report", "order_lifecycle", *MARTS]:
        outputs[name] = f"{folder}/{name}"
    steps = {f"shipments_{step}": f"{folder}/shipments_{step}" for step in ("preview", "recheck")}
    commit(spark, pub, run_id, outputs | steps)
    return output_counts({name: spark.read.parquet(path) for name, path in outputs.items()
                          if name != "order_lifecycle"}, "output", "rows")


# --- incremental daily mart -------------------------------------------------

def touched_order_dates(t: Tables, new_events: DataFrame) -> DataFrame:
    """Order dates of shipments that received new scanner events."""
    ships = new_events.select("shipment_id").distinct().join(
        t.shipments.select("shipment_id", "order_id"), "shipment_id")
    orders = dedupe_orders(t.shop_orders).select("order_id", "order_ts")
    return ships.join(orders, "order_id").select(
        F.col("order_ts").cast("date").alias("order_date")).distinct()


def recompute_daily_mart(t: Tables, dates: DataFrame) -> DataFrame:
    """Daily mart rows for the given order dates, from all data so far.

    Only shipments whose (deduplicated) order falls on one of the dates are
    carried into the lifecycle.
    """
    orders = dedupe_orders(t.shop_orders)
    in_dates = orders.join(dates, orders.order_ts.cast("date") == dates.order_date, "left_semi")
    ships = t.shipments.join(in_dates.select("order_id"), "order_id", "left_semi")
    events = t.stage_events.join(ships.select("shipment_id"), "shipment_id", "left_semi")
    scoped = t.replace(shop_orders=in_dates, shipments=ships, stage_events=events)
    return mart_kpi_daily(order_lifecycle(scoped))


def merge_daily_mart(stored: DataFrame, recomputed: DataFrame, dates: DataFrame) -> DataFrame:
    """Replace the touched dates of a stored daily mart.

    Rows of touched dates are dropped and their recomputed rows added, which
    inserts new dates, replaces changed ones and deletes dates left empty.
    """
    keep = stored.join(dates, "order_date", "left_anti")
    return keep.unionByName(recomputed.select(*stored.columns))


def incremental_daily_refresh(t_all: Tables, new_events: DataFrame, store_root: str) -> DataFrame:
    """Merge the dates touched by ``new_events`` into the stored daily mart.

    The stored mart lives in committed run folders below ``store_root``; each
    merge writes a new run and commits it, so a repeated load gives the same
    rows and readers never see a half-merged mart.  Without a stored mart the
    whole mart is built.
    """
    spark = t_all.shipments.sparkSession
    current = latest_run(spark, store_root)
    if current is None:
        return store_daily_mart(t_all, store_root)
    stored = spark.read.parquet(f"{run_folder(store_root, current)}/mart_kpi_daily")
    dates = touched_order_dates(t_all, new_events)
    dates = checkpointed(dates)
    merged = merge_daily_mart(stored, recompute_daily_mart(t_all, dates), dates)
    run_id = new_run_id()
    path = f"{run_folder(store_root, run_id)}/mart_kpi_daily"
    merged.orderBy("order_date").write.mode("overwrite").parquet(path)
    commit(spark, store_root, run_id, ["mart_kpi_daily"])
    return spark.read.parquet(path)


def store_daily_mart(t: Tables, store_root: str) -> DataFrame:
    """Build the daily mart from scratch and commit it as the stored version."""
    spark = t.shipments.sparkSession
    run_id = new_run_id()
    path = f"{run_folder(store_root, run_id)}/mart_kpi_daily"
    mart_kpi_daily(order_lifecycle(t)).orderBy("order_date").write.mode("overwrite").parquet(path)
    commit(spark, store_root, run_id, ["mart_kpi_daily"])
    return spark.read.parquet(path)


# --- dashboard data model ---------------------------------------------------

# Conditional-colour thresholds for on-time percentages.
OTD_GOOD, OTD_POOR = 90.0, 60.0


def otd_colour(col: str) -> F.Column:
    return (F.when(F.col(col).isNull(), F.lit(None))
            .when(F.col(col) >= OTD_GOOD, "green")
            .when(F.col(col) >= OTD_POOR, "amber").otherwise("red"))


def colour_among(col: str, worst=F.max) -> F.Column:
    """Red for the worst value of all rows, amber for others worse than their mean, else green."""
    sign = 1 if worst is F.max else -1
    everything = Window.partitionBy()
    above_mean = (F.col(col) - F.avg(col).over(everything)) * sign > 0
    return (F.when(F.col(col).isNull(), F.lit(None))
            .when(above_mean & (F.col(col) == worst(col).over(everything)), "red")
            .when(above_mean, "amber").otherwise("green"))


def dashboard_datasets(marts: dict[str, DataFrame], life: DataFrame) -> dict[str, DataFrame]:
    """Every card, chart and conditional colour of the three report pages,
    computed from the stored marts and the lifecycle stored beside them.

    Executive page: headline cards and the monthly trend line.  Operations
    page: warehouse bottlenecks with dwell against the fleet and the worst
    warehouse per metric.  Carrier and lane page: carrier scorecard with
    colours, service-level comparison and ratios, worst lanes by on-time
    rate and by penalties, and the penalty Pareto split.
    """
    daily = marts["mart_kpi_daily"]
    carrier = marts["mart_carrier_performance"]
    warehouse = marts["mart_warehouse_performance"]
    lane = marts["mart_lane_performance"]
    def hundredths(c):
        return (F.col(c).cast("decimal(38,2)") * 100).cast("decimal(38,0)")

    cards = daily.agg(
        F.sum("shipments").cast("bigint").alias("total_shipments"),
        round_ratio(F.sum("on_time_shipments") * 100, F.sum("shipments"), 1).alias("overall_otd_pct"),
        round_ratio(F.sum(hundredths("daily_shipping_cost")), F.lit(100), 0).alias("total_shipping_spend"),
        round_ratio(F.sum(hundredths("daily_penalty_cost")), F.lit(100), 0).alias("total_late_penalties"),
        round_ratio(F.sum(hundredths("daily_penalty_cost")) * 100, F.sum(hundredths("daily_shipping_cost")), 1)
        .alias("penalty_pct_of_spend"),
    ).withColumn("otd_colour", otd_colour("overall_otd_pct"))
    levels = findings.service_level_comparison(carrier)
    bottleneck = findings.warehouse_bottleneck(warehouse)
    return {
        "cards": cards,
        "monthly_trend": findings.monthly_otd_trend(daily).withColumn("otd_colour", otd_colour("otd_pct")),
        "warehouse_bottleneck": bottleneck.withColumns({
            "dwell_colour": colour_among("avg_dwell_hours"),
            "otd_colour": colour_among("on_time_pct", F.min),
            "fulfilment_colour": colour_among("avg_total_fulfilment_days")}),
        "warehouse_vs_fleet": findings.warehouse_vs_fleet(life).withColumn(
            "dwell_colour", colour_among("dwell_gap_pct")),
        "warehouse_charts": warehouse_charts(life),
        "worst_warehouse_by_metric": findings.worst_warehouse_by_metric(warehouse),
        "top_penalty_warehouses": findings.top_penalty_warehouses(warehouse),
        "carrier_scorecard": findings.carrier_scorecard(carrier).withColumn("otd_colour", otd_colour("otd_pct")),
        "carrier_cost_scorecard": findings.carrier_cost_scorecard(carrier),
        "service_levels": levels,
        "service_level_ratios": findings.service_level_ratios(levels),
        "top_penalty_lanes": findings.top_penalty_lanes(lane),
        "worst_lanes_by_otd": findings.worst_lanes_by_otd(lane).withColumn("otd_colour", otd_colour("on_time_pct")),
        "lane_penalty_pareto": findings.lane_penalty_pareto(lane),
    }


def dashboard_dataset_refresh(spark: SparkSession, marts_root: str, out_root: str) -> DataFrame:
    """Rebuild the dashboard data model from the latest committed marts as one committed run."""
    stored = {name: spark.read.parquet(path) for name, path in output_paths(spark, marts_root).items()}
    data = dashboard_datasets(stored, stored["order_lifecycle"])
    run_id = new_run_id()
    folder = run_folder(out_root, run_id)
    for name, df in data.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
    commit(spark, out_root, run_id, list(data))
    return output_counts({name: spark.read.parquet(f"{folder}/{name}") for name in data},
                         "dataset", "rows")
