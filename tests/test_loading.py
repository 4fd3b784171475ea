"""Loading, export, publishing and refresh laws."""

from decimal import Decimal
import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F
import duckdb
import pytest

from tests.builders import journey_fixture, tables
from tests.oracle import normalise
from waybill.operators.lifecycle import order_lifecycle
from waybill.operators.marts import mart_kpi_daily
from waybill.operators.repair import repair_on_time_flag
from waybill.plans import load, refresh
from waybill.sources.csv import csv_export
from waybill.sources.tables import BASE_TABLES, read_tables


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_csv_round_trip_is_lossless(spark, odd):
    t = read_tables(spark, odd)
    out = tempfile.mkdtemp(prefix="csv-")
    counts = {r.table_name: r.rows_written for r in load.export_tables(t, out).collect()}
    back = load.read_raw_csv(spark, out)
    for name in BASE_TABLES:
        assert counts[name] == t.get(name).count()
        assert rows(back.get(name)) == rows(t.get(name)), name
    ingest = {r.table_name: r.row_count for r in load.raw_file_ingest(spark, out).collect()}
    assert ingest == counts


def test_malformed_value_fails_the_ingest(spark, sf001):
    out = tempfile.mkdtemp(prefix="csv-")
    for name, df in read_tables(spark, sf001).items():
        csv_export(df, f"{out}/{name}")
    # Made-up corrupt row: a non-numeric unit count.
    bad = spark.createDataFrame([("ORD-X", "2024-01-01T00:00:00", "WH-BRK", "North", "Toys", "1.00", "two")],
                                "a string, b string, c string, d string, e string, f string, g string")
    bad.write.mode("append").option("header", "true").csv(f"{out}/shop_orders")
    with pytest.raises(Exception):
        load.raw_file_ingest(spark, out).collect()


def clean_tables(spark):
    base = journey_fixture(spark)
    events = base.stage_events.where("shipment_id != 'S-NONE'")
    return base.replace(shop_orders=base.shop_orders.dropDuplicates(), stage_events=events)


def test_quarantine_reasons_in_order(spark):
    warehouses = [("WH-A", "Alpha FC", "R1", "AA"), ("WH-A", "Alpha FC", "R1", "AA"),
                  ("WH-B", None, "R1", "BB"), ("WH-C", "C", "R1", "TOO-LONG")]
    orders = [("O1", None, "WH-A", "R1", "Toys", Decimal("1.00"), 1),
              ("O2", dt.datetime(2024, 1, 1), "WH-Z", "R1", "Toys", Decimal("1.00"), 1)]
    t = tables(spark, warehouses=warehouses, orders=orders)
    tagged = load.quarantine_split(t)
    wh = sorted(((r.warehouse_id, r._reason) for r in tagged["warehouses"].collect()), key=str)
    assert wh == [("WH-A", "duplicate"), ("WH-A", None), ("WH-B", "not_null"), ("WH-C", "max_length")]
    orders = sorted(((r.order_id, r._reason) for r in tagged["shop_orders"].collect()), key=str)
    assert orders == [("O1", "not_null"), ("O2", "foreign_key")]


def test_flag_repair_is_idempotent(spark, sf001):
    s = read_tables(spark, sf001).shipments
    once = repair_on_time_flag(s)
    assert rows(repair_on_time_flag(once)) == rows(once)
    pre, repaired, recheck = refresh.flag_repair_run(s, tempfile.mkdtemp(prefix="repair-") + "/s")
    assert recheck.first().status == "PASS" and recheck.first().bad_rows == 0
    assert repaired.count() == s.count()


def test_kpi_marts_refresh_and_nightly(spark, sf001):
    out = tempfile.mkdtemp(prefix="marts-")
    t = read_tables(spark, sf001)
    counts = {r.mart: r.rows for r in refresh.kpi_marts_refresh(t, out).collect()}
    assert counts["mart_kpi_daily"] == mart_kpi_daily(order_lifecycle(t)).count()
    night = tempfile.mkdtemp(prefix="nightly-")
    first = {r.output: r.rows for r in refresh.nightly_refresh(spark, sf001, night).collect()}
    assert first["dq_report"] == 7
    second = {r.output: r.rows for r in refresh.nightly_refresh(spark, sf001, night).collect()}
    assert first == second


def test_incremental_merge_equals_full_rebuild(spark, sf001):
    t = read_tables(spark, sf001)
    ev = t.stage_events
    cut = ev.orderBy("received_ts").select("received_ts").collect()[ev.count() // 2][0]
    first, second = ev.where(F.col("received_ts") <= cut), ev.where(F.col("received_ts") > cut)
    root = tempfile.mkdtemp(prefix="daily-")
    refresh.store_daily_mart(t.replace(stage_events=first), root)
    merged = refresh.incremental_daily_refresh(t, second, root)
    full = mart_kpi_daily(order_lifecycle(t))
    assert rows(merged) == rows(full)
    again = refresh.incremental_daily_refresh(t, second, root)
    assert rows(again) == rows(full)


def test_export_loads_in_another_tool(spark):

    # Made-up awkward strings: comma, quote, line break, edge spaces, empty.
    odd_names = [("WH-A", 'Quote "Q" FC', "R1", "AA"), ("WH-B", "Comma, FC", "R1", "BB"),
                 ("WH-C", "Line\nBreak", "R1", "CC"), ("WH-D", "  Spaced  ", "R1", "DD"),
                 ("WH-E", "", "R1", "EE"), ("WH-F", None, "R1", "FF")]
    t = tables(spark, warehouses=odd_names)
    out = tempfile.mkdtemp(prefix="csv-")
    load.export_tables(t, out)
    files = glob.glob(f"{out}/warehouses/*.csv")
    got = duckdb.sql(
        "SELECT warehouse_id, warehouse_name FROM read_csv(?, header=true, quote='\"', "
        "escape='\"', all_varchar=true)", params=[files]).fetchall()
    got = {k: (v or "") for k, v in got}
    assert got == {k: v or "" for k, v, _, _ in odd_names}
    back = {r.warehouse_id: r.warehouse_name for r in load.read_raw_csv(spark, out).warehouses.collect()}
    assert back == {k: v for k, v, _, _ in odd_names}


def test_rejected_order_cascades_to_its_shipment(spark):
    base = clean_tables(spark)
    orders = base.shop_orders.withColumn(
        "warehouse_id", F.when(F.col("order_id") == "O02", None).otherwise(F.col("warehouse_id")))
    tagged = load.quarantine_split(base.replace(shop_orders=orders))
    order_reason = {r.order_id: r._reason for r in tagged["shop_orders"].collect()}
    ship_reason = {r.shipment_id: r._reason for r in tagged["shipments"].collect()}
    assert order_reason["O02"] == "not_null"
    assert ship_reason["S02"] == "foreign_key"
    assert ship_reason["S01"] is None


def test_flag_preview_by_hand(spark):
    # Made-up shipments: late but flagged on time, punctual but flagged late, two right ones.
    rows = spark.sql("""
        SELECT shipment_id, concat('O', shipment_id) AS order_id, on_time_flag,
               TIMESTAMP_NTZ'2024-05-02 00:00:00' AS promised_delivery_ts, delivered AS actual_delivery_ts
        FROM VALUES ('1', 1, TIMESTAMP_NTZ'2024-05-02 00:00:01'), ('2', 0, TIMESTAMP_NTZ'2024-05-02 00:00:00'),
                    ('3', 1, TIMESTAMP_NTZ'2024-05-01 00:00:00'), ('4', 0, TIMESTAMP_NTZ'2024-05-03 00:00:00')
             AS t(shipment_id, on_time_flag, delivered)""")
    preview, _, recheck = refresh.flag_repair_run(rows, tempfile.mkdtemp(prefix="repair-") + "/shipments")
    assert sorted((r.shipment_id, r.current_flag, r.correct_flag) for r in preview.collect()) == [("1", 1, 0), ("2", 0, 1)]
    assert [(r.bad_rows, r.status) for r in recheck.collect()] == [(0, "PASS")]
