"""Small hand-built tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from waybill.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2024, 1, 1)
STAGES = ["ORDERED", "PICKED", "PACKED", "SHIPPED", "IN_TRANSIT", "DELIVERED"]
DEFAULT_HOURS = [0, 4, 8, 12, 14, 60]


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def tables(spark, warehouses=None, carriers=None, lanes=None, orders=None, shipments=None,
           events=None) -> Tables:
    def frame(name, rows):
        # Raw feeds may hold NULLs anywhere, so build every column nullable.
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in SCHEMAS[name]])
        return spark.createDataFrame(rows or [], schema)
    return Tables(
        warehouses=frame("warehouses", warehouses),
        carriers=frame("carriers", carriers),
        lanes=frame("lanes", lanes),
        shop_orders=frame("shop_orders", orders),
        shipments=frame("shipments", shipments),
        stage_events=frame("stage_events", events),
    )


def journey_fixture(spark) -> Tables:
    """One warehouse, lane (baseline 2.00) and carrier (SLA 3 days); eleven
    shipments, each differing from a clean default journey in one way."""
    warehouses = [("WH-A", "Alpha FC", "R1", "AA")]
    carriers = [("CR-1", "Carrier One", "Standard", 3, Decimal("9.00"))]
    lanes = [("LN-001", "WH-A", "R1", Decimal("2.00"))]
    orders, shipments, events = [], [], []
    spec = {
        "S01": {}, "S02": {"deliver": 120, "flag": 0, "pen": "12.00"},
        "S03": {"deliver": 72}, "S04": {"carrier": None},
        "S05": {"delivered_event": 11}, "S06": {"delivered_event": 12},
        "S07": {"actual": -6, "flag": 0, "pen": "12.00"}, "S08": {"drop": ["PACKED"]},
        "S09": {"drop": ["ORDERED"], "extra": [("PICKED", 5)]},
        "S10": {"deliver": 96, "flag": 0, "pen": "0.00"}, "S11": {"no_events": True},
    }
    n = 0
    for sid, s in spec.items():
        oid = "O" + sid[1:]
        orders.append((oid, T0, "WH-A", "R1", "Toys", Decimal("25.00"), 2))
        deliver = s.get("deliver", 60)
        actual = s.get("actual", deliver)
        shipments.append((sid, oid, s.get("carrier", "CR-1"), "LN-001", at(72), at(actual),
                          Decimal("10.00"), Decimal(s.get("pen", "0.00")), s.get("flag", 1)))
        if s.get("no_events"):
            continue
        hours = list(DEFAULT_HOURS)
        hours[5] = s.get("delivered_event", deliver)
        for stage, h in zip(STAGES, hours):
            if stage in s.get("drop", []):
                continue
            n += 1
            events.append((f"E{n:04d}", sid, stage, at(h), at(h + 1)))
        for stage, h in s.get("extra", []):
            n += 1
            events.append((f"E{n:04d}", sid, stage, at(h), at(h + 1)))
    events.append(("E9999", "S-NONE", "IN_TRANSIT", at(3), at(4)))
    orders.append(orders[0])
    return tables(spark, warehouses, carriers, lanes, orders, shipments, events)
