"""Declared schemas of the six base tables and a loader for a folder of them.

Each table is one Parquet file or folder named ``<table>.parquet``.  Column
order, types, nullability and string-length limits below are the declared
schema; the constraint operators in :mod:`waybill.operators.constraints`
check data against them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BASE_TABLES = ("warehouses", "carriers", "lanes", "shop_orders", "shipments", "stage_events")

# Column name, Spark type and maximum string length (None when not a string).
_COLUMNS = {
    "warehouses": [
        ("warehouse_id", T.StringType(), 10),
        ("warehouse_name", T.StringType(), 50),
        ("region", T.StringType(), 20),
        ("state", T.StringType(), 2),
    ],
    "carriers": [
        ("carrier_id", T.StringType(), 10),
        ("carrier_name", T.StringType(), 50),
        ("service_level", T.StringType(), 20),
        ("sla_days", T.IntegerType(), None),
        ("base_cost", T.DecimalType(8, 2), None),
    ],
    "lanes": [
        ("lane_id", T.StringType(), 10),
        ("origin_warehouse_id", T.StringType(), 10),
        ("dest_region", T.StringType(), 20),
        ("baseline_transit_days", T.DecimalType(5, 2), None),
    ],
    "shop_orders": [
        ("order_id", T.StringType(), 15),
        ("order_ts", T.TimestampNTZType(), None),
        ("warehouse_id", T.StringType(), 10),
        ("dest_region", T.StringType(), 20),
        ("product_category", T.StringType(), 30),
        ("order_value", T.DecimalType(10, 2), None),
        ("units", T.IntegerType(), None),
    ],
    "shipments": [
        ("shipment_id", T.StringType(), 15),
        ("order_id", T.StringType(), 15),
        ("carrier_id", T.StringType(), 10),
        ("lane_id", T.StringType(), 10),
        ("promised_delivery_ts", T.TimestampNTZType(), None),
        ("actual_delivery_ts", T.TimestampNTZType(), None),
        ("shipping_cost", T.DecimalType(8, 2), None),
        ("late_penalty_cost", T.DecimalType(8, 2), None),
        ("on_time_flag", T.IntegerType(), None),
    ],
    "stage_events": [
        ("event_id", T.StringType(), 20),
        ("shipment_id", T.StringType(), 15),
        ("stage", T.StringType(), 20),
        ("event_ts", T.TimestampNTZType(), None),
        ("received_ts", T.TimestampNTZType(), None),
    ],
}

# Columns allowed to be NULL in a loaded base table.
NULLABLE = {("shipments", "carrier_id")}

# The key column of each table is its first column.
KEYS = {name: cols[0][0] for name, cols in _COLUMNS.items()}

# Declared references: child table, child column, parent table, parent column.
FOREIGN_KEYS = (
    ("lanes", "origin_warehouse_id", "warehouses", "warehouse_id"),
    ("shop_orders", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("shipments", "carrier_id", "carriers", "carrier_id"),
    ("shipments", "lane_id", "lanes", "lane_id"),
)


def schema(table: str) -> T.StructType:
    """The declared Spark schema of a base table."""
    return T.StructType([
        T.StructField(name, dtype, (table, name) in NULLABLE) for name, dtype, _ in _COLUMNS[table]
    ])


SCHEMAS = {name: schema(name) for name in BASE_TABLES}


def length_limits(table: str) -> list[tuple[str, int]]:
    """String columns of a table with their maximum length in characters."""
    return [(name, limit) for name, _, limit in _COLUMNS[table] if limit is not None]


def columns(table: str) -> list[str]:
    return [name for name, _, _ in _COLUMNS[table]]


@dataclass(frozen=True)
class Tables:
    """The six base tables as DataFrames."""

    warehouses: DataFrame
    carriers: DataFrame
    lanes: DataFrame
    shop_orders: DataFrame
    shipments: DataFrame
    stage_events: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        values = {name: self.get(name) for name in BASE_TABLES}
        values.update(frames)
        return Tables(**values)

    def items(self):
        return [(name, self.get(name)) for name in BASE_TABLES]


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one base table, projecting the declared columns in declared order."""
    return spark.read.parquet(table_path(folder, table)).select(*columns(table))


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the six base tables of a folder."""
    return Tables(**{name: read_table(spark, folder, name) for name in BASE_TABLES})
