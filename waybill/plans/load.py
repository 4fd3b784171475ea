"""Loading the six base tables: full refresh with a gate, or with quarantine.

``full_refresh_load`` checks every declared constraint on the candidate
tables (orders deduplicated first) and publishes all six only when every count
is zero, so a bad delivery leaves the previous tables untouched.
``quarantine_load`` instead accepts the rows that pass and sets the others
aside with the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.constraints import constraint_report
from waybill.operators.dedupe import ORDER_COLUMNS, dedupe_orders
from waybill.plans.publish import commit, new_run_id, run_folder
from waybill.session import checkpointed
from waybill.sources.csv import csv_export, csv_typed_scan, validated_count
from waybill.sources.tables import (
    BASE_TABLES, FOREIGN_KEYS, KEYS, NULLABLE, SCHEMAS, Tables, columns, length_limits,
    read_tables, table_path,
)


def read_raw_csv(spark: SparkSession, folder: str) -> Tables:
    """The six tables from ``<folder>/<table>`` header-CSV folders, typed."""
    return Tables(**{name: csv_typed_scan(spark, f"{folder.rstrip('/')}/{name}", SCHEMAS[name])
                     for name in BASE_TABLES})


def raw_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the six raw CSV tables with their declared types and report rows
    read per table.  Every column is parsed, so any malformed value fails
    the job before a count is returned."""
    t = read_raw_csv(spark, folder)
    out = None
    for name in BASE_TABLES:
        n = validated_count(t.get(name)).select(F.lit(name).alias("table_name"), "row_count")
        out = n if out is None else out.unionByName(n)
    return out.orderBy("table_name")


def export_tables(t: Tables, out_folder: str) -> DataFrame:
    """Write each table as ``<out_folder>/<table>`` header CSV and report the
    rows found on reading each folder back with its schema."""
    spark = t.shipments.sparkSession
    out = None
    for name, df in t.items():
        path = f"{out_folder.rstrip('/')}/{name}"
        csv_export(df, path)
        n = validated_count(csv_typed_scan(spark, path, SCHEMAS[name])).select(
            F.lit(name).alias("table_name"), F.col("row_count").alias("rows_written"))
        out = n if out is None else out.unionByName(n)
    return out.orderBy("table_name")


def write_tables(t: Tables, folder: str) -> None:
    for name, df in t.items():
        df.write.mode("overwrite").parquet(table_path(folder, name))


def full_refresh_load(t: Tables, out_folder: str) -> DataFrame:
    """Deduplicate orders, check all constraints, and replace the six base
    tables below ``out_folder`` only if every check counts zero.

    The new tables are written once, to a fresh run folder, and that copy is
    checked.  It is committed only if clean; readers use the latest committed
    run.  Returns the constraint report.
    """
    spark = t.shipments.sparkSession
    run_id = new_run_id()
    folder = run_folder(out_folder, run_id)
    write_tables(t.replace(shop_orders=dedupe_orders(t.shop_orders)), folder)
    report = spark.createDataFrame(constraint_report(read_tables(spark, folder)).collect(),
                                   "table_name string, column_name string, rule string, bad_rows bigint")
    if report.where(F.col("bad_rows") != 0).isEmpty():
        commit(spark, out_folder, run_id, {name: table_path(folder, name) for name in BASE_TABLES})
    return report


REASONS = ("not_null", "max_length", "duplicate", "foreign_key")


def _first_reason(table: str, df: DataFrame) -> DataFrame:
    """Tag each row with its first failing row-local reason (NULL if none)."""
    not_null = [F.col(c).isNull() for c in columns(table) if (table, c) not in NULLABLE]
    too_long = [F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
                for c, n in length_limits(table)]

    def any_of(conds):
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out

    return df.withColumn("_reason", F.when(any_of(not_null), "not_null")
                         .when(any_of(too_long), "max_length"))


def _mark_duplicates(table: str, df: DataFrame) -> DataFrame:
    """Mark every row but one per key as a duplicate.

    Rows carry a stable ``_rid`` (assigned before the input was
    checkpointed).  The kept row per key is the smallest by the ordering
    columns and then ``_rid``, found with a map-side-combined grouped
    ``min``; a semi-join then marks it.  A key holding a large share of the
    rows costs one partial row per partition, not one giant group.
    """
    key = KEYS[table]
    if table == "shop_orders":
        order = [c for c in ORDER_COLUMNS if c != key]
    else:
        order = [c for c in columns(table) if c != key]
    kept = df.groupBy(key).agg(F.min(F.struct(*order, "_rid")).alias("_k")).select(
        F.col("_k._rid").alias("_rid"), F.lit(True).alias("_kept"))
    marked = df.join(kept, "_rid", "left")
    return marked.withColumn("_reason", F.coalesce(
        F.col("_reason"), F.when(F.col("_kept").isNull(), F.lit("duplicate")))).drop("_kept")


def quarantine_split(t: Tables, checkpoint: bool = True) -> dict[str, DataFrame]:
    """Each input row with ``_reason`` = NULL (accepted) or its first failure.

    References are checked against accepted parents only, in dependency
    order: warehouses, then carriers and lanes, then orders, then shipments.
    """
    cut = checkpointed if checkpoint else lambda df: df
    tagged: dict[str, DataFrame] = {}
    for name in BASE_TABLES:
        # Row ids must not change if a partition is recomputed.
        rows = cut(t.get(name).withColumn("_rid", F.monotonically_increasing_id()))
        rows = _mark_duplicates(name, _first_reason(name, rows))
        for child, col, parent, pcol in FOREIGN_KEYS:
            if child != name:
                continue
            parents = tagged[parent].where(F.col("_reason").isNull()).select(F.col(pcol).alias("_pk")).distinct()
            dangling = F.col(col).isNotNull() & F.col("_pk").isNull()
            rows = rows.join(parents, rows[col] == parents["_pk"], "left").withColumn("_reason", F.coalesce(
                F.col("_reason"), F.when(dangling, F.lit("foreign_key")))).drop("_pk")
        tagged[name] = cut(rows)
    return tagged


def quarantine_load(t: Tables, out_folder: str) -> DataFrame:
    """Write accepted rows to the six base tables and every other row, with
    its table and reason, to a quarantine; return counts per table and reason.

    Outputs go to a fresh run folder committed when complete.
    """
    spark = t.shipments.sparkSession
    tagged = quarantine_split(t)
    run_id = new_run_id()
    folder = run_folder(out_folder, run_id)
    rejected = None
    counts = None
    for name in BASE_TABLES:
        df = tagged[name]
        df.where(F.col("_reason").isNull()).select(*columns(name)).write.mode(
            "overwrite").parquet(table_path(folder, name))
        bad = df.where(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*columns(name))).alias("record"))
        rejected = bad if rejected is None else rejected.unionByName(bad)
        c = df.groupBy(F.coalesce(F.col("_reason"), F.lit("accepted")).alias("reason")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "reason", "rows")
        counts = c if counts is None else counts.unionByName(c)
    rejected.write.mode("overwrite").parquet(f"{folder}/quarantine")
    counts.write.mode("overwrite").parquet(f"{folder}/load_counts")
    outputs = {name: table_path(folder, name) for name in BASE_TABLES}
    outputs.update(quarantine=f"{folder}/quarantine", load_counts=f"{folder}/load_counts")
    commit(spark, out_folder, run_id, outputs)
    return spark.read.parquet(f"{folder}/load_counts").orderBy("table_name", "reason")


def read_loaded(spark: SparkSession, out_folder: str, run_id: str) -> Tables:
    return read_tables(spark, run_folder(out_folder, run_id))


__all__ = ["raw_file_ingest", "export_tables", "full_refresh_load", "quarantine_load",
           "quarantine_split", "read_raw_csv", "csv_export"]
