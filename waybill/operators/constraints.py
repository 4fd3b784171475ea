"""Declared-constraint checks: NOT NULL, string length, keys and references.

Parquet and CSV sources do not enforce constraints, so these operators count
violations instead.  Each check is one aggregate per table (all NOT NULL and
length checks of a table share a single scan), and results are returned as
one row per constraint, zero counts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.sources.tables import BASE_TABLES, FOREIGN_KEYS, KEYS, NULLABLE, Tables, columns, length_limits


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def column_checks(table: str, df: DataFrame) -> DataFrame:
    """NOT NULL and max-length violation counts for one table, one scan."""
    checks = []
    for name in columns(table):
        if (table, name) not in NULLABLE:
            checks.append((name, "not_null", F.count_if(F.col(name).isNull())))
    for name, limit in length_limits(table):
        checks.append((name, "max_length", F.count_if(F.char_length(F.col(name)) > limit)))
    counts = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"c{i}").cast("bigint").alias("bad_rows"))
        for i, (name, rule, _) in enumerate(checks)]))
    return counts.select(stacked.alias("c")).select(
        F.lit(table).alias("table_name"), "c.column_name", "c.rule", "c.bad_rows")


def check_columns(t: Tables) -> DataFrame:
    """NOT NULL and string-length violations per column of the six tables."""
    return _union([column_checks(name, t.get(name)) for name in BASE_TABLES])


def key_check(table: str, df: DataFrame, key: str) -> DataFrame:
    """Repeated non-NULL key values: surplus rows and keys seen more than once."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_keys"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
             "bad_rows", "repeated_keys")


def check_primary_keys(t: Tables) -> DataFrame:
    """Repeated key values in each table's key column."""
    return _union([key_check(name, t.get(name), KEYS[name]) for name in BASE_TABLES])


def reference_check(child_name: str, child: DataFrame, column: str,
                    parent_name: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference finds no parent key."""
    parents = parent.select(F.col(parent_column).alias(column))
    bad = child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return bad.agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows")).select(
        F.lit(child_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(parent_name).alias("parent_table"), "bad_rows")


def check_foreign_keys(t: Tables) -> DataFrame:
    """Dangling references for the five declared foreign keys."""
    return _union([
        reference_check(child, t.get(child), col, parent, t.get(parent), pcol)
        for child, col, parent, pcol in FOREIGN_KEYS])


def constraint_report(t: Tables) -> DataFrame:
    """Every declared constraint as (table_name, column_name, rule, bad_rows).

    Used as the load gate: NOT NULL, length, primary-key and foreign-key
    counts, zeros included.
    """
    pk = check_primary_keys(t).select(
        "table_name", F.col("key_column").alias("column_name"),
        F.lit("primary_key").alias("rule"), "bad_rows")
    fk = check_foreign_keys(t).select(
        "table_name", "column_name", F.lit("foreign_key").alias("rule"), "bad_rows")
    return _union([check_columns(t), pk, fk])
