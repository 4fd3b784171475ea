"""Change feeds between two full loads of a table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_feed(previous: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two loads of a table with unique keys.

    ``change_type`` is ``inserted``, ``deleted`` or ``changed``; the other
    columns hold the row as in the new load, or for deleted rows as in the
    previous one.  NULL equals NULL only, and text must match exactly.  Both
    loads are shuffled once, on the key.
    """
    values = [c for c in new.columns if c != key]
    old = previous.select(key, F.struct(*values).alias("_old"))
    now = new.select(key, F.struct(*values).alias("_new"))
    differs = reduce(or_, (~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")) for c in values), F.lit(False))
    kind = (F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted")
            .when(differs, "changed"))
    row = F.coalesce("_new", "_old")
    return (old.join(now, key, "full").withColumn("change_type", kind).where("change_type IS NOT NULL")
            .select(key, "change_type", *[row[c].alias(c) for c in values]))


def apply_changes(table: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """``table`` with a change feed applied; applying it again changes nothing."""
    kept = table.join(feed.select(key), key, "left_anti").select(*table.columns)
    return kept.unionByName(feed.where("change_type <> 'deleted'").select(*table.columns))


def write_change_feed(previous: DataFrame, new: DataFrame, key: str, path: str) -> DataFrame:
    """Write the change feed between two loads to ``path`` and read it back."""
    change_feed(previous, new, key).write.mode("overwrite").parquet(path)
    return new.sparkSession.read.parquet(path)
