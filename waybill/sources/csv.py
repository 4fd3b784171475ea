"""Header CSV files: typed reading and export.

Files are comma-separated with a header row, timestamps as
``yyyy-MM-ddTHH:mm:ss``, NULL as an empty field and an empty string as ``""``.  Reading binds columns
by position to the declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# What a quoted empty field reads as until it becomes an empty string; a bare
# one is NULL.
EMPTY = "\0"

# Writer options: keep strings exactly (no trimming), quote when needed and
# double embedded quotes (as other CSV tools expect), write NULL as an empty
# field and timestamps cut to seconds.
WRITE_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
}

READ_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "enforceSchema": "true",
    "emptyValue": EMPTY,
    "quote": '"',
    "escape": '"',
}


def csv_typed_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV into the declared types, by column position.

    A value that does not parse fails the job (FAILFAST).  Spark parses CSV
    lazily and prunes unused columns, so callers that only count rows must
    touch every column; :func:`validated_count` does that.
    """
    raw = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema])


def validated_count(df: DataFrame) -> DataFrame:
    """Row count that forces every column of every row to be parsed.

    The count is released through a hash of all columns (NULL only when
    there are no rows), so the optimizer cannot prune any column from the
    scan and a malformed value fails the job.
    """
    agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                 F.max(F.xxhash64(*[F.col(c) for c in df.columns])).alias("_h"))
    return agg.select(F.when(F.col("_h").isNull() & (F.col("row_count") > 0), F.lit(None))
                      .otherwise(F.col("row_count")).cast("bigint").alias("row_count"))


def csv_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a header CSV folder, replacing an earlier export."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
