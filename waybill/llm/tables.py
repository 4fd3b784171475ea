"""Reading text tables, numbering their rows and storing intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.session import scratch_path
from waybill.sources.tables import table_path

ROW = "_row_number"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, table))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: later stages, and executors that replace lost
    ones, read the files instead of computing the rows again.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """:func:`stored`, but the files go when the block ends.

    What the block makes of them must be stored itself before that.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def with_row(df: DataFrame) -> DataFrame:
    """``df`` with a unique number per row in the column ``ROW``, for a frame that is evaluated only once.

    The number is the partition and the position in it.  Both may differ at
    the next evaluation, as files are split by the cores that Spark has then.
    """
    return df.withColumn(ROW, F.monotonically_increasing_id())


def numbered_whole(df: DataFrame) -> DataFrame:
    """``df`` with each row as the struct ``document`` and a stored row number in ``ROW``.

    No column of ``df`` can then clash with one that an operation adds.
    """
    return numbered(df.select(F.struct("*").alias("document")))


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a unique number per row in the column ``ROW``, stored so that every row keeps its number."""
    return stored(with_row(df), "numbered")
