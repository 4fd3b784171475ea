"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.tables import stored

MEMBERS = 1000  # nodes of a bucket that are compared together with as many others
FIRST = 8  # buckets of a node by which the others know that a pair has met before


def pairs_in_buckets(held: DataFrame, condition: Column) -> DataFrame:
    """Pairs ``l`` and ``r`` of rows of ``held`` with the same ``bucket`` for which ``condition`` holds.

    A large bucket is cut into blocks, and each two blocks meet on their own,
    so that no task compares a whole bucket.  Similar nodes have many buckets
    in common.  They don't meet again in those after the first one that both
    have among their own first ones, so most pairs come once.
    """
    first = held.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("bucket")), 1, FIRST).alias("first"))
    blocks = held.groupBy("bucket").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("blocks"))
    cut = held.join(first, "node").join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cut = cut.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    met = F.array_min(F.array_intersect("l.first", "r.first"))
    return cut.alias("l").join(cut.alias("r"), ["bucket", "low", "high"]).where(
        condition & (F.col("bucket") <= F.coalesce(met, "bucket")))


def _to_smallest(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node next to it, itself included.

    Either the neighbours greater than the node move, or the smaller ones
    together with the node itself.
    """
    if not only_smaller:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = edges.join(smallest, "a")
    moved = moved.where("b <> m") if only_smaller else moved.where("b > a")
    links = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if only_smaller:
        links = links.unionByName(smallest.select("a", F.col("m").alias("b")))
    return links.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of each node that has an edge.

    ``edges`` has the columns ``a`` and ``b``.  In each round every node's
    neighbours are linked to the smallest node it knows, first the greater
    and then the smaller ones, until nothing changes; the number of rounds
    grows with the logarithm of the longest path.  Returns ``node`` and
    ``component``.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, only_smaller=False), only_smaller=True), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
