"""Finding and removing runs of text units that occurred before, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.tables import ROW, numbered_whole, stored
from waybill.llm.text import batch_of, rows_in_blocks

# Splits a text into its parts, which joined give the text again, and the runs
# of parts to compare: (first part, part after the last, hash).
Split = Callable[[str], tuple[list[str], list[tuple[int, int, int]]]]

_RUNS = pa.schema([(ROW, pa.int64()), ("hashes", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())),
                   ("again", pa.list_(pa.int32()))])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def remove_repeated_runs(documents: DataFrame, split: Split, count: str) -> DataFrame:
    """Cut every run of parts that occurred earlier out of the texts.

    Runs are equal when their 64-bit hashes are.  Of equal runs the one read
    first stays: in the row with the lowest number, and there at the first
    place.  Where later runs overlap, the parts that any of them covers go.
    Each text sends one hash per distinct run, so a run repeated within a
    text costs nothing more, and one repeated everywhere is counted before
    it is shuffled.

    Returns all rows and columns with ``text`` replaced, and the number of
    removed parts in the column ``count``, which takes the place of one of that name.
    """
    def hashed(batches) -> Iterator[pa.RecordBatch]:
        for batch in rows_in_blocks(batches):
            hashes, places, again = [], [], []
            for text in batch.column("text").to_pylist():
                first, later = {}, []
                for start, _, value in split(text)[1] if text else ():
                    if value in first:
                        later.append(start)
                    else:
                        first[value] = start
                hashes.append([_signed(v) for v in first])
                places.append(list(first.values()))
                again.append(later)
            yield batch_of(_RUNS, **{ROW: batch.column(ROW), "hashes": hashes, "places": places, "again": again})

    @F.arrow_udf("text string, removed_parts int")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        left, removed = texts.to_pylist(), [0] * len(texts)
        for i, starts in enumerate(repeated.to_pylist()):
            if starts:
                parts, runs = split(left[i])
                ends = {start: end for start, end, _ in runs}
                gone = {k for start in starts for k in range(start, ends[start])}
                left[i] = "".join(p for k, p in enumerate(parts) if k not in gone)
                removed[i] = len(gone)
        return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, pa.int32())],
                                          names=["text", "removed_parts"])

    rows = numbered_whole(documents)
    runs = stored(rows.select(ROW, "document.text").mapInArrow(
        hashed, f"{ROW} long, hashes array<long>, places array<int>, again array<int>"), "runs")
    places = runs.select(ROW, F.inline(F.arrays_zip("hashes", "places")))
    firsts = (places.groupBy("hashes").agg(F.min(ROW).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("hashes", "first"))
    later = places.join(firsts, "hashes").where(f"{ROW} > first").select(ROW, "places").unionByName(
        runs.select(ROW, F.explode("again").alias("places")))
    repeated = later.groupBy(ROW).agg(F.collect_set("places").alias("repeated"))
    done = rows.join(repeated, ROW, "left").withColumn("cut", cut("document.text", "repeated"))
    text = F.col("cut.text")
    return done.select(*[text if c == "text" else F.col("document").getField(c).alias(c)
                         for c in documents.columns if c != count], F.col("cut.removed_parts").alias(count))
