"""Exact deduplication of documents by the list of chunks they consist of."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.tables import ROW, numbered_whole, stored, with_row
from waybill.llm.text import batch_of, rows_in_blocks

SHORTEST, LONGEST = 4096, 65536  # bytes of a chunk; the last one may be shorter
CUT_BITS = 13  # a cut is found about every 2**CUT_BITS bytes after the shortest length


def normalise(text: str | None) -> bytes:
    """UTF-8 of a text with each run of ASCII white space replaced by one space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    joined = b" ".join(data.split())
    if not joined:
        return b" " if data else b""
    return b" " * data[:1].isspace() + joined + b" " * data[-1:].isspace()


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``: where the eight bytes before hash to a small value.

    The cuts depend on nearby bytes only, so long texts that share a stretch
    share its chunks even when they differ before it.
    """
    if len(data) <= SHORTEST:
        return [len(data)]
    windows = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    hashed = windows * np.uint64(0x9E3779B97F4A7C15)
    found = np.flatnonzero(hashed >> np.uint64(64 - CUT_BITS) == 0) + 8
    ends, start = [], 0
    while len(data) - start > SHORTEST:
        k = np.searchsorted(found, start + SHORTEST)
        end = min(int(found[k]) if k < len(found) else len(data), start + LONGEST, len(data))
        ends.append(end)
        start = end
    return ends + [len(data)] if start < len(data) else ends


_FINGERPRINT = pa.schema([(ROW, pa.int64()), ("doc_id", pa.int64()), ("text_sha256", pa.string()),
                          ("chunks", pa.list_(pa.binary()))])


def _fingerprints(batches):
    for batch in rows_in_blocks(batches):
        whole, recipes = [], []
        for text in batch.column("text").to_pylist():
            data = normalise(text)
            digest, start, chunks = hashlib.sha256(data), 0, []
            ends = cut_points(data)
            if len(ends) == 1:
                chunks = [digest.digest()]
            else:
                for end in ends:
                    chunks.append(hashlib.sha256(data[start:end]).digest())
                    start = end
            whole.append(digest.hexdigest())
            recipes.append(chunks)
        yield batch_of(_FINGERPRINT, **{ROW: batch.column(ROW), "doc_id": batch.column("doc_id"),
                                        "text_sha256": whole, "chunks": recipes})


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Mark every document as kept or as an exact copy of one that is.

    Two texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; a null text counts as empty.  Of equal
    texts the row with the smallest ``doc_id`` stays (a null id comes last,
    and of rows with the same id the first read stays).

    A text is cut into chunks where its content says so.  Every distinct chunk, verified by
    its SHA-256, gets a short identifier, and two texts are equal when their
    lists of identifiers are.  Each text is read once, by the task that cuts it, and never moves:
    only digests and identifiers are shuffled.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row, with its row number, ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    after replacement).  An empty table gives an empty result.
    """
    return _marked(with_row(documents.select(F.col("doc_id").cast("long"), "text")))


def _marked(rows: DataFrame) -> DataFrame:
    """:func:`exact_duplicates` of numbered rows, which are read once."""
    prints = stored(rows.mapInArrow(
        _fingerprints, f"{ROW} long, doc_id long, text_sha256 string, chunks array<binary>"), "chunks")
    used = prints.select(ROW, F.posexplode("chunks").alias("position", "digest"))
    dictionary = stored(used.groupBy("digest").count().select(
        "digest", F.monotonically_increasing_id().alias("chunk_id")), "chunk-ids")
    recipes = (used.join(dictionary, "digest").groupBy(ROW)
               .agg(F.sort_array(F.collect_list(F.struct("position", "chunk_id"))).alias("parts"))
               .select(ROW, F.col("parts.chunk_id").alias("recipe")))
    documents = stored(prints.drop("chunks").join(recipes, ROW), "recipes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first")
    groups = stored(documents.groupBy("recipe").agg(first, F.count("*").alias("group_size")), "groups")
    return documents.join(groups, "recipe").select(
        ROW, "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"), "text_sha256")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents``, with all their columns, without the copies that :func:`exact_duplicates` finds."""
    rows = numbered_whole(documents)
    copies = _marked(rows.select(ROW, F.col("document.doc_id").cast("long").alias("doc_id"), "document.text")).where("NOT kept")
    return rows.join(copies.select(ROW), ROW, "left_anti").select("document.*")
