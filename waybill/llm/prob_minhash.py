"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.components import components, pairs_in_buckets
from waybill.llm.tables import ROW, numbered, numbered_whole, stored
from waybill.llm.text import WordHashes, batch_of, mix, rows_in_blocks, run_hashes, words

SHINGLE, BANDS, BAND_ROWS = 5, 28, 5
SIMILARITY = 0.8


def signatures(elements: list[np.ndarray], weights: list[np.ndarray], size: int) -> np.ndarray:
    """ProbMinHash signatures: the share of equal entries estimates the probability Jaccard similarity.

    Every element arrives again and again in a Poisson process whose rate is
    its weight, each time at a random entry of the signature, which keeps its
    earliest element.  Once an element's next arrival is later than all
    entries of its document, it is done.
    """
    element, rate = np.concatenate(elements), np.concatenate(weights).astype(float)
    document = np.repeat(np.arange(len(elements)), [len(e) for e in elements])
    earliest = np.full(len(elements) * size, np.inf)
    kept = np.zeros(len(elements) * size, np.uint64)
    state, time = element.copy(), np.zeros(len(element))
    while len(element):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p(-((state >> np.uint64(11)) * 2.0 ** -53)) / rate
        alive = time < earliest.reshape(-1, size).max(axis=1)[document]
        element, rate, document, state, time = (x[alive] for x in (element, rate, document, state, time))
        entry = document * size + (mix(state) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, entry, time)
        first = time == earliest[entry]
        kept[entry[first]] = element[first]
    return kept.reshape(-1, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per document and band of consecutive entries."""
    parts = signature.reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def shingles(hashes: WordHashes, text: str | None) -> np.ndarray:
    """Hash of each run of five words; a shorter text is one run."""
    found = words(text)
    return run_hashes(hashes.of(found), SHINGLE) if found else np.zeros(0, np.uint64)


_PRINT = pa.schema([(ROW, pa.int64()), ("content", pa.binary()), ("bands", pa.list_(pa.int64()))])


def _sign(batches):
    hashes = WordHashes()
    for batch in rows_in_blocks(batches, 1 << 21):
        content, bands, elements, weights, rows = [], [None] * batch.num_rows, [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            found = shingles(hashes, text)
            content.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            if len(found):
                values, counts = np.unique(found, return_counts=True)
                elements.append(values)
                weights.append(1 + np.log(counts))
                rows.append(i)
        if rows:
            for i, keys in zip(rows, band_keys(signatures(elements, weights, BANDS * BAND_ROWS)).astype(np.int64)):
                bands[i] = keys
        yield batch_of(_PRINT, **{ROW: batch.column(ROW), "content": content, "bands": bands})


def _shingle_sets(batches):
    schema = pa.schema([(ROW, pa.int64()), ("shingles", pa.binary())])
    hashes = WordHashes()
    for batch in rows_in_blocks(batches, 1 << 21):
        sets = [np.unique(shingles(hashes, t).astype(np.uint32)).tobytes() for t in batch.column("text").to_pylist()]
        yield batch_of(schema, **{ROW: batch.column(ROW), "shingles": sets})


def _shared(batches):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("shared", pa.int64()), ("similarity", pa.float64())])
    for batch in rows_in_blocks(batches, 1 << 22):
        sets = [[np.frombuffer(v, np.uint32) for v in batch.column(c).to_pylist()] for c in ("x", "y")]
        shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)])
        either = np.array([len(x) + len(y) for x, y in zip(*sets)]) - shared
        yield batch_of(schema, a=batch.column("a"), b=batch.column("b"), shared=shared, similarity=shared / either)


def _runs(batches):
    schema = pa.schema([("node", pa.int64()), ("shingle", pa.int64())])
    hashes = WordHashes()
    for batch in rows_in_blocks(batches, 1 << 21):
        for node, text in zip(batch.column(ROW).to_pylist(), batch.column("text").to_pylist()):
            values = np.unique(shingles(hashes, text)).astype(np.int64)
            yield batch_of(schema, node=np.full(len(values), node), shingle=values)


def _with_sizes(held: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """``held`` with ``size``, the number of each text's shingles, and ``common``, those that other texts in it have too."""
    nodes = stored(held.select(F.col("node").alias(ROW)).distinct(), "nodes")
    alone = (documents.join(nodes, ROW, "left_semi").mapInArrow(_runs, "node long, shingle long")
             .groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias(ROW)).where("n = 1")
             .groupBy(ROW).agg(F.count("*").alias("alone")))
    size = F.octet_length("shingles") / 4
    sizes = sets.join(nodes, ROW, "left_semi").join(alone, ROW, "left").select(
        F.col(ROW).alias("node"), size.alias("size"), (size - F.coalesce("alone", F.lit(0))).alias("common"))
    return held.join(stored(sizes, "sizes"), "node")


def _classed(held: DataFrame, classes: DataFrame) -> DataFrame:
    """``held`` with the class that each text is in so far."""
    return held.drop("component").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _mixed(held: DataFrame) -> DataFrame:
    """The texts of those buckets whose texts are in more than one class."""
    mixed = held.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return held.join(mixed.where("low <> high").select("bucket"), "bucket")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each distinct pair of row numbers with the number and share of the shingles that both texts have."""
    pairs = stored(pairs.distinct(), "pairs")
    return stored(pairs.join(sets.select(F.col(ROW).alias("a"), F.col("shingles").alias("x")), "a")
                  .join(sets.select(F.col(ROW).alias("b"), F.col("shingles").alias("y")), "b")
                  .mapInArrow(_shared, "a long, b long, shared long, similarity double"), "compared")


def _with_leader(held: DataFrame, order) -> DataFrame:
    """``held`` with the row number and class of the bucket's first text by ``order``."""
    first = held.groupBy("bucket").agg(F.min(F.struct(
        order.alias("order"), F.col("node").alias("leader"), F.col("component").alias("own"))).alias("first"))
    return held.join(first.select("bucket", "first.leader", "first.own"), "bucket").where("node <> leader")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Give every document the class of near-duplicates that it belongs to.

    Two texts are linked when at least ``similarity`` of their distinct runs
    of five lower-case words are shared; linked texts, directly or over
    others, form a class.  Texts with the same words are one text from the
    start.  The others meet in the buckets of their signature's bands: first
    with two texts of the bucket, which joins most of a large group without
    pairing all of it, then with those in other classes that they can share
    enough with.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    A null text and one without words are a class of their own.  Returns one
    row per input row: its row number, ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` in the class), ``class_size`` and ``kept``, true for one row
    of each class, the one with the smallest id.
    """
    return _classes(numbered(documents.select(F.col("doc_id").cast("long"), "text")), similarity)


def _classes(rows: DataFrame, similarity: float) -> DataFrame:
    """:func:`near_duplicates` of rows with stored numbers."""
    prints = stored(rows.select(ROW, "text").mapInArrow(
        _sign, f"{ROW} long, content binary, bands array<long>"), "signatures")
    texts = prints.where("content IS NOT NULL").groupBy("content").agg(F.min(ROW).alias("text_row"))
    member = stored(prints.select(ROW, "content").join(texts, "content", "left")
                    .select(ROW, F.coalesce("text_row", ROW).alias("text_row")), "copies")
    buckets = stored(prints.where("bands IS NOT NULL").join(member.where(f"{ROW} = text_row"), ROW)
                     .select(F.explode("bands").alias("bucket"), F.col(ROW).alias("node")), "buckets")
    several = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    held = stored(buckets.join(several, "bucket").select("bucket", "node", F.col("node").alias("component")), "shared")
    sets = stored(rows.join(held.select(F.col("node").alias(ROW)).distinct(), ROW, "left_semi")
                  .mapInArrow(_shingle_sets, f"{ROW} long, shingles binary"), "shingles")
    # First each bucket's texts meet any one of them, which joins most of a large group.
    met = _with_leader(held, F.xxhash64("node")).select(F.col("leader").alias("a"), F.col("node").alias("b"))
    links = _compared(met, sets).where(F.col("similarity") >= similarity).select("a", "b")
    held = _with_sizes(stored(_mixed(_classed(held, stored(components(links), "classes"))), "mixed"), rows, sets)

    # Two texts share at most what either has in common with any other text, so
    # one that has too little in common even for the bucket's smallest text is done.
    enough = lambda shared, x, y: shared * (1 + 1 / similarity) >= x + y - 0.001
    smallest = held.groupBy("bucket").agg(F.min("size").alias("smallest"))
    held = stored(_mixed(held.join(smallest, "bucket").where(
        enough(F.col("common"), F.col("size"), F.col("smallest"))).drop("smallest")), "open")

    # The others meet the text that has most in common with others, the middle of its group.
    held = stored(_with_leader(held, -F.col("common") / F.col("size")), "led")
    met = _compared(held.select(F.col("leader").alias("a"), F.col("node").alias("b")), sets)
    links = links.unionByName(met.where(F.col("similarity") >= similarity).select("a", "b"))
    held = held.join(met.select(F.col("a").alias("leader"), F.col("b").alias("node"), "shared"), ["leader", "node"])
    held = stored(_mixed(_classed(held, stored(components(links), "classes"))), "mixed")

    # What two texts share lies either in the middle text or outside it, which
    # rules out most pairs of a group whose texts differ from it in their own ways.
    inside = F.least("l.shared", "r.shared")
    outside = F.least(F.col("l.common") - F.col("l.shared"), F.col("r.common") - F.col("r.shared"))
    met = pairs_in_buckets(held, (F.col("l.component") < F.col("r.component"))
                           & enough(inside + outside, F.col("l.size"), F.col("r.size")))
    met = _compared(met.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")), sets)
    links = links.unionByName(met.where(F.col("similarity") >= similarity).select("a", "b"))
    classes = stored(components(links), "classes")
    grouped = (rows.select(ROW, "doc_id").join(member, ROW)
               .join(classes.withColumnRenamed("node", "text_row"), "text_row", "left")
               .select(ROW, "doc_id", F.coalesce("component", "text_row").alias("component")))
    grouped = stored(grouped, "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first")
    sizes = stored(grouped.groupBy("component").agg(first, F.count("*").alias("class_size")), "sizes")
    return grouped.join(sizes, "component").select(
        ROW, "doc_id", F.col("first.doc_id").alias("class_id"), "class_size",
        (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents``, with all their columns, with one document of each class of near-duplicates."""
    rows = numbered_whole(documents)
    texts = rows.select(ROW, F.col("document.doc_id").cast("long").alias("doc_id"), "document.text")
    copies = _classes(texts, similarity).where("NOT kept").select(ROW)
    return rows.join(copies, ROW, "left_anti").select("document.*")
