"""Exact ranked search over a small index of bit-sliced document signatures.

The index holds, for blocks of documents of similar size, one bit row per
signature position and one bit per document.  A term that a document has sets
all of the term's positions, so the bit rows never miss a document but may
report a few too many.  They give each document an upper bound of its score,
and only documents that this bound doesn't exclude are read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.tables import stored
from waybill.llm.text import CACHE_ENTRIES, PartHashes, batch_of, mix, rows_in_blocks

BITS = 16  # signature bits for each entry of a document
FIRST, FURTHER = 8, 3  # bits that a term sets, and that each further entry of it sets
BLOCK = 1 << 23  # bits of a block's matrix
MOST = 4096  # documents in a block
# Numbers of occurrences that have entries of their own: a term found five times has the entries 1, 2, 3 and 4.
LEVELS = np.array([1] + [factor << k for k in range(40) for factor in (2, 3)])
ITEM_TERMS, ITEMS = 200_000, 1000  # terms and items that are searched for in one pass

_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def term_hashes() -> PartHashes:
    """Hashes of terms: runs of ASCII letters, digits and all characters beyond ASCII."""
    return PartHashes(_FOLD)


def positions(terms: np.ndarray, level: np.ndarray | int, size: int) -> np.ndarray:
    """The signature positions, by term, of the entry for the term's ``level``."""
    first = mix(terms + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    step = mix(first) | np.uint64(1)
    bits = np.arange(FURTHER if np.min(level, initial=1) else FIRST, dtype=np.uint64)
    return ((first[:, None] + step[:, None] * bits) % np.uint64(size)).astype(np.int64)


_BLOCKS = pa.schema([("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("slices", pa.binary()),
                     ("terms", pa.list_(pa.int64())), ("uses", pa.list_(pa.int64()))])


def _block(ids: list, lengths: list[int], terms: list[np.ndarray], counts: list[np.ndarray], size: int) -> dict:
    """One row of the index: the bit matrix of documents given by their distinct terms."""
    levels = np.searchsorted(LEVELS, np.concatenate(counts), "right")
    document = np.repeat(np.repeat(np.arange(len(ids)), [len(t) for t in terms]), levels)
    entry = np.repeat(np.concatenate(terms), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    bits = np.zeros((size, -(-len(ids) // 8) * 8), bool)
    for part in (level == 0, level > 0):
        bits[positions(entry[part], level[part], size), document[part, None]] = True
    return {"ids": [ids], "lengths": [lengths], "slices": [np.packbits(bits, axis=1).tobytes()],
            "terms": [None], "uses": [None]}


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, open_, seen, held = term_hashes(), {}, [], 0

    def frequencies():
        terms, at = np.unique(np.concatenate([s[0] for s in seen]), return_inverse=True)
        uses = np.bincount(at, np.concatenate([s[1] for s in seen])).astype(np.int64)
        return terms, uses

    for batch in rows_in_blocks(batches):
        distinct = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            found = hashes.in_text(text)
            if not len(found):
                continue
            terms, counts = np.unique(found, return_counts=True)
            distinct.append(terms)
            entries = int(np.searchsorted(LEVELS, counts, "right").sum())
            size = BITS << max(4, (entries - 1).bit_length())
            group = open_.setdefault(size, ([], [], [], []))
            for values, value in zip(group, (doc_id, len(found), terms, counts.astype(np.int32))):
                values.append(value)
            if len(group[0]) >= min(MOST, max(8, BLOCK // size // 8 * 8)):
                yield batch_of(_BLOCKS, **_block(*open_.pop(size), size))
        if distinct:
            terms, uses = np.unique(np.concatenate(distinct), return_counts=True)
            seen.append((terms, uses))
            held += len(terms)
            if held > 4 * CACHE_ENTRIES:
                seen = [frequencies()]
                held = len(seen[0][0])
                if held > 2 * CACHE_ENTRIES:
                    yield batch_of(_BLOCKS, ids=[None], lengths=[None], slices=[None],
                                   terms=[seen[0][0].astype(np.int64)], uses=[seen[0][1]])
                    seen, held = [], 0
    for size, group in open_.items():
        yield batch_of(_BLOCKS, **_block(*group, size))
    if seen:
        terms, uses = frequencies()
        yield batch_of(_BLOCKS, ids=[None], lengths=[None], slices=[None], terms=[terms.astype(np.int64)], uses=[uses])


@dataclass
class SignatureIndex:
    """Signatures of all documents, how many documents have each term, and totals."""

    blocks: DataFrame
    frequencies: DataFrame
    documents: int  # with at least one term
    terms: int      # of all documents, repeats included


def build_index(documents: DataFrame) -> SignatureIndex:
    """Index the whole texts of ``documents`` (``doc_id`` and ``text``); it is stored and serves any number of searches."""
    made = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _index, "ids array<long>, lengths array<long>, slices binary, terms array<long>, uses array<long>"), "signatures")
    frequencies = stored(made.where("terms IS NOT NULL").select(F.inline(F.arrays_zip("terms", "uses")))
                         .groupBy(F.col("terms").alias("term")).agg(F.sum("uses").alias("documents")), "frequencies")
    blocks = made.where("slices IS NOT NULL").select("ids", "lengths", "slices")
    total = blocks.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    return SignatureIndex(blocks, frequencies, total[0] or 0, total[1] or 0)


@dataclass
class Queries:
    """The weighted terms of a block of items, and the scoring rule."""

    terms: np.ndarray   # ascending
    weight: np.ndarray  # by term
    first: np.ndarray   # by term, and one more: where its items start
    item: np.ndarray    # items that have the term
    items: int
    documents: int
    total: int

    @classmethod
    def of(cls, texts: list[np.ndarray], frequency: dict[int, int], index: SignatureIndex) -> Queries:
        """Queries for items given by their distinct terms; terms that no document has count nothing."""
        pairs = [(t, i) for i, terms in enumerate(texts) for t in terms.tolist() if t in frequency]
        term, item = zip(*sorted(pairs))
        terms, first = np.unique(np.array(term, np.uint64), return_index=True)
        weight = [math.floor(1000 * math.log((2 * index.documents + 2) / (2 * frequency[t] + 1))) for t in terms.tolist()]
        return cls(terms, np.array(weight), np.append(first, len(item)), np.array(item), len(texts), index.documents, index.terms)

    def scores(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document of ``length`` terms that has it so many times."""
        damping = 10 + 90 * length * self.documents // self.total
        return self.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * damping))

    def by_item(self, term: np.ndarray, document: np.ndarray, score: np.ndarray, documents: int) -> np.ndarray:
        """Sum terms' scores by item and document."""
        n = self.first[term + 1] - self.first[term]
        at = np.arange(n.sum()) + np.repeat(self.first[term] - np.cumsum(n) + n, n)
        cell = self.item[at] * documents + np.repeat(document, n)
        return np.bincount(cell, np.repeat(score, n), self.items * documents).reshape(self.items, documents)

    def upper_bounds(self, slices: np.ndarray, length: np.ndarray) -> np.ndarray:
        """By item and document of an index block, a score that the true one doesn't exceed."""
        size, bounds = len(slices), np.zeros((self.items, len(length)))
        for start in range(0, len(self.terms), 512):
            terms = self.terms[start:start + 512]
            rows = np.bitwise_and.reduce(slices[positions(terms, 0, size)], axis=1)
            term, document = np.nonzero(np.unpackbits(rows, axis=1, count=len(length)))
            most, open_, level = length[document].copy(), np.arange(len(term)), 1
            while len(open_):
                byte, bit = document[open_] >> 3, 7 - (document[open_] & 7)
                held = slices[positions(terms, level, size)[term[open_]], byte[:, None]] >> bit[:, None].astype(np.uint8) & 1
                more = held.all(axis=1) & (most[open_] >= LEVELS[level])
                done = open_[~more]
                most[done] = np.minimum(most[done], LEVELS[level] - 1)
                open_, level = open_[more], level + 1
            bounds += self.by_item(term + start, document, self.scores(term + start, most, length[document]), len(length))
        return bounds


_FOUND = pa.schema([("id", pa.int64()), ("item", pa.int32()), ("bound", pa.int64())])


def _candidates(index: SignatureIndex, shared, top: int, least: np.ndarray | None) -> DataFrame:
    """Documents by id and item with their upper bounds: those of at least ``least``, or each task's ``top``."""
    def scan(batches):
        queries = shared.value
        floor = np.zeros(queries.items) if least is None else least - 1
        highest = np.zeros((queries.items, top))
        for batch in batches:
            for ids, lengths, slices in zip(*(batch.column(c) for c in ("ids", "lengths", "slices"))):
                lengths = lengths.values.to_numpy()
                bits = np.frombuffer(slices.as_buffer(), np.uint8).reshape(-1, -(-len(lengths) // 8))
                bounds = queries.upper_bounds(bits, lengths)
                if least is None:
                    highest = np.sort(np.hstack([highest, bounds]), axis=1)[:, -top:]
                    floor = np.maximum(floor, highest[:, 0] - 1)
                item, document = np.nonzero(bounds > np.maximum(floor, 0)[:, None])
                if least is None and len(item) > top * queries.items:  # of equal bounds, any will do here
                    order = np.lexsort((-bounds[item, document], item))
                    item, document = item[order], document[order]
                    place = np.arange(len(item)) - np.searchsorted(item, item)
                    item, document = item[place < top], document[place < top]
                yield batch_of(_FOUND, id=ids.values.take(pa.array(document)), item=item.astype(np.int32),
                               bound=bounds[item, document].astype(np.int64))

    return index.blocks.mapInArrow(scan, "id long, item int, bound long")


def _top(found: DataFrame, top: int, *order) -> DataFrame:
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
    return ranked.where(F.col("rank") <= top)


def _exact(documents: DataFrame, wanted: DataFrame, shared) -> DataFrame:
    """The true score of each wanted document and item, from the document's text."""
    schema = pa.schema([("doc_id", pa.int64()), ("item", pa.int32()), ("score", pa.int64())])

    def score(batches):
        hashes, queries = term_hashes(), shared.value
        for batch in rows_in_blocks(batches):
            for doc_id, text, items in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "items"))):
                found = hashes.in_text(text)
                terms, times = np.unique(found, return_counts=True)
                _, term, at = np.intersect1d(queries.terms, terms, assume_unique=True, return_indices=True)
                parts = queries.scores(term, times[at], np.int64(len(found)))
                items = np.array(items)
                total = queries.by_item(term, np.zeros(len(term), np.int64), parts, 1)[items, 0].astype(np.int64)
                good = total > 0
                yield batch_of(schema, doc_id=[doc_id] * int(good.sum()), item=items[good].astype(np.int32), score=total[good])

    wanted = stored(wanted.groupBy("id").agg(F.collect_set("item").alias("items")), "candidates")
    return (documents.join(wanted, documents["doc_id"].eqNullSafe(wanted["id"])).select("doc_id", "text", "items")
            .mapInArrow(score, "doc_id long, item int, score long"))


def search(documents: DataFrame, items: DataFrame, top: int = 10, index: SignatureIndex | None = None) -> DataFrame:
    """The ``top`` documents for each item by the terms that they share, rarer terms and shorter documents first.

    First the documents with the highest upper bounds get their true scores.
    The lowest of those is what a document must be able to reach; all that
    can are scored from their whole texts, so the ranking is exact.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and
    ``text``; other columns are ignored.  Null texts and texts without terms
    are neither found nor searched for.  Repeated items are ranked each on
    its own, repeated documents each take a rank, and null ids come last
    among equals.  Returns ``item_id``, ``rank``, ``doc_id`` and ``score``
    for scores above 0.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    index = index or build_index(documents)
    chosen = stored(items.where("length(text) > 0").select(F.col("item_id").cast("long"), "text"), "items")
    size = chosen.agg(F.count("*"), F.sum(F.size(F.split("text", " ")))).first()
    passes = max(-(-size[0] // ITEMS), -(-(size[1] or 0) // ITEM_TERMS))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(passes):
        rows = chosen.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        hashes = term_hashes()
        texts = [np.unique(hashes.in_text(r["text"])) for r in rows]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts])).astype(np.int64)
        asked = spark.createDataFrame([(t,) for t in terms.tolist()], "term long")
        frequency = {r[0] % (1 << 64): r[1] for r in index.frequencies.join(asked, "term").collect()}
        if not frequency:
            continue
        shared = spark.sparkContext.broadcast(Queries.of(texts, frequency, index))
        first = _top(_candidates(index, shared, top, None), top, F.desc("bound"))
        reached = _top(_exact(documents, first, shared), top, F.desc("score"))
        least = np.ones(len(texts))
        for r in reached.where(F.col("rank") == top).collect():
            least[r["item"]] = r["score"]
        scores = _exact(documents, _candidates(index, shared, top, least), shared)
        names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(rows)], "item int, item_id long")
        best = _top(scores, top, F.desc("score"), F.asc_nulls_last("doc_id"))
        result = result.unionByName(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return result
