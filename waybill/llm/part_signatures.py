"""Exact search for similar sets of word runs by signatures of parts of their domain.

All possible runs are dealt out to a number of parts.  Sets that are similar
differ in few runs, so they are the same in some of the parts whatever the
runs are, and a hash of what a set has in such parts brings them together.
How many parts there must be depends on the size of the sets, which is why
each band of sizes has its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.components import components, pairs_in_buckets
from waybill.llm.tables import stored, stored_meanwhile
from waybill.llm.text import PartHashes, batch_of, mix, rows_in_blocks, run_hashes

SHINGLE, SIMILARITY = 5, 0.8
SKETCH = 8  # longs of 64 bits
REMEMBERED = 400_000  # texts of which a task remembers that it has signed them
LEADERS = 2  # rounds in which the texts of a bucket meet one of them, before the rest meet each other
_LOWER = bytes(range(256)).lower()


@dataclass(frozen=True)
class Scheme:
    """How sets of two neighbouring bands are signed.

    The domain is divided into groups of parts, and every subset of a group
    without ``missing`` of its parts gives a signature.  Similar sets agree
    in such a subset of at least ``sure`` groups.
    """

    band: int
    groups: int
    parts: int
    missing: int
    sure: int

    def subsets(self) -> np.ndarray:
        return np.array(list(combinations(range(self.parts), self.parts - self.missing)))


@cache
def bands(similarity: Fraction) -> tuple[np.ndarray, list[Scheme]]:
    """The smallest size of each band and its scheme; similar sets lie in the same or in neighbouring bands."""
    first, schemes, size, previous = [], [], 1, 1
    while size < 1 << 40:
        last = math.floor(size / similarity)
        differ = math.floor(2 * last * (1 - similarity) / (1 + similarity))
        if differ <= 12:  # small sets: a few parts in one group, and what two or three of them hold together
            kept = 3 if differ <= 4 else 2
            groups, parts, missing = 1, differ + kept, differ
        else:  # every part is a group, with so many more that most sets can do without their empty parts
            groups = next((g for g in range(differ + 1, 4 * differ, 1 + differ // 50) if g - differ > _empty(previous, g)),
                          2 * differ)
            parts, missing = 1, 0
        first.append(size)
        schemes.append(Scheme(len(first), groups, parts, missing, groups - differ // (missing + 1)))
        previous, size = size, last + 1
    return np.array(first), schemes


def _empty(size: int, parts: int) -> float:
    """Parts in which a set of ``size`` runs has none, exceeded by few sets."""
    share = math.exp(-size / parts)
    return parts * share + 4 * math.sqrt(parts * share * (1 - share))


def part_signatures(sets: list[np.ndarray], similarity: Fraction) -> list[np.ndarray]:
    """Signatures of sets of hashes, of which any two similar sets have one in common."""
    return signatures_and_spare(sets, similarity)[0]


def signatures_and_spare(sets: list[np.ndarray], similarity: Fraction) -> tuple[list[np.ndarray], np.ndarray]:
    """The signatures of each set, and how many of them it can do without.

    A set is signed by the schemes of its own band and of the next one, which
    the lowest bit of a signature tells apart.  That
    two sets are both empty somewhere says little, so such signatures are
    left out where the sets must agree elsewhere too.  Where they must agree
    in yet more groups, that many signatures of the scheme are spare (by set
    and lowest bit): each set can leave out its first ones in any order that
    all sets share, as the last one that two similar sets have in common
    comes after those in both.
    """
    first, schemes = bands(similarity)
    own = np.searchsorted(first, [len(s) for s in sets], "right") - 1
    found: list[list[np.ndarray]] = [[] for _ in sets]
    spare = np.zeros((len(sets), 2), np.int32)
    for band in np.unique(np.concatenate([own, own + 1])):
        scheme, signed = schemes[band], np.flatnonzero((own == band) | (own == band - 1))
        code = mix(np.concatenate([sets[i] for i in signed]) + mix(np.array([band + 1], np.uint64)))
        count = scheme.groups * scheme.parts
        slot = np.repeat(np.arange(len(signed)) * count, [len(sets[i]) for i in signed]) + (
            code % np.uint64(count)).astype(np.int64)
        value, shape = mix(code), (len(signed), scheme.groups, scheme.parts)
        halves = [np.bincount(slot, half, len(signed) * count).astype(np.uint64)  # sums of 32 bits are exact
                  for half in (value & np.uint64(0xFFFFFFFF), value >> np.uint64(32))]
        content = (halves[0] + (halves[1] << np.uint64(32))).reshape(shape)
        filled = np.bincount(slot, minlength=len(signed) * count).reshape(shape) > 0
        subsets = scheme.subsets()
        place = np.arange(scheme.groups * len(subsets), dtype=np.uint64).reshape(scheme.groups, -1)
        keys = mix(content[:, :, subsets].sum(axis=-1) + mix(place + np.uint64(band << 40)))
        keys = keys & ~np.uint64(1) | np.uint64(band & 1)
        filled = filled[:, :, subsets].any(axis=-1)
        empty = (~filled).any(axis=-1).sum(axis=-1)
        needs_all = empty >= scheme.sure
        spare[signed, band & 1] = np.maximum(0, scheme.sure - 1 - empty) * ~needs_all
        for i, key, keep in zip(signed, keys, filled | needs_all[:, None, None]):
            found[i].append(key[keep])
    return [np.concatenate(f) for f in found], spare


def parities(values: np.ndarray) -> np.ndarray:
    """For each class of hashes, whether the set has an odd number of them, as packed bits.

    Two sets differ in at least as many elements as their parities differ in
    bits.  There are about as many classes as elements, and 512 at least.
    """
    classes = max(64 * SKETCH, 1 << len(values).bit_length())
    odd = np.bincount((mix(values) % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8))


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """Parities of a set by fewer classes, in ``size`` bytes."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def shingle_set(hashes: PartHashes, text: str | None) -> np.ndarray:
    """Distinct runs of five words, or the whole text when it has fewer."""
    found = hashes.in_text(text)
    return np.unique(run_hashes(found, SHINGLE)) if len(found) else found


def _content(values: np.ndarray) -> int:
    """A hash that equal sets share."""
    return int(mix(mix(values).sum(keepdims=True) + np.uint64(len(values))).astype(np.int64)[0])


_BITS = [f"s{k}" for k in range(SKETCH)]
_SIGNED = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("size", pa.int64()),
                     *((name, pa.int64()) for name in _BITS), ("parities", pa.binary()), ("signatures", pa.list_(pa.int64())),
                     ("spare", pa.list_(pa.int32()))])
_SETS = pa.schema([("node", pa.int64()), ("shingles", pa.binary())])


def _sign(similarity: Fraction):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, signed = PartHashes(_LOWER), set()
        for batch in rows_in_blocks(batches, 1 << 21):
            sets = [shingle_set(hashes, text) for text in batch.column("text").to_pylist()]
            nodes = [_content(s) if len(s) else None for s in sets]
            new = []
            for i, node in enumerate(nodes):
                if node is not None and node not in signed:
                    signed.add(node)
                    new.append(i)
            found = dict(zip(new, zip(*signatures_and_spare([sets[i] for i in new], similarity)))) if new else {}
            if len(signed) > REMEMBERED:
                signed.clear()
            odd = [parities(s) for s in sets]
            sketches = np.array([folded(bits, 8 * SKETCH) for bits in odd]).view(np.int64).reshape(-1, SKETCH)
            yield batch_of(_SIGNED, doc_id=batch.column("doc_id"), node=nodes, size=[len(s) for s in sets],
                           **dict(zip(_BITS, sketches.T)), parities=[bits.tobytes() for bits in odd],
                           signatures=pa.array([found[i][0].astype(np.int64) if i in found else None
                                                for i in range(len(sets))], pa.list_(pa.int64())),
                           spare=pa.array([found[i][1] if i in found else None for i in range(len(sets))], pa.list_(pa.int32())))
    return sign


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = PartHashes(_LOWER)
    for batch in rows_in_blocks(batches, 1 << 21):
        sets = [shingle_set(hashes, text) for text in batch.column("text").to_pylist()]
        yield batch_of(_SETS, node=[_content(s) for s in sets], shingles=[s.tobytes() for s in sets])


_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _pairs_where(test):
    """Keep the pairs ``a``, ``b`` for which ``test`` holds of the columns ``x`` and ``y``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in_blocks(batches, 1 << 22):
            good = pa.array([test(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())])
            yield batch_of(_PAIRS, a=batch.column("a").filter(good), b=batch.column("b").filter(good))
    return compare


def _close(similarity: Fraction):
    """Whether sets with these sizes and parities can be similar."""
    p, q = similarity.numerator, similarity.denominator

    def test(x: dict, y: dict) -> bool:
        one, other = (np.frombuffer(v["parities"], np.uint8) for v in (x, y))
        size = min(len(one), len(other))
        differ = int(np.bitwise_count(folded(one, size) ^ folded(other, size)).sum())
        return differ * (q + p) <= (x["size"] + y["size"]) * (q - p)
    return test


def _similar(similarity: Fraction):
    """Whether these sets are similar."""
    def test(x: bytes, y: bytes) -> bool:
        one, other = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        shared = len(np.intersect1d(one, other, assume_unique=True))
        return shared * similarity.denominator >= similarity.numerator * (len(one) + len(other) - shared)
    return test


def _possible(similarity: Fraction) -> Column:
    """Whether the sizes and parities of the texts ``l`` and ``r`` allow them to be similar."""
    differ = sum((F.bit_count(F.col(f"l.{s}").bitwiseXOR(F.col(f"r.{s}"))) for s in _BITS), F.lit(0))
    p, q = similarity.numerator, similarity.denominator
    return (differ * (q + p) <= (F.col("l.size") + F.col("r.size")) * (q - p)) & (
        F.least("l.size", "r.size") * q >= F.greatest("l.size", "r.size") * p)


def _both(pairs: DataFrame, values: DataFrame, value: Column) -> DataFrame:
    """``pairs`` with the value of ``a`` as ``x`` and that of ``b`` as ``y``."""
    return (pairs.join(values.select(F.col("node").alias("a"), value.alias("x")), "a")
            .join(values.select(F.col("node").alias("b"), value.alias("y")), "b"))


def _links(documents: DataFrame, texts: DataFrame, pairs: DataFrame, similarity: Fraction) -> DataFrame:
    """Those of the pairs of nodes whose sets are similar, compared shingle by shingle."""
    pairs = _both(pairs.distinct(), texts, F.struct("size", "parities"))
    pairs = stored(pairs.mapInArrow(_pairs_where(_close(similarity)), "a long, b long"), "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = stored(texts.join(nodes, "node").select("id").distinct(), "ids")
    sets = documents.join(ids, documents["doc_id"].eqNullSafe(ids["id"]), "left_semi").mapInArrow(
        _sets_of, "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))
    with stored_meanwhile(sets, "sets") as sets:
        return stored(_both(pairs, sets, F.col("shingles")).mapInArrow(
            _pairs_where(_similar(similarity)), "a long, b long"), "links")


def _needed(held: DataFrame, texts: DataFrame) -> DataFrame:
    """``held`` without the fullest buckets of each text, as many as it can spare.

    Those are mostly of passages that many otherwise different texts have.
    """
    scheme = F.col("bucket").bitwiseAND(F.lit(1)).cast("int")
    fullest = Window.partitionBy("node", "scheme").orderBy(F.desc("n"), "bucket")
    return held.join(texts.select("node", "spare"), "node").withColumn("scheme", scheme).withColumn(
        "place", F.row_number().over(fullest)).where(F.col("place") > F.col("spare")[F.col("scheme")]).select("bucket", "node")


def _leader(turn: int, *columns: str) -> Column:
    """The first text of a bucket, in an order that changes with ``turn``."""
    return F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", *columns)).alias("first")


def _with_leader(held: DataFrame, turn: int) -> DataFrame:
    """Pairs of the leader of each bucket and each text not linked to it."""
    leaders = held.groupBy("bucket").agg(_leader(turn, *(c for c in held.columns if c not in ("bucket", "node"))))
    return held.alias("l").join(leaders.select("bucket", "first.*").alias("r"), "bucket").where("l.component <> r.component")


def _unsettled(held: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """The texts of those buckets whose texts are not all linked yet, with the component of each.

    A bucket's leader has met all others there and leaves it.
    """
    held = held.drop("component").join(stored(components(links), "classes"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    mixed = held.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count("*").alias("n"), _leader(turn)).where("low < high AND n > 2")
    return stored(held.join(mixed.select("bucket", F.col("first.node").alias("leader")), "bucket")
                  .where("node <> leader").drop("leader"), "unsettled")


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link documents that share enough of their runs of five words, and name each one's component.

    Words are what white space separates, with A to Z in lower case.  Two
    documents are linked when at least ``similarity`` of the distinct runs of
    both together occur in both.  No link between different texts is missed:
    similar texts share a signature (see :func:`part_signatures`), and in
    every such bucket the texts are compared until all are in one component
    or none of the others can be similar.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Null texts and those without words have no runs and no links.  Repeated rows are kept; a component without ids has a null one.
    Returns for each row ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links lead to.
    """
    share = Fraction(similarity).limit_denominator(1000)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    columns = "".join(f"{s} long, " for s in _BITS)
    signed = documents.mapInArrow(
        _sign(share), f"doc_id long, node long, size long, {columns}parities binary, signatures array<long>, spare array<int>")
    with stored_meanwhile(signed, "signed") as signed:
        rows = stored(signed.select("doc_id", "node", "size"), "rows")
        texts = stored(signed.where("node IS NOT NULL").groupBy("node").agg(
            F.min("doc_id").alias("id"), *(F.min(c).alias(c) for c in ("size", *_BITS, "parities", "spare"))), "texts")
        ends = Window.partitionBy("bucket")
        held = stored(signed.select(F.explode("signatures").alias("bucket"), "node")
                      .withColumns({"low": F.min("node").over(ends), "high": F.max("node").over(ends),
                                    "n": F.count("*").over(ends)})
                      .where("low < high").select("bucket", "node", "n").distinct(), "buckets")
    held = stored(_needed(held, texts), "needed")

    # Similar texts share many signatures, so most buckets hold the same texts as another one.
    same = held.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                      F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    held = held.join(same.where("n > 1").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket")
    held = stored(held.join(texts.select("node", "size", *_BITS), "node").withColumn("component", F.col("node")), "held")

    possible, links = _possible(share), None
    pair = (F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    for turn in range(LEADERS):
        found = _links(documents, texts, _with_leader(held, turn).where(possible).select(*pair), share)
        links = links.unionByName(found) if links else found
        held = _unsettled(held, links, turn)
    links = links.unionByName(_links(documents, texts, pairs_in_buckets(
        held, (F.col("l.component") < F.col("r.component")) & possible).select(*pair), share))

    classes = stored(components(links), "classes")
    members = rows.select("doc_id", "size", "node").join(classes, "node", "left").select(
        "doc_id", "size", "node", F.coalesce("component", "node").alias("component"))
    smallest = members.where("node IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
