"""Finding benchmark items in documents, also reworded ones, by search in a latent space of word weights."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.tables import ROW, numbered_whole, stored, with_row
from waybill.llm.text import WordHashes, batch_of, mix, rows_in_blocks, words, words_to_hash

TERMS = 1 << 16  # words are hashed to so many terms
STEP = 32  # a passage has 2 * STEP words and starts every STEP words
TOPICS = 32  # directions of the latent space that come from the documents
ITEMS = 224  # items searched for at a time, each with a direction of its own
TOGETHER = 400_000  # pieces of STEP words that a task adds up to one matrix
NEAR = 0.3  # cosine from which a passage and an item are compared word by word,
HELD = 0.3  # if the passage also holds this share of the item's weight
COPIED, REWORDED, ANSWER = 0.8, 0.5, 0.8  # shares of common words in order
SHORT = 8  # an item with fewer words must occur word for word
GAP = np.uint32(0xFFFFFFFF)  # fills up a document's last piece


def word_ids(hashes: WordHashes, found: list[str] | list[bytes]) -> np.ndarray:
    """32-bit ids of words; the lowest 16 bits are the term."""
    return np.minimum(hashes.of(found).astype("<u4"), GAP - np.uint32(1))


def terms(ids: np.ndarray) -> np.ndarray:
    """The term of each word, and ``TERMS`` for gaps."""
    return np.where(ids == GAP, TERMS, ids & np.uint32(TERMS - 1)).astype(np.int64)


def in_pieces(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents one after another, each filled up to whole pieces, and the piece that each starts with."""
    sizes = np.array([-(-len(d) // STEP) for d in documents])
    first = np.concatenate([[0], np.cumsum(sizes)])
    ids = np.full(first[-1] * STEP, GAP)
    for start, document in zip(first.tolist(), documents):
        ids[start * STEP:start * STEP + len(document)] = document
    return ids, first


def project(at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each piece, the sum of its terms' ``rows``; small steps keep the rows in the processor's cache."""
    out = np.empty((len(at) // STEP, rows.shape[1]), rows.dtype)
    buffer = np.empty((STEP * STEP, rows.shape[1]), rows.dtype)
    for start in range(0, len(out), STEP):
        part = at[start * STEP:(start + STEP) * STEP]
        taken = np.take(rows, part, axis=0, out=buffer[:len(part)], mode="clip")
        taken.reshape(-1, STEP, rows.shape[1]).sum(axis=1, out=out[start:start + STEP])
    return out


def _with_gap(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([rows, np.zeros((1, *rows.shape[1:]), rows.dtype)])


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(b, "<u4") for b in batch.column("words").to_pylist()]


def inverse_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Each term's weight, the logarithm of all documents over those that have it, and the number of pieces."""
    def count(batches):
        seen = np.zeros(TERMS + 2, np.int64)
        for batch in rows_in_blocks(batches):
            for ids in _ids(batch):
                seen[terms(ids)] += 1  # adds one to each term, however often it occurs
                seen[TERMS + 1] += -(-len(ids) // STEP)
            seen[TERMS] += batch.num_rows
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["term", "n"])

    counts = (documents.select("words").mapInArrow(count, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    seen = np.zeros(TERMS + 2)
    seen[counts["term"]] = counts["n"]
    return np.log((seen[TERMS] + 1) / (seen[:TERMS] + 1)) + 0.01, int(seen[TERMS + 1])


def _summed(documents: DataFrame, partial, height: int, width: int) -> np.ndarray:
    """The sum over all ``documents`` of the matrices that ``partial`` makes of the terms of their pieces."""
    names = [f"c{k}" for k in range(width)]

    def add(batches):
        total = np.zeros((width, height))
        for batch in rows_in_blocks(batches, 1 << 21):
            total += partial(terms(in_pieces(_ids(batch))[0]))
        at = np.flatnonzero(total.any(axis=0))
        for start in range(0, len(at), 4096):
            values = total[:, at[start:start + 4096]].astype("f4")
            yield pa.RecordBatch.from_arrays([pa.array(at[start:start + 4096]), *map(pa.array, values)], names=["at", *names])

    rows = (documents.select("words").mapInArrow(add, "at long, " + ", ".join(f"{n} float" for n in names))
            .groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    out = np.zeros((height, width))
    for k, name in enumerate(names):
        out[rows["at"], k] = rows[name]
    return out


@cache
def _random_directions(width: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((TERMS, width), "f4")


def latent_directions(documents: DataFrame, weight: np.ndarray, pieces: int) -> np.ndarray:
    """The main directions of all the documents' TF-IDF pieces, by a randomised singular value decomposition.

    Tasks multiply their pieces with a random matrix and back.  What the sums
    have in common with that matrix gives the singular vectors without
    reading the documents again (the Nystrom method).  ``pieces`` is the
    number of pieces; each task takes many of them, so that the matrices that
    tasks add up stay small beside the documents.
    """
    width = TOPICS + 8

    def there_and_back(at):
        entries = _with_gap(weight)[at].reshape(-1, STEP)
        length = np.maximum(np.linalg.norm(entries, axis=1, keepdims=True), 1e-9)
        entries /= length
        product = project(at, _with_gap((weight[:, None] * _random_directions(width)).astype("f4"))) / length
        return np.array([np.bincount(at, (column[:, None] * entries).ravel(), TERMS + 1)[:TERMS] for column in product.T])

    sums = _summed(documents.coalesce(max(8, pieces // TOGETHER)), there_and_back, TERMS, width)
    common = _random_directions(width).T @ sums
    strength, turned = np.linalg.eigh((common + common.T) / 2)
    kept = strength > 1e-6 * max(1e-9, strength[-1])
    sums = sums @ (turned[:, kept] / np.sqrt(strength[kept]))
    found, strength, _ = np.linalg.svd(sums, full_matrices=False)
    return found[:, strength > 1e-4 * strength[:1]][:, :TOPICS][:, ::-1]


@dataclass
class Space:
    """A latent space that holds some benchmark items wholly, and the items in it."""

    rows: np.ndarray     # by term: its weight times its place in the space
    vectors: np.ndarray  # the items' places, each of length 1, as columns
    needed: np.ndarray   # how far a passage must reach in each item's direction
    items: list[tuple]   # id, word ids, word ids of the answer
    runs: dict[int, list[int]]  # items by the hash of their rarest run of eight words, or of all if fewer
    marks: np.ndarray    # by the lowest bits of a hash: whether such a run exists

    def near(self, ids: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], float]:
        """Pieces that start a passage close to an item, or hold a run of it: cosine by piece and item."""
        halves = project(terms(ids), self.rows)
        following = np.ones(len(halves), bool)
        following[first[1:] - 1] = False  # a document's last piece stands alone
        found = {}
        for start in range(0, len(halves), 4096):
            part = halves[start:start + 4096].copy()
            joined = np.flatnonzero(following[start:start + 4096])
            part[joined] += halves[start + joined + 1]
            reach, length = part @ self.vectors, np.maximum(np.linalg.norm(part, axis=1), 1e-9)
            piece, item = np.nonzero(reach >= np.maximum(self.needed, NEAR * length[:, None]))
            cosine = reach[piece, item] / length[piece]
            found |= zip(zip((piece + start).tolist(), item.tolist()), cosine.tolist())
        for place, item in self.copies(ids):
            piece = place // STEP
            if (piece, item) not in found:
                part = halves[piece] + (halves[piece + 1] if following[piece] else 0)
                found[piece, item] = float(part @ self.vectors[:, item] / max(np.linalg.norm(part), 1e-9))
        return found

    def copies(self, ids: np.ndarray):
        """Places of the runs that mark a literal copy of an item, with the item."""
        for run in _runs(ids):
            for place in np.flatnonzero(self.marks[run & np.uint64(len(self.marks) - 1)]).tolist():
                for item in self.runs.get(int(run[place]), ()):
                    yield place, item

    def matches(self, documents: list[np.ndarray]) -> list[tuple]:
        """Document, item, cosine, share of common words and of the answer's, for the items that documents contain."""
        ids, first = in_pieces(documents)
        if not len(ids):
            return []
        first, starts = np.unique(first, return_index=True)  # documents without words start no piece
        starts = np.append(starts[1:] - 1, 0)
        best, place = {}, np.searchsorted
        for (piece, i), cosine in self.near(ids, first).items():
            at = int(place(first, piece, "right")) - 1
            document, start = int(starts[at]), (piece - int(first[at])) * STEP
            _, item, answer = self.items[i]
            near = documents[document][max(0, start - len(item)):start + 2 * STEP + len(item)].tolist()
            if len(item) < SHORT:
                same = any(near[k:k + len(item)] == item for k in range(len(near)))
                share = answered = 1.0
            else:
                share = common_words(near, item)
                same = share >= REWORDED and ((answered := common_words(near, answer)) >= ANSWER or share >= COPIED)
            if same and (share, cosine) > best.get((document, i), (0, 0, 0))[1::-1]:
                best[document, i] = (cosine, share, answered)
        return [(document, self.items[i][0], *match) for (document, i), match in best.items()]


def _runs(ids: np.ndarray):
    """Hashes of all runs of one word, of two, and so on up to eight."""
    total = np.zeros(len(ids), np.uint64)
    for k in range(min(SHORT, len(ids))):
        total = mix(total[:len(ids) - k] + ids[k:] + np.uint64(k + 1))
        yield total


def common_words(found: list, item: list) -> float:
    """Length of the longest common subsequence as a share of ``item``."""
    masks: dict = {}
    for k, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full  # a zero bit for each word of the item that the subsequence ends with
    for word in found:
        if mask := masks.get(word):
            hit = row & mask
            row = (row + hit | row - hit) & full
    return (len(item) - row.bit_count()) / len(item)


def orthonormal(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An orthonormal basis of the space of ``columns``, and their places in it.

    Goes through blocks of rows, as factorising the whole matrix would copy it
    several times in double precision.  Columns that depend on others add nothing to the basis.
    """
    blocks = [slice(start, start + 4096) for start in range(0, len(columns), 4096)]
    products = np.zeros((columns.shape[1],) * 2)
    for block in blocks:
        part = columns[block].astype(float)
        products += part.T @ part
    strength, turned = np.linalg.eigh(products)
    turned, strength = turned[:, strength > 1e-7 * strength[-1]], np.sqrt(strength[strength > 1e-7 * strength[-1]])
    basis = np.empty((len(columns), len(strength)), "f4")
    for block in blocks:
        basis[block] = columns[block] @ (turned / strength)
    return basis, np.ascontiguousarray((turned * strength).T, "f4")


def build_space(items: list[tuple], weight: np.ndarray, topics: np.ndarray) -> Space:
    """The space of ``topics`` and of the items, given as (id, text, answer).

    As every item lies in the space, a passage's cosine with it is at least as
    high there as over all terms: what the passage has outside the space no
    longer counts.
    """
    hashes, kept, runs = WordHashes(), [], {}
    places = np.zeros((TERMS + 1, topics.shape[1] + len(items)), "f4")
    places[:TERMS, :topics.shape[1]] = topics
    own = places[:, topics.shape[1]:]
    for i, (item_id, text, answer) in enumerate(items):
        ids = word_ids(hashes, words(text))
        np.add.at(own[:, i], terms(ids), weight[terms(ids)])
        kept.append((item_id, ids.tolist(), word_ids(hashes, words(answer)).tolist() or ids.tolist()))
        *_, run = _runs(ids)
        rarity = np.convolve(weight[terms(ids)], np.ones(min(SHORT, len(ids))), "valid")
        runs.setdefault(int(run[rarity.argmax()]), []).append(i)
    length = np.sqrt(np.einsum("ti,ti->i", own, own))
    own /= length
    needed = HELD * length * np.minimum(1, 2 * STEP / np.array([len(ids) for _, ids, _ in kept]))
    basis, vectors = orthonormal(places)
    basis *= np.append(weight, 0)[:, None].astype("f4")  # the last row stands for gaps
    marks = np.zeros(1 << 18, bool)
    marks[[run & len(marks) - 1 for run in runs]] = True
    return Space(basis, vectors[:, topics.shape[1]:], needed.astype("f4"), kept, runs, marks)


@dataclass
class SpaceParts:
    """What a space is built from, a small part of its size; each Python worker builds it once."""

    items: list[tuple]
    weight: np.ndarray
    topics: np.ndarray

    @cached_property
    def space(self) -> Space:
        return build_space(self.items, self.weight, self.topics)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that each document contains, literally or reworded.

    Documents are read in overlapping passages of 64 words.  Passages and items
    are placed in a latent space, made of the main directions of all documents'
    word weights and of the items.  A passage with a cosine of 0.3 or more to an item there, which also
    holds 30% of the item's weight (or of what it can hold of a longer item), is compared word by word: it matches when 80% of the item's words occur there in the same
    order, or half of them and 80% of the answer's.  An item of fewer than
    eight words must occur word for word.  The answer is the column
    ``answer`` of ``benchmark``, or the last sentence of the item.  Literal
    copies are also looked up by a run of eight words, so that none depends on its surroundings.

    Words are weighted by how few of all documents have them.  Every item is
    searched for in every passage, 224 items at a time: each such block reads
    the documents' word ids once more.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Null texts and texts without words
    match nothing, and repeated items match as often as they occur.  Returns
    the row number, ``doc_id``, ``item_id``, ``cosine``, ``common`` and
    ``answer_common`` for each match, the best passage of the document only.
    """
    return _found(with_row(documents.select(F.col("doc_id").cast("long"), "text")), benchmark)


def _read_words(batches):
    hashes = WordHashes()
    schema = pa.schema([(ROW, pa.int64()), ("doc_id", pa.int64()), ("words", pa.binary())])
    for batch in rows_in_blocks(batches):
        yield batch_of(schema, **{ROW: batch.column(ROW), "doc_id": batch.column("doc_id"), "words": [
            word_ids(hashes, words_to_hash(text)).tobytes() for text in batch.column("text").to_pylist()]})


def _found(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """:func:`contaminated` of numbered rows."""
    schema = pa.schema([(ROW, pa.int64()), ("doc_id", pa.int64()), ("item_id", pa.int64()),
                        ("cosine", pa.float64()), ("common", pa.float64()), ("answer_common", pa.float64())])
    spark = rows.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.regexp_extract("text", r"([^.!?\n]+)\W*$", 1)
    chosen = benchmark.where(F.col("text").rlike(r"(?U)\w")).select(
        F.col("item_id").cast("long"), "text", answer.alias("answer"))
    blocks = -(-chosen.count() // ITEMS)
    found = spark.createDataFrame([], f"{ROW} long, doc_id long, item_id long, cosine double, "
                                      "common double, answer_common double")
    if not blocks:
        return found
    chosen = stored(chosen.repartition(blocks).withColumn("block", F.spark_partition_id()), "items")
    read = stored(rows.mapInArrow(_read_words, f"{ROW} long, doc_id long, words binary"), "words")
    weight, pieces = inverse_frequencies(read)
    topics = latent_directions(read, weight, pieces).astype("f4")
    for block in range(blocks):
        items = [(r.item_id, r.text, r.answer) for r in chosen.where(F.col("block") == block).collect()]
        if not items:
            continue
        shared = spark.sparkContext.broadcast(SpaceParts(items, weight, topics))

        def search(batches, shared=shared):
            for batch in rows_in_blocks(batches, 1 << 20):
                if out := shared.value.space.matches(_ids(batch)):
                    document, *match = zip(*out)
                    yield batch_of(schema, **{ROW: batch.column(ROW).take(pa.array(document)),
                                              "doc_id": batch.column("doc_id").take(pa.array(document)),
                                              **dict(zip(schema.names[2:], map(list, match)))})

        found = found.unionByName(stored(read.mapInArrow(search, found.schema), "matches"))
        shared.destroy()
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents``, with all their columns, without those that contain a benchmark item."""
    rows = numbered_whole(documents)
    texts = rows.select(ROW, F.col("document.doc_id").cast("long").alias("doc_id"), "document.text")
    found = stored(_found(texts, benchmark).select(ROW).distinct(), "contaminated")
    return rows.join(found, ROW, "left_anti").select("document.*")
