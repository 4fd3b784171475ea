"""Language identification by prediction by partial matching over bytes.

For each language the model holds how often each byte follows each context of
up to ``ORDER - 1`` bytes.  A byte that never followed the longest context
costs an escape, then is looked up in the next shorter one.  The language
under which the text has the shortest code is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.text import batch_of, rows_in_blocks

ORDER = 5  # bytes in the longest n-gram: a context of four and the byte it predicts
SEGMENT = 1 << 20  # bytes scored at a time
SAMPLED = 2000  # characters that are sampled together
UNKNOWN = "und"
START = b" " * (ORDER - 1)  # stands before the first byte of a text


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def text_bytes(text: str | None) -> bytes:
    """Lower-case UTF-8 with single spaces."""
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").split())


def ngram_codes(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each length from 1 to ``ORDER``, the n-grams that end at each byte after the start."""
    values = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = len(values) - len(START)
    code = np.zeros(n, np.uint64)
    for length in range(1, ORDER + 1):
        first = len(START) - length + 1
        code = code | (values[first:first + n] << np.uint64(8 * (length - 1)))
        yield length, code | np.uint64(length << 48)


_COUNT = pa.schema([("language", pa.int32()), ("ngram", pa.int64()), ("uses", pa.int64())])


def _ngram_counts(languages: list[str]):
    """Count the n-grams of each language, which stands as its place in ``languages``."""
    place = {lang: i for i, lang in enumerate(languages)}

    def count(batches):
        for batch in rows_in_blocks(batches, SEGMENT):
            by_language: dict[int, list[bytes]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_language.setdefault(place[lang], []).append(START + text_bytes(text))
            for language, texts in by_language.items():
                for _, codes in ngram_codes(b"".join(texts)):
                    ngrams, uses = np.unique(codes, return_counts=True)
                    yield batch_of(_COUNT, language=np.full(len(ngrams), language, np.int32),
                                   ngram=ngrams.astype(np.int64), uses=uses)
    return count


@dataclass
class ByteModel:
    """Frozen code lengths, in bits, of every learned n-gram under every language."""

    languages: list[str]
    keys: np.ndarray     # learned n-grams in slots of a hash table; 0 is an empty slot
    bits: np.ndarray     # by slot and language: code length of the n-gram's last byte after the others
    escapes: np.ndarray  # by slot and language: cost of leaving the n-gram as a context
    unseen: np.ndarray   # by language: code length of a byte that was never learned
    learned: int         # bytes that the model was made from

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The slot of each n-gram, or -1."""
        mask = len(self.keys) - 1
        slots = _slot(codes, len(self.keys))
        held = self.keys[slots]
        found = np.where(held == codes, slots, -1)
        open_ = np.flatnonzero((held != codes) & (held != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & mask
            held = self.keys[slots[open_]]
            hit = held == codes[open_]
            found[open_[hit]] = slots[open_[hit]]
            open_ = open_[~hit & (held != 0)]
        return found

    def byte_costs(self, data: bytes) -> np.ndarray:
        """Bits of each byte after the start, by language."""
        codes = dict(ngram_codes(data))
        found = self.find(codes[ORDER])
        costs = self.bits[found]
        missing = np.flatnonzero(found < 0)
        costs[missing] = 0
        for length in range(ORDER - 1, 0, -1):
            if not len(missing):
                break
            mask = np.uint64((1 << (8 * length)) - 1)
            contexts = (codes[length + 1][missing] >> np.uint64(8)) & mask | np.uint64(length << 48)
            at = self.find(contexts)
            costs[missing] += np.where((at >= 0)[:, None], self.escapes[at], 0)
            at = self.find(codes[length][missing])
            costs[missing[at >= 0]] += self.bits[at[at >= 0]]
            missing = missing[at < 0]
        costs[missing] += self.unseen
        return costs

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text by language; long texts are scored in segments, short ones together."""
        total = np.zeros((len(texts), len(self.languages)))
        held, size = [], 0

        def score():
            data = b"".join(piece for _, piece in held)
            costs = self.byte_costs(data)
            at = np.cumsum([0, *(len(piece) for _, piece in held)])[:-1]
            ends = np.append(at[1:] - len(START), len(costs))
            sums = np.add.reduceat(np.vstack([costs, np.zeros_like(costs[:1])]),
                                   np.column_stack([at, ends]).ravel(), axis=0)[::2]
            np.add.at(total, [i for i, _ in held], sums)

        for i, text in enumerate(texts):
            padded = START + text
            for start in range(0, len(text), SEGMENT):
                piece = padded[start:start + SEGMENT + len(START)]
                held.append((i, piece))
                size += len(piece)
                if size >= SEGMENT:
                    score()
                    held, size = [], 0
        if held:
            score()
        return total


def _slot(codes: np.ndarray, size: int) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def freeze(languages: list[str], language: np.ndarray, ngrams: np.ndarray, uses: np.ndarray) -> ByteModel:
    """Turn n-gram counts into code lengths.

    After a context seen n times with d different next bytes, a byte seen c
    times costs -log2(c / (n + d)) and the escape -log2(d / (n + d)).
    """
    longer = ngrams[ngrams >> np.uint64(48) > 1]
    contexts = ((longer & np.uint64((1 << 48) - 1)) >> np.uint64(8)
                | ((longer >> np.uint64(48)) - np.uint64(1)) << np.uint64(48))
    keys = np.union1d(ngrams, contexts)  # the contexts that stand before a text never end an n-gram
    row = np.searchsorted(keys, ngrams)
    counts = np.zeros((len(keys), len(languages)))
    np.add.at(counts, (row, language), uses)
    bits, escapes = np.zeros_like(counts), np.zeros_like(counts)
    lengths = keys >> np.uint64(48)

    def rows_of(codes):
        at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
        return at, keys[at] == codes

    with np.errstate(divide="ignore", invalid="ignore"):
        for length in range(1, ORDER + 1):
            here = np.flatnonzero(lengths == length)
            own, mask = counts[here], np.uint64((1 << (8 * (length - 1))) - 1)
            tag = np.uint64((length - 1) << 48)
            contexts, group = np.unique((keys[here] >> np.uint64(8)) & mask | tag, return_inverse=True)
            seen, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(seen, group, own)
            np.add.at(kinds, group, own > 0)
            leave = np.where(seen > 0, -np.log2(kinds / (seen + kinds)), 0)
            if length == 1:
                unseen = 8 + leave[0]
                shorter = np.full_like(own, 8)
            else:
                at, known = rows_of(contexts)
                escapes[at[known]] = leave[known]
                at, _ = rows_of(keys[here] & mask | tag)
                shorter = bits[at]
            bits[here] = np.where(own > 0, -np.log2(own / (seen + kinds)[group]), leave[group] + shorter)

    size = 1 << max(4, (2 * len(keys)).bit_length())
    table = np.zeros(size, np.uint64)
    slots, left = _slot(keys, size), np.arange(len(keys))
    while len(left):  # each round, one key takes each free slot and the others move on by one
        free = left[table[slots[left]] == 0]
        table[slots[free]] = keys[free]
        left = left[table[slots[left]] != keys[left]]
        slots[left] = (slots[left] + 1) & (size - 1)
    by_slot = np.zeros((2, size, len(languages)), np.float32)
    by_slot[0, slots], by_slot[1, slots] = bits, escapes
    return ByteModel(languages, table, by_slot[0], by_slot[1], unseen.astype(np.float32),
                     int(uses[ngrams >> np.uint64(48) == 1].sum()))


def _pieces(batches) -> Iterator[tuple[str, str, bytes, int]]:
    """Language, text, bytes and hash of each piece of the labelled texts."""
    for batch in rows_in_blocks(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            for start in range(0, len(text), SAMPLED):
                piece = text[start:start + SAMPLED]
                data = piece.encode("utf-8", "surrogatepass")
                yield lang, piece, data, xxhash.xxh3_64_intdigest(data) >> 1


_SIZE = pa.schema([("lang", pa.string()), ("piece", pa.int64()), ("size", pa.int64())])
_SAMPLE = pa.schema([("lang", pa.string()), ("text", pa.string())])


def _in_batches(schema: pa.Schema, rows: Iterator[tuple], size: int = 5000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield batch_of(schema, **dict(zip(schema.names, map(list, zip(*part)))))


def _piece_sizes(batches):
    yield from _in_batches(_SIZE, ((lang, code, len(data)) for lang, _, data, code in _pieces(batches)))


def _sampled(share: dict[str, float]):
    def sample(batches):
        yield from _in_batches(_SAMPLE, ((lang, piece) for lang, piece, _, code in _pieces(batches)
                                         if code < share[lang] * (1 << 63)))
    return sample


def learn(labelled: DataFrame, bytes_per_language: int = 500_000) -> ByteModel | None:
    """Learn from rows with ``lang`` and ``text``, of each language about ``bytes_per_language`` bytes.

    Languages with more text are sampled in distinct pieces, chosen by their hash, so the model
    has the same size for any corpus, and neither long texts nor copies take the place of others.  Rows without a language or a text are
    left out.  None when no row is left.
    """
    labelled = labelled.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text")
    sizes = (labelled.mapInArrow(_piece_sizes, "lang string, piece long, size long").distinct()
             .groupBy("lang").agg(F.sum("size").alias("size")))
    languages = {r[0]: min(1.0, bytes_per_language / r[1]) for r in sizes.collect()}
    if not languages:
        return None
    chosen = labelled.mapInArrow(_sampled(languages), "lang string, text string").distinct()
    names = sorted(languages)
    counts = (chosen.mapInArrow(_ngram_counts(names), "language int, ngram long, uses long")
              .groupBy("language", "ngram").agg(F.sum("uses").alias("uses")).toArrow())
    if not counts.num_rows:
        return None
    language, ngrams, uses = (column.to_numpy() for column in counts.columns)
    del counts
    return freeze(names, language, ngrams.view(np.uint64), uses)


_PREDICTION = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def predicted_language(model: ByteModel | None, text: Column, spark) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text.

    The score is the share of the chosen language when all are equally likely
    beforehand.  A null text, one without letters, and any text when there is
    no model give ``und`` and 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frozen = shared.value
        for array in arrays:
            texts = array.to_pylist()
            chosen, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            rows = [i for i, t in enumerate(texts) if frozen and t and has_letter(t)]
            for start in range(0, len(rows), 256):
                part = rows[start:start + 256]
                lengths = frozen.code_lengths([text_bytes(texts[i]) for i in part])
                best = lengths.min(axis=1, keepdims=True)
                chosen[part] = np.array(frozen.languages, object)[lengths.argmin(axis=1)]
                scores[part] = 1 / np.exp2(best - lengths).sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array(chosen, pa.string()), pa.array(scores)],
                                             fields=list(_PREDICTION))

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def predict_languages(documents: DataFrame, bytes_per_language: int = 500_000) -> DataFrame:
    """Predict the language of every whole text.

    The model learns from the ``lang`` and ``text`` of documents that are not
    held out; a prediction uses the text alone.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``held_out``,
    ``lang_pred`` (``und`` for a text that is null or has no letters) and ``score``.
    """
    model = learn(documents.where(~held_out(F.col("doc_id"))), bytes_per_language)
    found = predicted_language(model, F.col("text"), documents.sparkSession)
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def drop_unknown_language(documents: DataFrame, bytes_per_language: int = 500_000) -> DataFrame:
    """``documents`` without the texts that are in no language: null ones and those without letters.

    Texts in languages that no document is labelled with are predicted as the
    nearest labelled one and stay, whatever the size of the corpus.  When no document has a language to learn
    from, all texts with letters stay.
    """
    model = learn(documents.where(~held_out(F.col("doc_id"))), bytes_per_language)
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = predicted_language(model, F.col("text"), documents.sparkSession)
    return documents.where(found["lang_pred"] != UNKNOWN)
