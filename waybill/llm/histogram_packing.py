"""Packing token sequences by solving for repeat counts of length combinations."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.tables import stored
from waybill.llm.text import batch_of, rows_in_blocks, token_ids, vocabulary_path

_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                    ("part", pa.int64()), ("nth", pa.int64())])


def _pieces(vocabulary: str, window: int, end_id: int):
    """Cut each document's ids into full windows and one shorter rest.

    ``nth`` numbers the pieces of one length within the task ``part``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encoder, part, seen = token_ids(vocabulary, special=True), TaskContext.get().partitionId(), Counter()
        for batch in rows_in_blocks(batches):
            out = {f.name: [] for f in _PIECE}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.of(text) + end
                tokens = len(ids) // 4
                for start in range(0, tokens, window):
                    piece = ids[4 * start:4 * (start + window)]
                    length = len(piece) // 4
                    for name, value in zip(out, (doc_id, start, length, zlib.crc32(piece), tokens, part,
                                                 seen[length])):
                        out[name].append(value)
                    seen[length] += 1
            yield batch_of(_PIECE, **out)

    return cut


def combinations(lengths: np.ndarray, window: int, choices: int = 24, slack: int = 8) -> list[tuple[int, ...]]:
    """Combinations of the given lengths that fill a window up to ``slack`` tokens.

    They are shallow: a length repeated as often as it fits plus one filler,
    and a length with one of ``choices`` second lengths and a filler.
    """
    lengths = np.sort(lengths)
    found = {(window,)} if lengths[-1] == window else set()
    seconds = np.unique(np.append(lengths[np.linspace(0, len(lengths) - 1, choices).astype(int)], 0))
    for a in lengths.tolist():
        starts = {(a,) * k for k in (1, window // a)} | {(a, b) for b in seconds.tolist() if 0 < b <= window - a}
        for start in starts:
            left = window - sum(start)
            k = int(np.searchsorted(lengths, left, "right"))
            filler = int(lengths[k - 1]) if k else 0
            if left - filler <= slack:
                found.add(tuple(sorted(start + ((filler,) if filler else ()), reverse=True)))
    return sorted(found)


def repeat_counts(patterns: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose use of each length comes closest to the histogram.

    Least squares by projected gradient steps with momentum.
    """
    columns = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    rows = np.concatenate([np.array(p) for p in patterns])
    scale = max(1.0, float(histogram.max()))
    target = histogram / scale

    def use(x):
        return np.bincount(rows, x[columns], len(histogram))

    probe = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue gives the step length
        probe = np.bincount(columns, use(probe)[rows], len(patterns))
        bound = np.linalg.norm(probe)
        probe /= bound
    x = ahead = np.zeros(len(patterns))
    for k in range(steps):
        gradient = np.bincount(columns, (use(ahead) - target)[rows], len(patterns))
        new = np.maximum(0, ahead - gradient / (1.05 * bound))
        ahead, x = new + k / (k + 3) * (new - x), new
    return x * scale


def plan_windows(histogram: dict[int, int], window: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeat counts, which together use each length exactly as often as it occurs.

    The least-squares counts are rounded down; what is left is packed
    greedily, the longest length first and then the longest that still fits.
    The plan depends on the histogram only, so its size is bounded by the
    window, whatever the number of pieces.
    """
    left = np.zeros(window + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = []

    def take(pattern, most=None):
        uses = Counter(pattern)
        times = min(int(left[n]) // k for n, k in uses.items())
        times = times if most is None else min(times, most)
        if times > 0:
            for n, k in uses.items():
                left[n] -= k * times
            plan.append((tuple(pattern), times))

    if histogram:
        patterns = combinations(np.flatnonzero(left), window)
        if patterns:
            counts = repeat_counts(patterns, left.astype(float))
            for k in np.argsort(-counts, kind="stable"):
                take(patterns[k], int(counts[k]))
    while left.any():
        present, space, pattern = np.flatnonzero(left), window, []
        used = Counter()
        while True:
            fits = present[:np.searchsorted(present, space, "right")]
            k = len(fits) - 1
            while k >= 0 and left[fits[k]] <= used[int(fits[k])]:
                k -= 1
            if k < 0:
                break
            length = int(fits[k])
            pattern.append(length)
            used[length] += 1
            space -= length
        take(pattern)
    return plan


def _placed(plan: list[tuple[tuple[int, ...], int]]):
    """Give the piece with a certain rank among those of its length its place in the plan."""
    rows, sequence, used = [], 0, Counter()
    for pattern, times in plan:
        offset = 0
        for length, k in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, used[length], k, sequence, offset))
            used[length] += k * times
            offset += k * length
        sequence += times
    rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
    keys = (rows[:, 0] << 48) + rows[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, k, start, offset = rows[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            nth = rank - first
            batch = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(start + nth // k), pa.array(offset + nth % k * length)],
                names=[*batch.schema.names, "sequence_id", "offset"])

    return place


def pack_documents(documents: DataFrame, vocabulary: str | None = None, window: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``window`` ids.

    Each text (null: empty) becomes its ids followed by ``end_id``; strings
    of special tokens in it become those tokens.  Longer
    documents are cut into full windows and a rest, so that every id lies in
    exactly one piece.  The histogram of piece lengths, at most ``window``
    numbers, decides how often each combination of lengths is used; each
    piece then finds its own place from its rank among the pieces of its
    length.  No task sees more than its own rows.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored,
    repeated rows are packed as often as they occur.  Returns one row per
    piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` of its little-endian 32-bit ids, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.
    """
    vocabulary = vocabulary or vocabulary_path()
    pieces = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(vocabulary, window, end_id),
        ", ".join(f"{f.name} long" for f in _PIECE)), "pieces")
    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = stored(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "ranks")
    histogram = {r[0]: r[1] for r in ranks.groupBy("length").agg(F.sum("count")).collect()}
    plan = plan_windows(histogram, window)
    ranked = pieces.join(ranks, ["length", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(_placed(plan), "doc_id long, start long, length long, ids_crc32 long, "
                                            "doc_tokens long, sequence_id long, offset long")
