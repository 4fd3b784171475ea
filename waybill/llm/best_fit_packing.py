"""Packed token matrices for training, filled by best-fit-decreasing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.text import batch_of, rows_in_blocks, token_ids, vocabulary_path

_SEQUENCE = pa.schema([
    ("sequence_id", pa.int64()), ("tokens", pa.int32()), ("input_ids", pa.binary()),
    ("cumulative_lengths", pa.list_(pa.int32())), ("position_resets", pa.list_(pa.int32())),
    ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64()))])
SEQUENCE_DDL = ("sequence_id long, tokens int, input_ids binary, cumulative_lengths array<int>, "
                "position_resets array<int>, doc_ids array<long>, doc_starts array<long>")


class Capacities:
    """Open sequences by the space left in them, in a segment tree of counts."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.counts = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, space: int, by: int) -> None:
        node = space + self.size
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, space: int, sequence: int) -> None:
        self.open[space].append(sequence)
        self._add(space, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least space that still holds ``length``: (space, sequence)."""
        node, counts = length + self.size, self.counts
        while not counts[node]:
            while node & 1:  # a right child: everything above its parent's range is further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not counts[2 * node])
        space = node - self.size
        self._add(space, -1)
        return space, self.open[space].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> list[list[int]]:
    """Indexes of the pieces in each sequence; no sequence holds more than ``window``."""
    sequences: list[list[int]] = []
    spaces = Capacities(window)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        space, at = spaces.take(lengths[piece]) or (window, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(piece)
        if space > lengths[piece]:
            spaces.put(space - lengths[piece], at)
    return sequences


def _packed(vocabulary: str, window: int, end_id: int, pad_id: int, held: int):
    end = np.array([end_id], "<u4").tobytes()

    def sequences(pieces, first):
        for start in range(0, len(order := best_fit_decreasing([len(p[2]) // 4 for p in pieces], window)), 256):
            out = {f.name: [] for f in _SEQUENCE}
            for number, members in enumerate(order[start:start + 256], first + start):
                ids = b"".join(pieces[i][2] for i in members)
                ends = np.cumsum([0, *(len(pieces[i][2]) // 4 for i in members)])
                row = np.full(window, pad_id, "<u4")
                row[:ends[-1]] = np.frombuffer(ids, "<u4")
                for name, value in zip(out, (
                        number, int(ends[-1]), row.tobytes(), ends, ends[:-1],
                        [pieces[i][0] for i in members], [pieces[i][1] for i in members])):
                    out[name].append(value)
            yield batch_of(_SEQUENCE, **out)

    def pack(batches):
        encoder = token_ids(vocabulary)
        pieces, tokens, number = [], 0, TaskContext.get().partitionId() << 40
        for batch in rows_in_blocks(batches, 1 << 22):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.of(text) + end
                for at in range(0, len(ids), 4 * window):
                    pieces.append((doc_id, at // 4, ids[at:at + 4 * window]))
                tokens += len(ids) // 4
                if tokens >= held:
                    for done in sequences(pieces, number):
                        number += done.num_rows
                        yield done
                    pieces, tokens = [], 0
        yield from sequences(pieces, number)

    return pack


def packed_matrices(documents: DataFrame, vocabulary: str | None = None, window: int = 2048, end_id: int = 1,
                    pad_id: int = 0, held: int = 4_000_000) -> DataFrame:
    """Rows of packed id matrices with the segments they consist of.

    Each text (null: empty) becomes its ids followed by ``end_id``; one longer than
    ``window`` is split into pieces without loss.  A task gathers about
    ``held`` ids at a time and packs them by best-fit-decreasing, so nothing
    is shuffled, memory is bounded, and only the last sequences of a batch of thousands have
    noticeable padding.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per sequence: ``sequence_id``; ``tokens``, its ids
    without padding; ``input_ids``, ``window`` little-endian unsigned 32-bit
    ids; ``cumulative_lengths``, from 0 to ``tokens``; ``position_resets``,
    where positions start again from 0; and for each segment its document
    and how many of the document's ids precede it.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _packed(vocabulary or vocabulary_path(), window, end_id, pad_id, held), SEQUENCE_DDL)


def write_matrices(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet files at ``path``, which must not exist yet."""
    sequences.write.option("compression", "zstd").parquet(path)


def matrices(rows) -> tuple[np.ndarray, np.ndarray]:
    """The id matrix and the position matrix of some collected sequences."""
    ids = np.stack([np.frombuffer(r["input_ids"], "<u4") for r in rows])
    positions = np.tile(np.arange(ids.shape[1]), (len(ids), 1))
    for row, r in zip(positions, rows):
        ends = r["cumulative_lengths"]
        row[:ends[-1]] -= np.repeat(ends[:-1], np.diff(ends))
    return ids, positions
