"""Language-model scores of documents by stupid backoff, from counts of the other documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.tables import ROW, stored, with_row
from waybill.llm.text import batch_of, rows_in_blocks, token_ids, vocabulary_path

BACKOFF = 0.4
UNSEEN = 0.5  # what a token counts that no other document has
FREQUENT = 1_000_000
SHIFT = 20  # an n-gram's code: the id before plus one, or zero for a single token, then the token's id
HELD = 4_000_000  # distinct n-grams a task counts before it passes them on


def pair_codes(ids: np.ndarray) -> np.ndarray:
    return (ids[:-1].astype(np.int64) + 1 << SHIFT) | ids[1:]


def _encode(vocabulary: str):
    schema = pa.schema([(ROW, pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])

    def encode(batches):
        encoder = token_ids(vocabulary)
        for batch in rows_in_blocks(batches):
            yield batch_of(schema, **{ROW: batch.column(ROW), "doc_id": batch.column("doc_id"),
                                      "ids": [encoder.of(t) for t in batch.column("text").to_pylist()]})

    return encode


def _count(batches):
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["ngram", "n"])

    for batch in rows_in_blocks(batches):
        texts = [np.frombuffer(ids, "<u4") for ids in batch.column("ids").to_pylist()]
        new, n = np.unique(np.concatenate([x for t in texts for x in (t.astype(np.int64), pair_codes(t))]),
                           return_counts=True)
        codes, at = np.unique(np.concatenate([codes, new]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, n]), len(codes)).astype(np.int64)
        if len(codes) > HELD:
            yield rows()
            codes, counts = codes[:0], counts[:0]
    yield rows()


_PART = pa.schema([(ROW, pa.int64()), ("doc_id", pa.int64()), ("tokens", pa.int64()), ("ngram", pa.int64()),
                   ("own", pa.int64()), ("seen", pa.float64()), ("unseen", pa.float64())])


def _score(shared):
    """Sum what frequent n-grams give; pass the others on with their score for either outcome of the lookup."""
    def score(batches):
        singles, frequent, counts, total = shared.value
        for batch in rows_in_blocks(batches, 1 << 22):
            parts = []
            for row, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in (ROW, "doc_id", "ids"))):
                ids = np.frombuffer(ids, "<u4")
                kinds, place, own = np.unique(ids, return_inverse=True, return_counts=True)
                others = np.log(np.maximum(singles[kinds] - own, UNSEEN))
                rest = np.log(max(total - len(ids), 1))
                codes, first, n = np.unique(pair_codes(ids), return_index=True, return_counts=True)
                seen = -others[place[first]]
                unseen = np.log(BACKOFF) + others[place[first + 1]] - rest
                at = np.minimum(np.searchsorted(frequent, codes), max(0, len(frequent) - 1))
                known = frequent[at] == codes if len(frequent) else np.zeros(len(codes), bool)
                left = counts[at[known]] - n[known]
                value = n[known] * np.where(left > 0, np.log(np.maximum(left, 1)) + seen[known], unseen[known])
                whole = value.sum() + (others[place[0]] - rest if len(ids) else 0)
                size = int((~known).sum()) + 1
                parts.append((np.full(size, row), [doc_id] * size, np.full(size, len(ids)),
                              np.append(codes[~known], -1 - row), np.append(n[~known], 1),
                              np.append(seen[~known], 0), np.append(unseen[~known], whole)))
            columns = list(zip(*parts))
            columns[1] = [[d for ids in columns[1] for d in ids]]
            yield batch_of(_PART, **{f.name: c[0] if f.name == "doc_id" else np.concatenate(c)
                                     for f, c in zip(_PART, columns)})

    return score


def backoff_scores(documents: DataFrame, vocabulary: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Score every document by how well all the others predict it.

    A token after another scores the share of the earlier token's uses in other documents that it
    follows; if it never does there, 0.4 times its own share of all their tokens.
    The first token scores its share.  A token of no other document counts as half a use.

    The counts cover all documents, and each document's own uses are taken
    off.  Pairs that make up at least one in ``frequent`` tokens, of which
    there can be no more than ``frequent``, are sent to all tasks; all others are
    joined with the table of counts, which both sides reach by the pair's hash.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``tokens``, ``log_score`` (the
    sum of natural logarithms) and ``mean_log_score``, null for a text without tokens.
    """
    spark = documents.sparkSession
    rows = with_row(documents.select(F.col("doc_id").cast("long"), "text"))
    tokens = stored(rows.mapInArrow(_encode(vocabulary or vocabulary_path()), f"{ROW} long, doc_id long, ids binary"),
                    "tokens")
    counts = stored(tokens.select("ids").mapInArrow(_count, "ngram long, n long")
                    .groupBy("ngram").agg(F.sum("n").alias("n")), "counts")
    single = F.col("ngram") < (1 << SHIFT)
    ones = counts.where(single).toPandas()
    singles = np.zeros(ones["ngram"].max() + 1 if len(ones) else 1)
    singles[ones["ngram"]] = ones["n"]
    total = int(singles.sum())
    often = counts.where(~single & (F.col("n") * frequent >= total)).toPandas().sort_values("ngram")
    shared = spark.sparkContext.broadcast((singles, often["ngram"].to_numpy(), often["n"].to_numpy(), total))
    parts = tokens.mapInArrow(_score(shared), f"{ROW} long, doc_id long, tokens long, ngram long, own long, "
                                              "seen double, unseen double")
    # A pair used once in all has no use in another document, so it needs no row here.
    looked_up = parts.join(counts.where(~single & (F.col("n") > 1)), "ngram", "left")
    others = F.col("n") - F.col("own")
    value = F.col("own") * F.when(others > 0, F.log(others) + F.col("seen")).otherwise(F.col("unseen"))
    return looked_up.groupBy(ROW, "doc_id", "tokens").agg(F.sum(value).alias("log_score")).select(
        "doc_id", "tokens", "log_score", F.expr("try_divide(log_score, tokens)").alias("mean_log_score"))
