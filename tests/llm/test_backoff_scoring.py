"""Backoff scores against a direct count."""

from collections import Counter
from math import isclose, log

import numpy as np

from waybill.llm.backoff_scoring import backoff_scores
from waybill.llm.text import token_ids, vocabulary_path

ROWS = [(1, "the cat sat on the mat", 1), (2, "the cat sat on the hat", 2), (3, "a dog and the cat", 3),
        (3, "a dog and the cat", 3), (4, None, 4), (None, "", 5), (6, "quartz", 6), (7, "the the the the", None)]
SCHEMA = "doc_id long, text string, tokens long"


def direct():
    texts = [np.frombuffer(token_ids(vocabulary_path()).of(t), "<u4").tolist() for _, t, _ in ROWS]
    out = []
    for k, ids in enumerate(texts):
        others = [t for i, t in enumerate(texts) if i != k]
        single = Counter(x for t in others for x in t)
        pairs = Counter(p for t in others for p in zip(t, t[1:]))
        total, score = max(1, sum(single.values())), 0.0
        for i, w in enumerate(ids):
            share = log(max(single[w], 0.5) / total)
            if i and pairs[ids[i - 1], w]:
                score += log(pairs[ids[i - 1], w] / single[ids[i - 1]])
            else:
                score += share + (log(0.4) if i else 0)
        out.append((str(ROWS[k][0]), len(ids), score))
    return sorted(out)


def test_scores_equal_a_direct_count(spark):
    for frequent in (1, 20, 1_000_000):  # all pairs joined, some of them, none
        got = sorted((str(r.doc_id), r.tokens, r.log_score)
                     for r in backoff_scores(spark.createDataFrame(ROWS, SCHEMA), frequent=frequent).collect())
        assert len(got) == len(ROWS)
        for a, b in zip(got, direct()):
            assert a[:2] == b[:2] and isclose(a[2], b[2], abs_tol=1e-9)


def test_empty_table(spark):
    assert backoff_scores(spark.createDataFrame([], SCHEMA)).count() == 0
