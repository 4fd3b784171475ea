"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from waybill.llm.signature_search import LEVELS, search, term_hashes

SPLIT = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, item_id string"


def terms(text):
    return SPLIT.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def reference(documents, items, top=10):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, k, s[3], -s[0]) for k, s in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def test_ranking_equals_scoring_every_document(spark):
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["Élan", "ŒUVRE", "日本語", "x"]

    def text(words):  # made-up texts with few common and many rare words
        return " ".join(vocabulary[min(403, int(draw.paretovariate(0.6)) - 1)] for _ in range(words))

    documents = [(k, text(draw.choice([1, 3, 20, 60, 200]))) for k in range(600)]
    documents += [(600, text(30_000)), (601, None), (602, ""), (603, "?! --"), (None, "w7 w9 w9"), (None, "w300 w301"),
                  *[(700 + k, "w300 w301 w302 w303") for k in range(30)], (5, "w5 w6 W5"), (5, "w5 w6 W5")]
    items = [(k, text(25)) for k in range(12)] + [(12, "w300-W301, w302"), (13, None), (14, "..."), (15, "unheard of"),
                                                  (None, "w9"), (12, "w300-W301, w302"), (16, documents[600][1])]
    got = search(spark.createDataFrame([(*d, "own") for d in documents], DOCUMENTS).repartition(3),
                 spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == reference(documents, items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b", "")], DOCUMENTS)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(documents.limit(0), items).count() == 0
    assert search(documents, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search(documents, items).collect()] == [(1, 1, 1)]


def test_terms_follow_the_character_rule():
    hashes = term_hashes()
    for text in ["", "Aß-b_c9 ÄÖ\x7f\x85 x", "a" * 9, "@[`{/:"]:
        assert np.array_equal(hashes.in_text(text), [hashes[t.encode()] for t in terms(text)])


def test_levels_ascend():
    assert LEVELS[:8].tolist() == [1, 2, 3, 4, 6, 8, 12, 16] and (np.diff(LEVELS) > 0).all()
