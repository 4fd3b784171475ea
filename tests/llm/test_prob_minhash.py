"""Near-duplicate classes against comparing all texts."""

import random
from collections import Counter

import numpy as np

from waybill.llm.components import components
from waybill.llm.prob_minhash import drop_near_duplicates, near_duplicates, signatures

draw = random.Random(11)


def edited(text, changes):
    words = text.split()
    for k in draw.sample(range(len(words)), changes):
        words[k] = f"new{draw.randint(0, 10**6)}"
    return " ".join(words)


def runs(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


BASE = [" ".join(f"w{draw.randint(0, 5000)}" for _ in range(150)) for _ in range(12)]
TEXTS = [(i, t) for i, t in enumerate(  # made-up texts; each family is a chain or star of edits
    t for base in BASE for t in (base, base.upper(), *(edited(base, k) for k in (1, 2, 3, 4, 5, 6, 8, 12))))]
ODD = [(1000, None), (1001, ""), (1002, "!!"), (1003, "two words"), (1003, "Two, words!"), (None, "two words")]


def test_classes_equal_comparing_all_texts(spark):
    got = near_duplicates(spark.createDataFrame([(*r, "x") for r in TEXTS + ODD],
                                                "doc_id long, text string, class_id string")).collect()
    parent = {i: i for i, _ in TEXTS}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    sets = {i: runs(t) for i, t in TEXTS}
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    expected = {i: root(i) for i, _ in TEXTS}
    sizes = Counter(expected.values())
    assert 12 < len(sizes) < len(TEXTS)
    for r in got:
        if r.doc_id in expected:
            assert (r.class_id, r.class_size) == (expected[r.doc_id], sizes[expected[r.doc_id]])
    odd = sorted((str(r.doc_id), r.class_id, r.class_size) for r in got if r.doc_id not in expected)
    assert odd == [("1000", 1000, 1), ("1001", 1001, 1), ("1002", 1002, 1), *[("1003", 1003, 3)] * 2, ("None", 1003, 3)]
    assert sum(r.kept for r in got) == len({r.class_id for r in got})


def test_one_row_of_each_class_stays(spark):
    documents = spark.createDataFrame(TEXTS[:4] + ODD, "doc_id long, text string")
    left = drop_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 1000, 1001, 1002, 1003]
    assert near_duplicates(documents.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(3)
    values = pick.integers(1, 2**63, 300).astype(np.uint64)
    x, y = pick.random((2, 300)) * (pick.random((2, 300)) < 0.8)
    both = np.flatnonzero((x > 0) & (y > 0))
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in both)
    a, b = signatures([values[x > 0], values[y > 0]], [x[x > 0], y[y > 0]], 4096)
    assert abs((a == b).mean() - exact) < 0.04


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 3), (5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_texts_without_spaces_are_compared_by_character(spark):
    text = "".join(chr(0x4E00 + draw.randint(0, 3000)) for _ in range(450))  # made up
    other = text[:100] + "一" + text[101:300] + "二" + text[301:]
    got = near_duplicates(spark.createDataFrame([(1, text), (2, other), (3, text[::-1])], "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == {1: 1, 2: 1, 3: 3}
