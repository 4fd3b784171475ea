"""Similar documents against comparing all of them."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from waybill.llm import components, part_signatures
from waybill.llm.part_signatures import bands, folded, parities, similar_documents

SHARE = Fraction(4, 5)


def runs(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def reference(rows):
    sets = [runs(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min(d for (d, _), h in zip(rows, group) if h == g) for g in group}
    return sorted((d, len(s), ids[g]) for (d, _), s, g in zip(rows, sets, group))


def corpus(seed):
    draw = random.Random(seed)
    passage = " ".join(f"p{k}" for k in range(60))
    rows = []
    for length in (3, 5, 8, 12, 16, 20, 30, 45, 60, 90, 150, 400):  # made-up families of edited texts
        for _ in range(4):
            base = [f"w{draw.randint(0, 3000)}" for _ in range(length)]
            for _ in range(7):
                text = list(base)
                for _ in range(draw.randint(0, max(1, length // 25))):
                    text[draw.randrange(len(text))] = f"n{draw.randint(0, 99999)}"
                rows.append(" ".join(text[draw.randint(0, 1):]).replace("w1", draw.choice("wW") + "1"))
    rows += [f"{passage} {' '.join(f'u{draw.randint(0, 99999)}' for _ in range(draw.randint(4, 40)))}" for _ in range(60)]
    draw.shuffle(rows)
    return list(enumerate(rows)) + [(5000, None), (5001, ""), (5002, " \n"), (5003, "one"), (5004, "One "), (5004, "One ")]


@pytest.mark.parametrize("members", [1000, 3])
def test_components_equal_comparing_all_documents(spark, monkeypatch, members):
    monkeypatch.setattr(components, "MEMBERS", members)
    rows = corpus(members)
    got = similar_documents(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int").repartition(3))
    assert sorted(tuple(r) for r in got.collect()) == reference(rows)


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(2)
    for size in [*range(1, 60), 80, 130, 300, 1000]:
        for _ in range(12):
            one = draw.integers(1, 2**63, size).astype(np.uint64)
            common = -(-4 * size // 5)
            other = draw.integers(1, 2**63, draw.integers(0, max(1, (5 * common - 4 * size) // 4 + 1)) if size > 4 else 0).astype(np.uint64)
            both = np.concatenate([one[:common], other])
            if 5 * common < 4 * (size + len(other)):
                continue
            a, b = part_signatures.part_signatures([one, both], SHARE)
            assert np.intersect1d(a, b).size, (size, len(other))
            assert np.bitwise_count(folded(parities(one), 64) ^ folded(parities(both), 64)).sum() <= size - common + len(other)


def test_similar_sets_need_not_their_spare_signatures():
    draw, spared = np.random.default_rng(3), 0
    for size in (60, 130, 300, 1000, 2500):
        for _ in range(12):
            one = draw.integers(1, 2**63, size).astype(np.uint64)
            common = -(-9 * size // 10)  # as many differ in both, so the share is just above 0.8
            other = np.concatenate([one[:common], draw.integers(1, 2**63, size - common).astype(np.uint64)])
            signatures, spare = part_signatures.signatures_and_spare([one, other], SHARE)
            in_both = np.intersect1d(*signatures)
            kept = []
            for keys, without in zip(signatures, spare):
                for scheme in (0, 1):  # the worst order: what both have goes first
                    own = keys[keys & np.uint64(1) == scheme]
                    own = own[np.lexsort((own, ~np.isin(own, in_both)))]
                    kept.append(own[without[scheme]:])
                    spared += without[scheme]
            assert np.intersect1d(np.concatenate(kept[:2]), np.concatenate(kept[2:])).size
    assert spared > 0


def test_nodes_with_many_common_buckets_meet_once(spark):
    held = spark.range(100).selectExpr("id AS bucket", "explode(array(1L, 2L, 3L)) AS node")
    met = components.pairs_in_buckets(held, F.col("l.node") < F.col("r.node")).select("l.node", "r.node")
    assert sorted(map(tuple, met.collect())) == [(1, 2), (1, 3), (2, 3)]


def test_bands_hold_all_similar_sizes():
    first, schemes = bands(SHARE)
    for size in range(1, 3000):
        a, b = np.searchsorted(first, [size, size * 5 // 4], "right")
        assert b - a <= 1
    assert all(s.sure >= 1 for s in schemes)


def test_empty_table_and_null_ids(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, None), (3, "A b")], "doc_id long, text string")
    assert sorted(map(str, similar_documents(rows).collect())) == [
        "Row(doc_id=3, n_shingles=1, component_id=3)", "Row(doc_id=None, n_shingles=0, component_id=None)",
        "Row(doc_id=None, n_shingles=1, component_id=3)"]
    assert similar_documents(rows.limit(0)).count() == 0
