"""Benchmark search on made-up items: literal, reworded and unrelated texts."""

import random

import numpy as np
import pytest

from waybill.llm.semantic_decontamination import (TERMS, build_space, common_words, contaminated, drop_contaminated,
                                                 latent_directions, orthonormal, word_ids)
from waybill.llm.text import WordHashes, words, words_to_hash

draw = random.Random(5)
WORDS = ["".join(draw.choice("aeioubdklmnrst") for _ in range(draw.randint(4, 8))) for _ in range(4000)]


def prose(n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


ITEMS = [(i, f"{prose(25)}. {prose(8)}.") for i in range(30)]


def reworded(text):
    first, answer = text.split(". ")
    return " ".join(w if k % 4 else draw.choice(WORDS) for k, w in enumerate(first.split())) + " " + answer


DOCUMENTS = ([(i, f"{prose(90)} {ITEMS[i][1]} {prose(70)}", "x") for i in range(10)]
             + [(i, f"{prose(120)} {reworded(ITEMS[i][1])} {prose(40)}", "x") for i in range(10, 20)]
             + [(i, prose(200), "x") for i in range(20, 60)]
             + [(60, None, None), (61, "", None), (62, "!!", None), (63, ITEMS[3][1], "x"), (63, ITEMS[3][1], "x")])
SCHEMA = "doc_id long, text string, item_id string"


def test_copies_and_rewordings_are_found_and_others_are_not(spark):
    documents = spark.createDataFrame(DOCUMENTS, SCHEMA)
    items = spark.createDataFrame(ITEMS + [(90, None), (None, "..."), (91, "")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in contaminated(documents, items).collect())
    assert got == [*((i, i) for i in range(20)), (63, 3), (63, 3)]
    left = drop_contaminated(documents, items)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == list(range(20, 63))


def found_copies(spark, items, copies, others):
    """How many of the made-up items are found in the documents that hold them, one each."""
    documents = [(i, f"{prose(90)} {items[i]} {prose(70)}") for i in copies] + [(-1, prose(200)) for _ in range(others)]
    got = contaminated(spark.createDataFrame(documents, "doc_id long, text string"),
                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in got)
    return len(got)


def test_every_copy_is_found_among_thousands_of_items(spark):
    assert found_copies(spark, [f"{prose(30)}. {prose(8)}." for _ in range(3000)], range(0, 3000, 5), 200) == 600


def test_an_item_in_many_documents_is_found_in_all(spark):
    assert found_copies(spark, [f"{prose(30)}. {prose(8)}."], [0] * 100, 300) == 100


@pytest.mark.parametrize("length", [1, 3, 7, 8, 10, 12, 50, 64, 100, 300])
def test_copies_of_any_length_are_found(length):
    items = [(i, prose(length), None) for i in range(40)]
    weight = np.random.default_rng(length).uniform(0.01, 9, TERMS)
    space, hashes = build_space(items, weight, np.zeros((TERMS, 0))), WordHashes()
    documents = [word_ids(hashes, words(f"{prose(60 + i)} {text} {prose(70)}")) for i, (_, text, _) in enumerate(items)]
    documents.insert(20, documents[0][:0])
    assert {(i + (i >= 20), i) for i in range(40)} <= {match[:2] for match in space.matches(documents)}


def test_latent_directions_are_the_leading_singular_vectors(spark):
    subjects = [WORDS[k * 40:k * 40 + 40] for k in range(6)]
    pieces = [[draw.choice(subjects[k % 6]) for _ in range(32)] for k in range(300)]
    ids = [word_ids(WordHashes(), piece) for piece in pieces]
    weight = np.random.default_rng(1).uniform(1, 2, TERMS)
    rows = spark.createDataFrame([(bytearray(i.tobytes()),) for i in ids], "words binary")
    got = latent_directions(rows, weight, len(ids))
    table = np.zeros((len(ids), TERMS))
    for row, i in zip(table, ids):
        at = i & np.uint32(TERMS - 1)
        np.add.at(row, at, weight[at])
        row /= np.linalg.norm(weight[at])
    best = np.linalg.svd(table, full_matrices=False)[2][:6]
    assert np.allclose(got.T @ got, np.eye(got.shape[1]), atol=1e-8)
    assert np.linalg.norm(best @ got, axis=1).min() > 0.99


def test_latent_directions_come_from_every_piece_of_a_large_corpus(spark):
    subjects = [WORDS[k * 40:k * 40 + 40] for k in range(6)]
    pieces = [word_ids(WordHashes(), [draw.choice(subjects[k % 6]) for _ in range(32)]) for k in range(60)]
    rows = spark.createDataFrame([(bytearray(i.tobytes()),) for i in pieces], "words binary")
    small, large = (latent_directions(rows, np.ones(TERMS), n) for n in (60, 10**9))
    assert np.linalg.norm(small[:, -6:].T @ large, axis=1).min() > 0.999


def test_empty_tables(spark):
    documents, items = spark.createDataFrame(DOCUMENTS, SCHEMA), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert contaminated(documents, items.limit(0)).count() == 0
    assert contaminated(documents.limit(0), items).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_common_words_equals_the_table_method(seed):
    pick = random.Random(seed)
    a, b = ([pick.choice("abcd") for _ in range(n)] for n in (30, 12))
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    assert common_words(a, b) == best[-1][-1] / len(b)


def test_a_basis_spans_dependent_columns():
    columns = np.random.default_rng(2).standard_normal((9000, 5)).astype("f4")
    columns[:, 3] = columns[:, 1]
    basis, places = orthonormal(columns)
    assert basis.shape == (9000, 4)
    assert np.allclose(basis.T @ basis, np.eye(4), atol=1e-4) and np.allclose(basis @ places, columns, atol=1e-4)


@pytest.mark.parametrize("text", [None, "", "Ça, là: ÀÉ_ß x²½\xa0µm\x85 9!", "".join(map(chr, range(256))), "naïve λόγος ไทย", "a\ud800b"])
def test_words_in_bytes_have_the_hashes_of_words(text):
    assert WordHashes().of(words_to_hash(text)).tolist() == WordHashes().of(words(text)).tolist()
