"""Language identification: exact code lengths, held-out accuracy and odd rows."""

import random
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from waybill.llm.byte_context_language import (ORDER, SEGMENT, START, drop_unknown_language, freeze, learn,
                                               ngram_codes, predict_languages, text_bytes)


def model_of(texts):
    parts = []
    for language, text in enumerate(texts):
        for _, codes in ngram_codes(START + text):
            ngrams, uses = np.unique(codes, return_counts=True)
            parts.append((np.full(len(ngrams), language), ngrams, uses))
    return freeze(["a", "b"], *map(np.concatenate, zip(*parts)))


def plain_code_length(learned: bytes, text: bytes) -> float:
    """The same code length counted directly, byte by byte."""
    learned, text, bits = START + learned, START + text, 0.0
    for i in range(len(START), len(text)):
        for size in range(ORDER - 1, -1, -1):
            context, after = text[i - size:i], {}
            for k in range(len(START), len(learned)):
                if learned[k - size:k] == context:
                    after[learned[k]] = after.get(learned[k], 0) + 1
            total = sum(after.values()) + len(after)
            if text[i] in after:
                bits -= log2(after[text[i]] / total)
                break
            if after:
                bits -= log2(len(after) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_direct_count():
    learned = [b"the rain in the lane is thin", b"der regen in der gasse ist dicht"]
    texts = [b"the thin rain", b"x", b"in der gasse", b"", b"zzz the"]
    got = model_of(learned).code_lengths(texts)
    expected = [[plain_code_length(one, text) for one in learned] for text in texts]
    assert np.allclose(got, expected, atol=1e-3)


def test_long_text_is_scored_whole():
    model = model_of([b"the rain in the lane is thin", b"der regen in der gasse ist dicht"])
    text = b"in the rain " * (SEGMENT // 8)
    parts = model.byte_costs(START + text).sum(axis=0, dtype=float)
    assert np.allclose(model.code_lengths([b"", text, b"x"])[1], parts, rtol=1e-4)


def test_held_out_accuracy(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    found = predict_languages(documents).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


ROWS = [  # made-up texts
    (1, "the rain in the lane is thin and the wind is in the rain", "en", 0.1),
    (4, "der regen in der gasse ist dicht und der wind ist kalt", "de", 0.2),
    (None, "the wind in the lane", None, None), (6, None, "en", 0.3), (7, "12 34 !!", "en", 0.3),
    (8, "", None, None), (9, "der wind", "de", None), (9, "der wind", "de", None),
]
SCHEMA = "doc_id long, text string, lang string, score double"


def test_odd_rows(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    got = predict_languages(documents).collect()
    assert len(got) == len(ROWS)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {6, 7, 8}
    assert all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out is False for r in got if r.doc_id is None)
    kept = drop_unknown_language(documents)
    assert kept.columns == documents.columns and kept.count() == len(ROWS) - 3


def test_empty_table_and_no_labels(spark):
    assert predict_languages(spark.createDataFrame([], SCHEMA)).count() == 0
    unlabelled = spark.createDataFrame([(1, "some words", None, None)], SCHEMA)
    assert learn(unlabelled) is None
    assert [r.lang_pred for r in predict_languages(unlabelled).collect()] == ["und"]


def test_texts_stay_when_no_language_is_labelled(spark):
    unlabelled = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(["some words", "слова", "12 !", None])],
                                       SCHEMA)
    assert sorted(r.doc_id for r in drop_unknown_language(unlabelled).collect()) == [0, 1]


def test_texts_in_unlabelled_languages_stay_at_any_size(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    other = ["Зимой в деревне тихо, и снег лежит до самого марта.", "山の上に小さな家があり、朝は霧が深い。",
             "Το πρωί ο δρόμος ήταν άδειος και έκανε κρύο.", "Talvella järvi jäätyy ja lapset luistelevat koulun jälkeen.",
             "xqj wvkz pqx", "½", "² 10", None]  # made up for the test
    added = spark.createDataFrame([(-k, t, None) for k, t in enumerate(other, 1)], documents.schema)
    labelled = {r[0] for r in documents.select("lang").distinct().collect()} - {None}
    for corpus in (documents, documents.limit(50)):
        kept = {r[0] for r in drop_unknown_language(corpus.unionByName(added)).select("doc_id").collect()}
        assert {d for d in kept if d < 0} == {-1, -2, -3, -4, -5}
        found = {r.doc_id: r.lang_pred for r in predict_languages(corpus.unionByName(added)).collect() if r.doc_id < 0}
        assert all((found[-k] in labelled) == (k <= 5) for k in range(1, 9)) and found[-6] == "und"
    clean = documents.where(F.col("text").rlike(r"\p{L}")).count()
    assert drop_unknown_language(documents).count() == clean > 0


def test_every_language_fills_its_share(spark):
    draw = random.Random(4)
    text = lambda letters, n: " ".join("".join(draw.choices(letters, k=5)) for _ in range(n // 6))  # made up
    copied = text("mnop", 30_000)
    rows = [("long", text("abcd", 400_000)), ("other", text("efgh", 50_000))] + [("copies", copied)] * 40 + [
        ("copies", text("qrst", 3_000)) for _ in range(10)]
    model = learn(spark.createDataFrame(rows, "lang string, text string"), 60_000)
    assert model.languages == ["copies", "long", "other"]
    assert 50_000 + 60_000 + 30_000 < model.learned < 50_000 + 60_000 + 90_000
    assert [model.code_lengths([t.encode()]).argmin() for t in ("qrst tsrq", "abcd dcba", "efgh hgfe")] == [0, 1, 2]


def test_text_bytes():
    assert text_bytes(" Ab\n\tC ") == b"ab c" and text_bytes(None) == b""


def test_learning_gathers_only_numbers(spark, monkeypatch):
    """A pandas table of all n-grams with their languages takes several times the memory of the model."""
    rows = spark.createDataFrame([("en", "the cat and the dog"), ("de", "der Hund und die Katze")], "lang string, text string")
    monkeypatch.setattr(type(rows), "toPandas", lambda self: pytest.fail("gathered as a pandas table"))
    assert learn(rows).languages == ["de", "en"]
