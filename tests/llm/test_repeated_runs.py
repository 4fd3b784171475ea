"""Line and sentence deduplication against a direct count over small corpora."""

import random

import pytest

from waybill.llm.line_windows import line_windows, remove_repeated_lines
from waybill.llm.sentence_spans import remove_repeated_sentences, sentence_spans


def direct(texts, split):
    """Cut later occurrences out of texts, read one after another."""
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append((None, 0))
            continue
        parts, runs = split(text)
        gone = set()
        for start, end, value in runs:
            if value in seen:
                gone.update(range(start, end))
            seen.add(value)
        out.append(("".join(p for k, p in enumerate(parts) if k not in gone), len(gone)))
    return out


def corpus(seed):
    """Made-up texts from few sentences, so that runs repeat within and across them."""
    draw = random.Random(seed)
    sentences = [" ".join(draw.choice("red blue old new cat dog sun sea".split()) for _ in range(draw.randint(1, 9)))
                 + draw.choice([".", "!", ".\n", "\n", "?\n\n"]) for _ in range(12)]
    return [" ".join(draw.choice(sentences) for _ in range(draw.randint(0, 14))) for _ in range(60)] + [
        None, "", "one line", "\n\n\n\n", "no end", sentences[0] * 30, sentences[0] * 30]


@pytest.mark.parametrize("remove, split, count", [
    (remove_repeated_lines, line_windows, "removed_lines"),
    (remove_repeated_sentences, sentence_spans, "removed_sentences")])
def test_equals_a_direct_count(spark, remove, split, count):
    texts = corpus(7)
    documents = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)],
                                      f"doc_id long, text string, {count} string").coalesce(1)
    got = remove(documents)
    assert got.columns == ["doc_id", "text", count]
    expected = direct(texts, split)
    assert sorted(map(str, ((r.text, r[count]) for r in got.collect()))) == sorted(map(str, expected))
    assert sum(n for _, n in expected) > 0
    assert remove(documents.limit(0)).count() == 0


def test_parts_join_to_the_text():
    for text in filter(None, corpus(3)):
        assert "".join(line_windows(text)[0]) == text == "".join(sentence_spans(text)[0])


@pytest.mark.parametrize("passage", [  # made-up passages, each inside a paragraph
    "今天的天气非常好，我们一起去公园散步。孩子们在草地上玩得很高兴！",
    "今日はとても天気がいいので公園へ行きました。子供たちは楽しく遊んでいます。",
    "आज मौसम बहुत अच्छा है और हम बाग में जा रहे हैं। बच्चे घास पर खेल रहे हैं।",
    "วันนี้อากาศดีมากเราจึงไปเดินเล่นที่สวนสาธารณะ เด็กๆเล่นกันอย่างสนุกสนานบนสนามหญ้า "])
def test_passages_in_other_scripts_are_found(spark, passage):
    one, two, three, four = (passage[0] * n + passage[-1] for n in range(1, 5))
    texts = [one + passage + two, three + passage + four]
    assert all("".join(sentence_spans(t)[0]) == t for t in texts)
    rows = remove_repeated_sentences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    assert {r.doc_id: r.text for r in rows.collect()} == {0: texts[0], 1: three + four}


def test_overlapping_windows_are_merged(spark):
    text = "\n".join(["a", "b", "c", "d"])  # both windows of the second text occurred in the first
    rows = remove_repeated_lines(spark.createDataFrame([(1, text), (2, "x\n" + text + "\ny")], "doc_id long, text string")
                                 .coalesce(1)).collect()
    assert {r.doc_id: r.text for r in rows} == {1: text, 2: "x\ny"}
