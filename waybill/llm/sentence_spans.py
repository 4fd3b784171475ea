"""Substring deduplication by sliding spans of consecutive sentences."""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame

from waybill.llm.repeated_runs import remove_repeated_runs

END = ".!?。！？｡．؟۔।॥።፧။།។"
SENTENCE = re.compile(rf"[^{END}\n]*(?:[{END}]+|\n|$)\s*")
# Thai and Lao end a sentence with a space and write none between words.
SPACE_ENDS = re.compile(r"[\u0e00-\u0eff]")
SPACED_SENTENCE = re.compile(rf"(?:[^{END}\s]|(?<![\u0e00-\u0eff])[^\S\n])*(?:[{END}]+|\s|$)\s*")
# Letters of scripts without spaces between words: Chinese and Japanese; Thai, Lao, Tibetan, Burmese and Khmer.
IDEOGRAPH = re.compile(r"[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
UNSPACED = re.compile(r"[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff]")
SENTENCES, WORDS = 2, 12


def length_in_words(sentence: str) -> int:
    """Parts between white space or, where words have none between them, a word for two ideographs or five letters."""
    letters = len(IDEOGRAPH.findall(sentence)) // 2 + len(UNSPACED.findall(sentence)) // 5
    return max(len(sentence.split()), letters)


def sentence_spans(text: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The sentences of a text and, from each on, the shortest span worth comparing.

    A span has at least two sentences and twelve words, so that short
    phrases which anyone may write twice are not taken for copies.  Case and
    white space do not count.  See :func:`length_in_words` for scripts without spaces.
    """
    sentences = (SPACED_SENTENCE if SPACE_ENDS.search(text) else SENTENCE).findall(text)
    plain = [s.lower().split() for s in sentences]
    unspaced = IDEOGRAPH.search(text) or UNSPACED.search(text)
    sizes = [length_in_words(s) for s in sentences] if unspaced else [len(words) for words in plain]
    spans, end, size = [], 0, 0
    for start in range(len(plain)):
        while end < len(plain) and (end - start < SENTENCES or size < WORDS):
            size += sizes[end]
            end += 1
        if end - start < SENTENCES or size < WORDS:
            break
        joined = " ".join([" ".join(s) for s in plain[start:end]])
        spans.append((start, end, xxhash.xxh3_64_intdigest(joined.encode("utf-8", "surrogatepass"))))
        size -= sizes[start]
    return sentences, spans


def remove_repeated_sentences(documents: DataFrame) -> DataFrame:
    """Remove sentences that lie in a span of sentences which occurred before.

    Spans are compared over all documents; the first occurrence stays (see
    :func:`~waybill.llm.repeated_runs.remove_repeated_runs`) and the
    sentences of all later ones go.  Texts too short for a span stay as they are, and so do null ones; a
    later copy of a whole text becomes empty.

    ``documents`` needs ``text``.  Returns all rows and columns, and
    ``removed_sentences``; a column of that name is replaced.
    """
    return remove_repeated_runs(documents, sentence_spans, "removed_sentences")
