"""Both ways of packing: every id once, in order, with little padding."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from waybill.llm.best_fit_packing import best_fit_decreasing, matrices, packed_matrices, write_matrices
from waybill.llm.histogram_packing import combinations, pack_documents, plan_windows
from waybill.llm.text import vocabulary_path

ROWS = [  # made-up texts, among them one far longer than a window and some that tokenizers treat in special ways
    (1, "Don't stop. L'été, CAFÉ! é ΣΑΣ, İ, 12.5%% <|endoftext|>", "x"), (2, None, "x"), (3, "", "x"),
    (7, "<|startoftext|>É<|endoftext|><|endoftext|> x<|ENDOFTEXT|>", "x"), (None, "no id", None), (4, "same row", "y"), (4, "same row", "y"),
    (5, " ".join(f"w{i * 7919 % 1000}x" for i in range(3000)), "y"), (6, "tab\tand\xa0space   end", "z"),
    *((100 + i, "one two three " * (i % 40), "z") for i in range(200)),
]
SCHEMA = "doc_id long, text string, length string"


def expected_ids(rows, special):
    plain = Tokenizer.from_file(vocabulary_path())
    plain.encode_special_tokens = not special
    return [(d, plain.encode(t or "", add_special_tokens=False).ids + [1]) for d, t, _ in rows]


def test_histogram_packing_places_every_id_once(spark):
    window = 128
    got = pack_documents(spark.createDataFrame(ROWS, SCHEMA), window=window).collect()
    whole = defaultdict(list)
    for doc_id, ids in expected_ids(ROWS, special=True):
        for start in range(0, len(ids), window):
            piece = np.array(ids[start:start + window], "<u4")
            whole[(doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))].append(1)
    assert sorted(map(str, ((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got))) == sorted(
        str(k) for k, v in whole.items() for _ in v)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
    assert sum(r.length for r in got) > 0.97 * window * len(sequences)


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_each_length_as_often_as_it_occurs(seed):
    draw = random.Random(seed)
    window = 256
    histogram = {draw.randint(1, window): draw.randint(1, 60) for _ in range(120)}
    used = defaultdict(int)
    plan = plan_windows(histogram, window)
    for pattern, times in plan:
        assert sum(pattern) <= window
        for length in pattern:
            used[length] += times
    assert used == histogram
    greedy = best_fit_decreasing([n for n, k in histogram.items() for _ in range(k)], window)
    assert sum(times for _, times in plan) <= 1.05 * len(greedy) + 1


def test_combinations_fill_the_window():
    found = combinations(np.array([10, 30, 60, 70]), 100, slack=0)
    assert (70, 30) in found and (10,) * 10 in found and all(sum(c) == 100 for c in found)


def test_no_pieces():
    assert plan_windows({}, 8) == []


def test_best_fit_equals_a_linear_search():
    draw = random.Random(1)
    lengths = [draw.randint(1, 64) for _ in range(500)]
    spaces = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, space in enumerate(spaces) if space >= n]
        if fits:
            spaces[min(fits, key=lambda i: spaces[i])] -= n
        else:
            spaces.append(64 - n)
    got = best_fit_decreasing(lengths, 64)
    assert sorted(i for s in got for i in s) == list(range(500))
    assert sorted(64 - sum(lengths[i] for i in s) for s in got) == sorted(spaces)


def test_matrices_hold_every_document(spark, tmp_path):
    write_matrices(packed_matrices(spark.createDataFrame(ROWS, SCHEMA), window=128, held=2000), f"{tmp_path}/packed")
    rows = spark.read.parquet(f"{tmp_path}/packed").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    ids, positions = matrices(rows)
    parts = []
    for r, row, places in zip(rows, ids, positions):
        ends = r.cumulative_lengths
        assert ends[0] == 0 and ends[-1] == r.tokens and not row[r.tokens:].any()
        assert r.position_resets == ends[:-1] and not places[r.position_resets].any()
        for a, b, doc_id, start in zip(ends, ends[1:], r.doc_ids, r.doc_starts):
            assert places[a:b].tolist() == list(range(b - a))
            parts.append((str(doc_id), start, row[a:b].tolist()))
    expected = [(str(d), k, ids[k:k + 128]) for d, ids in expected_ids(ROWS, special=False) for k in range(0, len(ids), 128)]
    assert sorted(parts) == sorted(expected)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert pack_documents(nothing).count() == 0 and packed_matrices(nothing).count() == 0
