"""Exact deduplication against grouping whole normalised texts."""

import hashlib
import re

from waybill.llm.chunk_recipes import LONGEST, cut_points, drop_exact_duplicates, exact_duplicates, normalise

LONG = " ".join(f"word{i * i % 9973}" for i in range(40_000))  # made up for the test, about 350 kB

ROWS = [  # made-up texts: copies by white space, an empty and a null text, repeated and null ids
    (5, "a  b\tc", "x"), (3, "a b c", "y"), (9, "a b c ", "y"), (4, None, "x"), (2, "", None),
    (7, " ", "x"), (7, "\n\n", "x"), (None, "a b c", "z"), (8, "a b c", "z"),
    (20, LONG, "x"), (21, LONG.replace(" ", "  "), "x"), (22, LONG + "!", "x"), (22, LONG + "!", "x"),
]
SCHEMA = "doc_id long, text string, kept string"  # the third name is also one of the result's


def reference(rows):
    groups = {}
    for doc_id, text, _ in rows:
        clean = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(hashlib.sha256(clean.encode()).hexdigest(), []).append(doc_id)
    return sorted((str(d), str(min(i for i in ids if i is not None)), len(ids), digest)
                  for digest, ids in groups.items() for d in ids)


def test_groups_equal_normalised_texts(spark):
    got = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == reference(ROWS)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_kept_rows_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 7, 8, 9, 20, 22]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chunks_join_to_the_text_and_recur_after_an_insertion():
    data = normalise(LONG)
    ends = cut_points(data)
    assert ends[-1] == len(data) and ends == sorted(set(ends))
    assert max(b - a for a, b in zip([0, *ends], ends)) <= LONGEST
    shifted = cut_points(b"inserted " + data)
    assert len({len(data) - e for e in ends} & {len(data) + 9 - e for e in shifted}) > len(ends) // 2


def test_white_space_rule():
    for text in ["", " ", "a", " a", "a ", "\t a\x0b\x0c b\r\n", "\x1c a", "\u2003a"]:
        assert normalise(text).decode() == re.sub(r"[\x20\x09-\x0D]+", " ", text)
