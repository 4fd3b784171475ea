"""Change feeds between two loads: each kind of change, and the laws of a feed."""

from waybill.plans.change_feed import apply_changes, change_feed

SCHEMA = "id string, name string, amount int"
OLD = [("a", "x", 1), ("b", None, 2), ("c", "x", 3), ("d", None, None), ("e", "Case", 5), ("f", "gone", 6)]
NEW = [("a", "x", 1), ("b", "", 2), ("c", "x", None), ("d", None, None), ("e", "case", 5), ("g", None, None)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_rows_that_differ_are_in_the_feed(spark):
    old, new = (spark.createDataFrame(r, SCHEMA) for r in (OLD, NEW))
    assert rows(change_feed(old, new, "id")) == [
        ("b", "changed", "", 2), ("c", "changed", "x", None), ("e", "changed", "case", 5),
        ("f", "deleted", "gone", 6), ("g", "inserted", None, None)]
    swapped = {(r[0], r[1]) for r in rows(change_feed(new, old, "id"))}
    assert swapped == {("b", "changed"), ("c", "changed"), ("e", "changed"), ("f", "inserted"), ("g", "deleted")}


def test_applying_the_feed_gives_the_new_load(spark):
    old, new = (spark.createDataFrame(r, SCHEMA) for r in (OLD, NEW))
    feed = change_feed(old, new, "id")
    once = apply_changes(old, feed, "id")
    assert rows(once) == rows(new) == rows(apply_changes(once, feed, "id"))
    assert change_feed(new, new, "id").count() == 0
    assert rows(apply_changes(old.limit(0), change_feed(old.limit(0), new, "id"), "id")) == rows(new)
