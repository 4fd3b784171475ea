"""Formatting pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("unknown")), F.lit(CLOSE))


def _body(turn: Column) -> Column:
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit(OPEN), F.lit("< |")), F.lit(END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _trained(turns: Column) -> Column:
    """Spans of the rendered turns, in characters, that an assistant wrote."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn))
        end = begin + F.length(_body(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render each pair's common turns once as the prompt, and both continuations.

    ``turns`` has one row per turn: ``pair_id``, ``side`` (``chosen`` or
    ``rejected``), ``turn``, ``role`` and ``text``; other columns are
    ignored.  The prompt is the longest run of leading turns with the same
    role and text on both sides.  What follows on each side is its
    completion, with the spans of characters to train on: what the assistant
    wrote, and the end mark.  A null text is empty, a null role ``unknown``,
    and the markup's opening ``<|`` is written ``< |`` inside a text.

    Turns are sorted by number, repeated numbers by role and text.  A side
    that ends with the prompt, or is missing, has an empty completion.  Rows without a pair id
    or with another side belong to no pair.  Returns one row per pair.
    """
    turn = F.struct("turn", "role", "text")
    side = lambda name: F.sort_array(F.collect_list(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where("pair_id IS NOT NULL AND side IN ('chosen', 'rejected')").groupBy("pair_id").agg(
        side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, F.lit(False)).cast("int")
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, F.least(differs - 1, shorter)).otherwise(shorter))
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.size(name))
    return pairs.select(
        "pair_id", "prompt_turns", _rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _rendered(rest("chosen")).alias("chosen"), _trained(rest("chosen")).alias("chosen_spans"),
        _rendered(rest("rejected")).alias("rejected"), _trained(rest("rejected")).alias("rejected_spans"))
