"""Preference formatting on conversations made up for the test."""

from waybill.llm.preference_format import format_preferences

SCHEMA = "pair_id long, side string, turn int, role string, text string, prompt string"


def rows(pair_id, side, *turns):
    return [(pair_id, side, i, role, text, "ignored") for i, (role, text) in enumerate(turns)]


ASK, GOOD, BAD, MORE = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No <|end|>"), ("user", None)


def one(turn):
    role, text = turn
    return f"<|{role or 'unknown'}|>\n{(text or '').replace('<|', '< |')}<|end|>\n"


def test_common_turns_are_the_prompt(spark):
    data = (rows(1, "chosen", ASK, GOOD) + rows(1, "rejected", ASK, BAD)
            + rows(2, "chosen", ASK, GOOD, MORE, GOOD) + rows(2, "rejected", ASK, GOOD, MORE, BAD, MORE)
            + rows(3, "chosen", ASK, GOOD) + rows(3, "rejected", ASK, GOOD)
            + rows(4, "chosen", ASK, GOOD) + rows(4, "rejected", ASK)
            + rows(5, "chosen", ASK, GOOD) + rows(6, "chosen", (None, None)) + rows(6, "rejected", (None, None), GOOD)
            + rows(None, "chosen", ASK) + rows(7, "other", ASK))
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(data, SCHEMA)).collect()}
    expected = {1: ([ASK], [GOOD], [BAD]), 2: ([ASK, GOOD, MORE], [GOOD], [BAD, MORE]), 3: ([ASK, GOOD], [], []),
                4: ([ASK], [GOOD], []), 5: ([], [ASK, GOOD], []), 6: ([(None, None)], [], [GOOD])}
    assert got.keys() == expected.keys()
    for pair_id, (prompt, chosen, rejected) in expected.items():
        r = got[pair_id]
        assert r.prompt_turns == len(prompt) and r.prompt == "".join(map(one, prompt))
        for text, spans, turns in ((r.chosen, r.chosen_spans, chosen), (r.rejected, r.rejected_spans, rejected)):
            assert text == "".join(map(one, turns))
            assert [text[s.start:s.end] for s in spans] == [
                one(t).split("|>\n", 1)[1] for t in turns if t[0] == "assistant"]


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
