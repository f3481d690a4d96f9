"""Shared prompts and learned stretches. The conversations are made up for the test."""

from wahlstrom.llm.preference_format import conversation_turns, format_preferences

SCHEMA = "pair long, prompt string, chosen array<struct<role: string, text: string>>, rejected array<struct<role: string, text: string>>"
HELLO, ANSWER, OTHER = ("user", "Hello é"), ("assistant", "Good day"), ("assistant", "What")


def _format(spark, chosen, rejected):
    return format_preferences(spark.createDataFrame([(1, "p", chosen, rejected)], SCHEMA)).first()


def test_common_turns_are_rendered_once(spark):
    row = _format(spark, [HELLO, ANSWER, HELLO, ANSWER], [HELLO, ANSWER, HELLO, OTHER, HELLO])
    assert row.n_common == 3
    assert row.prompt == "<|user|>\nHello é<|end|>\n<|assistant|>\nGood day<|end|>\n<|user|>\nHello é<|end|>\n"
    assert row.chosen_text == "<|assistant|>\nGood day<|end|>\n"
    assert [row.rejected_text[s.begin : s.end] for s in row.rejected_learned] == ["What<|end|>\n"]
    assert [row.chosen_text[s.begin : s.end] for s in row.chosen_learned] == ["Good day<|end|>\n"]


def test_odd_pairs(spark):
    assert _format(spark, None, None).n_common == 0
    assert _format(spark, [], [ANSWER]).prompt == ""
    same = _format(spark, [HELLO, ANSWER], [HELLO, ANSWER])
    assert (same.n_common, same.chosen_text, same.rejected_text, same.chosen_learned) == (2, "", "", [])
    begins = _format(spark, [HELLO], [HELLO, ANSWER])
    assert (begins.chosen_text, len(begins.rejected_learned)) == ("", 1)
    empty = _format(spark, [(None, None)], [(None, "x" * 100_000)])
    assert (empty.n_common, empty.chosen_text) == (0, "<||>\n<|end|>\n")
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "user", None), (1, 1, None, "b"), (1, 1, None, "b"), (2, None, "user", "x")]
    found = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.id: [(t.role, t.text) for t in r.turns] for r in found.collect()} == {1: [("user", ""), ("", "b"), ("user", "c")], 2: [("user", "x")]}
