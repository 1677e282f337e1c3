"""The composed transducers against the single ones in turn, and readings of made-up sentences."""

from __future__ import annotations

import random

import pytest

from shopfloor.llm import toxicity


def test_composition_reads_like_its_parts_in_turn():
    rng = random.Random(8)
    parts = (toxicity._SPEECH, toxicity._NEGATION, toxicity._AIM)
    for _ in range(3_000):
        symbols = rng.choices(toxicity.SYMBOLS, k=12)
        written = symbols
        for part in parts:
            state, read, written = "", written, []
            for symbol in read:
                state, out = part.step(state, symbol)
                written.append(out)
        state, composed = "", []
        for symbol in symbols:
            state, out = toxicity.GRAMMAR.step(state, symbol)
            composed.append(out)
        assert composed == written


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ('he said: "you zonk"', {"i reported": 1}),
        ("she wrote, you zonk", {"i reported": 1}),
        ("he said to me: you zonk, no more", {"i reported": 1}),
        ("she said so, you zonk", {"i aimed": 1}),
        ("they called him a zonk. You zonk!", {"i reported": 1, "i aimed": 1}),
        ("not a zonk, zonk", {"i negated": 1, "i plain": 1}),
        ("killing you", {"h aimed": 1}),
        ("I will never hurt you", {"h negated": 1}),
        ("beat the eggs", {"h plain": 1}),
        ("ich schlage dich; je frapperai toi", {"h aimed": 2}),
        ("", {}),
        (None, {}),
    ],
)
def test_readings(text, found):
    assert toxicity.readings(text, toxicity.Lexicon({"zonk"})) == found


def test_insults_are_words_with_varied_neighbours():
    """A rare word of a text with many copies stands beside the insult, but is none."""
    rng = random.Random(9)
    texts = [(0, " ".join(rng.choices("abcdefgh", k=20))) for _ in range(200)]
    texts += [(1, " ".join([*rng.choices("abcdefgh", k=9), "zonk", *rng.choices("abcdefgh", k=9)])) for _ in range(30)]
    texts += [(1, "a b quibbet c zonk d")] * 20
    assert toxicity.learn_insults(texts) == {"zonk"}
