"""Secrets by their rules and by learnt formats. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
import string

import pytest

from gridcost.llm.credentials import FormatScorer, find_secrets

SCHEMA = "doc_id long, text string, secrets string, value int"


def written(text: str | None) -> list[tuple]:
    """What the rules find, straight from their definition."""
    text, out = text or "", []
    name = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, group, least) in enumerate(
        [("assign", f"(?ai){name}", 2, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    ):
        for m in re.finditer(pattern, text):
            if len(m[group]) >= least:
                out.append((m.start(), order, kind, m.end(), m[group]))
    return [(kind, a, b, v) for a, _, kind, b, v in sorted(out)]


@pytest.fixture(scope="module")
def pick():
    rng = random.Random(4)
    return lambda letters, n: "".join(rng.choices(letters, k=n))


def test_rules_on_odd_texts(spark, pick):
    texts = [
        None, "", "password", "password: short", "PassWord = 'hunter22x' é", "é api_key=abc.def-123 apikey:\"A1b2C3d4e5\"",
        "ſecret=abcdefghij toKen=abcdefghij", "token  \t= abcdefghi", "secret=token=abcdefgh", "AKIA" + "Z9" * 6,
        "AKIA" + "Z9" * 5, "xAKIAAKIA" + "Q" * 16, "0" * 32, "g" + "ab" * 15 + "a", "token=" + "f" * 40 + "\n" + "e" * 33,
        "😀 secret: " + "k" * 9, "x" * 300_000 + " passwd='" + "9" * 70_000 + "'",
    ]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(1, "password=abcdefgh", "", 0)] * 2
    found = find_secrets(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()
    got = sorted((r.doc, [tuple(s) for s in r.secrets]) for r in found)
    assert got == sorted((i, written(t)) for i, t, *_ in rows)
    assert find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_formats_learnt_from_named_secrets_find_those_without_a_name(spark, pick):
    alphabet, syllables = string.ascii_letters + string.digits, ["tion", "Ver", "sea", "ing", "under", "-", "/"]
    mark = lambda: "zq_" + pick(alphabet, 30)
    named = [f"the token = '{mark()}' was here" for _ in range(200)]
    bare = [f"see {mark()} there" for _ in range(100)]
    other = [f"the {pick(syllables, 6)} {pick(string.digits, 16)} here" for _ in range(300)]
    rows = [(i, t, None, None) for i, t in enumerate(named + bare + other)]
    found = {r.doc: [s.kind for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i] == ["assign"] for i in range(200))
    assert sum(found[i] == ["format"] for i in range(200, 300)) >= 90
    assert sum(bool(found[i]) for i in range(300, 600)) <= 6


def test_held_out_accuracy_of_automata(pick):
    kinds = {
        "hex": lambda: pick("0123456789abcdef", 40),
        "upper": lambda: "QX" + pick(string.ascii_uppercase + string.digits, 18),
        "mixed": lambda: "zq_" + pick(string.ascii_letters + string.digits, 30),
    }
    others = [lambda: pick(string.digits, 16), lambda: pick(["rie", "reed", "tion", "the", "sea", "_", "-"], 7)]
    scorer = FormatScorer({k: [f() for _ in range(300)] for k, f in kinds.items()}, [f() for f in others for _ in range(150)])
    for f in kinds.values():
        assert sum(scorer.score(f()) > 0 for _ in range(200)) >= 185
    for f in others:
        assert sum(scorer.score(f()) > 0 for _ in range(200)) <= 6
