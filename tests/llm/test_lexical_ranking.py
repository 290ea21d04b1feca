"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from gridcost.llm import lexical_ranking
from gridcost.llm.lexical_ranking import rank_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def every_score(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc, c in held:
            m = 25 + (75 * c.total() * n_docs) // n_terms
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts over few words, with copies, odd rows and one long text."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "mé", "x7", "ZU") for b in ("na", "r", "sse", "v", "ß", "12")]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    some = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    out = [(i, some(rng.choice([1, 3, 10, 60]))) for i in range(400)]
    out += [(1000 + i, out[5][1]) for i in range(30)]
    return out + [(2000, None), (2001, ""), (2002, "-- !"), (2003, some(30_000)), (None, some(5))]


@pytest.mark.parametrize("k", [1, 10])
def test_best_documents_equal_those_of_full_scoring(spark, texts, k, monkeypatch):
    # Short reads and small lists, so that searches go on over several of both.
    monkeypatch.setattr(lexical_ranking, "FIRST_READ", 4)
    monkeypatch.setattr(lexical_ranking, "LIST_PLACES", 500)
    queries = [(i, t) for i, (_, t) in enumerate(texts[:20])] + [(90, "KANA kana, lor!"), (91, "nowhere"), (92, None), (93, "")]
    docs = spark.createDataFrame([(d, t, "clash", 1) for d, t in texts], "doc_id long, text string, item string, rank int")
    asked = spark.createDataFrame([(*q, "clash") for q in queries], "item_id long, text string, doc string")
    want = every_score(texts, queries, k)
    assert sorted(map(tuple, rank_documents(docs.repartition(3), asked, k).collect())) == want
    assert sorted(map(tuple, rank_documents(docs, asked, k, block_chars=2000).collect())) == want


def test_empty_tables_and_texts_under_one_query_id(spark):
    docs = spark.createDataFrame([(1, "red"), (2, "blue"), (2, "blue")], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "red"), ("q", "blue"), ("q", "red")], "item_id string, text string")
    both = every_score([(1, "red"), (2, "blue"), (2, "blue")], [("q", "blue red")], 10)
    assert sorted(map(tuple, rank_documents(docs, asked).collect())) == both
    for d, q in ((docs.limit(0), asked), (docs, asked.limit(0)), (docs.limit(0), asked.limit(0))):
        found = rank_documents(d, q)
        assert found.columns == ["item", "rank", "doc", "score"] and not found.count()
