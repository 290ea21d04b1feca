"""Hard negatives against scoring every pair of an anchor and a row."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from gridcost.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string, search int"


def every_pair(rows: list[tuple], scale: int = 256) -> list[tuple]:
    good = [
        (i, label, [math.floor(scale * x) for x in v])
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, label, u in (r for r in good if r[0] % 5 == 0):
        scored = sorted((-sum(x * y for x, y in zip(u, v, strict=False)), i, other) for i, other, v in good if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fit = [(n, -t) for t, n, other in scored if other != label and -50 * s <= -100 * t <= -95 * s]
            out += [(a, p, rank + 1, n, -s, t) for rank, (n, t) in enumerate(fit[:3])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented vectors around a few directions, many of them equal, and odd ones."""
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(5)]
    near = lambda c: [round((x + rng.gauss(0, 0.2)) * 64) / 64 for x in c]
    out = [(i, near(centres[i % 5]), (i % 5 + (i % 7 == 0)) % 5) for i in range(500)]
    out += [(1000 + i, [0.5] * 6, i % 2) for i in range(60)]
    odd = [None, [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [0.0] * 6, [], [0.25, 0.5], [0.5] * 8]
    return out + [(2000 + 5 * i, v, 1) for i, v in enumerate(odd)] + [(None, [0.5] * 6, 1), (3000, [0.5] * 6, None)]


def test_negatives_equal_those_of_all_pairs(spark, rows, monkeypatch):
    # Small clusters and steps, so that searches end within a list.
    monkeypatch.setattr(H, "CLUSTER_ANCHORS", 8)
    monkeypatch.setattr(H, "MOST_ANCHORS", 10)
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    want = every_pair(rows)
    assert len(want) > 500
    for blocks in (10_000, 40):
        found = H.hard_negatives(table.repartition(3), F.col("vec_id") % 5 == 0, block_anchors=blocks)
        assert sorted(map(tuple, found.collect())) == want


def test_long_walks_stop_early_and_huge_components_stay_exact(spark):
    small = [(i, [1.0, i / 4096], i % 2) for i in range(40)]
    huge = [(i, [float(2**20) + i, float(i)], i % 2) for i in range(40)]
    for rows in (small, huge):
        table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA.replace("float", "double"))
        found = H.hard_negatives(table, F.col("vec_id") % 5 == 0, scale=2**8)
        assert sorted(map(tuple, found.collect())) == every_pair(rows)


def test_empty_table_and_no_anchor(spark, rows):
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows[:9]], SCHEMA)
    for some, anchor in ((table.limit(0), F.lit(True)), (table, F.lit(False)), (table.limit(1), F.lit(True))):
        found = H.hard_negatives(some, anchor)
        assert found.columns[0] == "anchor_id" and not found.count()
