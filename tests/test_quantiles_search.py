"""Queries without a SQL definition: quantiles within their rank error, local search at a
local optimum (no single one-kVA move is cheaper, checked by pricing every neighbour)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gridcost.operators import pricing as PR
from gridcost.operators import scenarios as S
from gridcost.plans import contracts as PK
from gridcost.plans import curves as PC
from gridcost.plans import quality as PQ


def test_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r["meter_id"]: r for r in PQ.approx_power_quantiles(spark, folder).collect()}
    values = {}
    for r in PC.active_power_readings(spark, folder).collect():
        values.setdefault(r["meter_id"], []).append(r["watts"])
    assert set(got) == set(values)
    for m, ws in values.items():
        ws.sort()
        n = len(ws)
        assert got[m]["readings"] == n
        for q, col in ((0.5, "p50_w"), (0.95, "p95_w"), (0.99, "p99_w")):
            ok = [ws[k - 1] for k in range(1, n + 1) if abs(k - q * n) <= 0.01 * n + 1]
            assert got[m][col] in ok, (m, q)


def test_local_search_ends_at_a_local_optimum(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    result = PK.local_search_powers(spark, folder).collect()
    state, contracts, rates, _ = PK.scenario_inputs(spark, folder)
    assert result
    base = S.with_current(state, contracts).select("meter_id", *S.ENERGY_COLS, *[f"hist_{b}" for b in ("hph", "hch", "hpb", "hcb")])
    for r in result:
        p = [r["p_hph"], r["p_hch"], r["p_hpb"], r["p_hcb"]]
        assert 36 <= p[0] <= p[1] <= p[2] <= p[3] and r["total_eur"] <= r["start_total_eur"] + 1e-9
        moves = [p]
        for i in range(4):
            for d in (-1, 1):
                q = list(p)
                q[i] += d
                if q[0] >= 36 and q[0] <= q[1] <= q[2] <= q[3]:
                    moves.append(q)
        rows = spark.createDataFrame(
            [(r["meter_id"], r["tariff"], k, *q) for k, q in enumerate(moves)],
            "meter_id string, tariff string, k int, p_hph int, p_hch int, p_hpb int, p_hcb int",
        )
        usage = rows.join(base, "meter_id").select(
            "meter_id", F.lit("move").alias("origin"), "tariff", F.col("p_hcb").alias("power_kva"), *S.P_COLS,
            F.lit(None).cast("int").alias("iteration"), F.lit(False).alias("is_current"), F.col("k").alias("rank"),
            *S.ENERGY_COLS, *S.overrun_columns(),
        )
        costs = {x["rank"]: x["total_eur"] for x in PR.price(usage, rates).collect()}
        assert abs(costs[0] - r["total_eur"]) < 1e-6
        assert min(costs.values()) >= costs[0] - 1e-9
