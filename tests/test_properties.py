"""Properties on random small curves: histogram answers equal brute force, monotone overruns,
energies that add up, and results that do not depend on row order or partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcost.operators import profile as P
from gridcost.operators import readings as RD
from gridcost.operators import scenarios as S
from tests.tables import LOAD_CURVE_SCHEMA

START = dt.datetime(2024, 1, 1)

curves = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 24 * 365), st.integers(0, 80_000), st.sampled_from([5, 10, 30, 60])),
    min_size=1,
    max_size=60,
)


def _raw(spark, rows):
    data = [
        (f"0000000000000{m}", (START + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S"), "PA", str(w), f"PT{s}M",
         START)
        for m, h, w, s in rows
    ]
    return spark.createDataFrame(data, LOAD_CURVE_SCHEMA)


def _distinct(rows):
    seen = {}
    for m, h, w, s in rows:
        seen[(m, h, w, s)] = True
    return list(seen)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(curves, st.integers(0, 90))
def test_overrun_from_histogram_equals_brute_force(spark, rows, power):
    enriched = RD.enriched_readings(_raw(spark, rows), spark.createDataFrame([], "meter_id string, offpeak string"))
    state = P.meter_state(P.kva_histogram(enriched))
    got = {
        r["meter_id"]: r["m"]
        for r in state.select(
            "meter_id",
            sum((P.minutes_above(F.col(f"hist_{b}"), F.lit(power)) for b in ("hph", "hch", "hpb", "hcb")), F.lit(0)).alias("m"),
        ).collect()
    }
    want = {}
    for r in enriched.collect():
        want.setdefault(r["meter_id"], 0)
        if r["peak_va"] > power * 1000:
            want[r["meter_id"]] += r["step_min"]
    assert got == want


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(curves)
def test_band_overrun_never_rises_with_power_and_energy_adds_up(spark, rows):
    raw = _raw(spark, rows)
    contracts = spark.createDataFrame([], "meter_id string, tariff string, power_kva int, p_hph int, p_hch int, "
                                          "p_hpb int, p_hcb int, offpeak string")
    enriched = RD.enriched_readings(raw, contracts)
    state = P.meter_state(P.kva_histogram(enriched))
    usage = S.scenario_usage(state, contracts).where("origin = 'ladder' AND tariff = 'BTSUPCU'").collect()
    by_meter = {}
    for r in usage:
        by_meter.setdefault(r["meter_id"], []).append((r["iteration"], sum(r[c] for c in S.OVER_COLS)))
    for seq in by_meter.values():
        seq.sort()
        assert all(a[1] <= b[1] for a, b in zip(seq, seq[1:])), seq
    totals = {r["meter_id"]: r for r in P.band_totals(P.kva_histogram(enriched)).groupBy("meter_id").agg(
        F.sum("kwh").alias("kwh")).collect()}
    for m, r in totals.items():
        want = sum(w * s for mm, h, w, s in _distinct(rows) if f"0000000000000{mm}" == m) / 60000
        assert abs(r["kwh"] - want) < 1e-6


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(curves)
def test_row_order_and_partitioning_do_not_matter(spark, rows):
    contracts = spark.createDataFrame([], "meter_id string, offpeak string")
    a = P.meter_profile(P.meter_state(P.kva_histogram(RD.enriched_readings(_raw(spark, rows), contracts))))
    b = P.meter_profile(
        P.meter_state(P.kva_histogram(RD.enriched_readings(_raw(spark, list(reversed(rows))).repartition(7), contracts)))
    )
    assert sorted(a.collect()) == sorted(b.collect())
