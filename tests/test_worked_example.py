"""One meter worked by hand: default schedule, 30-minute steps, rates made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcost.operators import duration as D
from gridcost.operators import profile as P
from gridcost.operators import scenarios as S
from gridcost.operators.pricing import price
from gridcost.plans import contracts as PK
from gridcost.plans import curves as PC
from tests.tables import reading, write_tables

M = "00000000000001"
ROWS = [
    reading(M, "2023-01-15 12:00:00", 99000),  # dropped by the trailing year
    reading(M, "2024-01-15 06:00:00", 30000),  # inclusive slot end: HCH
    reading(M, "2024-01-15 06:30:00", 40000),  # HPH, peak on a whole kVA
    reading(M, "2024-01-15 06:30:00", 77000, quantity="PRI"),  # not active power
    reading(M, "2024-03-31 21:30:00", 34000),  # last winter day
    reading(M, "2024-03-31 22:00:00", 36000),  # inclusive slot start
    reading(M, "2024-04-01 00:00:00", 20000),  # first low-season instant
    reading(M, "2024-07-01 12:00:00", 50000),  # overall peak
    reading(M, "2024-10-31 12:00:00", 45001),  # rounding and flooring
]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("g1"))
    return write_tables(spark, folder, load_curve=ROWS)


def test_bands(spark, example):
    bands = {r["ts"].strftime("%m-%d %H:%M"): r["band"] for r in PC.enriched_readings(spark, example).collect()}
    assert bands == {
        "01-15 12:00": "HPH",
        "01-15 06:00": "HCH",
        "01-15 06:30": "HPH",
        "03-31 21:30": "HPH",
        "03-31 22:00": "HCH",
        "04-01 00:00": "HCB",
        "07-01 12:00": "HPB",
        "10-31 12:00": "HPB",
    }


def test_profile(spark, example):
    p = PC.meter_profile(spark, example).collect()
    assert len(p) == 1
    r = p[0]
    assert (r["kwh_hph"], r["kwh_hch"], r["kwh_hpb"], r["kwh_hcb"]) == (37, 33, 47, 10)
    assert r["peak_kva"] == 55.0 and r["days"] == 290
    assert r["first_ts"] == dt.datetime(2024, 1, 15, 6, 0)


def _state(spark, example, budget_h):
    raw, contracts, _, enriched = PC.trailing_inputs(spark, example)
    return P.meter_state(P.kva_histogram(enriched), budget_h), contracts


def test_seeds_one_hour_budget(spark, example):
    state, _ = _state(spark, example, 1)
    seeds = {r["band"]: (r["seed_kva"], r["used_fallback"]) for r in D.seed_powers(state).collect()}
    assert seeds == {"HPH": (38, False), "HCH": (33, False), "HPB": (50, False), "HCB": (22, True)}
    c = D.cascaded_seed_powers(state).first()
    assert (c["p_hph"], c["p_hch"], c["p_hpb"], c["p_hcb"]) == (38, 38, 50, 50)


def test_overrun_strict_and_hours_at_or_above(spark, example):
    raw, contracts, _, enriched = PC.trailing_inputs(spark, example)
    levels = P.band_levels(enriched)
    bounds = D.threshold_bounds(P.kva_histogram(enriched))
    at_or_above = {r["band"]: r["hours"] for r in D.hours_at_or_above(levels, bounds, 44).collect()}
    assert at_or_above["TOTAL"] == 1.5
    state, _ = _state(spark, example, 1)
    hist = state.first()
    above = sum(h["minutes"] for b in ("hph", "hch", "hpb", "hcb") for h in hist[f"hist_{b}"] if h["kva"] > 44)
    assert above == 60


def test_ladder_totals(spark, example):
    state, contracts = _state(spark, example, 1)
    usage = S.scenario_usage(state, contracts)
    assert usage.where("origin = 'small'").count() == 0
    priced = price(usage, PK.T.tariff_rates(spark, example))
    got = {
        (r["p_hph"], r["p_hch"], r["p_hpb"], r["p_hcb"], r["tariff"]): (r["overrun_h"], r["total_eur"])
        for r in priced.where("origin = 'ladder'").collect()
    }
    assert got[(38, 38, 50, 50, "BTSUPCU")] == pytest.approx((1.5, 1655.442325))
    assert got[(38, 38, 50, 50, "BTSUPLU")] == pytest.approx((1.5, 2280.066295))
    assert got[(37, 37, 49, 49, "BTSUPCU")] == pytest.approx((2.5, 1646.380452))
    assert got[(36, 36, 48, 48, "BTSUPCU")] == pytest.approx((2.5, 1624.908579))
    assert got[(36, 36, 48, 48, "BTSUPLU")] == pytest.approx((2.5, 2218.928119))
    assert len(got) == 6
