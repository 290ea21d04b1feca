"""Exact optimum, overrun lookups and studies of other assumptions, on small meters built here."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from gridcost.constants import BANDS, LARGE_TARIFFS
from gridcost.functions import readings as R
from gridcost.operators import pricing as PR
from gridcost.operators import profile as P
from gridcost.operators import search as L
from gridcost.operators.assumptions import Case
from gridcost.plans import contracts as PK
from tests.tables import RATES_SCHEMA, TEST_RATES, rate_rows, reading, write_tables

START = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def histogram(spark):
    rng = random.Random(2)
    rows = [
        (f"m{m}", b, k, rng.randrange(0, 400), 0, 1000 * k, START, START)
        for m in range(6)
        for b in BANDS
        for k in rng.sample(range(30, 44 + m), rng.randrange(0, 9))
    ]
    kind = "meter_id string, band string, kva long, minutes long, wmin long, max_peak_va long"
    return spark.createDataFrame(rows, f"{kind}, first_ts timestamp_ntz, last_ts timestamp_ntz")


def test_time_above_a_power_by_binary_search(spark, histogram):
    rows = histogram.collect()
    state = P.meter_state(histogram).withColumn("power", F.explode(F.sequence(F.lit(28), F.lit(52))))
    got = state.select("meter_id", "power", *[P.minutes_above(F.col(f"hist_{b.lower()}"), F.col("power")).alias(b) for b in BANDS])
    for r in got.collect():
        for b in BANDS:
            want = sum(x.minutes for x in rows if (x.meter_id, x.band) == (r.meter_id, b) and x.kva > r.power)
            assert r[b] == want


@pytest.mark.parametrize("falling", [True, False])
def test_cheapest_powers_equal_those_of_all_ordered_tuples(spark, histogram, falling):
    # Rates made up for the test; with rising ones a higher power in one band can be cheaper.
    prices = ("17.61", "16", "14", "12") if falling else ("12", "14.5", "14.5", "17")
    rates = spark.createDataFrame(rate_rows(rates=[(*r[:6], prices, r[7]) for r in TEST_RATES]), RATES_SCHEMA)
    tuples = [(t, *p) for t in LARGE_TARIFFS for p in combinations_with_replacement(range(36, 53), 4)]
    every = spark.createDataFrame(tuples, "tariff string, p_hph int, p_hch int, p_hpb int, p_hcb int")
    state = P.meter_state(histogram)
    over = [P.minutes_above(F.col(f"hist_{b.lower()}"), F.col(f"p_{b.lower()}")).alias(f"over_{b.lower()}") for b in BANDS]
    usage = state.join(every).select("meter_id", *every.columns, *[f"kwh_{b.lower()}" for b in BANDS], *over)
    order = F.struct(F.round("total", 5), "p_hph", "p_hch", "p_hpb", "p_hcb")
    priced = PR.with_total(usage, rates, "2025-08-01", "total").groupBy("meter_id", "tariff").agg(F.min(order).alias("b"))
    want = {(r.meter_id, r.tariff): tuple(r.b) for r in priced.collect()}
    got = {(r.meter_id, r.tariff): r for r in L.cheapest_powers(state, rates).collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        assert (r.p_hph, r.p_hch, r.p_hpb, r.p_hcb) == want[k][1:]
        assert r.total_eur == pytest.approx(want[k][0], abs=1e-4)


def test_search_solves_the_worked_case(spark):
    L.check_search(spark)


def test_peak_factor_rounds_half_up_exactly(spark):
    watts = [0, 1, 2, 5, 45001, 99995, 2**53 + 1]
    rows = spark.createDataFrame([(w,) for w in watts], "watts long")
    factors = {"1.10": (11, 10), "1.00": (1, 1), "1.25": (5, 4), "0.95": (19, 20), "1.2": (6, 5)}
    for factor, (n, d) in factors.items():
        got = [r[0] for r in rows.select(R.peak_va("watts", factor)).collect()]
        assert got == [(2 * w * n + d) // (2 * d) for w in watts]
    with pytest.raises(ValueError):
        R.peak_va("watts", "0")


def test_cases_do_not_depend_on_each_other_and_share_one_scan(spark, scratch):
    curve = [reading("m1", f"2025-{m:02d}-{d:02d} 12:00:00", 30_000 + 900 * m + 7 * d, "PT60M") for m in range(1, 13) for d in (1, 9, 20)]
    curve += [reading("m2", "2025-06-01 12:00:00", 4000)]
    tables = write_tables(spark, scratch, curve)
    one, other = Case("usual"), Case("all winter", winter_months=tuple(range(1, 13)), peak_factor="1.3")
    both = PK.assumption_study(spark, tables, (one, other)).collect()
    assert {(r.meter_id, r.case_name) for r in both} == {(m, c.name) for m in ("m1", "m2") for c in (one, other)}
    alone = PK.assumption_study(spark, tables, (one,)).collect()
    assert sorted(alone) == sorted(r for r in both if r.case_name == "usual") and all(r.same_as_base for r in alone)
    with pytest.raises(ValueError):
        PK.assumption_study(spark, tables, (one, one))


def test_rate_revision_with_equal_rates_switches_nothing(spark, scratch):
    tables = write_tables(spark, scratch, [reading("m", f"2025-01-0{d} 12:00:00", 9000 * d) for d in range(1, 8)])
    study = PK.rate_revision_study(spark, tables, old_start="2025-08-01").collect()
    assert [(r.switch, r.kept_eur == r.new_total_eur == r.old_total_eur, r.current_old_eur) for r in study] == [(False, True, None)]
    with pytest.raises(Exception, match="no rate row in force"):
        PK.rate_revision_study(spark, tables).collect()
