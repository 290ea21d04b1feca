"""Plan shape of the flagship job: pruned scans, no Python in the optimiser, no Cartesian product."""

from __future__ import annotations

import os

import pytest

from gridcost.operators import assumptions as A
from gridcost.operators import choice as C
from gridcost.operators import profile as P
from gridcost.operators import pricing as PR
from gridcost.operators import quality as Q
from gridcost.operators import readings as RD
from gridcost.operators import scenarios as S
from gridcost.plans import curves as PC
from gridcost.plans import quality as PQ


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BANNED = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def test_flagship_plan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    _, contracts, _, enriched = PC.trailing_inputs(spark, folder)
    state_plan = _plan(P.meter_state(P.kva_histogram(enriched)))
    scans = [line for line in state_plan.splitlines() if "FileScan parquet" in line and "load_curve" in line]
    assert scans, state_plan
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "received_at" not in schema and "meter_id" in schema
        assert "GreaterThanOrEqual(ts," in line and "LessThanOrEqual(ts," in line
    _, _, _, _, state = PC.trailing_state(spark, folder)
    priced = PR.price(S.scenario_usage(state, contracts), PC.T.tariff_rates(spark, folder))
    for plan in (state_plan, _plan(C.recommend(priced))):
        for banned in BANNED:
            assert banned not in plan, banned


def test_level_aggregate_is_partial(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    _, _, _, enriched = PC.trailing_inputs(spark, folder)
    from gridcost.operators.profile import kva_histogram

    plan = _plan(kva_histogram(enriched))
    assert plan.count("HashAggregate") >= 2 or "partial" in plan.lower()


def test_per_meter_choices_are_aggregates_not_windows(spark, data_root):
    from gridcost.operators import notices as N

    folder = os.path.join(data_root, "sf0.001")
    files = N.notice_files(PC.T.notices(spark, folder))
    customers = N.customer_base_load(PC.T.customer_base(spark, folder))
    matched = N.customer_notice_match(customers, N.feed(files, "M-6"))
    match_plan = _plan(matched)
    assert "LeftOuter" not in match_plan and "LeftAnti" in match_plan
    latest_plan = _plan(N.latest_notice(matched))
    assert "Window" not in latest_plan
    assert "HashAggregate" in latest_plan
    _, contracts, _, _, state = PC.trailing_state(spark, folder)
    priced = PR.price(S.scenario_usage(state, contracts), PC.T.tariff_rates(spark, folder))
    assert "Window" not in _plan(C.recommend(priced))
    assert "Window" not in _plan(S.scenario_usage(state, contracts))


def _curve_scans(df) -> int:
    return len([line for line in _plan(df).splitlines() if "FileScan parquet" in line and "load_curve" in line])


def test_gaps_completeness_and_report_read_the_curve_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = PC.T.load_curve(spark, folder)
    for df in (PQ.reading_gaps(spark, folder), PQ.reading_completeness(spark, folder), Q.reading_quality_report(raw)):
        assert _curve_scans(df) == 1 and "Window" not in _plan(df)


def test_cases_and_dates_share_one_usage(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    _, contracts, _, enriched = PC.trailing_inputs(spark, folder)
    levels = A.month_levels(enriched)
    assert _curve_scans(A.case_histograms(levels, A.CASES)) == 1
    usage = S.scenario_usage(P.meter_state(P.kva_histogram(enriched)), contracts)
    rates = PC.T.tariff_rates(spark, folder)
    both = PR.with_total(PR.with_total(usage, rates, "2024-08-01", "old_total"), rates, "2025-08-01", "new_total")
    assert _curve_scans(C.compare_rates(both)) == 1


def test_the_quarantine_pass_also_checks_the_curve(spark, data_root, scratch):
    raw = PC.T.load_curve(spark, os.path.join(data_root, "sf0.001"))
    assert RD.quarantine_and_check(raw, f"{scratch}/all") == RD.latest_reading_ts(raw)
    assert spark.read.parquet(f"{scratch}/all").count() == RD.reading_validation(raw).count()
    for i, bad in enumerate((raw.limit(0), raw.where("quantity = 'E'"), raw.drop("step"))):
        with pytest.raises(RD.LoadCurveCheckError):
            RD.quarantine_and_check(bad, f"{scratch}/{i}")
