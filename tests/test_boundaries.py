"""Boundary cases built by the tests: schedules, time zones, windows, seeds, ties, missing bands."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcost.functions.schedule import parse_offpeak
from gridcost.operators import choice as C
from gridcost.operators import duration as D
from gridcost.operators import readings as RD
from gridcost.operators import scenarios as S
from gridcost.operators.pricing import MissingRateError, price, rates_in_force
from gridcost.plans import contracts as PK
from gridcost.plans import curves as PC
from tests.tables import TEST_RATES, rate_rows, reading, write_tables


def _slots(spark, text):
    df = spark.createDataFrame([(text,)], "offpeak string").select(parse_offpeak("offpeak").alias("p"))
    r = df.first()["p"]
    return r["valid"], None if r["slots"] is None else [(s["start_s"], s["end_s"]) for s in r["slots"]]


@pytest.mark.parametrize(
    "text, valid, slots",
    [
        (None, True, [(79200, 21600)]),
        ("", True, []),
        ("H", True, []),
        ("08h00-08h00", True, [(28800, 28800)]),
        ("(02h00 - 07h00); x ;22h00-06h00", True, [(7200, 25200), (79200, 21600)]),
        ("(02h00 - 07h00); (13h00 - 16h00)", True, [(7200, 25200), (46800, 57600)]),
        ("24h00-06h00", False, None),
        ("HC 22h-6h", False, None),
        ("22H30-06h00", True, [(81000, 21600)]),
    ],
)
def test_schedule_parsing(spark, text, valid, slots):
    assert _slots(spark, text) == (valid, slots)


def _bands(spark, folder):
    return {r["ts"].strftime("%H:%M:%S"): r["period"] for r in PC.enriched_readings(spark, folder).collect()}


def test_periods_inclusive_and_blank_and_whole_day(spark, tmp_path):
    rows = [
        reading("00000000000001", "2024-05-02 06:00:00", 1000),
        reading("00000000000001", "2024-05-02 06:00:01", 1000),
        reading("00000000000001", "2024-05-02 22:00:00", 1000),
        reading("00000000000002", "2024-05-02 03:00:00", 1000),
        reading("00000000000003", "2024-05-02 13:00:00", 1000),
        reading("00000000000004", "2024-05-02 13:00:00", 1000),
    ]
    contracts = [
        ("00000000000002", "BTINFCU4", 9, None, None, None, None, "", dt.datetime(2024, 1, 1)),
        ("00000000000003", "BTINFCU4", 9, None, None, None, None, "08h00-08h00", dt.datetime(2024, 1, 1)),
        ("00000000000004", "BTINFCU4", 9, None, None, None, None, "24h00-06h00", dt.datetime(2024, 1, 1)),
    ]
    folder = write_tables(spark, str(tmp_path), load_curve=rows, contracts=contracts)
    got = {(r["meter_id"][-1], r["ts"].strftime("%H:%M:%S")): r["period"] for r in PC.enriched_readings(spark, folder).collect()}
    assert got == {
        ("1", "06:00:00"): "HC",
        ("1", "06:00:01"): "HP",
        ("1", "22:00:00"): "HC",
        ("2", "03:00:00"): "HP",
        ("3", "13:00:00"): "HC",
    }


def test_timestamps_ignore_session_time_zone(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), load_curve=[reading("00000000000001", "2024-03-31 02:30:00", 1000)])
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        r = PC.enriched_readings(spark, folder).first()
        assert r["ts"] == dt.datetime(2024, 3, 31, 2, 30)
        assert r["band"] == "HCH"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reading_validity_and_reasons(spark, tmp_path):
    # Deliberately malformed rows, made up for the test.
    rows = [
        reading("00000000000001", "2024-02-30 10:00:00", 1000),
        reading("00000000000001", "2024-01-01 10:00:00", None),
        ("00000000000001", "2024-01-01 10:00:00", "PA", "NaN", "PT10M", dt.datetime(2024, 1, 2)),
        ("00000000000001", "2024-01-01 10:00:00", "PA", "-5", "PT10M", dt.datetime(2024, 1, 2)),
        ("00000000000001", "2024-01-01 10:00:00", "PA", "5.0", "PT1H", dt.datetime(2024, 1, 2)),
        ("00000000000001", "2024-01-01T10:00:00+01:00", "PRI", "5", None, dt.datetime(2024, 1, 2)),
        ("00000000000001", "2024-01-01 10:00:00", "pa ", "7", "PT10M", dt.datetime(2024, 1, 2)),
        ("00000000000001", "2024-01-01 10:00:00", "pa ", "7", "PT10M", dt.datetime(2024, 1, 3)),
        ("00000000000001", "2024-01-01 10:00:00", "PA", "7", "PT0M", dt.datetime(2024, 1, 2)),
    ]
    folder = write_tables(spark, str(tmp_path), load_curve=rows)
    reasons = sorted(tuple(r["reasons"]) for r in RD.reading_validation(PC.T.load_curve(spark, folder)).collect())
    assert reasons == sorted(
        [
            ("bad_ts",),
            ("null_value",),
            ("nan_value",),
            ("negative_value",),
            ("bad_step", "bad_value"),
            ("bad_step", "bad_ts", "not_active"),
            ("bad_step",),
        ]
    )
    valid = RD.active_power_readings(PC.T.load_curve(spark, folder)).collect()
    assert [(r["watts"], r["step_min"], r["peak_va"]) for r in valid] == [(7, 10, 8)]


def test_trailing_window_keeps_exact_boundary(spark, tmp_path):
    rows = [
        reading("00000000000001", "2024-06-01 00:00:00", 1000),
        reading("00000000000001", "2024-06-01 00:00:01", 1000),
        reading("00000000000002", "2025-06-01 00:00:00", 1000),
        reading("00000000000002", "2024-05-31 23:59:59", 1000),
    ]
    folder = write_tables(spark, str(tmp_path), load_curve=rows)
    kept = sorted(r["ts"] for r in PC.trailing_year_readings(spark, folder).collect())
    assert kept == [dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1, 0, 0, 1), dt.datetime(2025, 6, 1)]


def test_sixty_levels_at_ten_minutes_reach_the_budget_exactly(spark, tmp_path):
    rows = [reading("00000000000001", f"2024-07-01 {h:02d}:{m:02d}:00", 40000 + 10 * (h * 6 + m // 10), step="PT10M")
            for h in range(8, 18) for m in range(0, 60, 10)]
    folder = write_tables(spark, str(tmp_path), load_curve=rows)
    state = PC.trailing_state(spark, folder)[4]
    seed = {r["band"]: r for r in D.seed_powers(state).collect()}["HPB"]
    lowest_va = (min(int(r[3]) for r in rows) * 11 + 5) // 10
    assert seed["seed_kva"] == (lowest_va + 999) // 1000 and not seed["used_fallback"]


def test_winter_only_meter(spark, tmp_path):
    rows = [reading("00000000000001", "2024-01-10 12:00:00", 50000), reading("00000000000001", "2024-01-10 23:00:00", 10000)]
    folder = write_tables(spark, str(tmp_path), load_curve=rows)
    p = PC.meter_profile(spark, folder).first()
    assert (p["kwh_hpb"], p["kwh_hcb"], p["peak_hpb"], p["peak_hcb"]) == (0, 0, None, None)
    c = PC.cascaded_seed_powers(spark, folder).first()
    assert c["p_hph"] <= c["p_hch"] <= c["p_hpb"] <= c["p_hcb"] and c["p_hph"] >= 36


def _study(spark, folder, exclude):
    state, contracts = PC.trailing_state(spark, folder)[4], PC.T.contracts(spark, folder)
    priced = price(S.scenario_usage(state, contracts), PC.T.tariff_rates(spark, folder))
    return C.recommend(priced, exclude_current=exclude).first(), priced


def test_current_contract_at_the_optimum(spark, tmp_path):
    rows = [reading("00000000000001", f"2024-07-{d:02d} 12:00:00", 2000) for d in range(1, 29)]
    folder = write_tables(spark, str(tmp_path), load_curve=rows)
    rec, priced = _study(spark, folder, False)
    best = priced.where("origin <> 'current'").orderBy("total_eur", "rank").first()
    contracts = [("00000000000001", best["tariff"], best["power_kva"], None, None, None, None, None, dt.datetime(2024, 1, 1))]
    folder2 = write_tables(spark, str(tmp_path / "b"), load_curve=rows, contracts=contracts)
    rec, _ = _study(spark, folder2, False)
    assert rec["best_is_current"] and rec["saving_total_eur"] == 0 and rec["saving_pct"] == 0
    runner, _ = _study(spark, folder2, True)
    assert not runner["best_is_current"] and runner["saving_total_eur"] < 0


def test_missing_rate_fails(spark, tmp_path):
    rates = rate_rows(rates=[r for r in TEST_RATES if r[0] != "BTINFLU"])
    folder = write_tables(spark, str(tmp_path), load_curve=[reading("00000000000001", "2024-07-01 12:00:00", 1)], rates=rates)
    with pytest.raises(MissingRateError):
        rates_in_force(PC.T.tariff_rates(spark, folder), "2025-08-01", ["BTINFLU"])


def test_only_tariffs_in_use_need_a_rate(spark, tmp_path):
    rates = rate_rows(rates=[r for r in TEST_RATES if r[1] == "large"])
    curve = [reading("00000000000001", "2024-07-01 12:00:00", 60000)]
    folder = write_tables(spark, str(tmp_path / "large"), load_curve=curve, rates=rates)
    rated = PK.scenario_rates(spark, folder)
    assert rated.count() == PK.all_scenarios(spark, folder).count() > 0
    assert {r["overrun_eur_h"] for r in rated.collect()} == {12.41}
    curve = [reading("00000000000001", "2024-07-01 12:00:00", 6000)]
    folder = write_tables(spark, str(tmp_path / "small"), load_curve=curve, rates=rates)
    with pytest.raises(Exception, match="no rate row in force"):
        PK.priced(spark, folder).select("total_eur").collect()


def test_huge_powers_do_not_stop_profiles(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), load_curve=[reading("00000000000001", "2024-07-01 12:00:00", 3 * 10**12)])
    assert PC.band_totals(spark, folder).first()["peak_kva"] == 3.3e9
    assert PC.meter_profile(spark, folder).first()["peak_kva"] == 3.3e9


def test_exhaustive_search_keeps_meters_above_the_report_limit(spark, tmp_path):
    rows = [reading("00000000000001", "2024-07-01 12:00:00", 40000)]
    folder = write_tables(spark, str(tmp_path), load_curve=rows)
    state, contracts = PC.trailing_state(spark, folder)[4], PC.T.contracts(spark, folder)
    usage, rejected = S.exhaustive_usage(state, contracts, radius=2, cap=0)
    everything, none = S.exhaustive_usage(state, contracts, radius=2, cap=10**9)
    assert usage.count() == everything.count() > 0
    assert (rejected.count(), none.count()) == (1, 0)
    assert set(S.SCENARIO_COLS) <= set(usage.columns)


def test_load_curve_check_stops_without_active_power(spark, tmp_path):
    rows = [reading("00000000000001", "2024-07-01 12:00:00", 1, quantity="PRI")]
    folder = write_tables(spark, str(tmp_path), load_curve=rows)
    with pytest.raises(RD.LoadCurveCheckError):
        PC.load_curve_check(spark, folder)
    missing = spark.createDataFrame([("1", "x")], "meter_id string, ts string")
    assert RD.load_curve_check(missing).first()["required_ok"] is False
    with pytest.raises(RD.LoadCurveCheckError, match="quantity"):
        RD.require_load_curve(missing)


def test_schedules_with_many_slots_use_the_array_test(spark, tmp_path):
    many = "01h00-01h10;02h00-02h10;03h00-03h10;04h00-04h10;05h00-05h10;23h50-00h05"
    rows = [
        reading("00000000000001", "2024-05-02 05:05:00", 1000),
        reading("00000000000001", "2024-05-02 05:20:00", 1000),
        reading("00000000000001", "2024-05-02 00:03:00", 1000),
        reading("00000000000001", "2024-05-02 02:10:00", 1000),
    ]
    contracts = [("00000000000001", "BTINFCU4", 9, None, None, None, None, many, dt.datetime(2024, 1, 1))]
    folder = write_tables(spark, str(tmp_path), load_curve=rows, contracts=contracts)
    got = {r["ts"].strftime("%H:%M"): r["period"] for r in PC.enriched_readings(spark, folder).collect()}
    assert got == {"05:05": "HC", "05:20": "HP", "00:03": "HC", "02:10": "HC"}


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    import os

    from gridcost.plans import quality as PQ

    folder = os.path.join(data_root, "sf0.001")
    jobs = (PC.meter_profile, PQ.reading_gaps, PQ.hourly_overruns, PQ.fleet_hourly_load, PQ.monthly_overruns)
    utc = [sorted(job(spark, folder).collect()) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        paris = [sorted(job(spark, folder).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == paris
