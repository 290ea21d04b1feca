"""Streams over landing files written by the tests: restarts, copies across batches, late rows,
and merges that never let an older notice replace a newer one."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcost.streaming import curve_ingest as SC
from gridcost.streaming import running as SR
from tests.tables import LOAD_CURVE_SCHEMA, reading

T0 = dt.datetime(2025, 3, 1)


def _land(spark, rows, path, schema=LOAD_CURVE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def _run(spark, base):
    q = SC.start_curve_ingest(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt")
    q.awaitTermination()


def test_curve_ingest_deduplicates_across_batches_and_restarts(spark, tmp_path):
    base = str(tmp_path)
    m = "00000000000001"
    first = [
        reading(m, "2025-02-01 10:00:00", 100, received=T0),
        reading(m, "2025-02-01 10:00:00", 100, received=T0 + dt.timedelta(hours=1)),
        reading(m, "2025-02-01 10:30:00", 200, received=T0),
        reading(m, "2025-02-01 11:00:00", None, received=T0),
    ]
    _land(spark, first, f"{base}/landing/b0")
    _run(spark, base)
    # A later batch re-delivers a reading, and brings a reading 60 days late.
    second = [
        reading(m, "2025-02-01 10:30:00", 200, received=T0 + dt.timedelta(days=2)),
        reading(m, "2025-01-01 00:00:00", 300, received=T0 + dt.timedelta(days=3)),
    ]
    _land(spark, second, f"{base}/landing/b1")
    _run(spark, base)
    _run(spark, base)  # a restart with nothing new changes nothing
    clean = sorted((r["ts"], r["watts"], r["first_received_at"]) for r in SC.clean_readings(spark, f"{base}/out").collect())
    assert clean == [
        (dt.datetime(2025, 1, 1), 300, T0 + dt.timedelta(days=3)),
        (dt.datetime(2025, 2, 1, 10), 100, T0),
        (dt.datetime(2025, 2, 1, 10, 30), 200, T0),
    ]
    assert SC.quarantine(spark, f"{base}/out").count() == 1


def test_a_delivery_of_several_files_is_one_batch(spark, tmp_path):
    base = str(tmp_path)
    for i, hours in enumerate((5, 1, 3)):
        row = reading("00000000000001", "2025-02-01 10:00:00", 100, received=T0 + dt.timedelta(hours=hours))
        _land(spark, [row], f"{base}/landing/{i}")
    SC.start_curve_ingest(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt", files_per_batch=None).awaitTermination()
    assert SC.committed_batches(spark, f"{base}/out/clean") == [0]
    assert [r["first_received_at"] for r in SC.clean_readings(spark, f"{base}/out").collect()] == [T0 + dt.timedelta(hours=1)]


def test_stored_readings_are_left_out_in_the_shuffle_that_finds_copies(spark, tmp_path):
    base = str(tmp_path)
    old, new = reading(None, "2025-02-01 10:00:00", 100), reading("00000000000001", "2025-02-01 10:00:00", 100)
    first, second = (spark.createDataFrame(rows, LOAD_CURVE_SCHEMA) for rows in ([old], [old, new, new]))
    SC.ingest_batch(spark, first, 0, base)
    stored = SC.read_committed(spark, f"{base}/clean", schema=SC.CLEAN_SCHEMA)
    found = SC.new_readings(second, 3, stored)
    assert [r["meter_id"] for r in found.collect()] == ["00000000000001"]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1 and "Join" not in plan
    SC.ingest_batch(spark, second, 1, base)
    assert SC.clean_readings(spark, base).count() == 2


def test_replayed_batch_is_not_written_twice(spark, tmp_path):
    base = str(tmp_path)
    batch = spark.createDataFrame([reading("00000000000001", "2025-02-01 10:00:00", 100)], LOAD_CURVE_SCHEMA)
    SC.ingest_batch(spark, batch, 0, base)
    SC.ingest_batch(spark, batch, 0, base)
    SC.ingest_batch(spark, batch, 1, base)
    assert SC.clean_readings(spark, base).count() == 1
    assert SC.quarantine(spark, base) is None or SC.quarantine(spark, base).count() == 0


def test_batch_stopped_before_its_commit_is_read_once_after_the_replay(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    batch = spark.createDataFrame([reading("00000000000001", "2025-02-01 10:00:00", 6000, step="PT10M")], LOAD_CURVE_SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(SC, "_fs", lambda s, path, fs=SC._fs: stop() if path.endswith("clean/batch=0") and list(
            tmp_path.glob("staging/clean-0-*")) else fs(s, path))
        with pytest.raises(RuntimeError):
            SC.ingest_batch(spark, batch, 0, base)
    assert list(tmp_path.glob("staging/clean-0-*")) and SC.clean_readings(spark, base).count() == 0
    SC.ingest_batch(spark, batch, 0, base)
    SC.ingest_batch(spark, batch, 0, base)
    assert SC.clean_readings(spark, base).count() == 1
    contracts = spark.createDataFrame([], "meter_id string, offpeak string")
    SR.start_band_totals(spark, f"{base}/clean", contracts, f"{base}/totals", f"{base}/tck").awaitTermination()
    assert [r["readings"] for r in SR.read_target(spark, f"{base}/totals").collect()] == [1]


def test_batch_without_valid_readings(spark, tmp_path):
    base = str(tmp_path)
    SC.ingest_batch(spark, spark.createDataFrame([reading("1", "2025-02-01 10:00:00", None)], LOAD_CURVE_SCHEMA), 0, base)
    assert SC.clean_readings(spark, base).count() == 0
    SC.ingest_batch(spark, spark.createDataFrame([reading("1", "2025-02-01 10:00:00", 5)], LOAD_CURVE_SCHEMA), 1, base)
    assert SC.clean_readings(spark, base).count() == 1


def test_band_totals_stream_counts_each_reading_once(spark, tmp_path):
    base = str(tmp_path)
    m = "00000000000001"
    _land(spark, [reading(m, "2025-02-01 10:00:00", 6000, step="PT10M")], f"{base}/landing/b0")
    _run(spark, base)
    contracts = spark.createDataFrame([], "meter_id string, offpeak string")
    q = SR.start_band_totals(spark, f"{base}/out/clean", contracts, f"{base}/totals", f"{base}/tck")
    q.awaitTermination()
    _land(spark, [reading(m, "2025-02-01 10:10:00", 12000, step="PT10M"),
                  reading(m, "2025-02-01 10:00:00", 6000, step="PT10M")], f"{base}/landing/b1")
    _run(spark, base)
    q = SR.start_band_totals(spark, f"{base}/out/clean", contracts, f"{base}/totals", f"{base}/tck")
    q.awaitTermination()
    rows = SR.read_target(spark, f"{base}/totals").collect()
    assert [(r["month"], r["band"], r["readings"], round(r["kwh"], 6), r["peak_kva"]) for r in rows] == [
        ("2025-02", "HPH", 2, 3.0, 13.2)
    ]


NOTICE_SCHEMA = SR.NOTICE_SCHEMA


def _notice(file, row_no, prm, date):
    return (file, row_no, prm, date, "C4", "X", "A", "B", 36, None, None)


def test_latest_notice_ignores_arrival_order(spark, tmp_path):
    base = str(tmp_path)
    newer = "ENEDIS_M-6_GRD_X_20250301000000.csv"
    older = "ENEDIS_M-6_GRD_Y_20250101000000.csv"
    nostamp = "ENEDIS_M-6_GRD_Z_000.csv"
    _land(spark, [_notice(newer, 1, "1000000000001", "2025-03-01")], f"{base}/landing/a", NOTICE_SCHEMA)
    def run():
        SR.start_latest_notice(spark, f"{base}/landing", f"{base}/t", f"{base}/ck").awaitTermination()

    run()
    _land(spark, [_notice(older, 1, "01000000000001", "2025-12-01"), _notice(nostamp, 2, "01000000000001", "2026-01-01")],
          f"{base}/landing/b", NOTICE_SCHEMA)
    run()
    rows = SR.read_target(spark, f"{base}/t").collect()
    assert [(r["meter_id"], r["source_file"]) for r in rows] == [("01000000000001", newer)]


def test_flagship_from_clean_table_equals_flagship_from_raw(spark, data_root, tmp_path):
    import os

    from gridcost.plans import contracts as PK
    from gridcost.sources import tables as T

    folder = os.path.join(data_root, "sf0.001")
    base = str(tmp_path)
    T.load_curve(spark, folder).coalesce(1).write.parquet(f"{base}/landing/all")
    _run(spark, base)
    clean = SC.clean_readings(spark, f"{base}/out")
    from_clean = PK.multiband_contract_study(spark, folder, clean=clean).collect()
    from_raw = PK.multiband_contract_study(spark, folder).collect()
    assert sorted(from_clean) == sorted(from_raw) and from_raw
