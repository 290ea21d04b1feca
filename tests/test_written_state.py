"""Written state across runs: keyed merges and incremental archive extraction."""

from __future__ import annotations

import os

from gridcost.plans import archives as PA
from gridcost.sources.keyed import committed_versions, merge_by_key, read_latest


def test_merge_replaces_keys_keeps_absent_ones_and_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "t")
    schema = "meter_id string, v int"
    merge_by_key(spark, spark.createDataFrame([("a", 1), ("b", 2)], schema), target, ["meter_id"])
    merge_by_key(spark, spark.createDataFrame([("b", 20), ("c", 3)], schema), target, ["meter_id"])
    once = sorted(tuple(r) for r in read_latest(spark, target).collect())
    merge_by_key(spark, spark.createDataFrame([("b", 20), ("c", 3)], schema), target, ["meter_id"])
    twice = sorted(tuple(r) for r in read_latest(spark, target).collect())
    assert once == twice == [("a", 1), ("b", 20), ("c", 3)]
    assert committed_versions(spark, target) == [1, 2, 3]


def test_second_ingest_skips_what_the_first_extracted(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    state = str(tmp_path / "state")
    first = {r["archive_name"]: r["status"] for r in PA.archive_ingest(spark, folder, state_dir=state).collect()}
    second = {r["archive_name"]: r["status"] for r in PA.archive_ingest(spark, folder, state_dir=state).collect()}
    assert set(first) == set(second)
    for name, status in first.items():
        if status == "extracted":
            assert second[name] in ("skipped", "extracted")
        if status == "skipped":
            assert second[name] == "skipped"
    extracted_with_csv = [
        r["archive_name"] for r in PA.archive_ingest(spark, folder, state_dir=str(tmp_path / "s2")).collect()
        if r["status"] == "extracted" and r["csv_found"]
    ]
    third = {r["archive_name"]: r["status"] for r in PA.archive_ingest(spark, folder, state_dir=str(tmp_path / "s2")).collect()}
    assert all(third[n] == "skipped" for n in extracted_with_csv)
