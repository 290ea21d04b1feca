"""Copies of readings are looked for in tasks whose number grows with the curve."""

from __future__ import annotations

import pytest

from gridcost.operators import readings as RD
from gridcost.plans import curves as PC
from gridcost.plans import quality as PQ
from tests.tables import reading, write_tables

QUERIES = [
    PC.trailing_year_readings,
    PC.curve_summary,
    PQ.late_reading_report,
    PQ.fleet_hourly_load,
    PC.active_power_readings,
    PQ.approx_power_quantiles,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_copies_are_dropped_after_dealing_the_curve_to_enough_tasks(spark, scratch, monkeypatch, query):
    monkeypatch.setattr(RD, "TASK_ROWS", 10)
    rows = [reading("00000000000001", f"2025-02-01 {h:02d}:00:00", h) for h in range(24)]
    result = query(spark, write_tables(spark, scratch, rows + rows))
    plan = result._jdf.queryExecution().executedPlan().toString()
    dealt = next(line for line in reversed(plan.splitlines()) if "Exchange" in line)
    assert "REPARTITION_BY_NUM" in dealt and ", 5)" in dealt
    assert "Aggregate" not in plan[plan.rindex(dealt) :]
