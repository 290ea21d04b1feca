"""The written forms of times, values and steps that make a valid reading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridcost.functions import readings as R
from tests.tables import LOAD_CURVE_SCHEMA, reading

# Made-up texts: the first of each column is valid, the others are not.
TEXTS = {
    "ts": ["2025-02-01 10:00:00", "2025-02-01 10:00:00\n", " 2025-02-01 10:00:00", "2025-02-01T10:00:00", "2025-02-30 10:00:00",
           "2025-2-01 10:00:000", "٢025-02-01 10:00:00", ""],
    "value": ["007", "7\n", "-7", "+7", "7.0", " 7", "٧", "", "99999999999999999999", None],
    "step": ["PT30M", "PT30M\n", "PT0M", "PTM", "PT-5M", "PT 5M", "PT5.0M", "pt30m", "PT99999999999M", None],
}


@pytest.mark.parametrize("column", TEXTS)
def test_only_the_exact_form_is_valid(spark, column):
    at = LOAD_CURVE_SCHEMA.split(", ").index(f"{column} string")
    row = reading("00000000000001", "2025-02-01 10:00:00", 100)
    rows = [(*row[:at], text, *row[at + 1 :]) for text in TEXTS[column]]
    checked = spark.createDataFrame(rows, LOAD_CURVE_SCHEMA).select(
        column, F.coalesce(R.is_valid_reading(), F.lit(False)).alias("valid"), R.rejection_reasons().alias("reasons")
    )
    for r in checked.collect():
        assert r["valid"] == (r[column] == TEXTS[column][0]) == (not r["reasons"]), r
