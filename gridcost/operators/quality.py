"""Data quality of the load curve: gaps, completeness, repeats, lateness and the report.

Gaps and completeness come from one aggregate. The readings of a meter and day are gathered as a set,
which drops copies before they are sent, and summed up: first and last reading, minutes covered, gaps
inside. The few summaries of a meter are then joined up in order. There is no window over readings and
no self-join, and a meter with a large share of all readings is spread over its days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcost.functions import readings as R
from gridcost.functions.timecols import elapsed_minutes, elapsed_seconds
from gridcost.operators.readings import RAW_KEY_COLS, first_arrivals


def _bound(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f(value)`` with ``value`` worked out once, however often ``f`` looks into it."""
    return F.get(F.transform(F.array(value), f), 0)


def _gaps_between(spans: Column, min_gap_min: int) -> Column:
    """Gaps longer than ``min_gap_min`` from the end of each span to the beginning of the next."""

    def gap(following: Column, i: Column) -> Column:
        start, end = F.get(spans, i)["until"], following["ts"]
        return F.struct(start.alias("gap_start"), end.alias("gap_end"), elapsed_minutes(start, end).alias("gap_minutes"))

    later = F.slice(spans, 2, F.greatest(F.size(spans) - 1, F.lit(0)))
    return F.filter(F.transform(later, gap), lambda g: g["gap_minutes"] > min_gap_min)


def _day_summary(readings: Column, min_gap_min: int) -> Column:
    """One day's readings (``ts, step_min``; the smallest step of those that share a time counts) in short."""

    def one_per_time(r: Column) -> Column:
        first = F.filter(r, lambda x, i: (i == 0) | (F.get(r, i - 1)["ts"] != x["ts"]))
        step = lambda x: F.make_dt_interval(F.lit(0), F.lit(0), x["step_min"], F.lit(0))
        return F.transform(first, lambda x: F.struct(x["ts"], x["step_min"], (x["ts"] + step(x)).alias("until")))

    def summary(r: Column) -> Column:
        last = F.element_at(r, -1)
        return F.struct(
            F.get(r, 0)["ts"].alias("ts"),
            last["until"].alias("until"),
            last["ts"].alias("last_ts"),
            last["step_min"].alias("last_step"),
            F.aggregate(r, F.lit(0).cast("long"), lambda n, x: n + x["step_min"]).alias("covered_min"),
            _gaps_between(r, min_gap_min).alias("gaps"),
        )

    return _bound(_bound(F.array_sort(readings), one_per_time), summary)


def _joined_days(days: Column, min_gap_min: int) -> list[Column]:
    """A meter's ``covered_min``, ``expected_min`` and ``gaps`` from the summaries of its days, in order."""
    last = F.element_at(days, -1)
    expected = elapsed_minutes(F.get(days, 0)["ts"], last["last_ts"]) + last["last_step"]
    inside = F.flatten(F.transform(days, lambda d: d["gaps"]))
    return [
        F.aggregate(days, F.lit(0).cast("long"), lambda n, d: n + d["covered_min"]).alias("covered_min"),
        expected.cast("long").alias("expected_min"),
        F.concat(inside, _gaps_between(days, min_gap_min)).alias("gaps"),
    ]


def reading_coverage(readings: DataFrame, min_gap_min: int = 60) -> DataFrame:
    """``meter_id, covered_min, expected_min, gaps``: what time a meter's readings cover, and where they don't.

    Copies among the readings change nothing. Expected are the minutes from the first reading to the end of
    the last. A gap reaches from a reading's end (its time and step) to the next reading.
    """
    by_day = readings.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.collect_set(F.struct("ts", "step_min")).alias("readings")
    )
    days = by_day.select("meter_id", _day_summary(F.col("readings"), min_gap_min).alias("d"))
    meters = days.groupBy("meter_id").agg(F.sort_array(F.collect_list("d")).alias("days"))
    return meters.select("meter_id", *_joined_days(F.col("days"), min_gap_min))


def reading_gaps(coverage: DataFrame) -> DataFrame:
    """The gaps of :func:`reading_coverage`, one a row."""
    return coverage.select("meter_id", F.inline("gaps"))


def _completeness() -> list[Column]:
    pct = F.col("covered_min") / F.col("expected_min") * 100
    status = F.when(pct >= 95, "ok").when(pct >= 80, "warning").when(pct < 80, "error")
    return [pct.alias("completeness_pct"), status.alias("status")]


def reading_completeness(coverage: DataFrame) -> DataFrame:
    """Covered minutes over expected minutes, with a level."""
    return coverage.select("meter_id", "covered_min", "expected_min", *_completeness())


def duplicate_reading_report(raw: DataFrame) -> DataFrame:
    """Per meter of the raw curve: raw rows, valid rows, distinct readings, repeats and
    timestamps carrying conflicting valid values."""
    valid = R.is_valid_reading()
    keyed = raw.select(*RAW_KEY_COLS, valid.alias("valid"))
    per_key = keyed.groupBy(*RAW_KEY_COLS, "valid").agg(F.count(F.lit(1)).alias("copies"))
    per_ts = per_key.groupBy("meter_id", "ts").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.when(F.col("valid"), F.col("copies"))).alias("valid_rows"),
        F.count_if(F.col("valid")).alias("distinct_readings"),
        F.count_distinct(F.when(F.col("valid"), R.parse_watts("value"))).alias("watt_values"),
    )
    agg = per_ts.groupBy("meter_id").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.coalesce(F.sum("valid_rows"), F.lit(0)).alias("valid_rows"),
        F.sum("distinct_readings").alias("distinct_readings"),
        F.count_if(F.col("watt_values") >= 2).alias("conflicting_ts"),
    )
    return agg.select(
        "meter_id",
        F.col("raw_rows").cast("long"),
        F.col("valid_rows").cast("long"),
        F.col("distinct_readings").cast("long"),
        (F.col("valid_rows") - F.col("distinct_readings")).cast("long").alias("repeated"),
        F.col("conflicting_ts").cast("long"),
    )


def first_received(raw: DataFrame) -> DataFrame:
    """Distinct valid readings with the earliest arrival time among their copies."""
    rows = first_arrivals(raw)
    watts = R.parse_watts("value")
    step = R.parse_step_min("step")
    return rows.select(
        "meter_id",
        R.parse_ts("ts").alias("ts"),
        watts.alias("watts"),
        step.alias("step_min"),
        R.kwh(watts, step).alias("kwh"),
        R.peak_va(watts).alias("peak_va"),
        "first_received_at",
    )


def late_reading_report(readings_with_arrival: DataFrame, late_after_h: float = 72) -> DataFrame:
    """Per meter: readings, those arriving more than ``late_after_h`` hours after their time,
    their share and the worst delay (hours)."""
    delay = elapsed_seconds("ts", "first_received_at") / F.lit(3600.0)
    agg = readings_with_arrival.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay > late_after_h).alias("late"),
        F.max(delay).alias("max_delay_h"),
    )
    return agg.select(
        "meter_id",
        F.col("readings").cast("long"),
        F.col("late").cast("long"),
        (F.col("late") / F.col("readings") * 100).alias("late_pct"),
        "max_delay_h",
    )


def reading_quality_report(raw: DataFrame, min_gap_min: int = 60) -> DataFrame:
    """Per meter of the raw curve: invalid rows, repeats, gaps, completeness and a gap warning.

    All of it comes from one aggregate by meter and day. A day's distinct readings are a set of rows; how many
    fewer these are than its valid rows tells the repeats.
    """
    ts, step = R.parse_ts("ts"), R.parse_step_min("step")
    valid = R.is_valid_reading()
    reading = F.struct(ts.alias("ts"), step.alias("step_min"), "quantity", "value", "step")
    by_day = raw.groupBy("meter_id", F.to_date(ts).alias("day")).agg(
        F.count_if(~valid).alias("invalid_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.collect_set(F.when(valid, reading)).alias("readings"),
    )
    summary = F.when(F.size("readings") > 0, _day_summary(F.col("readings"), min_gap_min))
    days = by_day.select("meter_id", "invalid_rows", (F.col("valid_rows") - F.size("readings")).alias("repeated"), summary.alias("d"))
    meters = days.groupBy("meter_id").agg(
        F.sum("invalid_rows").alias("invalid_rows"),
        F.sum("repeated").alias("repeated"),
        F.sort_array(F.collect_list("d")).alias("days"),
    )
    covered = meters.select("meter_id", "invalid_rows", "repeated", *_joined_days(F.col("days"), min_gap_min))
    gap_minutes = F.aggregate("gaps", F.lit(0).cast("long"), lambda n, g: n + g["gap_minutes"])
    pct, status = _completeness()
    return covered.select(
        "meter_id",
        F.col("invalid_rows").cast("long"),
        F.col("repeated").cast("long"),
        F.coalesce(F.size("gaps"), F.lit(0)).cast("long").alias("gaps"),
        F.coalesce(gap_minutes, F.lit(0)).cast("long").alias("gap_minutes"),
        pct,
        F.coalesce(status, F.lit("no_data")).alias("status"),
        (gap_minutes > F.col("expected_min") * 0.01).alias("gap_warning"),
    )
