"""From raw load-curve rows to valid, enriched readings.

Plan shape at scale: the raw curve is scanned with only the five key columns; validity is a
JVM predicate; the only full-size shuffle is the de-duplication of copies (hash-partitioned
on all five key columns, so a meter holding a third of the rows still spreads evenly). Its tasks
grow in number with the curve, so that none has to hold many readings.
Queries that only need minima or maxima skip the de-duplication entirely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridcost.constants import DEFAULT_OFFPEAK, PEAK_FACTOR, TRAILING_DAYS, WINTER_MONTHS
from gridcost.functions import readings as R
from gridcost.functions.schedule import (
    SLOT_TYPE,
    UNROLLED_SLOTS,
    is_offpeak_unrolled,
    parse_offpeak,
    seconds_of_day,
    season,
    slot_bounds,
)
from gridcost.session import bounded_broadcast


RAW_KEY_COLS = R.RAW_KEY
# Rows among which one task looks for copies: the first number while no more than DIRECT_TASKS are needed
# (Spark then writes the shuffle without holding its rows in memory), the second at most.
TASK_ROWS, MOST_TASK_ROWS = 100_000, 2_000_000
DIRECT_TASKS = 200


class LoadCurveCheckError(ValueError):
    """The curve input lacks required columns or holds no active-power row."""


def load_curve_check(raw: DataFrame) -> DataFrame:
    """One audit row: required columns present, row counts, meters with ``PA`` rows, passed."""
    missing = [c for c in R.REQUIRED_COLUMNS if c not in raw.columns]
    required_ok = not missing
    if "quantity" in raw.columns:
        pa = R.is_active_power("quantity")
        meters = F.count_distinct(F.when(pa, F.col("meter_id"))) if "meter_id" in raw.columns else F.lit(0)
        aggs = [F.count(F.lit(1)).alias("total_rows"), F.count_if(pa).alias("pa_rows"), meters.alias("meters")]
    else:
        aggs = [F.count(F.lit(1)).alias("total_rows"), F.lit(0).alias("pa_rows"), F.lit(0).alias("meters")]
    out = raw.agg(*aggs).select(
        F.lit(required_ok).alias("required_ok"),
        F.col("total_rows").cast("long"),
        F.col("pa_rows").cast("long"),
        F.col("meters").cast("long"),
        (F.lit(required_ok) & (F.col("pa_rows") > 0)).alias("passed"),
    )
    return out.withMetadata("required_ok", {"missing": ",".join(missing)})


def require_load_curve(raw: DataFrame) -> DataFrame:
    """Run :func:`load_curve_check` and stop the job when it fails; returns the audit row."""
    audit = load_curve_check(raw)
    if not audit.first()["passed"]:
        require_columns(raw)
        raise LoadCurveCheckError("load curve holds no active-power (PA) row")
    return audit


def require_columns(raw: DataFrame) -> None:
    missing = [c for c in R.REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise LoadCurveCheckError(f"load curve lacks required columns: {', '.join(missing)}")


def quarantine_and_check(raw: DataFrame, path: str) -> dt.datetime | None:
    """Write all unusable rows with their reasons to ``path``; returns the latest time of a valid reading.

    The same pass counts the active-power rows. Raises :class:`LoadCurveCheckError` when there are none or a
    required column is missing.
    """
    require_columns(raw)
    seen = Observation("load curve")
    observed = raw.observe(
        seen,
        F.count_if(R.is_active_power("quantity")).alias("pa_rows"),
        F.max(F.when(R.is_valid_reading(), R.parse_ts("ts"))).alias("latest_ts"),
    )
    reading_validation(observed).write.mode("errorifexists").parquet(path)
    if not seen.get.get("pa_rows"):
        raise LoadCurveCheckError("load curve holds no active-power (PA) row")
    return seen.get["latest_ts"]


def reading_validation(raw: DataFrame) -> DataFrame:
    """Every raw row that is not a valid reading, copies included, with its sorted reasons.

    A row has no reason exactly when it is valid, so the reasons array is only built for the
    rejected rows (a few percent), not for every row of the curve.
    """
    return raw.where(~R.is_valid_reading()).select(
        "meter_id", "ts", "quantity", "value", "step", "received_at", R.rejection_reasons().alias("reasons")
    )


def valid_rows(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Valid raw rows (copies kept), optionally restricted to ``start <= ts <= end``.

    Valid timestamps are zero-padded ``yyyy-MM-dd HH:mm:ss`` text, whose text order is time
    order, so the bounds are also applied to the raw text column: the parquet scan receives them
    as pushed filters and skips row groups and files outside the window.
    """
    cond = R.is_valid_reading()
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(_ts_text(start, floor=True))) & (R.parse_ts("ts") >= _lit_ts(start))
    if end is not None:
        cond = cond & (F.col("ts") <= F.lit(_ts_text(end, floor=False))) & (R.parse_ts("ts") <= _lit_ts(end))
    return raw.where(cond)


def _ts_text(value: dt.datetime, floor: bool) -> str:
    """Text bound for the raw column: whole seconds, rounded outwards so no valid row is lost."""
    if not floor and value.microsecond:
        value = value.replace(microsecond=0) + dt.timedelta(seconds=1)
    return value.strftime("%Y-%m-%d %H:%M:%S")


def copies_together(rows: DataFrame, total: int, key: tuple[str, ...] = R.RAW_KEY) -> DataFrame:
    """``rows``, ``total`` at most, dealt to tasks by their ``key``: copies meet in one task.

    Copies are few, so looking for them before the shuffle would fill memory and drop next to nothing.
    """
    tasks = max(min(DIRECT_TASKS, 1 + total // TASK_ROWS), 1 + total // MOST_TASK_ROWS)
    return rows.repartition(tasks, *key)


def first_arrivals(raw: DataFrame) -> DataFrame:
    """The raw key of each distinct valid reading, with ``first_received_at``, the earliest arrival of its copies."""
    rows = copies_together(valid_rows(raw).select(*R.RAW_KEY, "received_at"), raw.count())
    return rows.groupBy(*R.RAW_KEY).agg(F.min("received_at").alias("first_received_at"))


def active_power_readings(
    raw: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    distinct: bool = True,
    peak_factor: str = PEAK_FACTOR,
) -> DataFrame:
    """Valid readings: ``meter_id, ts, watts, step_min, kw, kwh, peak_va``.

    Copies (equal in the five raw key columns) count once. ``distinct=False`` keeps copies,
    which is only correct for order- and repeat-insensitive aggregates such as min and max.
    """
    rows = valid_rows(raw, start, end).select(*R.RAW_KEY)
    if distinct:
        rows = copies_together(rows, raw.count()).distinct()
    watts = R.parse_watts("value")
    step = R.parse_step_min("step")
    return rows.select(
        "meter_id",
        R.parse_ts("ts").alias("ts"),
        watts.alias("watts"),
        step.alias("step_min"),
        (watts / F.lit(1000.0)).alias("kw"),
        R.kwh(watts, step).alias("kwh"),
        R.peak_va(watts, peak_factor).alias("peak_va"),
    )


def latest_reading_ts(raw: DataFrame) -> dt.datetime | None:
    """Latest timestamp of any valid reading in the fleet.

    One aggregate over the pruned scan; copies cannot change a maximum, so no shuffle.
    """
    return valid_rows(raw).agg(F.max(R.parse_ts("ts")).alias("m")).first()["m"]


def trailing_window(raw: DataFrame, as_of: dt.datetime | None = None, days: int = TRAILING_DAYS):
    """``(start, end)`` of the trailing window ending at ``as_of`` (default: latest reading)."""
    end = as_of if as_of is not None else latest_reading_ts(raw)
    if end is None:
        return None, None
    return end - dt.timedelta(days=days), end


def trailing_year_readings(raw: DataFrame, as_of: dt.datetime | None = None, days: int = TRAILING_DAYS) -> DataFrame:
    """Valid readings with ``max_ts - days <= ts <= max_ts``, both ends kept."""
    start, end = trailing_window(raw, as_of, days)
    if end is None:
        return active_power_readings(raw).limit(0)
    return active_power_readings(raw, start, end)


def offpeak_slots(contracts: DataFrame, default: str = DEFAULT_OFFPEAK) -> DataFrame:
    """Per contract row: ``meter_id, slots, valid`` parsed from the ``offpeak`` text."""
    parsed = parse_offpeak("offpeak", default)
    return contracts.select("meter_id", parsed["slots"].alias("slots"), parsed["valid"].alias("valid"))


def meter_schedules(contracts: DataFrame, default: str = DEFAULT_OFFPEAK) -> DataFrame:
    """One row per contract meter: ``meter_id, slots, schedule_ok``, the slot count and the first
    slots as plain ``slot<i>_start`` / ``slot<i>_end`` columns (small; one row a meter)."""
    s = offpeak_slots(contracts, default)
    bounds = slot_bounds(F.col("slots"))
    return s.select(
        "meter_id",
        "slots",
        F.col("valid").alias("schedule_ok"),
        F.size("slots").alias("n_slots"),
        *[c for i, (a, b) in enumerate(bounds) for c in (a.alias(f"slot{i}_start"), b.alias(f"slot{i}_end"))],
    )


def default_slot_bounds(spark, default: str = DEFAULT_OFFPEAK) -> list[tuple[int, int]]:
    """The slots of the default schedule as ``(start_s, end_s)`` integers, parsed once by Spark
    with the same expression as every contract's schedule."""
    row = spark.range(1).select(parse_offpeak(F.lit(default)).alias("p")).first()["p"]
    if not row["valid"]:
        raise ValueError(f"default off-peak schedule cannot be parsed: {default!r}")
    return [(slot["start_s"], slot["end_s"]) for slot in row["slots"]]


def enrich(
    readings: DataFrame,
    contracts: DataFrame,
    default: str = DEFAULT_OFFPEAK,
    winter_months: tuple[int, ...] = WINTER_MONTHS,
) -> DataFrame:
    """Add ``season``, ``period`` and ``band`` using each meter's schedule.

    Meters without a contract use ``default``; meters whose schedule cannot be parsed are
    dropped. The per-meter schedule table is broadcast only after its size is checked;
    above the bound the join is a shuffle join whose hot keys AQE splits. Each reading is
    tested against its meter's slots with plain comparisons (see ``is_offpeak_unrolled``),
    computed once per reading in its own projection.
    """
    schedules = bounded_broadcast(meter_schedules(contracts, default))
    joined = readings.join(schedules, "meter_id", "left").where(F.coalesce(F.col("schedule_ok"), F.lit(True)))
    fallback = default_slot_bounds(readings.sparkSession, default)
    has_contract = F.col("schedule_ok").isNotNull()
    bounds = []
    for i in range(UNROLLED_SLOTS):
        d_start, d_end = fallback[i] if i < len(fallback) else (None, None)
        bounds.append(
            (
                F.when(has_contract, F.col(f"slot{i}_start")).otherwise(F.lit(d_start).cast("int")),
                F.when(has_contract, F.col(f"slot{i}_end")).otherwise(F.lit(d_end).cast("int")),
            )
        )
    fallback_array = F.array(*[F.struct(F.lit(a).alias("start_s"), F.lit(b).alias("end_s")) for a, b in fallback])
    n_slots = F.coalesce(F.col("n_slots"), F.lit(len(fallback)))
    slots = F.coalesce(F.col("slots"), fallback_array.cast(SLOT_TYPE))
    flagged = joined.select(
        *readings.columns,
        is_offpeak_unrolled(seconds_of_day("ts"), bounds, n_slots, slots).alias("_offpeak"),
        season("ts", winter_months).alias("season"),
    )
    per = F.when(F.col("_offpeak"), F.lit("HC")).otherwise(F.lit("HP"))
    return flagged.select(*readings.columns, "season", per.alias("period"), F.concat(per, F.col("season")).alias("band"))


def enriched_readings(
    raw: DataFrame,
    contracts: DataFrame,
    start=None,
    end=None,
    winter_months: tuple[int, ...] = WINTER_MONTHS,
    peak_factor: str = PEAK_FACTOR,
) -> DataFrame:
    """Valid readings with their band: ``meter_id, ts, watts, step_min, kwh, peak_va, season, period, band``."""
    r = active_power_readings(raw, start, end, peak_factor=peak_factor).drop("kw")
    return enrich(r, contracts, winter_months=winter_months)


def _lit_ts(value: dt.datetime | None) -> Column | None:
    if value is None or isinstance(value, Column):
        return value
    return ntz_literal(value)


def ntz_literal(value: dt.datetime) -> Column:
    """A naive timestamp literal built from text, so no time zone touches it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
