"""Jobs over the raw load curve: validation, readings, profiles and duration curves.

Each function takes ``(spark, tables_dir)`` - the folder holding the input tables as
``<name>.parquet`` - and returns a DataFrame. Jobs whose purpose includes a written output
(quarantine tables) write it to a fresh run folder under the shared work folder and return
the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcost.operators import duration as D
from gridcost.operators import profile as P
from gridcost.operators import readings as RD
from gridcost.session import new_run_dir
from gridcost.sources import tables as T
from gridcost.sources.tables import write_and_read


def trailing_inputs(spark: SparkSession, tables_dir: str, as_of=None, clean: DataFrame | None = None):
    """``(raw, contracts, (start, end), trailing enriched readings)`` of a tables folder.

    ``clean`` - readings already validated and de-duplicated (for example the table kept by the
    curve ingestion stream: ``meter_id, ts, watts, step_min, kwh, peak_va``) - replaces the raw
    curve; the job then needs no de-duplication shuffle.
    """
    raw = T.load_curve(spark, tables_dir)
    contracts = T.contracts(spark, tables_dir)
    if clean is not None:
        readings = clean.select("meter_id", "ts", "watts", "step_min", "kwh", "peak_va")
        end = as_of if as_of is not None else readings.agg(F.max("ts").alias("m")).first()["m"]
        if end is None:
            return raw, contracts, (None, None), RD.enrich(readings, contracts).limit(0)
        start, end = RD.trailing_window(raw, end)
        window = readings.where(F.col("ts").between(RD.ntz_literal(start), RD.ntz_literal(end)))
        return raw, contracts, (start, end), RD.enrich(window, contracts)
    start, end = RD.trailing_window(raw, as_of)
    if end is None:
        return raw, contracts, (None, None), RD.enriched_readings(raw, contracts).limit(0)
    return raw, contracts, (start, end), RD.enriched_readings(raw, contracts, start, end)


def trailing_state(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    budget_h: float = D.DEFAULT_BUDGET_H,
    clean: DataFrame | None = None,
):
    """Per-meter state (profile, histograms, seeds) of the trailing year, and its inputs.

    The state is written once as a table in the shared work folder and read back: it is one
    compact row per meter, every scenario job branches from it several times, and later stages
    restart from it rather than from the curve when an executor is lost.
    """
    raw, contracts, window, enriched = trailing_inputs(spark, tables_dir, as_of, clean)
    hist = P.kva_histogram(enriched)
    state = write_and_read(P.meter_state(hist, budget_h), new_run_dir(spark, "meter_state"))
    return raw, contracts, window, hist, state


def load_curve_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit row of the curve input, written to ``out_dir`` (default: a fresh run folder) as the
    record of the check; raises afterwards when columns are missing or no ``PA`` row exists."""
    raw = T.load_curve(spark, tables_dir)
    audit = write_and_read(RD.load_curve_check(raw), out_dir or new_run_dir(spark, "load_curve_check"))
    if not audit.first()["passed"]:
        RD.require_load_curve(raw)
    return audit


def reading_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine every unusable raw row with its reasons; returns the written quarantine table."""
    raw = T.load_curve(spark, tables_dir)
    path = out_dir or new_run_dir(spark, "reading_quarantine")
    return write_and_read(RD.reading_validation(raw), path)


def active_power_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RD.active_power_readings(T.load_curve(spark, tables_dir))


def trailing_year_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RD.trailing_year_readings(T.load_curve(spark, tables_dir))


def offpeak_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RD.offpeak_slots(T.contracts(spark, tables_dir))


def enriched_readings(spark: SparkSession, tables_dir: str, **assumptions) -> DataFrame:
    """Readings with their tariff band; ``assumptions``: other ``winter_months`` or ``peak_factor``."""
    return RD.enriched_readings(T.load_curve(spark, tables_dir), T.contracts(spark, tables_dir), **assumptions)


def meter_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.meter_span(T.load_curve(spark, tables_dir))


def coverage_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.coverage_flags(T.load_curve(spark, tables_dir))


def curve_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.curve_summary(RD.active_power_readings(T.load_curve(spark, tables_dir)))


def meter_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.meter_list(T.load_curve(spark, tables_dir), new_run_dir(spark, "meter_list"))


def band_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, _, enriched = trailing_inputs(spark, tables_dir)
    return P.band_totals(P.kva_histogram(enriched))


def meter_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.meter_profile(trailing_state(spark, tables_dir)[4])


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, (start, end), _, state = trailing_state(spark, tables_dir)
    return P.fleet_summary(P.meter_profile(state), start, end)


def level_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, _, enriched = trailing_inputs(spark, tables_dir)
    return D.level_durations(P.band_levels(enriched))


def duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, _, enriched = trailing_inputs(spark, tables_dir)
    return D.duration_curve(P.band_levels(enriched))


def duration_curve_head(spark: SparkSession, tables_dir: str, max_h: float = 50) -> DataFrame:
    return D.duration_curve_head(duration_curve(spark, tables_dir), max_h)


def power_histogram(spark: SparkSession, tables_dir: str, max_h: float = 50) -> DataFrame:
    return D.power_histogram(duration_curve_head(spark, tables_dir, max_h))


def threshold_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, _, enriched = trailing_inputs(spark, tables_dir)
    return D.threshold_bounds(P.kva_histogram(enriched))


def hours_at_or_above(spark: SparkSession, tables_dir: str, threshold_kva: int | None = None) -> DataFrame:
    _, _, _, enriched = trailing_inputs(spark, tables_dir)
    levels = P.band_levels(enriched)
    bounds = D.threshold_bounds(levels.select("meter_id", F.col("peak_va").alias("min_peak_va"),
                                              F.col("peak_va").alias("max_peak_va")))
    return D.hours_at_or_above(levels, bounds, threshold_kva)


def seed_powers(spark: SparkSession, tables_dir: str, budget_h: float = D.DEFAULT_BUDGET_H) -> DataFrame:
    return D.seed_powers(trailing_state(spark, tables_dir, budget_h=budget_h)[4])


def cascaded_seed_powers(spark: SparkSession, tables_dir: str, floor_kva: int = 36) -> DataFrame:
    return D.cascaded_seed_powers(trailing_state(spark, tables_dir)[4], floor_kva)
