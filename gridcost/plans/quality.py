"""Data-quality, overrun-monitoring and fleet-view jobs over the raw curve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridcost.operators import fleet as FL
from gridcost.operators import notices as N
from gridcost.operators import overruns as OV
from gridcost.operators import quality as Q
from gridcost.operators import readings as RD
from gridcost.operators import scenarios as S
from gridcost.operators.readings import ntz_literal
from gridcost.session import new_run_dir
from gridcost.sources import tables as T
from gridcost.sources.tables import write_and_read


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RD.active_power_readings(T.load_curve(spark, tables_dir))


def _coverage(spark: SparkSession, tables_dir: str, min_gap_min: int = 60) -> DataFrame:
    return Q.reading_coverage(RD.active_power_readings(T.load_curve(spark, tables_dir), distinct=False), min_gap_min)


def reading_gaps(spark: SparkSession, tables_dir: str, min_gap_min: int = 60) -> DataFrame:
    """Stretches of more than ``min_gap_min`` minutes without readings, per meter."""
    return Q.reading_gaps(_coverage(spark, tables_dir, min_gap_min))


def reading_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the expected time that each meter's readings cover."""
    return Q.reading_completeness(_coverage(spark, tables_dir))


def duplicate_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_reading_report(T.load_curve(spark, tables_dir))


def late_reading_report(spark: SparkSession, tables_dir: str, late_after_h: float = 72) -> DataFrame:
    return Q.late_reading_report(Q.first_received(T.load_curve(spark, tables_dir)), late_after_h)


def reading_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole data-quality job: quarantine unusable rows, then write the per-meter report."""
    out = out_dir or new_run_dir(spark, "reading_quality_report")
    raw = T.load_curve(spark, tables_dir)
    RD.reading_validation(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return write_and_read(Q.reading_quality_report(raw), f"{out}/report")


def monthly_overruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overrun hours and cost per month at the current powers, for meters whose current
    contract is usable and who have a trailing-year profile."""
    raw = T.load_curve(spark, tables_dir)
    contracts = T.contracts(spark, tables_dir)
    start, end = RD.trailing_window(raw)
    if end is None:  # no valid reading: any window is as empty
        start = end = dt.datetime(1970, 1, 1)
    bins = OV.monthly_bins(RD.enriched_readings(raw, contracts), (ntz_literal(start), ntz_literal(end)))
    bins = write_and_read(bins, new_run_dir(spark, "monthly_bins"))
    profiled = bins.where("in_window").select("meter_id").distinct()
    current = S.current_contracts(contracts).join(profiled, "meter_id", "left_semi")
    return OV.monthly_overruns(bins, current, T.tariff_rates(spark, tables_dir))


def hourly_overruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OV.hourly_overruns(_readings(spark, tables_dir), T.contracts(spark, tables_dir))


def invoice_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OV.invoice_reconciliation(T.invoices(spark, tables_dir), monthly_overruns(spark, tables_dir))


def fleet_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.fleet_hourly_load(_readings(spark, tables_dir))


def approx_power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.approx_power_quantiles(_readings(spark, tables_dir))


def approx_active_meters_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = N.notice_files(T.notices(spark, tables_dir))
    return FL.active_meters_by_month(_readings(spark, tables_dir), files)
