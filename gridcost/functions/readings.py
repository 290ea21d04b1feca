"""Parsing and validation of raw load-curve rows as column expressions.

A raw row is a *valid reading* when its quantity is active power (``PA`` after trimming and
upper-casing), its timestamp is a real ``yyyy-MM-dd HH:mm:ss`` wall-clock time, its value is
whole watts written with digits only, and its step is ``PT<n>M`` with ``n >= 1``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcost.constants import PEAK_FACTOR

TS_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
STEP_PATTERN = r"\APT[0-9]+M\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
NEGATIVE_PATTERN = r"\A-[0-9]+\z"

# Raw columns that identify one delivered reading; copies agree on all five.
RAW_KEY = ("meter_id", "ts", "quantity", "value", "step")
REQUIRED_COLUMNS = RAW_KEY


def quantity_code(quantity: str | Column = "quantity") -> Column:
    return F.upper(F.trim(_col(quantity)))


def is_active_power(quantity: str | Column = "quantity") -> Column:
    return F.coalesce(quantity_code(quantity) == F.lit("PA"), F.lit(False))


def is_digits(c: Column) -> Column:
    """Non-empty and made of ASCII digits only."""
    return c.rlike(DIGITS_PATTERN)


def parse_ts(ts: str | Column = "ts") -> Column:
    """Naive wall-clock timestamp, or null unless the text is exactly a real ``yyyy-MM-dd HH:mm:ss``.

    The cast to ``timestamp_ntz`` never applies a time zone, so DST changes cannot move a value.
    """
    c = _col(ts)
    return F.when(c.rlike(TS_PATTERN), c.try_cast("timestamp_ntz"))


def parse_watts(value: str | Column = "value") -> Column:
    """Whole watts from digits-only text, else null."""
    c = _col(value)
    return F.when(is_digits(c), c.try_cast("bigint"))


def parse_step_min(step: str | Column = "step") -> Column:
    """Minutes of a ``PT<n>M`` step with ``n >= 1``, else null."""
    c = _col(step)
    n = F.substring(c, F.lit(3), F.length(c) - 3).try_cast("int")
    return F.when(c.rlike(STEP_PATTERN) & (n >= 1), n)


def is_valid_reading(
    quantity: str | Column = "quantity",
    ts: str | Column = "ts",
    value: str | Column = "value",
    step: str | Column = "step",
) -> Column:
    return (
        is_active_power(quantity)
        & parse_ts(ts).isNotNull()
        & parse_watts(value).isNotNull()
        & parse_step_min(step).isNotNull()
    )


def peak_va(watts: str | Column = "watts", factor: str = PEAK_FACTOR) -> Column:
    """Estimated apparent power in whole VA: watts x ``factor`` (decimal text), rounded half up, in
    integer arithmetic."""
    w = _col(watts)
    exact = Fraction(factor)
    if exact <= 0:
        raise ValueError(f"the peak factor must be above 0, not {factor}")
    whole, rest = divmod(exact.numerator, exact.denominator)
    return w * whole + idiv(w * rest + exact.denominator // 2, exact.denominator)


def idiv(numerator: Column, denominator: int) -> Column:
    """Floor division of a non-negative long by a small positive integer, exact for any long."""
    return F.call_function("div", numerator, F.lit(denominator))


def ceil_kilo(va: str | Column) -> Column:
    """Whole kVA (or kW) rounded up: ``(va + 999) div 1000``. ``va > 1000 * P`` iff ``ceil_kilo(va) > P``."""
    return idiv(_col(va) + 999, 1000)


def floor_kilo(va: str | Column) -> Column:
    """Whole kVA rounded down. ``va >= 1000 * T`` iff ``floor_kilo(va) >= T``."""
    return idiv(_col(va), 1000)


def watt_minutes(watts: str | Column = "watts", step_min: str | Column = "step_min") -> Column:
    """Energy of one reading in watt-minutes, exact in integer arithmetic (kWh = Wmin / 60000)."""
    return _col(watts) * _col(step_min).cast("long")


def kwh(watts: str | Column = "watts", step_min: str | Column = "step_min") -> Column:
    return watt_minutes(watts, step_min) / F.lit(60000.0)


def rejection_reasons(
    quantity: str | Column = "quantity",
    ts: str | Column = "ts",
    value: str | Column = "value",
    step: str | Column = "step",
) -> Column:
    """Sorted array of every reason a raw row cannot be used; empty for a valid reading."""
    v = _col(value)
    is_null = v.isNull()
    is_nan = F.upper(v) == F.lit("NAN")
    is_negative = v.rlike(NEGATIVE_PATTERN)
    digits_only = is_digits(v)
    reasons = F.array(
        F.when(~is_active_power(quantity), F.lit("not_active")),
        F.when(parse_ts(ts).isNull(), F.lit("bad_ts")),
        F.when(is_null, F.lit("null_value")),
        F.when(~is_null & is_nan, F.lit("nan_value")),
        F.when(~is_null & is_negative, F.lit("negative_value")),
        F.when(~is_null & ~is_nan & ~is_negative & (~digits_only | parse_watts(v).isNull()), F.lit("bad_value")),
        F.when(parse_step_min(step).isNull(), F.lit("bad_step")),
    )
    return F.array_sort(F.array_compact(reasons))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
