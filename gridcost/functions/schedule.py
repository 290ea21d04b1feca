"""Off-peak schedules, seasons and tariff bands as column expressions.

A schedule is text such as ``(02h00 - 07h00); (13h00 - 16h00)``. It parses into an array of
slots ``struct<start_s:int, end_s:int>`` (seconds since midnight). A time of day ``t`` is
off-peak (``HC``) when a slot holds it with both ends included; a slot whose start is not
before its end wraps past midnight, so ``00h00-00h00`` covers the whole day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcost.constants import DEFAULT_OFFPEAK, WINTER_MONTHS

SLOT_PATTERN = r"^([01][0-9]|2[0-3])[hH]([0-5][0-9])-([01][0-9]|2[0-3])[hH]([0-5][0-9])$"
SLOT_TYPE = "array<struct<start_s:int,end_s:int>>"


def parse_offpeak(text: str | Column = "offpeak", default: str = DEFAULT_OFFPEAK) -> Column:
    """``struct<slots, valid>`` parsed from schedule text.

    Null text means ``default``. White space and parentheses are removed, the text is split
    on ``;`` and pieces without ``-`` are skipped; every other piece must be ``HHhMM-HHhMM``.
    Blank text gives no slots. When any kept piece is malformed, ``valid`` is false and
    ``slots`` is null.
    """
    c = F.col(text) if isinstance(text, str) else text
    cleaned = F.regexp_replace(F.coalesce(c, F.lit(default)), r"[\s()]", "")
    pieces = F.filter(F.split(cleaned, ";", -1), lambda p: p.contains("-"))
    valid = F.forall(pieces, lambda p: p.rlike(SLOT_PATTERN))

    def to_slot(p: Column) -> Column:
        def part(i: int) -> Column:
            return F.regexp_extract(p, SLOT_PATTERN, i).cast("int")

        return F.struct(
            (part(1) * 3600 + part(2) * 60).alias("start_s"),
            (part(3) * 3600 + part(4) * 60).alias("end_s"),
        )

    slots = F.when(valid, F.transform(pieces, to_slot))
    return F.struct(slots.alias("slots"), valid.alias("valid"))


def seconds_of_day(ts: str | Column = "ts") -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def is_offpeak(tod: Column, slots: Column) -> Column:
    """True when ``tod`` (seconds of day) lies in a slot, ends included, wrapping past midnight."""

    def in_slot(s: Column) -> Column:
        start, end = s["start_s"], s["end_s"]
        return F.when(start < end, (tod >= start) & (tod <= end)).otherwise((tod >= start) | (tod <= end))

    return F.coalesce(F.exists(slots, in_slot), F.lit(False))


UNROLLED_SLOTS = 4


def slot_bounds(slots: Column, k: int = UNROLLED_SLOTS) -> list[tuple[Column, Column]]:
    """``(start_s, end_s)`` of the first ``k`` slots as plain columns (null when absent)."""
    return [(F.get(slots, i)["start_s"], F.get(slots, i)["end_s"]) for i in range(k)]


def is_offpeak_unrolled(tod: Column, bounds: list[tuple[Column, Column]], n_slots: Column, slots: Column) -> Column:
    """:func:`is_offpeak` for slots given as columns: plain comparisons inside generated code.

    Schedules with more slots than ``bounds`` fall back to the array test. Computing the bounds
    once per meter and comparing per reading avoids evaluating a higher-order function (which
    Spark interprets row by row) for every reading.
    """

    def in_slot(start: Column, end: Column) -> Column:
        hit = F.when(start < end, (tod >= start) & (tod <= end)).otherwise((tod >= start) | (tod <= end))
        return F.coalesce(hit, F.lit(False))

    unrolled = F.lit(False)
    for start, end in bounds:
        unrolled = unrolled | in_slot(start, end)
    return F.when(n_slots <= len(bounds), unrolled).otherwise(is_offpeak(tod, slots))


def season(ts: str | Column = "ts", winter_months: tuple[int, ...] = WINTER_MONTHS) -> Column:
    """``H`` (winter, by default November to March) or ``B`` (low season)."""
    return season_of_month(F.month(F.col(ts) if isinstance(ts, str) else ts), winter_months)


def season_of_month(month: Column, winter_months: tuple[int, ...] = WINTER_MONTHS) -> Column:
    if not set(winter_months) <= set(range(1, 13)):
        raise ValueError(f"winter months are numbers from 1 to 12, not {winter_months}")
    return F.when(month.isin(*winter_months), F.lit("H")).otherwise(F.lit("B"))


def period(ts: str | Column, slots: Column) -> Column:
    """``HC`` (off-peak) or ``HP`` (peak)."""
    return F.when(is_offpeak(seconds_of_day(ts), slots), F.lit("HC")).otherwise(F.lit("HP"))


def band(ts: str | Column, slots: Column) -> Column:
    """Tariff band: period followed by season (``HPH``, ``HCH``, ``HPB`` or ``HCB``)."""
    return F.concat(period(ts, slots), season(ts))
