"""Candidate contracts per meter: current, small-supply, ladder and exhaustive scenarios.

Scenarios are generated from one row per meter (its profile, histograms and seeds, joined to
its current contract). All of a meter's scenarios are built as one array and ``posexplode``d,
so the per-meter rank is the array position: no window and no shuffle. Overrun minutes are
looked up in the meter's whole-kVA histograms before that, so no scenario row carries a histogram.
Row counts per meter are bounded by the power range (at most 99 small candidates and
``2 * (p_hph - 35)`` ladder candidates), never by the curve length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcost.constants import BANDS, KNOWN_TARIFFS, LARGE_FLOOR_KVA, LARGE_TARIFFS, SMALL_MAX_KVA, SMALL_TARIFFS
from gridcost.operators.duration import cascaded_seed_columns
from gridcost.operators.profile import minutes_above, search_steps
from gridcost.session import bounded_broadcast

P_COLS = ("p_hph", "p_hch", "p_hpb", "p_hcb")
SCENARIO_COLS = ("meter_id", "origin", "tariff", "power_kva", *P_COLS, "iteration", "is_current")


def clean_tariff(c: str | Column = "tariff") -> Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def current_contracts(contracts: DataFrame) -> DataFrame:
    """Usable current contracts as four band powers: ``meter_id, tariff, power_kva, p_* x4``.

    Small tariffs copy their one power to every band; large tariffs keep their band powers
    as given and take ``p_hcb`` as headline. Unknown tariffs and missing powers are dropped.
    """
    t = clean_tariff("tariff")
    small = t.isin(*SMALL_TARIFFS)
    out = contracts.select(
        "meter_id",
        t.alias("tariff"),
        F.when(small, F.col("power_kva")).otherwise(F.col("p_hcb")).cast("int").alias("power_kva"),
        *[F.when(small, F.col("power_kva")).otherwise(F.col(p)).cast("int").alias(p) for p in P_COLS],
    )
    complete = F.col("p_hph").isNotNull() & F.col("p_hch").isNotNull() & F.col("p_hpb").isNotNull()
    complete = complete & F.col("p_hcb").isNotNull() & F.col("power_kva").isNotNull()
    return out.where(F.col("tariff").isin(*KNOWN_TARIFFS) & complete)


def _scenario(origin, tariff, power, p1, p2, p3, p4, iteration, is_current) -> Column:
    return F.struct(
        F.lit(origin).alias("origin"),
        (tariff if isinstance(tariff, Column) else F.lit(tariff)).alias("tariff"),
        power.cast("int").alias("power_kva"),
        p1.cast("int").alias("p_hph"),
        p2.cast("int").alias("p_hch"),
        p3.cast("int").alias("p_hpb"),
        p4.cast("int").alias("p_hcb"),
        (iteration if iteration is not None else F.lit(None)).cast("int").alias("iteration"),
        is_current.alias("is_current"),
    )


def _matches_current(tariff: Column, p1, p2, p3, p4) -> Column:
    eq = (
        (F.col("cur_tariff") == tariff)
        & (F.col("cur_p_hph") == p1)
        & (F.col("cur_p_hch") == p2)
        & (F.col("cur_p_hpb") == p3)
        & (F.col("cur_p_hcb") == p4)
    )
    return F.coalesce(eq, F.lit(False))


def _seq(lo: Column, hi: Column) -> Column:
    """``sequence(lo, hi)`` that is empty, not descending, when ``lo > hi``."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def with_current(state: DataFrame, contracts: DataFrame, floor_kva: int = LARGE_FLOOR_KVA) -> DataFrame:
    """The meter state joined to its current contract (``cur_*``) and cascaded seeds (``c_*``)."""
    cur = current_contracts(contracts).select(
        "meter_id",
        F.col("tariff").alias("cur_tariff"),
        F.col("power_kva").alias("cur_power_kva"),
        *[F.col(p).alias(f"cur_{p}") for p in P_COLS],
    )
    return with_seeds(state, floor_kva).join(bounded_broadcast(cur), "meter_id", "left")


def with_seeds(state: DataFrame, floor_kva: int) -> DataFrame:
    """The state with its cascaded seed powers as ``c_p_*`` columns (a projection, no join)."""
    return state.withColumns({f"c_{name}": c for name, c in cascaded_seed_columns(floor_kva).items()})


def scenario_array(
    p_min: int = 3, p_max: int = 250, floor_kva: int = LARGE_FLOOR_KVA, small_max: int = SMALL_MAX_KVA
) -> Column:
    """All scenarios of one meter row, in rank order: current, small by power then tariff,
    ladder by iteration then tariff."""
    cur = F.when(
        F.col("cur_tariff").isNotNull(),
        F.array(
            _scenario(
                "current",
                F.col("cur_tariff"),
                F.col("cur_power_kva"),
                F.col("cur_p_hph"),
                F.col("cur_p_hch"),
                F.col("cur_p_hpb"),
                F.col("cur_p_hcb"),
                None,
                F.lit(True),
            )
        ),
    ).otherwise(F.array())

    small_hi = min(small_max, p_max)
    small_powers = _seq(F.lit(p_min), F.lit(small_hi))

    def small_of(p):
        return F.transform(
            F.array(*[F.lit(t) for t in SMALL_TARIFFS]),
            lambda t: _scenario("small", t, p, p, p, p, p, None, _matches_current(t, p, p, p, p)),
        )

    small = F.filter(
        F.flatten(F.transform(small_powers, small_of)),
        lambda s: (s["power_kva"].cast("long") * 1000 >= F.col("peak_va")) | s["is_current"],
    )

    def ladder_of(i):
        ps = [F.col(f"c_{p}") - i for p in P_COLS]
        return F.transform(
            F.array(*[F.lit(t) for t in LARGE_TARIFFS]),
            lambda t: _scenario("ladder", t, ps[3], *ps, i, _matches_current(t, *ps)),
        )

    ladder = F.flatten(F.transform(_seq(F.lit(0), F.col("c_p_hph") - floor_kva), ladder_of))
    return F.concat(cur, small, ladder)


HIST_COLS = tuple(f"hist_{b.lower()}" for b in BANDS)


def overrun_columns(scenario: Column | None = None, steps: Column | None = None) -> list[Column]:
    """Minutes strictly above each band's power (``over_<band>``), from the row's histograms; the
    powers are columns, or fields of ``scenario``."""
    powers = [F.col(p) if scenario is None else scenario[p] for p in P_COLS]
    return [minutes_above(F.col(h), p, steps).alias(o) for h, p, o in zip(HIST_COLS, powers, OVER_COLS, strict=True)]


ENERGY_COLS = tuple(f"kwh_{b.lower()}" for b in BANDS)
OVER_COLS = tuple(f"over_{b.lower()}" for b in BANDS)


def scenario_usage(
    state: DataFrame, contracts: DataFrame, p_min: int = 3, p_max: int = 250, floor_kva: int = LARGE_FLOOR_KVA
) -> DataFrame:
    """Every scenario with its rank, the meter's floored band energies and overrun minutes.

    Columns: scenario columns, ``rank``, ``kwh_<band>`` x4 and ``over_<band>`` x4.
    """
    base = with_current(state, contracts, floor_kva).withColumn("steps", search_steps(*[F.col(h) for h in HIST_COLS]))
    own = [c for c in SCENARIO_COLS if c != "meter_id"]

    def with_overruns(s: Column) -> Column:
        return F.struct(*[s[c].alias(c) for c in own], *overrun_columns(s, F.col("steps")))

    exploded = base.select(
        "meter_id",
        *ENERGY_COLS,
        F.posexplode(F.transform(scenario_array(p_min, p_max, floor_kva), with_overruns)).alias("pos", "s"),
    )
    return exploded.select(
        "meter_id",
        *[f"s.{c}" for c in own],
        (F.col("pos") + 1).cast("int").alias("rank"),
        *ENERGY_COLS,
        *[f"s.{c}" for c in OVER_COLS],
    )


def all_scenarios(usage: DataFrame) -> DataFrame:
    return usage.select(*SCENARIO_COLS, "rank")


def current_scenarios(usage: DataFrame) -> DataFrame:
    return usage.where(F.col("origin") == "current").select(*SCENARIO_COLS)


def ladder_scenarios(usage: DataFrame) -> DataFrame:
    return usage.where(F.col("origin") == "ladder").select(*SCENARIO_COLS)


def small_supply_scenarios(usage: DataFrame) -> DataFrame:
    return usage.where(F.col("origin") == "small").select(*SCENARIO_COLS)


def band_overrun_hours(usage: DataFrame) -> DataFrame:
    """Hours strictly above each band power, per distinct set of band powers of a meter."""
    hours = [(F.col(c) / F.lit(60.0)).alias(c.replace("over_", "h_")) for c in OVER_COLS]
    total = sum((F.col(c) for c in OVER_COLS), F.lit(0).cast("long")) / F.lit(60.0)
    return usage.select("meter_id", *P_COLS, *hours, total.alias("overrun_h")).dropDuplicates(["meter_id", *P_COLS])


def power_label(tariff: str | Column = "tariff") -> Column:
    """``a / b / c / d kVA`` for large tariffs, ``p kVA`` otherwise."""
    t = F.col(tariff) if isinstance(tariff, str) else tariff
    four = F.concat_ws(" / ", *[F.col(p).cast("string") for p in P_COLS])
    return F.when(t.startswith("BTSUP"), F.concat(four, F.lit(" kVA"))).otherwise(
        F.concat(F.col("power_kva").cast("string"), F.lit(" kVA"))
    )


def power_labels(scenarios: DataFrame) -> DataFrame:
    return scenarios.select("meter_id", "rank", power_label().alias("label"))


# -- exhaustive search --------------------------------------------------------------------------


def exhaustive_bounds(radius: int = 2, floor_kva: int = LARGE_FLOOR_KVA) -> list[tuple[Column, Column]]:
    """``(lo, hi)`` per band around the cascaded seeds ``c_p_*``."""
    return [
        (F.greatest(F.lit(floor_kva), F.col(f"c_{p}") - radius), F.col(f"c_{p}") + radius) for p in P_COLS
    ]


def ordered_tuple_count(bounds: list[tuple[Column, Column]]) -> Column:
    """Number of non-decreasing 4-tuples inside per-band bounds, by dynamic programming over
    the bands (quadratic in the band width, without enumerating tuples)."""
    lo1, hi1 = bounds[0]
    counts = F.transform(_seq(lo1, hi1), lambda v: F.struct(v.alias("v"), F.lit(1).cast("long").alias("c")))
    def extend(prev: Column):
        def count_at(v: Column) -> Column:
            below = F.filter(prev, lambda x: x["v"] <= v)
            return F.struct(v.alias("v"), F.aggregate(below, F.lit(0).cast("long"), lambda a, x: a + x["c"]).alias("c"))

        return count_at

    for lo, hi in bounds[1:]:
        counts = F.transform(_seq(lo, hi), extend(counts))
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x["c"])


def exhaustive_usage(
    state: DataFrame,
    contracts: DataFrame,
    radius: int = 2,
    floor_kva: int = LARGE_FLOOR_KVA,
    cap: int = 200_000,
):
    """``(usage, rejected)``: every ordered tuple within the bounds, under both large tariffs, with
    energies and overrun minutes; and a report of the meters whose tuple count exceeds ``cap``,
    which have all their tuples too."""
    base = with_current(state, contracts, floor_kva)
    bounds = exhaustive_bounds(radius, floor_kva)
    counted = base.withColumn("tuples", ordered_tuple_count(bounds))
    rejected = counted.where(F.col("tuples") > cap).select("meter_id", "tuples")

    def with_minutes(hist: str):
        return lambda power: F.struct(power.alias("kva"), minutes_above(F.col(hist), power).alias("over"))

    t, above = counted, F.lit(0)
    for p, over, hist, (lo, hi) in zip(P_COLS, OVER_COLS, HIST_COLS, bounds, strict=True):
        # Each band's powers are looked up as they are listed, once for all tuples that go on from there.
        t = t.withColumn(p, F.explode(F.transform(_seq(F.greatest(above, lo), hi), with_minutes(hist))))
        t = t.withColumn(over, F.col(p)["over"]).withColumn(p, F.col(p)["kva"])
        above = F.col(p)
    t = t.withColumn("tariff", F.explode(F.array(*[F.lit(x) for x in LARGE_TARIFFS])))
    ps = [F.col(p) for p in P_COLS]
    usage = t.select(
        "meter_id",
        F.lit("exhaustive").alias("origin"),
        "tariff",
        F.col("p_hcb").alias("power_kva"),
        *P_COLS,
        F.lit(None).cast("int").alias("iteration"),
        _matches_current(F.col("tariff"), *ps).alias("is_current"),
        F.lit(None).cast("int").alias("rank"),
        *ENERGY_COLS,
        *OVER_COLS,
    )
    return usage, rejected


def exhaustive_scenarios(usage: DataFrame) -> DataFrame:
    return usage.select(*SCENARIO_COLS)
