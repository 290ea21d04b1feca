"""Contract-optimisation jobs: scenarios, pricing and recommendations for the whole fleet.

Plan of the flagship job (:func:`multiband_contract_study`) at scale::

    scan curve (5 columns) -> validity + trailing-window predicate -> distinct copies (shuffle 1,
    spread over all key columns) -> band via broadcast, size-checked schedules ->
    partial aggregate to whole-kVA histograms (shuffle 2, compact) -> one row per meter
    (shuffle 3, compact) -> posexplode scenarios -> broadcast rates -> price ->
    written priced table -> per-meter min (partial aggregate) -> written recommendations.

Only shuffle 1 moves the raw volume; everything after it is bounded by meters x power range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcost.constants import LARGE_FLOOR_KVA, PERIOD_START
from gridcost.operators import assumptions as A
from gridcost.operators import choice as C
from gridcost.operators import contracts as K
from gridcost.operators import pricing as PR
from gridcost.operators import readings as RD
from gridcost.operators import scenarios as S
from gridcost.operators import search as L
from gridcost.operators.profile import meter_profile, meter_state
from gridcost.plans.curves import trailing_inputs, trailing_state
from gridcost.session import new_run_dir
from gridcost.sources import tables as T
from gridcost.sources.keyed import merge_by_key
from gridcost.sources.tables import write_and_read
from gridcost.operators.readings import ntz_literal


def scenario_inputs(spark: SparkSession, tables_dir: str, as_of=None, clean: DataFrame | None = None):
    """``(state, contracts, rates, window)`` for scenario work over the trailing year."""
    _, contracts, window, _, state = trailing_state(spark, tables_dir, as_of, clean=clean)
    return state, contracts, T.tariff_rates(spark, tables_dir), window


def scenario_usage(spark: SparkSession, tables_dir: str, as_of=None):
    state, contracts, rates, window = scenario_inputs(spark, tables_dir, as_of)
    return S.scenario_usage(state, contracts), rates, window


def priced(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    usage, rates, _ = scenario_usage(spark, tables_dir, as_of)
    return PR.price(usage, rates)


def current_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.current_scenarios(scenario_usage(spark, tables_dir)[0])


def ladder_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ladder_scenarios(scenario_usage(spark, tables_dir)[0])


def small_supply_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small-supply candidates: whole powers 3-35 kVA under the three small tariffs, kept when
    the power covers the meter's peak or equals its current contract."""
    return S.small_supply_scenarios(scenario_usage(spark, tables_dir)[0])


def all_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.all_scenarios(scenario_usage(spark, tables_dir)[0])


def band_overrun_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.band_overrun_hours(scenario_usage(spark, tables_dir)[0])


def power_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.power_labels(S.all_scenarios(scenario_usage(spark, tables_dir)[0]))


def scenario_rates(spark: SparkSession, tables_dir: str, period_start=PERIOD_START) -> DataFrame:
    usage, rates, _ = scenario_usage(spark, tables_dir)
    return PR.scenario_rates(S.all_scenarios(usage), rates, period_start)


def priced_scenarios(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price every scenario and write the priced table; returns the written table."""
    path = out_dir or new_run_dir(spark, "priced_scenarios")
    return write_and_read(priced(spark, tables_dir), path)


def multiband_contract_study(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    as_of=None,
    exclude_current: bool = False,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Whole fleet job: raw curves, contracts and rates to each meter's cheapest band powers
    and tariff, with the saving against its current contract.

    Writes under ``out_dir`` (default: a fresh run folder): ``quarantine`` (unusable rows with
    reasons), ``schedule_rejects`` (contracts whose schedule cannot be parsed),
    ``priced_scenarios`` and ``recommendations``; returns the recommendations table.
    Fails before any pricing when the curve lacks required columns or ``PA`` rows, or when a
    tariff has several rates in force; and while pricing when a scenario's tariff has none.

    With ``clean`` (the readings table kept by the curve ingestion stream, which already holds
    each valid reading once and quarantined the rest) the raw curve is not read at all: no
    quarantine pass and no de-duplication shuffle.
    """
    out = out_dir or new_run_dir(spark, "multiband_contract_study")
    contracts = T.contracts(spark, tables_dir)
    rates = T.tariff_rates(spark, tables_dir)
    PR.rates_in_force(rates, PERIOD_START)
    state_as_of = as_of
    if clean is None:
        latest = RD.quarantine_and_check(T.load_curve(spark, tables_dir), f"{out}/quarantine")
        state_as_of = as_of if as_of is not None else latest
    bad_schedules = K.contract_validation(contracts).where(F.array_contains("reasons", "bad_schedule"))
    bad_schedules.write.mode("errorifexists").parquet(f"{out}/schedule_rejects")
    state, _, _, _ = scenario_inputs(spark, tables_dir, state_as_of, clean)
    priced_df = write_and_read(
        PR.price(S.scenario_usage(state, contracts), rates), f"{out}/priced_scenarios"
    )
    return write_and_read(C.recommend(priced_df, exclude_current), f"{out}/recommendations")


def recommendation_excluding_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendation where the current contract never competes (the runner-up wins)."""
    return C.recommend(priced(spark, tables_dir), exclude_current=True)


def best_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.best_contract(priced(spark, tables_dir))


def best_per_tariff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.best_per_tariff(priced(spark, tables_dir))


def cost_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_curve(priced(spark, tables_dir))


def scenario_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.scenario_summary(priced(spark, tables_dir))


def fleet_savings_by_tariff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fleet_savings_by_tariff(C.recommend(priced(spark, tables_dir)))


def exhaustive_scenarios(
    spark: SparkSession, tables_dir: str, radius: int = 2, cap: int = 200_000, out_dir: str | None = None
) -> DataFrame:
    """Every ordered band-power tuple around the cascaded seeds; meters over ``cap`` tuples
    keep theirs and are also written to a report."""
    state, contracts, _, _ = scenario_inputs(spark, tables_dir)
    usage, rejected = S.exhaustive_usage(state, contracts, radius, LARGE_FLOOR_KVA, cap)
    rejected.write.mode("errorifexists").parquet(out_dir or new_run_dir(spark, "exhaustive_rejects"))
    return S.exhaustive_scenarios(usage)


def exhaustive_contract_search(
    spark: SparkSession, tables_dir: str, radius: int = 2, cap: int = 200_000
) -> DataFrame:
    """Price every exhaustive tuple and compare each meter's best with the ladder's best."""
    state, contracts, rates, _ = scenario_inputs(spark, tables_dir)
    usage, _ = S.exhaustive_usage(state, contracts, radius, LARGE_FLOOR_KVA, cap)
    ex_priced = PR.price(usage, rates)
    ladder_priced = PR.price(S.scenario_usage(state, contracts), rates)
    return C.exhaustive_search_summary(ex_priced, ladder_priced)


def local_search_powers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band powers improved one kVA at a time from the cascaded seeds, per large tariff."""
    state, contracts, rates, _ = scenario_inputs(spark, tables_dir)
    return L.local_search_powers(state, contracts, rates)


def local_search_against_optimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest band powers there are, per meter and large tariff, next to what the local search found.

    The search must first solve a case worked out by hand; the job stops if it doesn't.
    """
    L.check_search(spark)
    state, contracts, rates, _ = scenario_inputs(spark, tables_dir)
    found = L.local_search_powers(state, contracts, rates).select(
        "meter_id", "tariff", F.col("total_eur").alias("search_total_eur")
    )
    return L.cheapest_powers(state, rates).join(found, ["meter_id", "tariff"]).select(
        "*", (F.col("search_total_eur") - F.col("total_eur") < 0.005).alias("at_optimum")
    )


def assumption_study(
    spark: SparkSession, tables_dir: str, cases: tuple[A.Case, ...] = A.CASES, as_of=None, clean: DataFrame | None = None
) -> DataFrame:
    """Does each meter's best contract hold under other winter months or another margin for peaks?

    One row per meter and case. The curve is read and reduced once, whatever the number of cases.
    """
    place = new_run_dir(spark, "assumption_study")
    _, contracts, _, enriched = trailing_inputs(spark, tables_dir, as_of, clean)
    levels = write_and_read(A.month_levels(enriched), f"{place}/month_levels")
    state = write_and_read(meter_state(A.case_histograms(levels, cases)), f"{place}/state")
    usage = S.scenario_usage(state, A.case_contracts(contracts, cases))
    best = C.best_contract(PR.price(usage, T.tariff_rates(spark, tables_dir)))
    return A.compare_cases(best, cases)


def rate_revision_study(
    spark: SparkSession,
    tables_dir: str,
    old_start: str = "2024-08-01",
    new_start: str = PERIOD_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Which meters should change tariff or powers under new rates, and what keeping the old choice would cost.

    Every scenario is worked out once and priced at both dates for a full year; a scenario without a rate
    at either stops the job. Writes the study and returns the written table.
    """
    usage, rates, _ = scenario_usage(spark, tables_dir)
    priced = PR.with_total(PR.with_total(usage, rates, old_start, "old_total"), rates, new_start, "new_total")
    return write_and_read(C.compare_rates(priced), out_dir or new_run_dir(spark, "rate_revision_study"))


def recommendation_upsert(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge this run's recommendations into a per-meter table keyed by ``meter_id``.

    Meters of this run replace their rows; meters absent from it keep theirs; rerunning with the
    same input changes nothing. Returns the table after the merge.
    """
    state, contracts, rates, (_, end) = scenario_inputs(spark, tables_dir)
    rec = C.recommend(PR.price(S.scenario_usage(state, contracts), rates))
    rec = rec.withColumn("run_as_of", ntz_literal(end) if end else F.lit(None).cast("timestamp_ntz"))
    target = target_dir or new_run_dir(spark, "recommendations_table")
    return merge_by_key(spark, rec, target, ["meter_id"])


def meter_profile_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's profile with its current contract and peak headroom."""
    state, contracts, _, _ = scenario_inputs(spark, tables_dir)
    prof = meter_profile(state)
    cur = S.current_contracts(contracts).select("meter_id", "tariff", "power_kva")
    j = prof.join(cur, "meter_id", "left")
    kwh_base = F.col("kwh_hph") + F.col("kwh_hch") + F.col("kwh_hpb") + F.col("kwh_hcb")
    return j.select(
        "meter_id",
        "tariff",
        "power_kva",
        "peak_kva",
        (F.col("power_kva") - F.col("peak_kva")).alias("headroom_kva"),
        (F.col("peak_kva") > F.col("power_kva")).alias("over_power"),
        kwh_base.cast("long").alias("kwh_base"),
    )


def contract_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.contract_validation(T.contracts(spark, tables_dir))


def rate_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.rate_coverage(T.tariff_rates(spark, tables_dir))
