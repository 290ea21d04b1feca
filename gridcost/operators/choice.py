"""Choosing contracts from priced scenarios: best candidate, recommendation, summaries.

Every choice is one ``groupBy`` with ``min`` over a struct ordered by ``(total_eur, rank)``:
the aggregate is partial (map-side), so a meter's scenarios never need to sit in one task,
and ties go to the lowest rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcost.operators.scenarios import P_COLS, power_label

REC_COLS = (
    "meter_id",
    "current_tariff",
    "current_label",
    "current_total_eur",
    "best_origin",
    "best_tariff",
    "best_power_kva",
    "best_p_hph",
    "best_p_hch",
    "best_p_hpb",
    "best_p_hcb",
    "best_total_eur",
    "best_is_current",
    "saving_fixed_eur",
    "saving_variable_eur",
    "saving_total_eur",
    "saving_pct",
)


def _candidate(exclude_current: bool = False):
    cond = F.col("origin") != F.lit("current")
    if exclude_current:
        cond = cond & ~F.col("is_current")
    return cond


def recommend(priced: DataFrame, exclude_current: bool = False) -> DataFrame:
    """Per meter: its current contract, the cheapest candidate and the savings.

    With ``exclude_current`` a candidate equal to the current contract cannot win, which sends
    a meter already at the optimum to the runner-up.
    """
    cand = _candidate(exclude_current)
    best = F.min(
        F.when(
            cand,
            F.struct(
                "total_eur",
                "rank",
                "origin",
                "tariff",
                "power_kva",
                *P_COLS,
                "is_current",
                "fixed_eur",
                "variable_eur",
            ),
        )
    )
    current = F.max(
        F.when(
            F.col("origin") == F.lit("current"),
            F.struct(
                F.col("rank"),
                F.col("tariff"),
                power_label().alias("label"),
                F.col("total_eur"),
                F.col("fixed_eur"),
                F.col("variable_eur"),
            ),
        )
    )
    agg = priced.groupBy("meter_id").agg(best.alias("b"), current.alias("c"))
    saving_total = F.col("c.total_eur") - F.col("b.total_eur")
    return agg.select(
        "meter_id",
        F.col("c.tariff").alias("current_tariff"),
        F.col("c.label").alias("current_label"),
        F.col("c.total_eur").alias("current_total_eur"),
        F.col("b.origin").alias("best_origin"),
        F.col("b.tariff").alias("best_tariff"),
        F.col("b.power_kva").alias("best_power_kva"),
        *[F.col(f"b.{p}").alias(f"best_{p}") for p in P_COLS],
        F.col("b.total_eur").alias("best_total_eur"),
        F.col("b.is_current").alias("best_is_current"),
        (F.col("c.fixed_eur") - F.col("b.fixed_eur")).alias("saving_fixed_eur"),
        (F.col("c.variable_eur") - F.col("b.variable_eur")).alias("saving_variable_eur"),
        saving_total.alias("saving_total_eur"),
        F.when(F.col("c.total_eur") != 0, saving_total / F.col("c.total_eur") * 100).alias("saving_pct"),
    )


def best_contract(priced: DataFrame) -> DataFrame:
    """The whole row of each meter's cheapest candidate (ties to the lowest rank)."""
    payload = ("origin", "tariff", "power_kva", *P_COLS, "is_current", "fixed_eur", "variable_eur")
    agg = priced.where(_candidate()).groupBy("meter_id").agg(F.min(F.struct("total_eur", "rank", *payload)).alias("b"))
    return agg.select(
        "meter_id", "b.rank", *[f"b.{c}" for c in payload[:-2]], "b.fixed_eur", "b.variable_eur", "b.total_eur"
    )


def best_per_tariff(priced: DataFrame) -> DataFrame:
    """Lowest candidate cost per meter and tariff, with the powers and rank that reach it."""
    agg = (
        priced.where(_candidate())
        .groupBy("meter_id", "tariff")
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.min(F.struct("total_eur", "rank", "power_kva", *P_COLS)).alias("b"),
        )
    )
    return agg.select(
        "meter_id",
        "tariff",
        F.col("candidates").cast("long"),
        F.col("b.total_eur").alias("min_total_eur"),
        "b.rank",
        "b.power_kva",
        *[f"b.{p}" for p in P_COLS],
    )


def cost_curve(priced: DataFrame) -> DataFrame:
    """Cost against headline power for every scenario, with the current contract and the
    optimum marked. One window per meter (bounded by its scenario count)."""
    w = Window.partitionBy("meter_id")
    best_rank = F.min(F.when(_candidate(), F.struct("total_eur", "rank"))).over(w)["rank"]
    return priced.select(
        "meter_id",
        "rank",
        "origin",
        "tariff",
        "power_kva",
        "total_eur",
        "is_current",
        F.coalesce(F.col("rank") == best_rank, F.lit(False)).alias("is_best"),
    )


def scenario_summary(priced: DataFrame) -> DataFrame:
    cand = _candidate()
    agg = priced.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("scenarios"),
        F.count_if(cand).alias("candidates"),
        F.count_if(F.col("origin") == "small").alias("small"),
        F.count_if(F.col("origin") == "ladder").alias("ladder"),
        F.min(F.when(cand, F.col("total_eur"))).alias("min_total_eur"),
        F.max(F.when(cand, F.col("total_eur"))).alias("max_total_eur"),
        F.max(F.when(F.col("origin") == "current", F.col("total_eur"))).alias("current_total_eur"),
    )
    return agg.select(
        "meter_id",
        *[F.col(c).cast("long").alias(c) for c in ("scenarios", "candidates", "small", "ladder")],
        "min_total_eur",
        "max_total_eur",
        "current_total_eur",
    )


def compare_rates(priced: DataFrame) -> DataFrame:
    """Per meter: its best candidate at ``old_total`` and at ``new_total``, what keeping the old one would cost
    at the new rates, and its current contract at both. Ties go to the lowest rank."""

    def best(total: str) -> Column:
        return F.min(F.when(_candidate(), F.struct(F.col(total).alias("total"), "rank", "tariff", *P_COLS, "new_total")))

    def current(total: str) -> Column:
        return F.max(F.when(F.col("origin") == F.lit("current"), F.col(total)))

    agg = priced.groupBy("meter_id").agg(
        best("old_total").alias("old"),
        best("new_total").alias("new"),
        current("old_total").alias("current_old_eur"),
        current("new_total").alias("current_new_eur"),
    )
    same = F.lit(True)
    for c in ("tariff", *P_COLS):
        same = same & (F.col(f"old.{c}") == F.col(f"new.{c}"))
    return agg.select(
        "meter_id",
        *[F.col(f"old.{c}").alias(f"old_{c}") for c in ("tariff", *P_COLS)],
        F.col("old.total").alias("old_total_eur"),
        *[F.col(f"new.{c}").alias(f"new_{c}") for c in ("tariff", *P_COLS)],
        F.col("new.total").alias("new_total_eur"),
        F.col("old.new_total").alias("kept_eur"),
        "current_old_eur",
        "current_new_eur",
        (~same).alias("switch"),
    )


def fleet_savings_by_tariff(recommendations: DataFrame) -> DataFrame:
    agg = (
        recommendations.where(F.col("best_tariff").isNotNull())
        .groupBy("best_tariff")
        .agg(
            F.count(F.lit(1)).alias("meters"),
            F.count_if(F.col("current_tariff").isNotNull()).alias("with_current"),
            F.sum("saving_total_eur").alias("saving_total_eur"),
            F.count_if(F.col("saving_total_eur") > 0).alias("positive"),
            F.count_if(~F.col("best_is_current")).alias("changed"),
        )
    )
    return agg.select(
        "best_tariff",
        F.col("meters").cast("long"),
        F.col("with_current").cast("long"),
        "saving_total_eur",
        F.col("positive").cast("long"),
        F.col("changed").cast("long"),
    )


def exhaustive_search_summary(priced_exhaustive: DataFrame, priced: DataFrame) -> DataFrame:
    """Per meter: cheapest exhaustive tuple (ties: lowest powers, then CU before LU), the tuple
    count and the gain over the ladder's best."""
    tariff_order = F.when(F.col("tariff") == "BTSUPCU", 0).otherwise(1)
    ex = priced_exhaustive.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("tuples"),
        F.min(F.struct("total_eur", *P_COLS, tariff_order.alias("t_ord"), "tariff")).alias("b"),
    )
    ladder = (
        priced.where(F.col("origin") == "ladder").groupBy("meter_id").agg(F.min("total_eur").alias("ladder_best_eur"))
    )
    j = ex.join(ladder, "meter_id", "left")
    return j.select(
        "meter_id",
        F.col("tuples").cast("long"),
        "b.tariff",
        *[f"b.{p}" for p in P_COLS],
        "b.total_eur",
        "ladder_best_eur",
        (F.col("ladder_best_eur") - F.col("b.total_eur")).alias("gain_eur"),
    )
