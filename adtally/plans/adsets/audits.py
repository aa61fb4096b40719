"""Consistency checks for ad-set facts and reconciliation against ad facts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.metrics import ad_margin, ad_revenue
from adtally.functions.numbers import as_double, exact_product
from adtally.operators.prepare import drop_nulls
from adtally.operators.totals import Totals
from adtally.sources.schemas import ADSET_KEYS


def find_inconsistent_measures(
    facts: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return one row per fact and stored measure that differs from its recomputed value by more than `tolerance`."""
    expected = {
        "budget": exact_product("clicks", "cpc"),
        "conversions": exact_product("clicks", "cvr"),
        "revenue": ad_revenue(),
        "margin": ad_margin(),
    }

    def check_measure(measure: str) -> Column:
        details = F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).alias("stored_value"),
            as_double(expected[measure]).alias("implied_value"),
        )
        return F.when(F.abs(F.col(measure) - expected[measure]) > tolerance, details)

    mismatches = facts.select(
        *ADSET_KEYS,
        F.inline(F.array(*[check_measure(measure) for measure in expected])),
    )
    return drop_nulls(mismatches, "measure")


def reconcile_spend(
    ads: DataFrame, facts: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return each run's ad sets that appear in only one table or whose spend differs by more than `tolerance`.

    A union followed by a single aggregation replaces a full outer join.
    """
    keys = ("run_ts", "campaign_id", "adset_name")
    counts = ["ad_rows", "adset_rows"]
    budgets = ["ad_budget", "adset_budget"]

    def select_spend(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *keys,
            F.lit(1).alias(f"{prefix}_rows"),
            F.col("budget").alias(f"{prefix}_budget"),
        )

    unioned = select_spend(ads, "ad").unionByName(
        select_spend(facts, "adset"), allowMissingColumns=True
    )
    totals = Totals(
        keys, amounts=dict(zip(budgets, budgets)), counts=dict(zip(counts, counts))
    ).of(unioned)
    status = (
        F.when(F.col("adset_rows") == 0, "only_ads")
        .when(F.col("ad_rows") == 0, "only_adsets")
        .when(F.abs(F.col("ad_budget") - F.col("adset_budget")) > tolerance, "differs")
    )
    return drop_nulls(
        totals.select(*keys, status.alias("status"), *counts, *budgets), "status"
    )
