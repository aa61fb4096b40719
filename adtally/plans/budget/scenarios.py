"""Campaign-level impact of the budget plan and alternative allocation scenarios."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import amount_total, as_double, ratio, sum_or_zero
from adtally.operators.allocation import allocate_within_bounds
from adtally.operators.pareto import min_cutoff_percent
from adtally.operators.prepare import project, drop_nulls
from adtally.plans.ads.kpis import with_revenue
from adtally.plans.budget.plan import select_pareto_ads

SWEEP_PERCENTS = range(50, 100, 5)
ELASTICITY = 0.7
LOWEST_MULTIPLE, HIGHEST_MULTIPLE = 0.5, 2.0


def compute_budget_shift_by_campaign(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each campaign's budget before and after one run's plan. Excluded ads get a new budget of 0."""
    pareto_ads = select_pareto_ads(ads)
    all_ads = with_revenue(ads).select("campaign_id", "budget")
    combined = all_ads.unionByName(
        pareto_ads.select("campaign_id", "revenue"), allowMissingColumns=True
    )
    campaign_totals = combined.groupBy("campaign_id").agg(
        F.count("budget").alias("ad_count"),
        F.count("revenue").alias("kept_count"),
        amount_total("budget").alias("old_budget"),
        sum_or_zero("revenue").alias("kept_revenue"),
    )
    budget_per_revenue = pareto_ads.agg(
        ratio(F.max("group_budget"), F.sum("revenue"))
    ).scalar()
    return campaign_totals.join(
        campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left"
    ).select(
        *("campaign_id", "campaign_name", "ad_count", "kept_count", "old_budget"),
        (as_double("kept_revenue") * budget_per_revenue).alias("new_budget"),
    )


def sweep_thresholds(
    ads: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Summarize one run's selected ads and forecast revenue per Pareto cutoff, assuming constant conversion rates.

    The selections are nested, so the run is ranked once and each ad is aggregated once, under the lowest cutoff
    that includes it.
    """
    revenue_per_budget = F.when(
        F.col("cpc") > 0, ratio("revenue", as_double("cpc") * as_double("clicks"))
    )
    candidate_ads = select_pareto_ads(ads, share=max(percents) / 100)
    buckets = candidate_ads.groupBy(
        min_cutoff_percent().alias("lowest"), "group_budget"
    ).agg(
        F.count("*").alias("ads"),
        F.sum("budget").alias("budget"),
        F.sum("revenue").alias("revenue"),
        F.sum(as_double("revenue") * revenue_per_budget).alias("weighted_return"),
    )
    exploded = buckets.withColumn(
        "threshold_pct", F.explode(F.lit(list(percents)))
    ).filter("lowest <= threshold_pct")
    return exploded.groupBy("threshold_pct").agg(
        F.sum("ads").alias("kept_count"),
        amount_total("budget").alias("kept_budget"),
        as_double(F.sum("revenue")).alias("kept_revenue"),
        (
            sum_or_zero("weighted_return")
            * ratio(F.max("group_budget"), F.sum("revenue"))
        ).alias("revenue_new"),
    )


def build_capped_plan(
    ads: DataFrame, max_multiplier: float = HIGHEST_MULTIPLE
) -> DataFrame:
    """Allocate one run's budget by revenue, capping each ad at `max_multiplier` times its current budget.

    Any remainder is left unallocated.
    """
    allocations = allocate_within_bounds(
        with_revenue(ads).select("ad_id", "budget", "revenue"),
        groups=[],
        weight=F.when(_has_budget_and_revenue(), as_double("revenue")),
        floor=F.lit(0),
        ceiling=_scale_budget(max_multiplier),
        stake=F.col("budget"),
    )
    return allocations.select(
        "ad_id", "budget", as_double("revenue"), F.col("share").alias("new_budget")
    )


def optimize_elastic_budgets(
    ads: DataFrame,
    elasticity: float = ELASTICITY,
    min_multiplier: float = LOWEST_MULTIPLE,
    max_multiplier: float = HIGHEST_MULTIPLE,
) -> DataFrame:
    """Allocate each campaign's budget to maximize revenue, assuming revenue scales as budget ** elasticity.

    At the optimum, all ads strictly within their bounds have the same marginal revenue, so their new budgets
    are proportional to budget * roas ** (1 / (1 - elasticity)).
    """
    if not 0 < elasticity < 1:
        raise ValueError("diminishing returns need an elasticity between 0 and 1")
    columns = ["campaign_id", "ad_id", "budget", "revenue"]
    allocations = allocate_within_bounds(
        with_revenue(drop_nulls(ads, "campaign_id"))
        .filter(_has_budget_and_revenue())
        .select(*columns),
        groups=["campaign_id"],
        weight=as_double("budget")
        * F.pow(ratio("revenue", "budget"), 1 / (1 - elasticity)),
        floor=_scale_budget(min_multiplier),
        ceiling=_scale_budget(max_multiplier),
        stake=F.col("budget"),
    )
    revenue_new = as_double("revenue") * F.pow(ratio("share", "budget"), elasticity)
    optimal_plan = allocations.withColumns(
        {"new_budget": F.col("share"), "revenue_new": revenue_new}
    )
    return project(
        optimal_plan, [*columns, "new_budget", "revenue_new"], doubles=["revenue"]
    )


def _has_budget_and_revenue() -> Column:
    return (F.col("budget") > 0) & (F.col("revenue") > 0)


def _scale_budget(multiplier: float) -> Column:
    return F.col("budget") * F.lit(Decimal(str(multiplier)))
