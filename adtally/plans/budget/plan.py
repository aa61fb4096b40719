"""Pareto budget plan: reallocate the entire budget to the top ads that account for 75% of revenue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adtally.functions.metrics import INVERSE_CPA
from adtally.functions.numbers import as_double, ratio, sum_or_zero
from adtally.operators.pareto import (
    PARETO_SHARE,
    cumulative_share,
    pareto_cut,
    within_share,
)
from adtally.operators.prepare import project, drop_nulls
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.plans.ads.kpis import AD_COLUMNS, with_kpis, with_revenue
from adtally.plans.budget.forecast import DELTA_COLUMNS, FORECAST_COLUMNS, forecast

MINIMAL_AD_COLUMNS = ("ad_id", "budget")
RUN_PLAN_COLUMNS = ("run_ts", "position", "ad_id", "revenue", "new_budget")
PLAN_COLUMNS = (
    *(
        "ad_id",
        "campaign_id",
        "adset_name",
        "sku",
        "budget",
        "revenue",
        "margin",
        "cpa",
        "roas",
        "ctr",
    ),
    *("new_budget", *DELTA_COLUMNS, *FORECAST_COLUMNS),
)


def compute_revenue_curve(
    ads: DataFrame, group_by: Sequence[str] = (), share: float = PARETO_SHARE
) -> DataFrame:
    """Rank all ads by revenue within each group, adding cumulative share, `in_cut` and `group_budget`."""
    ad_revenue = with_revenue(ads).select(*group_by, *MINIMAL_AD_COLUMNS, "revenue")
    curve = cumulative_share(
        ad_revenue, "revenue", MINIMAL_AD_COLUMNS, group_by, also_sum=["budget"]
    )
    return curve.withColumn("in_cut", within_share(share))


def select_pareto_ads(
    ads: DataFrame,
    columns: Sequence[str] = AD_COLUMNS,
    group_by: Sequence[str] = (),
    share: float = PARETO_SHARE,
) -> DataFrame:
    """Return the ads within the Pareto cutoff, with `group_budget`, for one run or a low-cardinality `group_by`.

    The given `columns` break ties in revenue and are included in the output.
    """
    ad_revenue = with_revenue(drop_nulls(ads, *group_by)).select(
        *group_by, *columns, "revenue"
    )
    return pareto_cut(
        ad_revenue, "revenue", columns, group_by, also_sum=["budget"], share=share
    )


def compute_run_totals(ads: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute `total_budget` and `total_revenue` for each group of ads."""
    return ads.groupBy(*group_by).agg(
        *[sum_or_zero(name).alias(f"total_{name}") for name in ("budget", "revenue")]
    )


def reallocate_budget(ads: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add `new_budget` by allocating `group_budget` in proportion to revenue; null if the group has no revenue."""
    if group_by:
        ads = pin_if_large(ads)
    totals = compute_run_totals(ads, group_by).select(
        *group_by, as_double("total_revenue")
    )
    new_budget = ratio("revenue", "total_revenue") * as_double("group_budget")
    return join_dimension(ads, pin_if_large(totals), group_by).select(
        *ads.columns, new_budget.alias("new_budget")
    )


def build_budget_plan(
    ads: DataFrame, model: str = INVERSE_CPA, share: float = PARETO_SHARE
) -> DataFrame:
    """Build one run's plan: the ads within the Pareto cutoff, with their rank, KPIs, new budgets and forecast."""
    plan = forecast(
        with_kpis(reallocate_budget(select_pareto_ads(ads, share=share))), model
    )
    return project(plan, ["position", *PLAN_COLUMNS], doubles=["revenue", "margin"])


def build_plans_by_run(ads: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    """Compute new budgets independently for each run."""
    plans = reallocate_budget(
        select_pareto_ads(ads, MINIMAL_AD_COLUMNS, ["run_ts"], share), ["run_ts"]
    )
    return project(plans, RUN_PLAN_COLUMNS, doubles=["revenue"])


def build_plans_by_campaign(ads: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    """Compute new budgets independently for each campaign in one run, so no budget moves between campaigns."""
    group_by = ["campaign_id"]
    plans = reallocate_budget(
        compute_revenue_curve(drop_nulls(ads, *group_by), group_by, share).filter(
            "in_cut"
        ),
        group_by,
    )
    return project(
        plans,
        [*group_by, "position", *MINIMAL_AD_COLUMNS, "revenue", "new_budget"],
        doubles=["revenue"],
    )
