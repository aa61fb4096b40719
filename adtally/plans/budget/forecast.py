"""Performance forecasts for new budgets, assuming each ad's cost per click and average order value stay constant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.metrics import (
    CONSTANT_CVR,
    INVERSE_CPA,
    ad_margin,
    expected_conversions_per_click,
)
from adtally.functions.numbers import as_double, ratio_if_positive
from adtally.operators.constraints import raise_on_violations, find_duplicate_keys
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.plans.ads.kpis import with_kpis, with_revenue

DELTA_COLUMNS = ("delta_budget", "delta_budget_pct")
FORECAST_COLUMNS = (
    "clicks_new",
    "conversions_new",
    "revenue_new",
    "margin_new",
    "delta_revenue",
    "delta_margin",
)


def forecast(plan: DataFrame, model: str = INVERSE_CPA) -> DataFrame:
    """Add all forecast columns to scored ads that have a `new_budget`."""
    return forecast_returns(
        forecast_conversions(forecast_clicks(with_budget_delta(plan)), model)
    )


def with_budget_delta(plan: DataFrame) -> DataFrame:
    """Add the budget change, as an amount and as a fraction of the current budget."""
    delta = F.col("new_budget") - as_double("budget")
    return plan.withColumns(
        {"delta_budget": delta, "delta_budget_pct": ratio_if_positive(delta, "budget")}
    )


def forecast_clicks(plan: DataFrame) -> DataFrame:
    """Add forecast clicks for the new budget at the stored `cpc`, or 0 if `cpc` is null or not positive."""
    clicks = F.when(F.col("cpc") > 0, F.col("new_budget") / as_double("cpc")).otherwise(
        0.0
    )
    return plan.withColumn("clicks_new", clicks)


def forecast_conversions(plan: DataFrame, model: str = INVERSE_CPA) -> DataFrame:
    """Add the conversions that `model` predicts from the forecast clicks."""
    return plan.withColumn(
        "conversions_new", F.col("clicks_new") * expected_conversions_per_click(model)
    )


def forecast_returns(plan: DataFrame) -> DataFrame:
    """Add forecast revenue and margin, and their deltas from the current values."""
    revenue = F.col("conversions_new") * as_double("aov")
    margin = revenue - F.col("new_budget")
    return plan.withColumns(
        {
            "revenue_new": revenue,
            "margin_new": margin,
            "delta_revenue": revenue - as_double("revenue"),
            "delta_margin": margin - as_double("margin"),
        }
    )


def lookup_ad_rates(
    budgets: DataFrame, ads: DataFrame, validate: bool = True
) -> DataFrame:
    """Join one run's ad KPIs onto external budgets (`ad_id`, `new_budget`) to prepare them for `forecast`.

    Raises if a budgeted ad is duplicated in the run, since the lookup would be ambiguous. Pass `validate=False`
    to skip this check when the ads are known to be unique.
    """
    if validate:
        duplicates = find_duplicate_keys(ads, ["ad_id"]).join(
            budgets.select("ad_id").distinct(), "ad_id", "left_semi"
        )
        raise_on_violations(duplicates, "a budgeted ad is in the run more than once")
    return join_dimension(budgets, with_kpis(with_revenue(ads)), ["ad_id"])


def forecast_proposals(proposals: DataFrame, ads: DataFrame) -> DataFrame:
    """Forecast each proposed `new_budget` at its ad's rates in one run, or report the rejection reason in `status`.

    The status is 'invalid' for a null ad id or a null or negative budget, 'unknown_ad' if the ad is not in the run,
    and 'ambiguous_ad' if it has conflicting rows. Proposals are evaluated independently, even for the same ad.
    """
    measures = ["budget", "cpc", "aov", "clicks", "conversions"]
    has_conflict = F.array_contains(
        F.array(*[F.min(name) < F.max(name) for name in measures]), True
    )
    rates = with_revenue(ads.select("ad_id", *measures)).groupBy("ad_id")
    rates = rates.agg(
        has_conflict.alias("is_ambiguous"),
        *[F.min(name).alias(name) for name in measures]
    )
    joined = join_dimension(
        proposals.select("proposal_id", "ad_id", "new_budget"),
        pin_if_large(rates),
        ["ad_id"],
    )
    status = (
        F.when(
            F.isnull("ad_id") | F.isnull("new_budget") | (F.col("new_budget") < 0),
            "invalid",
        )
        .when(F.isnull("is_ambiguous"), "unknown_ad")
        .when(F.col("is_ambiguous"), "ambiguous_ad")
        .otherwise("forecast")
    )
    forecasts = forecast(
        with_revenue(joined).withColumns({"margin": ad_margin(), "status": status}),
        CONSTANT_CVR,
    )
    result_columns = (
        "budget",
        *FORECAST_COLUMNS[:4],
        "delta_budget",
        *FORECAST_COLUMNS[4:],
    )
    masked_columns = [
        F.when(F.col("status") == "forecast", F.col(name)).alias(name)
        for name in result_columns
    ]
    return forecasts.select(
        "proposal_id", "ad_id", "new_budget", "status", *masked_columns
    )
