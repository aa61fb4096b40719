"""Business metrics for ads and products. An ad's `budget` column holds its actual spend."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.numbers import (
    EXACT_TYPE,
    TOTAL_TYPE,
    ColumnOrName,
    as_column,
    exact_product,
    ratio,
    ratio_if_positive,
    ratio_or_zero,
    share_excess,
)

# Profit class labels used by the dashboards, and the margin share thresholds between classes.
UNPROFITABLE = "no_rentable"
BREAK_EVEN = "break_even"
PROFITABLE = "rentable_10p"
MIXED = "mixto"
BREAK_EVEN_SHARE, TARGET_SHARE = 0.01, 0.10

INVERSE_CPA = "inverse_cpa"
CONSTANT_CVR = "constant_cvr"
FORECAST_MODELS = (INVERSE_CPA, CONSTANT_CVR)


def ad_ctr() -> Column:
    """Return the click-through rate, or 0 if there are no impressions."""
    return F.coalesce(ratio_if_positive("clicks", "impresions"), F.lit(0.0))


def ad_revenue() -> Column:
    """Return conversions times average order value as an exact decimal."""
    return exact_product("conversions", "aov")


def ad_cpa() -> Column:
    """Return the cost per conversion, or null if there are no conversions."""
    return ratio_if_positive("budget", "conversions")


def ad_roas(revenue: ColumnOrName = "revenue") -> Column:
    """Return revenue per unit of spend (ROAS), or null if there is no spend."""
    return ratio_if_positive(revenue, "budget")


def ad_margin(revenue: ColumnOrName = "revenue") -> Column:
    """Return revenue minus spend as an exact decimal. Cost of goods sold is not deducted."""
    return as_column(revenue).cast(EXACT_TYPE) - F.col("budget").cast(EXACT_TYPE)


def ad_margin_share() -> Column:
    """Return margin as a fraction of revenue, or null if there is no revenue."""
    return ratio_if_positive("margin", "revenue")


def classify_profit(
    break_even_share: float = BREAK_EVEN_SHARE, target_share: float = TARGET_SHARE
) -> Column:
    """Return a row's profit class from its exact decimal `margin` and `revenue` columns."""
    return (
        F.when(F.col("margin") <= 0, UNPROFITABLE)
        .when(share_excess("margin", "revenue", break_even_share) <= 0, BREAK_EVEN)
        .when(share_excess("margin", "revenue", target_share) >= 0, PROFITABLE)
        .otherwise(MIXED)
    )


def ratios_of_totals() -> dict[str, Column]:
    """Compute CPA, ROAS, CPC and CTR from aggregated `total_` columns. A zero denominator yields 0."""
    return {
        "cpa": ratio_or_zero("total_budget", "total_conversions"),
        "roas": ratio_or_zero("total_revenue", "total_budget"),
        "cpc": ratio_or_zero("total_budget", "total_clicks"),
        "ctr": ratio_or_zero("total_clicks", "total_impressions"),
    }


def expected_conversions_per_click(model: str) -> Column:
    """Return the forecast conversions per additional click, or null if the ad lacks the data the model needs.

    `constant_cvr` holds the ad's conversion rate constant. `inverse_cpa` divides clicks by the cost per conversion;
    the published plan has always used it, but its units are only consistent when the cost per click is 1.
    """
    if model == INVERSE_CPA:
        return ratio(F.lit(1), ad_cpa())
    if model == CONSTANT_CVR:
        return ratio("conversions", "clicks")
    raise ValueError(
        f"unknown forecast model {model!r}; expected one of {FORECAST_MODELS}"
    )


def sale_revenue() -> Column:
    """Return the revenue of a sales line item, or null if quantity or price is null."""
    return F.col("qty") * F.col("unit_price")


def product_margin() -> Column:
    """Return the catalogue margin as a percentage of list price, or 0 for a free or unknown product."""
    return ratio_or_zero(F.col("sale_price") - F.col("unit_cost"), "sale_price") * 100


def comparable_product_margin() -> Column:
    """Return `product_margin` as a decimal rounded to six places, so equal margins compare equal."""
    scaled_margin = ((F.col("sale_price") - F.col("unit_cost")) * 100).cast(TOTAL_TYPE)
    return F.coalesce(F.round(F.try_divide(scaled_margin, "sale_price"), 6), F.lit(0))
