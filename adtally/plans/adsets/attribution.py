"""Attribution of actual sales to the campaigns advertising the product at the time of sale."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import utc_date
from adtally.functions.metrics import sale_revenue
from adtally.functions.numbers import amount_total, as_double, ratio, sum_or_zero
from adtally.operators.prepare import drop_nulls
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.operators.totals import Totals

ATTRIBUTION_WINDOW_DAYS = 14


def attribute_sales(
    facts: DataFrame, sales: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Return each campaign's spend, claimed revenue and attributed sales revenue.

    A fact with a positive budget is active for `window_days` UTC dates from its `created_at`. Each sale's revenue is
    allocated to its product's active facts in proportion to budget. Sales with no active fact are totaled in one row
    with a null campaign. Sales and facts are both aggregated by product and day, which avoids a row-level join.
    """
    paid_facts = facts.filter("budget > 0").withColumn("day", _epoch_day("created_at"))
    totals = Totals(
        ("campaign_id", "product_id", "day"), {"budget": "budget", "claimed": "revenue"}
    )
    spend = pin_if_large(totals.of(paid_facts))
    daily = pin_if_large(_compute_daily_returns(spend, sales, window_days))

    attributed = join_dimension(
        spend,
        daily.select("product_id", "day", "earned_per_budget"),
        ["product_id", "day"],
    )
    campaigns = attributed.groupBy("campaign_id").agg(
        amount_total("budget").alias("ad_budget"),
        amount_total("claimed").alias("claimed_revenue"),
        sum_or_zero(as_double("budget") * F.col("earned_per_budget")).alias(
            "attributed_revenue"
        ),
    )
    campaigns = campaigns.withColumn(
        "attributed_roas", ratio("attributed_revenue", "ad_budget")
    )
    organic = daily.filter(F.isnull("live_budget")).agg(
        as_double(sum_or_zero("sold")).alias("attributed_revenue")
    )
    return campaigns.unionByName(organic, allowMissingColumns=True)


def _compute_daily_returns(
    spend: DataFrame, sales: DataFrame, window_days: int
) -> DataFrame:
    """Compute sales, active budget and revenue attributed per unit of that day's budget, by product and day."""
    line_items = drop_nulls(sales, "product_id", "qty", "unit_price", "sold_at")
    line_items = line_items.select(
        "product_id", _epoch_day("sold_at").alias("day"), sale_revenue().alias("sold")
    )
    daily = line_items.unionByName(spend, allowMissingColumns=True).groupBy(
        "product_id", "day"
    )
    daily = daily.agg(F.sum("sold").alias("sold"), F.sum("budget").alias("budget"))
    product_window = Window.partitionBy("product_id").orderBy("day")
    rolling = daily.withColumn(
        "live_budget",
        F.sum("budget").over(product_window.rangeBetween(1 - window_days, 0)),
    )
    revenue_per_budget = F.sum(ratio("sold", "live_budget")).over(
        product_window.rangeBetween(0, window_days - 1)
    )
    return rolling.withColumn("earned_per_budget", revenue_per_budget)


def _epoch_day(timestamp_column: str) -> Column:
    return F.unix_date(utc_date(timestamp_column))
