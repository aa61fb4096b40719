"""Backtesting and calibration of the budget plan's assumptions against historical runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.metrics import (
    CONSTANT_CVR,
    FORECAST_MODELS,
    expected_conversions_per_click,
)
from adtally.functions.numbers import amount_total, as_double
from adtally.operators.prepare import coerce_numeric, drop_nulls
from adtally.operators.skew import repartition_by_keys
from adtally.plans.budget.forecast import forecast, forecast_clicks, lookup_ad_rates
from adtally.plans.budget.plan import build_budget_plan
from adtally.sources.schemas import AD_MEASURES

_RATE_COLUMNS = ("budget", "cpc", "clicks", "conversions")


def backtest(ads: DataFrame) -> DataFrame:
    """Compare actual conversions with forecasts from each ad's previous run, per run and forecast model."""
    pairs = forecast_clicks(_pair_consecutive_runs(ads))

    def score_model(model: str) -> Column:
        predicted = F.col("clicks_new") * expected_conversions_per_click(model)
        return F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("pair_count"),
            F.sum(predicted).alias("forecast_conversions"),
            amount_total("actual").alias("actual_conversions"),
            F.avg(F.abs(predicted - as_double("actual"))).alias("mean_abs_error"),
        )

    scores = pairs.groupBy("run_ts").agg(
        F.array(*[score_model(model) for model in FORECAST_MODELS]).alias("models")
    )
    return scores.select("run_ts", F.inline("models"))


def reforecast(previous_run: DataFrame, latest_run: DataFrame) -> DataFrame:
    """Return the previous run's plan with its original revenue forecast and a reforecast at the latest run's rates.

    Both assume a constant conversion rate. The reforecast is null for ads missing or duplicated in the latest run.
    """
    plan = build_budget_plan(previous_run, CONSTANT_CVR)
    baseline = plan.select(
        "position",
        "ad_id",
        "new_budget",
        F.col("revenue_new").alias("promised_revenue"),
    )
    revised = forecast(
        lookup_ad_rates(baseline, _get_unique_ad_results(latest_run), validate=False),
        CONSTANT_CVR,
    )
    return revised.select(
        *baseline.columns, F.col("revenue_new").alias("expected_revenue")
    )


def fit_click_elasticities(ads: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a least-squares regression of ln(clicks) on ln(budget) per campaign. The plan assumes a slope of 1."""
    valid_ads = drop_nulls(ads, "campaign_id").filter("budget > 0 AND clicks > 0")
    log_points = valid_ads.withColumns({"x": F.ln("budget"), "y": F.ln("clicks")})
    regression_stats = log_points.groupBy("campaign_id").agg(
        F.count("*").alias("row_count"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("explained"),
        (F.min("budget") < F.max("budget")).alias("budgets_vary"),
        (F.min("clicks") < F.max("clicks")).alias("clicks_vary"),
    )
    slope = F.when(F.col("clicks_vary"), F.col("slope")).otherwise(0.0)
    return regression_stats.filter(
        (F.col("row_count") >= min_rows) & F.col("budgets_vary")
    ).select(
        "campaign_id",
        "row_count",
        slope.alias("elasticity"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(F.col("clicks_vary"), F.col("explained")).alias("r_squared"),
    )


def _get_unique_ad_results(ads: DataFrame) -> DataFrame:
    """Return one row of cleaned measures per ad and run. Duplicated (ad, run) keys are ambiguous and are excluded."""
    cleaned = coerce_numeric(
        repartition_by_keys(drop_nulls(ads, "ad_id", "run_ts"), ["ad_id"]), AD_MEASURES
    )
    measures = [F.max(name).alias(name) for name in AD_MEASURES]
    return (
        cleaned.groupBy("ad_id", "run_ts")
        .agg(F.count("*").alias("rows"), *measures)
        .filter("rows = 1")
        .drop("rows")
    )


def _pair_consecutive_runs(ads: DataFrame) -> DataFrame:
    """Pair each ad's rates in one run with the `run_ts`, `new_budget` and `actual` conversions of its next run."""
    window = Window.partitionBy("ad_id").orderBy("run_ts")
    pairs = _get_unique_ad_results(ads).select(
        *_RATE_COLUMNS,
        F.lead("run_ts").over(window).alias("next_run"),
        F.lead(as_double("budget")).over(window).alias("new_budget"),
        F.lead("conversions").over(window).alias("actual"),
    )
    return (
        drop_nulls(pairs, "next_run")
        .filter(F.least(*_RATE_COLUMNS) > 0)
        .withColumnRenamed("next_run", "run_ts")
    )
