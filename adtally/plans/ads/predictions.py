"""Predictions for the ads in a new run, based on historical runs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import as_double, ratio
from adtally.operators.shrinkage import ShrinkageLevel, predict_shrunk_mean
from adtally.plans.ads.kpis import with_revenue

# Click-through rates have low variance, so weak priors let a group's own mean dominate after a few rows.
CTR_LEVELS = (
    ShrinkageLevel(("category_id",), prior_rows=5),
    ShrinkageLevel(("campaign_id", "category_id"), prior_rows=2),
    ShrinkageLevel(("ad_id",), prior_rows=0.5),
)
DEFAULT_CTR = 0.055

# Losses are much noisier. Budget size is predictive because small budgets often yield no conversions.
LOSS_LEVELS = (
    ShrinkageLevel(("budget_band",), prior_rows=10),
    ShrinkageLevel(("campaign_id",), prior_rows=20),
    ShrinkageLevel(("ad_id",), prior_rows=3),
)


def fill_impressions(history: DataFrame, ads: DataFrame) -> DataFrame:
    """Predict each ad's CTR from the observed rates in `history` and use it to impute missing impressions."""
    observed = history.filter("clicks > 0 AND impresions > 0")
    log_ctr = F.ln(ratio("clicks", "impresions"))
    predicted = predict_shrunk_mean(
        observed, ads, log_ctr, CTR_LEVELS, math.log(DEFAULT_CTR)
    )
    ctr = F.least(F.exp("prediction"), F.lit(1.0))
    filled_impressions = (
        F.when(F.col("impresions") > 0, as_double("impresions"))
        .when(F.col("clicks") > 0, ratio("clicks", ctr))
        .otherwise(0.0)
    )
    input_columns = ["ad_id", "campaign_id", "clicks", "impresions"]
    return predicted.select(
        *input_columns,
        ctr.alias("predicted_ctr"),
        filled_impressions.alias("filled_impressions")
    )


def loss_probabilities(history: DataFrame, ads: DataFrame) -> DataFrame:
    """Return each ad's predicted probability of being unprofitable, along with the actual outcome.

    To avoid target leakage, only features known before an ad runs are used from `ads`: its ID, campaign and budget.
    """
    label = F.col("unprofitable").cast("double")
    predicted = predict_shrunk_mean(
        _with_outcome(history), _with_outcome(ads), label, LOSS_LEVELS, default=0.5
    )
    return predicted.select(
        "ad_id",
        "campaign_id",
        "unprofitable",
        F.col("prediction").alias("loss_probability"),
    )


def _with_outcome(ads: DataFrame) -> DataFrame:
    budget = as_double("budget")
    budget_band = F.ceil(F.log2(F.abs(budget) + 1)) * F.signum(budget).cast("long")
    derived_columns = {
        "unprofitable": F.col("revenue") <= F.col("budget"),
        "budget_band": budget_band,
    }
    return with_revenue(ads).withColumns(derived_columns)
