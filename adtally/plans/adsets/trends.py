"""Campaign trends across runs and budget overspend alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.numbers import (
    TOTAL_TYPE,
    amount_total,
    ratio_if_positive,
    ratio_or_zero,
)
from adtally.operators.ordered import ordered_window, running_sum
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension

CAMPAIGN_RUN_KEYS = ("run_ts", "campaign_id")


def compute_campaign_trend(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute totals, budget utilization, margin change and rolling three-run ROAS per campaign and run.

    Facts are pre-aggregated, so each window partition has one row per run regardless of campaign size.
    """
    totals = [
        amount_total(name).alias(f"total_{name}")
        for name in ("budget", "revenue", "margin")
    ]
    run_totals = facts.groupBy(*CAMPAIGN_RUN_KEYS).agg(*totals)
    joined = run_totals.join(
        campaigns.select("campaign_id", "campaign_name", "budget"),
        "campaign_id",
        "left",
    )
    window = Window.partitionBy("campaign_id").orderBy("run_ts")
    rolling = window.rowsBetween(-2, Window.currentRow)
    return joined.select(
        *(
            "campaign_id",
            "campaign_name",
            "run_ts",
            "total_budget",
            "total_revenue",
            "total_margin",
        ),
        ratio_if_positive("total_budget", "budget").alias("budget_use"),
        (F.col("total_margin") - F.lag("total_margin").over(window)).alias(
            "delta_margin"
        ),
        ratio_or_zero(
            F.sum("total_revenue").over(rolling), F.sum("total_budget").over(rolling)
        ).alias("roas_3_runs"),
    )


def aggregate_spend_by_timestamp(facts: DataFrame) -> DataFrame:
    """Sum `budget` by run, campaign and `created_at`. Can be reapplied to its own output."""
    return facts.groupBy(*CAMPAIGN_RUN_KEYS, "created_at").agg(
        amount_total("budget").alias("budget")
    )


def budget_alerts(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Find when each known campaign's cumulative spend first exceeded its planned budget in each run."""
    spend = pin_if_large(aggregate_spend_by_timestamp(facts))
    planned_budgets = campaigns.select(
        "campaign_id", F.col("budget").alias("planned_budget")
    )
    joined = join_dimension(spend, planned_budgets, ["campaign_id"], "inner")
    cumulative_spend = ordered_window(
        joined, CAMPAIGN_RUN_KEYS, ["created_at"], spent=running_sum("budget")
    )
    return (
        cumulative_spend.filter("spent > planned_budget")
        .groupBy(*CAMPAIGN_RUN_KEYS, "planned_budget")
        .agg(
            F.min("created_at").alias("exceeded_at"),
            F.min_by("spent", "created_at").cast(TOTAL_TYPE).alias("spend_then"),
        )
    )
