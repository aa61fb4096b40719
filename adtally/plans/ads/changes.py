"""Change detection for ads across runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.metrics import ad_margin, classify_profit
from adtally.functions.numbers import TOTAL_TYPE, amount_total
from adtally.operators.prepare import project, drop_nulls
from adtally.operators.runs import get_last_two_run_ids
from adtally.operators.skew import repartition_by_keys
from adtally.plans.ads.kpis import with_revenue


def diff_latest_runs(ads: DataFrame) -> DataFrame:
    """Apply `diff_runs` to the two latest runs. If there is only one run, every ad is reported as added."""
    return diff_runs(ads, *get_last_two_run_ids(ads))


def diff_runs(
    ads: DataFrame, before_run: str | None, after_run: str | None
) -> DataFrame:
    """Return the ads that were added, removed, or changed in budget or revenue between two runs.

    A single conditional aggregation covers both runs, which avoids a join.
    """
    filters = {
        "before": F.col("run_ts") == F.lit(before_run),
        "after": F.col("run_ts") == F.lit(after_run),
    }
    run_ads = with_revenue(
        drop_nulls(ads, "ad_id").filter(filters["before"] | filters["after"])
    )
    budgets = {
        f"budget_{run}": F.sum(F.when(cond, F.col("budget"))).cast(TOTAL_TYPE)
        for run, cond in filters.items()
    }
    revenues = {
        f"revenue_{run}": F.sum(F.when(cond, F.col("revenue")))
        for run, cond in filters.items()
    }
    totals = run_ads.groupBy("ad_id").agg(
        *[expr.alias(name) for name, expr in (budgets | revenues).items()]
    )
    status = (
        F.when(F.isnull("budget_before"), "added")
        .when(F.isnull("budget_after"), "removed")
        .when(
            F.expr("budget_before <> budget_after OR revenue_before <> revenue_after"),
            "changed",
        )
    )
    changes = drop_nulls(totals.withColumn("status", status), "status")
    return project(changes, ["ad_id", "status", *budgets, *revenues], doubles=revenues)


def class_transitions(ads: DataFrame) -> DataFrame:
    """Return the ad count and total budget for each profit class transition in each run.

    Ads are first aggregated to one row per ad and run, so each window partition is bounded by the number of runs.
    """
    ad_run_totals = (
        with_revenue(repartition_by_keys(drop_nulls(ads, "ad_id", "run_ts"), ["ad_id"]))
        .groupBy("ad_id", "run_ts")
        .agg(F.sum("budget").alias("budget"), F.sum("revenue").alias("revenue"))
    )
    previous_class = F.lag("to_class", default="new").over(
        Window.partitionBy("ad_id").orderBy("run_ts")
    )
    return (
        ad_run_totals.withColumn("margin", ad_margin())
        .withColumn("to_class", classify_profit())
        .withColumn("from_class", previous_class)
        .groupBy("run_ts", "from_class", "to_class")
        .agg(
            F.count("*").alias("ad_count"), amount_total("budget").alias("total_budget")
        )
    )
