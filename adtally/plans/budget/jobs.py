"""Entry points for the budget plan and related analyses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.metrics import CONSTANT_CVR
from adtally.operators.prepare import project
from adtally.operators.runs import (
    filter_run,
    get_last_two_run_ids,
    get_latest_run_id,
    require_latest_run,
)
from adtally.plans.ads.jobs import KPI_MART, TOP_MART
from adtally.plans.ads.kpis import score_ads, get_top_ads
from adtally.plans.budget import calibration, plan, scenarios
from adtally.plans.budget.forecast import FORECAST_COLUMNS, forecast_proposals
from adtally.session import run_concurrently
from adtally.sources.exports import export_parquet, export_path, export_report_csv
from adtally.sources.marts import mart_name, materialize_marts
from adtally.sources.partitions import by_run, get_affected_partitions
from adtally.sources.schemas import AD_FACTS, CAMPAIGNS, PROPOSED_BUDGETS
from adtally.sources.scratch import short_lived_pins
from adtally.sources.tables import Source, scan_table
from adtally.sources.warehouse import ReplacePartitions, Warehouse

PLAN_MART = "snap_budget_plan"
PLAN_HISTORY = mart_name("budget_plan_history")


@short_lived_pins()
def ads_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the latest run's ad KPIs, top five ads and budget plan as marts, Parquet and CSV; return the plan."""
    ads = require_latest_run(scan_table(spark, source, AD_FACTS), AD_FACTS.name)
    warehouse = Warehouse(spark, output)
    results = {
        KPI_MART: score_ads(ads),
        TOP_MART: get_top_ads(ads),
        PLAN_MART: plan.build_budget_plan(ads).drop("position"),
    }
    marts = materialize_marts(warehouse, results)
    export_tasks = [
        partial(export, df, export_path(warehouse.root, f"{name}.{extension}"))
        for name, df in marts.items()
        for extension, export in (
            ("csv", export_report_csv),
            ("parquet", export_parquet),
        )
    ]
    run_concurrently(spark, export_tasks)
    return marts[PLAN_MART]


def budget_plan_constant_cvr(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the latest run's budget plan with each ad's cost per click and conversion rate held constant."""
    columns = [
        "position",
        "ad_id",
        "budget",
        "revenue",
        "new_budget",
        *FORECAST_COLUMNS,
    ]
    return project(
        plan.build_budget_plan(_read_latest_ads(spark, source), CONSTANT_CVR), columns
    )


def revenue_cumulative_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the latest run's cumulative revenue share by ad and flag the ads within the 75% Pareto cutoff."""
    curve = plan.compute_revenue_curve(_read_latest_ads(spark, source))
    amount_columns = ["revenue", "running_revenue"]
    renamed = curve.withColumnRenamed("running_value", "running_revenue")
    return project(
        renamed,
        ["position", "ad_id", *amount_columns, "cum_share", "in_cut"],
        doubles=amount_columns,
    )


def budget_plan_per_campaign(spark: SparkSession, source: Source) -> DataFrame:
    """Reallocate the latest run's budget to the highest-revenue ads within each campaign."""
    return plan.build_plans_by_campaign(_read_latest_ads(spark, source))


@short_lived_pins()
def budget_plan_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    runs: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill budget plans for all runs, or only the given `runs`, and return the full history."""
    ads = scan_table(spark, source, AD_FACTS)
    affected_partitions = set()
    if runs is not None:
        ads = ads.filter(F.col("run_ts").isin(list(runs)))
        affected_partitions = get_affected_partitions(
            spark.createDataFrame([(run,) for run in runs], "run_ts string"), by_run()
        )
    warehouse = Warehouse(spark, output)
    warehouse.publish(
        ReplacePartitions(
            PLAN_HISTORY, plan.build_plans_by_run(ads), by_run(), affected_partitions
        )
    )
    return warehouse.read(PLAN_HISTORY)


def budget_shift_by_campaign(spark: SparkSession, source: Source) -> DataFrame:
    """Show how much budget each campaign gains or loses under the latest run's plan."""
    return scenarios.compute_budget_shift_by_campaign(
        _read_latest_ads(spark, source), scan_table(spark, source, CAMPAIGNS)
    )


def pareto_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compare Pareto cutoffs from 50% to 95% by selected ad count and forecast revenue."""
    return scenarios.sweep_thresholds(_read_latest_ads(spark, source))


def capped_budget_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate the latest run's budget in proportion to revenue, capping each ad at twice its current budget."""
    return scenarios.build_capped_plan(_read_latest_ads(spark, source))


def elastic_budget_optimum(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each campaign's budget to maximize revenue under diminishing returns."""
    return scenarios.optimize_elastic_budgets(_read_latest_ads(spark, source))


def forecast_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest both forecast models against each ad's actual conversions in its next run."""
    return calibration.backtest(scan_table(spark, source, AD_FACTS))


def reforecast_previous_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the revenue forecast of the previous run's plan with a reforecast at the latest run's rates."""
    ads = scan_table(spark, source, AD_FACTS)
    previous_run_id, latest_run_id = get_last_two_run_ids(ads)
    return calibration.reforecast(
        filter_run(ads, previous_run_id), filter_run(ads, latest_run_id)
    )


def forecast_proposed_budgets(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast manually proposed budgets, holding each ad's rates from the latest run constant."""
    ads = require_latest_run(scan_table(spark, source, AD_FACTS), AD_FACTS.name)
    return forecast_proposals(scan_table(spark, source, PROPOSED_BUDGETS), ads)


def fit_budget_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the elasticity of clicks with respect to budget for each campaign."""
    return calibration.fit_click_elasticities(scan_table(spark, source, AD_FACTS))


def _read_latest_ads(spark: SparkSession, source: Source) -> DataFrame:
    """Read the latest run's ads. Plans scan them repeatedly, so the run id is resolved once instead of by subquery."""
    ads = scan_table(spark, source, AD_FACTS)
    return filter_run(ads, get_latest_run_id(ads))
