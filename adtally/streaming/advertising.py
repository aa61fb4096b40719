"""Streaming updates to ad set totals, budget alerts and the budget plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from adtally.operators.prepare import project
from adtally.operators.runs import filter_run, get_latest_run_id
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.plans.adsets.incremental import FACT_SUMS, fact_totals
from adtally.plans.adsets.trends import (
    CAMPAIGN_RUN_KEYS,
    budget_alerts,
    aggregate_spend_by_timestamp,
)
from adtally.plans.budget.plan import (
    MINIMAL_AD_COLUMNS,
    RUN_PLAN_COLUMNS,
    reallocate_budget,
    select_pareto_ads,
)
from adtally.sources.ledger import ADDED, GREATEST, Ledger
from adtally.sources.marts import mart_name
from adtally.sources.partitions import by_run, get_affected_partitions
from adtally.sources.warehouse import Append, Replace, ReplacePartitions, Warehouse
from adtally.streaming.sink import MicroBatchUpdate, ledger_sink, warehouse_sink

_ADSET_KEY_COLUMNS = ("campaign_id", "adset_name")
ADSET_TOTALS = Ledger(
    mart_name("live_adset_totals"),
    {
        **dict.fromkeys(_ADSET_KEY_COLUMNS),
        **dict.fromkeys(FACT_SUMS, ADDED),
        "last_run_ts": GREATEST,
    },
)
BUDGET_ALERTS = mart_name("budget_alerts")
LIVE_PLAN = mart_name("live_budget_plan")

_SPEND = "campaign_spend"
_RUN_ADS = "latest_run_ads"


def maintain_adset_totals(
    facts_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally aggregate incoming facts into totals per ad set."""
    projected_df = facts_df.select(
        *_ADSET_KEY_COLUMNS,
        "run_ts",
        "budget",
        "clicks",
        "conversions",
        "revenue",
        "margin",
    )
    return ledger_sink(
        projected_df,
        warehouse,
        "adset_totals",
        ADSET_TOTALS,
        fact_totals(_ADSET_KEY_COLUMNS, "run_ts").of,
    )


def maintain_budget_alerts(
    facts_df: DataFrame, warehouse: Warehouse, campaigns_df: DataFrame
) -> DataStreamWriter:
    """Maintain one alert for each campaign and run whose spend exceeds the planned budget.

    A late fact can change or retract an alert, so spend is stored per timestamp and used to recompute the alert
    for every campaign and run in a micro-batch. Spend is partitioned by run and micro-batch, so existing spend
    is never rewritten and partitions of unaffected runs are not read.
    """

    def build_update(batch_df: DataFrame) -> MicroBatchUpdate:
        batch_index = warehouse.note(_SPEND, 0)
        spend_write = ReplacePartitions(
            _SPEND,
            aggregate_spend_by_timestamp(batch_df),
            F.concat(by_run(), F.lit(f"_{batch_index}")),
        )
        if not warehouse.has(_SPEND):
            alerts_write = ReplacePartitions(
                BUDGET_ALERTS, budget_alerts(batch_df, campaigns_df), by_run()
            )
            return MicroBatchUpdate([spend_write, alerts_write], {_SPEND: 1})

        affected_keys_df = pin_if_large(batch_df.select(*CAMPAIGN_RUN_KEYS).distinct())
        labels = get_affected_partitions(affected_keys_df, by_run())
        prior_spend_df = warehouse.read(
            _SPEND,
            {f"{label}_{index}" for label in labels for index in range(batch_index)},
        )
        updated_alerts_df = budget_alerts(
            join_dimension(
                prior_spend_df, affected_keys_df, CAMPAIGN_RUN_KEYS, "left_semi"
            ).unionByName(batch_df),
            campaigns_df,
        )
        unchanged_alerts_df = warehouse.read(BUDGET_ALERTS, labels).join(
            affected_keys_df, list(CAMPAIGN_RUN_KEYS), "left_anti"
        )
        alerts_write = ReplacePartitions(
            BUDGET_ALERTS,
            updated_alerts_df.unionByName(unchanged_alerts_df),
            by_run(),
            labels,
        )
        return MicroBatchUpdate([spend_write, alerts_write], {_SPEND: batch_index + 1})

    return warehouse_sink(
        facts_df.select(*CAMPAIGN_RUN_KEYS, "created_at", "budget"),
        warehouse,
        "budget_alerts",
        build_update,
    )


def maintain_latest_plan(ads_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Republish the budget plan when rows arrive for the current or a newer run. Only the latest run is stored."""

    def build_update(batch_df: DataFrame) -> MicroBatchUpdate:
        stored_run_ts = warehouse.note(_RUN_ADS)
        run_ts = get_latest_run_id(batch_df)
        new_ads_df = filter_run(batch_df, run_ts)
        if stored_run_ts is None or (run_ts is not None and run_ts > stored_run_ts):
            ads_write = Replace(_RUN_ADS, new_ads_df)
            run_ads_df = new_ads_df
        elif run_ts == stored_run_ts:
            ads_write = Append(_RUN_ADS, new_ads_df)
            run_ads_df = warehouse.read(_RUN_ADS).unionByName(new_ads_df)
        else:
            return MicroBatchUpdate()
        return MicroBatchUpdate(
            [ads_write, Replace(LIVE_PLAN, _build_run_plan(run_ads_df, run_ts))],
            {_RUN_ADS: run_ts},
        )

    projected_df = ads_df.select("run_ts", *MINIMAL_AD_COLUMNS, "conversions", "aov")
    return warehouse_sink(projected_df, warehouse, "latest_plan", build_update)


def _build_run_plan(ads_df: DataFrame, run_ts: str | None) -> DataFrame:
    plan_df = reallocate_budget(select_pareto_ads(ads_df, MINIMAL_AD_COLUMNS))
    return project(
        plan_df.withColumn("run_ts", F.lit(run_ts).cast("string")),
        RUN_PLAN_COLUMNS,
        doubles=["revenue"],
    )
