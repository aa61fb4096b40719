"""Incremental aggregation of new and late-arriving ad-set facts into stored totals, without a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import truncate_toward_zero
from adtally.operators.totals import Totals
from adtally.plans.adsets.trends import CAMPAIGN_RUN_KEYS
from adtally.sources.marts import mart_name
from adtally.sources.partitions import by_run, merge_into_partitions
from adtally.sources.warehouse import Warehouse

CAMPAIGN_RUN_TOTALS = mart_name("campaign_run_totals")
FACT_SUMS = (
    "fact_count",
    "total_budget",
    "total_revenue",
    "total_margin",
    "total_clicks",
    "total_conversions",
)


def fact_totals(keys: Sequence[str], max_column: str) -> Totals:
    """Define an aggregation that computes `FACT_SUMS` and the maximum of `max_column`, grouped by `keys`."""
    return Totals(
        tuple(keys),
        amounts={f"total_{name}": name for name in ("budget", "revenue", "margin")},
        counts={
            "fact_count": F.lit(1),
            **{
                f"total_{name}": truncate_toward_zero(name)
                for name in ("clicks", "conversions")
            },
        },
        maxima={f"last_{max_column}": max_column},
    )


def get_applied_increments(warehouse: Warehouse) -> list[str]:
    """Return the increments already applied to the campaign totals, in merge order."""
    return warehouse.note(CAMPAIGN_RUN_TOTALS, [])


def merge_increment(warehouse: Warehouse, increment: str, facts: DataFrame) -> bool:
    """Merge facts into the totals per run and campaign, rewriting only affected runs. Return False if already applied.

    The increment name is published together with the totals, so the merge is idempotent across replays and restarts.
    """
    applied = get_applied_increments(warehouse)
    if increment in applied:
        warehouse.register(CAMPAIGN_RUN_TOTALS)
        return False
    totals = fact_totals(CAMPAIGN_RUN_KEYS, "created_at")

    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        return totals.merge(partial_totals).select(
            *CAMPAIGN_RUN_KEYS, *FACT_SUMS, *totals.maxima
        )

    write = merge_into_partitions(
        warehouse, CAMPAIGN_RUN_TOTALS, totals.of(facts), by_run(), merge_totals
    )
    warehouse.publish(write, notes={CAMPAIGN_RUN_TOTALS: [*applied, increment]})
    return True
