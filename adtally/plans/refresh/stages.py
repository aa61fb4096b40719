"""The full refresh pipeline: extract, snapshot and report stages, with progress recorded after each stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.errors import MissingInput
from adtally.functions.numbers import as_double, sum_or_zero
from adtally.operators.prepare import union_all
from adtally.operators.runs import filter_latest_run
from adtally.plans.ads.kpis import score_ads
from adtally.plans.adsets.rollups import kpi_adset_by_id, kpi_adset_by_name
from adtally.plans.products.report import product_sales, build_report_from_totals
from adtally.plans.refresh.staging import Extract, extract_tables, read_staged
from adtally.sources.marts import (
    mart_name,
    materialize_marts,
    read_snapshot,
    snapshot_tables,
)
from adtally.sources.schemas import AD_FACTS, ADSET_FACTS, CAMPAIGNS, PRODUCTS, SALES
from adtally.sources.tables import Source
from adtally.sources.warehouse import Warehouse

STAGES = EXTRACT, SNAPSHOT, REPORT = "extract", "snapshot", "report"
FINISHED_STAGES = "refresh_stages_finished"

_INPUT_TABLES = (AD_FACTS, ADSET_FACTS, CAMPAIGNS, PRODUCTS, SALES)
_REVENUE_COLUMN_BY_REPORT = {
    "snap_ads_kpis": "revenue",
    "kpi_adset_by_id": "total_revenue",
    "kpi_adset_by_name": "total_revenue",
    "product_report": "total_revenue",
}


def refresh(warehouse: Warehouse, source: Source, until: str = REPORT) -> list[str]:
    """Run the pending stages up to and including `until`, and return their names.

    An incomplete refresh resumes after its last finished stage. After a complete refresh, the next call starts over.
    """
    finished_stages = warehouse.note(FINISHED_STAGES, [])
    pending_stages = list(
        STAGES[len(finished_stages) % len(STAGES) : STAGES.index(until) + 1]
    )
    if EXTRACT in pending_stages:
        run_extract(warehouse, source)
    if SNAPSHOT in pending_stages:
        run_snapshot(warehouse)
    if REPORT in pending_stages:
        run_reports(warehouse)
    return pending_stages


def run_extract(warehouse: Warehouse, source: Source) -> None:
    """Stage the five tables that the reports need."""
    extract_tables(
        warehouse.spark,
        source,
        [Extract(spec) for spec in _INPUT_TABLES],
        _staging_path(warehouse),
    )
    warehouse.publish(notes=_build_progress_metadata(EXTRACT))


def run_snapshot(warehouse: Warehouse) -> None:
    """Snapshot the staged tables."""
    _require_finished(warehouse, EXTRACT)
    staged_dfs = {
        spec.name: read_staged(warehouse.spark, _staging_path(warehouse), spec)
        for spec in _INPUT_TABLES
    }
    snapshot_tables(warehouse, staged_dfs, _build_progress_metadata(SNAPSHOT))


def run_reports(warehouse: Warehouse) -> None:
    """Build the four reports from the snapshots and publish them in a single commit."""
    _require_finished(warehouse, SNAPSHOT)
    ads, adset_facts, campaigns, products, sales = (
        read_snapshot(warehouse, spec) for spec in _INPUT_TABLES
    )
    reports = {
        "snap_ads_kpis": score_ads(filter_latest_run(ads)),
        "kpi_adset_by_id": kpi_adset_by_id(adset_facts),
        "kpi_adset_by_name": kpi_adset_by_name(adset_facts, campaigns),
        "product_report": build_report_from_totals(product_sales(sales), products),
    }
    materialize_marts(warehouse, reports, _build_progress_metadata(REPORT))


def summarize_published_reports(warehouse: Warehouse) -> DataFrame:
    """Return each report's row count and total revenue, computed from its published mart."""
    return union_all(
        warehouse.read(mart_name(report)).agg(
            F.lit(report).alias("report"),
            F.count("*").alias("row_count"),
            as_double(sum_or_zero(revenue_column)).alias("total_revenue"),
        )
        for report, revenue_column in _REVENUE_COLUMN_BY_REPORT.items()
    )


def _staging_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/staging"


def _build_progress_metadata(stage: str) -> dict[str, list[str]]:
    return {FINISHED_STAGES: list(STAGES[: STAGES.index(stage) + 1])}


def _require_finished(warehouse: Warehouse, stage: str) -> None:
    if stage not in warehouse.note(FINISHED_STAGES, []):
        raise MissingInput(f"the {stage} stage has not finished")
