"""Read and write the warehouse tables used for reporting: input snapshots and result marts."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from adtally.session import run_concurrently
from adtally.sources.schemas import TABLES, TableSpec
from adtally.sources.warehouse import Replace, Warehouse, create_empty_df

log = logging.getLogger(__name__)

SNAPSHOTS_WRITTEN = "snapshots_written"


def mart_name(name: str) -> str:
    return f"mart.{name}"


def snapshot_name(name: str) -> str:
    return f"snapshot_{name}"


def materialize_marts(
    warehouse: Warehouse,
    results: Mapping[str, DataFrame],
    metadata: Mapping[str, Any] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite `mart.<name>` for each result in a single commit and return the stored tables."""
    warehouse.publish(
        *[Replace(mart_name(name), df) for name, df in results.items()], notes=metadata
    )
    return {name: warehouse.read(mart_name(name)) for name in results}


def materialize_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite `mart.<name>` and return the stored table."""
    return materialize_marts(warehouse, {name: df})[name]


def snapshot_tables(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    metadata: Mapping[str, Any] | None = None,
) -> list[str]:
    """Overwrite `snapshot_<name>` for each non-empty table, and record and return those tables' names.

    An empty table usually indicates a failed export, so its previous snapshot is kept.
    """
    empty_flags = run_concurrently(
        warehouse.spark, [df.isEmpty for df in tables.values()]
    )
    non_empty_tables = [
        name for name, is_empty in zip(tables, empty_flags) if not is_empty
    ]
    for name in sorted(tables.keys() - non_empty_tables):
        log.warning("%s has no rows; its snapshot is left as it was", name)
    run_partitioned_tables = {
        name for name, spec in TABLES.items() if spec.stored_by_run
    }
    writes = [
        Replace(snapshot_name(name), tables[name], name in run_partitioned_tables)
        for name in non_empty_tables
    ]
    warehouse.publish(
        *writes, notes={**(metadata or {}), SNAPSHOTS_WRITTEN: non_empty_tables}
    )
    return non_empty_tables


def read_snapshot(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a table's snapshot. A table that has always been empty has no snapshot and yields an empty DataFrame."""
    name = snapshot_name(spec.name)
    return (
        warehouse.read(name)
        if warehouse.has(name)
        else create_empty_df(warehouse.spark, spec.schema)
    )
