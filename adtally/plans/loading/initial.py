"""Load existing tables into a new warehouse, enforcing all their declared constraints."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.errors import UnsafeOverwrite
from adtally.functions.numbers import amount_total
from adtally.operators.constraints import find_orphan_keys
from adtally.operators.prepare import union_all
from adtally.operators.skew import join_dimension
from adtally.plans.loading.batches import REPEATED_KEY, line_validation_error
from adtally.plans.loading.core import CORE_TABLES, max_id_metadata_key
from adtally.plans.loading.feed import LOADED
from adtally.session import run_concurrently
from adtally.sources.schemas import ADSET_FACTS, LATEST_RUN_VIEW, TableSpec
from adtally.sources.scratch import pin, short_lived_pins
from adtally.sources.warehouse import Replace, Warehouse


def quarantine_name(table: str) -> str:
    return f"{table}_quarantine"


@short_lived_pins()
def load_core_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Atomically load valid rows into the core tables and quarantine invalid rows with their `status`.

    Rerunning leaves the data unchanged. Raises `UnsafeOverwrite` if a core table was written by any other means.
    The ids of quarantined rows stay reserved, so those rows can be corrected and loaded later.
    """
    if warehouse.has(quarantine_name(ADSET_FACTS.name)):
        warehouse.register(*[spec.name for spec in CORE_TABLES])
        return
    if any(warehouse.was_written(spec.name) for spec in CORE_TABLES):
        raise UnsafeOverwrite(
            f"{warehouse.root} already holds campaigns, products or facts"
        )
    specs = ADSET_FACTS.parents
    parents = run_concurrently(
        warehouse.spark,
        [partial(pin, _validate_dimension(tables[spec.name], spec)) for spec in specs],
    )
    facts = _validate_facts(
        tables[ADSET_FACTS.name],
        {spec.id_column: df for spec, df in zip(specs, parents)},
    )

    is_loaded, writes = F.col("status") == LOADED, []
    for spec, df in zip((*specs, ADSET_FACTS), (*parents, facts)):
        writes.append(
            Replace(spec.name, df.filter(is_loaded).drop("status"), spec.stored_by_run)
        )
        writes.append(Replace(quarantine_name(spec.name), df.filter(~is_loaded)))
    max_ids = {
        spec.name: df.agg(F.max(spec.id_column)).first()[0] or 0
        for spec, df in zip(specs, parents)
    }
    warehouse.publish(
        *writes,
        notes={max_id_metadata_key(table): max_id for table, max_id in max_ids.items()},
    )


def build_load_summary(warehouse: Warehouse, latest_run_view: DataFrame) -> DataFrame:
    """Return row counts and control totals by table, run and status, including the latest-run view."""
    tables = {spec.name: warehouse.read(spec.name) for spec in CORE_TABLES} | {
        LATEST_RUN_VIEW: latest_run_view
    }
    parts = [
        (name, df.withColumn("status", F.lit(LOADED))) for name, df in tables.items()
    ]
    parts += [
        (spec.name, warehouse.read(quarantine_name(spec.name))) for spec in CORE_TABLES
    ]

    def select_control_amounts(name: str, df: DataFrame) -> DataFrame:
        run_ts = (
            F.col("run_ts") if "run_ts" in df.columns else F.lit(None).cast("string")
        )
        amount = F.col("budget" if "budget" in df.columns else "sale_price")
        return df.select(
            F.lit(name).alias("table_name"),
            run_ts.alias("run_ts"),
            "status",
            amount.alias("amount"),
        )

    grouped = union_all(select_control_amounts(*part) for part in parts).groupBy(
        "table_name", "run_ts", "status"
    )
    return grouped.agg(
        F.count("*").alias("row_count"), amount_total("amount").alias("control_total")
    )


def _validate_dimension(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a validation `status`. Among otherwise valid rows sharing a natural key, only the smallest id is loaded."""
    valid_by_key = df.filter(line_validation_error(spec).isNull()).groupBy(
        spec.natural_key
    )
    duplicates = valid_by_key.agg(
        F.min(spec.id_column).alias("first_id"), F.count("*").alias("claims")
    ).filter("claims > 1")
    duplicate_error = F.when(F.col(spec.id_column) > F.col("first_id"), REPEATED_KEY)
    status = F.coalesce(line_validation_error(spec), duplicate_error, F.lit(LOADED))
    return join_dimension(df, duplicates, [spec.natural_key]).select(
        *df.columns, status.alias("status")
    )


def _validate_facts(facts: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add a `status` to each fact based on row-level and foreign key checks.

    Orphan keys are found from the key columns alone. There are usually few, so the facts need no shuffle.
    """
    joined = facts
    errors = [line_validation_error(ADSET_FACTS)]
    for key, parent in parents.items():
        error = f"unknown_{key.removesuffix('_id')}"
        orphan_keys = find_orphan_keys(
            facts, parent.filter(F.col("status") == LOADED), key
        )
        joined = join_dimension(
            joined,
            pin(orphan_keys.select(key, F.lit(error).alias(error))),
            [key],
            keyed_like=facts,
        )
        errors.append(F.col(error))
    return joined.select(
        *facts.columns, F.coalesce(*errors, F.lit(LOADED)).alias("status")
    )
