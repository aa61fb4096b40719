"""Apply upsert batches to the campaign and product dimension tables.

Applying batches sequentially leaves each key with the values of its last line and the creation time of its
first. This is equivalent to an aggregation, so any number of batches takes a single pass. The latest batch id
is tracked per key, so batches can also be split across loads, in any order, and still produce the same values.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.constraints import conform_table
from adtally.operators.skew import join_dimension
from adtally.operators.upsert import upsert
from adtally.plans.loading.batches import (
    APPLIED,
    get_applied_lines,
    validate_batches,
    get_rejected_lines,
)
from adtally.plans.loading.core import assign_surrogate_keys
from adtally.session import run_concurrently
from adtally.sources.schemas import (
    CAMPAIGN_BATCHES,
    CAMPAIGNS,
    PRODUCT_BATCHES,
    PRODUCTS,
    TABLES,
    TableSpec,
)
from adtally.sources.scratch import pin, short_lived_pins
from adtally.sources.warehouse import Append, Replace, Warehouse, Write

BATCH_SPECS_BY_TABLE = {
    CAMPAIGNS.name: CAMPAIGN_BATCHES,
    PRODUCTS.name: PRODUCT_BATCHES,
}


def load_log_name(table: str) -> str:
    return f"{table}_load_log"


def rejected_lines_name(table: str) -> str:
    return f"{table}_rejected_lines"


def last_batches_name(table: str) -> str:
    return f"{table}_last_batches"


@short_lived_pins()
def apply_batches(
    warehouse: Warehouse, lines_by_table: Mapping[str, DataFrame]
) -> None:
    """Apply each table's valid batches in `batch_id` order, log all batches and store the rejected lines.

    All writes are published atomically. Previously applied batches are skipped, so loads are idempotent.
    A rejected batch is revalidated when resubmitted, replacing its previous log entry and rejected lines.
    """
    tasks = [
        partial(_prepare_load, warehouse, TABLES[table], lines)
        for table, lines in lines_by_table.items()
    ]
    prepared_loads = run_concurrently(warehouse.spark, tasks)
    writes = [write for table_writes, _ in prepared_loads for write in table_writes]
    warehouse.publish(
        *writes,
        notes={
            key: value
            for _, metadata in prepared_loads
            for key, value in metadata.items()
        },
    )


def _prepare_load(
    warehouse: Warehouse, spec: TableSpec, lines: DataFrame
) -> tuple[list[Write], dict[str, int]]:
    batch_spec = BATCH_SPECS_BY_TABLE[spec.name]
    log_table = load_log_name(spec.name)
    lines = conform_table(lines, batch_spec)
    if warehouse.has(log_table):
        applied_batch_ids = (
            warehouse.read(log_table)
            .filter(F.col("status") == APPLIED)
            .select("batch_id")
        )
        lines = join_dimension(lines, applied_batch_ids, ["batch_id"], "left_anti")
    batch_statuses = pin(validate_batches(lines, batch_spec))
    if warehouse.has(log_table) and batch_statuses.isEmpty():
        return [], {}

    update_columns = [name for name in batch_spec.required if name != spec.natural_key]
    changes = pin(
        _compute_net_changes(
            warehouse, spec, get_applied_lines(lines, batch_statuses), update_columns
        )
    )
    audit_writes = [
        Append(log_table, _build_load_log(spec.name, batch_statuses, changes)),
        Append(
            rejected_lines_name(spec.name), get_rejected_lines(lines, batch_statuses)
        ),
    ]
    if (
        warehouse.has(log_table)
        and not warehouse.read(log_table)
        .join(batch_statuses, "batch_id", "left_semi")
        .isEmpty()
    ):
        audit_writes = [
            _build_batch_overwrite(warehouse, write, batch_statuses)
            for write in audit_writes
        ]
    if changes.isEmpty():
        return audit_writes, {}

    with_ids, metadata = assign_surrogate_keys(
        warehouse, spec.name, spec.id_column, changes, ["inserted_by"]
    )
    key = spec.natural_key
    target = warehouse.read(spec.name)
    table_write = Replace(
        spec.name,
        upsert(
            target, with_ids.select(*spec.columns), key, update_columns, validate=False
        ),
    )
    return [
        table_write,
        Append(last_batches_name(spec.name), changes.select(key, "batch_id")),
        *audit_writes,
    ], metadata


def _compute_net_changes(
    warehouse: Warehouse, spec: TableSpec, lines: DataFrame, update_columns: list[str]
) -> DataFrame:
    """Return one change per key, excluding keys already written by a later batch.

    New keys have a null id, and `inserted_by` identifies the line that inserts them.
    """
    key = spec.natural_key
    history_table = last_batches_name(spec.name)
    changes = lines.groupBy(key).agg(
        *[F.max_by(name, "batch_id").alias(name) for name in update_columns],
        F.min_by("submitted_at", "batch_id").alias("created_at"),
        F.min(F.struct("batch_id", "line_no")).alias("inserted_by"),
        F.max("batch_id").alias("batch_id"),
    )
    if warehouse.has(history_table):
        is_superseded = F.expr(
            f"known.{key} = sent.{key} AND known.batch_id > sent.batch_id"
        )
        changes = changes.alias("sent").join(
            warehouse.read(history_table).alias("known"), is_superseded, "left_anti"
        )
    with_existing_ids = changes.join(
        warehouse.read(spec.name).select(key, spec.id_column), key, "left"
    )
    return with_existing_ids.withColumn(
        "inserted_by", F.when(F.isnull(spec.id_column), F.col("inserted_by"))
    )


def _build_load_log(
    table: str, batch_statuses: DataFrame, changes: DataFrame
) -> DataFrame:
    insert_counts = changes.groupBy(F.col("inserted_by.batch_id")).agg(
        F.count("inserted_by").alias("inserted")
    )
    inserted = F.coalesce("inserted", F.lit(0))
    updated = F.when(
        F.col("status") == APPLIED, F.col("line_count") - inserted
    ).otherwise(0)
    return batch_statuses.join(insert_counts, "batch_id", "left").select(
        F.lit(table).alias("table_name"),
        *batch_statuses.columns,
        inserted.alias("inserted"),
        updated.alias("updated"),
    )


def _build_batch_overwrite(
    warehouse: Warehouse, write: Append, batch_statuses: DataFrame
) -> Replace:
    """Convert an append into a write that replaces all existing rows for the batches in `batch_statuses`."""
    other_rows = join_dimension(
        warehouse.read(write.table),
        batch_statuses.select("batch_id"),
        ["batch_id"],
        "left_anti",
    )
    return Replace(write.table, other_rows.unionByName(write.rows))
