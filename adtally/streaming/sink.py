"""Idempotent `foreachBatch` sinks that commit each micro-batch to the warehouse exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adtally.sources.ledger import Ledger
from adtally.sources.scratch import short_lived_pins
from adtally.sources.warehouse import Warehouse, Write


@dataclass(frozen=True)
class MicroBatchUpdate:
    """The table writes and metadata to commit for one micro-batch."""

    writes: Sequence[Write] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


def warehouse_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    build_update: Callable[[DataFrame], MicroBatchUpdate],
    ledger: Ledger | None = None,
) -> DataStreamWriter:
    """Return a writer that commits the result of `build_update` per micro-batch, ready for `trigger` and `start`.

    On restart, Spark may replay the last micro-batch with the same batch ID. The ID is committed with the update,
    so an already committed batch is detected and skipped. The catalog may not reflect that commit yet, so the
    stream's tables and the `ledger` view, if any, are registered again.
    """
    last_batch_key = f"last_delivery:{name}"
    tables_key = f"tables_of:{name}"

    def register_view() -> None:
        if ledger is not None and warehouse.has(ledger.entries):
            ledger.register(warehouse)

    def sync_catalog() -> None:
        tables = {
            *warehouse.note(tables_key, []),
            *([ledger.entries] if ledger else []),
        }
        warehouse.register(*filter(warehouse.has, tables))
        register_view()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.note(last_batch_key, -1):
            sync_catalog()
            return
        with short_lived_pins():
            update = build_update(batch_df)
            tables = sorted(
                {
                    *warehouse.note(tables_key, []),
                    *(write.table for write in update.writes),
                }
            )
            warehouse.publish(
                *update.writes,
                notes={**update.notes, last_batch_key: batch_id, tables_key: tables},
            )
        if batch_id == 0:
            register_view()

    sync_catalog()
    checkpoint_path = f"{warehouse.root}/checkpoints/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def ledger_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    ledger: Ledger,
    build_entries: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Return a `warehouse_sink` that adds the result of `build_entries` to a ledger for each micro-batch."""

    def build_update(batch_df: DataFrame) -> MicroBatchUpdate:
        write, metadata = ledger.add(warehouse, build_entries(batch_df))
        return MicroBatchUpdate([write], metadata)

    return warehouse_sink(stream_df, warehouse, name, build_update, ledger)
