"""Upserts by key and sequential ID assignment for inserted rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.constraints import (
    find_null_violations,
    raise_on_violations,
    find_duplicate_keys,
)
from adtally.operators.ordered import ordered_window, row_number


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    update_columns: Sequence[str],
    validate: bool = True,
) -> DataFrame:
    """Upsert `batch` into `target`, inserting new keys and updating only `update_columns` for existing keys.

    Columns missing from the batch are null in inserted rows. Batch keys must be unique and non-null;
    pass `validate=False` to skip the check when this is already guaranteed.
    """
    if validate:
        raise_on_violations(
            find_null_violations(batch, [key]), f"the batch has a null {key}"
        )
        raise_on_violations(
            find_duplicate_keys(batch, [key]), f"the batch repeats a {key}"
        )
    value_columns = [name for name in target.columns if name != key]
    aligned_batch = target.limit(0).unionByName(batch, allowMissingColumns=True)
    existing = target.select(key, F.struct(*value_columns).alias("old"))
    incoming = aligned_batch.select(key, F.struct(*value_columns).alias("new"))
    prefer_new = F.coalesce("new", "old")
    prefer_old = F.coalesce("old", "new")
    merged_columns = {
        name: (prefer_new if name in update_columns else prefer_old)[name]
        for name in value_columns
    }
    return (
        existing.join(incoming, key, "full")
        .withColumns(merged_columns)
        .select(target.columns)
    )


def assign_ids(
    new_rows: DataFrame, id_column: str, max_assigned_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive IDs in `order_by` order, starting at `max_assigned_id + 1`."""
    numbered = ordered_window(new_rows, [], order_by, _place=row_number())
    return numbered.withColumn(id_column, F.col("_place") + max_assigned_id).drop(
        "_place"
    )
