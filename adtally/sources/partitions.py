"""Update a stored table incrementally by overwriting only the affected partitions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import week_start
from adtally.sources.warehouse import ReplacePartitions, Warehouse


def by_run() -> Column:
    """Return a partition label for each run.

    `run_ts` is free text, so the label is its hash, prefixed with its date if it can be parsed as one.
    """
    return F.concat_ws(
        "_", F.col("run_ts").try_cast("date"), F.hex(F.xxhash64("run_ts"))
    )


def weekly_partition_label(date_column: str) -> Column:
    """Return a partition label for each calendar week."""
    return week_start(date_column).cast("string")


def get_affected_partitions(df: DataFrame, partition_expr: Column) -> set[str]:
    """Return the distinct partition labels of the rows in `df`."""
    return {row[0] for row in df.select(partition_expr).distinct().collect()}


def merge_into_partitions(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    partition_expr: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> ReplacePartitions:
    """Return the write operation that merges the changes in `df` into a table, which may not exist yet.

    `merge_fn` receives the union of `df` and the existing rows of the affected partitions, projected to the
    columns of `df`, and returns the new contents of those partitions.
    """
    if warehouse.has(table):
        existing_df = warehouse.read(table, get_affected_partitions(df, partition_expr))
        df = existing_df.select(df.columns).unionByName(df)
    return ReplacePartitions(table, merge_fn(df), partition_expr)
