"""Relational table constraints as set-based checks. Each check returns its violations."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.errors import ConstraintViolation
from adtally.operators.sizing import pin_if_large, will_broadcast
from adtally.operators.skew import join_dimension
from adtally.sources.schemas import TableSpec


def conform_table(
    df: DataFrame, spec: TableSpec, now: Column | None = None
) -> DataFrame:
    """Select and cast columns to match the declared schema exactly.

    Missing columns get their default: 0, or the load time `now`. Explicit nulls are preserved. Raises
    `ConstraintViolation` if a missing column has no default.
    """
    load_time = F.current_timestamp() if now is None else now
    column_exprs = dict.fromkeys(spec.default_zero, F.lit(0)) | dict.fromkeys(
        spec.default_now, load_time
    )
    column_exprs |= {name: F.col(name) for name in df.columns if name in spec.columns}
    missing_columns = [name for name in spec.columns if name not in column_exprs]
    if missing_columns:
        raise ConstraintViolation(
            f"{spec.name} lacks the columns {', '.join(missing_columns)}"
        )
    return df.select(
        [
            column_exprs[name].cast(data_type).alias(name)
            for name, data_type in spec.columns.items()
        ]
    )


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, [F.isnull(name) for name in columns], F.lit(False))


def none_negative(columns: Sequence[str]) -> Column:
    return reduce(and_, [F.col(name) >= 0 for name in columns], F.lit(True))


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in a required column."""
    return df.filter(any_null(columns))


def find_rule_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Return rows for which the rule is false. As with a SQL CHECK constraint, a null result passes."""
    return df.filter(~rule)


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `row_count`. Keys containing a null are ignored."""
    return _count_by_key(df, key_columns).filter("row_count > 1")


def find_unique_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return all rows that have a duplicate key."""
    return join_dimension(
        df, pin_if_large(find_duplicate_keys(df, key_columns)), key_columns, "left_semi"
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return each non-null key missing from the parent, with its `row_count`. Pre-aggregating avoids join skew."""
    return _count_by_key(child_df, [join_key]).join(
        parent_df.select(join_key), join_key, "left_anti"
    )


def find_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return child rows whose foreign key has no match in the parent. Null keys are ignored.

    If the parent has too many keys to broadcast, the orphan keys are found first from the key column alone.
    There are usually few of them, so neither path needs to shuffle the full child rows.
    """
    if will_broadcast(parent_df.select(join_key)):
        return (
            child_df.filter(F.isnotnull(join_key))
            .join(parent_df.select(join_key), join_key, "left_anti")
            .select(child_df.columns)
        )
    return join_dimension(
        child_df,
        pin_if_large(find_orphan_keys(child_df, parent_df, join_key)),
        [join_key],
        "left_semi",
    )


def raise_on_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation` with an example row if there are any violations."""
    example = violations_df.first()
    if example is not None:
        raise ConstraintViolation(f"{message}: {example.asDict()}")


def _count_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return (
        df.filter(~any_null(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
    )
