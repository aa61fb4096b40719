"""DataFrame projection, cleaning and type coercion helpers for reports."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, NumericType

from adtally.errors import MissingInput
from adtally.functions.numbers import AMOUNT_TYPE
from adtally.functions.parsing import parse_amount, parse_count


def project(
    df: DataFrame, columns: Iterable[str], doubles: Iterable[str] = ()
) -> DataFrame:
    """Select columns in the given order, casting those in `doubles` from decimal to double."""
    doubles = set(doubles)
    return df.select(
        [F.col(name).cast("double") if name in doubles else name for name in columns]
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the data source."""
    return reduce(DataFrame.where, [F.col(name).isNotNull() for name in columns], df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def limit_rows(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return at most `limit` rows, in no guaranteed order. Both None and 0 mean no limit."""
    return df.limit(limit) if limit else df


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Return `df`, or raise `MissingInput` if it is empty."""
    if df.isEmpty():
        raise MissingInput(f"{name} has no rows")
    return df


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce columns of any type to `AMOUNT_TYPE`. Null, NaN, out-of-range and unparseable values become 0."""
    return _coerce(df, columns, AMOUNT_TYPE, parse_amount)


def coerce_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce columns of any type to long, truncating toward zero. Non-numeric values become 0."""
    return _coerce(df, columns, LongType(), parse_count)


def _coerce(
    df: DataFrame,
    columns: Sequence[str],
    target_type: DataType,
    parse: Callable[[Column], Column],
) -> DataFrame:
    def cast_or_parse(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType):
            return F.col(name).try_cast(target_type)
        return parse(F.col(name).cast("string"))

    zero = F.lit(0).cast(target_type)
    return df.withColumns(
        {name: F.coalesce(cast_or_parse(name), zero) for name in columns}
    )
