"""Mergeable aggregates that can be updated incrementally without rescanning existing rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import ColumnOrName, amount_total, sum_or_zero
from adtally.operators.prepare import drop_nulls


@dataclass(frozen=True)
class Totals:
    """An aggregation grouped by `keys`. Each mapping pairs output column names with the expressions to aggregate."""

    keys: tuple[str, ...]
    amounts: Mapping[str, ColumnOrName] = field(default_factory=dict)
    counts: Mapping[str, ColumnOrName] = field(default_factory=dict)
    maxima: Mapping[str, ColumnOrName] = field(default_factory=dict)

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate `df`, dropping rows with a null key. Sums with no non-null values are 0."""
        agg_specs = (
            (amount_total, self.amounts),
            (sum_or_zero, self.counts),
            (F.max, self.maxima),
        )
        agg_exprs = [
            agg_func(expr).alias(name)
            for agg_func, exprs in agg_specs
            for name, expr in exprs.items()
        ]
        return drop_nulls(df, *self.keys).groupBy(*self.keys).agg(*agg_exprs)

    def merge(self, partial_totals: DataFrame) -> DataFrame:
        """Merge partial aggregates from `of`. Equivalent to calling `of` on the union of their inputs."""
        identity_mappings = [
            {name: name for name in exprs}
            for exprs in (self.amounts, self.counts, self.maxima)
        ]
        return Totals(self.keys, *identity_mappings).of(partial_totals)
