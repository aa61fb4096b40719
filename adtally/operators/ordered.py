"""Window functions over ordered groups that may be too large for one task.

A standard window sends each group to a single task, so it is used only for small groups. Hot groups and ungrouped
tables are range-partitioned into *slices* at sampled boundaries, following the window's sort order. Each slice is
windowed independently, then adjusted by a *carry* computed from the group's other slices, such as their row counts,
sums or last value. The result is exact regardless of where the boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from adtally.functions.numbers import ColumnOrName, as_column
from adtally.functions.ranges import range_index
from adtally.operators.sizing import has_large_input, get_shuffle_partitions
from adtally.operators.skew import hot_key_hashes, get_sample_fraction
from adtally.sources.scratch import pin

_SLICE = "_slice"
_ORIGIN = "_origin"
_ENDS_SLICE = "_ends_slice"
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SortKey:
    """A sort expression. A plain column passed in its place sorts ascending with nulls first."""

    value: ColumnOrName
    descending: bool = False
    nulls_last: bool = False

    def ordering(self) -> Column:
        if self.descending:
            return (F.desc_nulls_last if self.nulls_last else F.desc_nulls_first)(
                self.value
            )
        return (F.asc_nulls_last if self.nulls_last else F.asc_nulls_first)(self.value)

    def follows(self, other: Column) -> Column:
        """Return whether the row's value sorts after `other`. The two values must differ."""
        value = as_column(self.value)
        return F.coalesce(
            value < other if self.descending else value > other,
            value.isNull() == self.nulls_last,
        )


def descending(value: ColumnOrName) -> SortKey:
    """Return a descending sort key with nulls last."""
    return SortKey(value, descending=True, nulls_last=True)


def nulls_last(value: ColumnOrName) -> SortKey:
    """Return an ascending sort key with nulls last."""
    return SortKey(value, nulls_last=True)


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into steps that can be computed per slice."""

    # Computes the local result, treating the slice as the whole group.
    within: Callable[[WindowSpec], Column]
    # Computes a slice's adjustment from the summary values of its group's slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Merges `within` and `carry` into the final value. The carry is null if no adjustment is needed.
    combine: Callable[[Column, Column], Column]
    # Computes the slice's summary value, read from its last row. Defaults to that row's `within` value.
    handover: Callable[[WindowSpec], Column] | None = None


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative_scan(within: Callable[[WindowSpec], Column]) -> WindowScan:
    return WindowScan(
        within=within,
        carry=lambda summaries, carry_window: F.sum(summaries).over(
            _preceding_frame(carry_window)
        ),
        combine=lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def row_number() -> WindowScan:
    """Number the rows in each group, starting at 1."""
    return _cumulative_scan(lambda window: F.row_number().over(window).cast("long"))


def running_sum(value: ColumnOrName) -> WindowScan:
    """Compute the sum up to and including the current row. Tied rows accumulate one by one."""
    return _cumulative_scan(lambda window: F.sum(value).over(_running_frame(window)))


def group_sum(value: ColumnOrName) -> WindowScan:
    """Compute the sum over the row's entire group."""
    return WindowScan(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        carry=lambda summaries, carry_window: F.sum(summaries).over(
            _unbounded_frame(carry_window)
        ),
        combine=lambda local, carry: carry,
    )


def last_non_null(value: ColumnOrName) -> WindowScan:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return WindowScan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        carry=lambda summaries, carry_window: F.last(summaries, ignorenulls=True).over(
            _preceding_frame(carry_window)
        ),
        combine=F.coalesce,
    )


def previous(value: Column) -> WindowScan:
    """Get the previous row's value (lag). `value` must never be null; wrap nullable values in a struct."""
    return WindowScan(
        within=lambda window: F.lag(value).over(window),
        carry=lambda summaries, carry_window: F.lag(summaries).over(carry_window),
        combine=F.coalesce,
        handover=lambda window: value,
    )


def next_value(value: Column) -> WindowScan:
    """Get the next row's value (lead). `value` must never be null; wrap nullable values in a struct."""
    return WindowScan(
        within=lambda window: F.lead(value).over(window),
        carry=lambda summaries, carry_window: F.lead(summaries).over(carry_window),
        combine=F.coalesce,
        handover=lambda window: F.first(value).over(_running_frame(window)),
    )


def ordered_window(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[SortKey | str],
    keyed_like: DataFrame | None = None,
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan, computed over each group's rows sorted by `order_by`.

    Pass `keyed_like` to detect hot keys from a DataFrame that has the same groups but is cheaper to read.
    """
    order_by = [key if isinstance(key, SortKey) else SortKey(key) for key in order_by]
    if not groups:
        return _apply_sliced_window(df, groups, order_by, scans)
    window = Window.partitionBy(*groups).orderBy(*[key.ordering() for key in order_by])
    window_columns = {name: scan.within(window) for name, scan in scans.items()}
    hot_hashes = hot_key_hashes(df if keyed_like is None else keyed_like, groups)
    if not hot_hashes:
        return df.withColumns(window_columns)
    is_hot = F.xxhash64(*groups).isin(hot_hashes)
    return (
        df.filter(~is_hot)
        .withColumns(window_columns)
        .unionByName(_apply_sliced_window(df.filter(is_hot), groups, order_by, scans))
    )


def _apply_sliced_window(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[SortKey],
    scans: dict[str, WindowScan],
) -> DataFrame:
    windowed_df = pin(
        _window_each_slice(
            _repartition_by_slice(df, groups, order_by), groups, order_by, scans
        )
    )
    carries_df = _compute_carries(windowed_df, groups, scans)
    join_condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in (_SLICE, *groups)]
    )
    # Safe to broadcast: at most three carries per shuffle partition (one per slice, plus one per hot group).
    joined_df = windowed_df.join(F.broadcast(carries_df), join_condition, "left")
    result_columns = [
        scan.combine(F.col(name), F.col(f"_carry_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    return joined_df.select(*df.columns, *result_columns)


def _repartition_by_slice(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[SortKey]
) -> DataFrame:
    """Range-partition rows into slices by searching fixed boundaries. The window needs no further shuffle.

    The source partition ID is the last sort key, so a large set of identical rows can be split across slices.
    """
    sort_keys = [*map(SortKey, groups), *order_by, SortKey(_ORIGIN)]
    tagged_df = df.withColumn(_ORIGIN, F.spark_partition_id())
    keys_df = tagged_df.select(
        [as_column(key.value).alias(f"_{index}") for index, key in enumerate(sort_keys)]
    )
    bounds = _sample_slice_bounds(keys_df, sort_keys) if has_large_input(df) else []

    def is_at_or_after(bound: Column) -> Column:
        comparisons = [
            F.when(
                ~bound[name].eqNullSafe(as_column(key.value)), key.follows(bound[name])
            )
            for name, key in zip(keys_df.columns, sort_keys)
        ]
        return F.coalesce(*comparisons, F.lit(True))

    slice_id = range_index(bounds, keys_df.schema, is_at_or_after)
    return tagged_df.select(*df.columns, slice_id.alias(_SLICE)).repartitionById(
        len(bounds) + 1, _SLICE
    )


def _sample_slice_bounds(keys_df: DataFrame, sort_keys: Sequence[SortKey]) -> list[str]:
    """Return evenly spaced rows of a sorted sample as JSON. Collects a few dozen rows per shuffle partition."""
    spark = keys_df.sparkSession
    num_slices = get_shuffle_partitions(spark)
    sample_df = pin(keys_df.sample(get_sample_fraction(spark), seed=0))
    downsampled_df = sample_df.sample(
        min(1.0, _SAMPLES_PER_SLICE * num_slices / (sample_df.count() or 1)), seed=1
    )
    order_by = [
        replace(key, value=name).ordering()
        for name, key in zip(keys_df.columns, sort_keys)
    ]
    sorted_df = downsampled_df.repartition(1).sortWithinPartitions(*order_by)
    samples = [row[0] for row in sorted_df.select(F.to_json(F.struct("*"))).collect()]
    return (
        [
            samples[slice_id * len(samples) // num_slices]
            for slice_id in range(1, num_slices)
        ]
        if samples
        else []
    )


def _window_each_slice(
    sliced_df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[SortKey],
    scans: dict[str, WindowScan],
) -> DataFrame:
    """Apply the scans per slice. Pin the result: carries and the rows they adjust must come from one execution."""
    window = Window.partitionBy(_SLICE, *groups).orderBy(
        *[key.ordering() for key in order_by]
    )
    columns = {name: scan.within(window) for name, scan in scans.items()}
    columns |= {
        f"_handover_{name}": scan.handover(window)
        for name, scan in scans.items()
        if scan.handover
    }
    columns[_ENDS_SLICE] = F.lead(_SLICE).over(window).isNull()
    return _reserve_decimal_headroom(sliced_df.withColumns(columns), list(scans))


def _compute_carries(
    windowed_df: DataFrame, groups: Sequence[str], scans: dict[str, WindowScan]
) -> DataFrame:
    """Compute one row of carries per group and slice, using only the last row of each."""
    carry_window = Window.partitionBy(*groups).orderBy(_SLICE)
    carry_columns = {
        f"_carry_{name}": scan.carry(
            F.col(f"_handover_{name}" if scan.handover else name), carry_window
        )
        for name, scan in scans.items()
    }
    carries_df = windowed_df.filter(_ENDS_SLICE).select(
        *[F.col(key).alias(f"_of_{key}") for key in (_SLICE, *groups)],
        *[column.alias(name) for name, column in carry_columns.items()],
    )
    return _reserve_decimal_headroom(carries_df, list(carry_columns))


def _reserve_decimal_headroom(df: DataFrame, columns: list[str]) -> DataFrame:
    """Reduce decimal precision from 38 to 37 so that Spark does not lose a decimal place when adding two values."""
    narrowed_columns = {
        field.name: F.col(field.name).cast(DecimalType(37, field.dataType.scale))
        for field in df.schema
        if field.name in columns
        and isinstance(field.dataType, DecimalType)
        and field.dataType.precision == 38
    }
    return df.withColumns(narrowed_columns)
