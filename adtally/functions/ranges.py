"""Range lookup as a column expression, so rows can be shuffled directly to their range partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def range_index(
    bounds: Sequence[str],
    data_type: DataType,
    is_past_bound: Callable[[Column], Column],
) -> Column:
    """Count the sorted bounds that the row is past, using binary search. Bounds are JSON-encoded `data_type` values."""
    if not bounds:
        return F.lit(0)
    # Constant-folded during query optimisation. An array of literals would cost one JVM call per element.
    bounds_array = F.from_json(F.lit(f"[{','.join(bounds)}]"), ArrayType(data_type))
    strides = F.lit([2**bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        probe = index + stride
        return F.when(
            (probe <= len(bounds)) & is_past_bound(F.get(bounds_array, probe - 1)),
            probe,
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)
