"""Deterministic arithmetic that does not depend on how rows are partitioned.

Amounts are added, multiplied and compared as decimals. Only quotients are doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

AMOUNT_TYPE = DecimalType(18, 4)
TOTAL_TYPE = DecimalType(38, 4)
# Fits any product of two amounts, with precision low enough that Spark preserves scale 8 when subtracting.
EXACT_TYPE = DecimalType(36, 8)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_double(value: ColumnOrName) -> Column:
    """Cast to the nearest double. A named column keeps its name."""
    return as_column(value).cast("double")


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two amounts without rounding."""
    return (as_column(left) * as_column(right)).cast(EXACT_TYPE)


def truncate_toward_zero(value: ColumnOrName) -> Column:
    """Return the integer part, truncating toward zero."""
    return as_column(value).cast("long")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def amount_total(value: ColumnOrName) -> Column:
    """Sum amounts and cast to the decimal type used in reports."""
    return sum_or_zero(value).cast(TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if it is undefined. Negative denominators are allowed."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def ratio_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(as_column(denominator) > 0, ratio(numerator, denominator))


def share_excess(
    part: ColumnOrName, total: ColumnOrName, threshold: float | Column
) -> Column:
    """Return `part / total - threshold`, or null if `total` is 0.

    The sign is exact for thresholds of up to four decimal places. The subtraction is done in decimals before
    dividing, so rounding never pushes a row that is exactly on the threshold over it. Only values beyond 10**23
    overflow the decimal type and fall back to doubles.
    """
    decimal_part, decimal_total = (
        as_column(value).try_cast(DecimalType(31, 8)) for value in (part, total)
    )
    difference = decimal_part - decimal_total * F.lit(threshold).cast(DecimalType(5, 4))
    return F.coalesce(ratio(difference, total), ratio(part, total) - threshold)


def round_scaled(value: ColumnOrName, decimals: int) -> Column:
    """Round a double as numerical libraries do: scale up, round half to even and scale back down.

    This differs from `round` and `bround`, which use the shortest decimal representation: 1.015 rounds to 1.01 here.
    """
    factor = 10.0**decimals
    return F.rint(as_double(value) * factor) / factor


def deterministic_uniform(
    keys: list[str], seed: int, low: float, high: float
) -> Column:
    """Sample uniformly from [low, high) by hashing the seed and keys, so task retries produce the same value."""
    num_bits = 40
    unit_sample = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *keys), 64 - num_bits
    ) / float(2**num_bits)
    return unit_sample * (high - low) + low
