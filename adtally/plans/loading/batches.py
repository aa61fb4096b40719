"""Validate upsert batches. Each batch is either applied in full or rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.constraints import any_null, none_negative
from adtally.operators.skew import join_dimension
from adtally.sources.schemas import TableSpec

APPLIED = "applied"
NULL_VALUE = "null_value"
NEGATIVE_PRICE = "negative_price"
REPEATED_KEY = "repeated_key"


def line_validation_error(spec: TableSpec) -> Column:
    """Return the row-level validation error for a line, or null if it is valid."""
    return F.when(any_null(spec.required), NULL_VALUE).when(
        ~none_negative(spec.non_negative), NEGATIVE_PRICE
    )


def validate_batches(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each batch's `line_count` and `status`: its highest-priority error, or 'applied'.

    A batch's status does not depend on other batches or the target table, so all batches are validated at once.
    """
    errors = (NULL_VALUE, NEGATIVE_PRICE)
    key_stats = lines.groupBy("batch_id", spec.natural_key).agg(
        F.count("*").alias("lines"),
        *[
            F.bool_or(line_validation_error(spec) == error).alias(error)
            for error in errors
        ]
    )
    status = (
        F.when(F.bool_or(NULL_VALUE), NULL_VALUE)
        .when(F.bool_or(NEGATIVE_PRICE), NEGATIVE_PRICE)
        .when(F.max("lines") > 1, REPEATED_KEY)
        .otherwise(APPLIED)
    )
    return key_stats.groupBy("batch_id").agg(
        F.sum("lines").alias("line_count"), status.alias("status")
    )


def get_applied_lines(lines: DataFrame, batch_statuses: DataFrame) -> DataFrame:
    """Return the lines of batches that passed validation."""
    return join_dimension(
        lines, _get_rejected_batches(batch_statuses), ["batch_id"], "left_anti"
    )


def get_rejected_lines(lines: DataFrame, batch_statuses: DataFrame) -> DataFrame:
    """Return the lines of rejected batches, each with its batch's `status`."""
    return join_dimension(
        lines, _get_rejected_batches(batch_statuses), ["batch_id"], "inner"
    )


def _get_rejected_batches(batch_statuses: DataFrame) -> DataFrame:
    return batch_statuses.filter(F.col("status") != APPLIED).select(
        "batch_id", "status"
    )
