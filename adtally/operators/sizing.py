"""Size checks that do not trigger a Spark job. They choose between equivalent plans and never affect results."""

import math

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.scratch import pin

# Session configs: the row count at which a key is hot, and the input size below which skew detection is skipped.
HOT_KEY_ROWS_CONF = "spark.adtally.hotKeyRows"
LARGE_INPUT_BYTES_CONF = "spark.adtally.largeInputBytes"
# Session config: the target number of rows per task, across all of its keys.
ROWS_PER_TASK_CONF = "spark.adtally.rowsPerTask"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is salted or sliced."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def estimate_num_partitions(spark: SparkSession, row_count: float) -> int:
    """Return a partition count that meets the rows-per-task target and is at least the shuffle partition count."""
    return max(
        get_shuffle_partitions(spark),
        math.ceil(row_count / int(spark.conf.get(ROWS_PER_TASK_CONF, "500000"))),
    )


def has_large_input(rows: DataFrame) -> bool:
    """Return whether the source tables reach the large-input threshold. An unknown size counts as large."""
    return _estimate_input_bytes(rows) >= int(
        rows.sparkSession.conf.get(LARGE_INPUT_BYTES_CONF, str(8 * 2**20))
    )


def will_broadcast(dimension_df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast join threshold."""
    estimated_bytes = int(
        dimension_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        estimated_bytes
        <= _get_sql_conf(dimension_df.sparkSession).autoBroadcastJoinThreshold()
    )


def pin_if_large(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame with `pin` if its input is large.

    Use this when the DataFrame is read several times or its actual size determines the join strategy.
    """
    return pin(rows) if has_large_input(rows) else rows


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def _get_sql_conf(spark: SparkSession):
    """Return the session's JVM `SQLConf`, which resolves units and fallback values."""
    return spark._jsparkSession.sessionState().conf()
