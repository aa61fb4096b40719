"""Partition fact tables by run so that a report on one run reads only that run's files.

`run_ts` is free text and does not round-trip as a partition column: Spark infers some values as dates and reads the
empty string as null, and long values are not valid directory names. The column therefore stays in the data files,
and the table is partitioned by a URL-encoded copy. Readers derive `run_ts` from the partition value, so any filter
on it enables partition pruning. Only null and very long values share the default partition, where `run_ts` is read
from the data files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.prepare import union_all
from adtally.sources.files import Location

RUN_FOLDER = "run_folder"

_MAX_FOLDER_NAME_LENGTH = 120
_RUN_FROM_FOLDER_SQL = f"url_decode(substring({RUN_FOLDER}, 2))"


def with_run_folder(df: DataFrame) -> DataFrame:
    """Add the `run_folder` partition column."""
    encoded_run = F.concat(F.lit("r"), F.url_encode("run_ts"))
    return df.withColumn(
        RUN_FOLDER,
        F.when(F.octet_length(encoded_run) <= _MAX_FOLDER_NAME_LENGTH, encoded_run),
    )


def from_run_folders(df: DataFrame, path: str) -> DataFrame:
    """Restore the original columns of a run-partitioned table read from `path`. Return other tables unchanged."""
    if RUN_FOLDER not in df.columns:
        return df
    branches = _parts(
        df.drop(RUN_FOLDER).columns, has_default_partition(df.sparkSession, path)
    )
    return union_all(
        df.filter(predicate).selectExpr(*exprs) for predicate, exprs in branches
    )


def select_from_run_folders(
    relation: str, columns: Sequence[str], include_default_partition: bool = True
) -> str:
    """Return the SQL equivalent of `from_run_folders`, for use in a view."""
    branches = _parts(columns, include_default_partition)
    return " UNION ALL ".join(
        f"SELECT {', '.join(exprs)} FROM {relation} WHERE {where}"
        for where, exprs in branches
    )


def has_default_partition(spark: SparkSession, path: str) -> bool:
    """Return whether the default partition, which holds null and very long `run_ts` values, exists."""
    return Location(spark, f"{path}/{RUN_FOLDER}=__HIVE_DEFAULT_PARTITION__").exists()


def _parts(
    columns: Sequence[str], include_default_partition: bool
) -> list[tuple[str, Sequence[str]]]:
    select_exprs = [
        f"{_RUN_FROM_FOLDER_SQL} AS run_ts" if name == "run_ts" else name
        for name in columns
    ]
    non_null_branch = (f"{RUN_FOLDER} IS NOT NULL", select_exprs)
    return (
        [non_null_branch, (f"{RUN_FOLDER} IS NULL", columns)]
        if include_default_partition
        else [non_null_branch]
    )
