"""Run selection. A run is all rows with the same `run_ts`, a string compared lexicographically by code point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.errors import MissingInput
from adtally.sources.catalog import replace_view


def filter_latest_run(df: DataFrame) -> DataFrame:
    """Return the latest run's rows, if any. Spark pushes the scalar subquery filter down to the file scan."""
    return df.filter(
        F.col("run_ts") == _distinct_runs(df).agg(F.max("run_ts")).scalar()
    )


def split_at_latest_run(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into earlier runs and the latest run. The run ID is resolved once for all later actions."""
    run_ts = get_latest_run_id(df)
    return df.filter(F.col("run_ts") < F.lit(run_ts)), filter_run(df, run_ts)


def get_latest_run_id(df: DataFrame) -> str | None:
    """Return the latest non-null `run_ts`. Triggers a Spark action."""
    return get_last_two_run_ids(df)[1]


def get_last_two_run_ids(df: DataFrame) -> tuple[str | None, str | None]:
    """Return the previous and latest run IDs, with None for a run that does not exist."""
    latest, previous, *_ = [
        row["run_ts"] for row in _distinct_runs(df).orderBy(F.desc("run_ts")).take(2)
    ] + [None, None]
    return previous, latest


def filter_run(df: DataFrame, run_ts: str | None) -> DataFrame:
    """Return the rows of the given run."""
    return df.filter(F.col("run_ts") == F.lit(run_ts))


def require_latest_run(df: DataFrame, name: str) -> DataFrame:
    """Like `filter_latest_run`, but resolve the run ID once, eagerly, and raise `MissingInput` if there is none."""
    run_ts = get_latest_run_id(df)
    if run_ts is None:
        raise MissingInput(f"{name} holds no run")
    return filter_run(df, run_ts)


def create_latest_run_view(spark: SparkSession, view_name: str, relation: str) -> None:
    """Create or replace a view of a SQL relation's latest run. The view stays current as runs are added."""
    replace_view(
        spark,
        view_name,
        f"SELECT * FROM {relation} WHERE run_ts = (SELECT max(run_ts) FROM {relation})",
    )


def _distinct_runs(df: DataFrame) -> DataFrame:
    """Return the distinct non-null run IDs.

    There are few runs, so hash-based deduplication is faster than the sort-based aggregation that `max` needs
    for strings.
    """
    return df.select("run_ts").filter(F.col("run_ts").isNotNull()).distinct()
