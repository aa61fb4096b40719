"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from adtally.errors import JobError
from adtally.sources.files import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_checkpoints: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_pins", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session falls back to a temporary one if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise JobError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir or f"{get_checkpoint_dir(spark)}/adtally-output-{uuid.uuid4().hex}"
    )


def pin(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the checkpoint directory and return a DataFrame that reads it back.

    This truncates the lineage like `checkpoint`, but allows column pruning on later reads and gives Spark accurate
    size statistics for choosing a join strategy. The data is kept until the application or the enclosing
    `short_lived_pins` scope exits.
    """
    spark = rows.sparkSession
    temp_dir = Location(spark, get_checkpoint_dir(spark)).temporary_child("adtally-pin")
    scoped_dirs = _scoped_checkpoints.get()
    if scoped_dirs is not None:
        scoped_dirs.append(temp_dir)
    rows.write.parquet(f"{temp_dir.uri}/rows")
    return spark.read.schema(rows.schema).parquet(f"{temp_dir.uri}/rows")


@contextmanager
def short_lived_pins() -> Iterator[None]:
    """Delete the checkpoints that `pin` creates in a block or function on exit. Publish any results before then."""
    scoped_dirs: list[TemporaryFolder] = []
    token = _scoped_checkpoints.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for temp_dir in scoped_dirs:
            temp_dir.discard()


def checkpoint_result(compute_fn: Callable[..., DataFrame], *args) -> DataFrame:
    """Checkpoint the result of `compute_fn`, then immediately delete its intermediate checkpoints."""
    caller_context = copy_context()
    with short_lived_pins():
        return caller_context.run(pin, compute_fn(*args))
