"""Run this package's Python code on executors over size-bounded Arrow batches."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.arrays import find_runs
from adtally.llm.tables import text_or_empty
from adtally.sources.files import Location
from adtally.sources.scratch import get_checkpoint_dir

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-code.zip"
_SLICE_BYTES = 3 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Fixed per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 64


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors. Subsequent calls are no-ops."""
    sc = spark.sparkContext
    loaded_from_archive = not _PACKAGE.is_dir()
    if loaded_from_archive or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    target = (
        Location(spark, get_checkpoint_dir(spark)).temporary_child("adtally-code")
        / _ARCHIVE
    )
    target.create(buffer.getvalue())
    sc.addPyFile(target.uri)


def map_slices(
    df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow columns of `df` in slices of a few megabytes.

    The last column must hold most of the bytes and contain no nulls. Rows are never split across slices.
    """
    _configure_text_batches(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in _iter_slice_bounds(batch.columns[-1]):
                yield func(*batch.slice(start, length).columns)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array, pa.Array], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to the bigint `doc_id` and full `text` of each slice of documents. Null text is treated as empty."""
    return map_slices(
        docs.select(docs.doc_id.cast("long"), text_or_empty().alias("text")),
        func,
        schema,
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], dict[str, np.ndarray]], schema: str
) -> Column:
    """Apply `func` to slices of full texts and return a struct column with `schema`. Null text is treated as empty."""
    _configure_text_batches(spark)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(texts.slice(start, length)))
            for start, length in _iter_slice_bounds(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(process_texts, schema)(text_or_empty())


def _iter_slice_bounds(column: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(column).to_numpy().astype(np.int64) + _ROW_BYTES
    for bounds in zip(*find_runs((np.cumsum(sizes) - sizes) // _SLICE_BYTES)):
        yield bounds
        _release_unused_memory()


def _configure_text_batches(spark: SparkSession) -> None:
    """Ship the package and cap Arrow batches at about two slices instead of 64 MB, unless already configured.

    Both the JVM and the Python worker hold several off-heap copies of each batch. Batch size does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_SLICE_BYTES * 19 // 10))


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so their allocators would otherwise retain it across jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
