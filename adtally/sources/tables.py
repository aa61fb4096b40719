"""Read declared tables from a Parquet directory, a warehouse or a database."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.errors import MissingInput
from adtally.sources.database import Database
from adtally.sources.files import Location
from adtally.sources.marts import snapshot_name
from adtally.sources.run_folders import from_run_folders
from adtally.sources.schemas import TableSpec
from adtally.sources.warehouse import Warehouse, is_warehouse


@dataclass(frozen=True)
class Renamed:
    """A source with table name overrides, such as `{"product_sales": "sales"}`."""

    source: "Source"
    own_names: Mapping[str, str]


# A directory containing `<table>.parquet` for each table, a warehouse root directory, or a database.
Source = str | Database | Renamed


def resolve(source: Source, spec: TableSpec) -> tuple[str | Database, TableSpec]:
    """Resolve aliases, returning the underlying source and the spec with that source's table name."""
    if not isinstance(source, Renamed):
        return source, spec
    return resolve(
        source.source, replace(spec, name=source.own_names.get(spec.name, spec.name))
    )


def table_path(base_dir: str, name: str) -> str:
    """Return the table's Parquet path under `base_dir`."""
    return f"{base_dir}/{name}.parquet"


@contextmanager
def naming_table(spec: TableSpec, action: str = "read") -> Iterator[None]:
    """Re-raise Spark errors from the block as `MissingInput`, with the table name in the message."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise MissingInput(f"cannot {action} table {spec.name}") from error


def scan_table(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    """Read the full table with its declared schema."""
    source, spec = resolve(source, spec)
    with naming_table(spec):
        if isinstance(source, Database) or is_warehouse(spark, source):
            return _with_declared_types(
                scan_raw_table(spark, source, spec).select(*spec.columns), spec
            )
        path = table_path(source, spec.name)
        return from_run_folders(
            spark.read.schema(spec.schema).parquet(path), path
        ).select(*spec.columns)


def scan_raw_table(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    """Read the table with its stored schema, so callers can distinguish a missing column from null values."""
    source, spec = resolve(source, spec)
    with naming_table(spec):
        if isinstance(source, Database):
            return source.read(spark, spec)
        if is_warehouse(spark, source):
            warehouse = Warehouse(spark, source)
            return warehouse.read(resolve_warehouse_table_name(warehouse, spec))
        path = table_path(source, spec.name)
        return from_run_folders(spark.read.parquet(path), path)


def require_columns(
    raw_df: DataFrame, table: str, declared_columns: Iterable[str]
) -> None:
    """Raise `MissingInput` if the stored table lacks a declared column, which Parquet would silently read as nulls."""
    missing_columns = sorted(set(declared_columns) - set(raw_df.columns))
    if missing_columns:
        raise MissingInput(
            f"table {table} lacks the columns {', '.join(missing_columns)}"
        )


def has_table(spark: SparkSession, source: Source, spec: TableSpec) -> bool:
    """Return whether the source contains the table. Always True for a database, where a missing table fails on read."""
    source, spec = resolve(source, spec)
    if isinstance(source, Database):
        return True
    if is_warehouse(spark, source):
        warehouse = Warehouse(spark, source)
        return warehouse.has(resolve_warehouse_table_name(warehouse, spec))
    return Location(spark, table_path(source, spec.name)).exists()


def stream_table(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    max_batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Stream Parquet files arriving anywhere under `input_dir`, using the table's declared schema.

    A large backlog is split into several micro-batches, so an interruption loses little work. By default Spark
    ignores files more than a week older than the newest one; `maxFileAge` is raised so that none are skipped.
    """
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_batch_bytes,
        "maxFileAge": "36500d",
    }
    with naming_table(spec):
        return (
            spark.readStream.options(**options).schema(spec.schema).parquet(input_dir)
        )


def resolve_warehouse_table_name(warehouse: Warehouse, spec: TableSpec) -> str:
    """Return the name of the table maintained by the load jobs, falling back to its snapshot."""
    use_base_table = warehouse.was_written(spec.name) or not warehouse.has(
        snapshot_name(spec.name)
    )
    return spec.name if use_base_table else snapshot_name(spec.name)


def _with_declared_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast only mismatched columns to their declared types, since a cast blocks predicate pushdown to the database."""
    mismatched_columns = [
        field.name for field in df.schema if field.dataType != spec.columns[field.name]
    ]
    return df.withColumns(
        {name: F.col(name).cast(spec.columns[name]) for name in mismatched_columns}
    )
