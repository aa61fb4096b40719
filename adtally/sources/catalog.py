"""Register stored results in the catalog for SQL access. Tables and views not owned by adtally are never replaced."""

from collections.abc import Collection, Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from adtally.errors import UnsafeOverwrite
from adtally.sources.run_folders import has_default_partition, select_from_run_folders

# Suffix of data directories that are partitioned by run.
BY_RUN_SUFFIX = ".by-run"

_OWNERSHIP_MARKER = "Published by adtally"


def parquet_relation(path: str) -> str:
    """Return a SQL relation that reads a Parquet path directly. Every query refreshes the file listing."""
    return "parquet.`" + path.replace("`", "``") + "`"


def create_schemas(spark: SparkSession, table_names: Iterable[str]) -> None:
    """Create any missing schemas for the given `schema.table` names."""
    for schema in {name.rpartition(".")[0] for name in table_names}:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")


def point_catalog_at(
    spark: SparkSession,
    name: str,
    schema: StructType,
    home: str,
    folders: Collection[str],
) -> None:
    """Create or replace the catalog entry `name`, backed by `folders` under the base path `home`.

    A single unpartitioned directory is registered as an external table, so dropping it deletes no data. Any other
    layout is registered as a view.
    """
    unpartitioned_dirs = [
        folder for folder in folders if not folder.endswith(BY_RUN_SUFFIX)
    ]
    if len(folders) == len(unpartitioned_dirs) == 1:
        _replace_table(spark, name, schema, f"{home}/{unpartitioned_dirs[0]}")
        return
    queries = [
        select_from_run_folders(
            parquet_relation(path), schema.names, has_default_partition(spark, path)
        )
        for path in (
            f"{home}/{folder}" for folder in folders if folder.endswith(BY_RUN_SUFFIX)
        )
    ]
    if unpartitioned_dirs:
        queries.append(
            f"SELECT * FROM {parquet_relation(home + '/{' + ','.join(unpartitioned_dirs) + '}')}"
        )
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    replace_view(
        spark, name, " UNION ALL ".join(queries) or f"SELECT {null_columns} LIMIT 0"
    )


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create the view, replacing any adtally-owned view or table with the same name."""
    if _get_owned_table_type(spark, name) not in (None, "VIEW"):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{_OWNERSHIP_MARKER}' AS {query}")


def _replace_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Create or replace an external table.

    If the schema is unchanged, only the location is updated, so readers never find the table missing.
    """
    existing_type = _get_owned_table_type(spark, name)
    if (
        existing_type == "EXTERNAL"
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped_path}'")
        return
    if existing_type:
        spark.sql(f"DROP {'VIEW' if existing_type == 'VIEW' else 'TABLE'} {name}")
    spark.catalog.createTable(name, path, "parquet", schema, _OWNERSHIP_MARKER)


def _get_owned_table_type(spark: SparkSession, name: str) -> str | None:
    """Return `VIEW`, `EXTERNAL` or None if the entry is absent. Raise `UnsafeOverwrite` if adtally does not own it."""
    if not spark.catalog.tableExists(name):
        return None
    table = spark.catalog.getTable(name)
    if table.description != _OWNERSHIP_MARKER or table.tableType == "MANAGED":
        raise UnsafeOverwrite(
            f"the catalog's {name} was made by someone else; rename it and run again"
        )
    return table.tableType
