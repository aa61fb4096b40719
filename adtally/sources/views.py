"""Create a view of the latest run for any source type."""

from pyspark.sql import SparkSession

from adtally.errors import MissingInput
from adtally.operators.runs import create_latest_run_view, filter_latest_run
from adtally.sources.catalog import parquet_relation
from adtally.sources.database import Database
from adtally.sources.files import Location
from adtally.sources.run_folders import RUN_FOLDER, select_from_run_folders
from adtally.sources.schemas import TableSpec
from adtally.sources.tables import (
    Source,
    resolve_warehouse_table_name,
    resolve,
    scan_table,
    table_path,
)
from adtally.sources.warehouse import Warehouse, is_warehouse

_PARTITION_TYPE_INFERENCE_SETTING = (
    "spark.sql.sources.partitionColumnTypeInference.enabled"
)


def offer_latest_run(
    spark: SparkSession, source: Source, spec: TableSpec, view: str
) -> None:
    """Create or replace a view of the table's latest run that uses the declared schema and picks up new runs.

    Database sources get a temporary view, since a permanent one would have to store the password.
    """
    source, spec = resolve(source, spec)
    if isinstance(source, Database):
        filter_latest_run(scan_table(spark, source, spec)).createOrReplaceTempView(view)
        return
    spark.catalog.dropTempView(view)
    full_name = f"{spark.catalog.currentDatabase()}.{view}"
    table_dir = Location(spark, table_path(source, spec.name))
    relation = parquet_relation(table_dir.uri)
    if is_warehouse(spark, source):
        warehouse = Warehouse(spark, source)
        table = resolve_warehouse_table_name(warehouse, spec)
        if not warehouse.has(table):
            raise MissingInput(f"the warehouse has no table {table}")
        warehouse.register(table)
        relation = warehouse.catalog_name(table)
    elif table_dir.count(f"{RUN_FOLDER}=*"):
        relation = f"({select_from_run_folders(relation, list(spec.columns))})"
    elif table_dir.count("run_ts=*"):
        # A view captures the SQL config at creation, so disabling inference keeps date-like `run_ts` values as strings.
        spark = spark.newSession()
        spark.conf.set(_PARTITION_TYPE_INFERENCE_SETTING, "false")
    casts = [
        f"CAST({column} AS {data_type.simpleString()}) AS {column}"
        for column, data_type in spec.columns.items()
    ]
    create_latest_run_view(
        spark, full_name, f"(SELECT {', '.join(casts)} FROM {relation})"
    )
