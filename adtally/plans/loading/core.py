"""Setup and surrogate key assignment for the core warehouse tables: campaigns, products and ad-set facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.runs import create_latest_run_view
from adtally.operators.upsert import assign_ids
from adtally.sources.schemas import (
    ADSET_FACTS,
    CAMPAIGNS,
    LATEST_RUN_VIEW,
    PRODUCTS,
    TableSpec,
)
from adtally.sources.tables import Source, has_table, scan_table
from adtally.sources.warehouse import (
    CreateIfNotExists,
    Replace,
    Warehouse,
    Write,
    create_empty_df,
    publish_lock,
)

CORE_TABLES = (CAMPAIGNS, PRODUCTS, ADSET_FACTS)


def open_warehouse(
    spark: SparkSession, source: Source, output: str | None, *specs: TableSpec
) -> Warehouse:
    """Open the warehouse. Requested tables that were never written are copied from the source, or created empty.

    Existing core tables are re-registered in case a job stopped between publishing a release and updating the catalog.
    """

    def build_initial_write(spec: TableSpec) -> Write:
        if has_table(spark, source, spec):
            return Replace(
                spec.name, scan_table(spark, source, spec), spec.stored_by_run
            )
        return CreateIfNotExists(spec.name, create_empty_df(spark, spec.schema))

    warehouse = Warehouse(spark, output)
    warehouse.register(
        *[spec.name for spec in CORE_TABLES if warehouse.was_written(spec.name)]
    )
    warehouse.publish(
        *[
            build_initial_write(spec)
            for spec in specs
            if not warehouse.was_written(spec.name)
        ]
    )
    return warehouse


def ensure_core_tables(warehouse: Warehouse) -> DataFrame:
    """Create any missing core tables, then create and return the latest-run view."""
    missing = [spec for spec in CORE_TABLES if not warehouse.has(spec.name)]
    warehouse.publish(
        *[
            CreateIfNotExists(spec.name, create_empty_df(warehouse.spark, spec.schema))
            for spec in missing
        ]
    )
    view_name = warehouse.catalog_name(LATEST_RUN_VIEW)
    fact_table = warehouse.catalog_name(ADSET_FACTS.name)
    with publish_lock:
        warehouse.register(ADSET_FACTS.name)
        create_latest_run_view(warehouse.spark, view_name, fact_table)
        return warehouse.spark.table(view_name)


def max_id_metadata_key(table: str) -> str:
    return f"highest_id:{table}"


def get_max_issued_id(warehouse: Warehouse, table: str, id_column: str) -> int:
    """Return the highest id ever issued for the table, including ids of deleted rows."""
    current_max_id = warehouse.read(table).agg(F.max(id_column)).first()[0]
    return max(warehouse.note(max_id_metadata_key(table), 0), current_max_id or 0)


def assign_surrogate_keys(
    warehouse: Warehouse, table: str, id_column: str, df: DataFrame, order_by: list[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Fill null ids with never-issued ones. `df` must be pinned; publish the returned metadata with the rows."""
    new_rows = df.filter(F.isnull(id_column))
    new_count = new_rows.count()
    if new_count == 0:
        return df, {}
    max_id = get_max_issued_id(warehouse, table, id_column)
    with_ids = assign_ids(new_rows, id_column, max_id, order_by)
    return df.filter(F.isnotnull(id_column)).unionByName(with_ids), {
        max_id_metadata_key(table): max_id + new_count
    }
