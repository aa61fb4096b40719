"""Cascade deletes from campaigns and products to their facts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.prepare import union_all
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.operators.totals import Totals
from adtally.plans.loading.core import max_id_metadata_key, get_max_issued_id
from adtally.session import run_concurrently
from adtally.sources.schemas import ADSET_FACTS
from adtally.sources.scratch import short_lived_pins
from adtally.sources.warehouse import Replace, Warehouse


def cascade_delete(
    parents: Mapping[str, DataFrame], children: DataFrame, requests: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the parent tables (keyed by id column) and child rows that remain after deleting the requested ids.

    Requests for nonexistent parents are ignored, so rows that were already orphaned are kept.
    """
    # Pinning the ids gives Spark an accurate size estimate, so it can filter the children without shuffling them.
    pin_tasks = [
        partial(pin_if_large, _get_ids_to_delete(parent, requests, key))
        for key, parent in parents.items()
    ]
    ids_to_delete = run_concurrently(children.sparkSession, pin_tasks)
    remaining_parents = {}
    remaining_children = children
    for key, ids in zip(parents, ids_to_delete):
        remaining_parents[key] = (
            parents[key].join(ids, key, "left_anti").select(parents[key].columns)
        )
        remaining_children = join_dimension(
            remaining_children, ids, [key], "left_anti", keyed_like=children
        )
    return remaining_parents, remaining_children


@short_lived_pins()
def apply_delete_requests(warehouse: Warehouse, requests: DataFrame) -> None:
    """Atomically delete from the stored campaigns, products and facts. Deleted ids are never reused.

    The catalog is updated one table at a time, facts first, so even an interrupted update orphans no facts.
    """
    specs = ADSET_FACTS.parents
    stored_parents = {spec.id_column: warehouse.read(spec.name) for spec in specs}
    parents, facts = cascade_delete(
        stored_parents, warehouse.read(ADSET_FACTS.name), requests
    )
    warehouse.publish(
        Replace(ADSET_FACTS.name, facts, by_run=True),
        *[Replace(spec.name, parents[spec.id_column]) for spec in specs],
        notes={
            max_id_metadata_key(spec.name): get_max_issued_id(
                warehouse, spec.name, spec.id_column
            )
            for spec in specs
        },
    )


def compute_deletion_impact(
    parents: Mapping[str, DataFrame], facts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the fact count, spend and revenue that deleting each parent would remove.

    A fact whose campaign and product are both deleted is counted under both.
    """

    def compute_parent_impact(key: str, parent: DataFrame) -> DataFrame:
        totals = Totals(
            (key,),
            {"total_budget": "budget", "total_revenue": "revenue"},
            {"fact_count": F.lit(1)},
        )
        impact = (
            _get_ids_to_delete(parent, requests, key)
            .join(totals.of(facts), key, "left")
            .fillna(0)
        )
        return impact.select(F.lit(key).alias("column_name"), "*").withColumnRenamed(
            key, "deleted_id"
        )

    return union_all(
        compute_parent_impact(key, parent) for key, parent in parents.items()
    )


def _get_ids_to_delete(parent: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    return parent.select(key).join(requests.select(key).distinct(), key, "left_semi")
