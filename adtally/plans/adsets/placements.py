"""Product placement coverage and product overlap between ad sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import amount_total
from adtally.operators.components import connected_components
from adtally.operators.prepare import drop_nulls
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_many_to_many, join_dimension

_PLACEMENT_KEYS = ("campaign_id", "adset_name", "product_id")


def compute_placement_coverage(
    adsets: DataFrame, adset_products: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count planned, idle and unplanned (ad set, product) placements per campaign, and sum unplanned spend."""
    links = _select_distinct_non_null(adset_products, "adset_id", "product_id")
    adset_names = _select_distinct_non_null(
        adsets, "adset_id", "campaign_id", "adset_name"
    )
    planned = join_many_to_many(links, adset_names, ["adset_id"])
    planned_and_actual = planned.select(
        *_PLACEMENT_KEYS, F.lit(True).alias("planned")
    ).unionByName(
        drop_nulls(facts, *_PLACEMENT_KEYS).select(
            *_PLACEMENT_KEYS, F.lit(False).alias("planned"), "budget"
        ),
        allowMissingColumns=True,
    )
    is_planned = F.col("planned")
    placements = planned_and_actual.groupBy(*_PLACEMENT_KEYS).agg(
        F.bool_or(is_planned).alias("planned"),
        F.bool_or(~is_planned).alias("ran"),
        F.sum("budget").alias("budget"),
    )
    return placements.groupBy("campaign_id").agg(
        F.count_if(is_planned).alias("planned_count"),
        F.count_if(~F.col("ran")).alias("idle_count"),
        F.count_if(~is_planned).alias("unplanned_count"),
        amount_total(F.when(~is_planned, F.col("budget"))).alias("unplanned_budget"),
    )


def find_competing_groups(adset_products: DataFrame) -> DataFrame:
    """Find connected components of ad sets that share products. Each `group_id` is the group's smallest ad-set id.

    To avoid a pairwise self-join, each ad set is linked only to the smallest ad-set id of each of its products.
    This yields the same components with one edge per input row.
    """
    links = drop_nulls(adset_products, "adset_id", "product_id")
    min_adset_ids = links.groupBy("product_id").agg(F.min("adset_id").alias("first"))
    edges = pin_if_large(join_dimension(links, min_adset_ids, ["product_id"], "inner"))
    components = connected_components(
        edges.select(F.col("adset_id").alias("a"), F.col("first").alias("b"))
    )

    # Count each product only under its smallest ad-set id to avoid double counting.
    assigned_product = F.when(F.col("adset_id") == F.col("first"), F.col("product_id"))
    adsets = edges.groupBy("adset_id").agg(
        F.count_distinct(assigned_product).alias("products")
    )
    labeled_adsets = adsets.join(
        components.withColumnRenamed("node", "adset_id"), "adset_id", "left"
    )
    members = pin_if_large(
        labeled_adsets.withColumn("component", F.coalesce("component", "adset_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("adset_id").alias("group_id"),
        F.count("*").alias("adset_count"),
        F.sum("products").alias("product_count"),
    )
    return join_dimension(members, groups, ["component"]).select(
        "adset_id", "group_id", "adset_count", "product_count"
    )


def _select_distinct_non_null(df: DataFrame, *columns: str) -> DataFrame:
    return pin_if_large(drop_nulls(df, *columns).select(*columns).distinct())
