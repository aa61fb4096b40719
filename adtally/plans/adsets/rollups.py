"""KPI rollups of the ad-set facts at the ad set, campaign, product and global levels.

Rollups *by id* truncate clicks and conversions on each row and keep facts with unknown campaigns. Rollups
*by name* preserve fractional counts and drop facts with no matching name. Each level is aggregated from the
level below, so totals always reconcile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from adtally.functions.metrics import ratios_of_totals
from adtally.functions.numbers import (
    amount_total,
    as_double,
    sum_or_zero,
    truncate_toward_zero,
    deterministic_uniform,
)
from adtally.operators.prepare import coerce_count, coerce_numeric, drop_nulls
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.sources.schemas import ADSET_KEYS

MEASURES = ("budget", "clicks", "impressions", "conversions", "revenue", "margin")
TOTALS = tuple(f"total_{measure}" for measure in MEASURES)
GLOBAL_TOTALS = (
    "total_budget",
    "total_revenue",
    "total_conversions",
    "total_clicks",
    "total_impressions",
)

# The facts have no impressions, so they are imputed from a simulated click-through rate in this range.
LOWEST_CTR, HIGHEST_CTR = 0.01, 0.10
CTR_SEED = 42
TOP_PRODUCTS = 10


def with_imputed_impressions(
    facts: DataFrame,
    seed: int = CTR_SEED,
    low: float = LOWEST_CTR,
    high: float = HIGHEST_CTR,
) -> DataFrame:
    """Add a deterministic `simulated_ctr` and the impressions derived from it, both truncated and rounded."""
    ctr = F.col("simulated_ctr")
    return facts.withColumn(
        "simulated_ctr", deterministic_uniform(list(ADSET_KEYS), seed, low, high)
    ).withColumns(
        {
            "impressions_truncated": truncate_toward_zero(
                truncate_toward_zero("clicks") / ctr
            ),
            "impressions_rounded": F.rint(as_double("clicks") / ctr).cast("long"),
        }
    )


def clean_facts(facts: DataFrame) -> DataFrame:
    """Coerce amounts to numeric values and counts to integers, replacing non-numeric values with 0."""
    return coerce_count(
        coerce_numeric(facts, ["budget", "revenue", "margin"]),
        ["clicks", "conversions"],
    )


def enrich_adsets(
    facts: DataFrame, campaigns: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join `campaign_name` and `product_name` onto the facts. Unmatched ids get null names."""
    with_campaign = join_dimension(
        facts, campaigns.select("campaign_id", "campaign_name"), ["campaign_id"]
    )
    return join_dimension(
        with_campaign,
        products.select("product_id", "product_name"),
        ["product_id"],
        keyed_like=facts,
    )


def aggregate_by_id(
    facts: DataFrame, keys: Sequence[str], **imputation: float
) -> DataFrame:
    """Sum all runs by `keys` using integer counts. `imputation` is passed to `with_imputed_impressions`."""
    imputed = with_imputed_impressions(clean_facts(facts), **imputation)
    return _sum_measures(
        imputed.withColumnRenamed("impressions_truncated", "impressions"), keys
    )


def aggregate_by_name(
    facts: DataFrame, campaigns: DataFrame, keys: Sequence[str], **imputation: float
) -> DataFrame:
    """Sum all runs by `keys` and campaign name, pre-aggregating the facts before joining the names."""
    imputed = with_imputed_impressions(facts, **imputation).withColumnRenamed(
        "impressions_rounded", "impressions"
    )
    totals = _sum_measures(imputed, ["campaign_id", *keys])
    names = campaigns.select("campaign_id", "campaign_name")
    # Without additional keys there is one row per campaign, so the join key cannot be skewed.
    joined = (
        join_dimension(pin_if_large(totals), names, ["campaign_id"])
        if keys
        else totals.join(names, "campaign_id")
    )
    return _sum_by(joined, [*keys, "campaign_name"], TOTALS)


def kpi_adset_by_id(facts: DataFrame, **imputation: float) -> DataFrame:
    """Aggregate totals by campaign id and ad set."""
    return aggregate_by_id(facts, ["campaign_id", "adset_name"], **imputation)


def kpi_adset_by_name(
    facts: DataFrame, campaigns: DataFrame, **imputation: float
) -> DataFrame:
    """Aggregate totals by ad set and campaign name."""
    return aggregate_by_name(facts, campaigns, ["adset_name"], **imputation)


def kpi_campaign_by_id(kpi_adset: DataFrame) -> DataFrame:
    """Roll up ad-set totals by campaign id."""
    return _sum_by(kpi_adset, ["campaign_id"], TOTALS)


def kpi_campaign_by_name(kpi_adset: DataFrame) -> DataFrame:
    """Roll up ad-set totals by campaign name."""
    return _sum_by(kpi_adset, ["campaign_name"], TOTALS)


def kpi_global_totals(kpis: DataFrame) -> DataFrame:
    """Roll up ad-set or campaign totals into a single row."""
    return _sum_by(kpis, [], GLOBAL_TOTALS)


def kpi_global_ratios(totals: DataFrame) -> DataFrame:
    """Add CPA, ROAS, CPC and CTR to totals."""
    return totals.withColumns(ratios_of_totals())


def kpi_global(kpis: DataFrame) -> DataFrame:
    """Compute global totals and ratios from ad-set or campaign totals."""
    return kpi_global_ratios(kpi_global_totals(kpis))


def aggregate_by_product(facts: DataFrame, key: str = "product_id") -> DataFrame:
    """Sum advertising revenue and conversions by product id or name."""
    return _sum_measures(facts, [key], ["revenue", "conversions"])


def rank_products_by_id(facts: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top `k` product ids by advertising revenue."""
    return _top_by_revenue(aggregate_by_product(clean_facts(facts)), "product_id", k)


def rank_products_by_name(
    facts: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top `k` product names by advertising revenue. Products with the same name are aggregated together."""
    joined = aggregate_by_product(facts).join(
        products.select("product_id", "product_name"), "product_id"
    )
    totals = _sum_by(joined, ["product_name"], ["total_revenue", "total_conversions"])
    return _top_by_revenue(totals, "product_name", k)


def sort_by_margin(kpis: DataFrame) -> DataFrame:
    """Sort totals by descending margin, breaking ties by the key columns."""
    return kpis.orderBy(
        F.desc("total_margin"), *[name for name in kpis.columns if name not in TOTALS]
    )


def union_kpi_levels(kpi_adset: DataFrame, kpi_campaign: DataFrame) -> DataFrame:
    """Union ad-set and campaign KPIs, labeled by `level` and sorted by descending margin."""
    adsets = kpi_adset.select(F.lit("adset").alias("level"), "*")
    campaigns = kpi_campaign.withColumn("level", F.lit("campaign"))
    return sort_by_margin(adsets.unionByName(campaigns, allowMissingColumns=True))


def _sum_measures(
    facts: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    rename_map = {measure: f"total_{measure}" for measure in measures}
    return _sum_by(
        facts.withColumnsRenamed(rename_map), keys, list(rename_map.values())
    )


def _sum_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum `columns` grouped by `keys`, dropping rows with a null in any key column."""

    def sum_column(name: str) -> Column:
        return (
            amount_total(name)
            if isinstance(df.schema[name].dataType, DecimalType)
            else sum_or_zero(name)
        )

    return (
        drop_nulls(df, *keys)
        .groupBy(*keys)
        .agg(*[sum_column(name).alias(name) for name in columns])
    )


def _top_by_revenue(totals: DataFrame, key: str, k: int) -> DataFrame:
    order = [F.desc("total_revenue"), F.asc(key)]
    return (
        totals.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )
