"""Ad KPI calculations. Revenue and margin remain exact decimals until a report is formatted for publishing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions import metrics
from adtally.functions.numbers import amount_total, as_double, exact_product
from adtally.operators.prepare import coerce_numeric, project, drop_nulls
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.sources.schemas import AD_FACTS, AD_MEASURES

AD_COLUMNS = tuple(AD_FACTS.columns)
KPI_COLUMNS = (
    *AD_COLUMNS,
    "ctr",
    "revenue",
    "cpa",
    "roas",
    "margin",
    "margin_pct",
    "class_profit",
)
TOP_ADS = 5


def with_revenue(ads: DataFrame) -> DataFrame:
    """Fill nulls with 0 in the measure columns that are present, and add `revenue`."""
    measures = [name for name in AD_MEASURES if name in ads.columns]
    return coerce_numeric(ads, measures).withColumn("revenue", metrics.ad_revenue())


def with_kpis(ads: DataFrame) -> DataFrame:
    """Add the remaining KPIs and the profit class. Requires the `revenue` column."""
    ratios = {
        "ctr": metrics.ad_ctr(),
        "cpa": metrics.ad_cpa(),
        "roas": metrics.ad_roas(),
    }
    profit_columns = {
        "margin_pct": metrics.ad_margin_share(),
        "class_profit": metrics.classify_profit(),
    }
    return ads.withColumns({**ratios, "margin": metrics.ad_margin()}).withColumns(
        profit_columns
    )


def score_ads(ads: DataFrame) -> DataFrame:
    """Clean a run's ad rows and add their KPIs and profit class."""
    return _select_kpi_columns(with_kpis(with_revenue(ads)))


def get_top_ads(ads: DataFrame, k: int = TOP_ADS) -> DataFrame:
    """Return the top `k` rows by margin with their KPIs. Ties are broken on all ad columns for determinism."""
    tiebreakers = [F.asc_nulls_last(name) for name in AD_COLUMNS]
    return _select_kpi_columns(
        with_kpis(with_revenue(ads)).orderBy(F.desc("margin"), *tiebreakers).limit(k)
    )


def get_top_ads_per_campaign(ads: DataFrame, k: int = TOP_ADS) -> DataFrame:
    """Return the top `k` rows by margin for each run and campaign.

    Spark also applies the limit before the shuffle, so even a very large campaign shuffles only `k` rows per task.
    """
    keys = ["run_ts", "campaign_id"]
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("margin"), F.asc_nulls_last("ad_id")
    )
    ranked = _with_margin(drop_nulls(ads, *keys)).withColumn(
        "position", F.row_number().over(rank_window)
    )
    return project(
        ranked.filter(F.col("position") <= k),
        [*keys, "position", "ad_id", "margin"],
        ["margin"],
    )


def build_kpi_cube(ads: DataFrame) -> DataFrame:
    """Build a cube of totals and ratios by run, category and profit class, including all subtotals.

    `rolled_up` is the grouping ID bitmask: 4 for run, 2 for category and 1 for profit class. Ads are pre-aggregated
    at the finest grain, and only those aggregates are expanded into the eight grouping sets.
    """
    keys = ["run_ts", "category_id", "class_profit"]
    measures = {
        "total_budget": "budget",
        "total_clicks": "clicks",
        "total_impressions": "impresions",
        "total_conversions": "conversions",
    }
    sum_exprs = [F.sum(name).alias(name) for name in (*measures.values(), "revenue")]
    pre_aggregated = (
        with_kpis(with_revenue(ads))
        .groupBy(*keys)
        .agg(F.count("*").alias("ad_count"), *sum_exprs)
    )
    cube = pre_aggregated.cube(*keys).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("ad_count").alias("ad_count"),
        *[amount_total(measure).alias(name) for name, measure in measures.items()],
        as_double(F.sum("revenue")).alias("total_revenue"),
    )
    return cube.select(
        "rolled_up", *keys, "ad_count", *measures, "total_revenue"
    ).withColumns(metrics.ratios_of_totals())


def compute_margin_after_cost(ads: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each ad's margin net of cost of goods sold. `hidden_loss` flags ads profitable only before that cost.

    Products are deduplicated by SKU, keeping the lowest product ID, so that the join does not duplicate ads.
    """
    agg_exprs = [
        F.min_by(name, "product_id").alias(name) for name in ("product_id", "unit_cost")
    ]
    joined = join_dimension(
        _with_margin(ads),
        pin_if_large(products.groupBy("sku").agg(*agg_exprs)),
        ["sku"],
    )
    goods_cost = exact_product("conversions", "unit_cost")
    net_margin = F.col("margin") - goods_cost
    amounts = ["margin", "goods_cost", "net_margin"]
    with_costs = joined.withColumns(
        {"goods_cost": goods_cost, "net_margin": net_margin}
    )
    flagged = with_costs.withColumn("hidden_loss", _is_hidden_loss())
    return project(
        flagged,
        ["ad_id", "campaign_id", "sku", "product_id", *amounts, "hidden_loss"],
        amounts,
    )


def _is_hidden_loss() -> Column:
    return F.when(
        F.isnotnull("net_margin"), (F.col("margin") > 0) & (F.col("net_margin") <= 0)
    )


def _with_margin(ads: DataFrame) -> DataFrame:
    return with_revenue(ads).withColumn("margin", metrics.ad_margin())


def _select_kpi_columns(ads: DataFrame) -> DataFrame:
    return project(ads, KPI_COLUMNS, doubles=["revenue", "margin"])
