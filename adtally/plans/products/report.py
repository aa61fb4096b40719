"""Per-product sales reports. Sale lines are always aggregated before joining, so best sellers cause no join skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.metrics import product_margin, sale_revenue
from adtally.functions.numbers import TOTAL_TYPE, ratio_if_positive
from adtally.operators.pareto import PARETO_SHARE, cumulative_share, within_share
from adtally.operators.totals import Totals

PRODUCT_METRICS = (
    "total_revenue",
    "sales_frequency",
    "sales_volume",
    "profit_margin_pct",
)


def sales_totals(*keys: str) -> Totals:
    """Define totals of revenue, lines with a sale ID and units by `keys`. Returns and duplicate lines are included."""
    counts = {
        "sales_frequency": F.isnotnull("sale_id").cast("long"),
        "sales_volume": "qty",
    }
    return Totals(keys, amounts={"total_revenue": sale_revenue()}, counts=counts)


def product_sales(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales totals for each sold product."""
    return sales_totals("product_id").of(sales_df)


def join_products(totals_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Left join name, price, cost and catalogue margin onto per-product totals, keeping unmatched products."""
    catalogue_df = products_df.select(
        "product_id", "product_name", "sale_price", "unit_cost"
    )
    return totals_df.join(catalogue_df, "product_id", "left").withColumn(
        "profit_margin_pct", product_margin()
    )


def build_report_from_totals(totals_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Build the product report from the output of `product_sales`."""
    return join_products(totals_df, products_df).select(
        "product_id", "product_name", *PRODUCT_METRICS
    )


def sort_by_revenue(report_df: DataFrame) -> DataFrame:
    """Sort the report by descending revenue."""
    return report_df.orderBy(F.desc("total_revenue"), "product_id")


def compute_sales_pareto(sales_df: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    """Rank all sold products by revenue and flag those within the first `share` of cumulative revenue."""
    revenue_df = product_sales(sales_df).select("product_id", "total_revenue")
    pareto_df = cumulative_share(revenue_df, "total_revenue", ["product_id"])
    return pareto_df.select(
        "product_id",
        "position",
        "total_revenue",
        "cum_share",
        within_share(share).alias("in_cut"),
    )


def compute_advertising_return(
    facts_df: DataFrame, sales_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compare ad spend with actual sales and cost of goods sold for each advertised or sold product."""
    ads_df = facts_df.select("product_id", "budget", "revenue")
    unioned_df = ads_df.unionByName(
        sales_df.select("product_id", "qty", "unit_price"), allowMissingColumns=True
    )
    totals = Totals(
        ("product_id",),
        amounts={
            "ad_budget": "budget",
            "ad_revenue": "revenue",
            "sales_revenue": sale_revenue(),
        },
        counts={"priced_units": F.when(F.isnotnull("unit_price"), F.col("qty"))},
    )
    goods_cost = (F.col("priced_units") * F.col("unit_cost")).cast(TOTAL_TYPE)
    return join_products(totals.of(unioned_df), products_df).select(
        *("product_id", "product_name", *totals.amounts),
        goods_cost.alias("goods_cost"),
        (F.col("sales_revenue") - goods_cost - F.col("ad_budget")).alias("net_margin"),
        ratio_if_positive("sales_revenue", "ad_budget").alias("sales_per_budget"),
    )
