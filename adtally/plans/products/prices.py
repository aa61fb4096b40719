"""Price and cost history, reconstructed from the batches upserted into the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.metrics import sale_revenue
from adtally.functions.numbers import amount_total, ratio_or_zero
from adtally.operators.ordered import (
    next_value,
    last_non_null,
    nulls_last,
    ordered_window,
    previous,
    row_number,
)
from adtally.operators.prepare import drop_nulls
from adtally.operators.sizing import pin_if_large
from adtally.operators.skew import join_dimension
from adtally.operators.totals import Totals
from adtally.plans.loading.batches import get_applied_lines, validate_batches
from adtally.sources.schemas import PRODUCT_BATCHES

_PRICE_COLUMNS = ("sale_price", "unit_cost")
_TRACKED_COLUMNS = ("product_name", *_PRICE_COLUMNS)


def build_price_history(products_df: DataFrame, batch_lines_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each SKU's name, price and cost, with `valid_from` and `valid_to`."""
    initial_df = products_df.select(
        "sku", *_TRACKED_COLUMNS, F.col("created_at").alias("valid_from")
    )
    updates_df = _get_valid_product_lines(batch_lines_df).select(
        "sku", *_TRACKED_COLUMNS, F.col("submitted_at").alias("valid_from"), "batch_id"
    )
    states_df = initial_df.unionByName(updates_df, allowMissingColumns=True)
    order_by = ["batch_id"]
    state = F.struct(*_TRACKED_COLUMNS)

    lagged_df = ordered_window(states_df, ["sku"], order_by, before=previous(state))
    changes_df = pin_if_large(
        lagged_df.filter(~state.eqNullSafe(F.col("before"))).drop("before")
    )
    versions_df = ordered_window(
        changes_df,
        ["sku"],
        order_by,
        version=row_number(),
        valid_to=next_value(F.col("valid_from")),
    )
    return versions_df.select(
        "sku", F.col("version").cast("int"), *_TRACKED_COLUMNS, "valid_from", "valid_to"
    )


def compute_realised_margins(
    sales_df: DataFrame, products_df: DataFrame, batch_lines_df: DataFrame
) -> DataFrame:
    """Compute each known product's revenue, cost and discount using the list price and cost at the time of sale.

    All sales are first aggregated as if the catalogue prices had never changed. Only sales that follow an update to
    their product are shuffled to compute the correction.
    """
    valid_sales_df = drop_nulls(sales_df, "product_id", "qty", "unit_price", "sold_at")
    totals = Totals(
        ("product_id",),
        {"total_revenue": sale_revenue()},
        {"line_count": F.lit(1), "units": "qty"},
    )
    repriced = _asof_join_price_changes(
        valid_sales_df, products_df, batch_lines_df
    ).groupBy("product_id")
    repriced_aggs = [
        amount_total(F.col("qty") * F.col(f"terms.{price_col}")).alias(
            f"changed_{price_col}"
        )
        for price_col in _PRICE_COLUMNS
    ]
    repriced = repriced.agg(F.sum("qty").alias("changed_units"), *repriced_aggs)

    def compute_total_value(price_col: str) -> Column:
        return F.col(f"changed_{price_col}") + (
            F.col("units") - F.col("changed_units")
        ) * F.col(price_col)

    revenue = F.col("total_revenue")
    cost = compute_total_value("unit_cost")
    return (
        totals.of(valid_sales_df)
        .join(repriced, "product_id", "left")
        .fillna(0)
        .join(products_df, "product_id")
        .select(
            *("product_id", "line_count", "total_revenue"),
            cost.alias("total_cost"),
            (compute_total_value("sale_price") - revenue).alias("total_discount"),
            (ratio_or_zero(revenue - cost, revenue) * 100).alias("realised_margin_pct"),
        )
    )


def _asof_join_price_changes(
    sales_df: DataFrame, products_df: DataFrame, batch_lines_df: DataFrame
) -> DataFrame:
    """As-of join sales to price changes, returning `qty` and the effective `terms` of each sale that follows a change.

    Sales and changes are unioned into one timeline and the prices are forward-filled, which avoids a range join.
    """
    changes_df = join_dimension(
        _get_valid_product_lines(batch_lines_df),
        products_df.select("sku", "product_id"),
        ["sku"],
        "inner",
    ).select(
        "product_id",
        F.col("submitted_at").alias("at"),
        "batch_id",
        F.struct(*_PRICE_COLUMNS).alias("change"),
    )
    changes_df = pin_if_large(changes_df)
    first_changes_df = pin_if_large(
        changes_df.groupBy("product_id").agg(F.min("at").alias("first_change"))
    )
    affected_sales_df = join_dimension(
        sales_df, first_changes_df, ["product_id"], "inner"
    ).filter("sold_at >= first_change")
    affected_sales_df = affected_sales_df.select(
        "product_id", F.col("sold_at").alias("at"), "qty"
    )
    timeline_df = pin_if_large(
        affected_sales_df.unionByName(changes_df, allowMissingColumns=True)
    )
    order_by = ["at", nulls_last("batch_id")]
    return ordered_window(
        timeline_df, ["product_id"], order_by, terms=last_non_null("change")
    ).filter(F.isnull("batch_id"))


def _get_valid_product_lines(batch_lines_df: DataFrame) -> DataFrame:
    return pin_if_large(
        get_applied_lines(
            batch_lines_df,
            pin_if_large(validate_batches(batch_lines_df, PRODUCT_BATCHES)),
        )
    )
