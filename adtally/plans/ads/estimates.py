"""Approximate statistics for all runs, computed with sketches to avoid shuffling ad rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions import metrics
from adtally.functions.numbers import as_double, ratio_if_positive
from adtally.operators.pareto import PARETO_SHARE
from adtally.operators.prepare import drop_nulls
from adtally.operators.quantiles import approx_mass_cutoff
from adtally.plans.ads.kpis import with_revenue

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def estimate_kpi_quantiles(ads: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of CPA, ROAS, CTR and margin for each run, ignoring undefined ratios."""
    metric_exprs = {
        "cpa": metrics.ad_cpa(),
        "roas": metrics.ad_roas(),
        "ctr": ratio_if_positive("clicks", "impresions"),
        "margin": as_double(metrics.ad_margin()),
    }

    def summarize(metric: str) -> Column:
        quantiles = F.percentile_approx(
            metric, list(QUANTILES.values()), round(1 / rank_error)
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("value_count"),
            quantiles.alias("at"),
        )

    kpis = with_revenue(drop_nulls(ads, "run_ts")).withColumns(metric_exprs)
    per_run = kpis.groupBy("run_ts").agg(
        F.array(*[summarize(metric) for metric in metric_exprs]).alias("summaries")
    )
    summaries = per_run.select("run_ts", F.inline("summaries")).filter(
        "value_count > 0"
    )
    return summaries.withColumns(
        {name: F.col("at")[index] for index, name in enumerate(QUANTILES)}
    ).drop("at")


def estimate_distinct_counts(ads: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct ad, campaign and SKU counts per run and category. A null key means "all".

    HyperLogLog sketches are built per run and category and merged for the subtotals. The default precision has
    a standard error of 0.8%.
    """
    keys = ["run_ts", "category_id"]
    distinct_columns = {
        "distinct_ads": "ad_id",
        "distinct_campaigns": "campaign_id",
        "distinct_skus": "sku",
    }

    def build_sketch(column: str) -> Column:
        # Hash first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), precision_bits
        )

    def estimate_cardinality(name: str) -> Column:
        # An unmerged sketch's estimate depends on input order. A self-union makes it order-independent.
        merged = F.hll_union_agg(name)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    sketches = [
        build_sketch(column).alias(name) for name, column in distinct_columns.items()
    ]
    pre_aggregated = (
        drop_nulls(ads, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    estimates = [estimate_cardinality(name).alias(name) for name in distinct_columns]
    return pre_aggregated.cube(*keys).agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def estimate_revenue_cutoffs(
    ads: DataFrame, share: float = PARETO_SHARE, tolerance: float = 0.009
) -> DataFrame:
    """Estimate each run's revenue cutoff for the top ads that account for `share` of its positive revenue."""
    positive_revenue_ads = (
        drop_nulls(ads, "run_ts")
        .withColumn("revenue", metrics.ad_revenue())
        .filter("revenue > 0")
    )
    return approx_mass_cutoff(
        positive_revenue_ads, "revenue", ["run_ts"], share, tolerance
    ).select(
        "run_ts",
        F.col("row_count").alias("earning_count"),
        as_double("total").alias("total_revenue"),
        F.col("cutoff").alias("cutoff_revenue"),
    )
