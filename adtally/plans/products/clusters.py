"""K-means product segmentation on the four product report metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import as_double
from adtally.operators.kmeans import kmeans
from adtally.plans.products.report import PRODUCT_METRICS
from adtally.sources.scratch import pin


def cluster_products(report_df: DataFrame, k: int = 4) -> DataFrame:
    """Return each product's metrics, standardised `point` and `segment`, numbered from 1 by descending mean revenue."""
    clustered_df = kmeans(
        _standardise(pin(report_df.select("product_id", *PRODUCT_METRICS))),
        "product_id",
        k,
    )
    mean_revenue_df = clustered_df.groupBy("cluster").agg(
        F.avg("total_revenue").alias("mean")
    )
    ranked_clusters = [
        row["cluster"]
        for row in mean_revenue_df.orderBy(F.desc("mean"), "cluster").take(k)
    ]
    segment = F.array_position(F.lit(ranked_clusters), F.col("cluster")).cast("int")
    return clustered_df.withColumn("segment", segment).drop("cluster")


def profile_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, its centroid in standardised units and its metric means in the original units."""
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("product_count"),
        *[
            F.avg(F.col("point")[index]).alias(f"centre_{name}")
            for index, name in enumerate(PRODUCT_METRICS)
        ],
        *[as_double(F.avg(name)).alias(f"mean_{name}") for name in PRODUCT_METRICS],
    )


def _standardise(metrics_df: DataFrame) -> DataFrame:
    """Add the z-score vector `point`. Sales metrics span orders of magnitude, so a signed log is applied first."""
    *sales_cols, margin_col = PRODUCT_METRICS
    features = [F.signum(name) * F.log1p(F.abs(name)) for name in sales_cols] + [
        F.col(margin_col)
    ]
    moments = [
        F.array(
            F.avg(feature),
            F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
        )
        for feature in features
    ]
    scaled_features = [
        (
            (feature - _round_float_noise(mean)) / _round_float_noise(stddev)
            if stddev
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(features, metrics_df.agg(*moments).first())
    ]
    return metrics_df.withColumn("point", F.array(*scaled_features))


def _round_float_noise(value: float) -> float:
    """Round to 10 significant digits, since the last digits of a distributed sum depend on summation order."""
    return float(f"{value:.10g}")
