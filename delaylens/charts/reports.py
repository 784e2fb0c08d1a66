"""Reports that build individual chart datasets directly from a folder of marketplace tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.charts import series
from delaylens.delays.impact import (
    impact_by_bucket,
    impact_by_status,
    read_delay_histogram,
)
from delaylens.operators.distribution import Distribution
from delaylens.operators.ranking import top_n_per_group
from delaylens.products.categories import category_analysis, read_category_totals
from delaylens.products.segments import CATEGORY, read_product_sales, with_segments
from delaylens.sellers.performance import (
    LATE_PCT,
    read_seller_scores,
    seller_risk_buckets,
)
from delaylens.sources.scratch import materialize


def delay_bar_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled bar data for the five charts of reviews, revenue and order counts by delay."""
    histogram = materialize(read_delay_histogram(spark, folder))
    return series.delay_bars(impact_by_status(histogram), impact_by_bucket(histogram))


def top_risky_sellers(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the sellers with the highest late delivery rate."""
    return series.top_sellers_by_late_rate(read_seller_scores(spark, folder), count)


def seller_risk_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Count sellers by risk level."""
    return series.count_sellers_by_risk(read_seller_scores(spark, folder))


def seller_risk_vs_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return one scatter point per seller: late rate vs. revenue, sized by order count."""
    plot_cols = ["seller_id", LATE_PCT, "total_revenue", "seller_risk", "total_orders"]
    return series.with_marker_sizes(
        materialize(read_seller_scores(spark, folder).select(*plot_cols)),
        "total_orders",
    )


def seller_risk_summary_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalised metrics by risk level in long format, one row per bar of a grouped chart."""
    return series.unpivot_risk_metrics(seller_risk_buckets(spark, folder))


def seller_late_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count sellers in 25 equal-width bins of late percentage."""
    return (
        Distribution(read_seller_scores(spark, folder), LATE_PCT)
        .histogram()
        .withColumnRenamed("count", "sellers")
    )


def seller_late_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return the density curve overlaid on the histogram of seller late percentages."""
    return Distribution(read_seller_scores(spark, folder), LATE_PCT).density()


def top_revenue_categories(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return the top categories by revenue."""
    top_categories = series.top_categories_by_revenue(
        read_category_totals(spark, folder), count
    )
    return top_categories.select("ordinal", CATEGORY, "total_category_revenue")


def category_segment_mix(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return stacked bar data for product segment shares in the highest-revenue categories."""
    return series.build_stacked_segment_bars(category_analysis(spark, folder), count)


def product_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count products by segment, largest first."""
    return series.count_products_by_segment(
        with_segments(read_product_sales(spark, folder))
    )


def product_revenue_vs_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return one scatter point per product, with reference lines at the mean revenue and review score."""
    return series.with_mean_lines(read_product_sales(spark, folder), "total_revenue")


def category_revenue_vs_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return one scatter point per category, with reference lines at the mean revenue and review score."""
    categories = materialize(read_category_totals(spark, folder).drop("total_products"))
    return series.with_mean_lines(categories, "total_category_revenue")


def product_scatter_sample(
    spark: SparkSession, folder: str, size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample products for plotting, stratified by segment. ``weight`` is the number of products a point represents.

    Products are selected in order of their hashed ID, so the sample is deterministic.
    """
    products = with_segments(read_product_sales(spark, folder))
    hash_order = [F.xxhash64(F.lit(seed), "product_id"), F.col("product_id")]
    sample_df = top_n_per_group(products, ["segment"], hash_order, size)
    # Safe to broadcast: there is only one row per segment.
    weights = products.groupBy("segment").agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    )
    return sample_df.join(F.broadcast(weights), "segment").selectExpr(
        "segment",
        "ordinal AS draw",
        "product_id",
        "total_revenue",
        "average_review_score",
        "weight",
    )
