"""Category-level product aggregations. Products without a category count only towards the segment thresholds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.delays.impact import late_vs_on_time_aggregates, mean_order_review_score
from delaylens.functions.measures import to_cents, total
from delaylens.functions.times import period_start
from delaylens.operators.frames import block_filter_pushdown, with_scalars
from delaylens.operators.joins import lookup_join
from delaylens.operators.ranking import top_n_per_group
from delaylens.orders.facts import with_delay
from delaylens.orders.tallies import summarise_orders
from delaylens.products.segments import (
    CATEGORY,
    RISKY,
    SEGMENTS,
    aggregate_product_sales,
    with_segments,
)
from delaylens.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASED,
    REVIEWS,
)
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import read_tables

# Maps each segment to its share column in the category table.
SHARE_COLUMNS = {segment: segment.lower().replace(" ", "_") for segment in SEGMENTS}

# 2^13 registers per HyperLogLog sketch give a standard error of 1.2%.
_SKETCH_BITS = 13


def join_categories(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join the category onto product-level rows, dropping products that have none."""
    return sales.join(_select_categories(catalogue), "product_id")


def compute_category_totals(products: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate revenue, sales, product count and the unweighted mean product review score by category."""
    return (
        products.filter(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(
            F.sum("total_revenue").alias("total_category_revenue"),
            F.avg("average_review_score").alias("average_review_score"),
            F.sum("total_sales").alias("total_sales"),
            F.count("*").alias("total_products"),
            *extra_aggs,
        )
    )


def build_category_table(products: DataFrame) -> DataFrame:
    """Extend ``compute_category_totals`` with each category's share of total revenue and its segment mix.

    ``risky_product_pct`` is the share of products with low revenue and low review scores, as downstream
    reports expect. The share of the Risky segment (high revenue, low review score) is in ``risky``.
    """
    segment_shares = (
        (
            F.count_if(F.col("product_segment") == SEGMENTS[segment]) / F.count("*")
        ).alias(column)
        for segment, column in SHARE_COLUMNS.items()
    )
    categories = materialize(compute_category_totals(products, *segment_shares))
    return with_scalars(
        categories, categories.agg(F.sum("total_category_revenue").alias("all_revenue"))
    ).selectExpr(
        CATEGORY,
        "total_category_revenue",
        "average_review_score",
        "total_sales",
        "total_products",
        "try_divide(total_category_revenue, all_revenue) AS revenue_share",
        "total_category_revenue / total_sales AS revenue_per_sale",
        *SHARE_COLUMNS.values(),
        "low_value AS risky_product_pct",
        "star AS star_product_pct",
    )


def read_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    items, reviews, catalogue = read_tables(spark, folder, ITEMS, REVIEWS, PRODUCTS)
    return compute_category_totals(
        join_categories(aggregate_product_sales(items, reviews), catalogue)
    )


def category_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, mean review score, sales, revenue share and product segment mix for each category."""
    return build_category_table(_read_segmented_products(spark, folder))


def risky_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount and share of each category's revenue from products in the Risky segment."""
    is_risky = F.col("segment") == RISKY
    categories = compute_category_totals(
        _read_segmented_products(spark, folder),
        F.count_if(is_risky).alias("risky_products"),
        total(F.when(is_risky, F.col("total_revenue"))).alias("risky_revenue"),
    )
    risky_share = F.try_divide("risky_revenue", "total_category_revenue").alias(
        "risky_revenue_share"
    )
    return categories.select(
        CATEGORY,
        "total_category_revenue",
        "risky_products",
        "risky_revenue",
        risky_share,
    )


def top_risky_products_per_category(
    spark: SparkSession, folder: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` Risky products by revenue in each category."""
    risky_products = _read_segmented_products(spark, folder).filter(
        F.col("segment") == RISKY
    )
    top_products = top_n_per_group(
        risky_products,
        [CATEGORY],
        [to_cents("total_revenue").desc(), F.asc("product_id")],
        count,
    )
    return top_products.select(
        CATEGORY, "ordinal", "product_id", "total_revenue", "average_review_score"
    )


def category_delay_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review score gap between late and other orders by category. An order counts once per category."""
    orders, items, catalogue, reviews = read_tables(
        spark, folder, ORDERS, ITEMS, PRODUCTS, REVIEWS
    )
    order_summaries = summarise_orders(
        with_delay(orders).select("order_id", "is_delayed"), reviews=reviews
    )
    order_outcomes = order_summaries.select(
        "order_id", "is_delayed", mean_order_review_score().alias("review")
    )
    return (
        _join_item_categories(items, catalogue, order_outcomes)
        .distinct()
        .groupBy(CATEGORY)
        .agg(*late_vs_on_time_aggregates())
        .withColumn("review_gap", F.col("avg_review_other") - F.col("avg_review_late"))
    )


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders and buyers per category and month, per category, per month and overall.

    A null grouping column means "all". HyperLogLog sketches are built once at the finest grain and merged for rollups.
    """
    items, orders, customers, catalogue = read_tables(
        spark, folder, ITEMS, ORDERS, CUSTOMERS, PRODUCTS
    )
    month = period_start(PURCHASED, "month").alias("purchase_month")
    dated_orders = block_filter_pushdown(
        orders.select("order_id", "customer_id", month)
    ).filter("purchase_month IS NOT NULL")
    buyers = customers.filter("customer_unique_id IS NOT NULL").select(
        "customer_id", F.xxhash64("customer_unique_id").alias("buyer")
    )
    purchases = lookup_join(
        dated_orders, buyers, "customer_id", sampled_from=orders
    ).drop("customer_id")
    sketches = (
        _join_item_categories(items, catalogue, purchases)
        .groupBy(CATEGORY, "purchase_month")
        .agg(
            F.count("*").alias("item_rows"),
            F.hll_sketch_agg(F.xxhash64("order_id"), _SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg("buyer", _SKETCH_BITS).alias("buyers"),
        )
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("orders", "buyers")
    )
    return sketches.cube(CATEGORY, "purchase_month").agg(
        F.sum("item_rows").alias("item_rows"), *estimates
    )


def _select_categories(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("product_id", CATEGORY).filter(F.col(CATEGORY).isNotNull())


def _join_item_categories(
    items: DataFrame, catalogue: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the category and ``orders`` columns for each item that has both a category and a matching order."""
    categorised_items = lookup_join(
        items.select("order_id", "product_id"),
        _select_categories(catalogue),
        "product_id",
        "inner",
    )
    return lookup_join(
        categorised_items.drop("product_id"),
        orders,
        "order_id",
        "inner",
        sampled_from=items,
    )


def _read_segmented_products(spark: SparkSession, folder: str) -> DataFrame:
    items, reviews, catalogue = read_tables(spark, folder, ITEMS, REVIEWS, PRODUCTS)
    return join_categories(
        with_segments(materialize(aggregate_product_sales(items, reviews))), catalogue
    )
