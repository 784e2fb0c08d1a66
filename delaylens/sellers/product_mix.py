"""Cross-tabulation of seller risk levels and product segments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.functions.bands import RISK_LEVELS
from delaylens.functions.measures import total
from delaylens.operators.frames import pad_label_combinations
from delaylens.operators.joins import lookup_join
from delaylens.orders.tallies import ITEM_REVENUE, compute_seller_item_totals
from delaylens.products.segments import SEGMENTS, aggregate_product_sales, with_segments
from delaylens.sellers.performance import compute_seller_scores
from delaylens.session import parallel_map
from delaylens.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import read_tables


def seller_risk_by_product_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and item, seller and product counts for every combination of risk level and product segment."""
    orders, items, reviews, payments = read_tables(
        spark, folder, ORDERS, ITEMS, REVIEWS, PAYMENTS
    )
    seller_risks = compute_seller_scores(
        compute_seller_item_totals(orders, items, reviews, payments)
    ).select("seller_id", "seller_risk")
    seller_products = items.groupBy("seller_id", "product_id").agg(
        F.count("*").alias("item_rows"),
        F.sum(F.expr(ITEM_REVENUE)).alias("item_revenue"),
    )
    seller_risks, seller_products, products = parallel_map(
        spark,
        materialize,
        [seller_risks, seller_products, aggregate_product_sales(items, reviews)],
    )

    segments = with_segments(products).select("product_id", "product_segment")
    labelled = lookup_join(
        lookup_join(seller_products, seller_risks, "seller_id", "inner"),
        segments,
        "product_id",
        "inner",
        sampled_from=seller_products,
    )
    crosstab = (
        pad_label_combinations(
            labelled, seller_risk=RISK_LEVELS.labels, product_segment=SEGMENTS.values()
        )
        .groupBy("seller_risk", "product_segment")
        .agg(
            total("item_rows").alias("item_rows"),
            F.count_distinct("seller_id").alias("sellers"),
            F.count_distinct("product_id").alias("products"),
            total("item_revenue").alias("item_revenue"),
        )
    )
    level_revenue = F.sum("item_revenue").over(Window.partitionBy("seller_risk"))
    return crosstab.withColumn(
        "share_of_level", F.try_divide("item_revenue", level_revenue)
    )
