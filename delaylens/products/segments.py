"""Product revenue and review metrics, and the four product segments derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.ids import packed, unpack_ids
from delaylens.functions.measures import to_cents, ratio_of_sums, total, weighted_mean
from delaylens.operators.frames import with_scalars
from delaylens.operators.joins import lookup_join
from delaylens.operators.quantiles import exact_quantiles
from delaylens.orders.facts import build_order_products
from delaylens.orders.tallies import ITEM_REVENUE
from delaylens.sources.schemas import ITEMS, PRODUCTS, REVIEWS
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import read_tables, require_columns

CATEGORY = "product_category_name"

STAR = "Star"
RISKY = "Risky"
OPPORTUNITY = "Opportunity"
LOW_VALUE = "Low Value"
# Maps each segment's short name to its full name, in chart stacking order.
SEGMENTS = {
    STAR: "High Revenue & High Review",
    RISKY: "High Revenue but Low Review",
    OPPORTUNITY: "Low Revenue but High Review",
    LOW_VALUE: "Low Revenue & Low Review",
}

# Keeps floating-point summation error from classifying a review score equal to the mean as below it.
_REVIEW_TOLERANCE = 1e-10


def aggregate_product_sales(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate revenue, mean review score and sales per sold product. An item counts once per review of its order."""
    item_sales = items.selectExpr(
        "order_id", "product_id", f"{ITEM_REVENUE} AS revenue"
    )
    return (
        _with_review_totals(item_sales, reviews)
        .groupBy("product_id")
        .agg(*_sales_aggregates())
    )


def build_product_details(
    items: DataFrame, reviews: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return the ``aggregate_product_sales`` metrics plus each product's mean price, category and first item price.

    The category comes from ``catalogue`` if given, otherwise from ``items``. The catalogue is joined after the reviews
    so that the join and the aggregation share a single shuffle of the items by product.
    """
    item_columns = [
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        *([CATEGORY] if catalogue is None else []),
    ]
    require_columns(items, "the item table", [*item_columns, "freight_value"])
    item_sales = packed(items.selectExpr(*item_columns, f"{ITEM_REVENUE} AS revenue"))
    enriched_items = _with_review_totals(item_sales, packed(reviews))
    if catalogue is not None:
        categories = require_columns(
            catalogue, PRODUCTS, ["product_id", CATEGORY]
        ).select("product_id", CATEGORY)
        enriched_items = build_order_products(
            enriched_items, packed(categories), sampled_from=item_sales
        )
    first_item = F.min(
        F.struct("order_id", "order_item_id", F.col("price").isNull(), "price")
    )
    # Unpack order_id before aggregating so the first item is chosen by the ID's string order.
    products = unpack_ids(
        unpack_ids(enriched_items, "order_id")
        .groupBy("product_id", CATEGORY)
        .agg(
            *_sales_aggregates(),
            weighted_mean("price", "copies").alias("average_price"),
            first_item.alias("first"),
        )
    )
    return products.select(
        "product_id",
        "total_revenue",
        "average_review_score",
        "total_sales",
        "average_price",
        CATEGORY,
        "first.price",
    )


def compute_segment_thresholds(products: DataFrame) -> DataFrame:
    """Return one row with the exact median of product revenues (each rounded to cents) and the mean review score."""
    thresholds = exact_quantiles(
        products.withColumn("cents", to_cents("total_revenue")),
        [],
        {"median_cents": ("cents", 0.5)},
        F.count("*").alias("products"),
        F.count("average_review_score").alias("reviewed_products"),
        F.avg("average_review_score").alias("review_threshold"),
    )
    return thresholds.selectExpr(
        "products",
        "reviewed_products",
        "median_cents / 100 AS revenue_threshold",
        "review_threshold",
    )


def with_segments(
    products: DataFrame, thresholds: DataFrame | None = None
) -> DataFrame:
    """Add both thresholds, the short name ``segment`` and the full name ``product_segment``.

    A value equal to its threshold counts as high and a null review score as low. ``products`` is scanned
    once for the thresholds and again for the labels, so it should be materialized.
    """
    thresholds = (
        compute_segment_thresholds(products) if thresholds is None else thresholds
    )
    is_high_revenue = to_cents("total_revenue") / 100 >= F.col("revenue_threshold")
    is_high_review = (
        F.col("average_review_score") >= F.col("review_threshold") - _REVIEW_TOLERANCE
    )

    def label_segment(
        star: str, risky: str, opportunity: str, low_value: str
    ) -> Column:
        return (
            F.when(is_high_revenue & is_high_review, star)
            .when(is_high_revenue, risky)
            .when(is_high_review, opportunity)
            .otherwise(low_value)
        )

    return with_scalars(
        products, thresholds.select("revenue_threshold", "review_threshold")
    ).withColumns(
        {
            "segment": label_segment(*SEGMENTS),
            "product_segment": label_segment(*SEGMENTS.values()),
        }
    )


def product_analysis(
    items: DataFrame, reviews: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Build the product table by adding each product's segment to the output of ``build_product_details``."""
    products = materialize(build_product_details(items, reviews, catalogue))
    return with_segments(products).select(*products.columns, "product_segment")


def read_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``aggregate_product_sales`` on the tables in ``folder`` and materialize the result for reuse."""
    return materialize(
        aggregate_product_sales(*read_tables(spark, folder, ITEMS, REVIEWS))
    )


def product_segment_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue and review thresholds that divide the products into four segments."""
    return compute_segment_thresholds(read_product_sales(spark, folder))


def approx_product_segments(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Segment products using an approximate median revenue, with a relative rank error of at most ``1 / accuracy``."""
    products = read_product_sales(spark, folder).withColumn(
        "total_revenue", to_cents("total_revenue") / 100
    )
    thresholds = products.agg(
        F.percentile_approx("total_revenue", 0.5, accuracy).alias("revenue_threshold"),
        F.avg("average_review_score").alias("review_threshold"),
    )
    return with_segments(products, thresholds).select(
        "product_id",
        "total_revenue",
        "average_review_score",
        "revenue_threshold",
        "segment",
    )


def _with_review_totals(item_sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join reviews pre-aggregated by order, giving each item a ``copies`` weight instead of fanning out its row."""
    review_totals = (
        require_columns(reviews, REVIEWS, ["order_id", "review_score"])
        .groupBy("order_id")
        .agg(
            F.count("*").alias("copies"),
            F.count("review_score").alias("score_count"),
            F.sum("review_score").alias("score_sum"),
        )
    )
    return lookup_join(
        item_sales.filter("product_id IS NOT NULL"), review_totals, "order_id"
    ).fillna(1, ["copies"])


def _sales_aggregates() -> list[Column]:
    return [
        total(F.expr("revenue * copies")).alias("total_revenue"),
        ratio_of_sums("score_sum", "score_count").alias("average_review_score"),
        F.sum("copies").alias("total_sales"),
    ]
