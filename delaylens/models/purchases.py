"""Order features available at purchase time, and the delivery outcomes used as labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.functions.times import days_between
from delaylens.operators.frames import block_filter_pushdown
from delaylens.operators.joins import lookup_join
from delaylens.orders.facts import DELAY
from delaylens.sources.schemas import DELIVERED, PROMISED, PURCHASED

# Numeric features are imputed and clamped so that missing values and outliers cannot distort the fit.
NUMERIC_FEATURES = {
    "log_promise": "ln(least(greatest(coalesce(promised_days, 20), 1), 35))",
    "far_promise": "double(coalesce(promised_days > 60, false))",
    "log_freight": "ln(least(greatest(coalesce(freight, 15), 5), 100))",
    "heaviest_kg": "least(greatest(heaviest_g, 0), 40000) / 1000",
    "log_items": "ln(greatest(item_rows, 1))",
}
# High-cardinality features, which the models target-encode using historical delivery times.
CATEGORICAL_FEATURES = ("seller_id", "route", "week_of_year")


def build_purchase_features(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Return one row of features and labels (``delivery_days`` and delay) per order with a purchase timestamp."""
    order_durations = orders.select(
        "order_id",
        "customer_id",
        PURCHASED,
        days_between(PURCHASED, PROMISED).alias("promised_days"),
        days_between(PURCHASED, DELIVERED).alias("delivery_days"),
    )
    purchases = block_filter_pushdown(order_durations).filter(
        F.col(PURCHASED).isNotNull()
    )
    purchases_with_state = lookup_join(
        purchases,
        customers.select("customer_id", "customer_state"),
        "customer_id",
        sampled_from=orders,
    )
    return purchases_with_state.join(
        _aggregate_order_items(items, products, sellers), "order_id", "left"
    ).selectExpr(
        "order_id",
        PURCHASED,
        "seller_id",
        "concat(seller_state, '>', customer_state) AS route",
        f"weekofyear(CAST({PURCHASED} AS DATE)) AS week_of_year",
        *(f"{expression} AS {name}" for name, expression in NUMERIC_FEATURES.items()),
        "delivery_days",
        f"delivery_days - promised_days AS {DELAY}",
    )


def _aggregate_order_items(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate line items to one row per order, attributing the order to its first non-null seller."""
    line_items = items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "freight_value"
    )
    first_seller = F.min(
        F.when(F.col("seller_id").isNotNull(), F.struct("order_item_id", "seller_id"))
    )
    order_aggregates = (
        lookup_join(
            line_items, products.select("product_id", "product_weight_g"), "product_id"
        )
        .groupBy("order_id")
        .agg(
            first_seller["seller_id"].alias("seller_id"),
            F.count("*").alias("item_rows"),
            F.avg("freight_value").alias("freight"),
            F.max("product_weight_g").alias("heaviest_g"),
        )
    )
    return lookup_join(
        order_aggregates,
        sellers.select("seller_id", "seller_state"),
        "seller_id",
        sampled_from=items,
    )
