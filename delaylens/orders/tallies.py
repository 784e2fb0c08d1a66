"""Aggregates over the detail rows, computed without the fan-out join.

The standard metrics are defined over every combination of an order's items, reviews and payments. An order
with i items, r reviews and p payments has i * r * p detail rows, in which each payment appears i * r times
and each score i * p times. One pre-aggregated row of counts and sums per order therefore yields the same
metrics regardless of order size. Each such *totals row* represents ``joined_rows`` detail rows of one order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.measures import sum_columns
from delaylens.operators.frames import union_by_name
from delaylens.operators.joins import lookup_join
from delaylens.orders.facts import DELAY, with_delay
from delaylens.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS
from delaylens.sources.tables import read_tables, require_columns

ORDER_TOTAL_COLUMNS = (
    "joined_rows",
    "score_count",
    "score_sum",
    "payment_count",
    "payment_sum",
)
ITEM_REVENUE = "price + freight_value"


def summarise_orders(
    orders: DataFrame,
    *,
    items: DataFrame | None = None,
    reviews: DataFrame | None = None,
    payments: DataFrame | None = None,
) -> DataFrame:
    """Return ``orders`` with per-order counts and sums from the given child tables.

    ``item_rows`` counts the order's items, ``item_count`` counts those with non-null revenue, and ``item_sum`` totals
    that revenue (null if there is none). ``score_*`` and ``payment_*`` are the equivalents for reviews and payments.

    The tables are unioned and aggregated instead of joined. This needs only one shuffle, and partial
    aggregation reduces large orders before it.
    """
    union_inputs = [orders.withColumn("_is_order", F.lit(True))]
    aggregates = [
        F.max(name).alias(name)
        for name in union_inputs[0].columns
        if name != "order_id"
    ]
    children = {
        "item": (items, ITEM_REVENUE),
        "score": (reviews, "review_score"),
        "payment": (payments, "payment_value"),
    }
    for prefix, (df, value_expr) in children.items():
        if df is not None:
            union_inputs.append(
                df.selectExpr(
                    "order_id", f"true AS _is_{prefix}", f"{value_expr} AS _{prefix}"
                )
            )
            aggregates += [
                F.expr(f"count(_is_{prefix}) AS {prefix}_rows"),
                F.expr(f"count(_{prefix}) AS {prefix}_count"),
                F.expr(f"sum(_{prefix}) AS {prefix}_sum"),
            ]
    return (
        union_by_name(union_inputs)
        .groupBy("order_id")
        .agg(*aggregates)
        .filter("_is_order")
        .drop("_is_order")
    )


def build_order_histogram(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute ``build_delay_histogram`` for all orders. With one totals row per order, no distinct count is needed."""
    delays = with_delay(orders).select("order_id", DELAY)
    summaries = summarise_orders(
        delays, items=items, reviews=reviews, payments=payments
    )
    totals = _scale_by_fan_out(summaries, items="greatest(item_rows, 1)")
    return totals.groupBy(DELAY).agg(
        F.count("*").alias("orders"), *sum_columns(*ORDER_TOTAL_COLUMNS)
    )


def compute_totals_per_item(
    orders: DataFrame, reviews: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per order with the totals that a single item of that order contributes."""
    delays = with_delay(orders).select("order_id", DELAY)
    return _scale_by_fan_out(
        summarise_orders(delays, reviews=reviews, payments=payments), items="1"
    )


def compute_seller_item_totals(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one totals row, including ``seller_id``, for each item that has a seller and a matching order."""
    order_sellers = items.select("order_id", "seller_id").dropna()
    return lookup_join(
        order_sellers,
        compute_totals_per_item(orders, reviews, payments),
        "order_id",
        "inner",
    )


def read_seller_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    return compute_seller_item_totals(
        *read_tables(spark, folder, ORDERS, ITEMS, REVIEWS, PAYMENTS)
    )


def detail_rows_to_totals(detail: DataFrame, *keys: str) -> DataFrame:
    """Convert each existing detail row to a totals row with ``joined_rows`` set to 1."""
    require_columns(
        detail,
        "the detail table",
        ["order_id", *keys, DELAY, "review_score", "payment_value"],
    )
    return detail.selectExpr(
        "order_id",
        *keys,
        DELAY,
        "1L AS joined_rows",
        "double(review_score IS NOT NULL) AS score_count",
        "double(review_score) AS score_sum",
        "double(payment_value IS NOT NULL) AS payment_count",
        "payment_value AS payment_sum",
    )


def build_delay_histogram(totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate totals rows by ``keys`` and delay in days, with the distinct order count in ``orders``.

    Each order has a single delay, so all measures, including ``orders``, are additive across delays.
    """
    return totals.groupBy(*keys, DELAY).agg(
        F.count_distinct("order_id").alias("orders"), *sum_columns(*ORDER_TOTAL_COLUMNS)
    )


def _scale_by_fan_out(summaries: DataFrame, items: str) -> DataFrame:
    reviews = "greatest(score_rows, 1)"
    payments = "greatest(payment_rows, 1)"
    return summaries.selectExpr(
        "order_id",
        DELAY,
        f"{items} * {reviews} * {payments} AS joined_rows",
        f"double(score_count) * {items} * {payments} AS score_count",
        f"double(score_sum) * {items} * {payments} AS score_sum",
        f"double(payment_count) * {items} * {reviews} AS payment_count",
        f"payment_sum * {items} * {reviews} AS payment_sum",
    )
