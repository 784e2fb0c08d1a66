"""Order fact tables: orders with their delivery delay, joined to items, reviews and payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.ids import repartition_by_id
from delaylens.functions.measures import percent, total
from delaylens.functions.names import named
from delaylens.functions.times import days_between
from delaylens.operators.joins import HotKeys, fan_out_join, lookup_join
from delaylens.sources.schemas import (
    APPROVED,
    CUSTOMERS,
    DELIVERED,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PROMISED,
    PURCHASED,
    REVIEWS,
)
from delaylens.sources.tables import read_tables, require_columns

DELAY = "delivery_delay_days"


def delay_days() -> Column:
    """Return the actual minus the promised delivery time, each in whole days since purchase."""
    return days_between(PURCHASED, DELIVERED) - days_between(PURCHASED, PROMISED)


def is_late() -> Column:
    """Return whether the delay is positive. A null delay is treated as not late."""
    return F.expr(f"coalesce({DELAY} > 0, false)")


def with_delay(orders: DataFrame) -> DataFrame:
    """Add ``delivery_delay_days`` and ``is_delayed``."""
    require_columns(orders, ORDERS, ["order_id", PURCHASED, DELIVERED, PROMISED])
    return orders.withColumn(DELAY, delay_days()).withColumn("is_delayed", is_late())


def order_facts(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build one row per order item, with all order and item columns and the delivery metrics.

    An order without items yields one row. Joining customers adds columns, never rows. If ``buckets`` is set, the
    output is unpacked and split into that many partitions by ``order_id``; use it for tables without hot keys.
    """
    require_columns(
        orders, ORDERS, ["order_id", PURCHASED, APPROVED, DELIVERED, PROMISED]
    )
    require_columns(items, ITEMS, ["order_id", "seller_id"])
    if customers is not None:
        require_columns(orders, ORDERS, ["customer_id"])
        orders = _with_attributes(
            orders,
            require_columns(customers, CUSTOMERS, ["customer_id"]),
            "customer_id",
        )
    orders, items = _disambiguate_columns(orders, items, "order_id")
    if buckets:
        orders = repartition_by_id(orders, "order_id", buckets)
    return (
        fan_out_join(orders, [items], "order_id", buckets=buckets)
        .select(
            *_combined_columns(orders, items),
            days_between(PURCHASED, APPROVED).alias("order_approval_delay"),
            days_between(PURCHASED, DELIVERED).alias("delivery_days"),
            days_between(PURCHASED, PROMISED).alias("estimated_delivery_days"),
            delay_days().alias(DELAY),
        )
        .withColumns(
            {
                "is_delayed": is_late(),
                "is_early": F.expr(f"coalesce({DELAY} < 0, false)"),
            }
        )
    )


def build_order_products(
    items: DataFrame, products: DataFrame, sampled_from: DataFrame | None = None
) -> DataFrame:
    """Add product attributes to each item, null for unmatched products. See ``lookup_join`` for ``sampled_from``."""
    require_columns(items, ITEMS, ["order_id", "product_id"])
    return _with_attributes(
        items,
        require_columns(products, PRODUCTS, ["product_id"]),
        "product_id",
        sampled_from,
    )


def with_reviews_and_payments(
    facts: DataFrame,
    reviews: DataFrame,
    payments: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Build the detail rows by joining each fact row to every review and payment of its order.

    Two items, two reviews and two payments yield eight rows. The standard delay and seller metrics are defined
    at this grain, so they count a payment once per item and review. See ``fan_out_join`` for ``buckets``.
    """
    return fan_out_join(
        facts,
        _select_scores_and_payments(reviews, payments),
        "order_id",
        unique_parents=False,
        buckets=buckets,
    )


def has_item_skew(items: DataFrame) -> bool:
    """Return whether any order has too many items for a single task."""
    return (
        HotKeys.of(
            require_columns(items, ITEMS, ["order_id", "seller_id"]), ["order_id"]
        )
        is not None
    )


def has_detail_skew(facts: DataFrame, reviews: DataFrame, payments: DataFrame) -> bool:
    """Return whether any order would produce too many detail rows for a single task."""
    return any(
        HotKeys.of_product(
            [facts, *_select_scores_and_payments(reviews, payments)], "order_id"
        )
    )


def build_shipments(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per order and seller, with the columns of ``orders``. Items with no matching order are dropped."""
    order_sellers = items.select("order_id", "seller_id").dropna()
    # Join first so that deduplication can reuse the join's partitioning by order_id.
    return lookup_join(order_sellers, orders, "order_id", "inner").distinct()


def check_order_facts(facts: DataFrame) -> DataFrame:
    """Return a one-row summary: table size, multi-seller orders, late percentage and deliveries before purchase."""
    per_order = facts.groupBy("order_id").agg(
        *_order_check_aggregates(),
        *(F.max(name).alias(name) for name in ("is_delayed", "delivery_days")),
    )
    return _summarise_order_checks(per_order)


def check_order_products(order_products: DataFrame) -> DataFrame:
    """Return a one-row summary with the row count and the distinct order and product counts."""
    return order_products.agg(
        F.count("*").alias("number_of_rows"),
        F.count_distinct("order_id").alias("unique_order_ids"),
        F.count_distinct("product_id").alias("unique_product_ids"),
    )


def order_products_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order items and join their product attributes."""
    return build_order_products(*read_tables(spark, folder, ITEMS, PRODUCTS))


def order_facts_reviews_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Build the detail rows for the delay and seller metrics: one per order, item, review and payment."""
    orders, items, reviews, payments = read_tables(
        spark, folder, ORDERS, ITEMS, REVIEWS, PAYMENTS
    )
    item_columns = ["order_id", "order_item_id", "product_id", "seller_id", "price"]
    children = [
        reviews.select("order_id", "review_score"),
        payments.select("order_id", "payment_value"),
        items.select(*item_columns),
    ]
    detail = fan_out_join(
        with_delay(orders).select("order_id", DELAY, "is_delayed"), children, "order_id"
    )
    return detail.select(
        *item_columns, DELAY, "is_delayed", "review_score", "payment_value"
    )


def order_facts_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ``check_order_facts`` metrics from the source tables, without building the fact table."""
    orders, items = read_tables(spark, folder, ORDERS, ITEMS)
    delivery_metrics = with_delay(orders).select(
        "order_id",
        "is_delayed",
        days_between(PURCHASED, DELIVERED).alias("delivery_days"),
    )
    item_stats = items.groupBy("order_id").agg(*_order_check_aggregates())
    return _summarise_order_checks(
        delivery_metrics.join(item_stats, "order_id", "left").fillna(1, ["rows"])
    )


def order_products_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, orders and products after the product join. More rows than items indicates duplicate products."""
    return check_order_products(order_products_table(spark, folder))


def _select_scores_and_payments(
    reviews: DataFrame, payments: DataFrame
) -> list[DataFrame]:
    return [
        require_columns(reviews, REVIEWS, ["order_id", "review_score"]).select(
            "order_id", "review_score"
        ),
        require_columns(payments, PAYMENTS, ["order_id", "payment_value"]).select(
            "order_id", "payment_value"
        ),
    ]


def _order_check_aggregates() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        (F.min("seller_id") != F.max("seller_id")).alias("is_shared"),
    ]


def _summarise_order_checks(per_order: DataFrame) -> DataFrame:
    late_row_count = F.expr("sum(IF(is_delayed, rows, 0))")
    return per_order.agg(
        total("rows").alias("number_of_rows"),
        F.count("*").alias("unique_orders"),
        F.count_if("is_shared").alias("multiseller_orders"),
        F.bround(percent(late_row_count, F.sum("rows")), 2).alias(
            "delayed_orders_percentage"
        ),
        total(F.expr("IF(delivery_days < 0, rows, 0)")).alias("negative_delivery_rows"),
    )


def _with_attributes(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    df, dimension = _disambiguate_columns(df, dimension, join_key)
    return lookup_join(df, dimension, join_key, sampled_from=sampled_from).select(
        *_combined_columns(df, dimension)
    )


def _disambiguate_columns(
    left: DataFrame, right: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Suffix overlapping non-key columns with ``_x`` and ``_y``, since exports may contain extra columns."""
    overlapping = (set(left.columns) & set(right.columns)) - {join_key}
    return (
        left.withColumnsRenamed({name: f"{name}_x" for name in overlapping}),
        right.withColumnsRenamed({name: f"{name}_y" for name in overlapping}),
    )


def _combined_columns(left: DataFrame, right: DataFrame) -> list[Column]:
    return [named(name) for name in dict.fromkeys(left.columns + right.columns)]
