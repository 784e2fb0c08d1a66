"""Order-level audits that flag records to correct in the source system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.measures import to_cents
from delaylens.functions.times import days_between, seconds_between
from delaylens.operators.frames import with_scalars
from delaylens.operators.joins import lookup_join
from delaylens.orders.tallies import summarise_orders
from delaylens.sources.schemas import (
    APPROVED,
    DELIVERED,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PROMISED,
    PURCHASED,
    SHIPPED,
)
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import read_tables

# Maps each anomaly to its timestamp columns: (expected later, expected earlier).
ANOMALIES = {
    "approved_before_purchase": (APPROVED, PURCHASED),
    "delivered_before_purchase": (DELIVERED, PURCHASED),
    "delivered_before_carrier": (DELIVERED, SHIPPED),
}


def order_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with out-of-sequence timestamps, one row per anomaly, with the gap in seconds."""
    (orders,) = read_tables(spark, folder, ORDERS)
    gaps = orders.select(
        "order_id",
        *(seconds_between(*ts_cols).alias(name) for name, ts_cols in ANOMALIES.items())
    )
    return gaps.unpivot("order_id", list(ANOMALIES), "anomaly", "seconds_early").filter(
        "seconds_early > 0"
    )


def overdue_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return undelivered orders past their promised date, which the standard metrics count as on time.

    The latest purchase timestamp in the table is used as the as-of time.
    """
    orders, items, payments = read_tables(spark, folder, ORDERS, ITEMS, PAYMENTS)
    undelivered = with_scalars(
        orders.filter(F.col(DELIVERED).isNull()),
        orders.agg(F.max(PURCHASED).alias("now")),
    )
    open_orders = undelivered.select(
        "order_id", "order_status", days_between(PROMISED, "now").alias("days_overdue")
    )
    # Materialize so Spark knows this result is small and can filter items and payments without shuffling them.
    overdue = materialize(open_orders.filter("days_overdue >= 1"))

    def filter_overdue(df: DataFrame, column: str) -> DataFrame:
        return lookup_join(
            df.select("order_id", column),
            overdue.select("order_id"),
            "order_id",
            "semi",
        )

    sellers = (
        filter_overdue(items, "seller_id")
        .groupBy("order_id")
        .agg(F.count_distinct("seller_id").alias("sellers"))
    )
    paid = (
        filter_overdue(payments, "payment_value")
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
    )
    return (
        overdue.join(sellers, "order_id", "left")
        .join(paid, "order_id", "left")
        .fillna(0, ["sellers", "paid"])
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose payment total does not match their item price and freight total, compared in cents."""
    orders, items, payments = read_tables(spark, folder, ORDERS, ITEMS, PAYMENTS)
    totals_in_cents = summarise_orders(
        orders.select("order_id"), items=items, payments=payments
    ).select(
        "order_id",
        to_cents("item_sum").alias("due"),
        to_cents("payment_sum").alias("paid"),
    )
    return totals_in_cents.selectExpr(
        "order_id",
        "due / 100 AS item_total",
        "paid / 100 AS payment_total",
        "(paid - due) / 100 AS difference",
        """CASE
            WHEN due IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_payment'
            WHEN paid > due THEN 'overpaid'
            WHEN paid < due THEN 'underpaid'
        END AS finding""",
    ).filter("finding IS NOT NULL")
