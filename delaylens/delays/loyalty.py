"""Impact of a late first order on repeat purchases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.functions.measures import percent
from delaylens.functions.times import SECONDS_PER_DAY, seconds_between
from delaylens.operators.frames import block_filter_pushdown, with_scalars
from delaylens.operators.joins import lookup_join
from delaylens.orders.facts import DELAY, with_delay
from delaylens.sources.schemas import CUSTOMERS, ORDERS, PURCHASED
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import read_tables


def repeat_purchase_after_delay(
    spark: SparkSession, folder: str, days: int = 180
) -> DataFrame:
    """Compute the repeat purchase rate within ``days``, by delivery outcome of the first order.

    Customers whose first purchase is too recent for a full observation period are excluded.
    """
    horizon_seconds = days * SECONDS_PER_DAY
    first_orders = materialize(
        _get_first_orders(
            _build_customer_purchases(*read_tables(spark, folder, ORDERS, CUSTOMERS)),
            horizon_seconds,
        )
    )
    outcome_sql = f"CASE WHEN {DELAY} > 0 THEN 'late' WHEN {DELAY} <= 0 THEN 'on_time' ELSE 'unknown' END"
    return (
        with_scalars(
            first_orders, first_orders.agg(F.max("last_purchase").alias("now"))
        )
        .filter(F.col("now") - F.col("first_purchase") >= horizon_seconds)
        .groupBy(F.expr(outcome_sql).alias("first_outcome"))
        .agg(
            F.count("*").alias("persons"), F.count_if("has_returned").alias("returned")
        )
        .withColumn("return_pct", percent("returned", "persons"))
    )


def _build_customer_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    epoch_seconds = seconds_between(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'", PURCHASED
    ).alias("second")
    purchases = block_filter_pushdown(
        with_delay(orders).select("customer_id", epoch_seconds, "order_id", DELAY)
    )
    customer_ids = customers.select("customer_id", "customer_unique_id").dropna()
    return lookup_join(
        purchases.filter("second IS NOT NULL"),
        customer_ids,
        "customer_id",
        "inner",
        sampled_from=orders,
    )


def _get_first_orders(purchases: DataFrame, horizon_seconds: int) -> DataFrame:
    """Return each customer's first order with a repeat purchase flag, without sorting their full order history.

    Purchases are bucketed into periods of ``horizon_seconds``. A repeat purchase is either later in the first period
    or the earliest of the next period if within the horizon, so only each period's min and max times are needed.
    """
    periods = purchases.groupBy(
        "customer_unique_id", F.floor(F.col("second") / horizon_seconds).alias("period")
    ).agg(
        F.min(F.struct("second", "order_id", DELAY))[DELAY].alias(DELAY),
        F.min("second").alias("opening"),
        F.max("second").alias("closing"),
    )
    customer_window = Window.partitionBy("customer_unique_id").orderBy("period")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_purchase = F.col("opening")
    return (
        periods.select(
            DELAY,
            first_purchase.alias("first_purchase"),
            F.max("closing").over(unbounded_window).alias("last_purchase"),
            (
                (F.col("closing") > first_purchase)
                | (
                    F.lead(first_purchase).over(customer_window) - first_purchase
                    <= horizon_seconds
                )
            ).alias("has_returned"),
            F.row_number().over(customer_window).alias("turn"),
        )
        .filter("turn = 1")
        .drop("turn")
    )
