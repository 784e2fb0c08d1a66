"""Daily backlog of open orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.functions.measures import sum_columns
from delaylens.operators.frames import block_filter_pushdown
from delaylens.sources.schemas import DELIVERED, ORDERS, PROMISED, PURCHASED
from delaylens.sources.tables import read_tables

# Orders with these statuses will never be delivered.
_UNFULFILLED_STATUSES = ("canceled", "unavailable")


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily counts of open and overdue orders, and the mean age of open orders.

    To avoid exploding each order into one row per open day, each order emits deltas on at most three days. The
    daily counts are running sums of those deltas.
    """
    (orders,) = read_tables(spark, folder, ORDERS)
    fulfillable_orders = orders.filter(
        F.col("order_status").isNull()
        | ~F.col("order_status").isin(*_UNFULFILLED_STATUSES)
    )
    order_days = fulfillable_orders.selectExpr(
        f"unix_date(date({PURCHASED})) AS bought",
        f"unix_date(date({DELIVERED})) AS arrived",
        f"unix_date(date({PROMISED})) AS promised",
    )
    order_intervals = (
        block_filter_pushdown(order_days)
        .filter("bought <= coalesce(arrived, bought)")
        .withColumn("overdue_from", F.expr("greatest(bought, promised + 1)"))
        .withColumn(
            "overdue",
            F.expr(
                "int(promised IS NOT NULL AND coalesce(overdue_from < arrived, true))"
            ),
        )
    )
    deltas = order_intervals.selectExpr(
        """stack(3, bought,       1, 0, 0,        bought,
                    overdue_from, 0, 0, overdue,  0,
                    arrived,      0, 1, -overdue, -bought) AS (day, placed, delivered, overdue, purchase_days)"""
    )
    daily_deltas = (
        deltas.dropna()
        .groupBy("day")
        .agg(*sum_columns("placed", "delivered", "overdue", "purchase_days"))
    )

    # Unpartitioned windows are safe here: the input has at most one row per calendar day.
    running_window = Window.orderBy("day")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_purchase_day = F.max(F.when(F.col("placed") > 0, F.col("day"))).over(
        unbounded_window
    )
    running_totals = daily_deltas.select(
        F.col("day").alias("since"),
        F.least(F.lead("day").over(running_window) - 1, last_purchase_day).alias(
            "through"
        ),
        "placed",
        "delivered",
        F.sum(F.col("placed") - F.col("delivered"))
        .over(running_window)
        .alias("open_orders"),
        F.sum("overdue").over(running_window).alias("overdue_orders"),
        F.sum("purchase_days").over(running_window).alias("purchase_days"),
    )
    daily_backlog = running_totals.filter("since <= through").withColumn(
        "day", F.explode(F.sequence("since", "through"))
    )
    return daily_backlog.selectExpr(
        "date_from_unix_date(day) AS day",
        "IF(day = since, placed, 0) AS placed",
        "IF(day = since, delivered, 0) AS delivered",
        "open_orders",
        "overdue_orders",
        "try_divide(day * open_orders - purchase_days, open_orders) AS avg_age_days",
    )
