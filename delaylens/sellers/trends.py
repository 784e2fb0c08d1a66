"""Distribution of late deliveries across sellers and over time. An order counts once for each of its sellers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.functions.measures import percent, wilson_lower_bound
from delaylens.functions.times import period_start
from delaylens.operators.frames import block_filter_pushdown
from delaylens.operators.ranking import with_running_totals, top_n
from delaylens.orders.facts import build_shipments, with_delay
from delaylens.sellers.performance import with_risk_level
from delaylens.sources.schemas import ITEMS, ORDERS, PURCHASED
from delaylens.sources.tables import read_tables


def late_delivery_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sellers by descending late order count, with the cumulative share of all late orders."""
    sellers = _count_orders_by_period(spark, folder).withColumn("sellers", F.lit(1))
    running_totals = with_running_totals(
        sellers,
        [F.desc("late_orders"), F.asc("seller_id")],
        ["sellers", "orders", "late_orders"],
    )
    return running_totals.selectExpr(
        "seller_id",
        "orders",
        "late_orders",
        "running_sellers AS ordinal",
        "running_sellers / overall_sellers AS seller_share",
        "try_divide(running_late_orders, overall_late_orders) AS cumulative_late_share",
        "running_orders / overall_orders AS cumulative_order_share",
    )


def consistently_late_sellers(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` sellers by the lower bound of the 95% Wilson score interval of their late rate.

    Ranking by the lower bound keeps a seller with a single late order from topping the list.
    """
    sellers = (
        _count_orders_by_period(spark, folder)
        .filter("late_orders > 0")
        .withColumn("late_pct", percent("late_orders", "orders"))
        .withColumn(
            "late_pct_at_least", wilson_lower_bound("late_orders", "orders") * 100
        )
    )
    top_sellers = top_n(
        sellers, [F.desc("late_pct_at_least"), F.asc("seller_id")], count
    )
    return top_sellers.select("ordinal", *sellers.columns)


def seller_rolling_late_rate(
    spark: SparkSession, folder: str, days: int = 90
) -> DataFrame:
    """Compute each seller's late rate and risk level over the trailing ``days``, for every day with an order."""
    daily_counts = _count_orders_by_period(
        spark, folder, purchase_date=F.col(PURCHASED).cast("date")
    )
    # Orders are pre-aggregated by day, so even the largest seller's window partition has at most one row per day.
    rolling_window = (
        Window.partitionBy("seller_id").orderBy("day").rangeBetween(1 - days, 0)
    )
    order_count = F.sum("orders").over(rolling_window)
    late_count = F.sum("late_orders").over(rolling_window)
    rolling_counts = daily_counts.withColumn(
        "day", F.unix_date("purchase_date")
    ).select(
        "seller_id",
        "purchase_date",
        order_count.alias(f"orders_{days}d"),
        late_count.alias(f"late_orders_{days}d"),
    )
    return with_risk_level(
        rolling_counts.withColumn(
            "late_pct", percent(f"late_orders_{days}d", f"orders_{days}d")
        ),
        "late_pct",
    )


def seller_risk_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count sellers by risk level transition between consecutive quarters."""
    quarterly_counts = _count_orders_by_period(
        spark, folder, quarter_start=period_start(PURCHASED, "quarter")
    )
    seller_window = Window.partitionBy("seller_id").orderBy("quarter_start")
    is_consecutive = F.lag("quarter_start").over(seller_window) == F.add_months(
        "quarter_start", -3
    )
    transitions = with_risk_level(
        quarterly_counts.withColumn("late_pct", percent("late_orders", "orders")),
        "late_pct",
    ).select(
        "quarter_start",
        F.when(is_consecutive, F.lag("seller_risk").over(seller_window)).alias(
            "from_risk"
        ),
        F.col("seller_risk").alias("to_risk"),
    )
    return (
        transitions.dropna()
        .groupBy(*transitions.columns)
        .agg(F.count("*").alias("sellers"))
    )


def _count_orders_by_period(
    spark: SparkSession, folder: str, **periods: Column
) -> DataFrame:
    """Count orders and late orders per seller and period, excluding orders with a null period."""
    orders, items = read_tables(spark, folder, ORDERS, ITEMS)
    order_outcomes = (
        with_delay(orders)
        .withColumns(periods)
        .select("order_id", "is_delayed", *periods)
    )
    return (
        build_shipments(items, block_filter_pushdown(order_outcomes).dropna())
        .groupBy("seller_id", *periods)
        .agg(
            F.count("*").alias("orders"), F.count_if("is_delayed").alias("late_orders")
        )
    )
