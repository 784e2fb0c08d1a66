"""Per-seller delay, revenue and review metrics, and risk level classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.bands import RISK_LEVELS
from delaylens.functions.measures import (
    percent,
    ratio_of_sums,
    total,
    weighted_mean,
    weighted_stddev,
)
from delaylens.operators.frames import pad_label_combinations
from delaylens.operators.quantiles import histogram_quantiles
from delaylens.orders.facts import DELAY
from delaylens.orders.tallies import build_delay_histogram, read_seller_item_totals

LATE_PCT = "percentage_late_deliveries"
HIGH_RISK = RISK_LEVELS.labels[-1]

SELLER_COLUMNS = (
    "seller_id",
    "total_orders",
    "avg_delay_days",
    "median_delay_days",
    "delay_std",
    "p90_delay",
    LATE_PCT,
    "on_time_delivery_rate",
    "total_revenue",
    "average_revenue_per_order",
    "average_review_score",
    "seller_risk",
)


def late_row_count() -> Column:
    """Count the late detail rows represented by a group of pre-aggregated rows."""
    return F.expr(f"sum(IF({DELAY} > 0, joined_rows, 0))")


def with_risk_level(sellers: DataFrame, late_pct_column: str = LATE_PCT) -> DataFrame:
    return sellers.withColumn("seller_risk", RISK_LEVELS.label(F.col(late_pct_column)))


def seller_performance(histogram: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Build the seller table from a per-seller delay histogram. ``extra_aggs`` adds aggregates over the histogram."""
    sellers = histogram_quantiles(
        histogram,
        "seller_id",
        DELAY,
        "joined_rows",
        {"median_delay_days": 0.5, "p90_delay": 0.9},
        F.sum("orders").alias("total_orders"),
        weighted_mean(DELAY, "joined_rows").alias("avg_delay_days"),
        weighted_stddev(DELAY, "joined_rows").alias("delay_std"),
        *_seller_aggregates(),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return (
        with_risk_level(sellers)
        .withColumn("on_time_delivery_rate", 100 - F.col(LATE_PCT))
        .select(*SELLER_COLUMNS, *extra_aggs)
    )


def compute_seller_scores(totals: DataFrame) -> DataFrame:
    """Build the seller table without its delay statistics, which saves a shuffle."""
    order_count = F.count_distinct("order_id").alias("total_orders")
    return with_risk_level(
        totals.groupBy("seller_id").agg(order_count, *_seller_aggregates())
    )


def read_seller_scores(spark: SparkSession, folder: str) -> DataFrame:
    return compute_seller_scores(read_seller_item_totals(spark, folder))


def summarise_risk_levels(sellers: DataFrame) -> DataFrame:
    """Average seller metrics by risk level and normalise each mean by its maximum. Empty levels are included."""
    level_summary = (
        pad_label_combinations(sellers, seller_risk=RISK_LEVELS.labels)
        .groupBy("seller_risk")
        .agg(
            F.avg("total_revenue").alias("avg_revenue"),
            F.avg("average_review_score").alias("avg_review"),
            F.avg(LATE_PCT).alias("avg_delay"),
            F.count("seller_id").alias("seller_count"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per risk level.
    return level_summary.selectExpr(
        "*",
        "try_divide(avg_revenue, max(avg_revenue) OVER ()) AS revenue_norm",
        "try_divide(avg_review, max(avg_review) OVER ()) AS review_score_norm",
        "try_divide(avg_delay, max(avg_delay) OVER ()) AS delay_rate_norm",
    )


def check_sellers(sellers: DataFrame) -> DataFrame:
    """Return one row with the seller count and the percentage of high-risk sellers."""
    return sellers.agg(
        F.count("*").alias("total_sellers"),
        percent(F.count_if(F.col("seller_risk") == HIGH_RISK), F.count("*")).alias(
            "high_risk_seller_percentage"
        ),
    )


def seller_performance_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's delay, revenue and review metrics and risk level, without building the detail rows."""
    return seller_performance(
        build_delay_histogram(read_seller_item_totals(spark, folder), "seller_id")
    )


def seller_risk_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Compare low-, medium- and high-risk sellers by revenue, review score and late delivery rate."""
    return summarise_risk_levels(read_seller_scores(spark, folder))


def seller_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seller count and the percentage of high-risk sellers."""
    return check_sellers(read_seller_scores(spark, folder))


def seller_late_threshold(
    spark: SparkSession, folder: str, thresholds: Sequence[int] = (10, 20, 30)
) -> DataFrame:
    """Return the count and total revenue of sellers whose late percentage exceeds each threshold."""

    def aggregate_above(threshold: int) -> Column:
        is_above = F.col(LATE_PCT) > threshold
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count("*").alias("total_sellers"),
            F.count_if(is_above).alias("sellers_above"),
            total(F.when(is_above, F.col("total_revenue"))).alias("revenue_above"),
        )

    threshold_stats = read_seller_scores(spark, folder).agg(
        F.array(*map(aggregate_above, thresholds)).alias("lines")
    )
    return threshold_stats.select(F.inline("lines"))


def approx_seller_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each seller's median and 90th-percentile delay, using memory independent of the seller's row count.

    The sketch is a histogram with one bin per day of delay. Delays are whole days, so it is lossless.
    """
    histogram = build_delay_histogram(
        read_seller_item_totals(spark, folder).filter(F.col(DELAY).isNotNull()),
        "seller_id",
    )
    quantiles = {"approx_median": 0.5, "approx_p90": 0.9}
    row_count = F.sum("joined_rows").alias("delay_rows")
    return histogram_quantiles(
        histogram, "seller_id", DELAY, "joined_rows", quantiles, row_count
    )


def _seller_aggregates() -> list[Column]:
    return [
        percent(late_row_count(), F.sum("joined_rows")).alias(LATE_PCT),
        total("payment_sum").alias("total_revenue"),
        ratio_of_sums("payment_sum", "payment_count").alias(
            "average_revenue_per_order"
        ),
        ratio_of_sums("score_sum", "score_count").alias("average_review_score"),
    ]
