"""Impact of delivery delays on review scores and revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.bands import DELAY_BUCKETS, Bins
from delaylens.functions.measures import to_cents, ratio_of_sums, total
from delaylens.operators.frames import pad_label_combinations
from delaylens.orders.facts import DELAY, is_late, with_delay
from delaylens.orders.tallies import build_order_histogram, summarise_orders
from delaylens.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS
from delaylens.sources.tables import read_raw_tables, read_tables


def mean_order_review_score() -> Column:
    """Compute an order's mean review score from its summary columns."""
    return F.try_divide("score_sum", "score_count")


def late_vs_on_time_aggregates() -> list[Column]:
    """Return aggregates comparing late and other orders. Requires ``is_delayed`` and ``review`` columns."""
    return [
        F.count("*").alias("orders"),
        F.count_if("is_delayed").alias("late_orders"),
        F.expr("avg(review) FILTER (WHERE is_delayed) AS avg_review_late"),
        F.expr("avg(review) FILTER (WHERE NOT is_delayed) AS avg_review_other"),
    ]


def impact_by_status(histogram: DataFrame) -> DataFrame:
    """Aggregate a delay histogram into review, revenue and order metrics for late versus other deliveries."""
    return histogram.groupBy(is_late().alias("is_delayed")).agg(*_impact_measures())


def impact_by_bucket(histogram: DataFrame, buckets: Bins = DELAY_BUCKETS) -> DataFrame:
    """Aggregate impact metrics by delay bucket, including empty buckets. Out-of-range delays are excluded."""
    impact = (
        _assign_delay_buckets(histogram, buckets)
        .groupBy("delay_bucket")
        .agg(*_impact_measures())
    )
    bucket_order = buckets.position(F.col("delay_bucket")).alias("bucket_order")
    return impact.select("delay_bucket", bucket_order, *impact.columns[1:])


def read_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return build_order_histogram(
        *read_tables(spark, folder, ORDERS, ITEMS, REVIEWS, PAYMENTS)
    )


def delay_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare review scores, revenue and order counts of late and other deliveries without building detail rows."""
    return impact_by_status(read_delay_histogram(spark, folder))


def delay_bucket_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review scores, revenue and order counts by delay bucket."""
    return impact_by_bucket(read_delay_histogram(spark, folder))


def delay_impact_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delay impact counting each order, review and payment once, unlike the standard reports."""
    orders, payments = read_tables(spark, folder, ORDERS, PAYMENTS)
    # Read raw reviews so that rows differing only in an unparseable timestamp are not treated as duplicates.
    reviews = read_raw_tables(spark, folder, REVIEWS)[REVIEWS]
    delays = with_delay(orders).select("order_id", DELAY)
    summaries = summarise_orders(
        delays, reviews=reviews.distinct(), payments=payments.distinct()
    )
    return (
        _assign_delay_buckets(
            summaries.withColumn("review", mean_order_review_score()), DELAY_BUCKETS
        )
        .groupBy("delay_bucket")
        .agg(
            F.count("order_id").alias("orders"),
            F.avg("review").alias("avg_review_score"),
            F.try_divide(F.stddev_samp("review"), F.sqrt(F.count("review"))).alias(
                "review_std_error"
            ),
            F.avg("payment_sum").alias("avg_revenue"),
            total("payment_sum").alias("total_revenue"),
        )
    )


def delay_review_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation and least-squares fit of order review score and revenue against days late."""
    orders, reviews, payments = read_tables(spark, folder, ORDERS, REVIEWS, PAYMENTS)
    summaries = summarise_orders(
        with_delay(orders).select("order_id", DELAY), reviews=reviews, payments=payments
    )
    observations = (
        summaries.filter(F.col(DELAY).isNotNull())
        .select(
            F.greatest(DELAY, F.lit(0)).alias("x"),
            mean_order_review_score().alias("review"),
            (to_cents("payment_sum") / 100).alias("revenue"),
        )
        .unpivot("x", ["review", "revenue"], "outcome", "y")
        .dropna()
    )
    by_outcome = pad_label_combinations(
        observations, outcome=["review", "revenue"]
    ).groupBy("outcome")
    moments = by_outcome.agg(
        F.count("y").alias("orders"),
        F.covar_pop("x", "y").alias("covariance"),
        *(F.avg(axis).alias(f"{axis}_mean") for axis in "xy"),
        # Use null for a constant column, whose computed variance may be nonzero due to floating-point error.
        *(
            F.when(F.min(axis) < F.max(axis), F.var_pop(axis)).alias(f"{axis}_variance")
            for axis in "xy"
        ),
    )
    return moments.selectExpr(
        "outcome",
        "orders",
        "try_divide(covariance, sqrt(x_variance * y_variance)) AS correlation",
        "try_divide(covariance, x_variance) AS slope",
        "y_mean - x_mean * try_divide(covariance, x_variance) AS intercept",
    )


def _assign_delay_buckets(df: DataFrame, buckets: Bins) -> DataFrame:
    bucketed = df.withColumn("delay_bucket", buckets.label(F.col(DELAY))).filter(
        "delay_bucket IS NOT NULL"
    )
    return pad_label_combinations(bucketed, delay_bucket=buckets.labels)


def _impact_measures() -> list[Column]:
    return [
        ratio_of_sums("score_sum", "score_count").alias("avg_review_score"),
        ratio_of_sums("payment_sum", "payment_count").alias("avg_revenue"),
        total("payment_sum").alias("total_revenue"),
        total("orders").alias("total_order"),
    ]
