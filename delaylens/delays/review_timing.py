"""Where the parcel was when its buyer answered the survey.

A survey may go out before a late parcel has come. Such an answer rates the wait and not the goods, and the remedy
differs: hold the survey back, rather than only deliver sooner.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.measures import percent, ratio_of_sums, sum_columns
from delaylens.operators.joins import lookup_join
from delaylens.orders.facts import with_delay
from delaylens.sources.schemas import DELIVERED, ORDERS, REVIEWS
from delaylens.sources.tables import read_tables, require_columns

_REVIEW_ANSWERED_AT = "review_answer_timestamp"


def reviews_before_delivery(
    spark: SparkSession, folder: str, bad_up_to: int = 2
) -> DataFrame:
    """Compare review scores submitted before and after delivery, for late and other orders.

    ``answered`` is "unknown" if either timestamp is null, and equal timestamps count as after delivery. All
    scored reviews with a matching order are counted, including duplicates.
    """
    orders, reviews = read_tables(spark, folder, ORDERS, REVIEWS)
    required_columns = ["order_id", "review_score", _REVIEW_ANSWERED_AT]
    review_stats = (
        require_columns(reviews, REVIEWS, required_columns)
        .filter("review_score IS NOT NULL")
        .groupBy("order_id", _REVIEW_ANSWERED_AT)
        .agg(
            F.count("*").alias("reviews"),
            F.sum("review_score").alias("score_sum"),
            F.count_if(F.col("review_score") <= bad_up_to).alias("bad_reviews"),
        )
    )
    deliveries = with_delay(orders).select("order_id", "is_delayed", DELIVERED)
    is_before_delivery = F.col(_REVIEW_ANSWERED_AT) < F.col(DELIVERED)
    review_timing = (
        F.when(is_before_delivery, "before delivery")
        .when(~is_before_delivery, "after delivery")
        .otherwise("unknown")
    )
    return (
        lookup_join(review_stats, deliveries, "order_id", "inner", sampled_from=reviews)
        .groupBy("is_delayed", review_timing.alias("answered"))
        .agg(
            *sum_columns("reviews", "bad_reviews"),
            ratio_of_sums("score_sum", "reviews").alias("avg_review_score")
        )
        .withColumn("bad_review_pct", percent("bad_reviews", "reviews"))
    )
