"""The effect of late delivery on the odds of a bad review, controlling for order size."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.measures import total
from delaylens.operators.frames import create_literal_table
from delaylens.orders.facts import DELAY, with_delay
from delaylens.orders.tallies import summarise_orders
from delaylens.sources.schemas import BAD_SCORE, ITEMS, ORDERS, REVIEWS
from delaylens.sources.scratch import materialize
from delaylens.sources.tables import read_tables

FEATURE_EXPRESSIONS = {
    "is_late": f"double({DELAY} > 0)",
    "days_late": f"double(least(greatest({DELAY}, 0), 30))",
    "log_items": "ln(1 + item_rows)",
}


def low_review_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coefficients of a logistic regression of "has a bad review" on lateness and order size.

    The fit minimises the summed log loss plus an L2 penalty of half the squared coefficients, excluding the intercept.
    The result is empty unless the reviewed orders include both classes.
    """
    train_df = materialize(
        _build_weighted_training_data(
            *read_tables(spark, folder, ORDERS, ITEMS, REVIEWS)
        )
    )
    order_count, bad_order_count = train_df.agg(
        total("orders"), total(F.expr("orders * label"))
    ).first()
    coefficients = {}
    if 0 < bad_order_count < order_count:
        # Spark averages the loss, so the penalty is divided by the number of orders as well.
        regression = LogisticRegression(
            weightCol="orders",
            regParam=1 / order_count,
            standardization=False,
            tol=1e-9,
            maxIter=500,
        )
        model = regression.fit(
            train_df.withColumn(
                "features", array_to_vector(F.array(*FEATURE_EXPRESSIONS))
            )
        )
        coefficients = {
            "intercept": model.intercept,
            **dict(zip(FEATURE_EXPRESSIONS, model.coefficients.toArray().tolist())),
        }
    rows = (
        (term, coefficient, order_count) for term, coefficient in coefficients.items()
    )
    return create_literal_table(
        spark, rows, "term string, coefficient double, orders bigint"
    )


def _build_weighted_training_data(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count orders per label and feature combination. Low cardinality keeps the many training iterations cheap."""
    flagged_reviews = reviews.withColumn(
        "review_score", (F.col("review_score") <= BAD_SCORE).cast("int")
    )
    return (
        summarise_orders(
            with_delay(orders).select("order_id", DELAY),
            items=items,
            reviews=flagged_reviews,
        )
        .dropna(subset=[DELAY, "score_sum"])
        .groupBy(
            F.expr("double(score_sum > 0) AS label"),
            *(F.expr(f"{sql} AS {term}") for term, sql in FEATURE_EXPRESSIONS.items()),
        )
        .agg(F.count("*").alias("orders"))
    )
