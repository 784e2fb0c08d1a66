"""Models that predict an order's delivery time and late-delivery probability at purchase time."""

import json
import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.models.purchases import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    build_purchase_features,
)
from delaylens.operators.frames import pad_label_combinations, with_scalars
from delaylens.operators.joins import lookup_join
from delaylens.orders.facts import DELAY
from delaylens.session import parallel_map
from delaylens.sources import files
from delaylens.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASED,
    SELLERS,
)
from delaylens.sources.scratch import materialize, scratch_path
from delaylens.sources.tables import read_stored, read_tables, write_tables

log = logging.getLogger(__name__)

CUTOFF = "2023-07-01"

# Delivery times have a long tail. On a log scale their mean is close to their median.
_LOG_DAYS_SQL = "ln(1 + greatest(delivery_days, 0))"
# Target encoding smoothing: each category is treated as having this many extra orders at the global mean.
_PRIOR_ORDERS = 5
_RIDGE_PENALTY = 1e-3
# Exponentiating anything much larger overflows a double.
_MAX_LOG_DAYS = 700


def train(
    train_df: DataFrame, label: Column, estimator: Estimator, model_folder: str
) -> None:
    """Fit a model on the output of ``build_purchase_features`` and save it, overwriting any existing model.

    The model consists of target encodings for seller, route and week, each stored as a table of any size,
    and a regression on those encodings and the numeric features.
    """
    df = with_scalars(train_df, train_df.selectExpr(f"avg({_LOG_DAYS_SQL}) AS usual"))
    df = df.withColumn("slowness", F.expr(f"{_LOG_DAYS_SQL} - usual"))
    encodings = {
        feature: df.groupBy(feature).agg(
            F.sum("slowness").alias(f"{feature}_sum"),
            F.count("*").alias(f"{feature}_orders"),
        )
        for feature in CATEGORICAL_FEATURES
    }
    encodings = write_tables(train_df.sparkSession, encodings, model_folder)
    # Use leave-one-out encoding to avoid target leakage: at scoring time an order is not part of its own encodings.
    features = _feature_array("({0}_sum - slowness) / ({0}_orders - 1 + {1})")
    examples = _with_target_encodings(df, encodings).select(
        label.cast("double").alias("label"), features.alias("inputs")
    )
    # Two placeholder rows with near-zero weight keep the fit defined when there are no orders or only one label.
    examples = materialize(pad_label_combinations(examples, label=[0.0, 1.0])).select(
        "label",
        F.expr("IF(inputs IS NULL, 1e-9D, 1D)").alias("weight"),
        array_to_vector(
            F.coalesce(
                "inputs", F.lit([0.0] * len([*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]))
            )
        ).alias("features"),
    )
    estimator.setWeightCol("weight").fit(examples).write().overwrite().save(
        files.join_path(model_folder, "regression")
    )


def score_lateness(purchases: DataFrame, model_folder: str) -> DataFrame:
    """Add ``late_probability`` to the output of ``build_purchase_features`` using a saved lateness model."""
    scored = _apply_model(purchases, LogisticRegressionModel, model_folder)
    return scored.select(
        *purchases.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def score_delivery_days(purchases: DataFrame, model_folder: str) -> DataFrame:
    """Add ``predicted_days`` to the output of ``build_purchase_features`` using a saved delivery-time model."""
    predicted_days = F.expr(
        f"greatest(expm1(least(prediction, {_MAX_LOG_DAYS})), 0) AS predicted_days"
    )
    return _apply_model(purchases, LinearRegressionModel, model_folder).select(
        *purchases.columns, predicted_days
    )


def late_delivery_model(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the late-delivery probability of those on or after it.

    The model is saved along with its ROC AUC on the test set, which is written to ``evaluation.json``.
    """
    model_folder = model_folder or scratch_path(spark, "model")
    train_df, test_df = _train_test_split(spark, folder, cutoff)
    is_late = (F.col(DELAY) > 0).alias("is_late")
    train(
        train_df.dropna(subset=[DELAY]),
        is_late,
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4),
        model_folder,
    )

    scored = materialize(
        score_lateness(test_df, model_folder).select(
            "order_id", is_late, "late_probability"
        )
    )
    labelled = scored.dropna().selectExpr(
        "double(is_late) AS label", "round(late_probability, 4) AS rawPrediction"
    )
    order_count, late_count = labelled.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    auc = (
        BinaryClassificationEvaluator(numBins=0).evaluate(labelled)
        if 0 < late_count < order_count
        else None
    )
    _write_evaluation(
        spark, model_folder, {"held_out_orders": order_count, "area_under_roc": auc}
    )
    return scored


def delivery_days_model(
    spark: SparkSession,
    folder: str,
    model_folder: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the delivery time of those on or after it.

    The model is saved along with ``evaluation.json``, which holds its mean absolute error on the test set
    and that of a baseline that always predicts the training median.
    """
    model_folder = model_folder or scratch_path(spark, "model")
    train_df, test_df = _train_test_split(spark, folder, cutoff)
    regression = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    train(
        train_df.dropna(subset=["delivery_days"]),
        F.expr(_LOG_DAYS_SQL),
        regression,
        model_folder,
    )

    scored = materialize(
        score_delivery_days(test_df, model_folder).select(
            "order_id", "delivery_days", "predicted_days"
        )
    )
    # Whole days have low cardinality, so the exact median needs little memory.
    metrics = with_scalars(
        scored.dropna(), train_df.selectExpr("median(delivery_days) AS median")
    ).selectExpr(
        "count(*) AS held_out_orders",
        "avg(abs(delivery_days - predicted_days)) AS mean_absolute_error",
        "avg(abs(delivery_days - median)) AS median_baseline_error",
    )
    _write_evaluation(spark, model_folder, metrics.first().asDict())
    return scored


def _train_test_split(
    spark: SparkSession, folder: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    purchases = materialize(
        build_purchase_features(
            *read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS, PRODUCTS, SELLERS)
        )
    )
    is_before_cutoff = F.col(PURCHASED) < F.lit(cutoff).cast("timestamp_ntz")
    return purchases.filter(is_before_cutoff), purchases.filter(~is_before_cutoff)


def _with_target_encodings(
    df: DataFrame, encodings: Mapping[str, DataFrame]
) -> DataFrame:
    joined = df
    for feature, encoding_df in encodings.items():
        joined = lookup_join(joined, encoding_df, feature, sampled_from=df)
    return joined


def _feature_array(encoding_template: str) -> Column:
    """Build the feature array. ``encoding_template`` is SQL formatted with a feature name and the prior weight."""
    encoded_features = (
        f"coalesce({encoding_template.format(feature, _PRIOR_ORDERS)}, 0)"
        for feature in CATEGORICAL_FEATURES
    )
    return F.expr(f"array({', '.join([*NUMERIC_FEATURES, *encoded_features])})")


def _apply_model(
    purchases: DataFrame, model_class: type[Model], model_folder: str
) -> DataFrame:
    spark = purchases.sparkSession
    encodings = parallel_map(
        spark,
        lambda feature: read_stored(spark, model_folder, feature),
        CATEGORICAL_FEATURES,
    )
    features = array_to_vector(_feature_array("{0}_sum / ({0}_orders + {1})"))
    features_df = _with_target_encodings(
        purchases, dict(zip(CATEGORICAL_FEATURES, encodings))
    ).withColumn("features", features)
    return model_class.load(files.join_path(model_folder, "regression")).transform(
        features_df
    )


def _write_evaluation(spark: SparkSession, model_folder: str, metrics: dict) -> None:
    log.info("model in %s: %s", model_folder, metrics)
    files.write_text(
        spark,
        files.join_path(model_folder, "evaluation.json"),
        json.dumps(metrics, indent=2),
    )
