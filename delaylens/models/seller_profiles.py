"""Seller segmentation with k-means, as an alternative to fixed risk thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from delaylens.sellers.performance import LATE_PCT, read_seller_scores
from delaylens.session import parallel_map
from delaylens.sources.scratch import materialize

_FEATURES = (LATE_PCT, "average_review_score", "ln(1 + greatest(total_revenue, 0))")


def seller_clusters(spark: SparkSession, folder: str, clusters: int = 4) -> DataFrame:
    """Cluster reviewed sellers by late rate, review score and revenue. Cluster 1 has the lowest late rate."""
    sellers = read_seller_scores(spark, folder).select(
        "seller_id", LATE_PCT, "average_review_score", "total_revenue"
    )
    return cluster_sellers(materialize(sellers.dropna()), clusters)


def cluster_sellers(
    sellers: DataFrame, clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``cluster_id`` using k-means on standardised features, keeping the run with the lowest training cost."""
    feature_stats = sellers.selectExpr(
        *(
            f"struct(avg({x}) AS mean, stddev_pop({x}) AS deviation, min({x}) < max({x}) AS varies)"
            for x in _FEATURES
        )
    ).first()
    if not any(stats.varies for stats in feature_stats):
        return sellers.withColumn("cluster_id", F.lit(1))
    features_df = sellers.withColumn(
        "features",
        array_to_vector(F.array(*map(_standardise, _FEATURES, feature_stats))),
    )

    estimators = [
        KMeans(k=clusters, seed=seed, maxIter=100, tol=2e-3) for seed in range(num_runs)
    ]
    models = parallel_map(
        sellers.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    late_rates = (
        predictions.groupBy("prediction").agg(F.avg(LATE_PCT).alias("late")).collect()
    )
    ranked_clusters = [
        row.prediction
        for row in sorted(late_rates, key=lambda row: (row.late, row.prediction))
    ]
    cluster_id = F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast(
        "int"
    )
    return predictions.select(*sellers.columns, cluster_id.alias("cluster_id"))


def _standardise(feature: str, stats: Row) -> Column:
    return (
        (F.expr(feature) - stats.mean) / stats.deviation if stats.varies else F.lit(0.0)
    )
