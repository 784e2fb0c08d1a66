"""Transformations from analysis tables to chart series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions.bands import DELAY_BUCKETS, RISK_LEVELS
from delaylens.functions.measures import to_cents
from delaylens.operators.frames import union_by_name, with_scalars
from delaylens.operators.ranking import top_n
from delaylens.products.categories import SHARE_COLUMNS
from delaylens.products.segments import CATEGORY, SEGMENTS
from delaylens.sellers.performance import LATE_PCT

# Maps each delay chart to its measure column.
STATUS_CHARTS = {
    "avg_review_score_by_delay": "avg_review_score",
    "avg_revenue_by_delay": "avg_revenue",
}
BUCKET_CHARTS = {
    "avg_review_score_by_delay_bucket": "avg_review_score",
    "avg_revenue_by_delay_bucket": "avg_revenue",
    "total_order_by_delay_bucket": "total_order",
}
# Maps each display label to its normalised risk metric column.
RISK_METRICS = {
    "Revenue": "revenue_norm",
    "Review Score": "review_score_norm",
    "Delay Rate": "delay_rate_norm",
}

# Label offset above each bar, as a fraction of the chart's maximum value.
_LABEL_OFFSET = 0.02
_SMALLEST_MARKER, _LARGEST_MARKER = 20, 200


def with_bar_labels(bars: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each bar's formatted ``value`` and label height. Each window partition holds one chart's bars."""
    max_value = F.max("value").over(Window.partitionBy(*partition_cols))
    # Round to six decimals first so floating-point summation order does not affect how half cents round.
    text = F.expr("format_number(round(round(value, 6), 2), '0.00')")
    return bars.withColumns(
        {"value_text": text, "text_height": F.col("value") + _LABEL_OFFSET * max_value}
    )


def delay_bars(by_status: DataFrame, by_bucket: DataFrame) -> DataFrame:
    """Build bar data for all five delay charts. Order count bars have no value labels."""
    statuses = by_status.withColumns(
        {
            "label": F.when(F.col("is_delayed"), "Delayed Delivery").otherwise(
                "On-Time Delivery"
            ),
            "ordinal": F.col("is_delayed").cast("int") + 1,
        }
    )
    bucket = F.col("delay_bucket")
    buckets = by_bucket.withColumns(
        {"label": bucket, "ordinal": DELAY_BUCKETS.position(bucket)}
    )
    bars = union_by_name(
        _unpivot_measures(df, ["label", "ordinal"], charts, "chart")
        for df, charts in ((statuses, STATUS_CHARTS), (buckets, BUCKET_CHARTS))
    )
    has_text = F.col("chart") != "total_order_by_delay_bucket"
    annotation_cols = (
        F.when(has_text, F.col(name)).alias(name)
        for name in ("value_text", "text_height")
    )
    return with_bar_labels(bars, "chart").select(
        "chart", "label", "ordinal", "value", *annotation_cols
    )


def top_sellers_by_late_rate(sellers: DataFrame, count: int = 10) -> DataFrame:
    """Return the sellers with the highest late percentage, with no minimum order count."""
    top_sellers = top_n(
        sellers.select("seller_id", LATE_PCT, "total_orders"),
        [F.desc(LATE_PCT), F.asc("seller_id")],
        count,
    )
    return top_sellers.select("ordinal", "seller_id", LATE_PCT, "total_orders")


def top_categories_by_revenue(categories: DataFrame, count: int) -> DataFrame:
    """Return the top categories by revenue in cents, with their rank in ``ordinal``. Ties are broken by name."""
    return top_n(
        categories, [to_cents("total_category_revenue").desc(), F.asc(CATEGORY)], count
    )


def unpivot_risk_metrics(risk_summary: DataFrame) -> DataFrame:
    """Unpivot to one row per risk level and normalised metric."""
    return _unpivot_measures(risk_summary, ["seller_risk"], RISK_METRICS, "metric")


def count_sellers_by_risk(sellers: DataFrame) -> DataFrame:
    """Count sellers per observed risk level, with ``ordinal`` ordering the levels from low to high."""
    counts = sellers.groupBy("seller_risk").agg(F.count("*").alias("sellers"))
    return counts.withColumn("ordinal", RISK_LEVELS.position(F.col("seller_risk")))


def count_products_by_segment(products: DataFrame) -> DataFrame:
    """Count products per observed segment, ranked by descending count."""
    counts = products.groupBy("product_segment").agg(F.count("*").alias("products"))
    return top_n(counts, [F.desc("products"), F.asc("product_segment")], len(SEGMENTS))


def build_stacked_segment_bars(categories: DataFrame, count: int = 10) -> DataFrame:
    """Return each segment's share and stacked bar start offset for the top categories by revenue."""
    bar_segments, offset = [], F.lit(0.0)
    for segment, column in SHARE_COLUMNS.items():
        share = F.col(column)
        bar_segments.append(
            F.struct(
                F.lit(segment).alias("segment"),
                share.alias("share"),
                offset.alias("left_offset"),
            )
        )
        offset = offset + share
    return top_categories_by_revenue(categories, count).select(
        "ordinal", CATEGORY, F.inline(F.array(*bar_segments))
    )


def with_mean_lines(df: DataFrame, revenue_col: str) -> DataFrame:
    """Add the mean revenue and mean review score, which divide a scatter chart into quadrants.

    These differ from the segment thresholds, which use the median revenue.
    """
    means = df.agg(
        F.avg(revenue_col).alias("mean_revenue"),
        F.avg("average_review_score").alias("mean_review"),
    )
    return with_scalars(df, means)


def with_marker_sizes(df: DataFrame, size_col: str) -> DataFrame:
    """Add ``marker_size`` by min-max scaling ``size_col`` to the marker size range."""
    bounds = df.agg(F.min(size_col).alias("smallest"), F.max(size_col).alias("largest"))
    scaled_size = F.expr(
        f"coalesce(try_divide({size_col} - smallest, largest - smallest), 0)"
    )
    marker_size = _SMALLEST_MARKER + (_LARGEST_MARKER - _SMALLEST_MARKER) * scaled_size
    return with_scalars(df, bounds).select(
        *df.columns, marker_size.alias("marker_size")
    )


def _unpivot_measures(
    df: DataFrame, id_cols: list[str], measures: dict[str, str], variable_col: str
) -> DataFrame:
    wide_df = df.select(
        *id_cols,
        *(
            F.col(column).cast("double").alias(label)
            for label, column in measures.items()
        ),
    )
    return wide_df.unpivot(id_cols, list(measures), variable_col, "value")
