"""Datasets for the report's fifteen charts, in three layouts. The plotted measure is always ``value``.

- Bars: ``label`` and ``ordinal``, plus ``value_text`` and ``text_height`` for annotated bars.
  Grouped and stacked bars add ``series`` and ``series_ordinal``.
- Scatter: ``label``, ``x``, ``size`` and ``marker_size``, with mean lines or a ``series`` to colour by.
- Histogram: ``layer`` identifies each row as a bar, a density curve point or the warning line.
  The warning line row also holds the minimum and maximum across sellers in ``lowest`` and ``highest``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.charts import series
from delaylens.functions.bands import RISK_LEVELS
from delaylens.functions.measures import total
from delaylens.operators.distribution import Distribution
from delaylens.operators.frames import create_literal_table, union_by_name
from delaylens.products.segments import CATEGORY, SEGMENTS
from delaylens.sellers.performance import LATE_PCT

CHARTS = (
    *series.STATUS_CHARTS,
    *series.BUCKET_CHARTS,
    "seller_delay_distribution",
    "seller_risk_categories",
    "top_risky_sellers",
    "seller_risk_vs_revenue",
    "seller_risk_summary",
    "revenue_vs_reviews",
    "revenue_vs_reviews_product_category",
    "product_segments",
    "top_revenue_product_categories",
    "category_segment_mix",
)

# Late percentage for the seller histogram's warning line. This is below the high-risk threshold.
WARNING_THRESHOLD = 20.0


def delay_charts(by_status: DataFrame, by_bucket: DataFrame) -> dict[str, DataFrame]:
    bars = series.delay_bars(by_status, by_bucket)
    names = [*series.STATUS_CHARTS, *series.BUCKET_CHARTS]
    return {name: bars.filter(F.col("chart") == name).drop("chart") for name in names}


def seller_charts(sellers: DataFrame, risk_summary: DataFrame) -> dict[str, DataFrame]:
    risk = F.col("seller_risk")
    risk_cols = [risk.alias("label"), RISK_LEVELS.position(risk).alias("ordinal")]
    metrics = series.unpivot_risk_metrics(risk_summary).select(
        *risk_cols, *_series_columns("metric", series.RISK_METRICS), "value"
    )
    return {
        "seller_delay_distribution": _build_distribution_data(sellers),
        "seller_risk_categories": _build_bar_data(
            series.count_sellers_by_risk(sellers), "seller_risk", "sellers"
        ),
        "top_risky_sellers": _build_bar_data(
            series.top_sellers_by_late_rate(sellers), "seller_id", LATE_PCT
        ),
        "seller_risk_vs_revenue": _build_scatter_data(
            sellers,
            "seller_id",
            LATE_PCT,
            "total_revenue",
            "total_orders",
            _series_columns("seller_risk", RISK_LEVELS.labels),
        ),
        "seller_risk_summary": series.with_bar_labels(metrics),
    }


def product_charts(products: DataFrame, categories: DataFrame) -> dict[str, DataFrame]:
    top_categories = _build_bar_data(
        series.top_categories_by_revenue(categories, 5),
        CATEGORY,
        "total_category_revenue",
    )
    return {
        "revenue_vs_reviews": _build_quadrant_data(
            products, "product_id", "total_revenue"
        ),
        "revenue_vs_reviews_product_category": _build_quadrant_data(
            categories, CATEGORY, "total_category_revenue"
        ),
        "product_segments": _build_bar_data(
            series.count_products_by_segment(products), "product_segment", "products"
        ),
        "top_revenue_product_categories": series.with_bar_labels(top_categories),
        "category_segment_mix": _build_bar_data(
            series.build_stacked_segment_bars(categories),
            CATEGORY,
            "share",
            *_series_columns("segment", SEGMENTS),
            "left_offset",
        ),
    }


def summarize_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and sum of plotted values per chart, as a sanity check for a run."""

    def select_plotted_values(name: str, chart: DataFrame) -> DataFrame:
        plotted = chart.filter("layer = 'bars'") if "layer" in chart.columns else chart
        return plotted.selectExpr(f"'{name}' AS chart", "1L AS points", "value")

    spark = next(iter(charts.values())).sparkSession
    chart_names_df = create_literal_table(
        spark, ((name,) for name in charts), "chart string"
    )
    return (
        union_by_name(
            [
                chart_names_df,
                *(select_plotted_values(name, chart) for name, chart in charts.items()),
            ]
        )
        .groupBy("chart")
        .agg(total("points").alias("points"), total("value").alias("value_sum"))
    )


def _series_columns(column: str, labels: Sequence[str]) -> list[Column]:
    position = F.array_position(F.lit(list(labels)), F.col(column)).cast("int")
    return [F.col(column).alias("series"), position.alias("series_ordinal")]


def _build_bar_data(
    df: DataFrame, label_col: str, value_col: str, *extra_cols: Column | str
) -> DataFrame:
    return df.select(
        F.col(label_col).alias("label"),
        "ordinal",
        F.col(value_col).cast("double").alias("value"),
        *extra_cols,
    )


def _build_scatter_data(
    df: DataFrame,
    label_col: str,
    x_col: str,
    y_col: str,
    size_col: str,
    extra_cols: Sequence[Column | str],
) -> DataFrame:
    column_mapping = {"label": label_col, "x": x_col, "value": y_col, "size": size_col}
    plot_cols = (F.col(column).alias(alias) for alias, column in column_mapping.items())
    return series.with_marker_sizes(df, size_col).select(
        *plot_cols, "marker_size", *extra_cols
    )


def _build_quadrant_data(df: DataFrame, label_col: str, revenue_col: str) -> DataFrame:
    with_means = series.with_mean_lines(df, revenue_col)
    return _build_scatter_data(
        with_means,
        label_col,
        revenue_col,
        "average_review_score",
        "total_sales",
        ["mean_revenue", "mean_review"],
    )


def _build_distribution_data(sellers: DataFrame) -> DataFrame:
    distribution = Distribution(sellers, LATE_PCT)
    bars = distribution.histogram().selectExpr(
        "'bars' AS layer",
        "bin AS ordinal",
        "lower_edge",
        "upper_edge",
        "double(count) AS value",
    )
    curve = distribution.density().selectExpr(
        "'curve' AS layer", "point AS ordinal", "x", "curve_height AS value"
    )
    schema = "layer string, x double, lowest double, highest double"
    line = create_literal_table(
        sellers.sparkSession,
        [("warning_line", WARNING_THRESHOLD, *distribution.extremes)],
        schema,
    )
    return union_by_name([bars, curve, line])
