"""Axis metadata for each chart."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.functions.names import text_literal
from delaylens.operators.frames import create_literal_table, union_by_name


class Axis(NamedTuple):
    """Chart axis definition.

    ``values`` and ``line`` are SQL expressions over the chart's dataset. An axis without ``values`` is categorical.
    """

    caption: str
    values: str | None = None
    line: str | None = None
    line_label: str | None = None


_STATUS = Axis("Whether the delivery was late")
_BUCKET = Axis("Length of the delay (days)")
_RISK = Axis("Risk level of the seller")
_CATEGORY = Axis("Product category")
_REVIEW_AXIS = Axis("Mean review score (1 to 5)", "value")
_PAYMENT_AXIS = Axis("Mean payment (currency units)", "value")
_SELLER_COUNT_AXIS = Axis("Sellers (count)", "value")
_LATE_RATE_TITLE = "Late share of a seller's deliveries (%)"


def _build_quadrant_axes(entity: str, plural: str) -> tuple[Axis, Axis]:
    return (
        Axis(
            f"Revenue of the {entity} (currency units)",
            "x",
            "mean_revenue",
            f"Mean revenue of all {plural}",
        ),
        _REVIEW_AXIS._replace(
            line="mean_review", line_label=f"Mean review score of all {plural}"
        ),
    )


# Maps each chart name to its (x, y) axes.
AXES = {
    "avg_review_score_by_delay": (_STATUS, _REVIEW_AXIS),
    "avg_revenue_by_delay": (_STATUS, _PAYMENT_AXIS),
    "avg_review_score_by_delay_bucket": (_BUCKET, _REVIEW_AXIS),
    "avg_revenue_by_delay_bucket": (_BUCKET, _PAYMENT_AXIS),
    "total_order_by_delay_bucket": (_BUCKET, Axis("Orders (count)", "value")),
    "seller_delay_distribution": (
        Axis(
            _LATE_RATE_TITLE,
            "lowest, highest",
            "IF(layer = 'warning_line', x, NULL)",
            "Sellers beyond need attention",
        ),
        _SELLER_COUNT_AXIS._replace(values="IF(layer = 'bars', value, NULL)"),
    ),
    "seller_risk_categories": (_RISK, _SELLER_COUNT_AXIS),
    "top_risky_sellers": (Axis(_LATE_RATE_TITLE, "value"), Axis("Seller id")),
    "seller_risk_vs_revenue": (
        Axis(_LATE_RATE_TITLE, "x"),
        Axis("Revenue of the seller (currency units)", "value"),
    ),
    "seller_risk_summary": (
        _RISK,
        Axis("Measure as a share of the highest level's (0 to 1)", "value"),
    ),
    "revenue_vs_reviews": _build_quadrant_axes("product", "products"),
    "revenue_vs_reviews_product_category": _build_quadrant_axes(
        "category", "categories"
    ),
    "product_segments": (
        Axis("Products (count)", "value"),
        Axis("Segment by revenue and review"),
    ),
    "top_revenue_product_categories": (
        _CATEGORY,
        Axis("Revenue of the category (currency units)", "value"),
    ),
    "category_segment_mix": (
        Axis("Share of the category's products (0 to 1)", "value"),
        _CATEGORY,
    ),
}


def with_axis_titles(name: str, chart_df: DataFrame) -> DataFrame:
    """Add columns for the axis that plots ``value``, both axis titles and any reference line labels."""
    x, y = AXES[name]
    metadata = {
        "value_axis": "y" if y.values else "x",
        "x_caption": x.caption,
        "y_caption": y.caption,
        "x_line_label": x.line_label,
        "y_line_label": y.line_label,
    }
    return chart_df.selectExpr(
        "*",
        *(
            f"{text_literal(text)} AS {column}"
            for column, text in metadata.items()
            if text
        ),
    )


def describe_axes(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per chart axis with its title, value range and labelled reference line."""

    def select_axis_values(name: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{axis_name}', CAST(array({axis.values or ''}) AS ARRAY<DOUBLE>), double({axis.line or 'NULL'})"
            for axis_name, axis in zip("xy", AXES[name])
        )
        return charts[name].selectExpr(
            f"'{name}' AS chart", f"stack(2, {stack_args}) AS (axis, plotted, line)"
        )

    metadata = create_literal_table(
        next(iter(charts.values())).sparkSession,
        (
            (name, axis_name, axis.values is not None, axis.caption, axis.line_label)
            for name in charts
            for axis_name, axis in zip("xy", AXES[name])
        ),
        "chart string, axis string, is_numeric boolean, caption string, line_label string",
    )
    ranges = (
        union_by_name(map(select_axis_values, charts))
        .groupBy("chart", "axis")
        .agg(
            F.min(F.array_min("plotted")).alias("min_value"),
            F.max(F.array_max("plotted")).alias("max_value"),
            F.max("line").alias("line_value"),
        )
    )
    axes_df = metadata.join(ranges, ["chart", "axis"], "left")
    return axes_df.selectExpr(
        "* EXCEPT (line_label)",
        "IF(line_value IS NULL, NULL, line_label) AS line_label",
    )
