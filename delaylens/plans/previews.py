"""Standalone jobs that run a single stage on a folder of tables that need no cleaning.

Each job returns its stage's main table. Inputs are read from the output folder if an upstream stage wrote them
there, and are otherwise built from the source tables; existing inputs are never modified. Without an output
folder, everything is written to scratch space, which is useful for previewing new data before a full run.
"""

from pyspark.sql import DataFrame, SparkSession

from delaylens.charts.axes import describe_axes
from delaylens.charts.datasets import summarize_charts
from delaylens.orders import facts
from delaylens.orders.tallies import build_order_histogram, compute_seller_item_totals
from delaylens.plans import stages
from delaylens.session import run_concurrently
from delaylens.sources import files
from delaylens.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from delaylens.sources.scratch import materialize, scratch_path, short_lived_scratch
from delaylens.sources.tables import is_stored, read_stored, read_tables, write_table


def order_facts_job(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write and check both fact tables, and return the order facts."""
    output_folder = output_folder or scratch_path(spark, "analytics")
    stages.build_facts(spark, folder, output_folder)
    return read_stored(spark, output_folder, stages.ORDER_FACTS)


def delay_impact_job(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the detail rows and both delay tables, and return reviews and revenue for late vs. other deliveries."""
    output_folder = output_folder or scratch_path(spark, "analytics")
    if not is_stored(spark, output_folder, stages.ORDER_FACTS):
        order_facts = facts.order_facts(
            *read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS)
        )
        write_table(order_facts, output_folder, stages.ORDER_FACTS)
    stages.measure_delay_impact(spark, folder, output_folder)
    return read_stored(spark, output_folder, stages.DELAY_IMPACT)


def seller_performance_job(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write both seller tables and return each seller's delays, revenue, reviews and risk level."""
    output_folder = output_folder or scratch_path(spark, "analytics")
    if is_stored(spark, output_folder, stages.DETAIL):
        stages.score_sellers(spark, output_folder)
    else:
        # These detail rows lack most fact columns, so they must not be saved as the delay stage's detail table.
        with short_lived_scratch(spark):
            stages.score_detail_rows(
                materialize(facts.order_facts_reviews_revenue(spark, folder)),
                output_folder,
            )
    return read_stored(spark, output_folder, stages.SELLER_TABLE)


def product_analysis_job(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the product and category tables and return each product's revenue, reviews and segment."""
    output_folder = output_folder or scratch_path(spark, "analytics")
    if not is_stored(spark, output_folder, stages.ORDER_PRODUCTS):
        write_table(
            facts.order_products_table(spark, folder),
            output_folder,
            stages.ORDER_PRODUCTS,
        )
    stages.analyse_products(spark, folder, output_folder)
    return read_stored(spark, output_folder, stages.PRODUCT_TABLE)


def chart_data_job(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write all fifteen chart datasets under ``charts`` and return the count and sum of each chart's values."""
    return summarize_charts(_write_charts(spark, folder, output_folder))


def chart_axes(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write all fifteen chart datasets under ``charts`` and return each axis's label, range and reference line."""
    return describe_axes(_write_charts(spark, folder, output_folder))


def _write_charts(
    spark: SparkSession, folder: str, output_folder: str | None
) -> dict[str, DataFrame]:
    output_folder = output_folder or scratch_path(spark, "analytics")
    orders, items, reviews, payments, products = read_tables(
        spark, folder, ORDERS, ITEMS, REVIEWS, PAYMENTS, PRODUCTS
    )
    order_tables = (orders, items, reviews, payments)
    run_concurrently(
        spark,
        lambda: stages.write_delay_tables(
            build_order_histogram(*order_tables), output_folder
        ),
        lambda: stages.write_seller_tables(
            compute_seller_item_totals(*order_tables), output_folder
        ),
        lambda: stages.write_product_tables(
            items, reviews, output_folder, catalogue=products
        ),
    )
    return stages.write_chart_data(
        spark, output_folder, files.join_path(output_folder, "charts")
    )
