"""Analysis pipeline stages. Each stage reads stored tables, overwrites its outputs and returns its check results.

Analysis tables are written and read in ``table_format``, either Parquet or CSV. CSV cannot distinguish a marker such as
``NA`` from a missing value, so in CSV mode these markers are converted to null when the input is read.

Large order fact and detail tables are written as Parquet bucketed by order ID, so they are shuffled on that key only
once across all stages. If a single order is too large for one task, they are written unbucketed and each join
distributes the skewed key across tasks.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from delaylens.charts.axes import with_axis_titles
from delaylens.charts.datasets import delay_charts, product_charts, seller_charts
from delaylens.delays.impact import impact_by_bucket, impact_by_status
from delaylens.functions.ids import packed, unpack_ids
from delaylens.functions.missing import missing_to_null
from delaylens.operators.sizing import bucket_count
from delaylens.orders import facts
from delaylens.orders.tallies import build_delay_histogram, detail_rows_to_totals
from delaylens.products.categories import build_category_table
from delaylens.products.segments import product_analysis
from delaylens.sellers.performance import (
    check_sellers,
    summarise_risk_levels,
    seller_performance,
)
from delaylens.session import parallel_map, run_concurrently
from delaylens.sources.buckets import BucketSpec
from delaylens.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from delaylens.sources.scratch import materialize, short_lived_scratch
from delaylens.sources.tables import (
    CSV,
    PARQUET,
    read_stored,
    read_tables,
    read_stored_with_buckets,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)

ORDER_FACTS = "order_fact_table"
ORDER_PRODUCTS = "order_products_table"
DETAIL = "order_facts_reviews_revenue"
DELAY_IMPACT = "delay_impact"
DELAY_BUCKET_TABLE = "delay_bucket_analysis"
SELLER_TABLE = "seller_performance_table"
RISK_LEVEL_TABLE = "seller_bucket_table"
PRODUCT_TABLE = "product_analysis_table"
CATEGORY_TABLE = "product_category_analysis_table"

TABLES_OF_STAGE = {
    "facts": (ORDER_FACTS, ORDER_PRODUCTS),
    "delays": (DETAIL, DELAY_IMPACT, DELAY_BUCKET_TABLE),
    "sellers": (SELLER_TABLE, RISK_LEVEL_TABLE),
    "products": (PRODUCT_TABLE, CATEGORY_TABLE),
}

Checks = dict[str, dict]

_CHART_INPUTS = {
    delay_charts: (DELAY_IMPACT, DELAY_BUCKET_TABLE),
    seller_charts: (SELLER_TABLE, RISK_LEVEL_TABLE),
    product_charts: (PRODUCT_TABLE, CATEGORY_TABLE),
}


def build_facts(
    spark: SparkSession,
    cleaned_folder: str,
    analytics_folder: str,
    table_format: str = PARQUET,
) -> Checks:
    """Write the order fact and order product tables and run their data quality checks."""
    inputs = _read_inputs(
        spark, cleaned_folder, table_format, ORDERS, CUSTOMERS, ITEMS, PRODUCTS
    )
    orders, customers, items, products = map(packed, inputs)

    def write_order_facts() -> dict:
        num_buckets = bucket_count(*inputs[:3]) if table_format == PARQUET else 0
        buckets = (
            BucketSpec("order_id", num_buckets)
            if num_buckets and not facts.has_item_skew(items)
            else None
        )
        joined = unpack_ids(
            facts.order_facts(orders, items, customers, buckets and buckets.count)
        )
        stored = write_table(
            joined, analytics_folder, ORDER_FACTS, table_format, buckets
        )
        return _report_checks(
            ORDER_FACTS, facts.check_order_facts(_pack_unless_bucketed(stored, buckets))
        )

    def write_order_products() -> dict:
        joined = unpack_ids(facts.build_order_products(items, products))
        stored = write_table(joined, analytics_folder, ORDER_PRODUCTS, table_format)
        return _report_checks(
            ORDER_PRODUCTS, facts.check_order_products(packed(stored))
        )

    order_checks, item_checks = run_concurrently(
        spark, write_order_facts, write_order_products
    )
    if negative_delivery_count := order_checks["negative_delivery_rows"]:
        log.warning(
            "%s: %d row(s) have negative delivery_days",
            ORDER_FACTS,
            negative_delivery_count,
        )
    return {ORDER_FACTS: order_checks, ORDER_PRODUCTS: item_checks}


def measure_delay_impact(
    spark: SparkSession,
    cleaned_folder: str,
    analytics_folder: str,
    table_format: str = PARQUET,
) -> Checks:
    """Write the detail table and the review and revenue metrics by delay status and by delay bucket."""
    order_facts, buckets = read_stored_with_buckets(
        spark, analytics_folder, ORDER_FACTS, table_format
    )
    join_inputs = order_facts, *_read_inputs(
        spark, cleaned_folder, table_format, REVIEWS, PAYMENTS
    )
    if buckets and not facts.has_detail_skew(*join_inputs):
        detail = facts.with_reviews_and_payments(*join_inputs, buckets.count)
    else:
        detail = unpack_ids(facts.with_reviews_and_payments(*map(packed, join_inputs)))
        buckets = None
    stored = write_table(detail, analytics_folder, DETAIL, table_format, buckets)
    write_delay_tables(
        build_delay_histogram(
            _pack_unless_bucketed(detail_rows_to_totals(stored), buckets)
        ),
        analytics_folder,
        table_format,
    )
    return {}


def score_sellers(
    spark: SparkSession, analytics_folder: str, table_format: str = PARQUET
) -> Checks:
    """Write the seller table and the risk level summary, and return the seller checks."""
    detail, buckets = read_stored_with_buckets(
        spark, analytics_folder, DETAIL, table_format
    )
    return score_detail_rows(detail, analytics_folder, table_format, buckets)


def score_detail_rows(
    detail: DataFrame,
    analytics_folder: str,
    table_format: str = PARQUET,
    buckets: BucketSpec | None = None,
) -> Checks:
    """Run the ``score_sellers`` stage on the given detail rows. ``buckets`` describes their bucketing, if any."""
    totals = detail_rows_to_totals(detail, "seller_id").filter("seller_id IS NOT NULL")
    sellers = write_seller_tables(totals, analytics_folder, table_format, buckets)
    return {SELLER_TABLE: _report_checks(SELLER_TABLE, check_sellers(sellers))}


def analyse_products(
    spark: SparkSession,
    cleaned_folder: str,
    analytics_folder: str,
    table_format: str = PARQUET,
) -> Checks:
    """Write the segmented product table and the category table."""
    order_products = read_stored(spark, analytics_folder, ORDER_PRODUCTS, table_format)
    (reviews,) = _read_inputs(spark, cleaned_folder, table_format, REVIEWS)
    write_product_tables(order_products, reviews, analytics_folder, table_format)
    return {}


def write_chart_data(
    spark: SparkSession,
    analytics_folder: str,
    results_folder: str,
    table_format: str = PARQUET,
) -> dict[str, DataFrame]:
    """Write and return one dataset per chart, with axis titles. Nothing is written if an input table is missing."""
    table_names = [name for inputs in _CHART_INPUTS.values() for name in inputs]
    stored = parallel_map(
        spark,
        lambda name: read_stored(spark, analytics_folder, name, table_format),
        table_names,
    )
    tables = dict(zip(table_names, stored))

    def write_charts(build_charts) -> dict[str, DataFrame]:
        charts = build_charts(*(tables[name] for name in _CHART_INPUTS[build_charts]))
        titled_charts = {
            name: with_axis_titles(name, chart) for name, chart in charts.items()
        }
        return write_tables(spark, titled_charts, results_folder, table_format)

    return {
        name: chart
        for charts in parallel_map(spark, write_charts, _CHART_INPUTS)
        for name, chart in charts.items()
    }


def write_delay_tables(
    histogram: DataFrame, analytics_folder: str, table_format: str = PARQUET
) -> None:
    with short_lived_scratch(histogram.sparkSession):
        histogram = materialize(histogram)
        tables = {
            DELAY_IMPACT: impact_by_status(histogram),
            DELAY_BUCKET_TABLE: impact_by_bucket(histogram),
        }
        write_tables(histogram.sparkSession, tables, analytics_folder, table_format)


def write_seller_tables(
    totals: DataFrame,
    analytics_folder: str,
    table_format: str = PARQUET,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    scores = unpack_ids(
        seller_performance(
            build_delay_histogram(_pack_unless_bucketed(totals, buckets), "seller_id")
        )
    )
    sellers = write_table(scores, analytics_folder, SELLER_TABLE, table_format)
    write_table(
        summarise_risk_levels(sellers), analytics_folder, RISK_LEVEL_TABLE, table_format
    )
    return sellers


def write_product_tables(
    items: DataFrame,
    reviews: DataFrame,
    analytics_folder: str,
    table_format: str = PARQUET,
    catalogue: DataFrame | None = None,
) -> None:
    with short_lived_scratch(reviews.sparkSession):
        segmented = product_analysis(items, reviews, catalogue)
        products = write_table(segmented, analytics_folder, PRODUCT_TABLE, table_format)
        write_table(
            build_category_table(products),
            analytics_folder,
            CATEGORY_TABLE,
            table_format,
        )


def _read_inputs(
    spark: SparkSession, folder: str, table_format: str, *tables: str
) -> list[DataFrame]:
    inputs = read_tables(spark, folder, *tables)
    return list(map(missing_to_null, inputs)) if table_format == CSV else inputs


def _pack_unless_bucketed(df: DataFrame, buckets: BucketSpec | None) -> DataFrame:
    """Pack the ID columns except the bucket key, as packing it would stop Spark from using the bucketing."""
    return packed(df, except_for=buckets and buckets.key)


def _report_checks(table: str, checks: DataFrame) -> dict:
    metrics = checks.first().asDict()
    log.info("%s: %s", table, metrics)
    return metrics
