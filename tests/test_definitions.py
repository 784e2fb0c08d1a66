"""Tests that reports match their SQL definitions on typical, dirty, skewed, sparse and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from delaylens.catalog import REPORTS, REPORTS_BY_TOPIC
from delaylens.definitions import load_query
from tests.comparison import assert_matches_sql

# Reports whose SQL definition has a different name.
SQL_DEFINITION_ALIASES = {
    "csv_review_round_trip": "reviews_without_markers",
    "approx_seller_delay_quantiles": "seller_delay_quantiles",
    "order_facts_job": "order_facts",
    "delay_impact_job": "delay_impact",
    "seller_performance_table": "seller_performance",
    "seller_performance_job": "seller_performance",
    "product_analysis_job": "product_analysis",
    "chart_data_job": "chart_summary",
    "cleaning_rejects_job": "rejected_rows",
    "order_history_job": "order_history",
}
# Approximations, samples and models have no exact expected result. Their guarantees are tested separately.
REPORTS_WITHOUT_SQL = {
    "approx_column_cardinality",
    "approx_distinct_orders",
    "approx_product_segments",
    "product_scatter_sample",
    *(report.__name__ for report in REPORTS_BY_TOPIC["Models"]),
}
# These reports are derived from other tables. The pipeline tests validate them against those tables.
DERIVED_REPORTS = {"analysis_csv_job", "chart_axes", "compare_analysis_runs"}
REPORTS_WITH_SQL = [
    name for name in REPORTS if name not in REPORTS_WITHOUT_SQL | DERIVED_REPORTS
]

SETTINGS = {
    "sample": ("spark", "sample_folder"),
    "odd": ("spark", "odd_folder"),
    "odd in small tasks": ("cramped_spark", "odd_folder"),
    "sparse": ("spark", "sparse_folder"),
    "empty": ("spark", "empty_folder"),
}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request):
    """Run all comparisons for a scenario concurrently, since a single comparison leaves most cores idle."""
    spark, folder = map(request.getfixturevalue, SETTINGS[request.param])

    def compare_report(name: str) -> None:
        assert_matches_sql(
            REPORTS[name](spark, folder),
            load_query(SQL_DEFINITION_ALIASES.get(name, name)),
            folder,
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare_report, name) for name in REPORTS_WITH_SQL}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_definition(comparisons, name):
    comparisons[name].result()
