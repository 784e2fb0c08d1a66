"""Tests that compare approximate and sampled reports with exact results."""

import numpy as np
import pytest

from delaylens.charts.reports import product_scatter_sample
from delaylens.cleaning.column_reports import approx_column_cardinality
from delaylens.definitions import load_query
from delaylens.products.categories import approx_distinct_orders
from delaylens.products.segments import approx_product_segments
from tests.comparison import assert_same_rows, run_sql, sql_records
from tests.marketplace import make_dirty_marketplace, write_marketplace


@pytest.fixture(params=["large_sample_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(
    approx_df, query: str, folder: str
) -> list[tuple[tuple, tuple]]:
    """Return (approximate, exact) metric pairs, matching rows on their first two columns."""
    approx, exact = (
        {row[:2]: row[2:] for row in rows}
        for rows in (approx_df.collect(), run_sql(query, folder)[1])
    )
    assert approx.keys() == exact.keys()
    return [(approx[key], exact[key]) for key in exact]


def test_column_cardinalities_are_within_five_percent(spark, folder):
    pairs = pair_with_exact_rows(
        approx_column_cardinality(spark, folder),
        load_query("column_cardinality"),
        folder,
    )
    for (non_nulls, estimate), (exact_non_nulls, distinct_count) in pairs:
        assert (
            non_nulls == exact_non_nulls
            and (estimate == 0) == (non_nulls == 0)
            and estimate <= non_nulls
        )
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)


def test_distinct_orders_and_buyers_are_within_five_percent(spark, folder):
    pairs = pair_with_exact_rows(
        approx_distinct_orders(spark, folder), load_query("distinct_orders"), folder
    )
    for (row_count, *estimates), (exact_row_count, *exact_counts) in pairs:
        assert row_count == exact_row_count
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(estimates, exact_counts)
        )


def test_approx_segments_split_products_near_median_revenue(spark, folder):
    products = approx_product_segments(spark, folder).collect()
    exact = {
        row["product_id"]: row
        for row in sql_records(load_query("segmented_products"), folder)
    }
    assert sorted(row.product_id for row in products) == sorted(exact)
    assert len({row.revenue_threshold for row in products}) <= 1
    for sign in (1, -1):
        count_beyond_threshold = sum(
            sign * (row.total_revenue - row.revenue_threshold) > 0 for row in products
        )
        assert count_beyond_threshold <= 0.501 * len(products) + 1
    for row in products:
        is_highly_rated = exact[row.product_id]["segment"] in ("Star", "Opportunity")
        segments = (
            ("Risky", "Star")
            if row.total_revenue >= row.revenue_threshold
            else ("Low Value", "Opportunity")
        )
        assert row.segment == segments[is_highly_rated]


def test_scatter_sample_is_representative_of_each_segment(spark, folder):
    sample = product_scatter_sample(spark, folder).collect()
    products = sql_records(load_query("segmented_products"), folder)
    assert {row.segment for row in sample} == {row["segment"] for row in products}
    for segment in {row.segment for row in sample}:
        population = {
            row["product_id"]: row["total_revenue"]
            for row in products
            if row["segment"] == segment
        }
        sampled = {row.product_id: row for row in sample if row.segment == segment}
        assert sorted(row.draw for row in sampled.values()) == list(
            range(1, min(len(population), 500) + 1)
        )
        for key, row in sampled.items():
            assert (row.total_revenue, row.weight) == pytest.approx(
                (population[key], len(population) / len(sampled))
            )
        revenues, sampled_revenues = np.sort(list(population.values())), np.sort(
            [population[key] for key in sampled]
        )
        ecdfs = [
            np.searchsorted(values, revenues) / len(values)
            for values in (revenues, sampled_revenues)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.12


def test_scatter_sample_does_not_depend_on_row_order(spark, odd_folder, tmp_path):
    reversed_folder = write_marketplace(
        tmp_path,
        **{table: rows[::-1] for table, rows in make_dirty_marketplace().items()}
    )
    samples = (
        product_scatter_sample(spark, folder, size=5).collect()
        for folder in (odd_folder, reversed_folder)
    )
    assert_same_rows(*samples)
