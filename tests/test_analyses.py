"""Tests for the core metrics, using datasets small enough to verify by hand."""

import math

import pytest

from delaylens.charts.reports import (
    delay_bar_series,
    top_revenue_categories,
    top_risky_sellers,
)
from delaylens.charts.series import with_bar_labels
from delaylens.delays.impact import delay_bucket_analysis, delay_impact
from delaylens.delays.loyalty import repeat_purchase_after_delay
from delaylens.operators.frames import create_literal_table
from delaylens.orders.facts import (
    order_facts,
    order_facts_checks,
    order_facts_reviews_revenue,
    build_order_products,
)
from delaylens.products.categories import category_analysis
from delaylens.products.segments import product_analysis, product_segment_thresholds
from delaylens.sellers.performance import (
    seller_checks,
    seller_performance_table,
    seller_risk_buckets,
)
from delaylens.sellers.trends import seller_rolling_late_rate
from delaylens.sources.schemas import (
    APPROVED,
    CUSTOMERS,
    DELIVERED,
    ITEMS,
    ORDERS,
    PRODUCTS,
    PROMISED,
    REVIEWS,
)
from delaylens.sources.tables import MissingColumnError, read_tables
from tests.comparison import assert_same_rows
from tests.marketplace import item, order, payment, review, write_marketplace


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write four single-item orders. Seller s1 is always late, s2 never is, and each product is in its own segment."""
    sales = [
        ("o1", 2, "s1", "p1", "electronics", 180.0, 5, 100.0),
        ("o2", 5, "s1", "p2", "electronics", 180.0, 1, 200.0),
        ("o3", -1, "s2", "p3", "books", 30.0, 5, 150.0),
        ("o4", -2, "s2", "p4", "books", 30.0, 3, 100.0),
    ]
    order_ids, delays, sellers, products, categories, prices, scores, amounts = zip(
        *sales
    )
    return write_marketplace(
        tmp_path_factory.mktemp("shop"),
        market_orders=map(order, order_ids, delays),
        order_items=[
            item(*fields, freight_value=20.0)
            for fields in zip(order_ids, sellers, products, prices)
        ],
        order_reviews=map(review, order_ids, scores),
        order_payments=map(payment, order_ids, amounts),
        products=[
            {"product_id": product, "product_category_name": category}
            for product, category in zip(products, categories)
        ],
    )


def test_delivery_metrics_are_floored_before_comparison(spark, tmp_path):
    def make_timestamps(approved: str, delivered: str | None, promised: str) -> dict:
        days = {APPROVED: approved, DELIVERED: delivered, PROMISED: promised}
        return {name: day and f"2023-01-{day}" for name, day in days.items()}

    orders = [
        order("late", **make_timestamps("02 12:00:00", "10 12:00:00", "08 12:00:00")),
        order(
            "hours late", **make_timestamps("02 01:00:00", "08 11:00:00", "08 00:00:00")
        ),
        order(
            "backwards", **make_timestamps("01 00:00:00", "01 11:59:59", "06 12:00:00")
        ),
        order("open", **make_timestamps("01 12:00:00", None, "06 12:00:00")),
    ]
    folder = write_marketplace(
        tmp_path, market_orders=orders, order_items=[item("late")]
    )
    facts = order_facts(*read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS))
    assert_same_rows(
        facts.select("order_id", "seller_id", *facts.columns[-6:]).collect(),
        [
            ("late", "s", 1, 9, 7, 2, True, False),
            ("hours late", None, 0, 6, 6, 0, False, False),
            ("backwards", None, -1, -1, 5, -6, False, True),
            ("open", None, 0, None, 5, None, False, False),
        ],
    )


def test_missing_required_column_is_named_in_error(spark, shop):
    orders, items = read_tables(spark, shop, ORDERS, ITEMS)
    with pytest.raises(MissingColumnError, match=DELIVERED):
        order_facts(orders.drop(DELIVERED), items)


def test_extra_columns_are_preserved_and_duplicate_names_suffixed(spark, shop):
    orders, items = (
        df.selectExpr("*", "1 AS `batch.id`")
        for df in read_tables(spark, shop, ORDERS, ITEMS)
    )
    facts = order_facts(orders, items)
    assert [name for name in facts.columns if "batch" in name] == [
        "batch.id_x",
        "batch.id_y",
    ] and facts.count() == 4


def test_late_percentage_rounds_half_to_even(spark, tmp_path):
    items = [item("late"), *[item("fine", "s1")] * 30, item("fine", "s2")]
    folder = write_marketplace(
        tmp_path, market_orders=[order("late", 1), order("fine")], order_items=items
    )
    assert order_facts_checks(spark, folder).collect() == [(32, 2, 1, 3.12, 0)]


def test_reviews_and_revenue_by_delay(spark, shop):
    by_status = delay_impact(spark, shop)
    assert_same_rows(
        by_status.collect(),
        [(True, 3.0, 150.0, 300.0, 2), (False, 4.0, 125.0, 250.0, 2)],
    )
    assert_same_rows(
        delay_bucket_analysis(spark, shop).collect(),
        [
            ("On Time", 1, 4.0, 125.0, 250.0, 2),
            ("1-3 Days", 2, 5.0, 100.0, 100.0, 1),
            ("4-7 Days", 3, 1.0, 200.0, 200.0, 1),
            ("8-30 Days", 4, None, None, 0.0, 0),
            ("30+ Days", 5, None, None, 0.0, 0),
        ],
    )


def test_payment_is_counted_once_per_item_and_review(spark, tmp_path):
    folder = write_marketplace(
        tmp_path,
        market_orders=[order("o", 1)],
        order_items=[item("o")] * 2,
        order_reviews=[review("o", 1), review("o", 4)],
        order_payments=[payment("o", 10.0), payment("o", 5.0)],
    )
    assert order_facts_reviews_revenue(spark, folder).count() == 8
    assert delay_impact(spark, folder).collect() == [(True, 2.5, 7.5, 60.0, 1)]


def test_seller_metrics_do_not_materialize_trillion_row_join(spark, tmp_path):
    row_by_table = {
        "order_items": item("o"),
        "order_reviews": review("o", 4),
        "order_payments": payment("o", 2.0),
    }
    tables = {name: [row] * 10_000 for name, row in row_by_table.items()}
    folder = write_marketplace(tmp_path, market_orders=[order("o", 3)], **tables)
    sellers = seller_performance_table(spark, folder)
    assert sellers.collect() == [
        ("s", 1, 3.0, 3.0, 0.0, 3.0, 100.0, 0.0, 2e12, 2.0, 4.0, "High Risk")
    ]


def test_seller_tables(spark, shop):
    assert_same_rows(
        seller_performance_table(spark, shop).collect(),
        [
            (
                "s1",
                2,
                3.5,
                3.5,
                math.sqrt(4.5),
                4.7,
                100.0,
                0.0,
                300.0,
                150.0,
                3.0,
                "High Risk",
            ),
            (
                "s2",
                2,
                -1.5,
                -1.5,
                math.sqrt(0.5),
                -1.1,
                0.0,
                100.0,
                250.0,
                125.0,
                4.0,
                "Low Risk",
            ),
        ],
    )
    assert_same_rows(
        seller_risk_buckets(spark, shop).collect(),
        [
            ("Low Risk", 250.0, 4.0, 0.0, 1, 250 / 300, 1.0, 0.0),
            ("Medium Risk", None, None, None, 0, None, None, None),
            ("High Risk", 300.0, 3.0, 100.0, 1, 1.0, 0.75, 1.0),
        ],
    )
    assert seller_checks(spark, shop).collect() == [(2, 50.0)]


def test_product_and_category_tables(spark, shop):
    items, products, reviews = read_tables(spark, shop, ITEMS, PRODUCTS, REVIEWS)
    assert product_segment_thresholds(spark, shop).collect() == [(4, 4, 125.0, 3.5)]
    assert_same_rows(
        product_analysis(build_order_products(items, products), reviews).collect(),
        [
            (
                "p1",
                200.0,
                5.0,
                1,
                180.0,
                "electronics",
                180.0,
                "High Revenue & High Review",
            ),
            (
                "p2",
                200.0,
                1.0,
                1,
                180.0,
                "electronics",
                180.0,
                "High Revenue but Low Review",
            ),
            ("p3", 50.0, 5.0, 1, 30.0, "books", 30.0, "Low Revenue but High Review"),
            ("p4", 50.0, 3.0, 1, 30.0, "books", 30.0, "Low Revenue & Low Review"),
        ],
    )
    assert_same_rows(
        category_analysis(spark, shop).collect(),
        [
            ("electronics", 400.0, 3.0, 2, 2, 0.8, 200.0, 0.5, 0.5, 0.0, 0.0, 0.0, 0.5),
            ("books", 100.0, 4.0, 2, 2, 0.2, 50.0, 0.0, 0.0, 0.5, 0.5, 0.5, 0.0),
        ],
    )


def test_top_n_reports_break_ties_by_code_point(spark, tmp_path):
    names = ["😀", "Ｚ", "a", "B"]
    folder = write_marketplace(
        tmp_path,
        market_orders=[order("o", 1)],
        order_items=[
            item("o", name, name, price)
            for name, price in zip(["😀", *names], [0.1, 0.2, 0.3, 0.3, 0.3])
        ],
        products=[
            {"product_id": name, "product_category_name": name} for name in names
        ],
    )
    for report in (top_risky_sellers, top_revenue_categories):
        assert [row[:2] for row in sorted(report(spark, folder).collect())] == list(
            enumerate(sorted(names), start=1)
        )


def test_bar_labels_are_positioned_above_bars(spark, shop):
    bars = (
        delay_bar_series(spark, shop)
        .filter("chart = 'avg_revenue_by_delay'")
        .drop("chart")
    )
    expected = [
        ("On-Time Delivery", 1, 125.0, "125.00", 128.0),
        ("Delayed Delivery", 2, 150.0, "150.00", 153.0),
    ]
    assert_same_rows(bars.collect(), expected)


def test_half_cent_labels_round_consistently_despite_float_error(spark):
    bars = create_literal_table(
        spark, [(1572.3749999999998,), (1572.3750000000002,), (None,)], "value double"
    )
    assert [row.value_text for row in with_bar_labels(bars).collect()] == [
        "1572.38",
        "1572.38",
        None,
    ]


def test_rolling_window_spans_90_calendar_days(spark, tmp_path):
    orders = map(
        order,
        "abc",
        [1, 0, 0],
        ["2023-01-01 23:00:00", "2023-03-31 23:59:59", "2023-04-01 00:00:00"],
    )
    folder = write_marketplace(
        tmp_path, market_orders=orders, order_items=map(item, "aabc")
    )
    rates = seller_rolling_late_rate(spark, folder).orderBy("purchase_date").collect()
    assert [(row.orders_90d, row.late_orders_90d) for row in rates] == [
        (1, 1),
        (2, 1),
        (2, 0),
    ]


def test_repeat_purchase_must_be_strictly_later_and_within_horizon(spark, tmp_path):
    second_order_times = {
        "same": "2022-01-01 00:00:00",
        "in time": "2022-06-30 00:00:00",
        "too late": "2022-06-30 00:00:01",
    }
    first_order_delays = {"same": None, "in time": 4, "too late": 0}
    folder = write_marketplace(
        tmp_path,
        market_orders=[
            *(
                order(f"1 {name}", delay, "2022-01-01 00:00:00", customer_id=name)
                for name, delay in first_order_delays.items()
            ),
            *(
                order(f"2 {name}", 0, timestamp, customer_id=name)
                for name, timestamp in second_order_times.items()
            ),
        ],
        market_customers=[
            {"customer_id": name, "customer_unique_id": name}
            for name in first_order_delays
        ],
    )
    expected = [("unknown", 1, 0, 0.0), ("late", 1, 1, 100.0), ("on_time", 1, 0, 0.0)]
    assert_same_rows(repeat_purchase_after_delay(spark, folder).collect(), expected)
