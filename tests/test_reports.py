"""Tests for breakdown and audit reports, using small, hand-checkable datasets that each include a boundary case."""

import math
from datetime import date, datetime

import pytest

from delaylens.catalog import REPORTS
from delaylens.orders.history import orders_as_of
from delaylens.sources.schemas import APPROVED, DELIVERED, PROMISED, SHIPPED
from delaylens.sources.tables import read_stored
from tests.comparison import assert_same_rows
from tests.marketplace import item, order, payment, review, update, write_marketplace


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given tables and collects its rows."""

    def run(name: str, *options, **tables) -> list:
        return REPORTS[name](
            spark, write_marketplace(tmp_path, **tables), *options
        ).collect()

    return run


def make_customer(order_id: str, **address) -> dict:
    return {
        "customer_id": f"buyer {order_id}",
        **{f"customer_{name}": value for name, value in address.items()},
    }


def test_handover_deadline_is_inclusive_and_uses_earliest_shipping_limit(report):
    handovers = {
        "at the deadline": "2023-01-05 00:00:00",
        "a second after": "2023-01-05 00:00:01",
        "unknown": None,
    }
    orders = [order(name, 1, **{SHIPPED: time}) for name, time in handovers.items()] + [
        order("early", 0)
    ]
    items = [item(row["order_id"]) for row in orders]
    items.append(item("a second after", shipping_limit_date="2023-02-01 00:00:00"))
    rows = report("seller_handover_delays", market_orders=orders, order_items=items)
    assert_same_rows(rows, [("s", 3, 1, 1, 1, 100 / 3)])


def test_buffer_days_are_quantile_of_route_delays(report):
    delays = {"a": -2, "b": 0, "c": 10, "open": None, "elsewhere": 1}
    rows = report(
        "promise_accuracy_by_route",
        market_orders=map(order, delays, delays.values()),
        order_items=map(item, [*delays, "c"]),
        market_customers=[
            make_customer(name, state="N") for name in ("a", "b", "c", "open")
        ],
        sellers=[{"seller_id": "s", "seller_state": "S"}],
    )
    assert_same_rows(
        rows,
        [
            ("S", "N", 3, 100 / 3, 120.0, 120.0, 9.0),
            ("S", None, 1, 100.0, 120.0, 121.0, 1.0),
        ],
    )


def test_late_seller_ranking_accounts_for_sample_size(report):
    sales = [(f"o{index}", "often", int(index < 8)) for index in range(10)] + [
        ("x", "once", 1),
        ("y", "never", 0),
    ]
    orders = [order(name, delay) for name, _, delay in sales]
    rows = report(
        "consistently_late_sellers",
        market_orders=orders,
        order_items=[item(*sale[:2]) for sale in sales],
    )
    expected = [(1, "often", 10, 8, 80, 49.0), (2, "once", 1, 1, 100, 20.7)]
    assert [(*row[:5], round(row[5], 1)) for row in rows] == expected


def test_distance_buckets_use_median_coordinates_of_zip_prefix(report):
    # A degree of latitude is 111.19 km, so 2.24 degrees is just under 250 km and 2.25 is just over.
    points = [
        ("00000", 0.0),
        ("00000", 0.0),
        ("00000", 80.0),
        ("00001", 2.24),
        ("00002", 2.25),
    ]
    sales = [
        ("next door", "00000", -1),
        ("near", "00001", 2),
        ("far", "00002", 0),
        ("lost", "99999", None),
    ]
    rows = report(
        "delay_by_distance",
        market_orders=[order(name, delay) for name, _, delay in sales],
        order_items=[item(name) for name, _, _ in sales],
        market_customers=[
            make_customer(name, zip_code_prefix=prefix) for name, prefix, _ in sales
        ],
        sellers=[{"seller_id": "s", "seller_zip_code_prefix": "00000"}],
        geolocation=[
            {
                "geolocation_zip_code_prefix": prefix,
                "geolocation_lat": lat,
                "geolocation_lng": 0.0,
            }
            for prefix, lat in points
        ],
    )
    assert_same_rows(rows, [(0, 2, 1, 0.5), (250, 1, 0, 0.0), (-1, 1, 0, None)])


def test_region_rollup_distinguishes_null_locations_from_subtotals(report):
    rows = report(
        "delay_by_region",
        market_orders=[
            order("a", 3),
            order("b", 0),
            order("c", None),
            order("nowhere", 6),
        ],
        market_customers=[
            make_customer("a", state="N", city="x"),
            make_customer("b", state="N", city="x"),
            make_customer("c", state="N"),
        ],
    )
    cities = [
        ("city", "N", "x", 2, 1, 50.0, 1.5),
        ("city", "N", None, 1, 0, 0.0, None),
        ("city", None, None, 1, 1, 100.0, 6.0),
    ]
    states = [
        ("state", "N", None, 3, 1, 100 / 3, 1.5),
        ("state", None, None, 1, 1, 100.0, 6.0),
    ]
    assert_same_rows(rows, [*cities, *states, ("all", None, None, 4, 2, 50.0, 3.0)])


def test_monthly_trend_compares_only_consecutive_months(report):
    rows = report(
        "monthly_delay_trend",
        market_orders=[
            order("a", 1, "2022-12-31 23:59:59"),
            order("b", 1, "2023-01-01 00:00:00"),
            order("c", 0, "2023-01-31 10:00:00"),
            order("d", 0, "2023-03-01 00:00:00"),
        ],
        order_reviews=[review("b", 1), review("b", 2), review("c", 5)],
    )
    expected = [
        (date(2022, 12, 1), 1, 1, 100.0, None, None, None),
        (date(2023, 1, 1), 2, 1, 50.0, 1.5, 5.0, -50.0),
        (date(2023, 3, 1), 1, 0, 0.0, None, None, None),
    ]
    assert_same_rows(rows, expected)


def test_correlation_clamps_negative_delays_and_is_null_for_constant_metric(report):
    delays = {"early": -9, "b": 1, "c": 2, "open": None}
    scores = [5, 2, 2, 1]
    rows = report(
        "delay_review_correlation",
        market_orders=map(order, delays, delays.values()),
        order_reviews=map(review, delays, scores),
        order_payments=[payment(name, 7.0) for name in delays],
    )
    assert_same_rows(
        rows,
        [("review", 3, -math.sqrt(3) / 2, -1.5, 4.5), ("revenue", 3, None, 0.0, 7.0)],
    )


def test_risk_migration_compares_only_consecutive_quarters(report):
    sales = [
        (f"o{index}", "s", int(index == 0), "2023-03-31 23:59:59")
        for index in range(10)
    ]
    sales += [
        ("next", "s", 1, "2023-04-01 00:00:00"),
        ("after a gap", "s", 0, "2023-10-01 00:00:00"),
    ]
    orders = [order(name, delay, time) for name, _, delay, time in sales]
    rows = report(
        "seller_risk_migration",
        market_orders=orders,
        order_items=[item(*sale[:2]) for sale in sales],
    )
    assert rows == [(date(2023, 4, 1), "Low Risk", "High Risk", 1)]


def test_segment_offsets_are_cumulative_and_star_thresholds_are_inclusive(report):
    # The median revenue is 20 and the mean review score is 3.
    products = {"a": (20.0, 3), "b": (20.0, 5), "c": (90.0, 2), "d": (5.0, 2)}
    rows = report(
        "category_segment_mix",
        order_items=[
            item(name, product_id=name, price=price)
            for name, (price, _) in products.items()
        ],
        order_reviews=[review(name, score) for name, (_, score) in products.items()],
        products=[
            {"product_id": name, "product_category_name": "toys"} for name in products
        ],
    )
    segments = [
        ("Star", 0.5, 0.0),
        ("Risky", 0.25, 0.5),
        ("Opportunity", 0.0, 0.75),
        ("Low Value", 0.25, 0.75),
    ]
    assert_same_rows(rows, [(1, "toys", *segment) for segment in segments])


def test_open_order_is_overdue_one_full_day_after_promised_date(report):
    rows = report(
        "overdue_open_orders",
        market_orders=[
            order("latest", 0, "2023-06-02 00:00:00"),
            order(
                "a day over",
                None,
                order_status="shipped",
                **{PROMISED: "2023-06-01 00:00:00"},
            ),
            order("a second short", None, **{PROMISED: "2023-06-01 00:00:01"}),
            order("delivered late", 9),
        ],
        order_items=[item("a day over", seller) for seller in ("s", "s", "t", None)],
        order_payments=[payment("a day over", value) for value in (1.5, 2.0, math.nan)],
    )
    assert rows == [("a day over", "shipped", 1, 2, 3.5)]


def test_payments_are_reconciled_to_the_cent(report):
    paid_amounts = {"even": 0.3, "over": 0.31, "under": 0.29, "no items": 1.0}
    rows = report(
        "payment_reconciliation",
        market_orders=map(order, [*paid_amounts, "unpaid"]),
        order_items=[
            item(name, price=0.1, freight_value=0.2)
            for name in ("even", "over", "under", "unpaid")
        ],
        order_payments=map(payment, paid_amounts, paid_amounts.values()),
    )
    expected = [
        ("over", 0.3, 0.31, 0.01, "overpaid"),
        ("under", 0.3, 0.29, -0.01, "underpaid"),
        ("no items", None, 1.0, None, "no_items"),
        ("unpaid", 0.3, None, None, "no_payment"),
    ]
    assert_same_rows(rows, expected)


def test_null_foreign_keys_are_not_counted_as_orphans(report):
    rows = report(
        "orphan_key_audit",
        market_orders=[order("a"), order("unused", customer_id=None)],
        order_items=[item("a", None), item("ghost", "s"), item("ghost", "S")],
        sellers=[{"seller_id": "s"}],
    )
    counts_by_foreign_key = {row.link: row[1:] for row in rows}
    assert counts_by_foreign_key["order_items.order_id"] == (3, 0, 2, 1, 1)
    assert counts_by_foreign_key["order_items.seller_id"] == (3, 1, 1, 1, 0)
    assert counts_by_foreign_key["market_orders.customer_id"] == (2, 1, 1, 1, 0)
    assert counts_by_foreign_key["order_reviews.order_id"] == (0, 0, 0, 0, 2)


def test_order_products_checks_detect_duplicate_products(report):
    items = [item("a"), item("a", product_id=None), item("b", product_id="unlisted")]
    assert report(
        "order_products_checks", order_items=items, products=[{"product_id": "p"}] * 2
    ) == [(4, 2, 2)]


def test_backlog_fills_date_gaps_and_counts_overdue_after_promised_date(report):
    def make_order(
        name: str,
        purchase_day: int,
        promised_day: int,
        delivery_day: int | None,
        **columns,
    ) -> dict:
        times = {
            PROMISED: f"2023-01-0{promised_day} 00:00:00",
            DELIVERED: delivery_day and f"2023-01-0{delivery_day} 01:00:00",
        }
        return order(name, 0, f"2023-01-0{purchase_day} 23:00:00", **times, **columns)

    orders = [
        make_order("late", 1, 2, 4),
        make_order("same day", 1, 9, 1, order_status=None),
        make_order("open", 5, 1, None),
        make_order("backwards", 8, 9, 7),
        make_order("canceled", 9, 9, None, order_status="canceled"),
    ]
    daily_metrics = [
        (2, 1, 1, 0, 0.0),
        (0, 0, 1, 0, 1.0),
        (0, 0, 1, 1, 2.0),
        (0, 1, 0, 0, None),
        (1, 0, 1, 1, 0.0),
    ]
    expected = [
        (date(2023, 1, day), *metrics)
        for day, metrics in enumerate(daily_metrics, start=1)
    ]
    assert_same_rows(report("daily_order_backlog", market_orders=orders), expected)


def test_order_history_supports_point_in_time_queries(spark, report, tmp_path):
    changes = [
        (7, 1, "a", "tied, older"),
        *[(8, 1, "a", "tied")] * 2,
        (2, 3, "a", None),
        (9, 2, "new", "new"),
    ]
    updates = [
        update(number, day, order(name, 0, order_status=status))
        for number, day, name, status in changes
    ]
    history_dir = str(tmp_path / "history")
    rows = report(
        "order_history_job",
        history_dir,
        market_orders=[order("a", 5)],
        order_updates=updates,
    )
    jan_2, jan_3, jan_4 = (datetime(2024, 1, day) for day in (2, 3, 4))
    expected = [
        ("a", 1, None, None, jan_2, False, "delivered", 5),
        ("a", 2, 7, jan_2, jan_2, False, "tied, older", 0),
        ("a", 3, 8, jan_2, jan_4, False, "tied", 0),
        ("a", 4, 2, jan_4, None, True, None, 0),
        ("new", 1, 9, jan_3, None, True, "new", 0),
    ]
    assert_same_rows(rows, expected)
    for as_of, statuses in (
        ("2024-01-01 23:59:59", ["delivered"]),
        (jan_2, ["tied"]),
        (jan_4, [None, "new"]),
    ):
        assert [
            row.order_status
            for row in sorted(orders_as_of(spark, history_dir, as_of).collect())
        ] == statuses


def test_rejected_rows_preserve_raw_values_and_list_invalid_columns(
    spark, report, tmp_path
):
    # One null in 40 rows is below the 5% threshold, so the column is required; with two nulls it is optional.
    orders = [order(f"o{index}", None if index < 2 else 0) for index in range(39)]
    orders.append(order("NA", order_status=None, **{APPROVED: "2023-02-30 10:00:00"}))
    rows = report(
        "cleaning_rejects_job", str(tmp_path / "rejects"), market_orders=orders
    )
    assert rows == [
        (
            "market_orders",
            "NA",
            ["order_id", "order_status"],
            [APPROVED],
            ["2023-02-30 10:00:00"],
        )
    ]
    rejected_row = (
        read_stored(spark, str(tmp_path / "rejects"), "market_orders_rejects")
        .first()
        .asDict()
    )
    assert orders[-1].items() <= rejected_row.items()


def test_review_answered_at_delivery_time_counts_as_after_delivery(report):
    late_order = order("late", 1)
    answer_col = "review_answer_timestamp"
    reviews = [
        review("late", 1, **{answer_col: "2023-05-02 11:59:59"}),
        review("late", 2, **{answer_col: late_order[DELIVERED]}),
        review("late", 3),
        review("late", None),
        review("on time", 5),
        review("on time", 4, **{answer_col: "soon"}),
        review("open", 1),
        review("no such order", 1),
    ]
    rows = report(
        "reviews_before_delivery",
        market_orders=[late_order, order("on time"), order("open", None)],
        order_reviews=reviews,
    )
    expected = [
        (True, "before delivery", 1, 1, 1.0, 100.0),
        (True, "after delivery", 2, 1, 2.5, 50.0),
        (False, "after delivery", 1, 0, 5.0, 0.0),
        (False, "unknown", 2, 1, 2.5, 50.0),
    ]
    assert_same_rows(rows, expected)
