"""Tests for the streaming jobs, including restarts between file arrivals."""

import itertools
import math
from datetime import date

import pytest

from delaylens.sources.schemas import EXPORTED_COLUMNS, ORDERS, PAYMENTS, REVIEWS
from delaylens.sources.tables import read_tables
from delaylens.streaming.feeds import read_feed
from delaylens.streaming.jobs import run_stream
from delaylens.streaming.sales import LiveRevenueByDelay
from tests.comparison import assert_same_rows
from tests.marketplace import (
    item,
    order,
    payment,
    review,
    update,
    write_marketplace,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that lands one file per table, runs a job on all available input and returns its output."""
    file_counter = itertools.count()
    static_tables_dir = write_marketplace(
        tmp_path / "tables",
        market_orders=[order("late", 2), order("fine", 0, "2023-02-28 23:00:00")],
        order_reviews=[review("late", 1), review("late", None)],
        order_payments=[payment("fine", 1.0)] * 3,
    )

    def run(job: str, **tables):
        for table, rows in tables.items():
            write_rows(
                tmp_path / "landing" / table / f"{next(file_counter)}.parquet",
                table,
                rows,
            )
        return run_stream(
            spark,
            job,
            str(tmp_path / "landing"),
            str(tmp_path / "output"),
            static_tables_dir,
        )

    return run


@pytest.fixture
def crash(tmp_path):
    """Return a function that simulates a crash after the first batch is written but before its checkpoint commit."""

    def delete_commit_files():
        commits = list((tmp_path / "output").glob("*checkpoint/commits/*0*"))
        assert commits
        for commit in commits:
            commit.unlink()

    return delete_commit_files


def test_review_ingest_flags_invalid_reviews(deliver, crash):
    deliver(
        "review_ingest",
        order_reviews=[
            review("a", 5, review_comment_message=" ok\r\n"),
            review("b", None),
        ],
    )
    crash()
    invalid_reviews = [
        review("c", 1, review_creation_date="2023-02-30 00:00:00"),
        review("NA", 1, review_comment_message="null"),
    ]
    output_df = deliver(
        "review_ingest", order_reviews=[*[review("d", 3)] * 2, *invalid_reviews]
    )
    assert_same_rows(
        output_df.select("order_id", "review_comment_message", "accepted").collect(),
        [
            ("a", " ok\r\n", True),
            ("b", None, False),
            ("c", None, False),
            (None, None, False),
            *[("d", None, True)] * 2,
        ],
    )


def test_review_ingest_supports_csv_input(spark, tmp_path):
    timestamps = "2023-06-01 00:00:00,2023-06-02 00:00:00"
    lines = [
        ",".join(EXPORTED_COLUMNS[REVIEWS]),
        f'r1,a,5,,"two\nlines",{timestamps}',
        f"r2,b,NA,,,{timestamps}",
    ]
    (tmp_path / REVIEWS).mkdir()
    (tmp_path / REVIEWS / "1.csv").write_text("\n".join(lines))
    output_df = run_stream(
        spark,
        "review_ingest",
        str(tmp_path),
        str(tmp_path / "output"),
        file_format="csv",
    )
    rows = output_df.select(
        "review_score", "review_comment_message", "accepted"
    ).collect()
    assert_same_rows(rows, [(5, "two\nlines", True), (None, None, False)])


def test_delay_buckets_use_latest_order_version(deliver, crash):
    batch_1 = [
        update(1, 0, order("moves", None)),
        update(5, 3, order("stays", 2)),
        update(6, 3, order("tied", 40)),
    ]
    initial_buckets = (
        deliver("delay_buckets", order_updates=batch_1).filter("orders > 0").collect()
    )
    assert_same_rows(
        initial_buckets,
        [("No Bucket", 1, None), ("1-3 Days", 1, 2.0), ("30+ Days", 1, 40.0)],
    )
    crash()
    batch_2 = [
        update(2, 1, order("moves", 3)),
        update(9, 2, order("stays", 20)),
        update(7, 3, order("tied", -100)),
    ]
    buckets = deliver("delay_buckets", order_updates=[*batch_2, *batch_1])
    assert buckets.count() == 6
    assert_same_rows(
        buckets.filter("orders > 0").collect(),
        [("No Bucket", 1, -100.0), ("1-3 Days", 2, 2.5)],
    )


def test_weekly_late_rate_includes_late_arriving_records(deliver, crash):
    deliver(
        "weekly_late_rate",
        market_orders=[order("a", 1), order("open", None), order("next year", 400)],
    )
    crash()
    windows = (
        deliver("weekly_late_rate", market_orders=[order("b", 0)])
        .filter("year(window_start) = 2023")
        .collect()
    )
    shared_windows = [(date(2023, 4, day), 2, 1, 50.0) for day in range(26, 31)] + [
        (date(2023, 5, 1), 2, 1, 50.0)
    ]
    assert_same_rows(
        windows,
        [
            (date(2023, 4, 25), 1, 0, 0.0),
            *shared_windows,
            (date(2023, 5, 2), 1, 1, 100.0),
        ],
    )


def test_seller_risk_updates_as_items_arrive(deliver, crash):
    batch_1 = [
        item("late", "recovers"),
        item("late", "idle"),
        item("unknown", "other"),
        item("late", None),
    ]
    assert (
        deliver("seller_risk", order_items=batch_1)
        .filter("seller_risk = 'High Risk'")
        .count()
        == 2
    )
    crash()
    assert_same_rows(
        deliver(
            "seller_risk",
            order_items=[*[item("fine", "recovers")] * 6, item("fine", "new")],
        ).collect(),
        [
            ("recovers", 20, 2, 10.0, "Low Risk"),
            ("idle", 2, 2, 100.0, "High Risk"),
            ("new", 3, 0, 0.0, "Low Risk"),
        ],
    )


def test_alert_is_emitted_once_regardless_of_arrival_order(deliver, crash):
    reviews = [
        review("order first", 2),
        review("review first", 2),
        review("fine", 1),
        review("never", 1),
    ]
    orders = [order("order first", 4), order("fine", 0)]
    alerts = deliver("late_review_alerts", market_orders=orders, order_reviews=reviews)
    assert alerts.drop("review_id").collect() == [("order first", 2, 4)]
    crash()
    non_alerting_reviews = [
        review("order first", 3, review_id="mild"),
        review("review first", None),
    ]
    next_reviews = [*reviews, review("order first", 1), *non_alerting_reviews]
    alerts = deliver(
        "late_review_alerts",
        market_orders=[order("review first", 9)],
        order_reviews=next_reviews,
    )
    assert_same_rows(
        alerts.drop("review_id").collect(),
        [("order first", 1, 4), ("review first", 2, 9)],
    )


def test_redelivered_payments_are_deduplicated(deliver, crash):
    null_type_payment = payment("late", 10.0, payment_type=None)
    deliver(
        "revenue_by_delay",
        order_payments=[
            null_type_payment,
            null_type_payment,
            payment("late", math.nan),
            payment("fine", 0.0),
        ],
    )
    crash()
    batch_2 = [
        null_type_payment,
        payment("late", 20.0),
        payment("fine", -0.0),
        payment("unknown", 5.0),
    ]
    assert_same_rows(
        deliver("revenue_by_delay", order_payments=batch_2).collect(),
        [
            (date(2023, 1, 1), True, 2, 30.0, 15.0),
            (date(2023, 2, 1), False, 1, 0.0, 0.0),
        ],
    )


def test_stream_uses_rocksdb_state_store_and_preserves_session_config(spark, tmp_path):
    (orders,) = read_tables(
        spark,
        write_marketplace(tmp_path / "tables", market_orders=[order("o")]),
        ORDERS,
    )
    landing_dir = tmp_path / "landing"
    original_conf = spark.conf.getAll
    landing_dir.mkdir()
    job = LiveRevenueByDelay(spark, str(tmp_path / "output"))
    (query,) = job.start(
        read_feed(spark, str(landing_dir), PAYMENTS), orders, every="200 milliseconds"
    )
    try:
        for count in (1, 2):
            write_rows(
                tmp_path / "export.parquet",
                PAYMENTS,
                [payment("o", float(value)) for value in range(count)],
            )
            (tmp_path / "export.parquet").rename(landing_dir / f"{count}.parquet")
            query.processAllAvailable()
            assert job.read().first().payments == count
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_stream_raises_when_lookup_tables_are_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="market_orders"):
        run_stream(spark, "revenue_by_delay", str(tmp_path), str(tmp_path / "output"))
