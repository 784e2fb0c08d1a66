"""Test the models against reference solutions, holdout data and synthetic data with known patterns."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from delaylens.definitions import load_query
from delaylens.models.complaints import review_complaint_topics
from delaylens.models.delivery import CUTOFF, delivery_days_model, late_delivery_model
from delaylens.models.low_reviews import low_review_model
from delaylens.models.seller_effects import seller_adjusted_delay
from delaylens.models.seller_profiles import seller_clusters
from delaylens.session import parallel_map
from delaylens.sources.schemas import APPROVED, DELIVERED, PURCHASED, SHIPPED
from tests.comparison import assert_same_rows, sql_records
from tests.marketplace import make_dirty_marketplace, order, review, write_marketplace


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def sql_to_pandas(query: str, folder: str) -> pd.DataFrame:
    return pd.DataFrame(sql_records(query, folder))


def split_orders(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    orders = sql_to_pandas(load_query("order_delays"), folder).set_index("order_id")
    return orders[orders[PURCHASED] < CUTOFF], orders[orders[PURCHASED] >= CUTOFF]


def read_evaluation(model_folder: Path) -> dict:
    return json.loads((model_folder / "evaluation.json").read_text())


def test_late_delivery_model_meets_holdout_auc_threshold(
    spark, large_sample_folder, tmp_path
):
    scored = (
        late_delivery_model(spark, large_sample_folder, str(tmp_path))
        .toPandas()
        .set_index("order_id")
    )
    _, holdout = split_orders(large_sample_folder)
    assert (
        sorted(scored.index) == sorted(holdout.index)
        and scored.late_probability.between(0, 1).all()
    )

    is_late = holdout.delivery_delay_days.dropna() > 0
    assert scored.is_late.dropna().to_dict() == is_late.to_dict()
    ranks = scored.late_probability[is_late.index].rank()
    auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
    assert auc >= 0.65
    assert read_evaluation(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=1e-3)


def test_delivery_days_model_beats_median_baseline(
    spark, large_sample_folder, tmp_path
):
    scored = (
        delivery_days_model(spark, large_sample_folder, str(tmp_path))
        .toPandas()
        .set_index("order_id")
    )
    train, holdout = split_orders(large_sample_folder)
    assert (
        sorted(scored.index) == sorted(holdout.index)
        and scored.predicted_days.between(0, 365).all()
    )

    mae = (scored.predicted_days - holdout.delivery_days).abs().mean()
    baseline_mae = (train.delivery_days.median() - holdout.delivery_days).abs().mean()
    assert mae <= 0.97 * baseline_mae
    metrics = read_evaluation(tmp_path)
    assert (
        metrics["mean_absolute_error"],
        metrics["median_baseline_error"],
    ) == pytest.approx((mae, baseline_mae))


@pytest.mark.parametrize("model", [late_delivery_model, delivery_days_model])
def test_predictions_have_no_post_purchase_data_leakage(
    spark, odd_folder, tmp_path, model
):
    tables = make_dirty_marketplace()
    for row in tables["market_orders"]:
        if (row[PURCHASED] or "") >= CUTOFF:
            row.update(dict.fromkeys(("order_status", APPROVED, SHIPPED, DELIVERED)))
    folders = [odd_folder, write_marketplace(tmp_path, **tables)]
    full, masked = parallel_map(
        spark,
        lambda path: {row[0]: row[2] for row in model(spark, path).collect()},
        folders,
    )
    assert full and full == pytest.approx(masked)


def test_models_handle_sparse_and_empty_input(spark, sparse_folder, empty_folder):
    expected_counts = {
        late_delivery_model: 1,
        delivery_days_model: 1,
        low_review_model: 0,
        seller_adjusted_delay: 0,
        seller_clusters: 0,
        review_complaint_topics: 0,
    }

    def count_complete_rows(model) -> list[int]:
        return [
            model(spark, folder).dropna().count()
            for folder in (sparse_folder, empty_folder)
        ]

    assert parallel_map(spark, count_complete_rows, expected_counts) == [
        [n, 0] for n in expected_counts.values()
    ]


def test_low_review_coefficients_match_newtons_method(spark, folder):
    orders = sql_to_pandas(
        f"""SELECT delivery_delay_days AS delay, min(review_score) <= 2 AS is_bad,
                   (SELECT count(*) FROM order_items WHERE order_id = o.order_id) AS lines
            FROM ({load_query("order_delays")}) o JOIN order_reviews USING (order_id)
            WHERE delay IS NOT NULL AND review_score IS NOT NULL GROUP BY o.order_id, delay""",
        folder,
    )
    design = np.column_stack(
        [
            np.ones(len(orders)),
            orders.delay > 0,
            orders.delay.clip(0, 30),
            np.log1p(orders.lines),
        ]
    )
    penalty = np.diag([0, 1, 1, 1])
    coefficients = np.zeros(4)
    for _ in range(30):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (probability - orders.is_bad) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            design.T * probability * (1 - probability) @ design + penalty, gradient
        )

    fitted = {row.term: row for row in low_review_model(spark, folder).collect()}
    terms = [
        fitted[term] for term in ("intercept", "is_late", "days_late", "log_items")
    ]
    assert [row.coefficient for row in terms] == pytest.approx(coefficients, abs=1e-3)
    assert {row.orders for row in terms} == {len(orders)}


def test_seller_effects_match_closed_form_ridge_solution(spark, folder):
    shipments = sql_to_pandas(
        f"""SELECT seller_id, customer_state, delivery_delay_days AS delay
            FROM ({load_query("shipments")}) JOIN market_customers USING (customer_id)""",
        folder,
    ).dropna()
    seller_dummies = pd.get_dummies(shipments.seller_id)
    design = np.hstack(
        [seller_dummies, pd.get_dummies(shipments.customer_state)]
    ).astype(float)
    centered_delay = shipments.delay - shipments.delay.mean()
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ centered_delay
    )

    rows = seller_adjusted_delay(spark, folder).collect()
    actual = {row.seller_id: row.seller_effect_days for row in rows}
    assert actual == pytest.approx(dict(zip(seller_dummies, effects)), abs=0.01)
    assert_same_rows(
        (row[:3] for row in rows),
        shipments.groupby("seller_id").delay.agg(["size", "mean"]).itertuples(),
    )


def test_seller_clusters_are_compact_and_ordered_by_late_rate(
    spark, large_sample_folder
):
    sellers = seller_clusters(spark, large_sample_folder).toPandas()
    features = sellers.iloc[:, 1:4].assign(
        total_revenue=np.log1p(sellers.total_revenue)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(sellers.cluster_id).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.percentage_late_deliveries.is_monotonic_increasing
    )

    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == sellers.cluster_id).mean() >= 0.98
    assert (
        distances[np.arange(len(sellers)), sellers.cluster_id - 1].sum()
        <= 0.55 * (features**2).to_numpy().sum()
    )


def test_complaints_are_extracted_and_compared_by_lateness(spark, tmp_path):
    # Synthetic review comments. In the last one, the complaint follows a long preamble.
    comments = [
        *[(5, 1, "Hello. Never arrived!")] * 6,
        *[(0, 2, "hello, the BOX was   crushed")] * 3,
        *[(0, 5, "Hello. Lovely colour")] * 10,
        (
            0,
            1,
            "hello. " + ". ".join(f"aside{i}" for i in range(300)) + ". never arrived",
        ),
    ]
    folder = write_marketplace(
        tmp_path,
        market_orders=[
            order(f"o{index}", delay) for index, (delay, _, _) in enumerate(comments)
        ],
        order_reviews=[
            review(f"o{index}", score, review_comment_message=text)
            for index, (_, score, text) in enumerate(comments)
        ],
    )
    expected = [
        ("never arrived", 7, 6, 1, 100.0, 25.0, 4.0),
        ("the box was crushed", 3, 0, 3, 0.0, 75.0, 0.0),
    ]
    assert_same_rows(review_complaint_topics(spark, folder).collect(), expected)


def test_long_complaints_with_shared_prefix_are_not_merged(spark, tmp_path):
    # Synthetic review comments.
    prefix = "the parcel was left outside in the rain and"
    comments = [f"{prefix} got stolen"] * 3 + [
        f"sadly{i} {prefix} was ruined" for i in range(2)
    ]
    folder = write_marketplace(
        tmp_path,
        market_orders=[order(f"o{index}", 1) for index in range(len(comments))],
        order_reviews=[
            review(f"o{index}", 1, review_comment_message=text)
            for index, text in enumerate(comments)
        ],
    )
    actual = (
        review_complaint_topics(spark, folder).select("complaint", "reviews").collect()
    )
    assert dict(actual) == {f"{prefix} got stolen": 3, f"{prefix} was ruined": 2}


def count_complaints(
    spark, tmp_path, negative: list[str], positive: list[str], min_share: float
) -> dict[str, int]:
    reviews = [(1, text) for text in negative] + [(5, text) for text in positive]
    folder = write_marketplace(
        tmp_path,
        market_orders=[order(f"o{n}", 1) for n in range(len(reviews))],
        order_reviews=[
            review(f"o{n}", score, review_comment_message=text)
            for n, (score, text) in enumerate(reviews)
        ],
    )
    return dict(
        review_complaint_topics(spark, folder, min_share)
        .select("complaint", "reviews")
        .collect()
    )


def test_long_complaint_support_includes_longer_complaints_containing_it(
    spark, tmp_path
):
    # Synthetic review comments. Minimum support is four of the nine clauses.
    phrase = "the parcel was left outside in the rain all night"
    negative = [f"{phrase} and got stolen"] * 6 + [
        f"{phrase} ending{i}" for i in range(3)
    ]
    assert count_complaints(spark, tmp_path, negative, [], 0.4) == {
        f"{phrase} and got stolen": 6,
        phrase: 3,
    }


def test_long_complaint_is_extracted_despite_overlapping_complaints(spark, tmp_path):
    # Synthetic review comments. Minimum support is three of the eight clauses.
    tail = "left outside in the rain all night"
    phrase = f"the parcel was {tail}"
    negative = [
        f"{prefix} {suffix}"
        for prefix in (phrase, tail)
        for suffix in ("long", "again")
    ] * 2
    assert count_complaints(spark, tmp_path, negative, [], 0.3) == {
        phrase: 4,
        f"{tail} long": 2,
        f"{tail} again": 2,
    }


def test_long_complaint_can_share_prefix_with_positive_reviews(spark, tmp_path):
    # Synthetic review comments.
    prefix = "the parcel came on the promised day and was"
    actual = count_complaints(
        spark, tmp_path, [f"{prefix} empty"] * 3, [f"{prefix} perfect"] * 3, 0.005
    )
    assert actual == {f"{prefix} empty": 3}


def test_repeated_phrase_counts_once_per_clause(spark, tmp_path):
    # Synthetic review comments.
    shorter, longer = (" ".join(["bad"] * count) for count in (600, 1000))
    assert count_complaints(spark, tmp_path, [shorter, longer], [], 0.005) == {
        shorter: 2
    }
