"""Tests for raking, checked against target marginals and a NumPy reference, and for the resulting sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylens.llm.mixing import (
    Mixture,
    apply_mixture,
    fit_mixture,
    mixture_report,
    plan_mixture,
    profile_documents,
    fit_rates_by_raking,
    derive_topic,
)
from delaylens.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    plan_text,
    generate_prose,
    with_clashing_columns,
)

PROFILE_SCHEMA = "doc_id long, source string, n_tokens long"


def planned(plan, mixture) -> dict:
    return {
        (row.dimension, row.value): row
        for row in mixture_report(plan, mixture).collect()
    }


def test_raking_rates_match_numpy_reference(cramped_spark):
    tokens = np.random.default_rng(0).integers(500, 1000, (4, 3, 2))
    shares = [
        np.array([0.1, 0.2, 0.3, 0.4]),
        np.array([0.5, 0.3, 0.2]),
        np.array([0.7, 0.3]),
    ]
    fitted = tokens * 1.0
    for _ in range(100):
        for axis, share in enumerate(shares):
            marginal = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
            fitted *= 0.1 * tokens.sum() * share.reshape(marginal.shape) / marginal

    cells = [
        (list(map(str, cell)), int(count)) for cell, count in np.ndenumerate(tokens)
    ]
    targets = {
        name: dict(enumerate(share.tolist())) for name, share in zip("abc", shares)
    }
    rates = fit_rates_by_raking(
        create_literal_table(cramped_spark, cells, "cell array<string>, n_tokens long"),
        Mixture(targets, 0.1),
    )
    actual = {tuple(map(int, cell)): rate for cell, rate in rates.collect()}
    assert actual == pytest.approx(dict(np.ndenumerate(fitted / tokens)), rel=1e-3)


def test_sampling_meets_targets_for_correlated_dimensions(spark):
    profiles = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'small', 'hot') AS source",
        "IF(id % 6 = 0 OR id % 5 = 0, NULL, 'en') AS lang",
        "10 + id % 7 AS n_tokens",
    )
    mixture = Mixture({"source": 0.0, "lang": {"en": 3, None: 1}}, token_share=0.3)
    report = planned(plan_mixture(profiles, mixture), mixture)
    token_budget = 0.3 * sum(row.available for row in report.values()) / 2
    shares = {
        ("source", "small"): 0.5,
        ("source", "hot"): 0.5,
        ("lang", "en"): 0.75,
        ("lang", None): 0.25,
    }
    assert {
        key: row.planned / token_budget for key, row in report.items()
    } == pytest.approx(shares, abs=1e-3)
    assert {
        key: row.drawn / token_budget for key, row in report.items()
    } == pytest.approx(shares, abs=0.02)


def test_redistributes_shortfall_and_excludes_values_without_targets(spark):
    rows = [(1, "scarce", 10), (2, "b", 400), (3, "c", 400), (4, "unnamed", 190)]
    rows += [(2, "b", 400), (5, "b", None), (None, "c", -3)]
    plan = by_id(
        plan_mixture(
            create_literal_table(spark, rows, PROFILE_SCHEMA),
            Mixture({"source": {"scarce": 5, "b": 3, "c": 2}}),
        )
    )
    expected_rates = {
        1: 1,
        2: 294 / 400,
        3: 196 / 400,
        4: 0,
        5: 294 / 400,
        None: 196 / 400,
    }
    assert {doc_id: row.rate for doc_id, row in plan.items()} == pytest.approx(
        expected_rates
    )
    assert (plan[1].copies, plan[4].copies) == (1, 0)


def test_upsampling_respects_max_copies_and_preserves_columns(spark):
    profiles = create_literal_table(
        spark, [(0, "a", 10), (1, "b", 30), (2, "c", 20)], PROFILE_SCHEMA
    )
    mixture = Mixture({"source": {"a": 9, "b": 1}}, token_share=1, max_copies=3)
    docs = with_clashing_columns(
        make_documents(
            spark, [(0, "a"), (1, "b"), (2, "c"), (3, "without a rate"), (None, "b")]
        )
    )
    mixed_df = apply_mixture(
        docs, fit_mixture(profiles, mixture), mixture, source=F.col("text")
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {0: 3, 1: 1, None: 1}


def test_sampling_matches_plan_without_shuffle(spark):
    docs = create_literal_table(
        spark,
        [(seed, generate_prose(seed, 20)) for seed in range(100)],
        "doc_id long, text string",
    )
    mixture = Mixture({"topic": 0.5})
    mixed_df = apply_mixture(
        docs,
        fit_mixture(profile_documents(docs), mixture),
        mixture,
        topic=derive_topic("text"),
    )
    expected = by_id(
        plan_mixture(profile_documents(docs), mixture).filter("copies = 1")
    )
    assert by_id(mixed_df).keys() == expected.keys() and 30 < len(expected) < 70
    assert "Exchange hashpartitioning" not in plan_text(mixed_df)


def test_last_dimension_takes_precedence_when_targets_conflict(spark):
    profiles = create_literal_table(
        spark, [(0, "a", 100), (1, "b", 100)], PROFILE_SCHEMA
    ).withColumn("lang", F.col("source"))
    plan = by_id(
        plan_mixture(
            profiles, Mixture({"source": {"a": 9, "b": 1}, "lang": {"a": 1, "b": 3}})
        )
    )
    assert (plan[0].rate, plan[1].rate) == pytest.approx((0.25, 0.75))


def test_profiles_count_all_words_and_topic_ignores_word_order(spark):
    long_text = generate_prose(0, 30_000)
    texts = [*EDGE_CASE_TEXTS[:5], long_text, " ".join(reversed(long_text.split()))]
    profiles = profile_documents(
        with_clashing_columns(make_documents(spark, texts)), "odd.name"
    )
    rows = sorted(profiles.collect())
    assert [row.n_tokens for row in rows] == [0, 0, 0, 1, 2, 30_000, 30_000]
    assert [row.topic for row in rows] == [None] * 5 + [rows[5].topic] * 2 and rows[
        5
    ].topic in range(8)
    assert "Python" not in plan_text(profiles)


def test_empty_input_returns_empty_plan_and_negative_targets_raise(spark):
    assert (
        plan_mixture(
            create_literal_table(spark, [], PROFILE_SCHEMA), Mixture({"source": 0.5})
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        Mixture({"source": {"a": -1}})


def test_profiles_use_existing_topic_and_token_count_columns_when_requested(spark):
    docs = make_documents(spark, ["two words"]).selectExpr(
        "*", "'own' AS topic", "7 AS n_tokens"
    )
    column_sets = [(), ("topic",), ("n_tokens",), ("topic", "n_tokens")]
    profiles = [
        profile_documents(docs, *columns).select("topic", "n_tokens").first()
        for columns in column_sets
    ]
    assert profiles == [(None, 2), ("own", 2), (None, 7), ("own", 7)]
