"""Tests for the quality classifier on held-out labels, and for site priors against a closed-form solution."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from delaylens.llm.documents import read_documents, read_labels
from delaylens.llm.quality import (
    SiteSpread,
    drop_low_quality,
    score_quality,
    parse_host_and_path,
    with_site_priors,
)
from delaylens.llm.text_classifier import TextClassifier
from delaylens.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_prose,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"
OBSERVATION_SCHEMA = "doc_id long, host string, path string, goodness double"


def compute_site_spread(observations_df) -> SiteSpread:
    agg_exprs = [
        "double(count(*)) AS size",
        "sum(goodness) AS total",
        "sum(goodness * goodness) AS squares",
    ]
    return SiteSpread.of(
        observations_df.groupBy("host", "path").agg(*map(F.expr, agg_exprs))
    )


def make_nested_sample(num_hosts: int) -> list[tuple]:
    rng, rows = random.Random(num_hosts), []
    for host in range(num_hosts):
        host_mean = rng.gauss(0.6, 0.2)
        for path in range(rng.randint(1, 5)):
            path_mean = rng.gauss(host_mean, 0.1)
            for _ in range(rng.randint(1, 8)):
                site = (str(index) if index else None for index in (host, path))
                rows.append((len(rows), *site, rng.gauss(path_mean, 0.15)))
    return rows


def test_classifies_held_out_documents_accurately(spark, sample_folder):
    train_labels = read_labels(spark, sample_folder).filter("doc_id % 2 = 0")
    scores = by_id(score_quality(read_documents(spark, sample_folder), train_labels))
    held_out = [
        row
        for row in pq.read_table(Path(sample_folder, "labels.parquet")).to_pylist()
        if row["doc_id"] % 2
    ]
    predictions_by_label = [
        [scores[row["doc_id"]].kept for row in held_out if row["quality"] == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[1]) >= 0.97
        and np.mean(predictions_by_label[0]) <= 0.15
    )


def test_training_samples_exactly_max_rows(spark):
    examples = spark.range(5_000).selectExpr(
        "id AS doc_id", "array(float(id % 2)) AS features", "id % 2 AS label"
    )
    classifier = TextClassifier.fit(examples, max_rows=101)
    positive_count = 101 / (1 + np.exp(-classifier.training_log_odds))
    assert (
        positive_count == pytest.approx(round(positive_count))
        and classifier.weights[0] > 5
    )


def test_recovers_variance_components(spark):
    spread = compute_site_spread(
        create_literal_table(spark, make_nested_sample(600), OBSERVATION_SCHEMA)
    )
    estimates = (
        spread.mean,
        spread.between_hosts,
        spread.between_paths,
        spread.within_paths,
    )
    assert estimates == pytest.approx((0.6, 0.2**2, 0.1**2, 0.15**2), rel=0.15)


def test_priors_match_leave_one_out_best_linear_prediction(cramped_spark):
    rows = make_nested_sample(8)
    observations_df = create_literal_table(cramped_spark, rows, OBSERVATION_SCHEMA)
    spread = compute_site_spread(observations_df)
    priors = by_id(with_site_priors(observations_df))
    host_cov = (
        np.array([[a[1] == b[1] for b in rows] for a in rows]) * spread.between_hosts
    )
    path_cov = (
        host_cov
        + np.array([[a[1:3] == b[1:3] for b in rows] for a in rows])
        * spread.between_paths
    )
    total_cov = path_cov + np.eye(len(rows)) * spread.within_paths
    deviations = np.array([row[3] for row in rows]) - spread.mean
    for doc_id in range(len(rows)):
        others_mask = np.arange(len(rows)) != doc_id
        weights = np.linalg.solve(
            total_cov[np.ix_(others_mask, others_mask)], deviations[others_mask]
        )
        expected = [
            spread.mean + cov[doc_id, others_mask] @ weights
            for cov in (host_cov, path_cov)
        ]
        assert [priors[doc_id].host_prior, priors[doc_id].path_prior] == pytest.approx(
            expected
        )


def test_site_prior_separates_identical_texts_and_unseen_site_uses_corpus_prior(spark):
    rows = [
        (doc_id, generate_prose(0), f"host{doc_id % 8}", "en") for doc_id in range(160)
    ] + [(999, generate_prose(0), "new", "en")]
    labels = [(doc_id, int(doc_id % 8 > 1)) for doc_id in range(120)]
    docs = create_literal_table(spark, rows, DOCUMENT_SCHEMA).coalesce(2)
    scores = by_id(
        score_quality(docs, create_literal_table(spark, labels, LABEL_SCHEMA))
    )
    assert [scores[doc_id].kept for doc_id in range(120, 160)] == [
        doc_id % 8 > 1 for doc_id in range(120, 160)
    ]
    assert scores[999].path_prior == pytest.approx(0.75, abs=0.01)


def test_handles_edge_case_rows_and_labels(spark):
    # Synthetic low-quality documents.
    low_quality = [
        (100 + seed, generate_prose(seed).upper().replace(" ", "!! "), "a", None)
        for seed in range(20)
    ]
    high_quality = [
        (seed, generate_prose(seed, 60 + seed), None, "en") for seed in range(40)
    ]
    edge_cases = [
        (200, None, "a", "en"),
        (201, " \n", None, None),
        (None,) * 4,
        (202, generate_prose(0, 40_000), "b", "en"),
    ]
    labels = [
        (row[0], int(row in high_quality)) for row in high_quality[5:] + low_quality[5:]
    ] + [(0, None), (1, 0), (1, 1), (None, 1)]
    docs = with_clashing_columns(
        create_literal_table(
            spark,
            [*high_quality, high_quality[0], *low_quality, *edge_cases],
            DOCUMENT_SCHEMA,
        ).coalesce(2)
    )
    filtered_df = drop_low_quality(
        docs, create_literal_table(spark, labels, LABEL_SCHEMA)
    )
    assert filtered_df.columns == docs.columns
    assert sorted(
        -1 if row.doc_id is None else row.doc_id for row in filtered_df.collect()
    ) == [-1, 0, *range(40), 202]


def test_single_class_labels_keep_all_non_blank_texts(spark):
    docs = create_literal_table(
        spark,
        [(doc_id, text, "a", "en") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        DOCUMENT_SCHEMA,
    )
    labels = create_literal_table(spark, [(4, 0), (5, 0)], LABEL_SCHEMA)
    scores = sorted(
        score_quality(docs.coalesce(1), labels)
        .select("doc_id", "score", "kept")
        .collect()
    )
    assert [row[1:] for row in scores] == [(0, False)] * 3 + [
        (pytest.approx(0.5), True)
    ] * (len(EDGE_CASE_TEXTS) - 3)
    assert score_quality(docs.limit(0), labels).collect() == []


def test_parses_host_and_path_from_urls(spark):
    urls = [
        ("https://WWW.Example.com/news/1?x=2",),
        ("http://example.org/page",),
        ("not an address",),
        (None,),
    ]
    sites = (
        create_literal_table(spark, urls, "url string")
        .select(*parse_host_and_path("url"))
        .collect()
    )
    assert sites == [
        ("example.com", "news"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
