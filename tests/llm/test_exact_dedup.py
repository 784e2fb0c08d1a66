"""Test exact deduplication against handwritten cases and the reference SQL."""

from pathlib import Path

import duckdb

from delaylens.definitions import load_query
from delaylens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from delaylens.llm.queries import exact_copy_groups
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents, with_clashing_columns

LONG_PREFIX = "x" * 300_000
ROWS = [
    (1, "ab cd"),
    (2, "a\tb\n c\x0b\x0c\rd"),
    (3, "abcd      "),
    (4, "abce"),
    (5, "ab cd"),
    (6, None),
    (7, ""),
    (8, LONG_PREFIX + "1"),
    (9, LONG_PREFIX + "2"),
    (10, "only once"),
    (10, "only once"),
    (None, "ab cd"),
    *((doc_id, "hot") for doc_id in range(100, 200)),
]


def test_documents_are_resolved_at_earliest_possible_stage(cramped_spark):
    expected = [
        (1, 2, 3, False, 1, "content"),
        (2, 2, 3, True, 1, "content"),
        (3, 2, 3, False, 1, "content"),
        (4, 4, 1, True, 1, "prefix"),
        (5, 5, 1, True, 1, "length"),
        (6, 6, 2, True, 1, "content"),
        (7, 6, 2, False, 1, "content"),
        (8, 8, 1, True, 1, "content"),
        (9, 9, 1, True, 1, "content"),
        (10, 10, 1, True, 2, "length"),
        *(
            (doc_id, 100, 100, doc_id == 100, 1, "content")
            for doc_id in range(100, 200)
        ),
    ]
    assert (
        sorted(
            find_exact_duplicates(
                with_clashing_columns(make_documents(cramped_spark, ROWS))
            ).collect()
        )
        == expected
    )


def test_keeps_one_row_per_group_with_all_columns(cramped_spark):
    docs = with_clashing_columns(make_documents(cramped_spark, ROWS))
    deduplicated = drop_exact_duplicates(docs, ignore_white_space=False)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        9,
        10,
        100,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{Path(sample_folder, 'documents.parquet')}'"
        )
        expected = connection.execute(load_query("exact_copy_groups")).fetchall()
    assert_same_rows(exact_copy_groups(spark, sample_folder).collect(), expected)
