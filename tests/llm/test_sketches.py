"""Tests for bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from delaylens.llm.sketches import (
    BottomK,
    sketch_to_hex,
    compare_texts,
    merge_sketches,
    sketch_documents,
)
from delaylens.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    plan_text,
    generate_prose,
    with_clashing_columns,
)


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def compare_sketches(spark, pairs, sketcher=BottomK()):
    similarity_df = compare_texts(
        create_literal_table(spark, pairs, "a string, b string"), "a", "b", sketcher
    )
    return similarity_df.select(
        "resemblance", "containment", "distinct_shingles"
    ).collect()


def exact_similarity(text_a: str, text_b: str) -> tuple[float, float, int]:
    a, b = shingles(text_a), shingles(text_b)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_short_texts_are_compared_exactly(spark):
    pairs = [
        ("a b c d e f g", "A  b c d e f\nx"),
        ("a b", "a b"),
        ("a b", "ab"),
        (generate_prose(1, 30), generate_prose(1, 60)),
    ]
    assert compare_sketches(spark, pairs) == [exact_similarity(*pair) for pair in pairs]


def test_long_text_estimates_are_within_sampling_error(spark):
    shared_text = generate_prose(0, 4000)
    pairs = [
        (
            f"{shared_text} {generate_prose(n, 1000 * n)}",
            f"{generate_prose(10 + n, 2000)} {shared_text}",
        )
        for n in range(1, 7)
    ]
    for (resemblance, containment, count), pair in zip(
        compare_sketches(spark, pairs, BottomK(size=1024)), pairs
    ):
        assert (resemblance, containment) == pytest.approx(
            exact_similarity(*pair)[:2], abs=0.05
        )
        assert count == pytest.approx(exact_similarity(*pair)[2], rel=0.1)


def test_blank_texts_match_each_other_and_are_contained_in_any_text(spark):
    assert compare_sketches(spark, [(None, " "), ("", "word"), ("word", None)]) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_containment_is_null_outside_hash_range_of_longer_text_sketch(spark):
    assert (
        compare_sketches(
            spark, [("just three words", generate_prose(0, 5000))], BottomK(size=2)
        )[0][1]
        is None
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_prose(3, 3000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, len(words), 100)
    ]
    merged_df = merge_sketches(
        sketch_documents(make_documents(spark, [*chunks, (2, None), (None, "x")])),
        ["doc_id"],
    )
    expected_df = sketch_documents(
        make_documents(spark, [(1, " ".join(words)), (2, ""), (None, "x")])
    )
    assert dict(merged_df.collect()) == dict(
        expected_df.select("doc_id", "sketch").collect()
    )


def test_sketches_every_row_without_python_udfs(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    sketches_df = sketch_documents(with_clashing_columns(make_documents(spark, rows)))
    result = sketches_df.select("sketch", sketch_to_hex(F.col("sketch"))).collect()
    assert len(result) == len(rows) and "Python" not in plan_text(sketches_df)
    assert all(
        sketch_hex == "".join(f"{value:016x}" for value in sorted(set(sketch)))
        for sketch, sketch_hex in result
    )
    assert sketch_documents(make_documents(spark, [])).collect() == []
