"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from delaylens.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    group_bits,
    plan_search,
)
from delaylens.llm.queries import near_copy_groups
from delaylens.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint_documents,
    build_hamming_edges,
)
from delaylens.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_texts,
    with_clashing_columns,
)

PLANS = {
    "even": (2, [(range(0, 21), 0), (range(21, 42), 0), (range(42, 64), 0)]),
    "unequal": (2, [(range(0, 10), -1), (range(10, 30), 0), (range(30, 64), 1)]),
    "odd distance": (3, [(range(0, 64, 2), 1), (range(1, 64, 2), 1)]),
}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_prose(0, 30_000)]
    actual = {
        doc_id: value % 2**64
        for doc_id, value in fingerprint_documents(
            make_documents(spark, texts)
        ).collect()
    }
    assert actual == dict(enumerate(map(plain_fingerprint, texts)))


@pytest.mark.parametrize("name", PLANS)
def test_connected_components_match_brute_force_with_oversized_buckets(spark, name):
    max_distance, partitions = PLANS[name]
    rng, fingerprints = random.Random(0), set()
    for cluster_size in [120, *[2, 3, 5, 9] * 12]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
            )
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = create_literal_table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    plan = [BitPartition(tuple(bits), threshold) for bits, threshold in partitions]
    edges = (
        build_hamming_edges(fingerprints_df, plan, max_distance, crowded_above=4)
        .distinct()
        .collect()
    )
    assert all(brute_force_pairs(edge, max_distance) for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_pairs(fingerprints, max_distance)
    )


def test_threshold_allocation_minimizes_cost():
    rng = random.Random(0)
    for max_distance, num_partitions in itertools.product(range(5), range(1, 5)):
        costs = [
            sorted(rng.randint(1, 99) for _ in range(max_distance + 1))
            for _ in range(num_partitions)
        ]
        candidates = itertools.product(
            range(-1, max_distance + 1), repeat=num_partitions
        )
        feasible = [
            candidate
            for candidate in candidates
            if sum(candidate) == max_distance - num_partitions + 1
        ]
        total_costs = {
            candidate: sum(row[t] for row, t in zip(costs, candidate) if t >= 0)
            for candidate in feasible
        }
        cost, thresholds = allocate_thresholds(costs, max_distance)
        assert cost == total_costs[thresholds] == min(total_costs.values())


def test_correlated_bits_share_a_partition():
    is_odd = np.arange(64) % 2
    assert set(map(frozenset, group_bits(np.outer(is_odd, is_odd) * 1.0, 2))) == {
        frozenset(range(1, 64, 2)),
        frozenset(range(0, 64, 2)),
    }


def test_search_plan_skips_low_entropy_partitions(spark):
    correlated_bits = F.when(F.col("id") % 2 == 0, -(2**16)).otherwise(0)
    fingerprints_df = spark.range(20_000).select(
        F.xxhash64("id")
        .bitwiseAND(2**16 - 1)
        .bitwiseOR(correlated_bits)
        .alias("fingerprint")
    )
    plan = plan_search(fingerprints_df.distinct(), 2)
    assert sorted(bit for bits, _ in plan for bit in bits) == list(range(64))
    assert [(set(bits), threshold) for bits, threshold in plan if threshold >= 0] == [
        (set(range(16)), 2)
    ]


def test_deduplication_keeps_one_document_per_group(cramped_spark):
    long_text = generate_prose(1, 4000)
    rows = [(doc_id, generate_prose(0)) for doc_id in range(10, 80)]
    rows += [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, long_text.upper()),
        (4, None),
        (5, " "),
        (6, generate_prose(2)),
        (6, generate_prose(2)),
    ]
    docs = with_clashing_columns(
        make_documents(cramped_spark, [*rows, (None, long_text)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        4,
        6,
        6,
        10,
    ]


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_near_copy_groups_match_brute_force(spark, sample_folder):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in read_texts(sample_folder).items()
    }
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    components = reference_components(min_doc_ids, brute_force_pairs(min_doc_ids, 2))
    expected = [
        (doc_id, f"{value:016x}", min(map(min_doc_ids.get, components[value])))
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(near_copy_groups(spark, sample_folder).collect()) == sorted(expected)
