"""Near-duplicate detection with SimHash (Charikar, 2002), based on Hamming distance between 64-bit fingerprints.

Only distinct fingerprints are searched, so any number of exact duplicates costs a single row. ``pigeonhole`` plans the
search; this module indexes and probes the bit partitions and verifies the candidate pairs.
"""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.batches import map_texts
from delaylens.llm.documents import filter_documents, select_texts
from delaylens.llm.grouping import null_safe_lookup
from delaylens.llm.pigeonhole import (
    BITS,
    BitPartition,
    bit_mask,
    flip_masks,
    plan_search,
)
from delaylens.operators.components import connected_components
from delaylens.sources.scratch import materialize

_SEED = 42
# Fingerprints in oversized buckets expand to every value within half the distance: 65 at distance 2, and 43,745 at 6.
_MAX_HAMMING_DISTANCE = 6


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` of the full text, as a signed long, for every input row.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Each shingle, including duplicates, is hashed
    with XXH64, and a bit is set if over half of the hashes have it set. A text shorter than ``shingle_words`` forms a
    single shingle. A null text, or one without words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        values = [
            _fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "fingerprint": np.array(values, np.int64)}

    return map_texts(
        select_texts(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits (0 to 6). Texts without
    words are matched like any others. Duplicate rows count as one document, and rows with a null id are excluded.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {_MAX_HAMMING_DISTANCE} bits, not {max_distance}"
        )
    doc_fingerprints = materialize(
        fingerprint_documents(
            docs.filter("doc_id IS NOT NULL"), shingle_words
        ).distinct()
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    edges = build_hamming_edges(
        distinct.select("fingerprint"),
        plan_search(distinct, max_distance),
        max_distance,
    )
    components = connected_components(edges).withColumnRenamed("vertex", "fingerprint")
    members = materialize(components.join(distinct, "fingerprint"))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    connected = null_safe_lookup(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )

    assignments = distinct.join(connected, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return null_safe_lookup(doc_fingerprints, assignments, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id per ``find_near_duplicates`` group and all rows with a null id."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_documents(docs, groups, F.col("doc_id") == F.col("component_id"))


def build_hamming_edges(
    fingerprints: DataFrame,
    plan: Sequence[BitPartition],
    max_distance: int,
    crowded_above: int = 128,
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connectivity as all distinct fingerprint pairs within ``max_distance``.

    Pairwise comparison within a bucket is quadratic, so buckets with more than ``crowded_above`` members are not
    probed. Connectivity is preserved: a close pair is found if either fingerprint is in a normal-sized bucket of the
    partition on which they match. Otherwise both are in oversized buckets, and ``_build_midpoint_edges`` connects
    them at linear cost.
    """
    active_partitions = [
        (partition_id, partition)
        for partition_id, partition in enumerate(plan)
        if partition.threshold >= 0
    ]

    def build_bucket_keys(alias: str, probing: bool) -> DataFrame:
        key_specs = [
            (partition_id, bit_mask(bits), flip)
            for partition_id, (bits, threshold) in active_partitions
            for flip in flip_masks(bits, threshold if probing else 0)
        ]
        exploded = fingerprints.select(
            "fingerprint",
            F.inline(F.arrays_zip(*map(_long_array_literal, zip(*key_specs)))).alias(
                "part", "mask", "flip"
            ),
        )
        return exploded.selectExpr(
            f"fingerprint AS {alias}", "part", "(fingerprint & mask) ^ flip AS bucket"
        )

    index = build_bucket_keys("b", probing=False)
    join_keys = ["part", "bucket"]
    oversized_buckets = materialize(
        index.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > crowded_above)
        .drop("count")
    )
    candidates = null_safe_lookup(
        build_bucket_keys("a", probing=True), oversized_buckets, join_keys, "left_anti"
    ).join(
        null_safe_lookup(index, oversized_buckets, join_keys, "left_anti"), join_keys
    )
    verified = candidates.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    )
    oversized_bucket_members = (
        null_safe_lookup(index, oversized_buckets, join_keys, "left_semi")
        .select(F.col("b").alias("fingerprint"))
        .distinct()
    )
    return verified.select("a", "b").unionByName(
        _build_midpoint_edges(oversized_bucket_members, max_distance)
    )


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints through shared Hamming midpoints, avoiding pairwise comparison.

    Any pair within ``max_distance`` has a midpoint within half that distance of one fingerprint (rounded down) and of
    the other (rounded up). All fingerprints that reach a midpoint are connected to the smallest one within the
    rounded-down radius. Each window partition is bounded by the size of one fingerprint's Hamming neighbourhood.
    """
    flips = _long_array_literal(flip_masks(range(BITS), (max_distance + 1) // 2))
    neighbours = fingerprints.select(
        F.col("fingerprint").alias("a"), F.explode(flips).alias("flip")
    )
    midpoint_window = Window.partitionBy(F.col("a").bitwiseXOR(F.col("flip")))
    representative = F.min(
        F.when(F.bit_count("flip") <= max_distance // 2, F.col("a"))
    ).over(midpoint_window)
    return neighbours.select("a", representative.alias("b")).filter("a != b")


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant long array, sending all values to the JVM in a single call."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]
