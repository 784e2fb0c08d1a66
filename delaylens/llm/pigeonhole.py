"""Plan a Hamming distance search using the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into partitions and assign each a threshold of at least -1. If the sum of (threshold + 1) over all
partitions exceeds the maximum distance, any two fingerprints within that distance are within the threshold of at least
one partition. Every such plan finds all matching pairs; fingerprint statistics are only used to pick the cheapest.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm.batches import map_batches

BITS = 64
# Histograms are built per slice of a partition, so at most a few thousand counts are collected to the driver.
_SLICE_BITS = 8


class BitPartition(NamedTuple):
    """Bit positions and a candidate's maximum Hamming distance over them. A threshold of -1 skips the partition."""

    bits: tuple[int, ...]
    threshold: int


def plan_search(fingerprints: DataFrame, max_distance: int) -> list[BitPartition]:
    """Return the plan with the fewest estimated probes and candidates, given distinct ``fingerprint`` values."""
    num_fingerprints, correlations = bit_correlations(fingerprints)
    groupings = [
        group_bits(correlations, num_partitions)
        for num_partitions in range(1, min(max_distance + 2, BITS) + 1)
    ]
    slices = {
        bit_slice
        for grouping in groupings
        for bits in grouping
        for bit_slice in batched(bits, _SLICE_BITS)
    }
    probabilities = _distance_probabilities(fingerprints, sorted(slices))

    def estimate_costs(bits: tuple[int, ...]) -> list[float]:
        """Estimate the cost per fingerprint at each threshold from 0, assuming the slices are independent."""
        distance_cdf = np.cumsum(
            reduce(
                np.convolve,
                (probabilities[bit_slice] for bit_slice in batched(bits, _SLICE_BITS)),
            )
        )
        probes = np.cumsum(
            [float(math.comb(len(bits), flips)) for flips in range(max_distance + 1)]
        )
        return [
            probes[threshold]
            + num_fingerprints * distance_cdf[min(threshold, len(bits))]
            for threshold in range(max_distance + 1)
        ]

    plans = [
        (
            *allocate_thresholds(list(map(estimate_costs, grouping)), max_distance),
            grouping,
        )
        for grouping in groupings
    ]
    _, thresholds, grouping = min(plans)
    return list(map(BitPartition, grouping, thresholds))


def bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the absolute pairwise bit correlations. Constant bits count as correlated."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BITS * BITS + 1, np.int64)
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            ).astype(float)
            counts += np.append(bits.T @ bits, len(bits)).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(len(counts)), "together": counts})

    partial_counts = map_batches(
        fingerprints.select("fingerprint"),
        count_cooccurrences,
        "cell long, together long",
    )
    counts = np.zeros(BITS * BITS + 1)
    for cell, count in partial_counts.groupBy("cell").sum("together").collect():
        counts[cell] = count

    joint_probs = counts[:-1].reshape(BITS, BITS) / max(counts[-1], 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal())
    scale = np.outer(stddev, stddev)
    is_constant = stddev == 0
    correlations = np.divide(
        np.abs(covariance),
        scale,
        out=np.outer(is_constant, is_constant) * 1.0,
        where=scale > 0,
    )
    return int(counts[-1]), correlations


def group_bits(correlations: np.ndarray, num_partitions: int) -> list[tuple[int, ...]]:
    """Group bits into partitions of nearly equal size by greedily adding the most correlated unassigned bit.

    This concentrates low-selectivity bits in a few partitions, which threshold allocation can then deprioritize.
    """
    unassigned, grouping = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        bits: list[int] = []
        for _ in range(len(unassigned) // remaining):
            correlation_sums = correlations[np.ix_(unassigned, bits or unassigned)].sum(
                axis=1
            )
            bits.append(unassigned.pop(int(correlation_sums.argmax())))
        grouping.append(tuple(bits))
    return grouping


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its thresholds. ``costs[p][t]`` is the cost of partition p at threshold t.

    Uses dynamic programming over the partitions, tracking the cheapest allocation for each amount of budget spent.
    """
    budget = max_distance + 1
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())] + [(math.inf, ())] * budget
    for cost_by_threshold in costs:
        cost_by_allocation = [0.0, *cost_by_threshold]
        best = [
            min(
                (
                    best[spent - allocation][0] + cost_by_allocation[allocation],
                    (*best[spent - allocation][1], allocation - 1),
                )
                for allocation in range(spent + 1)
            )
            for spent in range(budget + 1)
        ]
    return best[budget]


def bit_mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def flip_masks(bits: Sequence[int], max_flips: int) -> list[int]:
    """Return a mask for every combination of at most ``max_flips`` of the bits, starting with the zero mask."""
    return [
        bit_mask(flipped_bits)
        for count in range(max_flips + 1)
        for flipped_bits in combinations(bits, count)
    ]


def _distance_probabilities(
    fingerprints: DataFrame, slices: Sequence[tuple[int, ...]]
) -> dict[tuple[int, ...], np.ndarray]:
    """Return each slice's Hamming distance distribution over all pairs of fingerprints."""
    masks = F.lit([bit_mask(bits) for bits in slices]).cast("array<long>")
    sliced = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("slice", "mask")
    )
    histogram = sliced.groupBy(
        "slice", F.col("fingerprint").bitwiseAND(F.col("mask"))
    ).count()
    slice_ids, values, counts = np.array(histogram.collect(), np.int64).reshape(-1, 3).T

    probabilities = {}
    for slice_id, bits in enumerate(slices):
        in_slice = slice_ids == slice_id
        frequencies = counts[in_slice] / max(counts[in_slice].sum(), 1)
        distances = np.bitwise_count(
            np.bitwise_xor.outer(values[in_slice], values[in_slice]).view(np.uint64)
        )
        probabilities[bits] = np.bincount(
            distances.ravel(), np.outer(frequencies, frequencies).ravel(), len(bits) + 1
        )
    return probabilities
