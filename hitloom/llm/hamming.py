"""Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into ``m`` partitions, each with a threshold of at least -1. If the thresholds sum
to ``distance - m + 1``, any two fingerprints within ``distance`` are within the threshold in at
least one partition (Qin et al., 2018). Thresholds can therefore be allocated per fingerprint,
skipping partitions where its value is common and widening the search radius where it is rare.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, lit, posexplode, when

from hitloom.llm.runtime import (
    Batches,
    ColumnDict,
    Materializer,
    sum_batch_counts,
    map_batches,
)

FINGERPRINT_BITS = 64

_BUCKET_COLUMNS = ["part", "key"]
_HISTOGRAM_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 8
_ROWS_PER_BATCH = 1 << 18


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    distance: int,
    max_bucket_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all near duplicates.

    ``fingerprints`` must be materialized, with distinct values in its ``fingerprint`` column. Every
    edge is within ``distance``. Buckets larger than ``max_bucket_size`` are never compared pairwise:
    their members and the fingerprints that probe them use a meet-in-the-middle search instead, at a
    fixed cost per fingerprint.
    """
    fingerprints = fingerprints.select("fingerprint")
    total, correlations = _bit_correlations(fingerprints)
    parts = group_bits(correlations, choose_partition_count(total, distance))
    probes = materialize(
        _generate_probes(
            fingerprints, CandidateCounts.of(fingerprints, parts, distance)
        )
    )
    keys = [
        col("fingerprint").bitwiseAND(lit(_mask(bits)).cast("long")) for bits in parts
    ]
    index = fingerprints.select(
        posexplode(array(*keys)).alias(*_BUCKET_COLUMNS), "fingerprint"
    )

    hot_buckets = materialize(
        index.groupBy(*_BUCKET_COLUMNS).count().where(col("count") > max_bucket_size)
    )
    if hot_buckets.isEmpty():
        return _verify_candidates(probes, index, distance)
    dense = index.unionByName(probes).join(hot_buckets, _BUCKET_COLUMNS, "left_semi")
    sparse = (
        df.join(hot_buckets, _BUCKET_COLUMNS, "left_anti") for df in (probes, index)
    )
    dense_edges = _meet_in_the_middle(dense.select("fingerprint").distinct(), distance)
    return _verify_candidates(*map(materialize, sparse), distance).unionByName(
        dense_edges
    )


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the largest partition count that leaves each enough bits to be selective."""
    return min(max(int(FINGERPRINT_BITS / log2(num_fingerprints + 2)), 2), distance + 1)


def group_bits(correlations: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits evenly, greedily adding the most correlated bit to each partition."""
    weights = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for remaining in range(num_parts, 0, -1):
        bits = []
        for _ in range(ceil(len(unassigned) / remaining)):
            affinity = weights[np.ix_(bits or unassigned, unassigned)]
            bits.append(
                unassigned.pop(
                    int(
                        np.argmax(
                            affinity.sum(axis=0) if bits else affinity.max(axis=0)
                        )
                    )
                )
            )
        parts.append(bits)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per (partition, fingerprint) using dynamic programming.

    ``costs[partition, threshold + 1, fingerprint]`` covers thresholds from -1 to the distance.
    For each fingerprint, the chosen ``threshold + 1`` values sum to the distance plus one.
    """
    _, levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = np.full((levels, levels, num_fingerprints), np.inf)
        for allocated in range(levels):
            options[allocated, allocated:] = (
                part_costs[allocated] + min_costs[: levels - allocated]
            )
        min_costs = options.min(axis=0)
        choices.append(options.argmin(axis=0))
    remaining = np.full(num_fingerprints, levels - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


class CandidateCounts:
    """Estimates of how many fingerprints lie within a threshold of a query in each partition.

    Each partition is split into segments of at most 16 bits, each with an exact histogram over the
    whole table. Segments are assumed to be independent, so correlated bits are grouped together.
    """

    def __init__(
        self, parts: list[list[int]], histograms: np.ndarray, distance: int
    ) -> None:
        self.parts, self.distance = parts, distance
        self._total = max(int(histograms[0].sum()), 1)
        self._shares = [
            _distance_histogram(histogram[: 1 << len(segment)] / self._total, distance)
            for (_, segment), histogram in zip(
                _split_partitions(parts), histograms, strict=True
            )
        ]

    @classmethod
    def of(
        cls, fingerprints: DataFrame, parts: list[list[int]], distance: int
    ) -> "CandidateCounts":
        """Build the segment histograms from all rows of ``fingerprints``."""
        segments = _split_partitions(parts)
        num_bins = 1 << _HISTOGRAM_BITS

        def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
            bits = to_bit_matrix(batch["fingerprint"].to_numpy())
            values = (_value(bits, segment) for _, segment in segments)
            return np.hstack(
                [np.bincount(value, minlength=num_bins) for value in values]
            )

        return cls(
            parts,
            sum_batch_counts(
                fingerprints, build_histograms, len(segments) * num_bins
            ).reshape(-1, num_bins),
            distance,
        )

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return estimated candidate counts plus probe costs, for :func:`allocate_thresholds`."""
        bits = to_bit_matrix(fingerprints)
        levels = self.distance + 1
        candidates = np.zeros((len(self.parts), levels, len(fingerprints)))
        candidates[:, 0] = self._total
        for (part, segment), fractions in zip(
            _split_partitions(self.parts), self._shares, strict=True
        ):
            distance_probs = fractions[:, _value(bits, segment)]
            for radius in reversed(range(levels)):
                candidates[part, radius] = (
                    candidates[part, : radius + 1] * distance_probs[radius::-1]
                ).sum(axis=0)
        probe_counts = [
            [comb(len(part), radius) for radius in range(levels)] for part in self.parts
        ]
        marginal_costs = (
            candidates + _PROBE_COST * np.array(probe_counts, float)[:, :, None]
        )
        return np.pad(marginal_costs.cumsum(axis=1), ((0, 0), (1, 0), (0, 0)))


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = to_bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
        return np.append(bits.T @ bits, len(bits)).astype(np.int64)

    sums = sum_batch_counts(
        fingerprints, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    joint_probs = sums[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(
        sums[-1], 1
    )
    means = joint_probs.diagonal()
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    return int(sums[-1]), (joint_probs - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )


def _generate_probes(fingerprints: DataFrame, counts: CandidateCounts) -> DataFrame:
    """Return a row for every bucket each fingerprint must probe under its allocated thresholds."""
    broadcast_counts = fingerprints.sparkSession.sparkContext.broadcast(counts)

    def probe_task(batches: Batches) -> Iterator[ColumnDict]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(broadcast_counts.value.costs(values))
            for part, bits in enumerate(broadcast_counts.value.parts):
                for threshold in set(thresholds[part].tolist()) - {-1}:
                    selected = values[thresholds[part] == threshold]
                    for original, flipped in _enumerate_bit_flips(
                        selected, bits, threshold
                    ):
                        key = flipped & _mask(bits)
                        yield {
                            "part": np.full(len(original), part),
                            "key": key,
                            "fingerprint": original,
                        }

    return map_batches(fingerprints, probe_task, "part int, key long, fingerprint long")


def _verify_candidates(probes: DataFrame, index: DataFrame, distance: int) -> DataFrame:
    node, root = col("node"), col("root")
    return (
        probes.withColumnRenamed("fingerprint", "node")
        .join(index.withColumnRenamed("fingerprint", "root"), _BUCKET_COLUMNS)
        .where((root < node) & (bit_count(node.bitwiseXOR(root)) <= distance))
        .select("node", "root")
    )


def _meet_in_the_middle(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Find edges by grouping fingerprints on shared midpoints.

    Two fingerprints are within ``distance`` if and only if some value is within half that distance
    of both. Fingerprints that share a midpoint are linked to one root, and group size is bounded.
    """

    def midpoint_task(batches: Batches) -> Iterator[ColumnDict]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for original, flipped in _enumerate_bit_flips(
                values, range(FINGERPRINT_BITS), ceil(distance / 2)
            ):
                yield {"node": original, "middle": flipped}

    node = col("node")
    is_close = bit_count(node.bitwiseXOR(col("middle"))) <= distance // 2
    root = F.min(when(is_close, node)).over(Window.partitionBy("middle"))
    midpoints = map_batches(fingerprints, midpoint_task, "node long, middle long")
    return midpoints.select(node, root.alias("root")).where("node != root").distinct()


def _enumerate_bit_flips(
    values: np.ndarray, bits: Sequence[int], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (original, flipped) batches for every way to flip at most ``radius`` of ``bits``."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    flip_masks = np.fromiter(map(_mask, subsets), np.int64)
    chunk_size = max(_ROWS_PER_BATCH // len(flip_masks), 1)
    for start in range(0, len(values), chunk_size):
        chunk = values[start : start + chunk_size]
        yield np.repeat(chunk, len(flip_masks)), (chunk[:, None] ^ flip_masks).ravel()


def _mask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _split_partitions(parts: list[list[int]]) -> list[tuple[int, np.ndarray]]:
    return [
        (part, segment)
        for part, bits in enumerate(parts)
        for segment in np.array_split(bits, ceil(len(bits) / _HISTOGRAM_BITS))
    ]


def _value(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _distance_histogram(fractions: np.ndarray, distance: int) -> np.ndarray:
    """For each distance and value, return the fraction of all values at exactly that distance."""
    table = np.zeros((distance + 1, len(fractions)), np.float32)
    values = np.arange(len(fractions))
    table[0] = fractions
    for bit in range(len(fractions).bit_length() - 1):
        table[1:] += table[:-1, values ^ 1 << bit]
    return table
