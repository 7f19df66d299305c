"""Self-join of equal seeds across a corpus, at a cost linear in the number of seeds.

Each occurrence of a rare seed is paired with all earlier ones. Occurrences of a frequent seed are
only marked as frequent and matched to its first position. A segment therefore needs to shuffle only
a few occurrences of any seed, and even a phrase found in a third of all documents causes no skew.

A seed is encoded as one 64-bit entry: the high bits of its hash, its offset, and a probe flag that
requests matches. A segment's entries for one hash bucket are packed into a single row.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hitloom.llm.runtime import Batches, ColumnDict, map_batches
from hitloom.llm.segments import SEGMENT_BITS, Segment, iter_segments
from hitloom.llm.texts import to_binary_array, lengths_to_offsets, offsets_to_range_ids

_SEEDS_PER_BUCKET = 1 << 20
_MAX_HELD = 2 * _SEEDS_PER_BUCKET
_TABLE_BITS = 19
_HASH_SHIFT = SEGMENT_BITS + 1
_HASH_MASK = ~np.uint64((1 << _HASH_SHIFT) - 1)


class Seeds(NamedTuple):
    """A segment's seeds. ``asks`` flags the probes; other seeds only serve as match targets."""

    offsets: np.ndarray
    hashes: np.ndarray
    asks: np.ndarray


class Anchors(NamedTuple):
    """Offsets in a segment, each with an earlier or equal ``source`` position of the same seed."""

    at: np.ndarray
    source: np.ndarray


SeedGenerator = Callable[[Segment], Iterable[Seeds]]


def join_seeds(
    segments: DataFrame, generate_seeds: SeedGenerator, count: int, rare_holders: int
) -> DataFrame:
    """Self-join about ``count`` seeds and return the matches as packed ``replies`` by ``segment``.

    A seed is frequent if it has more than ``rare_holders`` occurrences.
    """
    num_buckets = max(ceil(count / _SEEDS_PER_BUCKET), 1)

    def emit_entries(batches: Batches) -> Iterator[ColumnDict]:
        for segment, _ in iter_segments(batches):
            offsets, hashes, is_probe = map(
                np.concatenate, zip(*generate_seeds(segment), strict=True)
            )
            entries = np.sort(
                hashes & _HASH_MASK | (offsets << 1 | is_probe).view(np.uint64)
            )
            # Sorting aligns hashes with entries. Bucket by the low hash bits, which entries omit.
            bucket_ids = np.sort(hashes).astype(np.uint32) % num_buckets
            bucket_ids = bucket_ids.astype(np.min_scalar_type(num_buckets))
            buckets, packed = _pack_by_key(
                *_cap_entries_per_seed(bucket_ids, entries, rare_holders)
            )
            yield {
                "bucket": buckets,
                "segment": [segment.number] * len(buckets),
                "entries": packed,
            }

    def match_partition(batches: Batches) -> Iterator[ColumnDict]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for _, bucket in groupby(rows, lambda row: row[0]):
            for matches in _match_bucket(bucket, rare_holders):
                yield dict(
                    zip(("segment", "replies"), _pack_by_key(*matches), strict=True)
                )

    entry_rows = map_batches(
        segments, emit_entries, "bucket long, segment long, entries binary"
    )
    partitioned = entry_rows.repartition("bucket").sortWithinPartitions(
        "bucket", "segment"
    )
    return map_batches(partitioned, match_partition, "segment long, replies binary")


def decode_anchors(
    replies: np.ndarray, seeds: Iterable[Seeds]
) -> tuple[Anchors, Anchors]:
    """Return a segment's rare and frequent seed anchors; the latter point to first occurrences."""
    entries = replies[::2]
    sources = replies[1::2].view(np.int64)
    is_rare = entries & 1 == 1
    frequent_indices = np.flatnonzero(~is_rare)
    frequent_indices = frequent_indices[
        _borders(entries[frequent_indices] >> _HASH_SHIFT)[:-1]
    ]
    hashes, unique_indices = np.unique(
        entries[frequent_indices] >> _HASH_SHIFT, return_index=True
    )
    first_positions = sources[frequent_indices[unique_indices]]
    anchors = [np.zeros((2, 0), np.int64)]
    # A lookup table on the high hash bits resolves nearly every seed without a binary search.
    lookup = np.full(1 << _TABLE_BITS, -1, np.int32)
    last_source = np.full(1 << SEGMENT_BITS, -1)
    lookup[hashes >> 64 - _HASH_SHIFT - _TABLE_BITS] = np.arange(len(hashes))
    for batch in seeds if len(hashes) else ():
        index = lookup[(batch.hashes >> 64 - _TABLE_BITS).view(np.int64)]
        candidates = np.flatnonzero((index >= 0) & batch.asks)
        probe_hashes = batch.hashes[candidates] >> _HASH_SHIFT
        offsets = batch.offsets[candidates]
        index = index[candidates]
        is_collision = hashes[index] != probe_hashes
        index[is_collision] = np.searchsorted(hashes[:-1], probe_hashes[is_collision])
        # Joint seeds at the same offset usually point to the same position, so skip repeats.
        is_new = (hashes[index] == probe_hashes) & (
            last_source[offsets] != first_positions[index]
        )
        anchors.append([offsets[is_new], first_positions[index[is_new]]])
        last_source[offsets[is_new]] = anchors[-1][1]
    return Anchors(_decode_offsets(entries[is_rare]), sources[is_rare]), Anchors(
        *np.hstack(anchors)
    )


def _cap_entries_per_seed(
    bucket_ids: np.ndarray, entries: np.ndarray, rare_holders: int
) -> tuple[np.ndarray, ...]:
    """Keep at most ``rare_holders + 1`` sorted entries per seed, enough to show it is frequent.

    The last entry kept for a frequent seed is flagged as a probe on behalf of those dropped.
    """
    is_surplus = np.zeros(len(entries), bool)
    is_surplus[rare_holders:] = (
        entries[rare_holders:] ^ entries[:-rare_holders] <= ~_HASH_MASK
    )
    is_kept = ~(is_surplus & np.roll(is_surplus, 1))
    return bucket_ids[is_kept], (entries | is_surplus)[is_kept]


def _match_bucket(
    bucket: Iterable[tuple], rare_holders: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the matches for a bucket's rows, which must be sorted by segment.

    A seed that occurs in every segment would make its bucket grow with the corpus. So when the
    buffer fills, matches for seeds known to be frequent are flushed and only their first entries
    are retained.
    """
    entries, segment_ids, num_buffered = [], [], 0
    for _, segment, packed in bucket:
        entries.append(np.frombuffer(packed, np.uint64))
        segment_ids.append(np.full(len(entries[-1]), segment))
        num_buffered += len(entries[-1])
        if num_buffered > _MAX_HELD:
            sorted_entries, sorted_segment_ids = _sort_by_seed(
                np.concatenate(entries), np.concatenate(segment_ids)
            )
            run_starts, run_lengths = _run_starts_and_lengths(
                sorted_entries >> _HASH_SHIFT
            )
            is_frequent = run_lengths > rare_holders
            unflagged = sorted_entries >> 1 << 1
            yield _match_entries(
                np.where(is_frequent, sorted_entries, unflagged),
                sorted_segment_ids,
                rare_holders,
            )
            is_kept = np.arange(len(sorted_entries)) - run_starts <= rare_holders
            entries = [np.where(is_frequent, unflagged, sorted_entries)[is_kept]]
            segment_ids = [sorted_segment_ids[is_kept]]
            num_buffered = 0
    yield _match_entries(
        *_sort_by_seed(np.concatenate(entries), np.concatenate(segment_ids)),
        rare_holders
    )


def _sort_by_seed(
    entries: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(entries >> _HASH_SHIFT, kind="stable")
    return entries[order], segment_ids[order]


def _match_entries(
    entries: np.ndarray, segment_ids: np.ndarray, rare_holders: int
) -> tuple[np.ndarray, ...]:
    """Return the probing segment id and the (entry, matched position) pair for each match.

    The probe flag is cleared in the returned entries of frequent seeds.
    """
    is_first = np.ones(len(entries) + 1, bool)
    is_first[1:-1] = entries[1:] ^ entries[:-1] > ~_HASH_MASK
    is_shared = ~(is_first[:-1] & is_first[1:])
    entries = entries[is_shared]
    segment_ids = segment_ids[is_shared]
    run_starts, run_lengths = _run_starts_and_lengths(entries >> _HASH_SHIFT)
    probes = np.flatnonzero(entries & 1)
    # One match covers all occurrences of a frequent seed in a segment.
    is_repeat = (
        np.diff(run_starts[probes], prepend=-1)
        | np.diff(segment_ids[probes], prepend=-1)
    ) == 0
    probes = probes[~is_repeat | (run_lengths[probes] <= rare_holders)]
    match_offsets = lengths_to_offsets(
        np.where(run_lengths[probes] > rare_holders, 1, probes - run_starts[probes])
    )
    range_ids = offsets_to_range_ids(match_offsets)
    probe_indices = probes[range_ids]
    match_indices = (
        run_starts[probe_indices]
        + np.arange(len(probe_indices))
        - match_offsets[range_ids]
    )
    positions = segment_ids[match_indices] << SEGMENT_BITS | _decode_offsets(
        entries[match_indices]
    )
    probe_entries = entries[probe_indices] ^ (run_lengths[probe_indices] > rare_holders)
    return segment_ids[probe_indices], np.column_stack(
        [probe_entries, positions.view(np.uint64)]
    )


def _run_starts_and_lengths(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each element, the start index and length of its run of equal values."""
    boundaries = _borders(sorted_values)
    lengths = np.diff(boundaries)
    return np.repeat(boundaries[:-1], lengths), np.repeat(lengths, lengths)


def _pack_by_key(keys: np.ndarray, values: np.ndarray) -> tuple:
    """Return the distinct ``keys`` and each key's ``values`` packed as bytes, in input order."""
    order = np.argsort(keys, kind="stable")
    boundaries = _borders(keys[order])
    width = values.shape[1] if values.ndim > 1 else 1
    return keys[order[boundaries[:-1]]].astype(np.int64), to_binary_array(
        values[order], boundaries * width
    )


def _borders(sorted_values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def _decode_offsets(entries: np.ndarray) -> np.ndarray:
    return (entries >> 1).view(np.int64) & ((1 << SEGMENT_BITS) - 1)
