"""Extend seed chains into aligned passages.

The edit count between two consecutive exact matches is the longer of the two gaps. Aligning a gap
therefore reduces to finding the best path through its exact matches, which are sparse in prose.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hitloom.llm.chaining import Match, PassageConfig
from hitloom.llm.texts import chunk_ranges, offsets_to_range_ids, to_utf8_bytes

_EPSILON = 1e-6
_SIEVED_BYTES, _SIEVE_BITS = 1 << 16, 13
# Odd multipliers that mix the second and third words into a trigram hash.
_SECOND = np.uint32(0x9E3779B1)
_THIRD = np.uint32(0x85EBCA77)


class Passage(NamedTuple):
    """A pair of aligned word ranges and their identity (the fraction of the alignment that matches)."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class _Step(NamedTuple):
    """An alignment path node: cumulative score, matched word count, last match and back pointer."""

    score: float
    equal: int
    match: Match
    before: "_Step | None"


def align_chain(
    words: np.ndarray, source: np.ndarray, chain: Sequence[Match], rule: PassageConfig
) -> list[Passage]:
    """Extend a chain's seeds, align its gaps and flanks, and split the alignment into passages."""
    matches, exact_passages = [], []
    for extended in _extend_seeds(words, source, chain):
        if extended.length >= rule.min_words:
            exact_passages.append(_build_passage([extended]))
        if not matches:
            matches = [*_align_left_flank(words, source, extended, rule), extended]
        elif trimmed := _trim_overlap(extended, matches[-1]):
            matches += _align_gap(
                words[: trimmed.at], source[: trimmed.source_at], matches[-1], rule
            )
            matches.append(trimmed)
    if not matches:
        return []
    matches += _align_gap(words, source, matches[-1], rule, is_flank=True)
    passages = list(map(_build_passage, _split_into_passages(matches, rule)))
    # Keep an exact duplicate even if the chain aligned its first words to a different occurrence.
    missed = (
        p
        for p in exact_passages
        if not any(q.start <= p.start and p.end <= q.end for q in passages)
    )
    return [*passages, *missed]


def prefilter_pairs(
    texts: pa.Array, sources: pa.Array, rule: PassageConfig
) -> np.ndarray:
    """Return a mask of the text pairs that may share a passage, with no false negatives.

    Texts are packed word hashes. An edit affects at most q q-grams, so most of a passage's q-grams
    also occur in its source.
    """
    candidate_mask = np.zeros(len(texts), bool)
    for start, stop in chunk_ranges(to_utf8_bytes(texts)[1], _SIEVED_BYTES):
        (hashes, text_ids), (source_hashes, source_ids) = (
            _unpack_hashes(arr[start:stop]) for arr in (texts, sources)
        )
        chunk_mask = np.ones(stop - start, bool)
        for q in (1, 3):
            if q == 3:
                hashes, source_hashes = (
                    h[:-2] + h[1:-1] * _SECOND + h[2:] * _THIRD
                    for h in (hashes, source_hashes)
                )
            bitmap = np.zeros(stop - start << _SIEVE_BITS, bool)
            bitmap[
                source_ids[: len(source_hashes)] << _SIEVE_BITS
                | source_hashes >> 32 - _SIEVE_BITS
            ] = True
            text_ids = text_ids[: len(hashes)]
            span = max(rule.min_words - q + 1, 1)
            is_shared = bitmap[text_ids << _SIEVE_BITS | hashes >> 32 - _SIEVE_BITS] & (
                hashes != 0
            )
            scores = is_shared - (1 - q * (1 - rule.min_identity))
            # Offset each text below the previous ones so no window gains by crossing a text boundary.
            prefix_sums = scores.cumsum() - text_ids * q * len(hashes)
            gains = (
                prefix_sums[span - 1 :]
                - np.minimum.accumulate(prefix_sums - scores)[: 1 - span or None]
            )
            ends = np.flatnonzero(gains >= 1 - q - _EPSILON) + span - 1
            chunk_mask &= np.bincount(text_ids[ends], minlength=stop - start) > 0
        candidate_mask[start:stop] = chunk_mask
    return candidate_mask


def _unpack_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the text index of each hash."""
    data, offsets = to_utf8_bytes(packed)
    return data.view(np.uint32), offsets_to_range_ids(offsets // 4).astype(np.int64)


def _extend_seeds(
    words: np.ndarray, source: np.ndarray, chain: Sequence[Match]
) -> Iterator[Match]:
    """Extend the seeds to maximal exact matches, yielding each match once."""
    last = Match(0, 0, 0)
    for pos, source_pos, _ in chain:
        if pos - source_pos != last.at - last.source_at or pos >= last.at + last.length:
            left_length = _common_prefix_length(
                words[:pos][::-1], source[:source_pos][::-1]
            )
            length = left_length + _common_prefix_length(
                words[pos:], source[source_pos:]
            )
            last = Match(pos - left_length, source_pos - left_length, length)
            if length:
                yield last


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    start, max_length = 0, min(len(left), len(right))
    while start < max_length:
        end = min(2 * start + 128, max_length)
        mismatches = left[start:end] != right[start:end]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return start + int(first_mismatch)
        start = end
    return max_length


def _trim_overlap(match: Match, previous: Match) -> Match | None:
    """Return the part of ``match`` that follows ``previous`` in both texts, or None if empty."""
    overlap = (
        max(previous.at - match.at, previous.source_at - match.source_at)
        + previous.length
    )
    if overlap <= 0:
        return match
    trimmed = Match(
        match.at + overlap, match.source_at + overlap, match.length - overlap
    )
    return trimmed if trimmed.length > 0 else None


def _count_gap_edits(left: Match, right: Match) -> int:
    return max(right.at - left.at, right.source_at - left.source_at) - left.length


def _align_left_flank(
    words: np.ndarray, source: np.ndarray, anchor: Match, rule: PassageConfig
) -> list:
    reversed_prefixes = words[: anchor.at][::-1], source[: anchor.source_at][::-1]
    matches = _align_gap(*reversed_prefixes, Match(0, 0, 0), rule, is_flank=True)
    return [
        Match(anchor.at - i - n, anchor.source_at - j - n, n)
        for i, j, n in reversed(matches)
    ]


def _align_gap(
    words: np.ndarray,
    source: np.ndarray,
    start: Match,
    rule: PassageConfig,
    is_flank: bool = False,
) -> list[Match]:
    """Return the matches of the best alignment from ``start`` to the ends of both texts.

    With ``is_flank``, the alignment instead ends where it has matched the most words.
    """
    pos = start.at + start.length
    source_pos = start.source_at + start.length
    max_length, lookahead = (
        (rule.margin, rule.max_edit + 1) if is_flank else (None, None)
    )
    gap_words = words[pos:][:max_length]
    gap_source = source[source_pos:][:max_length]
    if set(gap_words[:lookahead].tolist()).isdisjoint(gap_source[:lookahead].tolist()):
        return []
    runs = _find_banded_matches(gap_words, gap_source, rule.max_edit)
    steps = [_Step(0, 0, start, None)]
    for i, j, length in runs:
        run = Match(pos + i, source_pos + j, length)
        best = None
        for step in steps:
            if run.at - step.match.at - step.match.length > rule.max_edit:
                continue
            trimmed = _trim_overlap(run, step.match)
            if (
                trimmed
                and (edits := _count_gap_edits(step.match, trimmed)) <= rule.max_edit
            ):
                score = step.score + rule.balance(trimmed.length, edits)
                if best is None or score > best.score:
                    best = _Step(score, step.equal + trimmed.length, trimmed, step)
        steps += [best] if best else []

    def rank_key(step: _Step) -> tuple:
        if is_flank:
            return step.equal, step.score
        edits = _count_gap_edits(step.match, Match(len(words), len(source), 0))
        return (
            (True, step.score + rule.balance(0, edits))
            if edits <= rule.max_edit
            else (False, 0)
        )

    step, path = max(steps, key=rank_key), []
    if not is_flank and not rank_key(step)[0]:
        return _align_both_flanks(words, source, start, rule)
    while step.before:
        path.append(step.match)
        step = step.before
    return path[::-1]


def _align_both_flanks(
    words: np.ndarray, source: np.ndarray, start: Match, rule: PassageConfig
) -> list:
    """Align inward from both ends of a gap that passages may extend into but cannot span."""
    forward = _align_gap(words, source, start, rule, is_flank=True)
    backward = _align_left_flank(words, source, Match(len(words), len(source), 0), rule)
    last = forward[-1] if forward else start
    return forward + [
        trimmed for match in backward if (trimmed := _trim_overlap(match, last))
    ]


def _find_banded_matches(
    words: np.ndarray, source: np.ndarray, band: int
) -> list[tuple[int, int, int]]:
    """Return the maximal exact matches, in order, within ``band`` of the start-to-end diagonals."""
    length_diff = len(source) - len(words)
    starts = {}
    lengths = {}
    rows, columns = np.nonzero(words[:, None] == source)
    for i, j in zip(rows.tolist(), columns.tolist(), strict=True):
        if min(length_diff, 0) - band <= j - i <= max(length_diff, 0) + band:
            start = starts[i, j] = starts.get((i - 1, j - 1), (i, j))
            lengths[start] = i - start[0] + 1
    return [(*start, length) for start, length in lengths.items()]


def _split_into_passages(
    matches: list[Match], rule: PassageConfig
) -> Iterator[list[Match]]:
    """Yield the fewest passages that cover all valid ones in an alignment, with poor ends trimmed."""
    breaks = [
        n + 1
        for n, pair in enumerate(pairwise(matches))
        if _count_gap_edits(*pair) > rule.max_edit
    ]
    for begin, end in pairwise([0, *breaks, len(matches)]):
        segment, ranges = matches[begin:end], []
        edits = [0, *(_count_gap_edits(*pair) for pair in pairwise(segment))]
        prefix_scores = list(
            accumulate(map(rule.balance, (match.length for match in segment), edits))
        )
        neg_suffix_max = [-best for best in accumulate(reversed(prefix_scores), max)][
            ::-1
        ]
        for first, match in enumerate(segment):
            base_score = prefix_scores[first] - rule.balance(match.length, 0)
            stop = bisect_right(neg_suffix_max, _EPSILON - base_score)
            extends_coverage = not ranges or stop > ranges[-1][1]
            if (
                extends_coverage
                and _span_length(match, segment[stop - 1]) >= rule.min_words
            ):
                if len(ranges) > 1 and first < ranges[-2][1]:
                    ranges.pop()
                ranges.append((first, stop))
        yield from (_trim_ends(segment[first:stop], rule) for first, stop in ranges)


def _trim_ends(matches: list[Match], rule: PassageConfig) -> list[Match]:
    """Trim ends with more edits than matched words, as long as the passage remains valid."""
    lengths = [match.length for match in matches]
    edits = [_count_gap_edits(*pair) for pair in pairwise(matches)]
    left_trims = range(_count_matches_to_trim(lengths, edits) + 1)
    right_trims = range(_count_matches_to_trim(lengths[::-1], edits[::-1]) + 1)
    for left, right in sorted(product(left_trims, right_trims), key=sum)[:0:-1]:
        trimmed = matches[left : len(matches) - right]
        if trimmed and _span_length(trimmed[0], trimmed[-1]) >= rule.min_words:
            if _build_passage(trimmed).identity >= rule.min_identity:
                return trimmed
    return matches


def _count_matches_to_trim(lengths: list[int], edits: list[int]) -> int:
    """Count the leading matches that add fewer words than the edits needed to include them."""
    prefix_scores = [
        0,
        *accumulate(
            length - edit for length, edit in zip(lengths, edits, strict=False)
        ),
    ]
    return prefix_scores.index(min(prefix_scores))


def _span_length(first: Match, last: Match) -> int:
    return last.at + last.length - first.at


def _build_passage(matches: list[Match]) -> Passage:
    first, last = matches[0], matches[-1]
    matched = sum(m.length for m in matches)
    edits = sum(_count_gap_edits(*pair) for pair in pairwise(matches))
    ends = last.at + last.length, last.source_at + last.length
    return Passage(
        first.at, ends[0], first.source_at, ends[1], matched / (matched + edits)
    )
