"""Collinear chaining of the seeds shared by two texts.

Positions are word offsets: ``at`` in the later text and ``source_at`` in the earlier one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and seeding parameters for duplicate passage detection.

    A passage has at least ``min_words`` words, and starts and ends with a word matching its source.
    Its alignment has an identity of at least ``min_identity`` and at most ``max_edit`` consecutive
    edits. The fast search picks one seed from every ``spacing`` consecutive k-mers of
    ``seed_words`` words; the exhaustive searches use every k-mer of ``intact_words`` words. A seed
    found in more than ``rare_holders`` texts is joined in combination with other seeds. Chained
    seeds are at most ``max_gap`` words apart.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_edit: int = 12
    seed_words: int = 5
    spacing: int = 11
    max_gap: int = 100
    rare_holders: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words < self.seed_words + self.spacing <= self.min_words:
            raise ValueError(
                "A passage must be longer than a seed plus the spacing of seeds."
            )
        if not 0 < self.min_identity <= 1 or self.rare_holders < 1:
            raise ValueError(
                "The identity is a share above 0, and a rare seed has a holder."
            )

    def balance(self, matched: int, edits: int) -> float:
        """Return an additive alignment score that is negative below ``min_identity``."""
        return matched - self.min_identity * (matched + edits)

    @cached_property
    def intact_words(self) -> int:
        """The exact match length guaranteed in every passage, however its edits are distributed."""
        return min(ceil(matched / (edits + 1)) for matched, edits in self._poorest())

    @cached_property
    def least_seeds(self) -> int:
        """The minimum number of matching k-mers of ``intact_words`` words in any passage."""
        lost_per_run = self.intact_words - 1
        return min(
            matched - (edits + 1) * lost_per_run for matched, edits in self._poorest()
        )

    @property
    def margin(self) -> int:
        """The number of words an alignment searches beyond the outermost seeds of its chain."""
        return self.min_words + self.spacing + self.seed_words

    def _poorest(self) -> Iterator[tuple[int, int]]:
        """Yield worst-case (matched words, maximum edits) pairs for the shorter passages."""
        min_matched = max(ceil(self.min_words * self.min_identity - 1e-9), 1)
        for matched in range(min_matched, 2 * self.min_words + 1):
            yield matched, int(matched / self.min_identity + 1e-9) - matched


class Match(NamedTuple):
    """An exact match of consecutive words."""

    at: int
    source_at: int
    length: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries in logarithmic time (Fenwick, 1994)."""

    NONE = (float("-inf"), -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self.NONE] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Store ``entry`` at the zero-based ``index``, unless a larger entry is already there."""
        nodes, node = self._nodes, index + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def before(self, index: int) -> tuple[float, int]:
        """Return the maximum entry strictly before ``index``."""
        nodes, best = self._nodes, self.NONE
        while index:
            if nodes[index] > best:
                best = nodes[index]
            index &= index - 1
        return best


def compute_chain_scores(
    anchors: Sequence[Match], gain: float, gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each sorted anchor, and its predecessor's index.

    A chain is strictly increasing in both texts. Each anchor adds ``gain``, and each step costs
    ``gap_cost`` per word advanced in either text. That cost separates into one term per endpoint,
    so finding the best predecessor is a prefix maximum query over source positions.
    """
    ranks = {
        pos: rank for rank, pos in enumerate(sorted({a.source_at for a in anchors}))
    }
    tree = MaxFenwickTree(len(ranks))
    scores = []
    predecessors = []
    pending = []
    for index, (pos, source_pos, _) in enumerate(anchors):
        if pending and anchors[index - 1].at < pos:
            for update in pending:
                tree.offer(*update)
            pending = []
        position_cost = gap_cost * (pos + source_pos)
        best_score, best_index = tree.before(ranks[source_pos])
        scores.append(gain + max(best_score - position_cost, 0))
        predecessors.append(best_index if best_score > position_cost else -1)
        pending.append((ranks[source_pos], (scores[-1] + position_cost, index)))
    return scores, predecessors


def chain_anchors(
    anchors: Sequence[Match], rule: PassageConfig
) -> Iterator[list[Match]]:
    """Partition sorted anchors into disjoint collinear chains, highest score first."""
    # One seed's gain roughly offsets the cost of the longest allowed gap.
    scores, predecessors = compute_chain_scores(
        anchors, rule.seed_words, rule.seed_words / (2 * rule.max_gap)
    )
    visited = [False] * len(anchors)
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and not visited[index]:
            pos, source_pos, _ = anchors[index]
            if (
                chain
                and max(chain[-1].at - pos, chain[-1].source_at - source_pos)
                > rule.max_gap
            ):
                break
            chain.append(anchors[index])
            visited[index], index = True, predecessors[index]
        if chain:
            yield chain[::-1]


def cluster_anchors(
    text_ids: np.ndarray,
    pos: np.ndarray,
    source_pos: np.ndarray,
    weights: np.ndarray,
    length: int,
    rule: PassageConfig,
) -> np.ndarray:
    """Cluster anchors of ``length`` words from many texts into groups that chain independently.

    Groups whose ``weights`` sum to less than 1 are dropped as chance matches. In the rest,
    overlapping anchors on the same diagonal are merged into runs. Each output row is a group ID
    followed by the fields of a :class:`Match`.
    """
    order = np.lexsort((pos, source_pos, text_ids))
    # Downsample anchors: in repetitive text, many positions match the same source position.
    is_bucket_start = _mark_group_starts(source_pos[order]) | _mark_group_starts(
        pos[order] // (rule.min_words // 2)
    )
    order = order[is_bucket_start | np.roll(is_bucket_start, -1)]
    order = order[
        _mark_group_starts(source_pos[order]) | _mark_group_starts(pos[order])
    ]

    groups = np.cumsum(
        _mark_group_starts(text_ids[order])
        | _mark_group_starts(source_pos[order], rule.max_gap)
    )
    order = order[np.lexsort((pos[order], groups))]
    groups = np.cumsum(
        _mark_group_starts(groups) | _mark_group_starts(pos[order], rule.max_gap)
    )
    has_min_weight = np.bincount(groups, weights[order])[groups] > 1 - 1e-9
    order = order[has_min_weight]
    groups = groups[has_min_weight]

    order = order[np.lexsort((pos[order], (source_pos - pos)[order], groups))]
    is_run_start = (
        _mark_group_starts(groups)
        | _mark_group_starts((source_pos - pos)[order])
        | _mark_group_starts(pos[order], length)
    )
    first_idx = order[is_run_start]
    last_idx = order[np.roll(is_run_start, -1)]
    run_lengths = pos[last_idx] - pos[first_idx] + length
    return np.column_stack(
        [groups[is_run_start], pos[first_idx], source_pos[first_idx], run_lengths]
    )


def chain_groups(
    runs: np.ndarray, rule: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Chain each group from :func:`cluster_anchors`; return the flattened matches and chain sizes."""
    is_singleton = np.bincount(runs[:, 0])[runs[:, 0]] == 1
    matches = [runs[is_singleton, 1:]]
    chain_sizes = [1] * int(is_singleton.sum())
    for _, group in groupby(runs[~is_singleton].tolist(), lambda run: run[0]):
        for chain in chain_anchors(sorted(Match(*run[1:]) for run in group), rule):
            matches.append(np.array(list(map(tuple, chain))))
            chain_sizes.append(len(chain))
    return np.concatenate(matches), np.array(chain_sizes, np.int64)


def _mark_group_starts(values: np.ndarray, tolerance: int = 0) -> np.ndarray:
    """Flag the first value and each one that differs from the previous by more than ``tolerance``."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = np.abs(np.diff(values)) > tolerance
    return is_start
