"""Range partitioning of a trie: splitter selection and single-pass node aggregation per shard.

A *path* is a conversation encoded as bytes, one *step* per turn: the turn's digest, then its
weight. A node that spans two shards is a prefix of a splitter between them, so the trie of the
splitters (the *skeleton*) contains every node whose aggregates must be merged across shards.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

DIGEST_BYTES, WEIGHT_BYTES = 16, 8
STEP_BYTES = DIGEST_BYTES + WEIGHT_BYTES

SortKey = tuple[bytes, int]
"""A path and its conversation id. The id allows duplicate conversations to span shards."""

_MIN_ID = -(1 << 63)


def common_prefix_depth(left: bytes, right: bytes) -> int:
    """Return the number of leading steps that two paths have in common."""
    depth = 0
    max_depth = min(len(left), len(right)) // STEP_BYTES
    while depth < max_depth and _get_step(left, depth) == _get_step(right, depth):
        depth += 1
    return depth


class SplitterTrie:
    """The splitters (shard boundary keys) and a trie of their paths, with an id for each node."""

    def __init__(self, sample: Iterable[SortKey], shards: int) -> None:
        """Split ``sample`` into at most ``shards`` even ranges using the shortest separators."""
        keys = sorted(set(sample))
        starts = sorted(
            {len(keys) * shard // shards for shard in range(1, shards)} - {0}
        )
        self.splitters = [
            _shortest_separator(keys[start - 1], keys[start]) for start in starts
        ]
        self._nodes: list[np.ndarray] = []
        prev_path = b""
        node_ids = np.zeros(1, np.int32)
        next_id = 1
        for path, _ in self.splitters:
            num_shared = common_prefix_depth(prev_path, path)
            num_new = len(path) // STEP_BYTES - num_shared
            node_ids = np.append(
                node_ids[: num_shared + 1],
                np.arange(next_id, next_id + num_new, dtype=np.int32),
            )
            self._nodes.append(node_ids)
            prev_path, next_id = path, next_id + num_new

    def shard_of(self, key: SortKey) -> int:
        """Return the shard for ``key``; a splitter is the next shard's inclusive lower bound."""
        return bisect_right(self.splitters, key)

    def nodes_shared_with(self, index: int, path: bytes) -> Sequence[int]:
        """Return the ids of the nodes that ``path`` shares with splitter ``index``, root first."""
        if not 0 <= index < len(self.splitters):
            return ()
        return self._nodes[index][
            : common_prefix_depth(self.splitters[index][0], path) + 1
        ]


@dataclass(slots=True)
class Node:
    """A trie node with its aggregates for one shard.

    Without a ``skeleton`` id the aggregates are final. With one, they are partial and must be
    summed across shards. The node itself is counted only by the last shard that contains any of
    its conversations, where ``owns`` is true.
    """

    conv_id: int
    depth: int
    tokens: int
    skeleton: int | None
    parent_skeleton: int | None
    owns: bool
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    # Finished children, buffered until this node's minimum conversation id is known.
    waiting: list["Node"] = field(default_factory=list)


def iter_shard_nodes(
    keys: Iterable[SortKey], shard: int, trie: SplitterTrie
) -> Iterator[Node]:
    """Yield every node on the paths of a shard's sorted ``keys``, in a single stack-based pass."""
    stack, prev_path = [], b""
    for path, conv_id in keys:
        if not stack or path != prev_path:
            yield from _pop_nodes(stack, common_prefix_depth(prev_path, path) + 1)
            _push_nodes(stack, (path, conv_id), shard, trie)
            prev_path = path
        stack[-1].n_convs += 1
        stack[-1].ends.append(conv_id)
    yield from _pop_nodes(stack, 0)


def _push_nodes(
    stack: list[Node], key: SortKey, shard: int, trie: SplitterTrie
) -> None:
    path, conv_id = key
    left, right = (trie.nodes_shared_with(index, path) for index in (shard - 1, shard))
    node_ids = max(left, right, key=len)
    for depth in range(len(stack), len(path) // STEP_BYTES + 1):
        tokens = (
            int.from_bytes(_get_step(path, depth - 1)[DIGEST_BYTES:], signed=True)
            if depth
            else 0
        )
        node_id = int(node_ids[depth]) if depth < len(node_ids) else None
        parent_id = stack[-1].skeleton if stack else None
        stack.append(
            Node(conv_id, depth, tokens, node_id, parent_id, owns=depth >= len(right))
        )


def _pop_nodes(stack: list[Node], target_size: int) -> Iterator[Node]:
    while len(stack) > target_size:
        node = stack.pop()
        # Paths ending at a node sort before longer ones, so the owning shard can detect leaves.
        node.n_leaves += node.owns and not node.n_children
        node.saved_tokens += (node.n_convs - node.owns) * node.tokens
        while node.waiting:
            child = node.waiting.pop()
            child.parent_conv_id = node.conv_id
            yield child
        if stack:
            parent = stack[-1]
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += node.owns
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens
        if stack and node.parent_skeleton is None:
            stack[-1].waiting.append(node)
        else:
            yield node


def _shortest_separator(prev_key: SortKey, key: SortKey) -> SortKey:
    """Return the shortest key greater than ``prev_key`` and less than or equal to ``key``."""
    if prev_key[0] == key[0]:
        return key
    return (
        key[0][: (common_prefix_depth(prev_key[0], key[0]) + 1) * STEP_BYTES],
        _MIN_ID,
    )


def _get_step(path: bytes, index: int) -> bytes:
    return path[index * STEP_BYTES : (index + 1) * STEP_BYTES]
