"""Tests for the sharded prefix trie, compared against brute force. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, size, split

from hitloom.llm.prefix_trie import build_trie
from hitloom.llm.trie_shards import STEP_BYTES, SplitterTrie
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, frame, settings, values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Return one node per prefix, with a digest of the IDs of the conversations that end there."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts, saved_tokens = Counter(), Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return [
        {
            "conv_id": ids[0],
            "depth": len(node),
            "parent_conv_id": ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(ids),
            "n_children": child_counts[node],
            "n_leaves": leaf_counts[node],
            "saved_tokens": saved_tokens[node],
            "ends_sha256": hashlib.sha256(
                ",".join(
                    str(n) for n in ids if len(conversations[n]) == len(node)
                ).encode()
            ).hexdigest(),
        }
        for node, ids in ids_by_prefix.items()
    ]


def tables(spark, conversations: dict[int, list[tuple[str, str]]]):
    turn_rows = [
        {"conv_id": conv_id, "turn": 3 * turn, "role": role, "text": text}
        for conv_id, conv_turns in conversations.items()
        for turn, (role, text) in enumerate(conv_turns)
    ]
    random.Random(0).shuffle(turn_rows)
    id_rows = [{"conv_id": conv_id} for conv_id in conversations]
    return frame(spark, TURNS_SCHEMA, turn_rows), frame(spark, "conv_id long", id_rows)


def digest_trie(trie):
    return trie.with_ends_digest("ends_sha256").drop("tokens", "ends")


def generate_branching_conversations(
    seed: int, count: int
) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations with many shared prefixes, about a third of them identical."""
    rng = random.Random(seed)
    choices = [("user", "hi"), ("user", "é"), ("bot", "hi"), ("", "")]
    ids = rng.sample(range(-count, 9 * count), count)
    return {
        n: (
            choices[:3]
            if rng.random() < 1 / 3
            else rng.choices(choices, k=rng.randint(0, 5))
        )
        for n in ids
    }


@pytest.mark.parametrize(("shards", "shard_turns"), [(1, 10**6), (8, 10**6), (8, 40)])
def test_trie_matches_reference_for_any_shard_count(spark, shards, shard_turns):
    conversations = generate_branching_conversations(shard_turns + shards, 600)
    with settings(spark, {"spark.sql.shuffle.partitions": shards}):
        trie = build_trie(*tables(spark, conversations), shard_turns=shard_turns)
    assert_same_rows(digest_trie(trie), reference_trie(conversations))
    expected_endings = sorted(
        (len(turns), conv_id) for conv_id, turns in conversations.items()
    )
    assert values(trie.endings(), "depth", "member") == expected_endings


def test_duplicate_conversations_are_spread_across_shards(spark):
    trie = build_trie(
        *tables(spark, generate_branching_conversations(1, 3000)), shard_turns=400
    )
    sizes = list(map(len, values(trie.spread_ends.where("depth = 3"), "ends")))
    assert sum(sizes) > 900 and max(sizes) < 250


def test_truncated_splitters_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("hitloom.llm.prefix_trie._MAX_SAMPLE_TURNS", 100)
    prefix = [("user", str(turn)) for turn in range(300)]
    conversations = generate_branching_conversations(2, 200) | {
        10_000 + n: prefix[: 300 - 7 * n] for n in range(10)
    }
    trie = build_trie(*tables(spark, conversations))
    assert_same_rows(digest_trie(trie), reference_trie(conversations))


def test_splitter_trie_assigns_one_id_per_shared_prefix():
    a, b, c = (bytes([letter]) * STEP_BYTES for letter in b"abc")
    trie = SplitterTrie(
        [(a, 0), (a + b, 1), (a + b, 2), (a + c + c, 3), (b + b, 4)], shards=5
    )
    assert [path for path, _ in trie.splitters] == [a + b, a + b, a + c, b]
    shared_nodes = [
        list(trie.nodes_shared_with(splitter, a + b + c)) for splitter in range(-1, 5)
    ]
    assert shared_nodes == [[], [0, 1, 2], [0, 1, 2], [0, 1], [0], []]


def test_nodes_support_last_turn_lookup_and_custom_token_counts(spark):
    shared_turn = ("system", "be very brief")
    turns_df, _ = tables(
        spark, {7: [shared_turn, ("user", "why")], 4: [shared_turn, ("user", "how so")]}
    )
    trie = build_trie(turns_df, tokens=size(split("text", " ")))
    actual = values(
        trie.with_last_turns(turns_df), "depth", "conv_id", "text", "saved_tokens"
    )
    assert actual == [
        (0, 4, None, 3),
        (1, 4, shared_turn[1], 3),
        (2, 4, "how so", 0),
        (2, 7, "why", 0),
    ]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    long = "ü" * 2_000_000
    rows = [
        (1, 5, "b", long),
        (1, None, None, "first"),
        (1, 2, "a", None),
        (None, 0, "a", "lost"),
    ]
    rows += [(2, 0, "", "first"), (2, 1, "a", ""), (2, 2, "b", long), (2, 2, "b", long)]
    rows += [(3, 1, "ab", "c"), (3, 1, "a", "bc"), (3, 1, "a", "b"), (4, 1, "a", "bc")]
    rows += [(5, None, "z", "y"), (5, None, "ab", "c")]
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).withColumn("depth", lit(9))
    prefix = [("", "first"), ("a", ""), ("b", long)]
    conversations = {1: prefix, 2: [*prefix, ("b", long)], 4: [("a", "bc")]}
    conversations |= {
        3: [("a", "b"), ("a", "bc"), ("ab", "c")],
        5: [("ab", "c"), ("z", "y")],
    }
    assert_same_rows(
        digest_trie(build_trie(turns_df, turns_df)), reference_trie(conversations)
    )
    assert digest_trie(build_trie(turns_df.limit(0))).count() == 0
    assert_same_rows(
        digest_trie(build_trie(*tables(spark, {9: []}))), reference_trie({9: []})
    )
