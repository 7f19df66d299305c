"""Build a prefix trie over conversation turns and compute the tokens saved by prefix sharing.

1. Each conversation is encoded as a path of turn digests, so texts are not sorted or shuffled.
2. Splitters for range partitioning are chosen from a bounded sample, and their trie (the skeleton)
   is broadcast.
3. Each sorted shard computes all of its non-skeleton nodes in a single pass.
4. Shards emit partial aggregates for skeleton nodes, which one small aggregation merges.

This handles skew: a system prompt shared by a third of all conversations, or a conversation with a
billion duplicates, is just a skeleton node that many shards contribute to. The number of passes
does not depend on the depth of the trie.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lpad,
    octet_length,
    pmod,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from hitloom.functions.text import or_empty
from hitloom.llm.runtime import (
    Batches,
    ColumnDict,
    Materializer,
    map_batches,
    stored,
    working_tables,
)
from hitloom.llm.trie_shards import (
    DIGEST_BYTES,
    STEP_BYTES,
    WEIGHT_BYTES,
    SplitterTrie,
    iter_shard_nodes,
)
from hitloom.session import get_shuffle_partitions

NODE_KEY = ("conv_id", "depth")
"""A node is identified by the minimum ``conv_id`` of its conversations and by its depth."""

_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SWEEP_FIELDS = {
    **dict.fromkeys((*NODE_KEY, "parent_conv_id", *_TOTAL_COLUMNS, "tokens"), "long"),
    "ends": "array<long>",
    "skeleton": "int",
    "parent_skeleton": "int",
}
_NODES_PER_BATCH = 1 << 13
_SAMPLES_PER_SHARD = 16
# Maximum number of turns collected to choose splitters, which also bounds the skeleton's size.
_MAX_SAMPLE_TURNS = 1 << 21


@dataclass(frozen=True)
class PrefixTrie:
    """The result of :func:`build_trie`.

    ``nodes`` has one row per ``NODE_KEY``, with ``parent_conv_id``, the conversation count
    ``n_convs``, ``n_children`` and the ``tokens`` of the node's last turn. ``n_leaves`` and
    ``saved_tokens`` (the savings from storing each turn once) are totals over its subtree. ``ends``
    lists the conversations that end at the node, in ascending order. It is null if they span shards,
    in which case ``spread_ends`` has one list per shard.
    """

    nodes: DataFrame
    spread_ends: DataFrame

    def endings(self) -> DataFrame:
        """Return each conversation (``member``) with its terminal node; duplicates share a node."""
        end_lists = self.nodes.select(*NODE_KEY, "ends").union(self.spread_ends)
        return end_lists.select(*NODE_KEY, explode("ends").alias("member"))

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root)."""
        window = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
        numbered = _select_valid_turns(turns).withColumn(
            "depth", row_number().over(window).cast("long")
        )
        return self.nodes.join(numbered.drop("turn"), list(NODE_KEY), "left")

    def with_ends_digest(self, column_name: str) -> DataFrame:
        """Return the nodes with the hex SHA-256 of their ``ends`` as comma-separated decimal ids.

        Partial SHA-256 digests cannot be merged, so when a node spans shards its lists are streamed
        in order through a single hasher.
        """

        def hash_partition(batches: Batches) -> Iterator[ColumnDict]:
            for (conv_id, depth), rows in groupby(_rows(batches), itemgetter(0, 1)):
                hasher = hashlib.sha256(next(rows)[2].encode())
                for *_, ends_csv in rows:
                    hasher.update(f",{ends_csv}".encode())
                yield {
                    "conv_id": [conv_id],
                    "depth": [depth],
                    "digest": [hasher.hexdigest()],
                }

        ends_csv = array_join(col("ends").cast("array<string>"), ",")
        end_lists = self.spread_ends.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, get("ends", 0)
        )
        schema = "conv_id long, depth long, digest string"
        cross_shard_digests = map_batches(
            end_lists.select(*NODE_KEY, ends_csv), hash_partition, schema
        )
        joined = self.nodes.join(broadcast(cross_shard_digests), list(NODE_KEY), "left")
        digest = coalesce("digest", sha2(ends_csv, 256)).alias(column_name)
        return joined.select(*self.nodes.columns, digest)


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = 500_000,
) -> PrefixTrie:
    """Build the trie from ``turns``, which has an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    Every distinct prefix of (role, text) pairs is a node, with the root at depth 0. ``conversations``
    may supply additional ``conv_id`` values that have no turns; these end at the root. ``tokens``
    computes a turn's weight from its role and text, and defaults to the text's length in UTF-8 bytes.
    ``shard_turns`` is the approximate maximum number of turns per shard. It bounds task memory and
    does not affect the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text; a duplicate
    row counts as another turn. A null role or text is treated as empty, and a text of any length
    takes 24 bytes once hashed. Rows with a null ``conv_id`` are dropped and other columns are
    ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    spark = turns.sparkSession
    with working_tables(spark) as materialize:
        weight = octet_length("text") if tokens is None else tokens
        weighted_turns = _select_valid_turns(turns, zeroifnull(weight).alias("tokens"))
        paths = materialize(_build_paths(weighted_turns, conversations, materialize))
        shard_nodes = stored(
            _sweep_shards(paths, _sample_skeleton(paths, shard_turns, materialize))
        )
    return _merge_shards(shard_nodes)


def _select_valid_turns(turns: DataFrame, *extra_columns: Column) -> DataFrame:
    text_columns = [
        or_empty(col(name).cast("string")).alias(name) for name in ("role", "text")
    ]
    selected = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *text_columns,
        *extra_columns,
    )
    return selected.where(isnotnull("conv_id"))


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, materialize: Materializer
) -> DataFrame:
    """Build each conversation's ``path`` and ``depth``. Text is shuffled only to break ``turn`` ties."""
    duplicate_keys = turns.groupBy("conv_id", "turn").count().where("count > 1")
    tied_turns = materialize(duplicate_keys.toDF("tied_id", "tied_turn", "ties"))
    is_tied = (col("conv_id") == col("tied_id")) & col("turn").eqNullSafe(
        col("tied_turn")
    )
    content = concat_ws(":", octet_length("role"), "role", "text")
    step = concat(
        substring(sha2(content, 256), 1, 2 * DIGEST_BYTES),
        lpad(F.hex(col("tokens").cast("long")), 2 * WEIGHT_BYTES, "0"),
    )
    tiebreaker = when(isnotnull("ties"), struct("role", "text"))
    entry = struct("turn", tiebreaker.alias("tie"), unhex(step).alias("step")).alias(
        "entry"
    )
    entries = turns.join(tied_turns, is_tied, "left").select("conv_id", entry)
    if conversations is not None:
        conv_ids = conversations.select(
            col("conv_id").cast("long").alias("conv_id")
        ).dropna()
        entries = entries.unionByName(conv_ids, allowMissingColumns=True)
    sorted_entries = sort_array(collect_list("entry"))
    steps = entries.groupBy("conv_id").agg(sorted_entries.step.alias("steps"))
    path = unhex(array_join(transform("steps", F.hex), ""))
    return steps.select(path.alias("path"), "conv_id", size("steps").alias("depth"))


def _sample_skeleton(
    paths: DataFrame, shard_turns: int, materialize: Materializer
) -> SplitterTrie:
    """Build the skeleton from a sample of conversations, weighted by turn count to balance the shards."""
    weight = col("depth").cast("long") + 1
    total_weight = paths.agg(F.sum(weight)).first()[0] or 1
    num_shards = max(
        get_shuffle_partitions(paths.sparkSession), ceil(total_weight / shard_turns)
    )
    sample_size = min(num_shards * _SAMPLES_PER_SHARD, _MAX_SAMPLE_TURNS // 2)
    candidates = paths.where(
        pmod(xxhash64("conv_id"), lit(total_weight)) < weight * sample_size
    )
    sample = materialize(candidates.limit(2 * sample_size))

    # Truncate paths to keep the sample within its turn limit. This only affects shard balance.
    depths = sample.select("depth").toArrow()["depth"].to_numpy()
    cutoffs = range(1, depths.max(initial=0) + 1)
    max_depth = bisect_right(
        cutoffs, _MAX_SAMPLE_TURNS, key=lambda cutoff: np.minimum(depths, cutoff).sum()
    )
    keys = sample.select(
        substring("path", 1, max_depth * STEP_BYTES), "conv_id"
    ).toArrow()
    return SplitterTrie(_rows(keys.to_batches()), num_shards)


def _sweep_shards(paths: DataFrame, skeleton: SplitterTrie) -> DataFrame:
    broadcast_skeleton = paths.sparkSession.sparkContext.broadcast(skeleton)

    def assign_shards(batches: Batches) -> Iterator[ColumnDict]:
        for batch in batches:
            shard_ids = list(map(broadcast_skeleton.value.shard_of, _rows([batch])))
            yield {
                "shard": shard_ids,
                "path": batch["path"],
                "conv_id": batch["conv_id"],
            }

    def build_shard_nodes(batches: Batches) -> Iterator[ColumnDict]:
        for shard_id, rows in groupby(_rows(batches), itemgetter(0)):
            nodes = iter_shard_nodes(
                map(itemgetter(1, 2), rows), shard_id, broadcast_skeleton.value
            )
            while node_batch := list(islice(nodes, _NODES_PER_BATCH)):
                yield {
                    name: [getattr(node, name) for node in node_batch]
                    for name in _SWEEP_FIELDS
                }

    sharded_paths = (
        map_batches(
            paths.drop("depth"), assign_shards, "shard int, path binary, conv_id long"
        )
        .repartitionById(len(skeleton.splitters) + 1, "shard")
        .sortWithinPartitions("shard", "path", "conv_id")
    )
    return map_batches(
        sharded_paths,
        build_shard_nodes,
        ", ".join(map(" ".join, _SWEEP_FIELDS.items())),
    )


def _merge_shards(shard_nodes: DataFrame) -> PrefixTrie:
    """Merge the skeleton nodes' partial aggregates and fill in their children's ``parent_conv_id``."""
    partial_nodes = shard_nodes.where(isnotnull("skeleton"))
    has_ends = size("ends") > 0
    skeleton = stored(
        partial_nodes.groupBy("skeleton", "parent_skeleton", "depth", "tokens").agg(
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
            when(~bool_or(has_ends), array().cast(_SWEEP_FIELDS["ends"])).alias("ends"),
        )
    )
    min_conv_ids = broadcast(
        skeleton.select("skeleton", "conv_id").toDF("number", "smallest")
    )
    nodes = (
        shard_nodes.where(isnull("skeleton"))
        .unionByName(skeleton, allowMissingColumns=True)
        .join(min_conv_ids, col("parent_skeleton") == col("number"), "left")
        .withColumn("parent_conv_id", coalesce("parent_conv_id", "smallest"))
        .drop("skeleton", "parent_skeleton", "number", "smallest")
    )
    cross_shard_ends = partial_nodes.where(has_ends).join(
        min_conv_ids, col("skeleton") == col("number")
    )
    return PrefixTrie(
        nodes,
        cross_shard_ends.select(col("smallest").alias("conv_id"), "depth", "ends"),
    )


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)
