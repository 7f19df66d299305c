"""Approximate nearest neighbour search by Euclidean distance, using a recall-calibrated k-means tree.

The top of the tree is fitted on a bounded sample, and every row is assigned to a leaf. Oversized
leaves are split again on the executors, so leaves stay small as the table grows. Leaves are laid
out contiguously and partitioned into equal-sized blocks, so small leaves share a block and
duplicates of one vector are spread over many. Queries are routed in batches to the blocks that
contain their leaves.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    forall,
    isnotnull,
    isnull,
    lit,
    raise_error,
    size,
    when,
    xxhash64,
)

from hitloom.llm.kmeans_tree import KMeansTree
from hitloom.llm.runtime import (
    Batches,
    ColumnDict,
    Materializer,
    map_batches,
    stored,
    working_tables,
)
from hitloom.llm.texts import mix64, lengths_to_offsets
from hitloom.plans.ranking import top_k
from hitloom.plans.reshape import union_all

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_QUERIES_PER_BATCH = 256
_EXPANSION_FACTOR = 1.1
# Relative to the squared norms, and well above the rounding error of dot-product distances.
_TOLERANCE = 1e-10


class Calibration(NamedTuple):
    """Leaves to visit per query, with the resulting recall and fraction of rows scanned."""

    leaf_visits: int
    recall: float
    scanned: float


@dataclass(frozen=True)
class TreeSettings:
    """Training sample limits (vectors and bytes per fit), tree shape and block size.

    ``leaf_size`` is measured in sampled vectors. A leaf with more than ``leaf_rows`` rows is split
    again, as long as the broadcast tree stays within ``tree_bytes``.
    """

    sample_size: int = 50_000
    sample_bytes: int = 64 << 20
    branching: int = 16
    leaf_size: int = 48
    block_bytes: int = 1 << 20
    leaf_rows: int = 1024
    tree_bytes: int = 128 << 20


class _LeafLayout(NamedTuple):
    """The starting row offset of each leaf when all leaves are laid out contiguously."""

    tree: KMeansTree
    starts: list[int]
    block_rows: int

    def filled_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the non-empty leaves in best-first order."""
        leaves = self.tree.leaves_by_promise(query)
        return (leaf for leaf in leaves if self.starts[leaf] < self.starts[leaf + 1])

    def share_seen(self, query: np.ndarray, num_leaves: int) -> float:
        """Return the fraction of all rows contained in the top ``num_leaves`` leaves."""
        top_leaves = islice(self.filled_leaves(query), num_leaves)
        return sum(
            self.starts[leaf + 1] - self.starts[leaf] for leaf in top_leaves
        ) / max(self.starts[-1], 1)

    def visits(
        self, query: np.ndarray, min_leaves: int, rows_needed: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (block, leaf) pairs best-first until ``min_leaves`` and ``rows_needed`` are met."""
        for num_visited, leaf in enumerate(self.filled_leaves(query), 1):
            start, end = self.starts[leaf : leaf + 2]
            for block in range(
                start // self.block_rows, (end - 1) // self.block_rows + 1
            ):
                yield block, leaf
            rows_needed -= end - start
            if num_visited >= min_leaves and rows_needed <= 0:
                return


@dataclass(frozen=True)
class VectorIndex:
    """A search index over the valid rows of a table with ``vec_id`` and ``embedding`` columns.

    A row is excluded, both as a candidate and as a query, if its id is null or its vector is null,
    zero or has a null or non-finite component. All remaining vectors must have the same dimension.
    Rows are deduplicated by id, keeping the vector that sorts first. Other columns are ignored, and
    searching an empty index returns no results.
    """

    blocks: DataFrame
    layout: Broadcast
    dimensions: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "VectorIndex":
        """Fit the tree on a sample selected by id hash, then index every row."""
        sc = embeddings.sparkSession.sparkContext
        vectors = _select_valid_vectors(embeddings)
        dimensions, *other_dimensions = _lengths(vectors) or [1]
        if other_dimensions:
            raise ValueError(
                "An index holds vectors of one length; build one for each."
            )
        block_rows = max(settings.block_bytes // (8 * dimensions), 1)
        sample_size = min(
            settings.sample_size, settings.sample_bytes // (8 * dimensions)
        )
        with working_tables(embeddings.sparkSession) as materialize:
            deduplicated = materialize(_deduplicate_vectors(vectors, dimensions))
            sample = _to_matrix(
                _sample_by_hash(deduplicated, sample_size).toArrow()["vector"],
                dimensions,
            )
            tree = KMeansTree.fit(sample, settings.branching, settings.leaf_size)
            assignments, counts = _file(deduplicated, tree, materialize)
            if subtrees := _fit_subtrees(
                assignments, counts, dimensions, sample_size, settings
            ):
                tree = tree.grafted(subtrees)
                assignments, counts = _file(deduplicated, tree, materialize)
            layout = sc.broadcast(
                _LeafLayout(tree, lengths_to_offsets(counts).tolist(), block_rows)
            )
            return cls(stored(_build_blocks(assignments, layout)), layout, dimensions)

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within its top ``leaf_visits`` leaves.

        The output columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, the
        distance in double precision. Ties go to the smaller id, and a query never matches its own
        id. Additional leaves are visited until the query has at least ``k`` candidates.
        """
        layout, dimensions = self.layout, self.dimensions

        def route_queries(batches: Batches) -> Iterator[ColumnDict]:
            for batch in batches:
                for offset in range(0, len(batch), _QUERIES_PER_BATCH):
                    chunk = batch[offset : offset + _QUERIES_PER_BATCH]
                    ids = chunk["id"].to_numpy()
                    vectors = _to_matrix(chunk["vector"], dimensions)
                    yield from _batch_queries_by_block(
                        ids, vectors, layout.value, k, leaf_visits
                    )

        def scan_partition(batches: Batches) -> Iterator[ColumnDict]:
            rows = (
                row for batch in batches for row in zip(*batch.columns, strict=True)
            )
            current_block = members = None
            for block, block_members, *query_batch in rows:
                if block_members.is_valid:
                    current_block = block.as_py()
                    members = block_members.values
                elif block.as_py() == current_block:
                    ids, vectors, visits = (
                        field.values.to_numpy() for field in query_batch
                    )
                    yield _scan(
                        members, ids, vectors.reshape(-1, dimensions), k, visits
                    )

        queries = _deduplicate_vectors(_select_valid_vectors(queries), dimensions)
        repartitioned = queries.repartition(
            max(ceil(queries.count() / _QUERIES_PER_BATCH), 1), "id"
        )
        schema = "block long, ids array<long>, vectors array<double>, visits array<int>"
        # Avoid a join: Spark would assume the batches are as small as the queries and broadcast them.
        combined = union_all(
            [self.blocks, map_batches(repartitioned, route_queries, schema)]
        )
        combined = combined.repartition("block").sortWithinPartitions(
            "block", isnull("members")
        )
        combined = combined.select("block", "members", "ids", "vectors", "visits")
        return _rank_top_k(
            map_batches(combined, scan_partition, _CANDIDATE_SCHEMA), k
        ).drop("leaf")

    def search_exactly(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> DataFrame:
        """Run a brute-force search over all leaves for a small set of driver-side queries.

        Returns the same columns as :meth:`search`, plus each neighbour's ``leaf``.
        """
        broadcast_queries = self.blocks.sparkSession.sparkContext.broadcast(
            (ids, vectors)
        )

        def scan_partition(batches: Batches) -> Iterator[ColumnDict]:
            for batch in batches:
                for members in batch["members"]:
                    yield _scan(members.values, *broadcast_queries.value, k)

        return _rank_top_k(
            map_batches(self.blocks, scan_partition, _CANDIDATE_SCHEMA), k
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_size: int = 256
    ) -> Calibration:
        """Increase leaf visits until a sample of up to ``sample_size`` queries reaches ``recall``.

        Ground truth comes from an exact search of all rows. The measured recall must exceed the
        target by two standard errors, so that it generalizes to the remaining queries.
        """
        sample = _sample_by_hash(
            _deduplicate_vectors(_select_valid_vectors(queries), self.dimensions),
            sample_size,
        ).toArrow()
        if not len(sample):
            return Calibration(1, 1.0, 0.0)
        ids = sample["id"].to_numpy()
        vectors = _to_matrix(sample["vector"], self.dimensions)
        true_leaves = defaultdict(list)
        for hit in self.search_exactly(ids, vectors, k).collect():
            true_leaves[hit.query_id].append(hit.leaf)
        visit_ranks = [
            _find_visit_ranks(
                true_leaves[query_id], self.layout.value.filled_leaves(vector)
            )
            for query_id, vector in zip(ids.tolist(), vectors, strict=True)
            if query_id in true_leaves
        ]
        leaf_visits = 1
        while True:
            recalls = np.array(
                [np.mean(ranks <= leaf_visits) for ranks in visit_ranks] or [1.0]
            )
            if recalls.mean() - 2 * recalls.std() / sqrt(len(recalls)) >= min(
                recall, 1
            ):
                scan_fractions = [
                    self.layout.value.share_seen(vector, leaf_visits)
                    for vector in vectors
                ]
                return Calibration(
                    leaf_visits, float(recalls.mean()), float(np.mean(scan_fractions))
                )
            leaf_visits = ceil(leaf_visits * _EXPANSION_FACTOR)


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Build a :class:`VectorIndex`, calibrate it to ``recall``, and search it for all queries.

    Distance is undefined between vectors of different lengths, so each length is indexed and
    searched separately.
    """

    def build_and_search(dimensions: int) -> DataFrame:
        index_df, query_df = (
            df.where(size("embedding") == dimensions) for df in (embeddings, queries)
        )
        index = VectorIndex.build(index_df, settings)
        return index.search(
            query_df, k, index.calibrate(query_df, k, recall).leaf_visits
        )

    return union_all(
        map(build_and_search, _lengths(_select_valid_vectors(queries)) or [1])
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_zero = forall(vector, lambda x: x == 0)
    valid_df = df.where(is_finite & ~is_zero & isnotnull("vec_id"))
    return valid_df.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )


def _lengths(vectors: DataFrame) -> list[int]:
    return sorted(
        length for (length,) in vectors.select(size("vector")).distinct().collect()
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    dimension_error = raise_error(f"This index holds vectors of length {dimensions}.")
    validated_vector = when(size("vector") == dimensions, col("vector")).otherwise(
        dimension_error
    )
    return vectors.groupBy("id").agg(F.min(validated_vector).alias("vector"))


def _file(
    vectors: DataFrame, tree: KMeansTree, materialize: Materializer
) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector to a ``leaf``, returning the assignments and the row count per node."""
    broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tree)
    dimensions = tree.centres.shape[1]

    def assign_leaves(batches: Batches) -> Iterator[ColumnDict]:
        for batch in batches:
            leaves = broadcast_tree.value.leaves_of(
                _to_matrix(batch["vector"], dimensions)
            )
            yield {"leaf": leaves, "id": batch["id"], "vector": batch["vector"]}

    assignments = materialize(
        map_batches(vectors, assign_leaves, "leaf int, id long, vector array<double>")
    )
    counts = dict(assignments.groupBy("leaf").count().collect())
    return assignments, np.array(
        [counts.get(node, 0) for node in range(len(tree.children))]
    )


def _fit_subtrees(
    assignments: DataFrame,
    counts: np.ndarray,
    dimensions: int,
    sample_size: int,
    settings: TreeSettings,
) -> dict[int, KMeansTree]:
    """Fit a subtree for each oversized leaf on the executors, using a sample of that leaf's rows."""
    # The size estimate allows for inner nodes and for leaves ending up about a quarter full.
    max_leaf_rows = max(
        settings.leaf_rows, 6 * counts.sum() * 8 * dimensions / settings.tree_bytes
    )
    if counts.max() <= max_leaf_rows:
        return {}
    sample_rates = np.minimum(
        2 * settings.leaf_size / max_leaf_rows, sample_size / np.maximum(counts, 1)
    )
    sample_rates[counts <= max_leaf_rows] = 0

    def sample_partition(batches: Batches) -> Iterator[ColumnDict]:
        for batch in batches:
            uniform_hashes = mix64(batch["id"].to_numpy().view(np.uint64)) / 2.0**64
            sampled = batch.filter(
                uniform_hashes < sample_rates[batch["leaf"].to_numpy()]
            )
            yield {"leaf": sampled["leaf"], "vector": sampled["vector"]}

    def fit_subtree(sample: pa.Table) -> pa.Table:
        vectors = _to_matrix(sample["vector"], dimensions)
        subtree = KMeansTree.fit(vectors, settings.branching, settings.leaf_size)
        return pa.table({"leaf": sample["leaf"][:1], "tree": [pickle.dumps(subtree)]})

    samples_by_leaf = map_batches(
        assignments, sample_partition, "leaf int, vector array<double>"
    ).groupBy("leaf")
    pickled_subtrees = samples_by_leaf.applyInArrow(
        fit_subtree, "leaf int, tree binary"
    ).collect()
    return {leaf: pickle.loads(subtree) for leaf, subtree in pickled_subtrees}


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest id hashes. Sorts only hashes, not vectors."""
    id_hash = xxhash64("id")
    lowest_hashes = df.select(id_hash.alias("draw")).orderBy("draw").limit(sample_size)
    return df.where(id_hash <= lit(lowest_hashes.agg(F.max("draw")).first()[0]))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)


def _build_blocks(assignments: DataFrame, layout: Broadcast) -> DataFrame:
    """Group vectors into one ``members`` row per block, using id hashes as offsets within a leaf."""

    def assign_blocks(batches: Batches) -> Iterator[ColumnDict]:
        starts = np.array(layout.value.starts)
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            id_hashes = mix64(batch["id"].to_numpy().view(np.uint64)).view(np.int64)
            positions = starts[leaves] + id_hashes % (
                starts[leaves + 1] - starts[leaves]
            )
            yield {
                "block": positions // layout.value.block_rows,
                "member": batch.to_struct_array(),
            }

    with_blocks = map_batches(
        assignments,
        assign_blocks,
        f"block long, member {assignments.schema.simpleString()}",
    )
    members = collect_list("member").alias("members")
    return with_blocks.repartition("block").groupBy("block").agg(members)


def _find_visit_ranks(
    target_leaves: list[int], visit_order: Iterator[int]
) -> np.ndarray:
    """Return the one-based rank of each target leaf in ``visit_order``."""
    unique_targets = set(target_leaves)
    ranked_targets = (
        (leaf, rank)
        for rank, leaf in enumerate(visit_order, 1)
        if leaf in unique_targets
    )
    rank_by_leaf = dict(islice(ranked_targets, len(unique_targets)))
    return np.array([rank_by_leaf[leaf] for leaf in target_leaves])


def _batch_queries_by_block(
    ids: np.ndarray, vectors: np.ndarray, layout: _LeafLayout, k: int, leaf_visits: int
) -> Iterator[ColumnDict]:
    """Yield one row per block with the queries routed to it and their (leaf, query index) pairs."""
    visits_by_block = defaultdict(list)
    for query_index, vector in enumerate(vectors):
        for block, leaf in layout.visits(vector, leaf_visits, k + 1):
            visits_by_block[block].append((leaf, query_index))
    for block, pairs in visits_by_block.items():
        visits = np.array(pairs, np.int32)
        query_indices, visits[:, 1] = np.unique(visits[:, 1], return_inverse=True)
        query_batch = {
            "ids": ids[query_indices],
            "vectors": vectors[query_indices],
            "visits": visits,
        }
        yield {"block": [block]} | {
            name: [values.ravel()] for name, values in query_batch.items()
        }


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_k(candidates, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score", "leaf")


def _scan(
    members: pa.StructArray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    visits: np.ndarray | None = None,
) -> ColumnDict:
    """Find each query's ``k`` nearest neighbours in one block, limited to ``visits`` if given.

    Candidates are shortlisted using matrix products and then re-ranked by exact distance.
    """
    leaves, ids, vectors = members.flatten()
    leaves = leaves.to_numpy()
    ids = ids.to_numpy()
    vectors = _to_matrix(vectors, queries.shape[1])
    squared_norms = (vectors**2).sum(axis=1)
    if visits is None:
        approx_scores = squared_norms - 2 * queries @ vectors.T
    else:
        approx_scores = np.full((len(queries), len(ids)), np.inf)
        visited_leaves, query_indices = visits.reshape(-1, 2).T
        for leaf in np.unique(visited_leaves):
            query_rows = query_indices[visited_leaves == leaf]
            rows = np.flatnonzero(leaves == leaf)
            approx_scores[np.ix_(query_rows, rows)] = (
                squared_norms[rows] - 2 * queries[query_rows] @ vectors[rows].T
            )
    approx_scores[query_ids[:, None] == ids] = np.inf

    kth = min(k, len(ids)) - 1
    tolerance = _TOLERANCE * (squared_norms.max() + (queries**2).sum(axis=1))
    thresholds = np.minimum(
        np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance,
        np.finfo(float).max,
    )
    neighbour_rows, scores = [], []
    for query, candidate_mask in zip(
        queries, approx_scores <= thresholds[:, None], strict=True
    ):
        rows = np.flatnonzero(candidate_mask)
        distances = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        top_indices = np.lexsort((ids[rows], distances))[:k]
        neighbour_rows.append(rows[top_indices])
        scores.append(distances[top_indices])
    rows = np.concatenate(neighbour_rows)
    return {
        "query_id": np.repeat(query_ids, list(map(len, neighbour_rows))),
        "vec_id": ids[rows],
        "score": np.concatenate(scores),
        "leaf": leaves[rows],
    }
