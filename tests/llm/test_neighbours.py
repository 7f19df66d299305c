"""Tests for nearest neighbour search, compared against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from hitloom.llm.kmeans_tree import KMeansTree
from hitloom.llm.neighbours import TreeSettings, VectorIndex, nearest_neighbours
from hitloom.llm.queries import embedding_neighbours
from tests.llm.corpus import with_clashing_columns
from tests.support import frame, get_physical_plan, values

SMALL_TREE_SETTINGS = TreeSettings(
    sample_size=800, branching=4, leaf_size=12, block_bytes=8 * 8 * 150
)
COLUMNS = ("query_id", "rank", "vec_id", "score")


def embeddings(spark, rows):
    row_dicts = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    return frame(spark, "vec_id long, embedding array<float>", row_dicts).coalesce(3)


def exact(vectors: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(
            ((vectors.astype(float) - vectors[query_id]) ** 2).sum(axis=1)
        )
        order = [
            row
            for row in np.argsort(distances, kind="stable")[: k + 1]
            if row != query_id
        ]
        neighbours += [
            (query_id, rank, row, distances[row])
            for rank, row in enumerate(order[:k], 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.fixture(scope="module")
def vectors():
    """Return clustered vectors in which a third of the rows are duplicates of one vector."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 8))[rng.integers(12, size=3000)] * 2
    points = (points + rng.normal(size=points.shape)).astype(np.float32)
    points[::3] = points[0]
    return points


@pytest.fixture(scope="module")
def table(spark, vectors):
    return embeddings(spark, enumerate(vectors.tolist()))


@pytest.fixture(scope="module")
def index(table):
    return VectorIndex.build(table, SMALL_TREE_SETTINGS)


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves(vectors):
    tree = KMeansTree.fit(vectors.astype(float), branching=4, leaf_size=20)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert len(leaves) > 4**3
    for query, assigned_leaf in zip(
        vectors[:20], tree.leaves_of(vectors[:20]), strict=True
    ):
        order = list(tree.leaves_by_promise(query))
        assert order[0] == assigned_leaf and sorted(order) == leaves


def test_indexes_every_row_and_spreads_duplicates_across_blocks(index):
    sizes = values(index.blocks.selectExpr("size(members) AS size"), "size")
    assert sum(sizes) == 3000 and max(sizes) < 250


def test_exhaustive_search_is_exact_and_breaks_ties_by_lowest_id(index, table, vectors):
    ids = np.arange(0, 3000, 100)
    tree_search_df = index.search(
        table.where("vec_id % 100 = 0"), 10, leaf_visits=10_000
    )
    full_scan_df = index.search_exactly(ids, vectors[ids].astype(float), 10)
    assert (
        values(tree_search_df, *COLUMNS)
        == values(full_scan_df, *COLUMNS)
        == exact(vectors, ids)
    )


def test_calibrated_leaf_visits_reach_target_recall_on_other_queries(
    index, table, vectors
):
    queries_df = table.where("vec_id % 5 = 0")
    expected = exact(vectors, range(0, 3000, 5))
    loose, strict = (
        index.calibrate(queries_df, 10, target, 100) for target in (0.5, 0.95)
    )
    assert loose.leaf_visits < strict.leaf_visits < 40 and strict.recall >= 0.95
    loose_results, strict_results = (
        values(index.search(queries_df, 10, calibration.leaf_visits), *COLUMNS)
        for calibration in (loose, strict)
    )
    assert len(loose_results) == len(expected)
    assert recall(loose_results, expected) < 0.95 <= recall(strict_results, expected)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 0]), (2, [1, 0]), (2, [1, 0]), (3, [4, 4]), (3, [9, 9])]
    edge_cases = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 0, 0],
    ]
    df = with_clashing_columns(
        embeddings(spark, [*valid_rows, *enumerate(edge_cases, 10), (None, [1, 1])])
    )
    assert values(nearest_neighbours(df, df), *COLUMNS) == [
        *[(1, 1, 2, 0), (1, 2, 3, 5), (2, 1, 1, 0)],
        *[(2, 2, 3, 5), (3, 1, 1, 5), (3, 2, 2, 5)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert nearest_neighbours(df, df).count() == 0


def test_embedding_neighbours_reaches_target_recall(spark, sample):
    column = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    expected = exact(np.array(column.to_pylist()), range(0, len(column), 100))
    assert (
        recall(values(embedding_neighbours(spark, sample), *COLUMNS), expected) >= 0.9
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    df = embeddings(spark, enumerate([[1, 0], [2, 0], [4, 0], [1, 0, 0], [1, 0, 7]]))
    actual = values(nearest_neighbours(df, df, k=1), "query_id", "vec_id", "score")
    assert actual == [(0, 1, 1), (1, 0, 1), (2, 1, 2), (3, 4, 7), (4, 3, 7)]
    with pytest.raises(ValueError, match="one length"):
        VectorIndex.build(df)


def test_leaf_size_stays_bounded_and_scan_fraction_drops_as_table_grows(spark):
    settings = TreeSettings(sample_size=2000, leaf_size=40, leaf_rows=100)
    scan_fractions = []
    points = np.random.default_rng(1).normal(size=(60_000, 4)).astype(np.float32)
    for size in (6000, 60_000):
        df = embeddings(spark, enumerate(points[:size].tolist()))
        index = VectorIndex.build(df, settings)
        queries_df = df.where("vec_id % 200 = 0")
        calibration = index.calibrate(queries_df, 10)
        actual = values(index.search(queries_df, 10, calibration.leaf_visits), *COLUMNS)
        assert np.diff(index.layout.value.starts).max() <= settings.leaf_rows
        assert recall(actual, exact(points[:size], range(0, size, 200))) >= 0.9
        scan_fractions.append(calibration.scanned)
    assert scan_fractions[1] < scan_fractions[0] / 2


def test_search_does_not_broadcast_query_batches(index, table):
    result_df = index.search(table.where("vec_id % 10 = 0"), 10, leaf_visits=10_000)
    assert len(result_df.collect()) == 300 * 10
    assert "Broadcast" not in get_physical_plan(result_df)
