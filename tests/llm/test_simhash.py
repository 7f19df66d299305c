"""Tests for SimHash fingerprints, thresholds, edges and groups, compared against brute force."""

import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64

from hitloom.llm.components import connected_components
from hitloom.llm.hamming import (
    CandidateCounts,
    allocate_thresholds,
    group_bits,
    find_near_duplicate_edges,
)
from hitloom.llm.queries import simhash_groups
from hitloom.llm.runtime import working_tables
from hitloom.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import frame, records, values


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << int(bit) for bit in np.flatnonzero(2 * bits.sum(axis=0) > len(hashes))
    )


def reference_connected_components(
    fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest row index in each row's connected component."""
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    roots = np.arange(len(fingerprints))
    while (
        (new_roots := np.where(adjacency, roots, len(fingerprints)).min(axis=1)) < roots
    ).any():
        roots = new_roots
    return roots


def generate_clustered_fingerprints() -> np.ndarray:
    """Generate random bit-flip walks plus a dense cluster that varies in only twelve bits."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    fingerprints |= {rng.getrandbits(12) << 20 | 5 for _ in range(70)}
    return np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))


def make_fingerprint_df(spark, fingerprints):
    rows = ({"fingerprint": value} for value in fingerprints.tolist())
    return frame(spark, "fingerprint long", rows).coalesce(2)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "one\x0bTWO",
        "a b c d",
        "É é\x1cx y z",
        generate_text("long", 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert SimHash().fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_correlated_bits_share_a_partition():
    parity = np.arange(64) % 2
    partitions = group_bits(np.where(parity[:, None] == parity, -0.8, 0.05), 2)
    assert sorted(map(sorted, partitions)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]


@pytest.mark.parametrize(("parts", "distance"), [(1, 0), (2, 2), (3, 2), (4, 5)])
def test_thresholds_have_minimum_cost_without_false_negatives(parts, distance):
    costs = (
        np.random.default_rng(0)
        .exponential(size=(parts, distance + 2, 30))
        .cumsum(axis=1)
    )
    valid = [
        t for t in product(range(distance + 2), repeat=parts) if sum(t) == distance + 1
    ]
    for row_costs, thresholds in zip(
        costs.transpose(2, 0, 1), allocate_thresholds(costs).T, strict=True
    ):
        assert tuple(thresholds + 1) == min(
            valid, key=lambda t, row_costs=row_costs: row_costs[range(parts), t].sum()
        )


def test_thresholds_skip_partition_where_fingerprint_has_hot_key(spark):
    fingerprints = np.random.default_rng(0).integers(1 << 42, size=5000) << 22
    partitions = [list(range(22)), list(range(22, 43)), list(range(43, 64))]
    counts = CandidateCounts.of(make_fingerprint_df(spark, fingerprints), partitions, 2)
    thresholds = allocate_thresholds(counts.costs(np.append(fingerprints[:50], 12345)))
    assert (thresholds[0, :50] == -1).all() and thresholds[:, 50].tolist() == [0, 0, 0]


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 9), (2, 1000), (2, 3), (3, 3)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, max_bucket):
    fingerprints = generate_clustered_fingerprints()
    with working_tables(spark) as materialize:
        edges_df = find_near_duplicate_edges(
            make_fingerprint_df(spark, fingerprints), distance, max_bucket, materialize
        )
        actual = values(connected_components(edges_df, materialize), "node", "root")
    roots = fingerprints[reference_connected_components(fingerprints, distance)]
    assert actual == [
        pair for pair in zip(fingerprints, roots, strict=True) if pair[0] != pair[1]
    ]


def test_merges_components_across_partitions(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, n) for n in range(300, 400)),
        (7, 7),
    ]
    edges_df = frame(
        spark, "node long, root long", ({"node": a, "root": b} for a, b in edges * 2)
    )
    with working_tables(spark) as materialize:
        actual = values(
            connected_components(edges_df.repartition(4), materialize, 100),
            "node",
            "root",
        )
    assert actual == [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in [*range(301, 400), 500]
    ]


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long = generate_text("long", 20_000)
    other = generate_text("other", 50)
    rows = [
        (5, None),
        (3, ""),
        (4, " "),
        (9, long),
        (8, f"{long.upper()} more"),
        (None, long),
    ]
    rows += [(20, other)] * 3 + [(20, "same id"), (None, "no id at all")]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert values(near_duplicate_groups(docs_df), "doc_id", "component_id") == [
        *[(None, None), (None, 8), (3, 3), (4, 3), (5, 3), (8, 8), (9, 8)],
        *[(20, 20)] * 4,
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "first") == [
        (n, "first") for n in (None, 3, 8, 20, 20)
    ]


def test_empty_table_produces_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_simhash_groups_matches_all_pairs_comparison(spark, sample):
    docs = records(pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id"))
    fingerprints = [reference_fingerprint(row["text"]) for row in docs]
    roots = reference_connected_components(np.array(fingerprints, np.uint64), 2)
    assert values(
        simhash_groups(spark, sample), "doc_id", "fingerprint", "component_id"
    ) == [
        (row["doc_id"], f"{value:016x}", docs[root]["doc_id"])
        for row, value, root in zip(docs, fingerprints, roots, strict=True)
    ]
