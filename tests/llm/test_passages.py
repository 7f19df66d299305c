"""Tests for passage deduplication, using a quadratic chaining reference and injected repeats."""

import random
import re
from collections import defaultdict
from functools import partial
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from hitloom.llm import seed_join
from hitloom.llm.chaining import (
    Match,
    PassageConfig,
    chain_anchors,
    compute_chain_scores,
)
from hitloom.llm.documents import to_keyed_text
from hitloom.llm.passages import intact_runs, minimizers, remove_repeated_passages
from hitloom.llm.queries import passage_dedup
from hitloom.llm.runtime import map_batches
from hitloom.llm.segments import build_segments, iter_segments
from tests.llm.corpus import documents, generate_text, with_clashing_columns, words
from tests.support import get_physical_plan, records, settings, values

RULE = PassageConfig()


def find_exact_repeats(rows: list[tuple]) -> dict[int, set[int]]:
    """Return each document's word positions covered by a 50-gram from an earlier document."""
    first_doc_by_ngram = {}
    repeated = defaultdict(set)
    for doc_id, text in sorted(rows):
        tokens = text.encode().lower().split()
        for start in range(len(tokens) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(tokens[start : start + 50]), doc_id)
                != doc_id
            ):
                repeated[doc_id].update(range(start, start + 50))
    return repeated


def covered(row: dict) -> set[int]:
    return {p["start_word"] + n for p in row["passages"] for n in range(p["words"])}


def embed_in_unique_text(seed: object, passage: list[str]) -> str:
    """Surround ``passage`` with 40 words on each side that are unique to ``seed``."""
    filler = [f"ż{seed}-{i}" for i in range(80)]
    return " ".join([*filler[:40], *passage, *filler[40:]])


@pytest.mark.parametrize("seed", range(10))
def test_chain_scores_match_quadratic_recurrence(seed):
    rng = random.Random(seed)
    anchors = sorted(
        {Match(rng.randrange(40), rng.randrange(40), 5) for _ in range(80)}
    )
    expected = []
    for pos, source_pos, _ in anchors:
        candidate_scores = [
            score - 0.25 * (pos - prev.at + source_pos - prev.source_at)
            for prev, score in zip(anchors, expected, strict=False)
            if prev.at < pos and prev.source_at < source_pos
        ]
        expected.append(3 + max([0, *candidate_scores]))
    assert compute_chain_scores(anchors, gain=3, gap_cost=0.25)[0] == expected


def test_reordered_and_distant_matches_form_separate_chains():
    early = [Match(0, 500, 5), Match(9, 509, 5)]
    late = [Match(20, 0, 5), Match(30, 11, 5)]
    distant = [Match(900, 900, 40)]
    isolated = [Match(2000, 2000, 5)]
    assert sorted(chain_anchors(early + late + distant + isolated, RULE)) == [
        early,
        late,
        distant,
        isolated,
    ]


def test_seeds_are_dense_and_depend_only_on_nearby_words(spark):
    shared = generate_text("shared", 300)
    rows = enumerate(["too short", shared, "", f"{generate_text(1, 33)}\n{shared}"])
    segments_df = build_segments(
        to_keyed_text(documents(spark, rows, 1)), RULE.min_words, padding=101
    )
    ((segment, _),) = iter_segments(segments_df.toArrow().to_batches())
    ((positions, seeds, _),) = minimizers(segment, RULE)
    in_first_doc = segment.part_at(positions) == 0
    assert segment.parts["doc"].tolist() == [1, 3]
    assert (
        np.diff(positions[in_first_doc]).max() <= RULE.spacing
        and in_first_doc.sum() < 75
    )
    assert set(seeds[in_first_doc]) <= set(seeds[~in_first_doc])


def test_removes_exact_and_fuzzy_repeats_and_preserves_other_text(spark):
    passage = words("passage", 300)
    rng = random.Random(0)
    edited = [
        token
        for n, word in enumerate(passage)
        for token in (
            rng.choice([[], ["new"], [word, "extra"]]) if n % 14 == 7 else [word]
        )
    ]
    unique_words = words("own", 30, "cc")
    contents = {
        1: passage,
        2: passage[100:150],
        3: passage[100:149],
        4: edited,
        5: passage[200:] + passage[:100],
        6: passage[:100] + unique_words + passage[100:],
        7: [word if n % 3 else "other" for n, word in enumerate(passage)],
        8: words("clean", 300),
    }
    rows = [
        (doc_id, embed_in_unique_text(doc_id, content))
        for doc_id, content in contents.items()
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows))
    actual = {row["doc_id"]: row for row in records(cleaned_df)}
    expected = contents | {2: [], 4: [], 5: [], 6: unique_words}
    for doc_id, content in expected.items():
        assert (
            actual[doc_id]["text"].split()
            == embed_in_unique_text(doc_id, content).split()
        )
    (exact,), (fuzzy,) = actual[2]["passages"], actual[4]["passages"]
    assert (
        exact["start_word"],
        exact["source_doc_id"],
        exact["source_start_word"],
    ) == (40, 1, 140)
    removed_bytes = rows[1][1].encode()[exact["start_byte"] : exact["end_byte"]]
    assert removed_bytes.decode().split() == contents[2]
    assert exact["identity"] == 1 and 0.9 < fuzzy["identity"] < 0.96


def test_detects_repeats_despite_earlier_fragments_and_heavy_duplication(spark):
    short = words("short", 50)
    long = words("long", 60)
    contents = [short[n : n + 30] for n in range(21)] + [
        long[n : n + 49] for n in range(12)
    ]
    contents += [short, long] * 100 + [["echo"] * 400] * 2 + [["tick", "tock"] * 90] * 2
    rows = [(n, embed_in_unique_text(n, content)) for n, content in enumerate(contents)]
    actual = records(remove_repeated_passages(documents(spark, rows)))
    assert {
        row["doc_id"]: covered(row) for row in actual if row["passages"]
    } == find_exact_repeats(rows)


def test_detects_short_passages_with_dense_edits(spark):
    edit_patterns = [
        (size, range(gap - 1, size - 1, gap))
        for size in (50, 60, 100)
        for gap in (5, 6, 8)
    ]
    edit_patterns.append((50, range(3, 43, 4)))
    rows, expected = [], {}
    for n, ((size, positions), edit, _) in enumerate(
        product(edit_patterns, ("change", "insert"), range(5))
    ):
        passage = words(f"dense {n}", size)
        edited = [
            token
            for k, word in enumerate(passage)
            for token in (
                [word] if k not in positions else ["new"] + [word] * (edit == "insert")
            )
        ]
        rows += [
            (2 * n, embed_in_unique_text(2 * n, passage)),
            (2 * n + 1, embed_in_unique_text(2 * n + 1, edited)),
        ]
        expected[2 * n + 1] = set(range(40, 40 + len(edited)))
    actual = records(remove_repeated_passages(documents(spark, rows)))
    assert sum(bool(row["passages"]) for row in actual) == len(expected)
    assert {
        row["doc_id"]: covered(row) for row in actual if row["passages"]
    } == expected


@pytest.mark.parametrize("rare_holders", [1, 4, 1000])
def test_detects_passages_whose_phrases_occur_in_earlier_documents(spark, rare_holders):
    source = words("source", 60)
    exact = words("exact", 50)
    longer = words("longer", 122)
    edited = [word if n % 15 != 7 else "new" for n, word in enumerate(source)]
    contents = [source[n : n + 20] for n in range(41)] + [
        exact[:49],
        exact[1:],
        longer[1:-1],
    ]
    contents += [source, exact, longer, exact, longer, edited]
    rows = [(n, embed_in_unique_text(n, content)) for n, content in enumerate(contents)]
    config = PassageConfig(rare_holders=rare_holders)
    actual = records(remove_repeated_passages(documents(spark, rows), config))
    expected = find_exact_repeats(rows) | {len(rows) - 1: set(range(40, 100))}
    assert sum(len(covered(row)) for row in actual) == sum(map(len, expected.values()))
    assert {
        row["doc_id"]: covered(row) for row in actual if row["passages"]
    } == expected


def apply_random_edits(
    passage: list[str], edit_types: str, rng: random.Random
) -> list[str]:
    """Substitute, insert before or delete a fifth of the words, never the first or last."""
    positions = set(rng.sample(range(1, len(passage) - 1), len(passage) // 5))
    edits = (
        {"s": ["new"], "i": ["new", w], "d": []}[rng.choice(edit_types)]
        for w in passage
    )
    return [
        w
        for n, edit in enumerate(edits)
        for w in (edit if n in positions else [passage[n]])
    ]


def has_full_alignment(candidate: list[str], source: list[str]) -> bool:
    """Return whether ``candidate`` is long enough and aligns globally with 4+ matches per edit."""
    row = [-4 * column for column in range(len(source) + 1)]
    for word in candidate:
        prev_row, row = row, [row[0] - 4]
        for n, source_word in enumerate(source):
            row.append(
                max(
                    prev_row[n] + (1 if word == source_word else -4),
                    prev_row[n + 1] - 4,
                    row[n] - 4,
                )
            )
    return len(candidate) >= RULE.min_words and row[-1] >= 0


@pytest.mark.parametrize("phrase_holders", [0, 20])
def test_recall_at_identity_threshold_is_close_to_global_alignment(
    spark, phrase_holders
):
    rng, contents, expected = random.Random(1), [], defaultdict(list)
    for size, edit_types, trial in product((50, 60, 100), ("s", "i", "sid"), range(40)):
        # Draw about a quarter of the words from a small vocabulary so greedy alignment would fail.
        passage = [
            w if rng.random() < 0.75 else w[:2]
            for w in words((size, edit_types, trial), size)
        ]
        contents += [passage[n : n + 24] for n in range(0, size, 12)] * phrase_holders
        contents += [passage, apply_random_edits(passage, edit_types, rng)]
        if has_full_alignment(contents[-1], passage):
            expected[size, edit_types].append(len(contents) - 1)
    rows = [(n, embed_in_unique_text(n, content)) for n, content in enumerate(contents)]
    cleaned_df = remove_repeated_passages(documents(spark, rows)).where(
        "size(passages) > 0"
    )
    detected_ids = set(values(cleaned_df, "doc_id"))
    assert all("new" in contents[doc_id] for doc_id in detected_ids)
    assert len(expected) == 9 and min(map(len, expected.values())) > 15
    assert all(
        len(detected_ids.intersection(ids)) >= 0.97 * len(ids)
        for ids in expected.values()
    )


def test_anchor_count_is_at_most_linear_in_document_frequency(spark):
    def count_anchors(num_docs: int) -> int:
        rows = [
            (n, embed_in_unique_text(n, words("phrase", 12))) for n in range(num_docs)
        ]
        segments_df = build_segments(
            to_keyed_text(documents(spark, rows)), RULE.min_words, padding=101
        )
        seed_fn = partial(intact_runs, rule=RULE)
        matches_df = seed_join.join_seeds(
            segments_df, seed_fn, 10**7, RULE.rare_holders
        )
        return sum(len(row["replies"]) for row in records(matches_df)) // 16

    assert count_anchors(RULE.rare_holders) == 9 * sum(range(RULE.rare_holders))
    assert 0 < count_anchors(4000) <= 4000 and count_anchors(8000) <= 8000


def test_incremental_bucket_matching_equals_fully_buffered_matching(monkeypatch):
    rng = np.random.default_rng(0)
    probe_flags = rng.integers(2, size=(80, 40))
    seeds = (
        rng.zipf(1.3, probe_flags.shape) % 999 << 32 | np.arange(40) << 1 | probe_flags
    )
    bucket = [
        (0, segment, np.sort(entries).tobytes())
        for segment, entries in enumerate(seeds)
    ]

    def collect_matches() -> list:
        return sorted(
            np.vstack(
                [np.c_[batch] for batch in seed_join._match_bucket(bucket, 4)]
            ).tolist()
        )

    expected = collect_matches()
    monkeypatch.setattr(seed_join, "_MAX_HELD", 100)
    assert collect_matches() == expected and len(expected) > 500


def test_handles_edge_case_rows(spark):
    long = generate_text("long", 100_000)
    short = generate_text("short", 60)
    cases = [
        ((1, None), None),
        ((2, ""), ""),
        *[((3, f"{short} {short}"), f"{short} {short}")] * 2,
        *[((4, f"é {short.upper()}\nend"), "é \nend")] * 2,
        ((4, "same id"), "same id"),
        ((5, long), long),
        ((6, long), ""),
        ((None, long[-1000:].partition(" ")[2]), ""),
    ]
    docs_df = with_clashing_columns(documents(spark, [row for row, _ in cases]))
    cleaned_df = remove_repeated_passages(docs_df, report=None)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        {"doc_id": row[0], "text": text, "passages": "passages"} for row, text in cases
    ]
    assert values(cleaned_df, *expected[0]) == values(expected, *expected[0])
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_passage_dedup_covers_every_exact_repeat(spark, sample):
    expected = find_exact_repeats(
        values(pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text")
    )
    rows = records(passage_dedup(spark, sample))
    assert len(expected) > 50
    assert all(expected.get(row["doc_id"], set()) <= covered(row) for row in rows)
    fuzzy_matches = [
        p for row in rows if row["doc_id"] not in expected for p in row["passages"]
    ]
    assert all(0.8 <= p["identity"] < 1 and p["words"] >= 50 for p in fuzzy_matches)


def test_searches_do_not_shuffle_corpus_or_leak_temp_tables(spark, monkeypatch):
    def map_batches_spy(df, *args):
        plans.append(get_physical_plan(df))
        return map_batches(df, *args)

    plans, passage = [], [f"w{i}" for i in range(60)]
    monkeypatch.setattr("hitloom.llm.passages.map_batches", map_batches_spy)
    docs_df = documents(
        spark, [(i, embed_in_unique_text(i, passage)) for i in range(3)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = {
            row["doc_id"]: covered(row)
            for row in records(remove_repeated_passages(docs_df))
        }
    assert actual == {0: set(), 1: set(range(40, 100)), 2: set(range(40, 100))}
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert shuffle_inputs and not any("parts#" in columns for columns in shuffle_inputs)
    assert not spark.catalog.listTables(pattern="hitloom_*")
