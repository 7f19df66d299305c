"""Test decontamination against brute-force window comparison. All items are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from hitloom.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contamination,
    flag_leaked_items,
)
from hitloom.llm.queries import benchmark_overlaps
from tests.llm.corpus import documents, generate_text, with_clashing_columns, words
from tests.support import assert_same_rows, frame, records, values


def benchmark(spark, rows):
    row_dicts = ({"item_id": item_id, "text": text} for item_id, text in rows)
    return frame(spark, "item_id long, text string", row_dicts).coalesce(2)


def test_rejects_masks_that_could_miss_an_overlap():
    assert SpacedSeeds(("1111",), window=8, substitutions=1).reach == 4
    with pytest.raises(ValueError, match="No mask survives"):
        SpacedSeeds(("1111111",))


def test_tolerates_at_most_two_substitutions(spark):
    item = words("item", 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (
            n,
            " ".join(
                [
                    "before",
                    *("x" if k in positions else w for k, w in enumerate(item)),
                    "after",
                ]
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    result = flag_contamination(
        documents(spark, rows), benchmark(spark, [(1, " ".join(item))])
    )
    expected = [(n, len(positions) <= 2) for n, positions in enumerate(substitutions)]
    assert values(result, "doc_id", "contaminated") == expected


@pytest.mark.parametrize("lengths", [[12], range(7, 13)])
def test_short_items_tolerate_at_most_one_substitution(spark, lengths):
    items = [words(f"short {length}", length) for length in lengths]
    cases = [
        (
            " ".join("x" if k in positions else word for k, word in enumerate(item)),
            count <= 1,
        )
        for item in items
        for count in range(3)
        for positions in combinations(range(len(item)), count)
    ]
    result = flag_contamination(
        documents(spark, enumerate(text for text, _ in cases)),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert values(result, "doc_id", "contaminated") == list(
        enumerate(flag for _, flag in cases)
    )


def test_matches_very_short_items_and_cjk_text(spark):
    problem = "小明有十二个苹果，他给了小红五个，请问小明还剩几个苹果？"
    items = [
        problem,
        "Which planet has the most moons?",
        "name a prime number",
        "Yes",
        "?!",
    ]
    cases = {
        f"今天的作业：{problem}请认真完成。": True,
        problem.replace("五", "六").replace("还", "尚"): True,
        "小明有十二个梨，都很甜。": False,
        "Quiz: which planet has the most moons, and why": True,
        "which planet has the most rings": False,
        "please name a prime number now": True,
        "name a prime": False,
        "yes, we can": False,
        "YES!": True,
        "?!": False,
    }
    docs = documents(spark, enumerate(cases))
    benchmark_df = benchmark(spark, enumerate(items))
    result = flag_contamination(docs, benchmark_df)
    assert values(result, "doc_id", "contaminated") == list(enumerate(cases.values()))
    single_word_result = flag_contamination(
        docs, benchmark_df, SpacedSeeds(telling_words=1)
    )
    assert values(single_word_result.where("doc_id = 7"), "contaminated") == [True]


def test_flags_every_item_with_a_leaked_passage(spark):
    shared = generate_text("shared", 40)
    items = [(n, f"{generate_text(n, 20)} {shared}") for n in range(3)] + [
        (3, generate_text(3, 20)),
        (None, None),
    ]
    docs = documents(
        spark, [(9, shared), (8, generate_text(1, 20)), (7, generate_text("clean", 50))]
    )
    result = flag_leaked_items(docs, benchmark(spark, items * 2))
    assert values(result, "item_id", "leaked", "doc_id") == [
        *[
            (None, False, None),
            (0, True, 9),
            (1, True, 8),
            (2, True, 9),
            (3, False, None),
        ]
    ]


def test_flags_match_brute_force_with_many_near_misses(spark):
    rng = random.Random(0)
    texts = [rng.choices("abc", k=rng.randint(13, 60)) for _ in range(210)]
    items, docs = texts[:10], texts[10:]
    item_windows = np.vstack([sliding_window_view(item, 13) for item in items])
    expected = [
        (
            n,
            bool(
                (
                    (sliding_window_view(doc, 13)[:, None] != item_windows).sum(axis=2)
                    <= 2
                ).any()
            ),
        )
        for n, doc in enumerate(docs)
    ]
    assert 40 < sum(flag for _, flag in expected) < 160
    result = flag_contamination(
        documents(spark, enumerate(map(" ".join, docs))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert values(result, "doc_id", "contaminated") == expected


def test_handles_edge_case_rows(spark):
    item = words("item", 30, "cc")
    short_item = generate_text("brief", 8)
    items = [
        (7, " ".join(item)),
        (9, " ".join(item)),
        (None, short_item),
        (1, "too short"),
        (2, None),
    ]
    clean = [
        (1, None),
        (2, ""),
        (3, "far too short"),
        (4, " ".join(item[:10])),
        (5, f"x{short_item}x"),
    ]
    contaminated = [
        (10, f"{generate_text('long', 80_000)} “{'”—'.join(item).upper()}”"),
        (None, f"({short_item})"),
    ]
    contaminated += [(3, ",\n".join(item[5:20]))] * 2 + [(5, f"x{short_item}")]
    docs = with_clashing_columns(documents(spark, clean + contaminated))
    benchmark_df = with_clashing_columns(benchmark(spark, items * 2))
    rows = records(flag_contamination(docs, benchmark_df).where("contaminated"))
    assert values(rows, "doc_id", "overlaps") == [
        (None, [{"start": 0, "words": 8, "item_id": None, "n_items": 1}]),
        *[(3, [{"start": 0, "words": 15, "item_id": 7, "n_items": 2}])] * 2,
        (5, [{"start": 1, "words": 7, "item_id": None, "n_items": 1}]),
        (10, [{"start": 80_000, "words": 30, "item_id": 7, "n_items": 2}]),
    ]
    assert_same_rows(
        drop_contaminated(docs, benchmark_df),
        with_clashing_columns(documents(spark, clean)),
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert flag_contamination(documents(spark, []), benchmark(spark, rows)).count() == 0


def test_query_flags_are_bounded_by_long_and_short_ngram_overlap(spark, sample):
    def extract_ngrams(text: str, length: int) -> set[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(tokens[n:] for n in range(length)), strict=False))

    def find_overlapping_docs(length: int) -> set[int]:
        item_ngrams = set().union(*(extract_ngrams(text, length) for text in items))
        return {
            doc_id
            for doc_id, text in docs
            if not item_ngrams.isdisjoint(extract_ngrams(text, length))
        }

    items = values(pq.read_table(f"{sample}/benchmark.parquet"), "text")
    docs = values(pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text")
    flagged = set(
        values(benchmark_overlaps(spark, sample).where("contaminated"), "doc_id")
    )
    assert set() < find_overlapping_docs(13) <= flagged <= find_overlapping_docs(4)
