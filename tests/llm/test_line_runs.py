"""Test the suffix array and line deduplication against brute-force implementations."""

import random
import time
from collections import Counter
from dataclasses import replace
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest

from hitloom.llm.line_runs import RepeatThresholds, remove_repeated_lines
from hitloom.llm.queries import line_dedup
from hitloom.llm.runtime import working_tables
from hitloom.llm.suffixes import build_suffix_array
from tests.llm.corpus import (
    corpus_order,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import frame, records, settings, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def reference_dedup(rows: list[tuple], rule: RepeatThresholds) -> list[tuple]:
    """Deduplicate long line runs and frequent lines, keeping the first. Assumes no blank lines."""
    line_counts = Counter(
        line.strip() for _, text in set(rows) for line in text.split("\n")
    )
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=corpus_order):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line.strip() for line in lines[start:end])
                is_long = len(run) >= rule.lines or sum(map(len, run)) >= rule.chars
                if run in seen and (
                    is_long or len(run) == 1 and line_counts[run[0]] >= rule.copies
                ):
                    removed.update(range(start, end))
                seen.add(run)
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
            )
        )
    return result


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    texts = [
        "banana",
        "bandana",
        "a" * 11,
        *("".join(rng.choices("ab", k=14)) for _ in range(6)),
    ]
    texts += ["abc" * 15 + "x", "bca" * 13 + "y"]
    rows = [
        {"sequence": seq_id, "offset": offset, "symbol": symbol}
        for seq_id, text in enumerate(texts)
        for offset, symbol in enumerate(text)
    ]
    with settings(spark, NO_COALESCE_CONF), working_tables(spark) as materialize:
        result = build_suffix_array(
            frame(spark, "sequence int, offset int, symbol string", rows), materialize
        )
        ranks = values(result.ranks, "sequence", "offset", "rank")
        actual_lcp = values(result.common, "rank", "lcp")
    suffixes = sorted({text[offset:] for text in texts for offset in range(len(text))})
    assert len(ranks) == len(rows)
    assert all(
        suffixes[rank - 1] == texts[seq_id][offset:] for seq_id, offset, rank in ranks
    )
    expected_lcp = [
        (n + 1, len(commonprefix(suffixes[n - 1 : n + 1])))
        for n in range(1, len(suffixes))
    ]
    assert actual_lcp == [(rank, length) for rank, length in expected_lcp if length]


@pytest.mark.parametrize("copies", [10, 200, 10_000])
@pytest.mark.parametrize(
    "rule", [RepeatThresholds(), RepeatThresholds(lines=5, chars=90)], ids=str
)
def test_dedup_matches_brute_force(spark, rule, copies):
    rule = replace(rule, copies=copies)
    rng = random.Random(1)
    pool = ["a", "b", " b ", "c" * 20, "d" * 35, "e" * 60]
    rows = [
        (
            n,
            "\n".join(
                rng.choice([*pool, f"own {n} {k}"]) for k in range(rng.randint(1, 14))
            ),
        )
        for n in rng.sample(range(1000), 80)
    ]
    rows += [(2000 + n, rows[0][1]) for n in range(40)]
    result = remove_repeated_lines(documents(spark, rows), rule)
    assert values(result, "doc_id", "text") == reference_dedup(rows, rule)


def test_deduplicates_short_lines_only_when_frequent(spark):
    rare_lines = [f"own {n}" if n > 1 else "Yes." for n in range(10)]
    rows = [(n, f"Share this\n{line}") for n, line in enumerate(rare_lines)] + [
        (20, "Yes.")
    ] * 10
    actual = values(remove_repeated_lines(documents(spark, rows)), "doc_id", "text")
    assert actual == [rows[0], *enumerate(rare_lines[1:], 1), *rows[10:]]


def test_handles_edge_case_rows(spark):
    block = "one\ntwo\nthree\nfour"
    long_text = "\n".join(generate_text(n, 4) for n in range(20_000))
    cases = [
        ((1, None), None),
        ((2, ""), ""),
        ((3, "\n \n\n\n"), "\n \n\n\n"),
        ((4, "\n \n\n\n"), "\n \n\n\n"),
        *[((5, block), block)] * 2,
        *[((6, f"\nhead\n\n{block}\n\ntail\n"), "\nhead\n\ntail\n")] * 2,
        ((7, "one\r\n\r\n  two\r\nthree"), ""),
        ((7, "one\ntwo"), "one\ntwo"),
        ((8, long_text), long_text),
        ((9, f"{long_text}\nnew"), "new"),
        ((None, f"{block}\nlast"), "last"),
    ]
    docs = with_clashing_columns(documents(spark, [row for row, _ in cases]))
    cleaned = remove_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "removed_runs"]
    rows = records(cleaned)
    expected = ({"doc_id": doc_id, "text": text} for (doc_id, _), text in cases)
    assert values(rows, "doc_id", "text") == values(expected, "doc_id", "text")
    assert set(values(rows, "runs")) == {"runs"}
    reports = dict(values(rows, "doc_id", "removed_runs"))
    assert reports[5] == [] and reports[9] == [
        {"start": 0, "lines": 20_000, "source_doc_id": 8}
    ]


def test_filter_on_cleaned_text_does_not_recompute_split_per_line(spark):
    unique_lines = [generate_text(n, 4) for n in range(30_000)]
    docs = documents(spark, [(1, "x" * 50), (2, "\n".join(["x" * 50, *unique_lines]))])
    filtered_df = remove_repeated_lines(docs).where("length(text) > 50")
    start_time = time.monotonic()
    assert values(filtered_df, "text") == ["\n".join(unique_lines)]
    assert time.monotonic() - start_time < 60


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample):
    rows = values(pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text")
    assert values(line_dedup(spark, sample), "doc_id", "text") == reference_dedup(
        rows, RepeatThresholds()
    )
