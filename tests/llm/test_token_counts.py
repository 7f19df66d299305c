"""Tests for token count parity with the tokenizer libraries and for token count caching."""

import random
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from hitloom.llm.queries import token_counts
from hitloom.llm.token_counts import TokenCountCache
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    generate_text,
    get_tokenizer_path,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values

# Synthetic fragments whose token counts change if text is normalised more aggressively than by the tokenizer.
TEXT_FRAGMENTS = (
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<s>", "</s>"),
    *("It'S", "DON'T", "'", "s"),
    *(" ", "  ", "\n", "\t\r\n", "\x0b", "\x1c", "\x85", "\xa0", " ", "J̌", "́", "12"),
    *(
        "ΟΔΟΣ",
        "İ",
        "Straße",
        "ǅ",
        "K",
        "一二",
        "😀",
        "Word",
        "WORD",
        "word,",
        "`",
        "\x00",
    ),
)


def reference_token_count(text: str | None, tokenizer_name: str) -> int:
    if tokenizer_name.endswith(".model"):
        return len(
            SentencePieceProcessor(
                model_file=get_tokenizer_path(tokenizer_name)
            ).encode(text or "")
        )
    return len(reference_token_ids(text, 0, tokenizer_name)) - 1


def expected_count_rows(
    rows: list[tuple], tokenizer_name: str = "word_bpe_49k.json"
) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_tokens": reference_token_count(text, tokenizer_name),
        }
        for doc_id, text in rows
    ]


def count_stored_rows(cache_dir: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in cache_dir.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("name", "texts"),
    [
        ("word_bpe_49k.json", 3000),
        ("byte_bpe_50k.json", 300),
        ("piece_bpe_32k.model", 60),
    ],
)
def test_counts_match_reference_tokenizer(spark, tmp_path, name, texts):
    rng = random.Random(name)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 5))))
        for n in range(texts)
    ]
    cache = TokenCountCache(spark, str(tmp_path), get_tokenizer_path(name))
    assert_same_rows(
        cache.count_tokens(documents(spark, rows)), expected_count_rows(rows, name)
    )


def test_only_distinct_cache_misses_are_tokenized(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path))
    initial_rows = [
        (n, ("Good  day", "good\nDAY", "good day")[n % 3]) for n in range(300)
    ]
    initial_rows.append((300, "bye"))
    assert_same_rows(
        cache.count_tokens(documents(spark, initial_rows)),
        expected_count_rows(initial_rows),
    )
    assert count_stored_rows(tmp_path) == 2

    # Add negated counts to the cache to verify that the next run reuses them without recomputing.
    for path in list(tmp_path.rglob("*.parquet")):
        table = pq.ParquetFile(path).read()
        negated_table = table.set_column(1, "n_tokens", pc.negate(table["n_tokens"]))
        pq.write_table(negated_table, path.with_name(f"lowered-{path.name}"))
    second_run_df = cache.count_tokens(
        documents(spark, [(1, "GOOD DAY"), (2, "bye"), (3, "all new here")])
    )
    assert values(second_run_df, "doc_id", "n_tokens") == [(1, -2), (2, -1), (3, 3)]
    assert count_stored_rows(tmp_path) == 5


def test_cache_is_isolated_by_tokenizer_version(spark, tmp_path):
    rows = [(1, "Good  Day"), (2, "good day")]
    word_bpe = "word_bpe_49k.json"
    byte_bpe = "byte_bpe_50k.json"
    for name, expected_cache_size in ((word_bpe, 1), (byte_bpe, 3), (word_bpe, 3)):
        cache = TokenCountCache(spark, str(tmp_path), get_tokenizer_path(name))
        assert_same_rows(
            cache.count_tokens(documents(spark, rows)), expected_count_rows(rows, name)
        )
        assert count_stored_rows(tmp_path) == expected_cache_size
    with pytest.raises(ValueError, match="ends in"):
        TokenCountCache(spark, str(tmp_path), "vocabulary.txt")


def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "same id"),
    ]
    rows.append((4, generate_text("long", 150_000)))
    cache = TokenCountCache(spark, str(tmp_path))
    docs_df = documents(spark, rows)
    assert cache.count_tokens(docs_df.limit(0)).count() == 0
    colliding_df = with_clashing_columns(docs_df).withColumns(
        {"digest": docs_df.lang, "n_tokens": docs_df.lang}
    )
    assert_same_rows(cache.count_tokens(colliding_df), expected_count_rows(rows))


def test_token_counts_query_covers_all_documents(spark, sample):
    rows = values(pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text")
    expected = [
        row | {"over_limit": row["n_tokens"] > 2048}
        for row in expected_count_rows(rows)
    ]
    assert any(row["over_limit"] for row in expected)
    assert_same_rows(token_counts(spark, sample), expected)
