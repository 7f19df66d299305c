"""Test language identification against reference naive Bayes and on held-out documents."""

import math
import random
import zlib
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, when

from hitloom.llm.language import (
    NgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from hitloom.llm.queries import document_languages
from tests.llm.corpus import SYLLABLES, documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows, records, values

TRAINING_ROWS = [
    (n, generate_text(n, 12, lang), lang) for lang in SYLLABLES for n in range(4)
]
TRAINING_ROWS += [(9, generate_text(9, 12), "aa")] * 2 + [
    (None, None, "bb"),
    (10, "unlabelled", None),
]


def count_ngrams(text: str | None, max_n: int) -> Counter:
    normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {(text or '').lower()} ")
    return Counter(
        normalized[i : i + n + 1]
        for n in range(max_n)
        for i in range(len(normalized) - n)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_clashing_columns(documents(spark, TRAINING_ROWS)), NgramHasher(2, 20)
    )


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(model):
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in TRAINING_ROWS[:-1]:
        counts[lang] += count_ngrams(text, 2)
    vocab = set().union(*counts.values())
    priors = Counter(row[2] for row in TRAINING_ROWS[:-1])

    def compute_joint_score(text: str, lang: str) -> float:
        total = counts[lang].total() + 0.1 * len(vocab)
        ngrams = (
            (ngram, n) for ngram, n in count_ngrams(text, 2).items() if ngram in vocab
        )
        log_likelihood = sum(
            n * math.log((counts[lang][ngram] + 0.1) / total) for ngram, n in ngrams
        )
        return priors[lang] * math.exp(log_likelihood / 2)

    texts = ["Ka, RZ!", "wi", "q", "to cz λο"]
    expected = np.array(
        [[compute_joint_score(text, lang) for text in texts] for lang in SYLLABLES]
    )
    assert np.allclose(
        model.posteriors(pa.array(texts)), expected / expected.sum(axis=0), atol=1e-5
    )


def test_counts_all_ngrams_of_long_text_across_chunks():
    text = generate_text("long", 60_000)
    chunks = list(NgramHasher().count(pa.array(["ab", text]), np.arange(2)))
    assert len(chunks) > 2
    ngram_count = sum(counts[rows == 1].sum() for rows, _, counts in chunks)
    assert ngram_count == count_ngrams(text, 4).total()


def test_handles_edge_case_rows(spark, model):
    mostly_greek = (
        generate_text("start", 500) + " " + generate_text("rest", 50_000, "cc")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 😀"),
        (4, mostly_greek),
        (None, "kalo mina"),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (5, "czość"), (5, "czość")]))
    actual = values(identify_languages(docs, model), "doc_id", "lang_pred", "score")
    assert [row[1] for row in actual] == ["aa", "und", "und", "und", "cc", "bb", "bb"]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )
    assert_same_rows(
        filter_by_language(docs, model), docs.where("doc_id IS NULL OR doc_id > 3")
    )
    assert values(filter_by_language(docs, model, wanted=["cc"]), "doc_id") == [4]


def test_ties_resolve_alphabetically_and_are_filtered_as_low_confidence(spark):
    docs = documents(spark, [(n, "same text", lang) for n, lang in enumerate("zyx")])
    tied_model = fit_language_model(docs)
    assert values(identify_languages(docs, tied_model), "lang_pred") == ["x"] * 3
    assert filter_by_language(docs, tied_model).count() == 0


def test_filter_drops_unknown_languages_and_keeps_clean_held_out_texts(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    rng = random.Random(0)
    fitted_model = fit_language_model(docs.where("doc_id % 2 = 0"))
    # The gibberish and foreign-language texts are synthetic.
    texts = [" ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(80))]
    texts += [generate_text("foreign", 80, lang) for lang in ("bb", "cc")]
    assert (
        filter_by_language(documents(spark, enumerate(texts)), fitted_model).count()
        == 0
    )
    assert filter_by_language(docs, fitted_model).count() == docs.count()


def test_empty_input_returns_empty_model_or_result(spark, model):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).count() == 0
    result = identify_languages(
        documents(spark, [(1, "kalo")]), fit_language_model(empty_df)
    )
    assert values(result, "lang_pred", "score") == [("und", 0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            documents(spark, [(n, "a", str(n)) for n in range(65)]),
            NgramHasher(bits=20),
        )


def test_accuracy_on_held_out_documents(spark, sample):
    labels = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "lang")
    rows = records(
        document_languages(spark, sample).join(labels, "doc_id").where("held_out")
    )
    assert 200 < len(rows) < 300
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) > 0.99


def test_holdout_split_uses_crc32_and_does_not_leak_labels(spark, tiny, tmp_path):
    predicted = records(document_languages(spark, tiny))
    held_out_ids = [
        n for n in values(predicted, "doc_id") if zlib.crc32(str(n).encode()) % 4 == 2
    ]
    assert (
        values([row for row in predicted if row["held_out"]], "doc_id") == held_out_ids
    )
    corrupted_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    docs.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(document_languages(spark, str(tmp_path)), predicted)
