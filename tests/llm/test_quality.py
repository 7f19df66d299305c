"""Tests for quality scoring: CRF inference against brute force, and held-out accuracy."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hitloom.llm.crf import fit_crf, forward_backward
from hitloom.llm.quality import fit_quality_model, score_quality
from hitloom.llm.queries import document_quality
from tests.llm.corpus import documents, generate_text, with_clashing_columns, words
from tests.support import assert_same_rows, frame, records, values


def good_line(seed: object, count: int = 25) -> str:
    return f"{generate_text(seed, count).capitalize()}."


def bad_line(seed: object, count: int = 25) -> str:
    """Generate a synthetic low-quality line."""
    return " ".join(f"{word.upper()}$$$" for word in words(seed, count))


def labels(spark, rows):
    return frame(
        spark,
        "doc_id long, quality int",
        ({"doc_id": n, "quality": q} for n, q in rows),
    )


@pytest.fixture(scope="module")
def model(spark):
    generators = (bad_line, good_line)
    rows = [
        (n, "\n".join(generators[n % 2]((n, k)) for k in range(1 + n % 5)))
        for n in range(200)
    ]
    label_rows = [
        *((n, n % 2) for n in range(200)),
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return fit_quality_model(
        with_clashing_columns(documents(spark, rows)), labels(spark, label_rows), 150
    )


def test_marginals_and_partition_function_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 8, 10, 15])
    transitions = rng.normal(size=(2, 2))
    potentials = rng.normal(size=15) * 3
    pair_marginals, log_partition = forward_backward(potentials, transitions, offsets)
    for start, end in pairwise(offsets):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(paths @ potentials[start:end] + transition_scores)
        assert np.allclose(
            pair_marginals[:, 1, start:end].sum(axis=0), weights @ paths / weights.sum()
        )
        log_partition -= np.log(weights.sum())
    assert log_partition == pytest.approx(0, abs=1e-9)


def test_crf_learns_labels_from_next_item_features():
    features = np.random.default_rng(0).normal(size=(600, 1))
    offsets = np.arange(0, 601, 60)
    targets = (np.roll(features[:, 0], -1) > 0).astype(int)
    crf = fit_crf(features, targets, offsets, penalty=0.1, steps=50)
    assert np.mean((crf.marginals(features, offsets) > 0.5) == targets) > 0.95


def test_lines_are_labelled_individually_and_weighted_by_length(spark, model):
    lines = [good_line(1), good_line(2, 60), bad_line(3), bad_line(4), good_line(5)]
    (row,) = records(score_quality(documents(spark, [(1, "\n".join(lines))]), model))
    assert row["good_lines"] == [True, True, False, False, True]
    lengths = list(map(len, lines))
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=lengths)
    )


def test_learns_discriminative_words_when_shape_features_match(spark):
    rows = [
        (n, f"{generate_text(n, 20)} {'kayuto' if n % 4 == 0 else 'wamire'}.")
        for n in range(400)
    ]
    docs_df = documents(spark, rows)
    label_rows = [(n, int(n % 4 > 0)) for n in range(400)]
    fitted_model = fit_quality_model(docs_df, labels(spark, label_rows[:300]))
    scored_df = score_quality(docs_df.where("doc_id >= 300"), fitted_model)
    assert [
        (n, round(score)) for n, score in values(scored_df, "doc_id", "score")
    ] == label_rows[300:]


def test_scores_edge_case_rows(spark, model):
    mostly_bad_text = "\n".join(
        [*map(good_line, range(100)), *map(bad_line, range(5000))]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, mostly_bad_text),
        (None, good_line("a") + "\n\n"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, *[(5, good_line("b"))] * 2])
    )
    null_id_score, *blank_scores, mostly_bad_score, original_score, duplicate_score = (
        score for _, score in values(score_quality(docs_df, model), "doc_id", "score")
    )
    assert blank_scores == [0, 0, 0] and mostly_bad_score < 0.1
    assert 0.9 < null_id_score <= 1 and 0.9 < original_score == pytest.approx(
        duplicate_score
    )


def test_handles_empty_tables_and_single_class_labels(spark, model):
    docs_df = documents(spark, [(1, good_line(1)), (2, None)])
    assert score_quality(documents(spark, []), model).count() == 0
    assert fit_quality_model(docs_df, labels(spark, [])) is None
    assert values(score_quality(docs_df, None), "score") == [0, 0.5]
    positive_only_model = fit_quality_model(docs_df, labels(spark, [(1, 1), (2, 1)]))
    assert values(score_quality(docs_df, positive_only_model), "score")[1] > 0.5


def test_held_out_recall_is_high_for_both_classes(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    rows = records(
        document_quality(spark, sample).join(labels_df, "doc_id").where("held_out")
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["quality"] == label]
            )
            > 0.9
        )


def test_held_out_fold_uses_crc32_and_does_not_leak_labels(spark, tiny, tmp_path):
    scores = records(document_quality(spark, tiny))
    held_out_ids = [
        n for n in values(scores, "doc_id") if zlib.crc32(str(n).encode()) % 3 == 1
    ]
    assert values([row for row in scores if row["held_out"]], "doc_id") == held_out_ids
    flipped = when(col("doc_id").isin(held_out_ids), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = spark.read.parquet(f"{tiny}/labels.parquet")
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{tiny}/documents.parquet")
    assert_same_rows(document_quality(spark, str(tmp_path)), scores)
