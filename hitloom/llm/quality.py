"""Document quality scoring with a conditional random field (CRF) over the lines of a text.

Each line has surface features (character classes, word lengths and repetition) and word log odds
of good versus bad documents. The CRF labels every line as good or bad from its own and its
neighbours' features, and a document's score is the expected fraction of its characters that are
in good lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from hitloom.llm.crf import LinearChainCRF, fit_crf
from hitloom.llm.documents import select_id_and_text
from hitloom.llm.runtime import (
    Batches,
    ColumnDict,
    sum_batch_counts,
    map_batches,
    working_tables,
)
from hitloom.llm.texts import (
    GOLDEN_RATIO_64,
    to_binary_array,
    categories,
    to_code_points,
    hash_words,
    mix64,
    lengths_to_offsets,
    offsets_to_range_ids,
    iter_text_slices,
)
from hitloom.plans.joins import semi_join

_SLICE_BYTES = 1 << 19
_WORD_HASH_BITS = 18
# Additive smoothing: treat each word as also seen in this many documents of average quality.
_SMOOTHING_DOCUMENTS = 20
_LINES_PER_RUN = 16
_RUNS_PER_CHAIN = 2
_SHORT_WORD_BYTES = 3
_MIN_RELIABLE_WORDS = 20
_KINDS = _LOWER, _UPPER, _DIGIT, _BLANK, _STOP, _PAUSE, _SYMBOL = range(7)
# Sentence-ending punctuation, and the other punctuation common in prose.
_STOPS = ".!?…。！？؟।"
_PAUSES = ",;:'\"()-–—‘’“”„«»¿¡、，"


class _LineFeatures(NamedTuple):
    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Log odds of hashed words, and a linear-chain CRF over standardised features."""

    word_odds: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    chain: LinearChainCRF


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 8000,
    penalty: float = 10.0,
    steps: int = 80,
) -> QualityModel | None:
    """Fit a model to a bounded sample of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Lines inherit their document's label. At most ``sample_size`` documents are sampled by id hash
    and split into runs of up to 16 lines, and at most ``sample_size`` of those runs are used for
    training. Runs are concatenated in pairs so that the CRF also sees transitions between good and
    bad lines. Each of two folds is featurised with word log odds from the other fold; otherwise
    target leakage would make the CRF overweight them.

    Duplicate rows count once. Null ids, labels other than 0 or 1, and documents with conflicting
    labels are ignored. Returns None if no labelled document remains.
    """
    quality = col("quality").cast("int")
    valid_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(quality).alias("label"), F.max(quality).alias("highest"))
        .where("label = highest")
    )
    texts = select_id_and_text(docs)
    shuffled_labels = semi_join(valid_labels, texts, ["doc_id"]).orderBy(
        xxhash64("doc_id")
    )
    sample = texts.join(broadcast(shuffled_labels.limit(sample_size)), "doc_id").select(
        "text", "label", xxhash64("doc_id", "text").alias("draw")
    )
    with working_tables(docs.sparkSession) as materialize:
        sample = materialize(sample.distinct())
        log_odds = _fit_word_log_odds(sample)
        runs = (
            _build_labelled_runs(sample, log_odds)
            .orderBy("draw")
            .limit(sample_size)
            .toArrow()
        )
    if not len(runs):
        return None

    run_offsets = lengths_to_offsets(runs["lines"].to_numpy())
    feature_bytes = b"".join(runs["features"].to_pylist())
    features = np.frombuffer(feature_bytes, np.float32).reshape(run_offsets[-1], -1)
    means = features.mean(axis=0, dtype=np.float64)
    scales = np.maximum(features.std(axis=0, dtype=np.float64), 0.05)
    line_labels = runs["label"].to_numpy()[offsets_to_range_ids(run_offsets)]
    chain_offsets = np.append(run_offsets[:-1:_RUNS_PER_CHAIN], run_offsets[-1])
    crf = fit_crf(
        _standardise(features, means, scales),
        line_labels,
        chain_offsets,
        penalty,
        steps,
    )
    return QualityModel(log_odds.mean(axis=0), means, scales, crf)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, and per-line ``line_scores`` and ``good_lines``.

    A line's score is its forward-backward marginal probability of being good; 0.5 or more labels it
    good. The document's score is the mean line score, weighted by trimmed line length.

    Null, empty or blank texts score 0. Without a model every line scores 0.5. Duplicate rows and
    null ids are scored like any other row, and only the ``text`` column affects the scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Batches) -> Iterator[ColumnDict]:
        model = broadcast_model.value
        log_odds = model.word_odds if model else np.zeros(1 << _WORD_HASH_BITS)
        for batch, texts in iter_text_slices(batches, _SLICE_BYTES):
            features, lengths, offsets = _extract_line_features(texts, log_odds)
            line_scores = np.full(len(lengths), 0.5)
            if model:
                standardised = _standardise(features, model.means, model.scales)
                line_scores = model.chain.marginals(standardised, offsets)
            weighted, total = np.add.reduceat(
                [line_scores * lengths, lengths], offsets[:-1], axis=1
            )
            yield {
                "doc_id": batch["doc_id"],
                "score": np.minimum(weighted / np.maximum(total, 1), 1),
                "line_scores": pa.ListArray.from_arrays(offsets, line_scores),
                "good_lines": pa.ListArray.from_arrays(offsets, line_scores >= 0.5),
            }

    schema = "doc_id long, score double, line_scores array<double>, good_lines array<boolean>"
    return map_batches(select_id_and_text(docs), score_partition, schema)


def _standardise(
    features: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    return np.column_stack([(features - means) / scales, np.ones(len(features))])


def _fit_word_log_odds(sample: DataFrame) -> np.ndarray:
    """Estimate each hashed word's smoothed log odds of good versus bad documents, per fold."""
    shape = (2, 2, (1 << _WORD_HASH_BITS) + 1)

    def count_documents(batch: pa.RecordBatch) -> np.ndarray:
        doc_counts = np.zeros(shape, np.int64)
        for rows, texts in iter_text_slices([batch], _SLICE_BYTES):
            words = hash_words(texts)
            folds = _assign_folds(rows)
            labels = rows["label"].to_numpy()
            buckets = (words.hashes >> (64 - _WORD_HASH_BITS)).astype(np.int64)
            doc_indices, buckets = np.divmod(
                np.unique(words.owners * shape[2] + buckets), shape[2]
            )
            np.add.at(doc_counts, (folds[doc_indices], labels[doc_indices], buckets), 1)
            np.add.at(doc_counts, (folds, labels, -1), 1)
        return doc_counts.ravel()

    counts = sum_batch_counts(sample, count_documents, prod(shape)).reshape(shape)
    doc_frequencies = counts[:, :, :-1]
    class_counts = counts[:, :, -1:]
    class_priors = (class_counts + 1) / (class_counts + 1).sum(axis=1, keepdims=True)
    log_counts = np.log(doc_frequencies / class_priors + _SMOOTHING_DOCUMENTS)
    return (log_counts[:, 1] - log_counts[:, 0]).astype(np.float32)


def _assign_folds(batch: pa.RecordBatch) -> np.ndarray:
    return batch["draw"].to_numpy() & 1


def _build_labelled_runs(sample: DataFrame, log_odds: np.ndarray) -> DataFrame:
    def split_into_runs(rows: pa.RecordBatch, lines: _LineFeatures) -> ColumnDict:
        doc_indices = offsets_to_range_ids(lines.offsets)
        line_numbers = np.arange(len(doc_indices)) - lines.offsets[doc_indices]
        run_starts = np.flatnonzero(line_numbers % _LINES_PER_RUN == 0)
        run_offsets = np.append(run_starts, len(doc_indices))
        run_docs = doc_indices[run_starts]
        sample_keys = rows["draw"].to_numpy()[run_docs] ^ line_numbers[run_starts]
        return {
            "draw": mix64(sample_keys.view(np.uint64)).view(np.int64),
            "label": rows["label"].take(run_docs),
            "lines": np.diff(run_offsets),
            "features": to_binary_array(
                lines.features, run_offsets * lines.features.shape[1]
            ),
        }

    def featurise_partition(batches: Batches) -> Iterator[ColumnDict]:
        for batch in batches:
            for fold in (0, 1):
                for rows, texts in iter_text_slices(
                    [batch.filter(_assign_folds(batch) == fold)], _SLICE_BYTES
                ):
                    yield split_into_runs(
                        rows, _extract_line_features(texts, log_odds[1 - fold])
                    )

    return map_batches(
        sample, featurise_partition, "draw long, label int, lines int, features binary"
    )


def _extract_line_features(texts: pa.Array, word_log_odds: np.ndarray) -> _LineFeatures:
    """Return the features and lengths of all lines in ``texts``, and each text's line offset."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(line_lists.values)
    offsets = line_lists.offsets.to_numpy()
    lengths, char_features = _extract_character_features(lines)
    word_counts, word_features = _extract_word_features(
        lines, offsets_to_range_ids(offsets), word_log_odds
    )
    base_features = np.column_stack([*char_features, *word_features])
    # Ratios over a few words are noisy, so also include each feature weighted by word count.
    confidence = np.minimum(word_counts / _MIN_RELIABLE_WORDS, 1)
    log_length = np.log1p(np.minimum(lengths, 2000))
    columns = [
        base_features,
        base_features * confidence[:, None],
        confidence,
        log_length,
        word_counts == 0,
    ]
    return _LineFeatures(np.column_stack(columns).astype(np.float32), lengths, offsets)


def _extract_character_features(lines: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return line lengths, and features for character class ratios and first and last character."""
    code_points, offsets = to_code_points(lines)
    char_classes = _build_character_class_table().take(code_points)
    lengths = np.diff(offsets)
    num_classes = len(_KINDS)
    class_counts = np.bincount(
        offsets_to_range_ids(offsets) * num_classes + char_classes,
        minlength=len(lines) * num_classes,
    )
    class_ratios = class_counts.reshape(-1, num_classes).T / np.maximum(lengths, 1)
    padded = np.append(char_classes, np.uint8(_BLANK))
    is_capitalised = (padded[offsets[:-1]] == _UPPER) & (lengths > 0)
    ends_sentence = (padded[offsets[1:] - 1] == _STOP) & (lengths > 0)
    return lengths, [*np.sqrt(class_ratios), is_capitalised, ends_sentence]


def _extract_word_features(
    lines: pa.Array, doc_indices: np.ndarray, word_log_odds: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return words per line, and features for log odds, length and line and document repetition."""
    words = hash_words(lines)
    line_indices = words.owners
    counts = np.diff(words.firsts)
    word_lengths = words.ends - words.starts

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, values, len(counts)) / np.maximum(counts, 1)

    previous_hashes = np.roll(words.hashes, 1)
    previous_hashes[words.firsts[:-1][counts > 0]] = 0
    bigram_hashes = words.hashes + previous_hashes * GOLDEN_RATIO_64
    log_odds = word_log_odds[words.hashes >> (64 - _WORD_HASH_BITS)]
    min_log_odds, max_log_odds = np.zeros((2, len(counts)), log_odds.dtype)
    np.minimum.at(min_log_odds, line_indices, log_odds)
    np.maximum.at(max_log_odds, line_indices, log_odds)
    return counts, [
        *(mean_per_line(log_odds), min_log_odds, max_log_odds),
        np.log1p(mean_per_line(np.minimum(word_lengths, 40))),
        mean_per_line(word_lengths <= _SHORT_WORD_BYTES),
        mean_per_line(words.hashes == previous_hashes),
        _repetition_ratio(words.hashes, line_indices, line_indices, counts),
        _repetition_ratio(bigram_hashes, line_indices, line_indices, counts),
        _repetition_ratio(
            bigram_hashes, doc_indices[line_indices], line_indices, counts
        ),
    ]


def _repetition_ratio(
    hashes: np.ndarray,
    scope_ids: np.ndarray,
    line_indices: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return the fraction of each line's ``hashes`` that already occurred in the same scope."""
    line_bits = len(counts).bit_length()
    scoped_hashes = (
        hashes + scope_ids.astype(np.uint64) * GOLDEN_RATIO_64
    ) << line_bits
    keys = np.sort(scoped_hashes | line_indices.astype(np.uint64))
    duplicate_lines = (
        keys[1:][(keys[1:] ^ keys[:-1]) >> line_bits == 0] & (1 << line_bits) - 1
    )
    return np.bincount(
        duplicate_lines.astype(np.int64), minlength=len(counts)
    ) / np.maximum(counts, 1)


@cache
def _build_character_class_table() -> np.ndarray:
    major_categories = categories().astype("S1")
    char_classes = np.full(len(major_categories), _SYMBOL, np.uint8)
    char_classes[np.isin(major_categories, [b"L", b"M"])] = _LOWER
    char_classes[categories() == b"Lu"] = _UPPER
    char_classes[major_categories == b"N"] = _DIGIT
    char_classes[major_categories == b"Z"] = char_classes[ord("\t")] = _BLANK
    char_classes[[ord(char) for char in _STOPS]] = _STOP
    char_classes[[ord(char) for char in _PAUSES]] = _PAUSE
    return char_classes
