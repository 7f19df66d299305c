"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and each run of characters other than letters and marks collapses to one space.
Neither training nor prediction shuffles text: training tasks emit partial counts per language and
bucket, and prediction tasks receive a broadcast matrix of log probabilities.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hitloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_id_and_text,
    to_keyed_text,
    to_valid_utf8,
    join_annotations,
)
from hitloom.llm.runtime import Batches, ColumnDict, map_batches, stored
from hitloom.llm.texts import (
    categories,
    to_code_points,
    offsets_to_range_ids,
    iter_text_slices,
)

UNDETERMINED = "und"

_SLICE_SIZE = 1 << 17
_MAX_MODEL_CELLS = 1 << 26
# Constant from Knuth's multiplicative hash.
_HASH_MULTIPLIER = np.uint32(2654435761)
_SPACE = ord(" ")
# A language's least frequent n-grams, up to this cumulative probability mass, count as rare.
_RARE_MASS = 0.01


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of up to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 18

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= 20:
            raise ValueError(
                "An n-gram needs a character, and a bucket has 1 to 20 bits."
            )

    def count(
        self, texts: pa.Array, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sorted sparse (row, bucket, count) arrays; ``rows`` maps each text to its row.

        Long texts are processed in several slices, whose partial counts sum to the total.
        """
        code_points, text_ids = _normalise_chars(texts)
        row_prefixes = rows.astype(np.uint32) << self.bits
        for offset in range(0, len(code_points), _SLICE_SIZE):
            window = slice(offset, offset + _SLICE_SIZE + self.longest - 1)
            keys = np.sort(
                np.concatenate(
                    list(
                        self._keys(code_points[window], text_ids[window], row_prefixes)
                    )
                )
            )
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            unique_keys = keys[starts]
            counts = np.diff(starts, append=len(keys))
            yield unique_keys >> self.bits, unique_keys & (1 << self.bits) - 1, counts

    def _keys(
        self, code_points: np.ndarray, text_ids: np.ndarray, row_prefixes: np.ndarray
    ) -> Iterator:
        hashes = np.ones(min(len(code_points), _SLICE_SIZE), np.uint32)
        row_prefixes = row_prefixes.take(text_ids)
        for offset in range(min(self.longest, len(code_points))):
            count = min(len(hashes), len(code_points) - offset)
            last_chars = slice(offset, offset + count)
            hashes = (
                hashes[:count] ^ hashes[:count] >> 15 ^ code_points[last_chars]
            ) * _HASH_MULTIPLIER
            keys = row_prefixes[:count] | hashes >> (32 - self.bits)
            yield keys[text_ids[:count] == text_ids[last_chars]] if offset else keys


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with log priors per language and log likelihoods per language and bucket.

    For each language, buckets with a log likelihood under ``rare_below`` count as rare, and
    ``novelty`` is the expected fraction of unseen n-grams in new text (the Good-Turing estimate).
    """

    ngrams: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    rare_below: np.ndarray
    novelty: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language (rows) for each text (columns)."""
        return self._normalised(self._sums(texts, self.log_likelihoods))

    def posteriors_and_misfits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the posteriors and the misfit scores, both indexed by language and text.

        The misfit score is the fraction of rare or unseen n-grams in excess of ``novelty``.
        """
        sums = self._sums(texts, [*self.log_likelihoods, *self._rare_and_all])
        log_likelihoods, rare_counts = np.split(sums[:-1], 2)
        unseen_rate = self.novelty[:, None]
        return self._normalised(log_likelihoods), (
            rare_counts / sums[-1] - unseen_rate
        ) / (1 - unseen_rate)

    @cached_property
    def _rare_and_all(self) -> list[np.ndarray]:
        is_rare = (self.log_likelihoods < self.rare_below[:, None]) | (
            self.log_likelihoods == 0
        )
        return [*is_rare, np.ones(is_rare.shape[1], bool)]

    def _sums(self, texts: pa.Array, weight_tables: Sequence[np.ndarray]) -> np.ndarray:
        """Sum each table's per-bucket weights over the n-grams of each text."""
        totals = np.zeros((len(weight_tables), len(texts)))
        for rows, buckets, counts in self.ngrams.count(texts, np.arange(len(texts))):
            starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            buckets = buckets.astype(np.intp)
            counts = counts.astype(np.float64)
            for sums, weights in zip(totals, weight_tables, strict=True):
                sums[rows[starts]] += np.add.reduceat(weights[buckets] * counts, starts)
        return totals

    def _normalised(self, log_likelihoods: np.ndarray) -> np.ndarray:
        # Each character is counted once per n-gram length, so rescale to avoid overconfidence.
        log_joint = log_likelihoods / self.ngrams.longest + self.log_priors[:, None]
        odds = np.exp(log_joint - log_joint.max(axis=0))
        return odds / odds.sum(axis=0)


def fit_language_model(
    docs: DataFrame, ngrams: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the n-gram counts of the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. The model is limited to 2^26 cells (256 MB), or 256 languages at the
    default size; exceeding this raises an error. With no labelled rows, the model has no languages.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), to_valid_utf8().alias("text")
    )
    labelled = labelled.where("lang IS NOT NULL")
    num_buckets = 1 << ngrams.bits
    max_languages = _MAX_MODEL_CELLS // num_buckets
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {ngrams.bits} bits."
        )
    languages = tuple(doc_counts)

    def count_task(batches: Batches) -> Iterator[ColumnDict]:
        totals = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch, texts in iter_text_slices(batches, _SLICE_SIZE):
            labels = batch["lang"].dictionary_encode()
            for rows, buckets, counts in ngrams.count(texts, labels.indices.to_numpy()):
                for row, lang in enumerate(labels.dictionary.to_pylist()):
                    lang_slice = slice(*np.searchsorted(rows, [row, row + 1]))
                    totals[lang][buckets[lang_slice]] += counts[lang_slice]
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield {
                "cell": languages.index(lang) * num_buckets + seen,
                "count": counts[seen],
            }

    cell_counts = (
        map_batches(labelled, count_task, "cell int, count long")
        .groupBy("cell")
        .sum("count")
    )
    cells, totals = (column.to_numpy() for column in cell_counts.toArrow().columns)
    counts = np.zeros((len(languages), num_buckets), np.float32)
    counts.reshape(-1)[cells] = totals
    cutoff_buckets = np.array([_find_rare_cutoff(row) for row in counts], np.intp)
    unseen_rate = (counts == 1).sum(axis=1) / (counts.sum(axis=1, dtype=np.float64) + 1)
    # Skip buckets unseen in every language; smoothing them would favour the rarest language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + np.float32(smoothing)
    counts[:, seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    rare_thresholds = counts[np.arange(len(languages)), cutoff_buckets]
    return LanguageModel(
        ngrams, languages, np.log(priors), counts, rare_thresholds, unseen_rate
    )


def _find_rare_cutoff(counts: np.ndarray) -> int:
    """Return the least frequent bucket that does not count as rare."""
    order = np.argsort(counts)
    cumulative_counts = np.cumsum(counts[order], dtype=np.float64)
    return order[np.argmax(cumulative_counts > _RARE_MASS * cumulative_counts[-1])]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and posterior ``score``.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first. Duplicate rows and null IDs
    are scored normally, and only ``text`` affects the prediction.
    """
    return _predict(select_id_and_text(docs), "doc_id long", model)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
    max_misfit: float = 0.45,
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in a ``wanted`` language with at least ``min_score``.

    By default, all of the model's languages are accepted. Undetermined texts are always dropped. The
    score is only relative to the trained languages, so a text is also dropped if more than
    ``max_misfit`` of its n-grams are rare or unseen in its predicted language.
    """
    allowed_languages = [
        lang for lang in model.languages if wanted is None or lang in wanted
    ]
    language = col("lang_pred")
    is_accepted = (
        language.isin(allowed_languages)
        & (language != UNDETERMINED)
        & (col("score") >= min_score)
    )
    predictions = _predict(to_keyed_text(docs), DOC_KEY_SCHEMA, model, max_misfit)
    rejected_keys = predictions.where(~is_accepted).select(*DOC_KEY).distinct()
    return join_annotations(docs, stored(rejected_keys), "left_anti").select("row.*")


def _predict(
    df: DataFrame,
    passthrough_schema: str,
    model: LanguageModel,
    max_misfit: float | None = None,
) -> DataFrame:
    """Score the ``text`` column; ``passthrough_schema`` describes the remaining columns.

    If ``max_misfit`` is set, texts that exceed it for their predicted language are undetermined.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    passthrough_columns = [name for name in df.columns if name != "text"]

    def predict_task(batches: Batches) -> Iterator[ColumnDict]:
        languages = pa.array(broadcast_model.value.languages, pa.string())
        for batch, texts in iter_text_slices(batches, _SLICE_SIZE):
            lang_pred = [UNDETERMINED] * len(texts)
            score = np.zeros(len(texts))
            if len(languages):
                is_known = pc.match_substring_regex(texts, r"\pL")
                if max_misfit is None:
                    posteriors = broadcast_model.value.posteriors(texts)
                else:
                    posteriors, misfits = broadcast_model.value.posteriors_and_misfits(
                        texts
                    )
                    misfit = misfits[posteriors.argmax(axis=0), np.arange(len(texts))]
                    is_known = pc.and_(is_known, pa.array(misfit <= max_misfit))
                lang_pred = pc.if_else(
                    is_known, languages.take(posteriors.argmax(axis=0)), UNDETERMINED
                )
                score = pc.if_else(is_known, posteriors.max(axis=0), 0.0)
            yield {name: batch[name] for name in passthrough_columns} | {
                "lang_pred": lang_pred,
                "score": score,
            }

    return map_batches(
        df, predict_task, f"{passthrough_schema}, lang_pred string, score double"
    )


def _normalise_chars(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points of the space-padded ``texts`` and each one's text index."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(space, texts, space, empty)
    )
    code_points = _build_case_fold_table().take(code_points)
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], offsets_to_range_ids(offsets)[keep_mask]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and marks and maps everything else to a space."""
    table = np.full(len(categories()), _SPACE, np.uint32)
    letters = np.flatnonzero(np.isin(categories().astype("S1"), [b"L", b"M"]))
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table
