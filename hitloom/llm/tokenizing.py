"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hitloom.llm.runtime import Batches
from hitloom.llm.texts import iter_text_slices

ID_TYPE = np.dtype("<u4")
"""The dtype of token ids in binary columns."""

_DEFAULT_FILE = "word_bpe_49k.json"
_SLICE_BYTES = 4 << 20
_WORD_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_STEM_PROBES = ("the", "Word", "USA", "e", "Unbelievably")
_WORD_SEPARATOR = "`"
_SPACING_PROBE = " It's 12 3,  e \u0301 New York.\n\n\t- -\x0b\x0c\r\nend "


def resolve_tokenizer_path(path: str | None) -> Path:
    """Return ``path``, defaulting to the word-level vocabulary in ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)


def count_ids(definition: str, texts: pa.Array) -> np.ndarray:
    """Count the tokens in each of ``texts`` using the given JSON tokenizer ``definition``."""
    return np.diff(_load_tokenizer(definition).encode(texts)[1])


class Encoder:
    """A serializable tokenizer for use in Spark tasks. Its file is read once and broadcast."""

    def __init__(self, spark: SparkSession, path: str | None, end_id: int) -> None:
        """Read the tokenizer file at ``path``, as resolved by :func:`resolve_tokenizer_path`."""
        definition = resolve_tokenizer_path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._end_id = end_id

    @property
    def largest_id(self) -> int:
        """The maximum token id, including the end-of-document id."""
        return max(_load_tokenizer(self._definition.value).largest_id, self._end_id)

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id``, the concatenated token ids and the offsets for each slice of documents.

        No special tokens are added, except the end-of-document id after each document.
        """
        tokenizer = _load_tokenizer(self._definition.value)
        for batch, texts in iter_text_slices(batches, _SLICE_BYTES):
            ids, offsets = tokenizer.encode(texts)
            terminated_ids = np.insert(
                ids.astype(ID_TYPE, copy=False), offsets[1:], self._end_id
            )
            yield batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))


class _CachingTokenizer:
    """A tokenizer wrapper that caches token ids per word.

    If a tokenizer discards whitespace and never merges across it, a text's ids are the concatenated
    ids of its words. Each distinct word is then encoded only once, which is several times faster.
    If it is also case-insensitive and splits off punctuation, "Word," reuses the entry for "word".
    Probe strings detect these properties; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._divider = self._encode_text(_WORD_SEPARATOR)
        word_ids = [
            token
            for word in _SPACING_PROBE.split()
            for token in self._encode_text(word)
        ]
        self._by_word = word_ids == self._encode_text(_SPACING_PROBE)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = [
            word + suffix
            for word in (*_STEM_PROBES, *added_tokens)
            for suffix in ("", *_TRAILING_PUNCTUATION)
        ]
        normalized = _normalize_words(pa.array(probes, pa.large_string())).to_pylist()
        self._by_stem = self._encode_text(" ".join(probes)) == self._encode_text(
            " ".join(normalized)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the text offsets."""
        if not self._by_word:
            ids = pa.array(map(self._encode_text, texts.to_pylist()), self._ids.type)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        if self._by_stem:
            return _encode_by_word(texts, self._look_up_stems)
        return _encode_by_word(texts, self._look_up)

    def _look_up_stems(self, distinct_words: pa.Array) -> pa.Array:
        ids, offsets = _encode_by_word(_normalize_words(distinct_words), self._look_up)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[hits]] = hits
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        starts = range(0, len(misses), _WORDS_PER_CALL)
        encoded = [
            self._encode_words(misses[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        self._words, self._ids = (
            pa.concat_arrays([self._words, misses]),
            pa.concat_arrays([self._ids, *encoded]),
        )
        return self._ids.take(cache_indices)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as one delimited text, or individually if the separator is ambiguous."""
        texts = words.to_numpy(zero_copy_only=False)
        ids = np.array(
            self._encode_text(f" {_WORD_SEPARATOR} ".join([*texts, ""])), np.uint32
        )
        ends = np.flatnonzero(np.isin(ids, self._divider))
        if len(self._divider) != 1 or len(ends) != len(texts):
            return pa.array(map(self._encode_text, texts), self._ids.type)
        offsets = np.append(0, ends - np.arange(len(ends)))
        return pa.LargeListArray.from_arrays(offsets, np.delete(ids, ends))


def _encode_by_word(
    texts: pa.Array, lookup_ids: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and offsets of ``texts``, looking up each distinct word once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    ids = lookup_ids(words.dictionary).take(words.indices)
    return ids.values.to_numpy(), ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII-letter words and split off trailing punctuation; leave others unchanged."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    suffixes = pc.ascii_ltrim(words, ascii_letters)
    normalized = pc.binary_join_element_wise(
        pc.ascii_lower(stems), suffixes, pa.scalar(" ", words.type)
    )
    return pc.if_else(pc.ascii_is_alpha(stems), normalized, words)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _CachingTokenizer:
    # A Spark task has one core, but by default the library starts a thread per core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingTokenizer(definition)
