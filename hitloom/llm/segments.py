"""Encode a corpus as one ordered sequence of word hashes, split into segments of bounded size.

A *position* identifies a word in the whole corpus, and earlier documents have smaller positions.
Texts are separated by zero padding; no word hashes to zero. Very long texts are split into
overlapping *parts*, so memory use in later steps does not grow with text length.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from hitloom.llm.documents import DOC_KEY
from hitloom.llm.runtime import Batches, ColumnDict, map_batches
from hitloom.llm.texts import (
    GOLDEN_RATIO_64,
    Words,
    hash_words,
    lengths_to_offsets,
    iter_text_slices,
)

SEGMENT_BITS = 18
"""A position is a segment id followed by this many bits of offset."""

_WORDS_PER_PART = 1 << 16
_SLICE_BYTES = 1 << 19
# A segment id is its partition id followed by a counter of this many bits.
_COUNT_BITS = 20
# Per part: offset in the segment, word count, word offset in the text, document key and origin.
_PART_FIELDS = ("first", "size", "skipped", *DOC_KEY, "origin")


class Segment(NamedTuple):
    """One segment's word hashes, per-word flags, and ``parts`` metadata as one array per field.

    ``covered`` flags words already in a passage, and ``frequent`` flags words that start a frequent
    seed. The ``origin`` of a part is the position at which its document starts.
    """

    number: int
    words: np.ndarray
    parts: dict[str, np.ndarray]
    covered: np.ndarray
    frequent: np.ndarray

    def run_hashes(self, length: int) -> np.ndarray:
        """Return the rolling hash of the ``length`` words starting at each offset."""
        # Polynomial prefix sums modulo 2^64 give the hash of any range with one subtraction.
        count = len(self.words)
        prefix_sums = np.zeros(count + 1, np.uint64)
        np.cumsum(self.words * _POWERS[:count], out=prefix_sums[1:])
        return (prefix_sums[length:] - prefix_sums[:-length]) * _UNWINDING[
            : count + 1 - length
        ]

    def in_one_text(self, length: int) -> np.ndarray:
        """Return whether the ``length`` words starting at each offset belong to a single text."""
        return ~any_in_window(self.words == 0, length)

    def part_at(self, offsets: np.ndarray | int) -> np.ndarray:
        """Return the index of the part containing each offset, or of the next part for padding."""
        return np.searchsorted(
            self.parts["first"] + self.parts["size"], offsets, "right"
        )


def any_in_window(flags: np.ndarray, length: int) -> np.ndarray:
    """Return whether any flag is set in each sliding window of size ``length``."""
    width = 1
    while step := min(width, length - width):
        flags = flags[:-step] | flags[step:]
        width = width + step
    return flags


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, split on whitespace and hash the words."""
    return hash_words(pc.ascii_lower(texts))


def build_segments(texts: DataFrame, min_words: int, padding: int) -> DataFrame:
    """Pack the distinct ``texts`` of at least ``min_words`` words into segments, zero-padded."""
    overlap = 2 * min_words
    if 2 * max(overlap, padding) > _WORDS_PER_PART:
        raise ValueError(
            f"Passages and gaps must be far shorter than {_WORDS_PER_PART} words."
        )

    def iter_parts(batches: Batches) -> Iterator[tuple]:
        previous_key = None
        for batch, text_slice in iter_text_slices(batches, _SLICE_BYTES):
            words = split_lowercase_words(text_slice)
            hashes = np.maximum((words.hashes >> 32).astype(np.uint32), 2)
            keys = zip(
                *(batch[name].to_pylist() for name in ("partition", *DOC_KEY)),
                strict=True,
            )
            for key, doc_hashes in zip(
                keys, np.split(hashes, words.firsts[1:-1]), strict=True
            ):
                if key != previous_key and len(doc_hashes) >= min_words:
                    for word_offset in range(
                        0, max(len(doc_hashes) - overlap, 1), _WORDS_PER_PART - overlap
                    ):
                        yield *key, word_offset, doc_hashes[
                            word_offset : word_offset + _WORDS_PER_PART
                        ]
                previous_key = key

    def to_row(
        segment_id: int, words: np.ndarray, part_metadata: list[tuple]
    ) -> ColumnDict:
        values = (
            segment_id,
            len(words),
            words.tobytes(),
            np.array(part_metadata, np.int64).tobytes(),
        )
        return dict(
            zip(("segment", "places", "words", "parts"), zip(values), strict=True)
        )

    def pack_partition(batches: Batches) -> Iterator[ColumnDict]:
        for partition_id, parts in groupby(iter_parts(batches), lambda part: part[0]):
            segment_id = partition_id << _COUNT_BITS
            end = padding
            part_metadata = []
            words = np.zeros(1 << SEGMENT_BITS, np.uint32)
            for _, doc, variant, word_offset, part in parts:
                if end + len(part) + padding > len(words):
                    yield to_row(segment_id, words[:end], part_metadata)
                    segment_id = segment_id + 1
                    end = padding
                    part_metadata = []
                    words = np.zeros_like(words)
                if not word_offset:
                    origin = segment_id << SEGMENT_BITS | end
                part_metadata.append(
                    (end, len(part), word_offset, doc, variant, origin)
                )
                words[end : end + len(part)] = part
                end += len(part) + padding
            yield to_row(segment_id, words[:end], part_metadata)

    ordered = texts.orderBy(*DOC_KEY).withColumn("partition", spark_partition_id())
    return map_batches(
        ordered, pack_partition, "segment long, places long, words binary, parts binary"
    )


def iter_segments(batches: Batches) -> Iterator[tuple[Segment, dict[str, pa.Scalar]]]:
    """Decode each row of :func:`build_segments`, yielding the segment and the raw row.

    Rows may also have lists of passage ``starts`` and ``ends``, and ``frequent`` offsets.
    """
    for batch in batches:
        for values in zip(*batch.columns, strict=True):
            row = dict(zip(batch.schema.names, values, strict=True))
            words = unpack_array(row["words"], np.uint32)
            parts = (
                unpack_array(row["parts"], np.int64).reshape(-1, len(_PART_FIELDS)).T
            )
            covered, frequent = np.zeros((2, len(words)), bool)
            if "starts" in row and row["starts"].is_valid:
                starts, ends = (
                    np.bincount(row[column].values.to_numpy(), minlength=len(words))
                    for column in ("starts", "ends")
                )
                covered = lengths_to_offsets(starts - ends)[1:] > 0
            if "frequent" in row and row["frequent"].is_valid:
                frequent[unpack_array(row["frequent"], np.int32)] = True
            parts_by_field = dict(zip(_PART_FIELDS, parts, strict=True))
            yield Segment(
                row["segment"].as_py(), words, parts_by_field, covered, frequent
            ), row


def unpack_array(scalar: pa.Scalar, dtype: type) -> np.ndarray:
    """Decode a binary Arrow scalar as a NumPy array of ``dtype``."""
    return np.frombuffer(scalar.as_py(), dtype)


def _hash_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(1 << SEGMENT_BITS, base, np.uint64))


_POWERS = _hash_powers(int(GOLDEN_RATIO_64))
_UNWINDING = _hash_powers(pow(int(GOLDEN_RATIO_64), -1, 1 << 64)) * GOLDEN_RATIO_64
