"""Convert batches of texts to NumPy arrays of bytes, code points and word hashes."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitloom.llm.runtime import Batches

MAX_SLICE_ROWS = 1 << 12

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

NON_WHITESPACE_BYTES = np.array([not bytes([byte]).isspace() for byte in range(256)])
"""Lookup table that is true for every byte except ASCII whitespace."""

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word hashes and byte ranges for a batch; text ``i`` has words ``firsts[i]:firsts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_range_ids(self.firsts)


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges spanning at most ``max_size``; an oversized item gets its own range."""
    start, num_items = 0, len(offsets) - 1
    while start < num_items:
        max_end = (
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + MAX_SLICE_ROWS)
        yield start, end
        start = end


def iter_text_slices(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield slices with about ``max_bytes`` of ``text``, and their texts with nulls as empty."""
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.large_string())
        for start, end in chunk_ranges(to_utf8_bytes(texts)[1], max_bytes):
            yield batch[start:end], texts[start:end]


def offsets_to_range_ids(offsets: np.ndarray) -> np.ndarray:
    """Map each position to the index of the range in ``offsets`` that contains it."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert range lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the text offsets."""
    utf32 = str(to_utf8_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@cache
def categories() -> np.ndarray:
    """Return the two-letter Unicode category of every code point."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per range of ``values``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE_BYTES) -> Words:
    """Hash every maximal run of ``word_bytes``. Starts and ends are byte offsets into the batch."""
    data, offsets = to_utf8_bytes(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    boundary = prev_in_word != next_in_word
    boundary[offsets] = True
    starts = np.flatnonzero(boundary & next_in_word)
    ends = np.flatnonzero(boundary & prev_in_word)
    hashes = _hash_ranges(data, starts, ends - starts)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks; most words fit in the first chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        tail_offsets = lengths_to_offsets((lengths[long_words] - 1) >> 3)
        range_ids = offsets_to_range_ids(tail_offsets)
        byte_pos = 8 * (np.arange(len(range_ids)) - tail_offsets[range_ids] + 1)
        word_idx = long_words[range_ids]
        tails = (
            chunks[starts[word_idx] + byte_pos]
            & _BYTE_MASKS[np.minimum(lengths[word_idx] - byte_pos, 8)]
        )
        tails += byte_pos.astype(np.uint64) * GOLDEN_RATIO_64
        hashes[long_words] += np.add.reduceat(mix64(tails), tail_offsets[:-1])
    return mix64(hashes)
