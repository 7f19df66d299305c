"""Elias-Fano encoding: near-optimal compression of sorted integers with random access.

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits of each value are stored verbatim. The
high bits are unary-coded: value ``i`` sets the bit at its high part plus ``i``. This adds fewer than
three bits per value (Elias, 1974; Fano, 1971). Reading value ``i`` requires finding the ``i``-th set
bit, and a directory of every 256th set bit's position reduces that *select* to a short scan.
"""

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_INTERVAL = 256
# Value count, bit width of the low parts, and byte length of the unary-coded high parts.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of up to a billion unsigned 64-bit integers."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode ``values``, which must be sorted in ascending order."""
        values = np.ascontiguousarray(values, "<u8")
        if np.any(values[1:] < values[:-1]):
            raise ValueError("The values must not decrease.")
        count = len(values)
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        bits = np.unpackbits(
            values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
        )
        set_positions = (values >> low_width).astype(np.int64) + np.arange(count)
        unary = np.zeros(set_positions[-1] + 1 if count else 0, bool)
        unary[set_positions] = True
        low, high = (
            np.packbits(part, bitorder="little")
            for part in (bits[:, :low_width], unary)
        )
        return cls(
            count, low_width, low, high, set_positions[::_SAMPLE_INTERVAL].astype("<u4")
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of :meth:`to_bytes` without decoding the values."""
        count, low_width, high_bytes = _HEADER.unpack_from(data)
        low_bytes = (count * low_width + 7) // 8
        body = np.frombuffer(data, np.uint8)[_HEADER.size :]
        low, high, directory = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(count, low_width, low, high, directory.view("<u4"))

    def to_bytes(self) -> bytes:
        """Serialize the sequence and its directory."""
        header = _HEADER.pack(self.count, self.low_width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.directory.tobytes()
        )

    def select(self, index: int) -> int:
        """Return the position of the ``index``-th set bit in the unary-coded high parts."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        block, offset = divmod(index, _SAMPLE_INTERVAL)
        start, *next_sample = self.directory[block : block + 2].tolist()
        stop = next_sample[0] if next_sample else 8 * len(self.high)
        return start + int(np.flatnonzero(_bits(self.high, start, stop))[offset])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, in time linear in their count."""
        if start >= stop:
            return np.zeros(0, np.uint64)
        start_bit = self.select(start)
        set_positions = start_bit + np.flatnonzero(
            _bits(self.high, start_bit, self.select(stop - 1) + 1)
        )
        high = (set_positions - np.arange(start, stop)).astype(np.uint64)
        low = _bits(self.low, start * self.low_width, stop * self.low_width)
        powers = np.uint64(1) << np.arange(self.low_width, dtype=np.uint64)
        return (
            high << self.low_width | low.reshape(stop - start, self.low_width) @ powers
        )


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")
    return unpacked[start % 8 :][: stop - start]
