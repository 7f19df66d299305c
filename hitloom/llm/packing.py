"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task keeps a fixed number of sequences open while streaming its documents (Csirik and
Johnson, 2001). Only the sequences still open at the end of a task are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice
from math import ceil
from operator import itemgetter
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, substring, xxhash64

from hitloom.llm.documents import select_id_and_text
from hitloom.llm.runtime import Batches, ColumnDict, map_batches, stored
from hitloom.llm.tokenizing import ID_TYPE, Encoder

_SCHEMA = (
    "sequence_id long, ids binary, left_open boolean, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
# A sequence id has the partition id in its high bits and a counter in its low bits.
# Merged leftovers use the upper half of the counter range to avoid collisions.
_COUNTER_BITS = 32
_LEFTOVERS_PER_MERGE = 256
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` token ids and the remainder."""
        doc_id, start, doc_tokens, ids = self
        return (
            Piece(doc_id, start, doc_tokens, ids[:length]),
            Piece(doc_id, start + length, doc_tokens, ids[length:]),
        )


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, maximum number of open sequences, and maximum padding per sequence."""

    length: int = 2048
    open_windows: int = 128
    max_padding: int = 32

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "Length and open windows must be positive, and padding not negative."
            )


class OpenSequences:
    """Sequences that can still accept pieces, sorted by remaining capacity."""

    def __init__(self, config: PackingConfig) -> None:
        self._packing = config
        self._limit = config.open_windows
        self._windows: list[tuple[int, list[Piece]]] = []

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add ``piece`` to the best-fitting sequence and yield any sequences closed as a result."""
        while len(piece.ids) >= self._packing.length:
            full_piece, piece = piece.cut(self._packing.length)
            yield [full_piece]
        while size := len(piece.ids):
            best_index = bisect_left(self._windows, size, key=itemgetter(0))
            if best_index < len(self._windows):
                capacity, pieces = self._windows.pop(best_index)
                # Copy the ids: a view would keep its whole batch in memory while the sequence is open.
                pieces.append(piece._replace(ids=_as_token_ids(piece.ids.tobytes())))
                if capacity == size:
                    yield pieces
                else:
                    insort(self._windows, (capacity - size, pieces), key=itemgetter(0))
                return
            if len(self._windows) < self._limit:
                self._windows.append((self._packing.length, []))
                continue
            capacity, fullest = self._windows.pop(0)
            if capacity > self._packing.max_padding:
                head, piece = piece.cut(capacity)
                fullest.append(head)
            yield fullest

    def leftovers(self) -> list[list[Piece]]:
        """Return the sequences that are still open."""
        return [pieces for _, pieces in self._windows]

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all sequences, redistributing the emptiest one's pieces until at most one is left."""
        while len(self._windows) > 1:
            _, emptiest = self._windows.pop()
            self._limit = len(self._windows)
            for piece in emptiest:
                yield from self.place(piece)
        yield from self.leftovers()


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    end_id: int = 1,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack ``docs`` into one row per sequence, with ``sequence_id``, unpadded ``ids`` and ``pieces``.

    ``ids`` holds little-endian 32-bit token ids. Each piece has its ``doc_id``, its ``start`` and
    ``length`` in that document, the document's ``doc_tokens`` and its ``offset`` in the sequence.
    Sequence ids are unique but not consecutive, and the result depends on the input partitioning.

    A long document is split into full sequences and its remainder is packed like a short document.
    When a piece fits nowhere, the fullest sequence is closed. The piece is split to fill it only if
    the padding would otherwise exceed ``max_padding``. Sequences that tasks leave open are merged in
    groups of about 256, longest pieces first, and only the last sequence of each group can exceed
    ``max_padding``. Among equally full sequences, the first to reach that fill level is chosen to
    receive a piece or be closed.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces no sequences.
    """
    encoder = Encoder(docs.sparkSession, tokenizer, end_id)

    def pack_partition(batches: Batches) -> Iterator[ColumnDict]:
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        packer = OpenSequences(config)
        pieces = _encode_documents(encoder, batches)
        yield from _to_column_batches(
            (closed for piece in pieces for closed in packer.place(piece)), sequence_ids
        )
        yield from _to_column_batches(packer.leftovers(), sequence_ids, left_open=True)

    def merge_leftovers(batches: Batches) -> Iterator[ColumnDict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for group_id, group_rows in groupby(rows, itemgetter("merge")):
            first_id = (2 * group_id + 1) << (_COUNTER_BITS - 1)
            yield from _to_column_batches(_repack(group_rows, config), count(first_id))

    packed = stored(map_batches(select_id_and_text(docs), pack_partition, _SCHEMA))
    leftovers = packed.where("left_open")
    num_groups = max(ceil(leftovers.count() / _LEFTOVERS_PER_MERGE), 1)
    grouped = leftovers.withColumn(
        "merge", pmod(xxhash64("sequence_id"), lit(num_groups))
    )
    ordered = grouped.repartition("merge").sortWithinPartitions("merge", "sequence_id")
    merged = map_batches(ordered, merge_leftovers, _SCHEMA)
    return packed.where("NOT left_open").unionByName(merged).drop("left_open")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with ``ids`` sliced to that piece."""
    byte_offset, byte_length = (
        col(name).cast("int") * ID_TYPE.itemsize for name in ("offset", "length")
    )
    piece_ids = substring("ids", byte_offset + 1, byte_length)
    return sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_ids
    )


def _as_token_ids(data: bytes) -> memoryview:
    return memoryview(data).cast("I")


def _encode_documents(encoder: Encoder, batches: Batches) -> Iterator[Piece]:
    for doc_ids, ids, offsets in encoder.encode(batches):
        token_ids = _as_token_ids(ids.tobytes())
        boundaries = offsets.tolist()
        for doc_id, start, end in zip(
            doc_ids.to_pylist(), boundaries, boundaries[1:], strict=False
        ):
            yield Piece(doc_id, 0, end - start, token_ids[start:end])


def _repack(rows: Iterable[dict], config: PackingConfig) -> Iterator[list[Piece]]:
    pieces = [
        Piece(
            piece["doc_id"],
            piece["start"],
            piece["doc_tokens"],
            _as_token_ids(row["ids"])[
                piece["offset"] : piece["offset"] + piece["length"]
            ],
        )
        for row in rows
        for piece in row["pieces"]
    ]
    packer = OpenSequences(config)
    for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
        yield from packer.place(piece)
    yield from packer.drain()


def _to_column_batches(
    sequences: Iterable[list[Piece]],
    sequence_ids: Iterator[int],
    left_open: bool = False,
) -> Iterator[ColumnDict]:
    def iter_piece_metadata(pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            yield doc_id, start, len(ids), doc_tokens, offset
            offset += len(ids)

    remaining = iter(sequences)
    while batch := list(islice(remaining, _SEQUENCES_PER_BATCH)):
        yield {
            "sequence_id": list(islice(sequence_ids, len(batch))),
            "ids": [b"".join(piece.ids for piece in pieces) for pieces in batch],
            "left_open": [left_open] * len(batch),
            "pieces": [list(iter_piece_metadata(pieces)) for pieces in batch],
        }
