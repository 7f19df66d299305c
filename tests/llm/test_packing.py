"""Tests for sequence packing: lossless token ID round trips and best-fit placement rules."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from hitloom.llm.packing import (
    OpenSequences,
    PackingConfig,
    Piece,
    pack_documents,
    explode_pieces,
)
from hitloom.llm.queries import packed_pieces
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    generate_text,
    get_tokenizer_path,
    with_clashing_columns,
)
from tests.support import records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's  İstanbul's ΟΔΟΣ é ́x 1234,5 <|endoftext|> 日本語 😀\x00\x1c\x85end\r\n",
    "x" * 3000,
    "a ` b`c ``",
    "The THE, the!? A.B. don't. DON'T, Öl. é! x1. 's. ...a <|ENDOFTEXT|>. <|endoftext|>, Z$$$ !!",
]


def make_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, 0, length, memoryview(bytes(4 * length)).cast("I"))


def layout(sequences) -> list[list[tuple[int, int]]]:
    return [
        [(piece.doc_id, len(piece.ids)) for piece in pieces] for pieces in sequences
    ]


def place_all(windows: OpenSequences, lengths: list[int]) -> list[list[Piece]]:
    return [
        closed
        for n, length in enumerate(lengths)
        for closed in windows.place(make_piece(n, length))
    ]


def test_places_piece_in_best_fit_window():
    windows = OpenSequences(PackingConfig(length=10, open_windows=3, max_padding=9))
    assert place_all(windows, [5, 7, 6, 2]) == []
    assert layout(windows.leftovers()) == [[(1, 7), (3, 2)], [(2, 6)], [(0, 5)]]


def reference_best_fit(lengths: list[int], config: PackingConfig) -> tuple[list, list]:
    """Return the closed and open sequences, scanning every window for each piece."""

    def free_space(window: list) -> int:
        return config.length - sum(size for _, size in window)

    closed, windows = [], []
    for doc_id, length in enumerate(lengths):
        closed += [[(doc_id, config.length)]] * (length // config.length)
        remaining = length % config.length
        while remaining:
            candidates = [
                window for window in windows if free_space(window) >= remaining
            ]
            if not candidates and len(windows) < config.open_windows:
                windows.append([])
                continue
            window = windows.pop(
                windows.index(min(candidates or windows, key=free_space))
            )
            if candidates or free_space(window) > config.max_padding:
                window.append((doc_id, min(remaining, free_space(window))))
                remaining -= window[-1][1]
            (windows if candidates and free_space(window) else closed).append(window)
    return closed, sorted(windows, key=free_space)


@pytest.mark.parametrize("seed", range(20))
def test_packing_matches_reference_best_fit(seed):
    rng = random.Random(seed)
    config = PackingConfig(
        length=12, open_windows=rng.randint(1, 6), max_padding=rng.randrange(12)
    )
    lengths = [rng.randint(1, 30) for _ in range(300)]
    windows = OpenSequences(config)
    closed = layout(place_all(windows, lengths))
    assert (closed, layout(windows.leftovers())) == reference_best_fit(lengths, config)


def test_oldest_window_is_filled_and_closed_first_on_ties():
    windows = OpenSequences(PackingConfig(length=10, open_windows=2, max_padding=9))
    assert layout(place_all(windows, [7, 7, 3, 7, 5])) == [[(0, 7), (2, 3)], [(1, 7)]]


def test_closes_fullest_window_when_piece_does_not_fit():
    windows = OpenSequences(PackingConfig(length=10, open_windows=2, max_padding=9))
    assert layout(place_all(windows, [6, 8, 7])) == [[(1, 8)]]
    assert len(windows.leftovers()) == 2


def test_splits_piece_only_when_padding_would_exceed_limit():
    windows = OpenSequences(PackingConfig(length=10, open_windows=1, max_padding=1))
    assert layout(place_all(windows, [9, 6, 6])) == [[(0, 9)], [(1, 6), (2, 4)]]


@pytest.mark.parametrize("seed", range(5))
def test_at_most_one_sequence_exceeds_max_padding(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([33, 33, 64, rng.randint(1, 200)]) for _ in range(300)]
    windows = OpenSequences(PackingConfig(length=64, open_windows=8, max_padding=2))
    sequences = [*place_all(windows, lengths), *windows.drain()]
    sizes = sorted(sum(length for _, length in pieces) for pieces in layout(sequences))
    assert sum(sizes) == sum(lengths)
    assert sizes[1] >= 62 and sizes[-1] <= 64


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_for_every_document(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (None, "a text without id")]
    docs_df = with_clashing_columns(documents(spark, rows))
    sequences_df = pack_documents(
        docs_df, PackingConfig(128, 4, 2), tokenizer=get_tokenizer_path(name)
    )

    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    pieces = records(explode_pieces(sequences_df))
    for row in sorted(pieces, key=lambda row: row["start"]):
        assert row["start"] == len(ids_by_doc[row["doc_id"]])
        ids_by_doc[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    assert ids_by_doc == {
        doc_id: reference_token_ids(text, 1, name) for doc_id, text in rows
    }
    for row in sorted(pieces, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        assert row["doc_tokens"] == len(ids_by_doc[row["doc_id"]])
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert {
        row["sequence_id"]: len(row["ids"]) // 4 for row in records(sequences_df)
    } == sequence_lengths
    assert (
        max(sequence_lengths.values()) <= 128
        and sorted(sequence_lengths.values())[1] >= 126
    )


def test_packs_each_duplicate_row_and_handles_empty_input(spark):
    pieces = records(
        explode_pieces(pack_documents(documents(spark, [(1, "same")] * 3)))
    )
    assert [(row["doc_id"], row["start"]) for row in pieces] == [(1, 0)] * 3
    assert pack_documents(documents(spark, [])).count() == 0


def test_packed_pieces_has_correct_checksums_and_low_padding(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ids_by_doc = {
        row["doc_id"]: np.array(reference_token_ids(row["text"], 1), "<u4")
        for row in docs
    }
    pieces = records(packed_pieces(spark, sample))
    for row in pieces:
        piece_ids = ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]]
        assert row["ids_crc32"] == zlib.crc32(piece_ids.tobytes())
    total_tokens = sum(row["length"] for row in pieces)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.99 * 2048 * len({row["sequence_id"] for row in pieces})
