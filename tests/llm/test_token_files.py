"""Round-trip tests for Elias-Fano encoding and token file datasets."""

import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitloom.llm.elias_fano import EliasFano
from hitloom.llm.queries import token_file_index
from hitloom.llm.token_files import (
    open_shard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    corpus_order,
    documents,
    reference_token_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import records, values


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=40), st.data())
def test_elias_fano_round_trips_any_slice(numbers, data):
    numbers = sorted(numbers)
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(numbers, np.uint64)).to_bytes()
    )
    start = data.draw(st.integers(0, len(numbers)))
    stop = data.draw(st.integers(start, len(numbers)))
    assert encoded.values(start, stop).tolist() == numbers[start:stop]


def test_select_finds_every_offset_in_near_minimal_space():
    lengths = np.random.default_rng(1).lognormal(6, 1.5, 3000).astype(np.int64)
    offsets = np.cumsum(lengths)
    encoded = EliasFano.encode(offsets)
    assert [
        encoded.values(n, n + 1)[0] for n in range(len(offsets))
    ] == offsets.tolist()
    lower_bound_bits = math.log2(
        math.comb(int(offsets[-1]) + len(offsets), len(offsets))
    )
    assert 8 * len(encoded.to_bytes()) < lower_bound_bits + len(offsets)
    with pytest.raises(IndexError):
        encoded.select(len(offsets))
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode(offsets[::-1])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_corpus_order(spark, tmp_path, end_id):
    rows = [
        *((7 * n % 50, generate_text(n, n)) for n in range(50)),
        *[
            (100, None),
            (101, ""),
            (102, generate_text("long", 40_000)),
            (None, "no id"),
        ],
        *[(-(2**63), "least"), (2**63 - 1, "greatest"), (60, "twice"), (60, "twice")],
    ]
    output_dir = str(tmp_path / "with space")
    write_token_files(with_clashing_columns(documents(spark, rows)), output_dir, end_id)
    actual = sorted(
        records(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    expected = [
        (doc_id, reference_token_ids(text, end_id))
        for doc_id, text in sorted(rows, key=corpus_order)
    ]
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ] == expected
    start_offsets = [0, *accumulate(row["n_tokens"] for row in actual)]
    assert [row["start"] for row in actual] == start_offsets[:-1]


def test_shards_are_bounded_and_can_be_read_without_spark(spark, tmp_path):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "repeat('go ', int(id % 5)) AS text"
    )
    write_token_files(docs_df, str(tmp_path), shard_documents=1000)
    (tmp_path / "shards" / "left-by-a-lost-task.ids").write_bytes(b"cut off")
    manifest = sorted(
        records(read_manifest(spark, str(tmp_path))), key=lambda row: row["file"]
    )
    assert len(manifest) > 8
    assert (
        read_token_files(spark, str(tmp_path)).select("start").distinct().count()
        == 40_000
    )

    path = tmp_path / manifest[0]["file"]
    with open_shard(str(path)) as shard:
        assert shard[903].tolist() == reference_token_ids("go go go", 2)
        assert shard.doc_ids(903, 905).to_pylist() == [903, 904]
        assert path.stat().st_size - 2 * manifest[0]["tokens"] < len(shard)
    path.write_bytes(path.read_bytes()[10:])
    with pytest.raises(ValueError, match="trailer"), open_shard(str(path)):
        pass


def test_empty_dataset_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "new")]), str(tmp_path))


def test_token_file_index_matches_reference_tokenizer(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    expected, offset = [], 0
    for row in docs:
        token_ids = np.array(reference_token_ids(row["text"], 2), "<u4")
        expected.append(
            (row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    index_df = token_file_index(spark, sample)
    assert values(index_df, "doc_id", "start", "n_tokens", "ids_crc32") == expected
