"""Read and write a corpus as binary token id files with Elias-Fano encoded document offsets.

A dataset is a folder of shards plus a Parquet ``manifest`` that orders them. A shard contains:

1. the concatenated token ids of its documents, little-endian, 2 bytes each if the vocabulary fits
   and 4 otherwise, so that a data loader can memory-map the file directly;
2. the document offsets, Elias-Fano encoded;
3. the document ids relative to the first one, also Elias-Fano encoded;
4. a fixed-size trailer with the lengths of these sections.

Tasks open the files with Arrow, so the folder must be on shared storage that Arrow supports: a
mounted file system, HDFS, S3, GCS or Azure.
"""

import struct
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from hitloom.llm.documents import select_id_and_text
from hitloom.llm.elias_fano import EliasFano
from hitloom.llm.runtime import (
    Batches,
    ColumnDict,
    map_batches,
    compute_partition_offsets,
    working_tables,
)
from hitloom.llm.texts import (
    MAX_SLICE_ROWS,
    to_binary_array,
    chunk_ranges,
    lengths_to_offsets,
)
from hitloom.llm.tokenizing import ID_TYPE, Encoder
from hitloom.session import get_shuffle_partitions
from hitloom.sources.files import Folder

_MAGIC = b"HLTOKEF1"
_TRAILER = struct.Struct("<BQqII8s")
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, documents long, tokens long, first_token long"
_IDS_PER_BATCH = 1 << 20

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class _Trailer(NamedTuple):
    id_bytes: int
    tokens: int
    first_doc_id: int
    border_bytes: int
    doc_id_bytes: int
    magic: bytes = _MAGIC


class ShardReader:
    """Random access to the documents of one shard; only its small index is held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_start = file.size() - _TRAILER.size
        if (
            trailer_start < 0
            or file.read_at(len(_MAGIC), file.size() - len(_MAGIC)) != _MAGIC
        ):
            raise ValueError("This is not a whole token shard.")
        trailer = _Trailer(*_TRAILER.unpack(file.read_at(_TRAILER.size, trailer_start)))
        index_bytes = trailer.border_bytes + trailer.doc_id_bytes
        if trailer.tokens * trailer.id_bytes + index_bytes != trailer_start:
            raise ValueError("The size of this token shard does not match its trailer.")
        index = file.read_at(index_bytes, trailer_start - index_bytes)
        self._file, self._trailer = file, trailer
        self._borders = EliasFano.from_bytes(index[: trailer.border_bytes])
        self._doc_ids = EliasFano.from_bytes(index[trailer.border_bytes :])

    def __len__(self) -> int:
        return self._borders.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.ids(*self.borders(number, number + 1))

    def borders(self, start: int, end: int) -> np.ndarray:
        """Return the token offsets of documents ``[start, end)``, plus the final end offset."""
        return self._borders.values(start, end + 1).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``."""
        width = self._trailer.id_bytes
        return np.frombuffer(
            self._file.read_at((end - start) * width, start * width), f"<u{width}"
        )

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the ``doc_id`` values of documents ``[start, end)``."""
        relative_ids = self._doc_ids.values(start, min(end, self._doc_ids.count)).view(
            np.int64
        )
        null_ids = pa.nulls(end - start - len(relative_ids), pa.int64())
        return pa.concat_arrays(
            [pa.array(relative_ids + self._trailer.first_doc_id), null_ids]
        )


@contextmanager
def open_shard(uri: str) -> Iterator[ShardReader]:
    """Open one shard for reading. No Spark session is required."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        yield ShardReader(file)


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int = 2,
    tokenizer: str | None = None,
    shard_documents: int = 1 << 18,
) -> None:
    """Tokenize all documents and write their token ids to ``path`` in ascending ``doc_id`` order.

    The texts are range-partitioned by id in a single shuffle, and each task streams its partition
    into shards of about ``shard_documents`` documents. Every task attempt uses unique file names
    and the manifest is written last, so orphaned files from a lost executor are never read. An
    existing dataset is not overwritten.

    A null or empty text is encoded as just ``end_id``. Every row is written: rows with duplicate
    ids are ordered by a hash of their text, and null ids sort last. Other columns are ignored, and
    an empty input produces a dataset with no shards.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    encoder = Encoder(spark, tokenizer, end_id)
    if folder.exists(_MANIFEST):
        raise FileExistsError(folder.path(_MANIFEST))
    root = folder.uri("shards")

    def write_partition(batches: Batches) -> Iterator[ColumnDict]:
        partition_id = TaskContext.get().partitionId()
        slices = encoder.encode(batches)
        for shard_index, head in enumerate(slices):
            name = f"{partition_id:06d}-{shard_index:04d}-{uuid4().hex}.ids"
            id_type = np.dtype("<u2" if encoder.largest_id < 1 << 16 else "<u4")
            counts = _write_shard(
                f"{root}/{name}", chain([head], slices), id_type, shard_documents
            )
            entry = {"part": partition_id, "file": f"shards/{name}"} | counts
            yield {column: [value] for column, value in entry.items()}

    # Use the input partition id as the final tiebreaker, so heavily duplicated rows are spread out.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "part int, file string, documents long, tokens long"
    with working_tables(spark) as materialize:
        shards = materialize(map_batches(sorted_docs, write_partition, schema))
        tokens = col("tokens")
        partition_offset, _ = compute_partition_offsets(shards, col("part"), tokens)
        local_offset = (
            F.sum(tokens).over(Window.partitionBy("part").orderBy("file")) - tokens
        )
        manifest = shards.withColumn(
            "first_token", partition_offset + local_offset
        ).drop("part")
        manifest.write.parquet(folder.path(_MANIFEST))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard's relative ``file`` path, ``documents``, ``tokens`` and ``first_token``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        Folder(spark, path).path(_MANIFEST)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers, regardless of their width on disk.
    """
    root = Folder(spark, path).uri("")

    def read_partition(batches: Batches) -> Iterator[ColumnDict]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_shard(f"{root}/{entry['file']}") as shard:
                yield from _read_shard(shard, entry["first_token"])

    shards = read_manifest(spark, path).repartitionByRange(
        get_shuffle_partitions(spark), "file"
    )
    return map_batches(
        shards, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return FileSystem.from_uri("/" + uri.removeprefix("file:").lstrip("/"))
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    uri: str, slices: Iterator[EncodedBatch], id_type: np.dtype, target_documents: int
) -> dict[str, int]:
    """Write ``slices`` until ``target_documents`` is reached; return document and token counts."""
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    non_null_ids, lengths = [], []
    with fs.open_output_stream(path, compression=None) as file:
        for doc_ids, token_ids, offsets in slices:
            file.write(token_ids.astype(id_type))
            non_null_ids.append(doc_ids.drop_null().to_numpy())
            lengths.append(np.diff(offsets))
            if sum(map(len, lengths)) >= target_documents:
                break
        doc_offsets, doc_ids = lengths_to_offsets(
            np.concatenate(lengths)
        ), np.concatenate(non_null_ids)
        num_documents = len(doc_offsets) - 1
        num_tokens = int(doc_offsets[-1])
        first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
        relative_ids = (doc_ids - first_doc_id).view(np.uint64)
        index = [
            EliasFano.encode(values).to_bytes()
            for values in (doc_offsets, relative_ids)
        ]
        trailer = _Trailer(id_type.itemsize, num_tokens, first_doc_id, *map(len, index))
        file.write(b"".join([*index, _TRAILER.pack(*trailer)]))
    return {"documents": num_documents, "tokens": num_tokens}


def _read_shard(shard: ShardReader, first_token: int) -> Iterator[ColumnDict]:
    for block_start in range(0, len(shard), MAX_SLICE_ROWS):
        block_offsets = shard.borders(
            block_start, min(block_start + MAX_SLICE_ROWS, len(shard))
        )
        for start, end in chunk_ranges(block_offsets, _IDS_PER_BATCH):
            offsets = block_offsets[start : end + 1]
            token_ids = shard.ids(offsets[0], offsets[-1]).astype(ID_TYPE)
            yield {
                "doc_id": shard.doc_ids(block_start + start, block_start + end),
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(token_ids, offsets - offsets[0]),
            }
