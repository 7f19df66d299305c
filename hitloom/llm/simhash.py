"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the search, so exact copies add only linear cost. ``hamming``
finds the edges between distinct fingerprints and ``components`` computes the connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from hitloom.llm.components import connected_components
from hitloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    key_to_doc_id,
    to_keyed_text,
    join_annotations,
)
from hitloom.llm.hamming import (
    FINGERPRINT_BITS,
    to_bit_matrix,
    find_near_duplicate_edges,
)
from hitloom.llm.runtime import (
    Batches,
    ColumnDict,
    Materializer,
    map_batches,
    stored,
    working_tables,
)
from hitloom.plans.joins import skew_safe_join

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle and the maximum Hamming distance of near duplicates.

    ``max_bucket`` only selects between two exact search strategies; it never changes the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 8:
            raise ValueError(
                "A shingle needs a word, and the distance must be from 0 to 8."
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes, as a signed integer.

        Words are split on ASCII whitespace and only ASCII letters are lowercased. A text shorter
        than a shingle is treated as one shingle, and a text without words has the fingerprint 0.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        num_shingles = len(words) - shingle_size + 1 if words else 0
        for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
            hash_batch = np.fromiter(
                hashes, "<u8", min(_SHINGLE_BATCH_SIZE, num_shingles - start)
            )
            bit_counts += to_bit_matrix(hash_batch).sum(axis=0, dtype=np.uint16)
        return int(
            np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
        )


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group ``component_id``.

    A group is a connected component, identified by its smallest ``doc_id``. Texts that are null or
    have no words get the fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. ``component_id`` is null only if all the group's ids are. Other columns are ignored.
    """
    with working_tables(docs.sparkSession) as materialize:
        grouped = _with_group_min_key(docs, simhash, materialize)
        id_columns = (
            key_to_doc_id("doc").alias("doc_id"),
            key_to_doc_id("first.doc").alias("component_id"),
        )
        return stored(grouped.select(id_columns[0], "fingerprint", id_columns[1]))


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`near_duplicate_groups` group.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    with working_tables(docs.sparkSession) as materialize:
        grouped = _with_group_min_key(docs, simhash, materialize)
        min_key_counts = stored(
            grouped.where(struct(*DOC_KEY) == col("first")).groupBy(*DOC_KEY).count()
        )
    unique_keys = min_key_counts.where("count = 1")
    duplicate_keys = min_key_counts.where("count > 1")
    deduplicated = join_annotations(docs, unique_keys, "left_semi")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_annotations(docs, duplicate_keys, "left_semi").dropDuplicates(DOC_KEY)
        )
    return deduplicated.select("row.*")


def _with_group_min_key(
    docs: DataFrame, simhash: SimHash, materialize: Materializer
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``fingerprint`` and its group's smallest key as ``first``."""

    def fingerprint_partition(batches: Batches) -> Iterator[ColumnDict]:
        for batch in batches:
            fingerprints = [simhash.fingerprint(text.as_py()) for text in batch["text"]]
            yield {name: batch[name] for name in DOC_KEY} | {
                "fingerprint": fingerprints
            }

    texts = to_keyed_text(docs).withColumn("text", col("text").cast("binary"))
    doc_fingerprints = materialize(
        map_batches(texts, fingerprint_partition, f"{DOC_KEY_SCHEMA}, fingerprint long")
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY)).alias("first")
        )
    )
    edges = find_near_duplicate_edges(
        nodes, simhash.max_distance, simhash.max_bucket, materialize
    )
    components = connected_components(edges, materialize).withColumnRenamed(
        "node", "fingerprint"
    )
    nodes_with_root = nodes.join(components, "fingerprint", "left")
    nodes_with_root = nodes_with_root.withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_keys = nodes_with_root.groupBy("root").agg(F.min("first").alias("first"))
    return doc_fingerprints.join(
        skew_safe_join(nodes_with_root.drop("first"), min_keys, ["root"]), "fingerprint"
    )
