"""Token counting with a content-addressed cache, so the same content is never encoded twice.

Counts are keyed by two digests: one of the normalized text and one of the tokenizer version.
Documents are joined to the cache on the text digest. Cache misses are deduplicated by digest and
encoded, and their counts are appended. A fully cached corpus costs only a scan and a join on
digests.
"""

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from importlib.metadata import version

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    first,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from sentencepiece import SentencePieceProcessor

from hitloom.llm.documents import eval_once, select_id_and_text
from hitloom.llm.runtime import Batches, ColumnDict, map_batches, stored, working_tables
from hitloom.llm.texts import iter_text_slices
from hitloom.llm.tokenizing import count_ids, resolve_tokenizer_path
from hitloom.plans.joins import skew_safe_join, prefilter_by_keys
from hitloom.sources.files import Folder

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_COUNTS_SCHEMA = "digest binary, n_tokens long"
_DIGEST_BYTES = 16
_SLICE_BYTES = 4 << 20

# Tokenizer normalizer steps that are reimplemented here, or that commute with those that are.
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_UNICODE_NORMALIZERS = [{"type": form} for form in ("NFC", "NFD", "NFKC", "NFKD")]


class TokenCountCache:
    """Token count cache for one tokenizer, in a Parquet folder partitioned by tokenizer version.

    The cache is append-only, and equal digests have equal counts. A failed run therefore cannot
    corrupt it, and concurrent runs at worst write duplicate rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, tokenizer: str | None = None
    ) -> None:
        """Load a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file."""
        path = resolve_tokenizer_path(tokenizer)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"A tokenizer file ends in one of {tuple(_LIBRARY_BY_SUFFIX)}."
            )
        content = path.read_bytes()
        self._library = _LIBRARY_BY_SUFFIX[path.suffix]
        library_version = f"{self._library} {version(self._library)}\n".encode()
        self.version = hashlib.sha256(library_version + content).hexdigest()[
            : 2 * _DIGEST_BYTES
        ]
        self._spark = spark
        self._folder = Folder(spark, root)
        self._name = f"tokenizer={self.version}"
        self._definition = spark.sparkContext.broadcast(
            content.decode() if self._library == "tokenizers" else content
        )
        is_json = self._library == "tokenizers"
        self._normal_form = _TextNormalizer(json.loads(content) if is_json else {})

    def counts(self) -> DataFrame:
        """Return ``n_tokens`` for each ``digest`` cached for this tokenizer version."""
        paths = (
            [self._folder.path(self._name)] if self._folder.exists(self._name) else []
        )
        cached = self._spark.read.schema(_COUNTS_SCHEMA).parquet(*paths)
        return cached.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row of ``docs``, caching new counts.

        Texts are counted in full, without added special tokens, truncation or padding. A null text
        is treated as empty, and invalid UTF-8 bytes are replaced first. Rows with null ids and
        duplicate rows are preserved, and other columns are ignored.
        """
        text = coalesce("text", lit(""))
        hashed_docs = select_id_and_text(docs).select(
            "doc_id",
            octet_length(text).cast("long").alias("n_bytes"),
            inline(transform(array(self._normal_form.of(text)), _with_digest)),
        )
        digests = stored(hashed_docs.drop("text"))
        with working_tables(self._spark) as materialize:
            misses = materialize(
                digests.select("digest")
                .distinct()
                .join(self.counts(), "digest", "anti")
            )
            if num_misses := misses.count():
                # With a warm cache, filter during the scan to keep cache hits out of the shuffle.
                is_warm = 2 * num_misses < digests.count()
                candidates = (
                    prefilter_by_keys(hashed_docs, misses, ["digest"])
                    if is_warm
                    else hashed_docs
                )
                deduplicated = candidates.groupBy("digest").agg(
                    first("text").alias("text")
                )
                self._append(deduplicated.join(misses, "digest", "semi"))
        return skew_safe_join(digests, self.counts(), ["digest"]).select(
            "doc_id", "n_bytes", "n_tokens"
        )

    def _append(self, texts: DataFrame) -> None:
        definition = self._definition
        count_fn = (
            count_ids if self._library == "tokenizers" else _count_sentencepiece_tokens
        )

        def count_partition(batches: Batches) -> Iterator[ColumnDict]:
            for batch, batch_texts in iter_text_slices(batches, _SLICE_BYTES):
                yield {
                    "digest": batch["digest"],
                    "n_tokens": count_fn(definition.value, batch_texts),
                }

        new_counts = map_batches(texts, count_partition, _COUNTS_SCHEMA)
        new_counts.write.mode("append").parquet(self._folder.path(self._name))


class _TextNormalizer:
    """Applies the subset of a tokenizer's normalization that cannot change the token count.

    Whitespace is collapsed and text is lowercased only if the tokenizer definition includes that
    step and has no unsupported steps. Added tokens are matched before normalization, so texts that
    contain one are left unchanged.
    """

    def __init__(self, definition: dict) -> None:
        normalizer = definition.get("normalizer") or {"normalizers": []}
        steps = normalizer.get("normalizers", [normalizer])
        is_supported = all(
            step
            in (_LOWERCASE_NORMALIZER, _WHITESPACE_NORMALIZER, *_UNICODE_NORMALIZERS)
            for step in steps
        )
        self._folds_space = is_supported and _WHITESPACE_NORMALIZER in steps
        self._folds_case = is_supported and _LOWERCASE_NORMALIZER in steps
        self._added = [token["content"] for token in definition.get("added_tokens", ())]

    def of(self, text: Column) -> Column:
        """Return a canonical form of ``text`` that tokenizes identically."""
        if not (self._folds_space or self._folds_case):
            return text
        if not self._added:
            return eval_once(text, self._folded)
        added_pattern = "(?i)" + "|".join(map(re.escape, self._added))
        return eval_once(
            text,
            lambda col: when(col.rlike(added_pattern), col).otherwise(
                self._folded(col)
            ),
        )

    def _folded(self, text: Column) -> Column:
        if self._folds_case:
            # Lowercase only ASCII texts; Spark and the tokenizer can disagree on other characters.
            text = when(length(text) == octet_length(text), lower(text)).otherwise(text)
        return (
            regexp_replace(text, r"\s{2,}|[\t-\r]", " ") if self._folds_space else text
        )


def _with_digest(text: Column) -> Column:
    digest = unhex(substring(sha2(text, 256), 1, 2 * _DIGEST_BYTES))
    return struct(digest.alias("digest"), text.alias("text"))


def _count_sentencepiece_tokens(model: bytes, texts: pa.Array) -> np.ndarray:
    encode = _load_sentencepiece(model).encode
    return np.fromiter(
        (len(encode(text)) for text in texts.to_pylist()), np.int64, len(texts)
    )


@lru_cache(maxsize=1)
def _load_sentencepiece(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)
