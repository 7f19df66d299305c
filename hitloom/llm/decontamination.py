"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002).

A mask such as ``1110100111`` hashes only the words at its ``1`` positions, so it still matches when
another word is substituted. Documents and benchmark items are joined on their seeds, and each hit
is verified against the surrounding words. A size-capped Bloom filter first drops seeds that cannot
match, so almost none of the corpus is shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from hitloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    key_to_doc_id,
    to_keyed_text,
    merge_spans,
    to_valid_utf8,
    join_annotations,
)
from hitloom.llm.runtime import (
    Batches,
    ColumnDict,
    Materializer,
    map_batches,
    stored,
    working_tables,
)
from hitloom.llm.texts import (
    Words,
    to_binary_array,
    hash_words,
    mix64,
    iter_text_slices,
)

_SLICE_BYTES = 1 << 18
_IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
# Scripts written without spaces between words.
_UNSPACED_SCRIPT_CHAR = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)
_CONTEXT_COLUMNS = ("seed", "item_around", "item_words")
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _has_seed_hit(
    masks: Iterable[str], length: int, mismatches: tuple[int, ...]
) -> bool:
    """Check whether any mask fits within ``length`` words with no ``1`` on a mismatched position."""
    placements = (
        {shift + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for shift in range(length - len(mask) + 1)
    )
    return any(
        positions and positions.isdisjoint(mismatches) for positions in placements
    )


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks and thresholds for overlap detection.

    An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches. The masks
    must be lossless: at least one must match wherever the substitutions fall. Items shorter than
    ``telling_words`` occur in prose by chance, so they only match an entire document.
    """

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    substitutions: int = 2
    telling_words: int = 4

    def __post_init__(self) -> None:
        for mismatches in combinations(range(self.window), self.substitutions):
            if not _has_seed_hit(self.masks, self.window, mismatches):
                raise ValueError(f"No mask survives substitutions at {mismatches}.")

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    def allowance(self, num_words: int | np.ndarray) -> int | np.ndarray:
        """Return the allowed substitutions, scaled down for an item of ``num_words`` words."""
        return num_words * self.substitutions // self.window

    def masks_for(self, lengths: Iterable[int]) -> list[str]:
        """Return the extra masks needed for short items of these lengths; each spans a whole item."""
        return [
            "".join("0" if offset in mismatches else "1" for offset in range(length))
            for length in sorted(lengths)
            for mismatches in combinations(range(length), self.allowance(length))
            if not _has_seed_hit(self.masks, length, mismatches)
        ]

    def verify(
        self, doc_context: np.ndarray, item_context: np.ndarray, item_words: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the matching words within an overlap, for each pair of aligned contexts.

        An item shorter than the window must match in full, apart from its allowed substitutions.
        """
        is_present = (doc_context != 0) & (item_context != 0)
        is_match = is_present & (doc_context == item_context)
        is_full_window = sliding_window_view(is_present, self.window, axis=1).all(
            axis=2
        )
        match_counts = sliding_window_view(is_match, self.window, axis=1).sum(axis=2)
        is_overlap = is_full_window & (match_counts >= self.window - self.substitutions)
        covered = np.zeros_like(is_match)
        for start in range(is_overlap.shape[1]):
            covered[:, start : start + self.window] |= is_overlap[:, start, None]
        is_whole_item = (item_words < self.window) & (
            is_present.sum(axis=1) == item_words
        )
        covered[
            is_whole_item
            & (is_match.sum(axis=1) >= item_words - self.allowance(item_words))
        ] = True
        return covered & is_match


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``overlaps`` for every row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are case-insensitive runs of letters
    and digits; in scripts without spaces, each character is a word. Each overlap has a ``start``
    (zero-based word offset), a length in ``words`` and an ``item_id``. When ``n_items`` items share
    a passage, the smallest ID is reported; :func:`flag_leaked_items` lists them all. There are no
    false negatives, and items shorter than the window are matched in full.

    Null texts are treated as empty, and items with no words match nothing. Duplicate rows and null
    IDs are handled like any other row; other columns are ignored.
    """
    overlaps = col("overlaps")
    return join_annotations(docs, _find_overlaps(docs, benchmark, seeds)).select(
        "row.doc_id",
        overlaps.isNotNull().alias("contaminated"),
        coalesce(overlaps, array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contamination` and return the rest unchanged."""
    return join_annotations(
        docs, _find_overlaps(docs, benchmark, seeds), "left_anti"
    ).select("row.*")


def flag_leaked_items(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each distinct ``item_id`` with a ``leaked`` flag and the smallest overlapping ``doc_id``.

    Documents are joined to deduplicated item contexts, and the hits are aggregated per context
    before being joined back to individual items.
    """
    with working_tables(docs.sparkSession) as materialize:
        item_seeds, hits = _find_verified_hits(docs, benchmark, seeds, materialize)
        item_hits = item_seeds.join(
            hits.groupBy("context").agg(F.min("doc").alias("doc")), "context"
        )
        all_items = benchmark.select(
            col("item_id").cast("long"), lit(None).alias("doc")
        )
        min_docs = (
            all_items.union(item_hits.select("item_id", "doc"))
            .groupBy("item_id")
            .min("doc")
        )
        leaked = isnotnull("min(doc)")
        doc_id = key_to_doc_id("min(doc)")
        return stored(
            min_docs.select("item_id", leaked.alias("leaked"), doc_id.alias("doc_id"))
        )


class _SeedBloomFilter:
    """A two-probe Bloom filter over seed hashes, capped at 32 MB, with no false negatives."""

    def __init__(self, seeds: DataFrame) -> None:
        target_bits = max(seeds.count(), 1) * _FILTER_BITS_PER_SEED
        self._mask = min(1 << target_bits.bit_length(), _MAX_FILTER_BITS) - 1
        probes = f"explode(array(seed & {self._mask}, shiftright(seed, 32) & {self._mask})) AS bit"
        by_block = seeds.selectExpr(probes).groupBy(shiftright("bit", 6))
        blocks = by_block.agg(expr("bit_or(shiftleft(1L, int(bit & 63)))")).toArrow()
        bitset = np.zeros((self._mask + 1) // 64, "<i8")
        bitset[blocks[0].to_numpy()] = blocks[1].to_numpy()
        self._bytes = bitset.view(np.uint8)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the ``seeds`` that may be in the filter."""
        indices = np.flatnonzero(self._has(seeds))
        return indices[self._has(seeds[indices] >> 32) != 0]

    def _has(self, probes: np.ndarray) -> np.ndarray:
        return (
            self._bytes.take((probes & self._mask) >> 3)
            >> (probes.astype(np.uint8) & 7)
            & 1
        )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the ``overlaps`` for each ``DOC_KEY`` that has at least one."""
    with working_tables(docs.sparkSession) as materialize:
        hits = (
            _find_verified_hits(docs, benchmark, seeds, materialize)[1]
            .drop("context")
            .distinct()
        )
        spans = merge_spans(
            hits, [*DOC_KEY, "item_id"], F.max("n_items").alias("n_items")
        )
        overlap = struct(
            "start", expr("end - start").alias("words"), "item_id", "n_items"
        )
        sorted_overlaps = sort_array(collect_list(overlap)).alias("overlaps")
        return stored(spans.groupBy(*DOC_KEY).agg(sorted_overlaps))


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark item seeds and the verified document hits, both keyed by ``context``."""

    def find_short_lengths(batches: Batches) -> Iterator[ColumnDict]:
        for _, texts in iter_text_slices(batches, _SLICE_BYTES):
            lengths = np.unique(np.diff(_hash_normalised_words(texts).firsts))
            yield {"words": lengths[(lengths > 0) & (lengths < seeds.window)]}

    def verify_candidates(batches: Batches) -> Iterator[ColumnDict]:
        for batch in batches:
            doc_context, item_context = (
                _to_matrix(batch[name]) for name in ("around", "item_around")
            )
            matched = seeds.verify(
                doc_context, item_context, batch["item_words"].to_numpy()
            )
            is_verified = matched.any(axis=1)
            hits, matched = batch.filter(is_verified), matched[is_verified]
            context_start = hits["place"].to_numpy() - seeds.reach
            yield {
                name: hits[name] for name in (*DOC_KEY, "context", "item_id", "n_items")
            } | {
                "start": context_start + matched.argmax(axis=1),
                "end": context_start
                + matched.shape[1]
                - matched[:, ::-1].argmax(axis=1),
            }

    items = benchmark.select(col("item_id").cast("long"), to_valid_utf8().alias("text"))
    # Each mask costs one hash per corpus word, so only add masks for item lengths that occur.
    short_lengths = (
        map_batches(items, find_short_lengths, "words long").distinct().collect()
    )
    extra_masks = seeds.masks_for(length for (length,) in short_lengths)
    item_seeds = materialize(
        _extract_seeds(items, seeds, extra_masks)
        .withColumnsRenamed({"around": "item_around", "words": "item_words"})
        .withColumn("context", xxhash64(*_CONTEXT_COLUMNS))
    )
    by_context = (
        item_seeds.drop("place").distinct().groupBy("context", *_CONTEXT_COLUMNS)
    )
    contexts = materialize(
        by_context.agg(F.min("item_id").alias("item_id"), count("*").alias("n_items"))
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_SeedBloomFilter(contexts))
    candidates = _extract_seeds(
        to_keyed_text(docs),
        seeds,
        extra_masks,
        lambda hashes: bloom_filter.value.passing(hashes),
    )
    schema = f"{DOC_KEY_SCHEMA}, context long, item_id long, n_items long, start int, end int"
    return item_seeds, map_batches(
        candidates.join(contexts, "seed"), verify_candidates, schema
    )


def _extract_seeds(
    df: DataFrame,
    seeds: SpacedSeeds,
    extra_masks: Sequence[str],
    prefilter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Extract the seeds of each ``text`` with their position (``place``) and context (``around``).

    Benchmark items have no ``prefilter``, and use one of the ``extra_masks`` only if it spans the
    whole item. ``words`` is the text's word count, capped at the window size.
    """
    passthrough_df = df.drop("text")
    passthrough_cols = passthrough_df.columns
    context_offsets = np.arange(-seeds.reach, seeds.window)

    def generate_seeds(batches: Batches) -> Iterator[ColumnDict]:
        for batch, texts in iter_text_slices(batches, _SLICE_BYTES):
            words = _hash_normalised_words(texts)
            for mask in (*seeds.masks, *extra_masks):
                hashes = _hash_spaced_seeds(words.hashes, mask)
                positions = prefilter(hashes) if prefilter else np.arange(len(hashes))
                text_ids = np.searchsorted(words.firsts, positions, "right") - 1
                is_valid = positions + len(mask) <= words.firsts[text_ids + 1]
                if mask in extra_masks and (
                    prefilter is None or len(mask) < seeds.telling_words
                ):
                    is_valid &= np.diff(words.firsts)[text_ids] == len(mask)
                positions, text_ids = positions[is_valid], text_ids[is_valid]
                text_start = words.firsts[text_ids]
                text_end = words.firsts[text_ids + 1]
                context_idx = positions[:, None] + context_offsets
                context = words.hashes.take(context_idx, mode="clip").astype("<u4") | 1
                context[
                    (context_idx < text_start[:, None])
                    | (context_idx >= text_end[:, None])
                ] = 0
                yield {
                    name: batch[name].take(text_ids) for name in passthrough_cols
                } | {
                    "seed": hashes[positions],
                    "place": positions - text_start,
                    "words": np.minimum(text_end - text_start, seeds.window),
                    "around": to_binary_array(
                        context, np.arange(len(positions) + 1) * len(context_offsets)
                    ),
                }

    schema = f"{passthrough_df.schema.toDDL()}, seed long, place int, words int, around binary"
    return map_batches(df, generate_seeds, schema)


def _hash_normalised_words(texts: pa.Array) -> Words:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    return hash_words(
        pc.replace_substring_regex(normalised, _UNSPACED_SCRIPT_CHAR, r" \0 "),
        _IS_WORD_BYTE,
    )


def _hash_spaced_seeds(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed hash at every position, using a distinct odd multiplier per mask offset."""
    num_seeds = max(len(word_hashes) - len(mask) + 1, 0)
    multipliers = (
        mix64(np.arange(len(mask), dtype=np.uint64) + (int(f"1{mask}", 2) << 8)) | 1
    )
    hashes = np.zeros(num_seeds, np.uint64)
    for offset in _mask_offsets(mask):
        hashes += word_hashes[offset : offset + num_seeds] * multipliers[offset]
    return hashes.view(np.int64)


def _to_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(len(column), -1)
