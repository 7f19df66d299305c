"""Remove exact and near-duplicate passages using seed-chain-align, keeping the first occurrence.

Three search passes run in order. Each joins on shared seeds, chains the anchors of every pair of
texts, and aligns each chain using only the words it spans. Only *uncovered* words, those outside
the passages found so far, are used to query for matches.

1. Minimizers are joined to their first occurrence, which finds most duplicates cheaply.
2. Every n-gram of the length that any passage is guaranteed to have unedited is a seed. Rare seeds
   are joined to all their earlier occurrences, and frequent seeds are flagged.
3. Frequent seeds are made more selective: each nearby pair forms a joint seed, as does each
   passage-length window around one. Seeds that are still frequent identify a group of identical
   contexts, whose members are aligned with the first occurrence.

Each seed therefore produces only a few anchors, and cost is linear in a phrase's occurrences.
The corpus is written once to a bucketed table, and the results of each pass are joined to it.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    isnotnull,
    listagg,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from hitloom.llm.alignment import align_chain, prefilter_pairs
from hitloom.llm.chaining import Match, PassageConfig, chain_groups, cluster_anchors
from hitloom.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    eval_once,
    key_to_doc_id,
    to_keyed_text,
    rewritten,
    join_materialized_annotations,
)
from hitloom.llm.runtime import (
    Batches,
    BucketedTable,
    ColumnDict,
    Materializer,
    bucketed,
    map_batches,
    use_small_arrow_batches,
    stored,
    working_tables,
)
from hitloom.llm.seed_join import Anchors, Seeds, decode_anchors, join_seeds
from hitloom.llm.segments import (
    SEGMENT_BITS,
    Segment,
    any_in_window,
    build_segments,
    split_lowercase_words,
    unpack_array,
    iter_segments,
)
from hitloom.llm.texts import (
    to_binary_array,
    mix64,
    lengths_to_offsets,
    iter_text_slices,
    to_utf8_bytes,
)
from hitloom.plans.joins import skew_safe_join, prefilter_by_keys
from hitloom.plans.reshape import union_all

_SLICE_BYTES = 1 << 19
# Minimum and maximum bytes of text per bucket of segments. Smaller buckets are not worth a task.
_LEAST_BUCKET_BYTES = 1 << 20
_BUCKET_BYTES = 32 << 20
# Fetch source words in whole tiles so that chains into the same passage share one excerpt.
_TILE_WORDS = 32
_EXCERPT_KEY = ("source_first", "source_end")
_CHAIN_FIELDS = {
    **dict.fromkeys(
        ("segment", *DOC_KEY, "first", "first_word", *_EXCERPT_KEY, "pairs"), "long"
    ),
    **dict.fromkeys(("words", "anchors", "frequent"), "binary"),
}
_ALIGNMENT_FIELDS = {
    **dict.fromkeys(("segment", *DOC_KEY, "source_doc_id"), "long"),
    **dict.fromkeys(("start", "start_word", "words", "source_start_word"), "int"),
    "identity": "double",
}
_PASSAGE_FIELDS = {
    **dict.fromkeys(("start_word", "words", "start_byte", "end_byte"), "int"),
    **{"source_doc_id": "long", "source_start_word": "int", "identity": "double"},
}


class _SearchPass(NamedTuple):
    """Settings for one pass: seed generator, seed length, rarity threshold and minimum anchor count.

    If ``defers`` is set, frequent seeds are left to the next pass instead of being matched to their
    first occurrence.
    """

    seeder: Callable[[Segment, PassageConfig], Iterator[Seeds]]
    seed_words: int
    rare_holders: int
    least_anchors: int
    defers: bool = False


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageConfig = PassageConfig(),
    report: str | None = "passages",
) -> DataFrame:
    """Remove passages that also occur in an earlier document, keeping all rows and columns.

    Earlier means a smaller ``doc_id``; repeats within one document are kept. Words are split on
    whitespace and ASCII-lowercased. With the default rule, every exact repeat of 50 words is removed
    in full. Near-duplicates are seeded regardless of how their edits are distributed. One may be
    missed if even every pair of its unedited phrases is frequent and first occurs elsewhere. The
    edited end of a removed passage may also remain if it has barely four consecutive unedited words.

    The ``report`` column lists each passage's ``start_word``, ``words``, UTF-8 byte range in the
    original text, ``source_doc_id``, ``source_start_word`` and ``identity``. It overwrites any
    existing column of that name. Null and short texts are unchanged, and in a very long text a
    passage may be reported as overlapping spans. Rows with the same id and text count as one document
    and get the same result. Null ids sort last, and among identical passages the one with the
    earliest source is reported.
    """
    texts = to_keyed_text(docs)
    with working_tables(docs.sparkSession) as materialize, use_small_arrow_batches(
        docs.sparkSession
    ):
        annotations = stored(
            _with_byte_offsets(
                texts,
                materialize(_drop_nested_passages(_find(texts, rule, materialize))),
            )
        )

    def restore_source_doc_id(passage: Column) -> Column:
        return passage.withField(
            "source_doc_id", key_to_doc_id(passage["source_doc_id"])
        )

    passages = col("passages")
    text = col("row.text")
    deduplicated = eval_once(
        make_valid_utf8(text).cast("binary"),
        lambda data: _remove_passages(data, passages),
    )
    cleaned = when(passages.isNull(), text).otherwise(deduplicated)
    details = coalesce(transform(passages, restore_source_doc_id), array())
    return rewritten(
        join_materialized_annotations(docs, annotations), cleaned, report, details
    )


def minimizers(segment: Segment, rule: PassageConfig) -> Iterator[Seeds]:
    """Yield the minimum-hash k-mer of each window of ``rule.spacing`` consecutive k-mers in a text."""
    hashes = segment.run_hashes(rule.seed_words)
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, rule.spacing - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    in_text = segment.in_one_text(rule.seed_words + rule.spacing - 1)
    offsets = minima[in_text].astype(np.uint32).astype(np.int64)
    offsets = offsets[np.diff(offsets, prepend=-1) != 0]
    yield Seeds(offsets, mix64(hashes[offsets]), np.ones(len(offsets), bool))


def intact_runs(segment: Segment, rule: PassageConfig) -> Iterator[Seeds]:
    """Yield every n-gram of ``rule.intact_words`` words; those with an uncovered word are queries."""
    length = rule.intact_words
    offsets = np.flatnonzero(segment.in_one_text(length))
    has_uncovered_word = any_in_window(~segment.covered, length)
    yield Seeds(
        offsets, segment.run_hashes(length)[offsets], has_uncovered_word[offsets]
    )


def joint_seeds(segment: Segment, rule: PassageConfig) -> Iterator[Seeds]:
    """Yield every pair of frequent n-grams that fits in a passage, and the windows around each n-gram.

    Covered n-grams were never checked for frequency, so their windows are also match candidates.
    """
    length = rule.intact_words
    max_distance = rule.min_words - rule.intact_words
    frequent_offsets = np.flatnonzero(segment.frequent)
    hashes = segment.run_hashes(length)
    leading_hashes = mix64(hashes[frequent_offsets])
    for distance in range(length, max_distance + 1):
        pair_indices = np.flatnonzero(segment.frequent[frequent_offsets + distance])
        pair_hashes = (
            leading_hashes[pair_indices]
            + hashes[frequent_offsets[pair_indices] + distance]
        )
        yield Seeds(
            frequent_offsets[pair_indices],
            pair_hashes,
            np.ones(len(pair_indices), bool),
        )

    in_text = segment.in_one_text(rule.min_words)
    is_query = any_in_window(segment.frequent, max_distance + 1)[: len(in_text)]
    offsets = np.flatnonzero(
        in_text & (is_query | any_in_window(segment.covered, rule.min_words))
    )
    yield Seeds(offsets, segment.run_hashes(rule.min_words)[offsets], is_query[offsets])


def _find(
    texts: DataFrame, rule: PassageConfig, materialize_result: Materializer
) -> DataFrame:
    """Run all three passes and return their passages, with the pass index in ``search``."""
    # A passage with fewer rare seeds than this has two non-overlapping frequent seeds.
    min_rare_seeds = max(rule.least_seeds - rule.intact_words, 1)
    minimizer_pass = _SearchPass(
        minimizers, rule.seed_words, rare_holders=1, least_anchors=6
    )
    dense_pass = _SearchPass(
        intact_runs, rule.intact_words, rule.rare_holders, min_rare_seeds, defers=True
    )
    joint_pass = _SearchPass(
        joint_seeds, rule.intact_words, rule.rare_holders, least_anchors=1
    )
    spark = texts.sparkSession
    results = []
    padding = max(rule.max_gap, rule.margin + _TILE_WORDS) + 1

    segment_rows = build_segments(texts, rule.min_words, padding)
    with bucketed(segment_rows, "segment", _choose_bucket_count(texts)) as segments:
        annotated = segments._replace(rows=segments.rows.withColumn("pairs", lit(0)))
        for search_pass in (minimizer_pass, dense_pass, joint_pass):
            with working_tables(spark) as materialize:
                chains = materialize(_find_chains(annotated, search_pass, rule))
                aligned = _align_chains(
                    segments, chains.where(isnotnull("anchors")), rule
                )
                results.append(
                    materialize_result(aligned).withColumn("search", lit(len(results)))
                )
                if search_pass is not joint_pass:
                    annotations = materialize_result(
                        _build_segment_annotations(union_all(results), chains)
                    )
                    annotated = segments.joined(annotations, how="left")
    return union_all(results)


def _choose_bucket_count(texts: DataFrame) -> int:
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(total_bytes / _BUCKET_BYTES),
        min(total_bytes // _LEAST_BUCKET_BYTES, 2 * parallelism),
        1,
    )


def _build_segment_annotations(passages: DataFrame, chains: DataFrame) -> DataFrame:
    """Collect passage ``starts`` and ``ends``, ``frequent`` seeds and their ``pairs`` count by segment."""
    spans = passages.groupBy("segment").agg(
        collect_list("start").alias("starts"),
        collect_list(col("start") + col("words")).alias("ends"),
    )
    return spans.join(
        chains.select("segment", "frequent", "pairs").dropna(), "segment", "full"
    )


def _find_chains(
    segments: BucketedTable, search_pass: _SearchPass, rule: PassageConfig
) -> DataFrame:
    """Return one row per chain with its ``words``, plus one per segment for deferred ``frequent`` seeds."""
    seeder = partial(search_pass.seeder, rule=rule)

    def chain_partition(batches: Batches) -> Iterator[ColumnDict]:
        for segment, row in iter_segments(batches):
            rare, frequent = decode_anchors(
                unpack_array(row["replies"], np.uint64), seeder(segment)
            )
            anchors = (
                rare if search_pass.defers else Anchors(*np.hstack([rare, frequent]))
            )
            yield _fill_default_columns(
                segment, _build_chain_columns(segment, anchors, search_pass, rule)
            )
            if search_pass.defers:
                offsets = frequent.at.astype(np.int32)
                pair_counts = offsets.searchsorted(
                    offsets + rule.min_words
                ) - np.arange(len(offsets))
                yield _fill_default_columns(
                    segment,
                    {"frequent": [offsets.tobytes()], "pairs": [pair_counts.sum()]},
                )

    estimated_seeds = (
        segments.rows.agg(F.sum(col("places") + zeroifnull("pairs"))).first()[0] or 0
    )
    seed_matches = join_seeds(
        segments.rows, seeder, estimated_seeds, search_pass.rare_holders
    )
    matched_segments = segments.joined(
        seed_matches, listagg("replies").alias("replies")
    )
    return map_batches(matched_segments.rows, chain_partition, _to_ddl(_CHAIN_FIELDS))


def _fill_default_columns(segment: Segment, columns: ColumnDict) -> ColumnDict:
    num_rows = len(next(iter(columns.values())))
    null_columns = {
        name: [None] * num_rows for name in _CHAIN_FIELDS.keys() - columns.keys()
    }
    return null_columns | columns | {"segment": np.full(num_rows, segment.number)}


def _build_chain_columns(
    segment: Segment, anchors: Anchors, search_pass: _SearchPass, rule: PassageConfig
) -> ColumnDict:
    parts = segment.part_at(anchors.at)
    length = search_pass.seed_words
    is_earlier = anchors.source < segment.parts["origin"][parts]
    offsets = anchors.at[is_earlier]
    source_offsets = anchors.source[is_earlier]
    parts = parts[is_earlier]
    # A seed at the edge of a known passage may be a longer passage's only anchor in uncovered text.
    at_edge = segment.covered[offsets] | segment.covered[offsets + length - 1]
    weights = np.where(at_edge, 1, 1 / search_pass.least_anchors)
    matches, sizes = chain_groups(
        cluster_anchors(parts, offsets, source_offsets, weights, length, rule), rule
    )

    chain_offsets = lengths_to_offsets(sizes)
    chain_starts = matches[chain_offsets[:-1], :2]
    match_ends = matches[:, :2] + matches[:, 2:]
    start, source_start = (chain_starts - rule.margin).T
    end, source_end = (
        np.maximum.reduceat(match_ends, chain_offsets[:-1]) + rule.margin
    ).T
    source_start = source_start - source_start % _TILE_WORDS
    matches[:, :2] -= np.repeat(np.column_stack([start, source_start]), sizes, axis=0)
    word_offsets = lengths_to_offsets(end - start)
    words = segment.words[
        np.arange(word_offsets[-1]) + np.repeat(start - word_offsets[:-1], end - start)
    ]
    part = {
        name: values[segment.part_at(chain_starts[:, 0])]
        for name, values in segment.parts.items()
    }
    return {name: part[name] for name in DOC_KEY} | {
        "first": start,
        "first_word": start - part["first"] + part["skipped"],
        "source_first": source_start,
        "source_end": source_end + -source_end % _TILE_WORDS,
        "words": to_binary_array(words, word_offsets),
        "anchors": to_binary_array(
            matches.astype(np.int32), chain_offsets * len(Match._fields)
        ),
    }


def _fetch_excerpts(segments: BucketedTable, chains: DataFrame) -> DataFrame:
    """Fetch the words and source document of each distinct source range that ``chains`` reference."""
    column_names = (*_EXCERPT_KEY, "source_doc", "source_first_word", "source_words")

    def extract_excerpts(batches: Batches) -> Iterator[ColumnDict]:
        for segment, row in iter_segments(batches):
            starts, ends = (
                field.to_numpy() for field in row["wanted"].values.flatten()
            )
            base = segment.number << SEGMENT_BITS
            part = {
                name: values[segment.part_at(starts - base)]
                for name, values in segment.parts.items()
            }
            local_ranges = zip(starts - base, ends - base, strict=True)
            words = [segment.words[start:end].tobytes() for start, end in local_ranges]
            start_words = starts - base - part["first"] + part["skipped"]
            yield dict(
                zip(
                    column_names,
                    (starts, ends, part["doc"], start_words, words),
                    strict=True,
                )
            )

    source_segment = shiftright("source_first", SEGMENT_BITS).alias("segment")
    source_ranges = (
        chains.select(*_EXCERPT_KEY).distinct().select(source_segment, *_EXCERPT_KEY)
    )
    requested_segments = segments.joined(
        source_ranges, collect_list(struct(*_EXCERPT_KEY)).alias("wanted")
    )
    schema = _to_ddl(dict.fromkeys(column_names, "long") | {"source_words": "binary"})
    return map_batches(requested_segments.rows, extract_excerpts, schema)


def _align_chains(
    segments: BucketedTable, chains: DataFrame, rule: PassageConfig
) -> DataFrame:
    """Align ``chains`` and return the resulting passages with their segment offsets and word indices."""

    def iter_passages(chain: dict) -> Iterator[tuple]:
        words, source_words = (
            np.frombuffer(chain[name], np.uint32) for name in ("words", "source_words")
        )
        anchors = np.frombuffer(chain["anchors"], np.int32).reshape(-1, 3).tolist()
        seeds = list(map(Match._make, anchors))
        # No word hashes to 0 or 1, so padding the source with 1 keeps the two paddings from matching.
        for alignment in align_chain(words, np.maximum(source_words, 1), seeds, rule):
            yield (
                *(chain[name] for name in ("segment", *DOC_KEY, "source_doc")),
                *(
                    chain["first"] + alignment.start,
                    chain["first_word"] + alignment.start,
                ),
                *(
                    alignment.end - alignment.start,
                    chain["source_first_word"] + alignment.source_start,
                ),
                alignment.identity,
            )

    def align_partition(batches: Batches) -> Iterator[ColumnDict]:
        for batch in batches:
            candidates = batch.filter(
                prefilter_pairs(batch["words"], batch["source_words"], rule)
            )
            if rows := [
                row for chain in candidates.to_pylist() for row in iter_passages(chain)
            ]:
                yield dict(zip(_ALIGNMENT_FIELDS, zip(*rows, strict=True), strict=True))

    joined = skew_safe_join(
        chains.drop("frequent"),
        _fetch_excerpts(segments, chains).hint("merge"),
        _EXCERPT_KEY,
    )
    return map_batches(
        joined.drop(*_EXCERPT_KEY), align_partition, _to_ddl(_ALIGNMENT_FIELDS)
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Collect the sorted ``passages`` of each ``DOC_KEY``, dropping any contained in another."""
    end = col("start_word") + col("words")
    tiebreakers = ("search", "source_doc_id", "source_start_word", desc("identity"))
    window = Window.partitionBy(*DOC_KEY).orderBy(
        "start_word", end.desc(), *tiebreakers
    )
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passage = struct(*[name for name in _PASSAGE_FIELDS if name in _ALIGNMENT_FIELDS])
    return (
        passages.withColumn("reached", coalesce(max_previous_end, lit(0)))
        .where(end > col("reached"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(passage)).alias("passages"))
    )


def _with_byte_offsets(texts: DataFrame, annotations: DataFrame) -> DataFrame:
    """Add to each passage in ``annotations`` its byte range within the text."""

    def compute_byte_offsets(batches: Batches) -> Iterator[ColumnDict]:
        for batch, text_slice in iter_text_slices(batches, _SLICE_BYTES):
            words, (_, text_offsets) = split_lowercase_words(text_slice), to_utf8_bytes(
                text_slice
            )
            passages = batch["passages"].flatten()
            row_indices = pc.list_parent_indices(batch["passages"]).to_numpy()
            fields = dict(zip(passages.type.names, passages.flatten(), strict=True))
            first_word = words.firsts[row_indices] + fields["start_word"].to_numpy()
            last_word = first_word + fields["words"].to_numpy() - 1
            fields["start_byte"] = (
                words.starts[first_word] - text_offsets[row_indices]
            ).astype(np.int32)
            fields["end_byte"] = (
                words.ends[last_word] - text_offsets[row_indices]
            ).astype(np.int32)
            structs = pa.StructArray.from_arrays(
                list(map(fields.get, _PASSAGE_FIELDS)), list(_PASSAGE_FIELDS)
            )
            list_offsets = np.searchsorted(
                row_indices, np.arange(len(batch) + 1)
            ).astype(np.int32)
            passage_lists = pa.ListArray.from_arrays(list_offsets, structs)
            yield {name: batch[name] for name in DOC_KEY} | {"passages": passage_lists}

    schema = f"{DOC_KEY_SCHEMA}, passages array<struct<{_to_ddl(_PASSAGE_FIELDS)}>>"
    joined = skew_safe_join(
        prefilter_by_keys(texts, annotations, DOC_KEY), annotations, DOC_KEY
    )
    return map_batches(joined, compute_byte_offsets, schema).distinct()


def _remove_passages(data: Column, passages: Column) -> Column:
    def extract_gap(index: Column) -> Column:
        start = coalesce(get(passages, index - 1)["end_byte"], lit(0))
        end = coalesce(get(passages, index)["start_byte"], F.length(data))
        return substring(data, start + 1, greatest(end - start, lit(0))).cast("string")

    return array_join(transform(sequence(lit(0), size(passages)), extract_gap), "")


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(map(" ".join, columns.items()))
