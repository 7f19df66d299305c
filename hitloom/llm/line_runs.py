"""Deduplicate repeated runs of lines using a suffix array over line hashes.

A unique line cannot be part of a repeat, so the corpus is split into *segments* of consecutive
repeated lines, and identical segments are sorted only once. In the suffix array, suffixes that
share a long enough prefix are adjacent and form an LCP interval. The first occurrence of that
prefix in the corpus is kept.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hitloom.functions.text import any_of
from hitloom.llm.documents import (
    DOC_KEY,
    eval_once,
    key_to_doc_id,
    to_keyed_text,
    merge_spans,
    rewritten,
    join_annotations,
)
from hitloom.llm.runtime import Materializer, stored, working_tables
from hitloom.llm.suffixes import lcp_intervals, build_suffix_array
from hitloom.plans.joins import skew_safe_join

# Match only newlines followed by a non-blank line, so blank lines attach to the preceding line.
_LINE_BREAK = r"\n(?=[ \t\r]*+[^ \t\r\n])"
_WHITESPACE = " \t\r\n"
_SUFFIX_KEY = ["sequence", "offset"]


@dataclass(frozen=True)
class RepeatThresholds:
    """Thresholds for treating a repeated run of lines as a duplicate.

    A run needs at least ``lines`` lines or at least ``chars`` characters, which excludes
    coincidental repeats. A run that occurs at least ``copies`` times qualifies at any length.
    """

    lines: int = 3
    chars: int = 50
    copies: int = 10

    def __post_init__(self) -> None:
        if self.lines < 1 or self.chars < 1:
            raise ValueError("A run needs at least one line and one character.")
        if self.copies < 2:
            raise ValueError("A repeat needs at least two copies.")


def remove_repeated_lines(
    docs: DataFrame,
    rule: RepeatThresholds = RepeatThresholds(),
    report: str | None = "removed_runs",
) -> DataFrame:
    """Remove runs of lines that also occur earlier, preserving all rows and columns of ``docs``.

    Occurrences are ordered by ``doc_id`` and then by line number, so the first occurrence of every
    line is kept. Lines are trimmed and compared by a 96-bit hash. Blank lines are not counted and
    are treated as part of the preceding line. The column named by ``report`` lists the removed runs
    as ``start`` (zero-based), ``lines`` and the ``source_doc_id`` where each first begins. An
    existing column of that name is overwritten.

    Null and blank texts are unchanged, and a fully duplicated text becomes empty. Rows with the
    same id and text are treated as one document and get the same result. Null ids sort last.
    """
    with working_tables(docs.sparkSession) as materialize:
        occurrences = materialize(
            _build_suffixes(_find_repeated_lines(docs, rule, materialize), rule)
        )
        matches = occurrences.join(
            _find_first_occurrences(occurrences, rule, materialize), _SUFFIX_KEY
        )
        duplicates = matches.where(_line_position() > col("first"))
        spans = duplicates.withColumn("end", col("start") + col("lines"))
        runs = merge_spans(spans, DOC_KEY, min_by("first.doc", "start").alias("source"))
        run_struct = struct(
            "start",
            (col("end") - col("start")).alias("lines"),
            key_to_doc_id("source").alias("source_doc_id"),
        )
        runs_by_doc = stored(
            runs.groupBy(*DOC_KEY).agg(
                sort_array(collect_list(run_struct)).alias("runs")
            )
        )

    runs, text = col("runs"), col("row.text")
    deduplicated_text = eval_once(
        split(text, _LINE_BREAK), lambda lines: _remove_line_runs(lines, runs)
    )
    cleaned_text = when(runs.isNull(), text).otherwise(deduplicated_text)
    return rewritten(
        join_annotations(docs, runs_by_doc),
        cleaned_text,
        report,
        coalesce(runs, array()),
    )


def _line_position() -> Column:
    return struct(*DOC_KEY, "start")


def _find_repeated_lines(
    docs: DataFrame, rule: RepeatThresholds, materialize: Materializer
) -> DataFrame:
    """Return the position, hash (``symbol``) and length (``chars``) of every repeated line.

    A line is flagged ``frequent`` if it occurs at least ``rule.copies`` times, which is true of
    every line in a frequent run.
    """
    exploded = to_keyed_text(docs).select(
        *DOC_KEY, posexplode(split("text", _LINE_BREAK))
    )
    # Trimming a set of characters decodes the whole line, so only trim lines that need it.
    raw_line = col("col")
    is_padded = any_of(
        raw_line.startswith(char) | raw_line.endswith(char) for char in _WHITESPACE
    )
    line = when(is_padded, btrim(raw_line, lit(_WHITESPACE))).otherwise(raw_line)
    trimmed = exploded.withColumn("line", line).where("line != ''")
    line_hash = struct(xxhash64("line").alias("high"), F.hash("line").alias("low"))
    columns = {"start": col("pos"), "symbol": line_hash, "chars": length("line")}
    lines = materialize(trimmed.withColumns(columns).select(*DOC_KEY, *columns))
    repeated_hashes = lines.groupBy("symbol").count().where("count > 1")
    # Duplicate rows represent one document, so deduplicate before recounting occurrences.
    occurrences = materialize(
        skew_safe_join(lines, repeated_hashes, ["symbol"], "left_semi").distinct()
    )
    frequent_hashes = (
        occurrences.groupBy("symbol").count().where(col("count") >= rule.copies)
    )
    with_counts = skew_safe_join(occurrences, frequent_hashes, ["symbol"], "left")
    return with_counts.withColumn("frequent", isnotnull("count")).drop("count")


def _build_suffixes(lines: DataFrame, rule: RepeatThresholds) -> DataFrame:
    """Represent each line as a suffix of its segment, keyed by the content hash ``sequence``.

    ``remaining`` is the suffix length, and ``needed`` is the minimum number of lines for a run
    starting here to meet a length threshold. Segments (``stretch``) that are too short and contain
    no frequent line are dropped.
    """
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    segment_window = Window.partitionBy(*DOC_KEY, "stretch")
    ordered_window = segment_window.orderBy("start")
    lookahead_window = segment_window.orderBy("chars_before").rangeBetween(
        0, rule.chars - 1
    )
    digests = [
        bit_xor(xxhash64(lit(half), "offset", "symbol"))
        .over(segment_window)
        .alias(half)
        for half in ("high", "low")
    ]
    has_min_chars = (
        F.sum("chars").over(segment_window) - col("chars_before") >= rule.chars
    )
    min_lines = least(
        lit(rule.lines), when(has_min_chars, count("*").over(lookahead_window))
    )
    return (
        lines.withColumn("stretch", col("start") - row_number().over(doc_window))
        .withColumn("offset", row_number().over(ordered_window) - 1)
        .withColumn("chars_before", F.sum("chars").over(ordered_window) - col("chars"))
        .withColumns(
            {
                "sequence": struct(*digests),
                "remaining": (count("*").over(segment_window) - col("offset")).cast(
                    "int"
                ),
                "needed": min_lines,
            }
        )
        .withColumn(
            "counts",
            bool_or(expr("frequent OR needed <= remaining")).over(segment_window),
        )
        .where("counts")
        .select(
            *DOC_KEY, "start", *_SUFFIX_KEY, "symbol", "remaining", "needed", "frequent"
        )
    )


def _find_first_occurrences(
    occurrences: DataFrame, rule: RepeatThresholds, materialize: Materializer
) -> DataFrame:
    """Return the shared ``lines`` count and ``first`` position for each suffix and LCP interval.

    LCP intervals are nested. Those deeper than ``rule.lines`` can be skipped, because each of their
    runs is covered by the shorter runs that start inside it.
    """
    by_suffix = occurrences.groupBy(
        *_SUFFIX_KEY, "symbol", "remaining", "needed", "frequent"
    )
    suffixes = materialize(by_suffix.agg(F.min(_line_position()).alias("first")))
    ranks, lcp_array = build_suffix_array(
        suffixes.select(*_SUFFIX_KEY, "symbol"), materialize
    )
    depths = F.filter(
        sequence(lit(1), least("remaining", lit(rule.lines))),
        lambda depth: (depth >= col("needed")) | (depth == 1) & col("frequent"),
    )
    # A suffix with no matching neighbour forms a singleton interval, shared by its exact copies.
    is_singleton = col("interval").isNull()
    members = materialize(
        suffixes.where("frequent OR needed <= remaining")
        .join(ranks, _SUFFIX_KEY)
        .withColumn("depth", explode(depths))
        .join(
            lcp_intervals(lcp_array, rule.lines, materialize), ["depth", "rank"], "left"
        )
        .select(
            *_SUFFIX_KEY,
            "first",
            "depth",
            is_singleton.alias("alone"),
            coalesce("interval", "rank").alias("interval"),
            coalesce("lcp", "remaining").alias("lcp"),
        )
    )
    interval_key = ["depth", "alone", "interval"]
    shared_runs = members.groupBy(*interval_key).agg(
        F.min("lcp").alias("lines"), F.min("first").alias("first")
    )
    return skew_safe_join(
        members.select(*_SUFFIX_KEY, *interval_key), shared_runs, interval_key
    ).drop(*interval_key)


def _remove_line_runs(lines: Column, runs: Column) -> Column:
    def get_gap_indices(run_index: Column) -> Column:
        prev_run = get(runs, run_index - 1)
        next_run = get(runs, run_index)
        start = coalesce(prev_run["start"] + prev_run["lines"], lit(0))
        end = coalesce(next_run["start"], size(lines))
        return when(start < end, sequence(start, end - 1)).otherwise(array())

    retained_indices = flatten(transform(sequence(lit(0), size(runs)), get_gap_indices))
    return array_join(transform(retained_indices, lambda index: lines[index]), "\n")
