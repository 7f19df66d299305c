"""Suffix array and longest common prefix (LCP) construction over many sequences by prefix doubling.

Suffixes are first ranked by their leading eight symbols. Each later round doubles the prefix length
by sorting the rank pairs of the two halves (Manber and Myers, 1993). Only distinct pairs are
sorted, so a frequent symbol or prefix does not become a hot key. The number of rounds is
logarithmic in the length of the longest prefix shared by distinct suffixes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    least,
    lit,
    sequence,
    zeroifnull,
    zip_with,
)

from hitloom.llm.runtime import Materializer, add_global_row_number

_INITIAL_PREFIX_LENGTH = 8
_END_SENTINEL = 0


class SuffixArray(NamedTuple):
    """Suffix ranks and their LCP array.

    ``ranks`` maps each ``sequence`` and ``offset`` to a 1-based ``rank``; equal suffixes share one.
    ``common`` maps each ``rank`` to ``lcp``, the length of its common prefix with the previous
    rank. Ranks with an LCP of zero are omitted.
    """

    ranks: DataFrame
    common: DataFrame


def build_suffix_array(symbols_df: DataFrame, materialize: Materializer) -> SuffixArray:
    """Sort the suffixes of a materialized table of ``sequence``, 0-based ``offset``, ``symbol``."""
    max_length = (symbols_df.agg(F.max("offset")).first()[0] or 0) + 1
    distinct_symbols = symbols_df.select("symbol").distinct()
    alphabet, num_ranks = add_global_row_number(
        distinct_symbols, ["symbol"], "rank", materialize
    )
    ranks = symbols_df.join(alphabet, "symbol").withColumn("head", col("rank"))
    window, levels, length = Window.partitionBy("sequence").orderBy("offset"), {}, 1
    while length < max_length:
        next_length = max(2 * length, _INITIAL_PREFIX_LENGTH)
        leads = (
            F.lead("rank", shift, _END_SENTINEL)
            for shift in range(length, next_length, length)
        )
        parts = array("rank", *(lead.over(window) for lead in leads)).alias("parts")
        prefixes = materialize(ranks.select("sequence", "offset", "head", parts))
        keys = ["head", "parts"]
        level, count = add_global_row_number(
            prefixes.select(keys).distinct(), keys, "rank", materialize
        )
        if count == num_ranks:
            break
        levels[length] = level
        ranks, num_ranks, length = prefixes.join(level, keys), count, next_length
    lcp_df = _compute_lcp(levels) if levels else alphabet.selectExpr("rank", "0 AS lcp")
    return SuffixArray(
        ranks.select("sequence", "offset", "rank"), lcp_df.where("lcp > 0")
    )


def lcp_intervals(
    lcp_df: DataFrame, max_depth: int, materialize: Materializer
) -> DataFrame:
    """Return the rank intervals sharing a prefix of length ``depth``, for 1 to ``max_depth``.

    Every ``rank`` in an interval has the same ``interval`` id. Its ``lcp`` is the common prefix
    length with an adjacent rank in the interval, so the minimum is the LCP of the whole interval.
    """
    rank = col("rank")
    depths = sequence(lit(1), least("lcp", lit(max_depth)))
    exploded = materialize(lcp_df.withColumn("depth", explode(depths)))
    numbered, _ = add_global_row_number(
        exploded, ["depth", "rank"], "number", materialize
    )
    endpoints = numbered.select(
        "depth",
        (rank - col("number")).alias("interval"),
        explode(array(rank - 1, rank)).alias("rank"),
        "lcp",
    )
    return endpoints.groupBy("depth", "interval", "rank").agg(F.min("lcp").alias("lcp"))


def _compute_lcp(levels: dict[int, DataFrame]) -> DataFrame:
    """Compute the LCP of adjacent ranks by counting equal parts, then descending into the mismatch.

    ``levels`` maps each round's part length to that round's ranks.
    """
    pairs = None
    for length, level in reversed(levels.items()):
        left, right = (level.toDF("head", f"of_{side}", side) for side in "ab")
        if pairs is None:
            # The inner join drops adjacent ranks with different first symbols, whose LCP is zero.
            pairs = right.withColumns(
                {"a": col("b") - 1, "rank": col("b"), "lcp": lit(0)}
            )
            pairs = pairs.join(left, ["head", "a"])
        else:
            pairs = pairs.join(left, "a", "left").join(right, "b", "left")
        num_equal = (
            array_position(zip_with("of_a", "of_b", lambda x, y: x == y), False) - 1
        )
        pairs = pairs.withColumn("equal", num_equal.cast("int")).select(
            "rank",
            *(get(f"of_{side}", "equal").alias(side) for side in "ab"),
            (col("lcp") + zeroifnull("equal") * length).alias("lcp"),
        )
    return pairs.select("rank", "lcp")
