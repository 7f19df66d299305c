"""Skew-safe lookup joins and Bloom filter prefiltering for fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

_BLOOM_FILTER_WORDS = 1 << 20


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with few rows per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
    lookup just aggregated by ``keys`` is already partitioned by them, so the split would be skipped
    and a hot key would stay in one task. Adding the key hash to the join keys forces a shuffle of
    the lookup and lets both sorts compare a number before any strings. Spark still decides whether
    to broadcast, based on the lookup's measured size.
    """
    key_hash = xxhash64(*keys)
    left = df.withColumn("_key", key_hash)
    right = lookup.withColumn("_key", key_hash)
    return left.join(right, ["_key", *keys], how).drop("_key")


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``df`` whose keys occur in ``lookup``, tolerating skew on either side."""
    return skew_safe_join(
        df, lookup.select(*keys).distinct(), keys, "left_semi"
    ).select(*df.columns)


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows whose keys are absent from ``lookup``, without shuffling ``df``.

    Use this before an exact join or aggregation so its cost scales with the size of ``lookup``.
    The keys are hashed into a broadcast Bloom filter of up to about a million 64-bit words.
    """
    return split_by_keys(df, lookup, keys)[0]


def split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches; see :func:`prefilter_by_keys`."""
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"{hash_sql} & {_BLOOM_FILTER_WORDS - 1}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (32, 40)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return tuple(
        df.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )
