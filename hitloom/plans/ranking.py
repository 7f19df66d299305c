"""Helpers for top-k ranking, deduplication, pagination and percentages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
    try_multiply,
    xxhash64,
)

from hitloom.session import get_shuffle_partitions


@dataclass(frozen=True)
class Pages:
    """Pagination settings: a range of consecutive pages and a cap on the reported row count."""

    first: int = 1
    count: int = 1
    size: int = 20
    max_total: int = 10_000

    def __post_init__(self) -> None:
        if min(self.first, self.count, self.size, self.max_total) < 1:
            raise ValueError("Page numbers and sizes start at 1.")


FIRST_PAGE = Pages()


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Return up to ``limit`` rows per group after skipping ``offset``, with a 1-based ``rank``.

    Spark applies the rank limit within each task before the shuffle, which keeps skewed groups
    small. That only applies up to ``windowGroupLimitThreshold``; above it, a salted pass is used.
    """
    max_rank = offset + limit
    spark = df.sparkSession

    def rank_and_limit(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates_df.withColumn("rank", rank).where(col("rank") <= max_rank)

    if max_rank > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))
        df = rank_and_limit(df, *keys, salt).drop("rank")
    ranked_df = rank_and_limit(df, *keys)
    return ranked_df.where(col("rank") > offset) if offset else ranked_df


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_k(df, keys, order, 1).drop("rank")


def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row for each combination of ``keys``.

    For wide rows this is faster than ``dropDuplicates``, which aggregates every column.
    """
    return first_per_group(df, keys, keys[-1:])


def paginate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], pages: Pages
) -> DataFrame:
    """Return each group's requested pages with ``rank``, ``page``, ``total`` and ``is_capped``."""
    pages_df = top_k(
        df, keys, order, pages.count * pages.size, (pages.first - 1) * pages.size
    )
    row_count = F.count("*")
    totals_df = df.groupBy(*keys).agg(
        least(row_count, lit(pages.max_total)).alias("total"),
        (row_count >= pages.max_total).alias("is_capped"),
    )
    page = ceil(col("rank") / pages.size).cast("int")
    return pages_df.withColumn("page", page).join(totals_df, list(keys))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def percent_of_total(measure: str, keys: Sequence[str]) -> Column:
    """Return each row's percentage of its group total, or 0 if the total is zero.

    Use only on rankings that are already limited to their top rows.
    """
    total = F.sum(measure).over(Window.partitionBy(*keys))
    return coalesce(percentage(measure, total), lit(0.0))
