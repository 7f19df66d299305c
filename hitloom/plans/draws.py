"""Deterministic pseudorandom ordering and sampling for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, lit, zeroifnull

from hitloom.plans.reshape import union_all
from hitloom.plans.scans import RunningAggregate, running_count, window_scan
from hitloom.session import materialize, get_shuffle_partitions

_OVERSAMPLE_ROWS = 40
_WIDENING_FACTOR = 8


def rank_by_draw(
    df: DataFrame,
    keys: Sequence[str],
    ties: Sequence[str],
    weight: Column | int = 1,
    quota: str | None = None,
) -> DataFrame:
    """Add ``rank`` by descending ``draw``, and ``before``, the total weight of preceding rows.

    ``draw`` is a hash-derived number from 0 to 1, so equal-width ranges split any group into evenly
    sized blocks. Block totals determine each block's offset, which avoids sorting a whole group.
    With a ``quota`` column, a group is truncated once its cumulative weight reaches the quota, and
    later blocks are not sorted.
    """
    group_keys = [*keys, quota] if quota else list(keys)
    block_keys = [*group_keys, "_block"]
    num_blocks = get_shuffle_partitions(df.sparkSession)
    df = df.withColumns(
        {"_block": floor(col("draw") * num_blocks), "_weight": lit(weight)}
    )

    block_totals = df.groupBy(*block_keys).agg(
        count("*").alias("_rows"), F.sum("_weight").alias("_weight")
    )
    offsets = window_scan(
        block_totals,
        group_keys,
        [desc("_block")],
        _rows_through=RunningAggregate("sum", "_rows"),
        _weight_through=RunningAggregate("sum", "_weight"),
    ).select(
        *block_keys,
        (col("_rows_through") - col("_rows")).alias("rank"),
        (col("_weight_through") - col("_weight")).alias("before"),
    )
    within_quota = col("before") < col(quota) if quota else lit(True)
    scanned = window_scan(
        df.join(offsets.where(within_quota), block_keys),
        block_keys,
        [desc("draw"), *ties],
        _rows_through=running_count(),
        _weight_through=RunningAggregate("sum", "_weight"),
    )
    ranked = scanned.withColumns(
        {
            "rank": col("rank") + col("_rows_through"),
            "before": col("before") + col("_weight_through") - col("_weight"),
        }
    )
    return ranked.where(within_quota).drop(
        "_block", "_weight", "_rows_through", "_weight_through"
    )


def prefilter_sample_candidates(
    candidates: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    keys: Sequence[str],
    draw: Column,
    quota: str,
    weight: Column | int = 1,
    density: Column | int = 1,
) -> DataFrame:
    """Return the group-candidate pairs that could be sampled, with their ``draw``.

    Groups are joined to ``candidates`` on the ``on`` columns. Only the draw is computed for every
    pair: a pair is kept if its draw falls in a top range expected to hold twice the ``quota``. The
    probability of falling in that range is roughly the row's ``density`` times the range width.
    Groups below quota are retried with a wider range, so :func:`rank_by_draw` selects the same
    rows as it would from all pairs.
    """
    weight = lit(weight)
    weight_stats = candidates.groupBy(*on).agg(
        F.sum(weight * density).alias("_supply"), avg(weight).alias("_typical")
    )
    width = (2 * col(quota) + _OVERSAMPLE_ROWS * col("_typical")) / col("_supply")
    pending = groups.join(weight_stats, list(on)).select(
        *groups.columns, width.alias("_width")
    )
    completed = []
    while True:
        pending = materialize(pending)
        pairs = candidates.join(pending, list(on)).withColumn("draw", draw)
        sampled = materialize(
            pairs.where(col("draw") >= 1 - col("_width")).drop("_width")
        )
        sampled_weights = sampled.groupBy(*keys).agg(F.sum(weight).alias("_found"))
        needs_retry = (zeroifnull("_found") < col(quota)) & (col("_width") < 1)
        retry_groups = (
            pending.join(sampled_weights, list(keys), "left")
            .where(needs_retry)
            .drop("_found")
        )
        if retry_groups.isEmpty():
            return union_all([*completed, sampled])
        completed.append(sampled.join(retry_groups, list(keys), "left_anti"))
        pending = retry_groups.withColumn("_width", col("_width") * _WIDENING_FACTOR)
