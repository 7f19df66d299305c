"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. :func:`range_scan` computes the same result
in parallel: it splits groups into consecutive blocks, scans each block independently, and carries
one summary row per block across block boundaries. Keys must be non-null, and the sort order must be
unique within a group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from hitloom.session import materialize, get_shuffle_partitions

WindowFrame = tuple[int, int]
THROUGH_CURRENT_ROW: WindowFrame = (Window.unboundedPreceding, Window.currentRow)
BEFORE_CURRENT_ROW: WindowFrame = (Window.unboundedPreceding, -1)
WHOLE_PARTITION: WindowFrame = (Window.unboundedPreceding, Window.unboundedFollowing)

_AGGREGATE_FUNCTIONS = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "last": partial(last, ignorenulls=True),
}
# Functions that merge a block's local result with the carry from preceding blocks.
_MERGE_FUNCTIONS = {
    "sum": lambda local, carry: coalesce(local + carry, local, carry),
    "min": least,
    "max": greatest,
    "last": coalesce,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of non-null values before the current row, through it, or over its whole group."""

    aggregate: Literal["sum", "min", "max", "last"]
    value: Column | str
    frame: WindowFrame = THROUGH_CURRENT_ROW


def running_count(
    condition: Column | bool = True, frame: WindowFrame = THROUGH_CURRENT_ROW
) -> RunningAggregate:
    """Count the rows in ``frame`` that satisfy ``condition``; the defaults give the row number."""
    return RunningAggregate("sum", when(lit(condition), 1).otherwise(0), frame)


def window_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates using a window. Each group must fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: _AGGREGATE_FUNCTIONS[spec.aggregate](spec.value).over(
                window.rowsBetween(*spec.frame)
            )
            for name, spec in columns.items()
        }
    )


def range_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to groups of any size by range-partitioning them into blocks."""
    partitioned_df = rows.repartitionByRange(
        2 * get_shuffle_partitions(rows.sparkSession), *keys, *order
    )
    numbered_df = partitioned_df.sortWithinPartitions(*keys, *order).withColumns(
        {"_block": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    # Range boundaries are nondeterministic, so materialize to give both consumers the same blocks.
    blocks_df = materialize(numbered_df)
    block_keys = [*keys, "_block"]

    def summarize_block(spec: RunningAggregate) -> Column:
        if spec.aggregate == "last":
            return max_by(spec.value, when(isnotnull(spec.value), col("_row")))
        return _AGGREGATE_FUNCTIONS[spec.aggregate](spec.value)

    def merge_carry(name: str, spec: RunningAggregate) -> Column:
        local, carry = col(name), col(f"_{name}")
        return (
            carry
            if spec.frame == WHOLE_PARTITION
            else _MERGE_FUNCTIONS[spec.aggregate](local, carry)
        )

    summaries_df = blocks_df.groupBy(*block_keys).agg(
        *[summarize_block(spec).alias(f"_{name}") for name, spec in columns.items()]
    )
    carry_specs = {
        f"_{name}": RunningAggregate(
            spec.aggregate,
            f"_{name}",
            WHOLE_PARTITION if spec.frame == WHOLE_PARTITION else BEFORE_CURRENT_ROW,
        )
        for name, spec in columns.items()
    }
    return (
        window_scan(blocks_df, block_keys, ["_row"], **columns)
        .join(window_scan(summaries_df, keys, ["_block"], **carry_specs), block_keys)
        .withColumns({name: merge_carry(name, spec) for name, spec in columns.items()})
        .drop("_block", "_row", *carry_specs)
    )
