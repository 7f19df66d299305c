"""Compute exact order statistics without holding a group's values in memory.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. This module counts the
values first and uses cumulative counts to look up the value at any position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from hitloom.plans.groups import ScanStrategy
from hitloom.plans.scans import WHOLE_PARTITION, RunningAggregate


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], strategy: ScanStrategy
) -> DataFrame:
    """Return cumulative counts per group and distinct ``value``, ready to aggregate by ``keys``.

    ``copies`` is the value's frequency, ``through`` is the count of non-null values up to and
    including it, and ``population`` is the group's total non-null count.
    """
    counts = df.groupBy(*keys, "value").agg(count("*").alias("copies"))
    non_null_count = when(isnotnull("value"), col("copies"))
    return strategy.scan(
        counts,
        keys,
        ["value"],
        through=RunningAggregate("sum", non_null_count),
        population=RunningAggregate("sum", non_null_count, WHOLE_PARTITION),
    )


def value_at(position: Column) -> Column:
    """Aggregate :func:`compute_value_positions` output to the value at zero-based ``position``."""
    return F.min(when(col("through") > position, col("value")))


def percentile(percent: int) -> Column:
    """Aggregate :func:`compute_value_positions` output to a linearly interpolated percentile.

    Uses decimal arithmetic so that equal percentiles compare equal when ranked.
    """
    scaled_position = f"(population - 1) * {percent:d}"
    lower = value_at(expr(f"{scaled_position} DIV 100"))
    upper = value_at(expr(f"({scaled_position} + 99) DIV 100"))
    fraction = expr(f"CAST(max({scaled_position}) % 100 AS decimal(2, 0)) * 0.01")
    return (lower + (upper - lower) * fraction).cast("double")
