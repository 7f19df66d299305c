"""Helpers missing from Spark's array functions: let bindings and prefix sums."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    lit,
    sequence,
    size,
    transform,
    when,
)

_BLOCK_SIZE = 512


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once however often ``body`` references it."""
    return transform(array(expr), body)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array, with a leading 0.

    Appending to an array copies it, so the sums are accumulated in blocks.
    """

    def append_sum(acc: Column, number: Column) -> Column:
        return concat(acc, array(element_at(acc, -1) + number))

    def accumulate_blocks(values: Column) -> Column:
        def append_block(acc: Column, offset: Column) -> Column:
            block_sums = aggregate(
                F.slice(values, offset + 1, _BLOCK_SIZE),
                F.slice(acc, -1, 1),
                append_sum,
            )
            return concat(acc, F.slice(block_sums, 2, _BLOCK_SIZE))

        offsets = sequence(lit(0), size(values), lit(_BLOCK_SIZE))
        return aggregate(offsets, array(lit(0)).cast("array<int>"), append_block)

    return let(
        numbers, lambda values: when(values.isNotNull(), accumulate_blocks(values))
    )
