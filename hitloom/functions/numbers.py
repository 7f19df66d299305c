"""Exact division, rounding and clamping."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, floor, lit, pmod, when


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def round_half_up(value: Column) -> Column:
    """Round to an integer like JavaScript's ``Math.round`` (-2.5 becomes -2); null on overflow."""
    return floor(value + 0.5).try_cast("int")


def clamp(value: Column, min_value: int, max_value: int) -> Column:
    """Clamp ``value`` to the inclusive range, preserving nulls."""
    return (
        when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )
