"""Typed filter conditions on custom properties."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    exists,
    lit,
    posexplode,
    replace,
    size,
    when,
)

from hitloom.functions.json_values import as_variant_array, parse_strict, text_of
from hitloom.functions.text import all_of, holds
from hitloom.functions.times import local_date
from hitloom.model import DataType
from hitloom.operators.scope import TEXT_OPERATORS, build_text_predicate

_NUMBER_OPERATORS = {
    "eq": operator.eq,
    "neq": operator.ne,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}
_DATE_OPERATORS = {"before": operator.lt, "after": operator.gt, "on": operator.eq}
_OPERATORS = {
    DataType.NUMBER: tuple(_NUMBER_OPERATORS),
    DataType.DATE: tuple(_DATE_OPERATORS),
    DataType.ARRAY: ("has", "lacks"),
}


def has_type(*data_types: DataType) -> Column:
    """Check whether a property row has one of the given data types."""
    return col("data_type").isin(*data_types)


def property_value_as_text() -> Column:
    """Return a property's string value, stripping the ``.0000`` suffix from whole numbers."""
    number_text = replace("string_value", lit(".0000"))
    return when(has_type(DataType.NUMBER), number_text).otherwise(col("string_value"))


@dataclass(frozen=True)
class PropertyFilter:
    """A filter condition on the property ``key``.

    A property that is missing, null or of another type never matches, even with a negated
    operator. Without a ``data_type``, values of any type are compared as text.
    """

    key: str
    operator: str
    value: str | tuple[str, ...] | float | date
    data_type: DataType | None = None

    def __post_init__(self) -> None:
        supported = _OPERATORS.get(self.data_type, TEXT_OPERATORS)
        if self.operator not in supported:
            raise ValueError(
                f"Unknown operator {self.operator!r}; choose one of {supported}."
            )

    def condition(self, time_zone: str = "UTC") -> Column:
        """Build the predicate for a property row, comparing dates in ``time_zone``."""
        is_applicable = col("data_key") == self.key
        if self.data_type:
            is_applicable &= has_type(self.data_type)
        if self.data_type == DataType.NUMBER:
            value_matches = _NUMBER_OPERATORS[self.operator](
                col("number_value"), self.value
            )
        elif self.data_type == DataType.DATE:
            value_matches = _DATE_OPERATORS[self.operator](
                local_date("date_value", time_zone), self.value
            )
        elif self.data_type == DataType.ARRAY:
            elements = as_variant_array(
                parse_strict(when(is_applicable, col("string_value")))
            )
            contains_value = holds(
                exists(elements, lambda element: text_of(element) == self.value)
            )
            value_matches = (
                contains_value if self.operator == "has" else ~contains_value
            )
        else:
            value_matches = build_text_predicate(
                property_value_as_text(), self.operator, self.value
            )
        return is_applicable & value_matches


def match_property_filters(
    properties: DataFrame,
    entity_keys: Sequence[str],
    filters: Mapping[str, Sequence[PropertyFilter]],
    time_zone: str = "UTC",
) -> DataFrame:
    """Return the events or visitors that match any filter set, with the matched names in ``met``.

    All sets are evaluated in one scan, and only rows matching at least one condition are shuffled.
    """
    unique_filters = list(
        dict.fromkeys(item for filter_set in filters.values() for item in filter_set)
    )
    match_flags = array(*[item.condition(time_zone) for item in unique_filters])
    matched_names = [
        when(
            all_of(
                bool_or(col("number") == unique_filters.index(item))
                for item in filter_set
            ),
            name,
        )
        for name, filter_set in filters.items()
    ]
    return (
        properties.where(
            col("data_key").isin(sorted({item.key for item in unique_filters}))
        )
        .select(*entity_keys, posexplode(match_flags).alias("number", "verdict"))
        .where("verdict")
        .groupBy(*entity_keys)
        .agg(array_compact(array(*matched_names)).alias("met"))
        .where(size("met") > 0)
    )
