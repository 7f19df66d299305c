"""Predicates and cleanup helpers for string columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
)

from hitloom.model import TEXT_LIMITS

# Spreadsheets evaluate a cell as a formula when it starts with one of these characters.
_FORMULA_START = r"^[=+\-@\t\r]"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    # Build a balanced tree, because Spark's optimizer recurses once per level of a long chain.
    nodes = list(conditions) or [lit(False)]
    while len(nodes) > 1:
        nodes = [
            reduce(or_, nodes[start : start + 2]) for start in range(0, len(nodes), 2)
        ]
    return nodes[0]


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def contains_any(text: Column | str, terms: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``terms`` as a literal substring, ignoring case."""
    lower_text = lower(text)
    return any_of(lower_text.contains(term.lower()) for term in terms)


def matches_wildcard(text: Column | str, pattern: str) -> Column:
    """Check whether ``text`` matches ``pattern``; a leading or trailing ``*`` is a wildcard."""
    text = as_column(text)
    literal = pattern.removeprefix("*").removesuffix("*")
    if pattern.startswith("*"):
        return (
            text.contains(literal) if pattern.endswith("*") else text.endswith(literal)
        )
    return text.startswith(literal) if pattern.endswith("*") else text == literal


def strip_www(host: Column | str) -> Column:
    """Remove a leading ``www.`` from ``host``."""
    return regexp_replace(host, r"^www\.", "")


def looks_like_formula(text: Column | str) -> Column:
    """Check whether a spreadsheet would evaluate ``text`` as a formula."""
    return as_column(text).rlike(_FORMULA_START)


def escape_formula(text: Column | str) -> Column:
    """Prefix formula-like ``text`` with a single quote to prevent CSV injection."""
    return regexp_replace(text, _FORMULA_START, "'$0")


def truncate_to_column_limits(**columns: Column | str) -> dict[str, Column]:
    """Truncate each value to the maximum length of the stored column with the same name."""
    return {
        name: substring(value, 1, TEXT_LIMITS[name]) for name, value in columns.items()
    }
