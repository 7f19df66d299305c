"""Strictly typed accessors for JSON values stored as Spark variants.

Clients can send any JSON type in any field, and a cast would silently coerce ``"1"`` or ``true``
to a number. These accessors return null unless the value has the requested type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    is_variant_null,
    lit,
    octet_length,
    regexp_extract,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hitloom.functions.arrays import let
from hitloom.functions.json_text import (
    MAX_PLAIN_LENGTH,
    is_valid_json,
    truncate_to_parser_limits,
)
from hitloom.functions.text import as_column, holds


def parse_strict(text: Column | str) -> Column:
    """Parse ``text`` as a variant; null unless the entire string is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array with its own hash appended as a sentinel element.

    Valid JSON that exceeds the parser's depth or token length limits is parsed after applying
    :func:`truncate_to_parser_limits`. Values to be stored are extracted from the raw text instead.
    """

    def parse(json_str: Column) -> Column:
        sentinel = xxhash64(json_str)
        wrapped = try_parse_json(
            concat(lit("["), json_str, lit(","), sentinel, lit("]"))
        )

        def unwrap(pair: Column) -> Column:
            return when(
                try_variant_get(pair, "$[1]", "bigint") == sentinel, member(pair, "[0]")
            )

        may_exceed_limits = (octet_length(json_str) > MAX_PLAIN_LENGTH) & is_valid_json(
            json_str
        )
        truncated = when(
            may_exceed_limits, try_parse_json(truncate_to_parser_limits(json_str))
        )
        return coalesce(let(wrapped, unwrap), truncated)

    return let(as_column(text), parse)


def is_json_object_text(text: Column) -> Column:
    """Check whether ``text`` is a single JSON object, regardless of depth or number length."""
    return is_object(parse_strict(text))


def member(value: Column, path: str) -> Column:
    """Return the variant at a dotted ``path``: SQL null if missing, variant null if JSON null."""
    return try_variant_get(
        value, f"${path}" if path[0] == "[" else f"$.{path}", "variant"
    )


def is_non_null(value: Column) -> Column:
    """Check whether ``value`` is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether ``value`` is a JSON object."""
    return value.try_cast("struct<any: variant>").isNotNull()


def is_true(value: Column) -> Column:
    """Check whether ``value`` is the JSON literal ``true``."""
    return holds(to_json(value) == "true")


def as_variant_array(value: Column) -> Column:
    """Return the elements of a JSON array as variants."""
    return value.try_cast("array<variant>")


def text_of(value: Column) -> Column:
    """Return the value of a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def number_of(value: Column) -> Column:
    """Return the value of a JSON number as a double."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_integer(value: Column) -> Column:
    """Return a JSON number as a bigint if it has no fraction or exponent."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def integer_or_digits(value: Column) -> Column:
    """Return a JSON integer or a digits-only JSON string as a bigint."""
    digits = regexp_extract(text_of(value), r"^[0-9]+\z", 0)
    return coalesce(as_integer(value), digits.try_cast("bigint"))


def array_elements_as_strings(json_text: Column) -> Column:
    """Return the elements of a JSON array, with strings decoded and other types as compact JSON.

    Uses ``from_json`` to preserve key order, because variants sort object keys.
    """
    is_array = as_variant_array(parse_strict(json_text)).isNotNull()
    return when(is_array, from_json(json_text, "array<string>"))
