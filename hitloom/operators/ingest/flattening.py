"""Flatten free-form JSON properties into typed rows with dotted keys, entirely in the JVM.

Each object is parsed as a variant and expanded level by level. Variants sort keys and round
numbers, so arrays and numbers are replaced with placeholders before parsing: an array becomes its
index in the split JSON text, ``[3]``, and a number becomes its original literal, ``["2.50"]``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    format_string,
    inline,
    least,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substring,
    transform,
    variant_get,
    when,
)

from hitloom.functions.arrays import let
from hitloom.functions.json_text import (
    LITERAL_PATTERN,
    NUMBER,
    STRING,
    split_at_depth,
    normalize_json,
)
from hitloom.functions.json_values import is_object, is_json_object_text, parse_strict
from hitloom.functions.text import truncate_to_column_limits
from hitloom.functions.times import format_iso8601
from hitloom.model import TEXT_LIMITS, DataType
from hitloom.plans.reshape import evaluate_once

PROPERTY_COLUMNS = (
    "data_key",
    "data_type",
    "string_value",
    "number_value",
    "date_value",
)

# Strings stored as dates: ISO 8601 timestamps with optional milliseconds and time zone.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{3})?)(Z|\+\d\d:\d\d)?\z"
)
# Each nesting level adds at least a dot, so keys reach the column length limit by this depth.
_MAX_KEY_DEPTH = TEXT_LIMITS["data_key"] + 1
_MEMBERS_SCHEMA = "array<struct<key: string, value: variant>>"


def flatten_properties(
    df: DataFrame, json_column: str, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row of ``PROPERTY_COLUMNS`` per leaf of the JSON object in ``json_column``."""
    text = col(json_column)
    leaves = when(is_json_object_text(text), leaves_of(text))
    return property_rows(df.withColumn("leaves", evaluate_once(leaves)), keep_columns)


def property_rows(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode the ``leaves`` column from :func:`leaves_of` into rows of ``PROPERTY_COLUMNS``.

    Types are inferred per value. Arrays and nulls remain JSON text. Oversized JSON text is dropped
    rather than truncated, because a truncated array could not be parsed again.
    """
    kind = col("kind")
    text = col("text")
    date_value = col("date_value")
    text_with_zone = when(text.rlike(r"[Z+]"), text).otherwise(concat(text, lit("Z")))
    leaves = df.select(*keep_columns, inline("leaves")).withColumns(
        {
            "number_value": when(kind == "number", text.try_cast("decimal(22,4)")),
            "date_value": when(
                text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp")
            ),
        }
    )
    truncated = truncate_to_column_limits(data_key="key", string_value=text)
    data_type = (
        when(kind == "number", DataType.NUMBER)
        .when(kind == "boolean", DataType.BOOLEAN)
        .when(kind == "json", DataType.ARRAY)
        .when(date_value.isNotNull(), DataType.DATE)
        .otherwise(DataType.TEXT)
    )
    string_value = when(kind == "number", col("number_value").cast("string")).otherwise(
        coalesce(
            format_iso8601(date_value, milliseconds=True), truncated["string_value"]
        )
    )
    typed = leaves.withColumns(
        truncated | {"data_type": data_type, "string_value": string_value}
    )
    return typed.select(*keep_columns, *PROPERTY_COLUMNS)


def leaves_of(object_text: Column) -> Column:
    """Return the ``key``, ``kind`` and ``text`` of each leaf of a valid JSON object, at any depth.

    For duplicate keys in an object the last value wins, down to the depth where keys are truncated.
    An array is a single leaf that preserves all its elements and their keys in the original order.
    """

    def extract_leaves(pieces: Column) -> Column:
        outline = array_join(transform(pieces, _with_placeholders), "")
        return transform(
            let(outline, _flatten_members),
            lambda leaf: _to_typed_property(leaf, pieces),
        )

    return when(
        object_text.isNotNull(),
        let(split_at_depth(object_text, "[]", 0), extract_leaves),
    )


def _with_placeholders(piece: Column, position: Column) -> Column:
    next_number_pattern = rf'\G((?:[^"0-9-]++|{STRING})*+)({NUMBER})'
    is_array = position % 2 == 1
    return when(is_array, concat(lit("["), position, lit("]"))).otherwise(
        regexp_replace(piece, next_number_pattern, '$1["$2"]')
    )


def _flatten_members(outline: Column) -> Column:
    """Return the dotted ``key`` and the ``value`` of every non-object member."""

    def get_children(parent: Column) -> Column:
        def build_child(entry: Column) -> Column:
            key = substring(
                concat_ws(".", parent.key, entry.key), 1, TEXT_LIMITS["data_key"]
            )
            return struct(key.alias("key"), entry.value.alias("value"))

        return transform(
            map_entries(parent.value.cast("map<string, variant>")), build_child
        )

    def expand_level(acc: Column, _: Column) -> Column:
        def split_members(members: Column) -> Column:
            objects = F.filter(members, lambda member: is_object(member.value))
            leaves = concat(
                acc.leaves, F.filter(members, lambda member: ~is_object(member.value))
            )
            return struct(objects.alias("objects"), leaves.alias("leaves"))

        next_level = let(flatten(transform(acc.objects, get_children)), split_members)
        return when(size(acc.objects) > 0, next_level).otherwise(acc)

    brace_count = octet_length(outline) - octet_length(replace(outline, lit("{")))
    depth_limited = when(
        brace_count > _MAX_KEY_DEPTH, _collapse_deep_objects(outline)
    ).otherwise(outline)
    root = array(struct(lit(None), parse_strict(depth_limited)))
    initial = struct(root, array()).cast(
        f"struct<objects: {_MEMBERS_SCHEMA}, leaves: {_MEMBERS_SCHEMA}>"
    )
    levels = array_repeat(lit(0), least(brace_count, lit(_MAX_KEY_DEPTH + 1)))
    return aggregate(levels, initial, expand_level).leaves


def _collapse_deep_objects(outline: Column) -> Column:
    """Replace each object nested beyond ``_MAX_KEY_DEPTH`` with a flat object of numbered leaves."""
    leaf_pattern = lit(rf"{STRING}\s*+:\s*+({STRING}|{LITERAL_PATTERN}|\[[^\]]*+\])?")

    def flatten_piece(piece: Column, position: Column) -> Column:
        values = array_remove(regexp_extract_all(piece, leaf_pattern, 1), "")
        members = transform(values, lambda value, i: format_string('"%d":%s', i, value))
        flat_object = concat(lit("{"), array_join(members, ","), lit("}"))
        return when(position % 2 == 1, flat_object).otherwise(piece)

    return array_join(
        transform(split_at_depth(outline, "{}", _MAX_KEY_DEPTH), flatten_piece), ""
    )


def _to_typed_property(leaf: Column, pieces: Column) -> Column:
    def build_entry(kind: str, text: Column) -> Column:
        return struct(
            leaf.key.alias("key"), lit(kind).alias("kind"), text.alias("text")
        )

    def sanitize_number(number: Column) -> Column:
        """Convert extreme values via double; decimal casts fail or stall on huge exponents."""
        as_double = number.try_cast("double")
        return when(F.abs(as_double).between(1e-9, 1e19), number).otherwise(
            as_double.cast("string")
        )

    def null_if_too_long(text: Column) -> Column:
        return when(length(text) <= TEXT_LIMITS["string_value"], text)

    def convert_by_type(type_name: Column) -> Column:
        content = leaf.value.cast("string")
        placeholder = variant_get(leaf.value, "$[0]", "string")
        array_json = let(
            normalize_json(pieces[placeholder.cast("int")]), null_if_too_long
        )
        return (
            when(type_name == "STRING", build_entry("text", content))
            .when(type_name == "BOOLEAN", build_entry("boolean", content))
            .when(
                type_name == "ARRAY<STRING>",
                build_entry("number", let(placeholder, sanitize_number)),
            )
            .when(type_name == "ARRAY<BIGINT>", build_entry("json", array_json))
            .otherwise(build_entry("json", lit("null")))
        )

    return let(schema_of_variant(leaf.value), convert_by_type)
