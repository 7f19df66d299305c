"""Validate and split raw JSON text, with no limit on nesting depth or token length.

Spark's parsers reject an entire document over one long number or deeply nested array, and they
sort keys and round numbers in the documents they accept. These expressions avoid the parser: a
regex finds the brackets outside strings, and a prefix sum gives their nesting depth. Extracted
fragments are returned verbatim.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

from hitloom.functions.arrays import let, prefix_sums

# JSON grammar tokens: strings, numbers, literals and whitespace.
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
LITERAL_PATTERN = "true|false|null"
_JSON_WHITESPACE = " \t\r\n"

MAX_PLAIN_LENGTH = 500
"""JSON up to this length cannot exceed the Spark parser's nesting depth or number length limits."""

MAX_STRING_LENGTH = 10_000_000
"""Spark's parser accepts strings of up to this many characters."""

_MAX_DEPTH, _MAX_KEY_LENGTH = 600, 20_000
# Matches one character in a string, treating an escaped surrogate pair as a single character.
_STRING_CHAR_PATTERN = r'(?:[^"\\]|\\u[dD][89abAB]..\\u....|\\u....|\\.)'
# Safe to use as a delimiter because it never appears unescaped in valid JSON.
_SPLIT_MARKER = "\0"


def split_array(text: Column) -> Column:
    """Split a JSON array into raw element strings; null unless ``text`` is in square brackets.

    Elements are not parsed, so the array is valid if and only if every element is valid.
    """
    return _split_top_level(text, "[]")


def extract_raw_value(text: Column, *path: str) -> Column:
    """Extract the raw value at ``path`` in a valid JSON object, using the last duplicate key."""
    key_pattern = rf"^\s*+({STRING})\s*+:"

    def get_value(parent: Column, key: str) -> Column:
        def has_key(member: Column) -> Column:
            return (
                try_parse_json(regexp_extract(member, key_pattern, 1)).cast("string")
                == key
            )

        last_match = try_element_at(
            F.filter(_split_top_level(parent, "{}"), has_key), lit(-1)
        )
        return btrim(regexp_replace(last_match, key_pattern, ""), lit(_JSON_WHITESPACE))

    for name in path:
        text = get_value(text, name)
    return text


def split_at_depth(text: Column, brackets: str, depth: int) -> Column:
    """Split valid JSON so that every second fragment is a container at nesting level ``depth``.

    ``brackets`` is ``"[]"`` for arrays or ``"{}"`` for objects. Only enclosing containers of that
    type count towards the depth.
    """

    def mark_boundary(
        chunk: Column, depth_before: Column, depth_after: Column
    ) -> Column:
        marked_opening = concat(
            _drop_last_char(chunk), lit(_SPLIT_MARKER + brackets[0])
        )
        return (
            when((depth_before == depth) & (depth_after > depth), marked_opening)
            .when(
                (depth_before > depth) & (depth_after == depth),
                concat(chunk, lit(_SPLIT_MARKER)),
            )
            .otherwise(chunk)
        )

    def split_fragments(json_str: Column) -> Column:
        fragments = split(
            _rewrite_chunks(json_str, brackets, mark_boundary), _SPLIT_MARKER
        )
        return when(json_str.contains(brackets[0]), fragments).otherwise(
            array(json_str)
        )

    return let(text, split_fragments)


def decode_json_string(token: Column) -> Column:
    """Decode a JSON string literal of any length; null for any other JSON type."""
    chunk_pattern = lit(
        rf'\G(?:^")?({_STRING_CHAR_PATTERN}{{1,{MAX_STRING_LENGTH // 2}}}+)'
    )

    def decode_chunk(chunk: Column) -> Column:
        return try_parse_json(concat(lit('"'), chunk, lit('"'))).cast("string")

    def decode(json_str: Column) -> Column:
        decoded_chunks = transform(
            regexp_extract_all(json_str, chunk_pattern, 1), decode_chunk
        )
        return when(json_str.startswith('"'), array_join(decoded_chunks, ""))

    return let(token, decode)


def minify_json(text: Column) -> Column:
    """Remove the whitespace between tokens in valid JSON."""
    return regexp_replace(
        text,
        rf'\G((?:[^"{_JSON_WHITESPACE}]++|{STRING})*+)[{_JSON_WHITESPACE}]++',
        "$1",
    )


def normalize_json(text: Column) -> Column:
    """Remove whitespace, unnecessary escapes and trailing fractional zeros from valid JSON."""

    def normalize_token(token: Column) -> Column:
        colon = when(token.endswith(":"), ":").otherwise("")
        unescaped = coalesce(concat(to_json(try_parse_json(token)), colon), token)
        trimmed = regexp_replace(token, r"^(-?\d++\.(?:\d*[1-9]|0))0++\z", "$1")
        return when(token.contains("\\"), unescaped).otherwise(trimmed)

    return _rewrite_tokens(minify_json(text), normalize_token)


def truncate_to_parser_limits(text: Column) -> Column:
    """Truncate valid JSON to fit Spark's parser limits, preserving the type of each value.

    Containers nested hundreds of levels deep are emptied, numbers with hundreds of digits are
    rounded to doubles, and oversized keys and strings are truncated.
    """

    def limit_depth(chunk: Column, depth_before: Column, depth_after: Column) -> Column:
        return when(depth_before <= _MAX_DEPTH, chunk).when(
            depth_after == _MAX_DEPTH, _last_char(chunk)
        )

    def truncate_token(token: Column) -> Column:
        prefix = regexp_extract(
            token, rf'^"{_STRING_CHAR_PATTERN}{{1,{_MAX_KEY_LENGTH}}}+', 0
        )
        rounded = token.try_cast("double").cast("string")
        rounded = replace(rounded, lit("Infinity"), lit("1e999"))
        is_string = token.startswith('"')
        length = F.length(token)
        return (
            when(length <= MAX_PLAIN_LENGTH, token)
            .when(~is_string, coalesce(rounded, token))
            .when(token.endswith(":"), concat(prefix, lit('":')))
            .when(length > MAX_STRING_LENGTH, concat(prefix, lit('"')))
            .otherwise(token)
        )

    return _rewrite_tokens(_rewrite_chunks(text, "[]{}", limit_depth), truncate_token)


def is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value.

    Each string is replaced with one quote character and every other scalar with ``0``. A regex then
    validates token order, and a stack checks that brackets balance and that only objects have keys.
    """
    has_valid_strings = text.rlike(rf'^(?:[^"]++|{STRING})*+\z')
    skeleton = when(has_valid_strings, text)
    for pattern, replacement in (
        (STRING, '"'),
        (f"{NUMBER}|{LITERAL_PATTERN}", "0"),
        (f"[{_JSON_WHITESPACE}]++", ""),
    ):
        skeleton = regexp_replace(skeleton, pattern, replacement)

    def update_stack(stack: Column, token: Column) -> Column:
        expected_bracket = when(token.isin("]", ","), "[").otherwise("{")
        return (
            when(token.isin("[", "{"), concat(token, stack))
            .when(~stack.startswith(expected_bracket), None)
            .when(token.isin("]", "}"), substr(stack, lit(2)))
            .otherwise(stack)
        )

    def is_valid(structure: Column) -> Column:
        value_pattern = r'(?:\{":|\[(?!\]))*+(?:0|"|\{\}|\[\])[\]}]*+'
        tokens = regexp_extract_all(structure, lit(r'[\[\]{}]|,(?:":)?'), 0)
        has_valid_order = structure.rlike(
            rf'^{value_pattern}(?:,(?:":)?+{value_pattern})*+\z'
        )
        return has_valid_order & (aggregate(tokens, lit(""), update_stack) == "")

    return let(skeleton, is_valid)


def _split_top_level(text: Column, brackets: str) -> Column:
    """Split the contents of a JSON array or object on its top-level commas."""

    def mark_separator(chunk: Column, _: Column, depth_after: Column) -> Column:
        is_separator = (depth_after == 0) & chunk.endswith(",")
        return when(
            is_separator, concat(_drop_last_char(chunk), lit(_SPLIT_MARKER))
        ).otherwise(chunk)

    def split_items(body: Column) -> Column:
        items = split(
            _rewrite_chunks(body, "[]{},", mark_separator, skipped_levels=4),
            _SPLIT_MARKER,
        )
        return when(body == "", array().cast("array<string>")).otherwise(items)

    def split_container(json_str: Column) -> Column:
        is_container = (
            json_str.startswith(brackets[0])
            & json_str.endswith(brackets[1])
            & ~json_str.contains(_SPLIT_MARKER)
        )
        return when(
            is_container,
            let(
                btrim(substr(_drop_last_char(json_str), lit(2)), whitespace),
                split_items,
            ),
        )

    whitespace = lit(_JSON_WHITESPACE)
    return let(btrim(text, whitespace), split_container)


def _rewrite_chunks(
    text: Column,
    delimiters: str,
    rewrite: Callable[[Column, Column, Column], Column],
    skipped_levels: int = 0,
) -> Column:
    """Split ``text`` after each of the ``delimiters`` outside strings, and rewrite each chunk.

    ``rewrite`` also receives the nesting depth before and after the chunk, and can return null to
    drop it. Containers with up to ``skipped_levels`` levels of nesting are not split, which keeps
    the chunk count low for typical input.
    """
    skip_pattern = STRING
    for _ in range(skipped_levels):
        skip_pattern = rf'{STRING}|[\[{{](?:[^"\[\]{{}}]++|{skip_pattern})*+[\]}}]'
    escaped_delimiters = re.escape(delimiters)
    chunk_pattern = rf'(?s)\G(?=.)(?:[^"{escaped_delimiters}]++|{skip_pattern})*+(?:[{escaped_delimiters}]|.*+)'

    def get_depth_delta(chunk: Column) -> Column:
        openers, closers = (
            [char for char in delimiters if char in brackets]
            for brackets in ("[{", "]}")
        )
        return (
            when(_last_char(chunk).isin(openers), 1)
            .when(_last_char(chunk).isin(closers), -1)
            .otherwise(0)
        )

    def rewrite_all(chunks: Column) -> Column:
        def rewrite_with_depths(depths: Column) -> Column:
            return transform(
                chunks, lambda chunk, i: rewrite(chunk, depths[i], depths[i + 1])
            )

        return let(prefix_sums(transform(chunks, get_depth_delta)), rewrite_with_depths)

    return array_join(
        let(regexp_extract_all(text, lit(chunk_pattern), 0), rewrite_all), ""
    )


def _rewrite_tokens(text: Column, rewrite: Callable[[Column], Column]) -> Column:
    """Rewrite each token of valid JSON: strings, keys with their colon, numbers and other spans."""
    tokens = regexp_extract_all(
        text, lit(rf'{STRING}(?:\s*+:)?|{NUMBER}|[^"0-9-]++'), 0
    )
    return array_join(transform(tokens, rewrite), "")


def _last_char(text: Column) -> Column:
    return substring(text, -1, 1)


def _drop_last_char(text: Column) -> Column:
    return left(text, F.length(text) - 1)
