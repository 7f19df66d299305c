"""URL parsing and decoding that tolerates malformed input.

Spark's ``parse_url`` returns null for any URL with a space, and ``url_decode`` only supports form
encoding, so components are extracted with regexes and escapes are protected before decoding.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_remove,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_url_decode,
    url_decode,
    when,
)

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_URL_PART_PATTERNS = {
    "authority": f"^(?:{_SCHEME})?//([^/?#]*)",
    "path": f"^(?:(?:{_SCHEME})?//[^/?#]*)?([^?#]*)",
    "query": r"^[^?#]*+\?([^#]*)",
    "fragment": "(?s)#(.*)",
}

# The well-formed UTF-8 byte sequences (Unicode standard, table 3-7), as percent escapes.
_UTF8_CONTINUATION = "%[89AB][0-9A-F]"
_ESCAPED_CHARACTER = "(?i)" + "|".join(
    (
        "%[0-7][0-9A-F]",
        f"%(?:C[2-9A-F]|D[0-9A-F]){_UTF8_CONTINUATION}",
        f"%E0%[AB][0-9A-F]{_UTF8_CONTINUATION}",
        f"%E[1-9ABCEF]{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}",
        f"%ED%[89][0-9A-F]{_UTF8_CONTINUATION}",
        f"%F0%[9AB][0-9A-F]{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}",
        f"%F[1-3]{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}",
        f"%F4%8[0-9A-F]{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}",
    )
)
# The escapes of ; / ? : @ & = + $ , and #, which would change a path's meaning if decoded.
_RESERVED_ESCAPE = "(?i)%(3B|2F|3F|3A|40|26|3D|2B|24|2C|23)"


def url_part(url: Column, part: str) -> Column:
    """Extract the raw authority, path, query or fragment of ``url``; empty if absent."""
    return regexp_extract(url, _URL_PART_PATTERNS[part], 1)


def url_host(url: Column) -> Column:
    """Extract the host of ``url``, without user info or port; empty if absent."""
    return regexp_replace(url_part(url, "authority"), r"(?s)^.*@|:[^:@\]]*\z", "")


def extract_root_path(url: Column) -> Column:
    """Extract the raw path (``/`` if empty) of an absolute or root-relative URL; otherwise null."""
    path = regexp_replace(url_part(url, "path"), r"^\z", "/")
    return when(url.rlike(f"^(?:{_SCHEME}/)?/"), path)


def resolve_path(path: Column) -> Column:
    """Return ``path`` with a leading slash and with its ``.`` and ``..`` segments resolved."""

    def apply_segment(resolved: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(resolved, r"/[^/]*\z", ""))
            .when(segment == ".", resolved)
            .otherwise(concat_ws("/", resolved, segment))
        )

    abs_path = when(path.startswith("/"), path).otherwise(concat(lit("/"), path))
    # A trailing dot segment refers to a directory, so the result must end in a slash.
    terminated_path = regexp_replace(abs_path, r"/\.\.?\z", "$0/")
    segments = split(substr(terminated_path, lit(2)), "/")
    return when(
        abs_path.contains("/."), aggregate(segments, lit(""), apply_segment)
    ).otherwise(abs_path)


def decode_component(text: Column) -> Column:
    """Percent-decode ``text``, preserving ``+``; return it unchanged if any escape is invalid."""
    return _decode_if_well_formed(text, text)


def decode_path(path: Column) -> Column:
    """Decode like :func:`decode_component`, but preserve escapes of reserved characters."""
    return _decode_if_well_formed(path, regexp_replace(path, _RESERVED_ESCAPE, "%25$1"))


def decode_form(text: Column) -> Column:
    """Form-decode ``text``: ``+`` becomes a space, bad escapes are kept, bad bytes become U+FFFD."""
    protected = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    # Browsers replace each byte of an encoded surrogate; Java would replace all three at once.
    return url_decode(regexp_replace(protected, "(?i)%ED(?=%[AB])", "%FF"))


def parse_query_string(query: Column) -> Column:
    """Parse a query string into decoded ``(name, value)`` pairs, preserving their order."""

    def decode_pair(pair: Column) -> Column:
        return struct(
            decode_form(substring_index(pair, "=", 1)).alias("name"),
            decode_form(regexp_extract(pair, "(?s)=(.*)", 1)).alias("value"),
        )

    return transform(array_remove(split(query, "&"), ""), decode_pair)


def get_first_param(params_col: str, name: str) -> Column:
    """Return the first value for ``name`` in a column of ``(name, value)`` pairs, or null."""
    return get(
        f"{params_col}.value",
        array_position(f"{params_col}.name", name).cast("int") - 1,
    )


def _decode_if_well_formed(text: Column, protected: Column) -> Column:
    is_decodable = text.contains("%") & ~regexp_replace(
        text, _ESCAPED_CHARACTER, ""
    ).contains("%")
    decoded = try_url_decode(replace(protected, lit("+"), lit("%2B")))
    return when(is_decodable, decoded).otherwise(text)
