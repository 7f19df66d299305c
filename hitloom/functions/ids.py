"""Deterministic ids and pseudo-random values, hash-based so they are stable across task retries."""

import hashlib
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    length,
    lit,
    md5,
    sha1,
    sha2,
    translate,
)

_UUID_PATTERN = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_HEX_DIGITS = "0123456789abcdef"


def is_uuid(text: Column) -> Column:
    """Check whether ``text`` is a UUID in 8-4-4-4-12 hex format, ignoring case."""
    return text.rlike(_UUID_PATTERN)


def uuid5(name: Column) -> Column:
    """Return the version 5 UUID of ``name`` in the DNS namespace (RFC 9562)."""

    def format_uuid(digest: Column) -> Column:
        variant = translate(digest.substr(17, 1), _HEX_DIGITS, "89ab" * 4)
        return concat_ws(
            "-",
            digest.substr(1, 8),
            digest.substr(9, 4),
            concat(lit("5"), digest.substr(14, 3)),
            concat(variant, digest.substr(18, 3)),
            digest.substr(21, 12),
        )

    digest = sha1(concat(lit(uuid.NAMESPACE_DNS.bytes), name.cast("binary")))
    return format_uuid(digest)


def deterministic_uuid(*parts: Column | str) -> Column:
    """Return a UUID that is equal for two rows if and only if all their ``parts`` match."""
    strings = [concat_ws("", part) for part in parts]
    return uuid5(
        concat_ws("|", *[concat_ws(":", length(text), text) for text in strings])
    )


def sha512(text: Column) -> Column:
    """Return the SHA-512 digest of ``text`` as lowercase hex."""
    return sha2(text, 512)


def keyed_uuid(secret: str, *parts: Column | str) -> Column:
    """Derive a UUID from ``parts`` that is unguessable without ``secret``; nulls are skipped."""
    key = hashlib.sha512(secret.encode()).hexdigest()
    return uuid5(sha512(concat_ws("", *parts, lit(key))))


def hash_to_unit_interval(salt: str, *parts: Column | str) -> Column:
    """Hash ``salt`` and ``parts`` to a deterministic pseudo-random number in [0, 1]."""
    digest = md5(concat_ws("|", lit(salt), *parts))
    return conv(digest.substr(1, 8), 16, 10).cast("long") % 2**31 / float(2**31 - 1)
