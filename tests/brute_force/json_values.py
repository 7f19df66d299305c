"""Strict parsing and conversion of JSON values."""

import json
import math
import re
from decimal import Decimal
from urllib.parse import urlsplit

INVALID = object()


def parse(text: str | None, exact: bool = False) -> object:
    """Parse ``text`` as JSON, returning ``INVALID`` on failure."""
    try:
        return json.loads(
            text, parse_constant=int, parse_float=Decimal if exact else float
        )
    except (TypeError, ValueError):
        return INVALID


def get_nested(value: object, *path: str) -> object:
    """Return the value at ``path``, or None if a key is missing or a parent is not an object."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def is_number(value: object) -> bool:
    return type(value) in (int, float)


def whole(value: object) -> int | None:
    """Return an integer or a digit string as an int, and None for anything else."""
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        return int(value)
    return value if type(value) is int else None


def to_pixels(value: object) -> int | None:
    rounded = math.floor(value + 0.5) if is_number(value) else None
    return rounded if rounded is not None and -(2**31) <= rounded < 2**31 else None


def percent(value: object) -> int | None:
    return None if to_pixels(value) is None else min(max(to_pixels(value), 0), 100)


def extract_url_path(url: object) -> str | None:
    """Return the path of an absolute or root-relative URL."""
    if isinstance(url, str) and (url.startswith("/") or "://" in url.partition("?")[0]):
        return urlsplit(url).path or "/"
    return None
