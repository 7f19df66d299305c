"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling.

Each text is split at two random unit boundaries, and its middle is moved to the end (Bavarian et
al., 2022). Batches are vectorized with Arrow compute kernels: texts are split into lists of units,
the lists are flattened with their parent indices, each unit is assigned to the prefix, middle or
suffix by its position, and each segment's units are filtered, regrouped and concatenated. There is
no per-row Python code and no shuffle.
"""

from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring_index,
    when,
)

from hitloom.llm.documents import eval_once, rewritten
from hitloom.llm.runtime import ship_package
from hitloom.llm.texts import chunk_ranges, to_utf8_bytes

# RE2 pattern for each unit type. Each pattern matches every character exactly once.
UNIT_PATTERNS = {
    "word": r"[A-Za-z]+|[^A-Za-z]",
    "character": r"(?s:.)",
    "line": r"[^\n]*\n|[^\n]+",
}

_SLICE_BYTES = 1 << 19
# This byte never occurs in valid UTF-8, so it is a safe delimiter for any text.
_UNIT_DELIMITER = b"\xff"
_DRAWS, _DRAW_DIGITS = 4, 8
_RESULT_SCHEMA = "struct<text: string, units: long, form: string, prefix_chars: long, middle_chars: long>"


class Markers(NamedTuple):
    """Sentinel tokens that precede the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting and formatting texts.

    ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those start with their
    suffix. Changing ``seed`` resamples every document's split points, e.g. for another epoch.
    """

    unit: str = "word"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    markers: Markers = Markers()

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(
                f"Unknown unit {self.unit!r}; choose one of {tuple(UNIT_PATTERNS)}."
            )
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("Percentages lie between 0 and 100.")
        has_nested = any(left in right for left, right in permutations(self.markers, 2))
        has_overlap = any(
            right.startswith(left[offset:])
            for left, right in product(self.markers, repeat=2)
            for offset in range(1, len(left))
        )
        if has_nested or has_overlap:
            raise ValueError(
                "Markers must not overlap, or a text could not be restored."
            )


def fill_in_middle(
    docs: DataFrame,
    rule: InfillingConfig = InfillingConfig(),
    report: str | None = "infill",
) -> DataFrame:
    """Rewrite ``text`` in one of three formats, preserving all rows and columns of ``docs``.

    ``psm`` is prefix, suffix and middle, each preceded by its marker; ``spm`` puts the suffix first.
    A text stays ``plain`` if it is not sampled, is empty or already contains a marker. Split points
    and format are derived from a SHA-256 of the seed and ``doc_id``, so they are deterministic across
    reruns and duplicate rows. Equal split points give an empty middle. Null text becomes empty, all
    null IDs share the same random values, and invalid UTF-8 bytes are replaced.

    The ``report`` column holds the number of ``units``, the ``form``, and the code point counts
    ``prefix_chars`` and ``middle_chars``, which are null for plain texts. It overwrites any existing
    column of that name.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def infill_udf(texts: pa.Array, random_values: pa.Array) -> pa.Array:
        slices = chunk_ranges(to_utf8_bytes(texts)[1], _SLICE_BYTES)
        return pa.concat_arrays(
            [_apply_infilling(texts[a:b], random_values[a:b], rule) for a, b in slices]
        )

    ship_package(docs.sparkSession)
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    annotated = docs.select(
        struct("*").alias("row"),
        infill_udf(text, _hash_random_values(rule.seed)).alias("new"),
    )
    return rewritten(annotated, col("new.text"), report, col("new").dropFields("text"))


def restore_text(text: Column, form: Column, markers: Markers = Markers()) -> Column:
    """Recover the original of a ``text`` that :func:`fill_in_middle` wrote in the given ``form``."""
    head = substring_index(text, markers.middle, 1)

    def extract_segment(start_marker: str, end_marker: str) -> Column:
        return substring_index(substring_index(head, start_marker, -1), end_marker, 1)

    prefix = extract_segment(markers.prefix, markers.suffix)
    suffix = extract_segment(markers.suffix, markers.prefix)
    middle = substring_index(text, markers.middle, -1)
    return when(form == "plain", text).otherwise(concat(prefix, middle, suffix))


def _hash_random_values(seed: int) -> Column:
    """Derive four pseudorandom unsigned 32-bit integers from ``seed`` and the row's ``doc_id``."""

    def parse_digest(digest: Column) -> Column:
        hex_chunks = (
            digest.substr(1 + n * _DRAW_DIGITS, _DRAW_DIGITS) for n in range(_DRAWS)
        )
        return array(*[conv(chunk, 16, 10).cast("long") for chunk in hex_chunks])

    return eval_once(sha2(concat_ws("", lit(f"{seed}:"), "doc_id"), 256), parse_digest)


def _apply_infilling(
    texts: pa.Array, random_values: pa.Array, rule: InfillingConfig
) -> pa.StructArray:
    split_a, split_b, sample_rand, format_rand = (
        pc.list_element(random_values, n) for n in range(_DRAWS)
    )
    units = _split_units(texts, UNIT_PATTERNS[rule.unit])
    num_boundaries = pc.list_value_length(units).cast(pa.int64())
    split_a = _modulo(split_a, num_boundaries)
    split_b = _modulo(split_b, num_boundaries)
    prefix, middle, suffix = _split_prefix_middle_suffix(
        units,
        pc.min_element_wise(split_a, split_b),
        pc.max_element_wise(split_a, split_b),
    )

    is_plain = pc.or_(
        pc.equal(num_boundaries, 1),
        pc.greater_equal(_modulo(sample_rand, 100), rule.percent),
    )
    for marker in rule.markers:
        is_plain = pc.or_(is_plain, pc.match_substring(texts, marker))
    suffix_first = pc.less(_modulo(format_rand, 100), rule.suffix_first_percent)
    marked_prefix = _concat_strings(rule.markers.prefix, prefix)
    marked_suffix = _concat_strings(rule.markers.suffix, suffix)
    leading, trailing = (
        pc.if_else(suffix_first, *pair)
        for pair in permutations((marked_suffix, marked_prefix))
    )
    columns = {
        "text": pc.if_else(
            is_plain,
            texts,
            _concat_strings(leading, trailing, rule.markers.middle, middle),
        ),
        "units": pc.subtract(num_boundaries, 1),
        "form": pc.if_else(is_plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "prefix_chars": pc.if_else(
            is_plain, None, pc.utf8_length(prefix).cast(pa.int64())
        ),
        "middle_chars": pc.if_else(
            is_plain, None, pc.utf8_length(middle).cast(pa.int64())
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _split_units(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Split each text into units as bytes, plus a trailing empty one: one element per boundary."""
    delimited = pc.replace_substring_regex(texts, pattern, rb"\0" + _UNIT_DELIMITER)
    return pc.split_pattern(delimited.cast(pa.binary()), _UNIT_DELIMITER)


def _split_prefix_middle_suffix(
    unit_lists: pa.ListArray, middle_start: pa.Array, suffix_start: pa.Array
) -> list[pa.Array]:
    """Split each list of units into prefix, middle and suffix strings."""
    units = pc.list_flatten(unit_lists)
    parents = pc.list_parent_indices(unit_lists)
    ordinals = pc.subtract(
        pa.arange(0, len(units)), pc.take(unit_lists.offsets, parents)
    )
    in_prefix = pc.less(ordinals, pc.take(middle_start, parents))
    in_suffix = pc.greater_equal(ordinals, pc.take(suffix_start, parents))
    segments = (
        (in_prefix, middle_start),
        (
            pc.invert(pc.or_(in_prefix, in_suffix)),
            pc.subtract(suffix_start, middle_start),
        ),
        (in_suffix, pc.subtract(pc.list_value_length(unit_lists), suffix_start)),
    )
    return [_join_units(pc.filter(units, mask), sizes) for mask, sizes in segments]


def _join_units(units: pa.Array, sizes: pa.Array) -> pa.Array:
    offsets = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(sizes)])
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, units), b"").cast(
        pa.string()
    )


def _concat_strings(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _modulo(values: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisor), divisor))
