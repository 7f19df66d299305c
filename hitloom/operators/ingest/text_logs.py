"""Read and write request logs in the JSON Lines format used by collectors and proxies.

Lines are parsed independently, so one truncated by a crash or a full disk does not affect the rest.
Uncompressed files are split across tasks at line boundaries; compression is detected by extension.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hitloom.functions.arrays import let
from hitloom.functions.json_text import (
    MAX_STRING_LENGTH,
    extract_raw_value,
    decode_json_string,
)
from hitloom.functions.json_values import (
    as_variant_array,
    as_integer,
    is_object,
    member,
    parse_strict,
    text_of,
)
from hitloom.functions.text import any_of
from hitloom.operators.ingest.requests import (
    summarize_requests,
    store_hits,
    unpack_requests,
)
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.reshape import evaluate_once
from hitloom.session import materialize
from hitloom.sources.schemas import REQUESTS, Table
from hitloom.sources.store import TableStore

LOGGED_REQUESTS = replace(REQUESTS, key=("request_id",))
LINE_QUARANTINE = Table(
    "line_quarantine",
    "file string, digest bigint, reason string, content string",
    key=("file", "digest"),
)
"""Lines with malformed JSON (``broken``) or missing fields (``incomplete``), and their file."""

_REQUIRED_FIELDS = ("request_id", "received_at", "route")
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_lines(requests: DataFrame) -> Column:
    """Serialize each request as a JSON line that round-trips through :func:`parse_lines`."""
    options = {
        "timestampFormat": _TIME_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    }
    return to_json(struct(*[requests[name] for name in REQUESTS.columns]), options)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the UTF-8 files under ``path`` into ``file`` and ``line`` columns."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into request columns, keeping ``file`` and setting ``reason`` if invalid.

    A line that is not exactly one JSON object is ``broken`` and has null request columns. A line
    missing its id, timestamp or route is ``incomplete``. Both keep their raw text in ``content``.
    Fields of the wrong type become null, timestamps default to UTC, and unknown fields are ignored.
    """
    parsed, line = col("json"), col("line")

    def get_string(field: str, parent: Column = parsed) -> Column:
        return text_of(member(parent, field))

    def parse_header(entry: Column) -> Column:
        fields = [get_string(name, entry).alias(name) for name in ("name", "value")]
        return when(is_object(entry), struct(*fields))

    def parse_timestamp(text: Column) -> Column:
        has_zone = text.rlike(r":\d\d(\.\d+)?(Z|[+-][\d:]+)\z")
        return concat(text, when(has_zone, "").otherwise("Z")).try_cast("timestamp")

    is_oversized = is_object(parsed) & (octet_length(line) > MAX_STRING_LENGTH)
    columns = {
        "request_id": as_integer(member(parsed, "request_id")),
        "received_at": let(get_string("received_at"), parse_timestamp),
        "headers": transform(as_variant_array(member(parsed, "headers")), parse_header),
        **{name: get_string(name) for name in ("route", "session_id", "visit_id")},
        "body": when(
            is_oversized, decode_json_string(extract_raw_value(line, "body"))
        ).otherwise(get_string("body")),
    }
    is_incomplete = any_of(map(isnull, _REQUIRED_FIELDS))
    reason = when(~is_object(parsed), "broken").when(is_incomplete, "incomplete")
    return (
        lines.withColumn("json", evaluate_once(parse_strict(line)))
        .withColumns(columns)
        .withColumn("reason", reason)
        .withColumn("content", when(isnotnull("reason"), make_valid_utf8(line)))
        .select("file", *REQUESTS.columns, "reason", "content")
    )


def load_lines(
    lines: DataFrame, store: TableStore, sources: DataFrame | None = None
) -> DataFrame:
    """Commit the requests in ``lines``, their hits and both quarantine tables as one version.

    Returns one row per line with a ``broken`` flag, the request columns and the number of ``hits``.
    The load is idempotent. If ``sources`` is given, hits for unknown websites are rejected at this
    stage.
    """
    parsed = materialize(parse_lines(lines))
    requests = parsed.where(isnull("reason"))
    rejected = parsed.where(isnotnull("reason")).withColumn(
        "digest", xxhash64("content")
    )
    unpacked = materialize(unpack_requests(requests, sources))
    store_hits(unpacked, store, {LOGGED_REQUESTS: requests, LINE_QUARANTINE: rejected})

    with_counts = skew_safe_join(
        parsed, summarize_requests(unpacked), ["request_id"], "left"
    )
    is_broken = col("reason").eqNullSafe("broken")
    hit_count = when(~is_broken, zeroifnull("size")).alias("hits")
    return with_counts.select(is_broken.alias("broken"), *REQUESTS.columns, hit_count)
