"""Parse and validate tracking requests: single and batched JSON hits, short links and pixels."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hitloom.functions.arrays import let
from hitloom.functions.ids import is_uuid
from hitloom.functions.json_text import extract_raw_value, split_array, minify_json
from hitloom.functions.json_values import (
    integer_or_digits,
    is_object,
    number_of,
    parse_strict,
    text_of,
)
from hitloom.functions.text import (
    any_of,
    truncate_to_column_limits,
    holds,
    looks_like_formula,
)
from hitloom.model import EventType
from hitloom.operators.ingest.clients import with_bot_flag, with_client_ip
from hitloom.operators.ingest.hits import (
    HIT_TYPES,
    LABEL_FIELDS,
    SOURCE_FIELDS,
    VITAL_LIMITS,
    header,
    payload,
    with_headers,
    with_unknown_website,
)
from hitloom.plans.ranking import deduplicate
from hitloom.plans.reshape import evaluate_once
from hitloom.plans.rules import RuleMatcher
from hitloom.sources.schemas import BY_RECEIVED_DATE, PAYLOAD_FIELDS, RAW_HITS, Table
from hitloom.sources.store import TableStore, TableWrites

SEND_ROUTE = "/api/send"
BATCH_ROUTE = "/api/batch"
MAX_BATCH_HITS = 500
# Short links and tracking pixels are served under these route prefixes.
SLUG_ROUTES = {"link": "/q/", "pixel": "/p/"}

REQUEST_HITS = replace(
    RAW_HITS,
    schema=f"{RAW_HITS.schema}, request_id bigint, position int",
    key=("request_id", "position"),
)
REQUEST_QUARANTINE = Table(
    "request_quarantine",
    """request_id bigint, received_at timestamp, route string, position int, reason string,
    content string""",
    BY_RECEIVED_DATE,
    key=("request_id",),
)
"""Rejected requests and individual batch hits (identified by position), with their raw content."""

# Every field is read as a variant first, so that a value of the wrong type fails only its own hit.
_HIT_SCHEMA = "struct<type: variant, payload: struct<{}>>".format(
    ", ".join(f"{name}: variant" for name in PAYLOAD_FIELDS)
)
_PARSERS_BY_TYPE = {"string": text_of, "bigint": integer_or_digits, "double": number_of}


def unpack_requests(requests: DataFrame, sources: DataFrame | None) -> DataFrame:
    """Explode deduplicated send and batch requests into one row per hit.

    Invalid hits have a ``reason``. Batches are split as text so that each hit is parsed
    independently. A malformed or empty request produces a single row with a null ``position``.
    If ``sources`` is None, the unknown-website check is skipped.
    """
    body, route = col("body"), col("route")
    raw_hits = when(route == SEND_ROUTE, array(body)).otherwise(split_array(body))
    deduplicated = deduplicate(
        requests.where(route.isin(SEND_ROUTE, BATCH_ROUTE)), "request_id"
    )
    hits = (
        deduplicated.withColumn("hits", evaluate_once(let(raw_hits, _parse_hits)))
        .withColumn("accepted", isnotnull("hits"))
        .withColumn("body", when(~col("accepted"), body))
        .select(
            *("request_id", "received_at", "route", "headers", "accepted", "body"),
            posexplode_outer("hits").alias("position", "hit"),
        )
        .withColumn("sent", col("hit.sent"))
        .withColumns({"type": text_of(col("sent.type")), "payload": _typed_payload()})
    )
    if sources is None:
        hits = hits.withColumn("is_unknown", lit(False))
    else:
        hits = with_unknown_website(hits, sources)
    return (
        hits.withColumns(
            {"reason": _reject_reason(), "hit_id": hit_id(col("position"))}
        )
        .withColumn("content", when(isnotnull("reason"), coalesce("hit.text", "body")))
        .drop("hit", "sent", "body", "is_unknown")
    )


def store_hits(
    unpacked: DataFrame, store: TableStore, extra_writes: TableWrites | None = None
) -> None:
    """Idempotently store the valid hits from :func:`unpack_requests` and quarantine the rest.

    Rows in ``extra_writes`` are inserted into their own tables in the same commit.
    """
    is_valid = isnull("reason")
    extra_writes = extra_writes or {}
    valid_hits = unpacked.where(is_valid & isnotnull("position"))
    dates = REQUEST_HITS.dates_of(valid_hits)
    store.adopt(REQUEST_HITS, *extra_writes)
    store.commit(
        insert={
            REQUEST_HITS: valid_hits,
            REQUEST_QUARANTINE: unpacked.where(~is_valid),
            **extra_writes,
        },
        check=lambda staged: check_hit_id_collisions(staged.read(REQUEST_HITS, dates)),
    )


def summarize_requests(unpacked: DataFrame) -> DataFrame:
    """Aggregate :func:`unpack_requests` output into hit counts and failed positions per request."""
    failed_position = when(isnotnull("reason"), col("position"))
    return unpacked.groupBy("request_id", "accepted").agg(
        count("position").cast("int").alias("size"),
        (count("position") - count(failed_position)).cast("int").alias("processed"),
        count(failed_position).cast("int").alias("errors"),
        sort_array(collect_list(failed_position)).alias("failed_positions"),
    )


def resolve_slugs(
    requests: DataFrame, sources: DataFrame, rules: RuleMatcher, block: bool = False
) -> DataFrame:
    """Resolve each deduplicated link or pixel request to a ``source_id`` and an ``outcome``.

    If ``block`` is set, requests from blocklisted IPs are marked ``blocked`` instead of ``stored``.
    """
    route = col("route")
    is_stored = col("outcome") == "stored"
    is_kind = {kind: route.startswith(prefix) for kind, prefix in SLUG_ROUTES.items()}
    deduplicated = deduplicate(requests.where(any_of(is_kind.values())), "request_id")
    parsed = with_headers(deduplicated.drop("body")).withColumns(
        {
            "kind": coalesce(
                *[when(matches, kind) for kind, matches in is_kind.items()]
            ),
            "slug": regexp_extract(route, r"^/./([^?]*)", 1),
            "agent": header("user-agent"),
            "referrer": header("referer"),
            "host": header("host"),
        }
    )
    active_sources = sources.where(isnull("deleted_at") & isnotnull("slug"))
    slug_lookup = active_sources.groupBy("kind", "slug").agg(
        F.min("source_id").alias("source_id")
    )
    outcome = when(isnull("source_id"), "not_found").when(col("is_bot"), "bot")
    if block:
        parsed = parsed.withColumn("payload", lit(None).cast("struct<ip: string>"))
        parsed = rules.with_listed(with_client_ip(parsed), "block", "is_blocked")
        outcome = outcome.when(col("is_blocked"), "blocked")
    event_columns = {
        "event_type": when(col("kind") == "link", EventType.LINK).otherwise(
            EventType.PIXEL
        ),
        **truncate_to_column_limits(url_query=regexp_extract(route, r"(?s)\?(.*)", 1)),
        "created_at": col("received_at"),
    }
    return (
        with_bot_flag(parsed.join(slug_lookup, ["kind", "slug"], "left"), rules)
        .withColumn("outcome", outcome.otherwise("stored"))
        .withColumns(
            {name: when(is_stored, value) for name, value in event_columns.items()}
        )
    )


def slug_requests_to_hits(resolved: DataFrame) -> DataFrame:
    """Convert requests that :func:`resolve_slugs` matched to a source into raw hits for it."""
    values = {kind: when(col("kind") == kind, col("source_id")) for kind in SLUG_ROUTES}
    values |= {
        "url": col("route"),
        "referrer": col("referrer"),
        "hostname": col("host"),
    }
    fields = [
        lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in PAYLOAD_FIELDS.items()
    ]
    return resolved.where(isnotnull("source_id")).select(
        hit_id(0).alias("hit_id"),
        "received_at",
        "headers",
        lit("event").alias("type"),
        struct(*fields).alias("payload"),
        "request_id",
        lit(0).alias("position"),
    )


def hit_id(position: Column | int) -> Column:
    """Build a hit id from ``request_id`` and ``position``; ids increase with the position.

    The request id is shifted left to make room for the position. The high bits that are shifted
    out are hashed into the remaining bits.
    """
    position_bits = MAX_BATCH_HITS.bit_length()
    high_bits = shiftrightunsigned("request_id", 64 - position_bits)
    mixed_id = col("request_id").bitwiseXOR(
        when(high_bits > 0, xxhash64(high_bits)).otherwise(0)
    )
    return shiftleft(mixed_id, position_bits) + position


def check_hit_id_collisions(hits: DataFrame) -> None:
    """Raise if hits from different requests share an id, as they would be treated as duplicates."""
    request_ranges = hits.groupBy("hit_id").agg(
        F.min("request_id"), F.max("request_id")
    )
    if (
        collision := request_ranges.toDF("hit_id", "one", "other")
        .where("one < other")
        .first()
    ):
        raise ValueError(
            f"Requests {collision.one} and {collision.other} share hit id {collision.hit_id}."
        )


def _parse_hits(texts: Column) -> Column:
    """Parse JSON strings into structs of the raw ``text`` and the parsed hit, ``sent``.

    Returns null if any hit is not an object or there are more than ``MAX_BATCH_HITS``.
    """

    def parse_hit(text: Column) -> Column:
        return struct(
            text.alias("text"), parse_strict(text).try_cast(_HIT_SCHEMA).alias("sent")
        )

    parsed = when(size(texts) <= MAX_BATCH_HITS, transform(texts, parse_hit))
    return let(parsed, lambda hits: when(forall(hits.sent, isnotnull), hits))


def _payload_field(field: str) -> Column:
    return col(f"sent.payload.{field}")


def _typed_payload() -> Column:
    """Convert the payload fields to their storage types.

    Values of the wrong JSON type become null, except that a timestamp may be a string of digits.
    """
    fields = {
        name: _PARSERS_BY_TYPE[dtype](_payload_field(name))
        for name, dtype in PAYLOAD_FIELDS.items()
    }
    raw_data = minify_json(extract_raw_value(col("hit.text"), "payload", "data"))
    fields["data"] = when(is_object(_payload_field("data")), raw_data)
    return struct(*[value.alias(name) for name, value in fields.items()])


def _reject_reason() -> Column:
    """Return the hit's rejection reason, or null if it is valid.

    A field set to JSON null counts as present and must pass validation.
    """

    def violates_any(rules: dict[str, Column]) -> Column:
        return any_of(
            _payload_field(name).isNotNull() & ~holds(rule)
            for name, rule in rules.items()
        )

    source_count = size(array_compact(array(*map(_payload_field, SOURCE_FIELDS))))
    bad_id = violates_any({name: is_uuid(payload(name)) for name in SOURCE_FIELDS})
    bad_label = violates_any(
        {name: ~looks_like_formula(payload(name)) for name in LABEL_FIELDS}
    )
    bad_vital = violates_any(
        {name: payload(name).between(0, limit) for name, limit in VITAL_LIMITS.items()}
    )
    return (
        when(~col("accepted"), "bad_body")
        .when(isnull("position"), None)
        .when(~holds(col("type").isin(*HIT_TYPES)), "bad_type")
        .when((source_count != 1) | bad_id, "bad_source")
        .when(col("is_unknown"), "unknown_website")
        .when(bad_label, "bad_label")
        .when(bad_vital, "bad_vital")
        .when(violates_any({"data": payload("data").isNotNull()}), "bad_data")
    )
