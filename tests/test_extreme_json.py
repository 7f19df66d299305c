"""Hostile JSON, made up for the tests, neither loses data nor changes it."""

import json
import random

import pytest
from pyspark.sql.functions import col, left, lit

from hitloom.functions.json_text import extract_raw_value, split_array
from hitloom.functions.json_values import is_json_object_text
from hitloom.operators.ingest import queries, requests
from hitloom.operators.ingest.flattening import flatten_properties
from hitloom.operators.replays.queries import replay_reassemble, replay_timeline
from hitloom.sources import schemas
from hitloom.sources.store import TableStore
from tests.brute_force import hits as plain
from tests.brute_force.json_values import INVALID, parse
from tests.odd_input import SITE, SOURCES, hit, make_request, sent
from tests.support import (
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    values,
    write_table,
)

# Maps each raw JSON value to its expected (data_type, string_value).
EXTREME_VALUES = {
    "1e9999999999999999999": (2, None),
    "-1e-9999999999999999999": (2, "0.0000"),
    "9" * 5000: (2, None),
    "0." + "6" * 1200: (2, "0.6667"),
    '{"n":' * 1200 + "true" + "}" * 1200: (3, "true"),
    '{"n":' * 30_000 + '"]"' + "}" * 30_000: (1, "]"),
    "[" * 30_000 + "]" * 30_000: (5, None),
    "[1e400, 12345678901234567.89, 2.50]": (5, "[1e400,12345678901234567.89,2.5]"),
    '{"' + "k" * 60_000 + '": "long key"}': (1, "long key"),
    '[{"z": [], "a": {}}, "\\u00e9"]': (5, '[{"z":[],"a":{}},"é"]'),
}


def beside_others(value: str) -> str:
    return f'{{"revenue": 1, "odd": {value}, "currency": "eur"}}'


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, table, rows):
        for input_table, input_rows in {
            schemas.SOURCES: SOURCES,
            schemas.RULES: [],
            table: rows,
        }.items():
            write_table(tmp_path, input_table, input_rows)
        job(spark, str(tmp_path), output=str(tmp_path / "out"))
        return TableStore(spark, str(tmp_path / "out"))

    return run_job


def test_flattening_extreme_value_preserves_sibling_keys(spark):
    texts = [
        *map(beside_others, EXTREME_VALUES),
        *(beside_others(value)[:-1] for value in EXTREME_VALUES),
    ]
    df = frame(
        spark, "n int, data string", [{"n": n, "data": t} for n, t in enumerate(texts)]
    )
    flattened_df = flatten_properties(df, "data", ["n"]).withColumn(
        "key", left("data_key", lit(3))
    )
    assert values(flattened_df, "n", "key", "data_type", "string_value") == [
        row
        for n, expected in enumerate(EXTREME_VALUES.values())
        for row in (
            (n, "cur", 1, "eur"),
            (n, "odd", *expected),
            (n, "rev", 2, "1.0000"),
        )
    ]


def test_hits_with_extreme_data_store_properties_and_revenue(run):
    hits = [hit(name="paid", data=beside_others(value)) for value in EXTREME_VALUES]
    store = run(queries.ingest_hits, schemas.RAW_HITS, hits)
    assert store.read(schemas.EVENT_DATA).count() == 3 * len(hits)
    assert values(store.read(schemas.REVENUE), "currency", "revenue") == [
        ("EUR", 1)
    ] * len(hits)


def test_json_validation_matches_reference_beyond_parser_depth_limit(spark):
    rng = random.Random(0)
    tokens = [
        *'{}[],:" -.e01\\',
        '"k"',
        '"k":',
        "true",
        "nul",
        '"\\u12"',
        '"\t"',
        "[]",
        "{}",
    ]
    valid_json = '{"a": [1, -2.5e3, {"b": null}], "c": {}, "d": [[], "x\\"y"]}'
    texts = [valid_json]
    for _ in range(1500):
        pos = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:pos]
            + rng.choice([*tokens, ""])
            + valid_json[pos + rng.randrange(3) :]
        )
    nested_texts = [f'{{"deep": {"[" * 1100}{text}{"]" * 1100}}}' for text in texts]
    df = frame(
        spark,
        "n int, text string",
        [{"n": n, "text": t} for n, t in enumerate(nested_texts)],
    )
    actual = values(
        df.select("n", is_json_object_text(col("text")).alias("valid")), "n", "valid"
    )
    assert actual == [
        (n, isinstance(parse(text), dict)) for n, text in enumerate(nested_texts)
    ]
    assert 100 < sum(is_valid for _, is_valid in actual) < 1400


def test_stored_json_preserves_key_order_and_numeric_values(run):
    data = '{"items":[{"z":1,"a":2.50}],"big":1e400,"text":"-1 \\"2\\""}'
    hit_json = (
        f'{{"type": "event", "payload": {{"data": {data}, "website": "{SITE}"}}}}'
    )
    events = [data, "7.10", '"plain 1"', "null"]
    body = json.dumps(sent("record", events=["here"])).replace(
        '"here"', ",".join(events)
    )
    rows = [
        make_request("/api/send", hit_json),
        make_request("/api/batch", f"[{hit_json}, {hit_json}]"),
    ]
    store = run(queries.ingest_request_batches, schemas.REQUESTS, rows)
    assert (
        values(store.read(requests.REQUEST_HITS).select("payload.data"), "data")
        == [data] * 3
    )
    store = run(
        queries.ingest_replay_chunks,
        schemas.REQUESTS,
        [make_request("/api/record", body)],
    )
    assert values(store.read(schemas.REPLAYS), "events") == [[data, "7.1", *events[2:]]]


def test_request_ids_differing_only_in_high_bits_get_distinct_hit_ids(spark, run):
    ids = [7, 7 + 2**55, 7 + 2**62, 7 - 2**63]
    rows = [
        make_request("/api/send", sent()) | {"request_id": request_id}
        for request_id in ids
    ]
    hits_df = run(queries.ingest_request_batches, schemas.REQUESTS, rows).read(
        requests.REQUEST_HITS
    )
    assert len(set(values(hits_df, "hit_id"))) == len(ids)
    with pytest.raises(ValueError, match="share hit id"):
        requests.check_hit_id_collisions(hits_df.withColumn("hit_id", lit(1)))


def generate_random_json(rng: random.Random, depth: int, in_array: bool = False) -> str:
    """Generate JSON with duplicate keys, extra whitespace, and brackets and commas inside strings."""
    strings = [r'"\u0061"', '"b.c"', '""', r'"[\"{,}\\"', '"é 🌱: 1"', r'"\n\/"']
    type_draw = rng.random()
    space = rng.choice(["", "", " ", "\n\t"])
    if depth == 0 or type_draw < 0.35:
        return (
            space + rng.choice([*strings, "true", "null", "-0.50", "7", "1.0"]) + space
        )
    count, in_array = rng.randrange(4), in_array or type_draw < 0.6
    items = [generate_random_json(rng, depth - 1, in_array) for _ in range(count)]
    if type_draw < 0.6:
        return f"[{space}{','.join(items)}]"
    keys = (
        rng.sample(strings, count)
        if in_array
        else rng.choices([*strings, '"a"'], k=count)
    )
    return f"{{{','.join(f'{space}{k}{space}:{v}' for k, v in zip(keys, items, strict=True))}}}"


def test_flattening_matches_reference_without_python_workers(spark):
    rng = random.Random(1)
    hits = [hit(data=generate_random_json(rng, 7)) for _ in range(1500)]
    df = (
        frame(spark, schemas.RAW_HITS, hits)
        .select("hit_id", "payload.data")
        .repartition(4)
    )
    flattened_df = flatten_properties(df, "data", ["hit_id"])
    expected = [
        {"hit_id": h["hit_id"]} | row for h in hits for row in plain.properties(h)
    ]
    assert len(expected) > 500 and "Python" not in get_physical_plan(flattened_df)
    assert_same_rows(flattened_df, expected)


def test_split_array_and_extract_raw_value_match_reference_parser(spark):
    rng = random.Random(2)
    texts = [generate_random_json(rng, 8) for _ in range(600)] + [
        "[" + "[[[[[1]]]]]," * 700 + "2]"
    ]
    for text in texts[:600]:
        pos = rng.randrange(len(text))
        texts.append(
            text[:pos] + rng.choice('[]{},"\0') + text[pos + rng.randrange(2) :]
        )
    df = frame(spark, "text string", [{"text": text} for text in texts]).repartition(4)
    columns = {
        "parts": split_array(col("text")),
        "a": extract_raw_value(col("text"), "a"),
    }
    for text, parts, member in values(df.withColumns(columns), "text", "parts", "a"):
        parsed = parse(text)
        if isinstance(parsed, list):
            assert list(map(parse, parts)) == parsed
        else:
            assert parts is None or INVALID in map(parse, parts)
        if isinstance(parsed, dict):
            assert parse(member) == parsed.get("a", INVALID)


def test_batch_ingest_preserves_extreme_data_and_sibling_hits(spark, run, tmp_path):
    def make_hit_json(name: str, value: str) -> str:
        return json.dumps(sent(**{name: "here"})).replace('"here"', value)

    valid_hit = json.dumps(sent())
    data = [f'{{"odd":{value}}}' for value in EXTREME_VALUES]
    extreme_hits = [
        *(make_hit_json("data", text) for text in data),
        make_hit_json("lcp", "9" * 1200),
    ]
    rows = [
        make_request("/api/batch", f"[{valid_hit}, {h}, {valid_hit}]")
        for h in extreme_hits
    ]
    store = run(queries.ingest_request_batches, schemas.REQUESTS, rows)
    stored_data = values(
        store.read(requests.REQUEST_HITS).select("payload.data").dropna(), "data"
    )
    assert stored_data == sorted(
        text.replace(", ", ",").replace(": ", ":") for text in data
    )
    summary_df = queries.ingest_request_batches(spark, str(tmp_path))
    assert values(summary_df, "size", "failed_positions") == [(3, [])] * len(data) + [
        (3, [1])
    ]


def test_extreme_replay_events_are_stored_timestamped_and_reassembled(spark, run):
    events = [
        f'{{"type":2,"timestamp":{n + 1},"data":{v}}}'
        for n, v in enumerate(EXTREME_VALUES)
    ]
    events = [text.replace(", ", ",").replace(": ", ":") for text in events]
    fragments = [
        {
            "type": "event-fragment",
            "data": {"id": "f", "index": n, "total": 2, "value": part},
        }
        for n, part in enumerate((events[4][:999], events[4][999:]))
    ]
    body = json.dumps(sent("record", events=["here", *fragments])).replace(
        '"here"', ",".join(events)
    )
    store = run(
        queries.ingest_replay_chunks,
        schemas.REQUESTS,
        [make_request("/api/record", body)],
    )
    ((stored_events, ended_at),) = values(
        store.read(schemas.REPLAYS), "events", "ended_at"
    )
    assert stored_events[:-2] == events and ended_at == at(
        f"1970-01-01 00:00:00.{len(events):03}"
    )
    assert replay_timeline(spark, store.folder.root).count() == len(stored_events)
    reassembled_df = replay_reassemble(spark, store.folder.root).where("fragments = 2")
    assert values(reassembled_df, "event") == [events[4]]
