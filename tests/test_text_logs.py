"""Requests survive a round trip through text logs; torn and odd lines are made up for the tests."""

import gzip
import json

from hitloom.operators.ingest import queries
from hitloom.operators.ingest.requests import REQUEST_QUARANTINE, REQUEST_HITS
from hitloom.operators.ingest.text_logs import (
    LINE_QUARANTINE,
    parse_lines,
    read_lines,
    to_lines,
)
from hitloom.sources import schemas
from hitloom.sources.schemas import REQUESTS
from hitloom.sources.store import TableStore
from tests.brute_force.requests import summarize_requests
from tests.odd_input import SOURCES, make_edge_case_requests, make_request, sent
from tests.support import (
    assert_same_rows,
    at,
    frame,
    read_table,
    records,
    values,
    write_table,
)


def to_json_line(row: dict) -> str:
    return json.dumps(row, default=str)


def test_text_log_round_trip_preserves_requests(spark, sample, tmp_path):
    edge_cases = [
        make_request(
            "/api/send",
            '\r\n\t\0\u2028\x85 é🌱 \\u0041 "',
            session_id="",
            visit_id=None,
        ),
        make_request("/q/x")
        | {
            "headers": [None, {"name": None, "value": ""}, {"name": "a", "value": None}]
        },
        make_request("/p/x")
        | {"headers": [], "received_at": at("1969-12-31 23:59:59.000001")},
    ]
    rows = [
        *read_table(sample, REQUESTS),
        *make_edge_case_requests(),
        *edge_cases,
        *edge_cases,
    ]
    requests_df = frame(spark, REQUESTS, rows)
    requests_df.select(to_lines(requests_df)).repartition(5).write.text(
        str(tmp_path / "logs")
    )

    actual_df = queries.import_text_log(
        spark, str(tmp_path / "logs"), output=str(tmp_path / "out")
    )
    sizes = {row["request_id"]: row["size"] for row in summarize_requests(rows, [])}
    expected = [
        row | {"broken": False, "hits": sizes.get(row["request_id"], 0)} for row in rows
    ]
    assert_same_rows(actual_df, expected)
    stored_df = TableStore(spark, str(tmp_path / "out")).read(REQUESTS)
    assert_same_rows(REQUESTS.without_split(stored_df), rows)


def test_import_quarantines_only_invalid_lines_and_is_idempotent(spark, tmp_path):
    batch = to_json_line(
        make_request("/api/batch", [sent(), sent("unknown"), sent(url="/last")])
    )
    single, rotated = (
        to_json_line(make_request("/api/send", sent())) for _ in range(2)
    )
    corrupt = [
        batch[: len(batch) // 2],
        "",
        "[]",
        "7",
        batch + single,
        single[:-1],
        "{'a': 1}",
    ]
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "out"
    (log_dir / "rotated").mkdir(parents=True)
    text = "\n".join(
        [corrupt[0], batch, *corrupt[1:], '{"route": "/api/send"}', f"{single}\r", ""]
    )
    (log_dir / "today.log").write_bytes(text.encode() + b"\xff\xfe torn bytes")
    (log_dir / "rotated" / "yesterday.log.gz").write_bytes(
        gzip.compress(rotated.encode())
    )

    for _ in range(2):
        lines = records(
            queries.import_text_log(spark, str(log_dir), output=str(output_dir))
        )
        store = TableStore(spark, str(output_dir))
        assert values([row for row in lines if not row["broken"]], "hits") == [
            0,
            1,
            1,
            3,
        ]
        assert [set(row.values()) for row in lines if row["broken"]] == [
            {True, None}
        ] * 8
        assert values(store.read(LINE_QUARANTINE), "reason") == ["broken"] * 8 + [
            "incomplete"
        ]
        assert set(corrupt) < set(values(store.read(LINE_QUARANTINE), "content"))
        assert values(store.read(REQUEST_HITS), "position") == [0, 0, 0, 2]
        assert values(store.read(REQUEST_QUARANTINE), "position", "reason") == [
            (1, "bad_type")
        ]

    write_table(output_dir, schemas.SOURCES, SOURCES)
    write_table(output_dir, schemas.RULES, [])
    ingested_df = queries.ingest_request_log(spark, str(output_dir), secret="made up")
    assert values(ingested_df, "outcome") == ["stored"] * 4


def test_parses_very_large_and_deeply_nested_lines(spark, tmp_path):
    large_request = make_request("/api/record", '🌱"\n' * 1_700_000 + "x" * 16_000_000)
    json_prefix = f'{{"deep": {"[" * 5000}{"]" * 5000}, "number": {"9" * 5000},'
    tz_naive_request = make_request("/q/x") | {"received_at": "2026-03-02 10:00:00.75"}
    (tmp_path / "big.log").write_text(
        f"{to_json_line(large_request)}\n{json_prefix}{to_json_line(tz_naive_request)[1:]}\n"
    )
    actual = records(
        parse_lines(read_lines(spark, str(tmp_path))).select(*REQUESTS.columns)
    )
    rows_match = actual == [
        large_request,
        tz_naive_request | {"received_at": large_request["received_at"]},
    ]
    assert rows_match
