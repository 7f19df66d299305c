"""Tests that every query is documented and that CLI options are passed to queries."""

from pathlib import Path

import pytest

from hitloom.catalog import get_builtin_queries
from hitloom.cli import main
from hitloom.sources.schemas import EVENTS, SOURCES
from tests.support import event, values, write_table


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert [
        name for name in get_builtin_queries() if f"- `{name}`: " not in query_docs
    ] == []


def test_applies_date_range_filter_and_comparison_options(spark, tmp_path):
    rows = [
        event("10:00"),
        event("10:01", path="/other"),
        event("2025-03-02 10:00"),
        event("13:00"),
    ]
    write_table(tmp_path, EVENTS, rows)
    write_table(tmp_path, SOURCES, [{"source_id": "site"}])
    output_dir = str(tmp_path / "result")
    options = (
        "--start 2026-03-02 --end 2026-03-02T12:00 --comparison yoy --filter path eq /"
    )
    main(["website_overview", str(tmp_path), "--save", output_dir, *options.split()])
    report_df = spark.read.parquet(output_dir)
    assert values(report_df, "period", "pageviews") == [("current", 1), ("previous", 1)]


def test_rejects_option_unsupported_by_query(capsys):
    with pytest.raises(SystemExit):
        main(["visits_by_gap", "anywhere", "--currency", "EUR"])
    assert "takes no currency" in capsys.readouterr().err
