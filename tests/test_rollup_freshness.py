"""Test that rollup reports match reports over raw events after any ingest or purge."""

from datetime import date

import duckdb
import pytest

from hitloom.catalog import load_sql
from hitloom.operators.ingest.queries import ingest_hits
from hitloom.operators.maintenance import queries
from hitloom.operators.maintenance.rollups import Rollup
from hitloom.session import run_concurrently
from hitloom.sources import schemas
from hitloom.sources.schemas import EVENTS
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables
from tests.odd_input import SOURCES, hit
from tests.support import assert_same_rows, at, event, values, write_table

ROLLUP_REPORTS = [name for name in vars(queries) if name.endswith("_from_rollup")]


def assert_reports_equal_raw_events(
    spark, data_dir: str, report_names=ROLLUP_REPORTS, **options
) -> None:
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    conn.register(EVENTS.name, Tables(spark, data_dir).events.toArrow())
    jobs = [
        lambda name=name: getattr(queries, name)(spark, data_dir, **options)
        for name in report_names
    ]
    for name, rows in zip(report_names, run_concurrently(spark, jobs), strict=True):
        assert_same_rows(rows, conn.sql(load_sql(name)).to_arrow_table())


def test_reports_match_raw_events_after_ingests_and_mid_hour_purge(spark, tmp_path):
    data_dir, rollup = str(tmp_path), Rollup()
    write_table(tmp_path, schemas.SOURCES, SOURCES)
    write_table(tmp_path, schemas.RULES, [])

    def ingest(*timestamps: str) -> None:
        hits = [
            hit(time=t, url=t, name=n, device="mobile")
            for t in timestamps
            for n in ("", "go")
        ]
        write_table(tmp_path, schemas.RAW_HITS, hits)
        ingest_hits(spark, data_dir, output=data_dir, secret="made up")

    ingest("2026-03-01 09:00", "10:10", "2026-03-04 08:00")
    assert_reports_equal_raw_events(
        spark, data_dir, ["reports_from_rollup"], output=data_dir
    )
    initial_store = TableStore(spark, data_dir)

    ingest("10:50", "2026-03-03 12:00")
    version = TableStore(spark, data_dir).version
    assert_reports_equal_raw_events(spark, data_dir)
    assert TableStore(spark, data_dir).version == version
    assert_reports_equal_raw_events(
        spark, data_dir, ["stats_from_rollup"], output=data_dir
    )
    for table in (rollup.table, rollup.value_table):
        rewritten_partitions = (
            TableStore(spark, data_dir).paths(table).items()
            - initial_store.paths(table).items()
        )
        assert {day for _, day in rewritten_partitions} == {
            date(2026, 3, 2),
            date(2026, 3, 3),
        }

    write_table(tmp_path, schemas.SOURCES, [SOURCES[0] | {"reset_at": at("10:30")}])
    queries.purge_websites(spark, data_dir, output=data_dir)
    store = TableStore(spark, data_dir)
    for table, expected_df in rollup.of(store.read(EVENTS)).items():
        assert_same_rows(table.without_split(store.read(table)), expected_df)
    assert min(values(store.read(rollup.table), "min_time")) == at("10:50")
    assert_reports_equal_raw_events(spark, data_dir)


@pytest.mark.parametrize("build", [queries.hourly_rollup, queries.stats_from_rollup])
def test_rollup_is_reused_until_unversioned_source_files_change(spark, tmp_path, build):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    write_table(tmp_path / EVENTS.plain_name, EVENTS, [event("10:00")], name="first")
    build(spark, data_dir, output=output_dir)
    version = TableStore(spark, output_dir).version
    assert values(
        queries.stats_from_rollup(spark, data_dir, output=output_dir), "pageviews"
    ) == [1]
    assert TableStore(spark, output_dir).version == version
    write_table(tmp_path / EVENTS.plain_name, EVENTS, [event("11:00")], name="second")
    assert values(
        queries.stats_from_rollup(spark, data_dir, output=output_dir), "pageviews"
    ) == [2]
