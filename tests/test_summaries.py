"""Test that daily summaries stay small, merge across batches and serve range queries on their own."""

from datetime import date

import pytest
from pyspark.sql.functions import col, crc32, explode, floor, lit, timestamp_seconds

from hitloom.operators.maintenance import queries
from hitloom.operators.maintenance.summaries import (
    SUMMARIES,
    add_delivery,
    estimate_range,
    build_daily_summaries,
    estimate_trailing_windows,
)
from hitloom.sources.schemas import EVENTS, RAW_HITS, RULES, SOURCES
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables
from tests.brute_force.ranges import assert_within_bounds
from tests.support import at, event, frame, read_table, records, values, write_table


def generate_traffic(spark, start_id: int, end_id: int):
    """Generate ten days of traffic: a page view and vitals sample per ID, three IDs per visitor."""
    row_id = col("id")
    columns = {
        "website_id": lit("site"),
        "event_type": explode(lit([1, 5])),
        "created_at": timestamp_seconds(
            at("2026-03-01").timestamp() + row_id % 10 * 86_400
        ),
        "session_id": floor(row_id / 3).cast("string"),
        "visit_id": row_id.cast("string"),
        **dict.fromkeys(("lcp", "inp", "cls", "fcp", "ttfb"), row_id),
    }
    return spark.range(start_id, end_id).withColumns(columns)


def test_range_estimates_from_merged_batches_are_within_error_bounds(
    spark, sample, tmp_path
):
    events_df = Tables(spark, sample).events
    store = TableStore(spark, str(tmp_path))
    batches = [events_df.where(crc32("event_id") % 2 == bucket) for bucket in (0, 1, 0)]
    assert list(map(add_delivery, batches, "aba", [store] * 3)) == [True, True, False]
    assert store.version == 2
    estimates = records(estimate_trailing_windows(store.read(SUMMARIES)))
    assert_within_bounds(estimates, read_table(sample, EVENTS))


def test_summaries_stay_small_and_accurate_at_high_volume(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for start_id, end_id in ((0, 200_000), (200_000, 600_000)):
        add_delivery(generate_traffic(spark, start_id, end_id), str(start_id), store)
    metrics = {row["metric"]: row for row in records(estimate_range(store))}
    assert abs(metrics["visitors"]["estimate"] / 200_000 - 1) < 0.03
    assert abs(metrics["visits"]["estimate"] / 600_000 - 1) < 0.03
    for name, quantile in {"p50": 0.5, "p75": 0.75, "p95": 0.95}.items():
        assert abs(metrics["lcp"][name] / 600_000 - quantile) < 0.005
    assert {row["samples"] for row in metrics.values()} == {600_000}

    single_day_df = generate_traffic(spark, 0, 1_000_000).withColumn(
        "created_at", lit(at("10:00"))
    )
    (summary,) = records(build_daily_summaries(single_day_df))
    assert (
        sum(len(value) for value in summary.values() if isinstance(value, bytes))
        < 160_000
    )


def test_batch_rewrites_only_affected_partitions_and_range_query_reads_only_summaries(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    first_batch = [
        event("2026-03-01 23:59:59", "a"),
        event("2026-03-02", "a"),
        event("2026-03-02", ""),
    ]
    for name, rows in {
        "first": first_batch,
        "second": [event("2026-03-02 12:00", "a")] * 2,
    }.items():
        write_table(tmp_path / name, EVENTS, rows)
        for _ in range(2):
            queries.summarized_range(spark, str(tmp_path / name), output=output_dir)
    assert [
        path[-10:] for path in TableStore(spark, output_dir).superseded(SUMMARIES)
    ] == ["2026-03-02"]

    full_range_df = queries.summarized_range(spark, output_dir).where(
        "metric = 'visitors'"
    )
    single_day_df = queries.summarized_range(
        spark, output_dir, first=date(2026, 3, 2)
    ).where("metric = 'visitors'")
    assert [
        values(df, "samples", "estimate") for df in (full_range_df, single_day_df)
    ] == [[(5, 2)], [(4, 2)]]
    assert all(
        "daily_summary" in file and "03-02" in file
        for file in single_day_df.inputFiles()
    )


@pytest.mark.parametrize("purge", [queries.purge_websites, queries.maintain_store])
def test_midday_reset_keeps_later_events_in_daily_summary(spark, tmp_path, purge):
    rows = [event("2026-03-01"), event("10:10", "b"), event("10:50", "c")]
    data_dir = str(tmp_path)
    write_table(tmp_path, EVENTS, rows)
    source = {"source_id": "site", "kind": "website", "reset_at": at("10:30")}
    write_table(tmp_path, SOURCES, [source])
    add_delivery(frame(spark, EVENTS, rows), "all", TableStore(spark, data_dir))
    for table in (RAW_HITS, RULES):
        write_table(tmp_path, table, [])
    purge(spark, data_dir, output=data_dir)
    assert (
        values(queries.summarized_range(spark, data_dir), "samples", "estimate")
        == [(1, 1)] * 2
    )
