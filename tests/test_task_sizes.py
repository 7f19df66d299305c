"""Test that jobs with row fan-out scale task count, not task size, as their input grows."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from hitloom.operators.defaults import MOBILE_SCOPE
from hitloom.operators.maintenance import from_rollup, nightly, purges, queries
from hitloom.operators.maintenance.rollups import RollupData, Rollup
from hitloom.operators.traffic.rankings import page_metrics
from hitloom.session import materialize_all
from hitloom.sources.schemas import EVENTS, SOURCES
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables
from tests.support import (
    at,
    event,
    frame,
    get_physical_plan,
    settings,
    values,
    write_table,
)

SMALL_TASKS_CONF = {"spark.hitloom.taskRows": 100}


def views(count: int) -> list[dict]:
    """Build ``count`` page views across four pages, one per visitor and one second apart."""
    return [
        event(at("10:00") + timedelta(seconds=n), f"s{n}", f"/{n % 4}")
        for n in range(count)
    ]


def test_ranking_task_count_scales_with_page_views(spark):
    parallelism = spark.sparkContext.defaultParallelism
    for num_tasks in (2 * parallelism, 4 * parallelism):
        with settings(spark, SMALL_TASKS_CONF):
            ranked_df = page_metrics(
                frame(spark, EVENTS, views(50 * num_tasks)), ["path", "fullPath"]
            )
        assert re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(ranked_df)
        ) == [str(num_tasks)]
        assert sum(values(ranked_df, "visitors")) == 100 * num_tasks


@pytest.fixture
def folder(spark, tmp_path):
    """Yield a directory of 400 page views, with a target of 25 views per rollup task."""
    write_table(tmp_path, EVENTS, views(400))
    with settings(spark, SMALL_TASKS_CONF):
        yield tmp_path


def assert_rolled_up_in_small_tasks(data_dir) -> None:
    """Check rows per task. All views share one date, so each file is one task's entire output."""
    files = (data_dir / "out" / "hourly_rollup").rglob("*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 400 and max(row_counts) <= 50


def test_nightly_run_builds_rollup_in_small_tasks(spark, folder):
    store = TableStore(spark, str(folder / "out"))
    nightly.bootstrap_fact_tables(Tables(spark, str(folder)), store)
    nightly.reconcile(store, purges.get_purge_requests(frame(spark, SOURCES, [])))
    assert_rolled_up_in_small_tasks(folder)


def test_rankings_build_rollup_in_small_tasks(spark, folder):
    ranked_df = queries.rankings_from_rollup(
        spark, str(folder), output=str(folder / "out")
    )
    assert values(ranked_df, "value", "visitors") == [(f"/{n}", 100) for n in range(4)]
    assert_rolled_up_in_small_tasks(folder)


def test_event_series_builds_rollup_in_small_tasks(spark, folder):
    signup = {"event_type": 2, "event_name": "signup", "device": "mobile"}
    write_table(folder, EVENTS, [view | signup for view in views(400)])
    series_df = queries.event_series_from_rollup(
        spark, str(folder), output=str(folder / "out")
    )
    assert values(series_df, "event_name", "occurrences") == [("signup", 400)]
    assert_rolled_up_in_small_tasks(folder)


def test_reports_build_rollup_in_small_tasks(spark, folder):
    reports_df = queries.reports_from_rollup(
        spark, str(folder), output=str(folder / "out")
    )
    assert (
        values(reports_df.where("report = 'entry' AND measure = 'visits'"), "value")
        == [100] * 4
    )
    assert_rolled_up_in_small_tasks(folder)


def test_hourly_rollup_is_backfilled_in_small_tasks(spark, folder):
    hourly_df = queries.hourly_rollup(spark, str(folder), output=str(folder / "out"))
    assert values(hourly_df, "url_paths") == sorted(
        [view["url_path"]] for view in views(400)
    )
    assert_rolled_up_in_small_tasks(folder)


def materialize_rollup(spark, events: list[dict]) -> RollupData:
    """Materialize the rollup of ``events`` so plans show only scans and downstream operations."""
    return RollupData(
        *materialize_all(*Rollup().of(frame(spark, EVENTS, events)).values())
    )


def get_shuffle_task_counts(df) -> list[int]:
    """Return the task count of each shuffle with an explicit number of partitions."""
    return [
        int(n)
        for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


def test_ranking_task_count_scales_with_rollup_values(spark):
    parallelism = spark.sparkContext.defaultParallelism
    for num_tasks in (2 * parallelism, 4 * parallelism):
        rollup_data = materialize_rollup(spark, views(50 * num_tasks))
        with settings(spark, SMALL_TASKS_CONF):
            ranked_df = from_rollup.rankings_from_rollup(rollup_data, ["url_paths"])
        assert get_shuffle_task_counts(ranked_df) == [num_tasks]
        assert sum(values(ranked_df, "visitors")) == 50 * num_tasks


@pytest.mark.usefixtures("any_group_size")
def test_rankings_count_distinct_non_null_visitors(spark):
    hourly_events = [
        event(f"1{hour}:00", visitor) for hour in range(4) for visitor in ("a", None)
    ]
    rollup_data = materialize_rollup(spark, [*hourly_events, event("10:00", "b")])
    ranked_df = from_rollup.rankings_from_rollup(rollup_data, ["url_paths"])
    assert values(ranked_df, "value", "visitors", "occurrences") == [("/", 2, 9)]


def test_filtered_event_series_pushes_down_event_type_predicate(spark):
    signups = [
        event("10:00", device, event_name="signup", device=device)
        for device in ("mobile", "tv")
    ]
    rollup_data = materialize_rollup(
        spark, [*signups, *[view | {"device": "mobile"} for view in views(20)]]
    )
    series_df = from_rollup.event_series_from_rollup(rollup_data, MOBILE_SCOPE)
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*device", get_physical_plan(series_df)
    )
    assert "EqualTo(event_type,2)" in pushed_filters
    assert values(series_df, "event_name", "occurrences") == [("signup", 1)]


def test_dashboard_task_count_scales_with_rollup_visits(spark):
    parallelism = spark.sparkContext.defaultParallelism
    for num_tasks in (parallelism + 1, 2 * parallelism + 2):
        rollup_data = materialize_rollup(spark, views(50 * num_tasks))
        with settings(spark, SMALL_TASKS_CONF):
            reports_df = from_rollup.dashboard_from_rollup(
                rollup_data, MOBILE_SCOPE.unfiltered, MOBILE_SCOPE
            )
        assert get_shuffle_task_counts(reports_df) == [3 * num_tasks, num_tasks]
        visits_df = (
            reports_df.where("measure = 'visits'").groupBy("report").sum("value")
        )
        assert values(visits_df, "sum(value)") == [50 * num_tasks] * 3


@pytest.mark.usefixtures("any_group_size")
def test_reports_merge_multi_hour_visits_and_count_distinct_visit_ids(spark):
    long_visit = [event(f"1{hour}:00", path=f"/{hour}") for hour in range(4)]
    hourly_df = materialize_rollup(
        spark, [*long_visit, event("10:00", "b", "/0", visit_id="a1")]
    ).hours
    entries_df = from_rollup.entry_exit_from_rollup(hourly_df).where("side = 'entry'")
    assert values(entries_df, "url_path", "pageviews", "visitors", "visits") == [
        ("/0", 5, 2, 1)
    ]
    profiles_df = from_rollup.profiles_from_rollup(hourly_df)
    assert values(profiles_df, "session_id", "visits", "totaltime") == [
        ("a", 1, 10800),
        ("b", 1, 0),
    ]


def test_incremental_batch_is_merged_in_small_tasks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rollup = Rollup()
    events_df = frame(spark, EVENTS, views(400))
    store.commit(replace=rollup.of(events_df))
    with settings(spark, SMALL_TASKS_CONF):
        store.commit(merge=rollup.of(events_df))
    for table in (rollup.table, rollup.value_table):
        (partition_path,) = store.paths(table)
        row_counts = [
            pq.read_metadata(file).num_rows
            for file in (tmp_path / partition_path).glob("*.parquet")
        ]
        assert sum(row_counts) == 400 and max(row_counts) <= 40
    assert values(rollup.read(store).values, "occurrences") == [2] * 400


def test_with_lists_task_count_scales_with_rollup_rows(spark):
    parallelism = spark.sparkContext.defaultParallelism
    for num_tasks in (2 * parallelism, 4 * parallelism):
        events = views(25 * num_tasks)
        rollup_data = materialize_rollup(spark, events)
        with settings(spark, SMALL_TASKS_CONF):
            hourly_df = rollup_data.with_lists(["url_paths"])
        assert get_shuffle_task_counts(hourly_df) == [num_tasks, num_tasks]
        assert values(hourly_df, "url_paths") == sorted(
            [view["url_path"]] for view in events
        )
