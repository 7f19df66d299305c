"""Test that multi-table commits are atomic and committed data is immutable."""

from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    timestamp_seconds,
    when,
)

from hitloom.operators.scope import Scope
from hitloom.plans.reshape import add_up
from hitloom.session import materialize, short_lived_scratch
from hitloom.sources.schemas import BY_EVENT_DATE, EVENTS, Table
from hitloom.sources.store import TableStore
from hitloom.sources.tables import Tables
from tests.support import at, event, frame, get_physical_plan, values, write_table

COUNTS_TABLE = Table(
    "counts",
    "created_at timestamp, n bigint",
    BY_EVENT_DATE,
    combine=partial(add_up, counts=["n"]),
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def counts(spark, *days: int):
    return frame(
        spark,
        COUNTS_TABLE,
        [{"created_at": at(f"2026-03-0{day}"), "n": 1} for day in days],
    )


def test_failed_commit_preserves_previous_version(spark, store):
    store.commit(replace={COUNTS_TABLE: counts(spark, 1)})
    failing_df = counts(spark, 2).withColumn(
        "n", raise_error("made to fail").cast("long")
    )
    with pytest.raises(PySparkException):
        store.commit(
            replace={EVENTS: frame(spark, EVENTS, [event("10:00")])},
            merge={COUNTS_TABLE: failing_df},
        )
    reopened = TableStore(spark, store.folder.root)
    assert (reopened.version, reopened.has(EVENTS)) == (1, False)
    assert values(reopened.read(COUNTS_TABLE), "n") == [1]


def test_merge_rewrites_only_affected_partitions(spark, store):
    store.commit(merge={COUNTS_TABLE: counts(spark, 1, 2, 2)})
    unaffected_files = store.read(COUNTS_TABLE, {date(2026, 3, 1)}).inputFiles()
    store.commit(merge={COUNTS_TABLE: counts(spark, 2, 3)})
    assert [n for _, n in values(store.read(COUNTS_TABLE), "created_at", "n")] == [
        1,
        3,
        1,
    ]
    assert set(unaffected_files) < set(store.read(COUNTS_TABLE).inputFiles())
    assert [path.rpartition("=")[2] for path in store.superseded(COUNTS_TABLE)] == [
        "2026-03-02"
    ]


def test_failed_validation_aborts_commit(spark, store):
    def assert_empty(staged_store):
        assert staged_store.read(COUNTS_TABLE).isEmpty()

    with pytest.raises(AssertionError):
        store.commit(append={COUNTS_TABLE: counts(spark, 1)}, check=assert_empty)
    assert (
        not store.has(COUNTS_TABLE)
        and TableStore(spark, store.folder.root).version == 0
    )


def test_short_lived_scratch_is_deleted_on_context_exit(spark):
    with short_lived_scratch(spark):
        scoped_file = materialize(counts(spark, 1)).inputFiles()[0]
    unscoped_file = materialize(counts(spark, 1)).inputFiles()[0]
    assert [
        Path(urlsplit(file).path).exists() for file in (scoped_file, unscoped_file)
    ] == [False, True]


def test_compaction_rewrites_only_fragmented_partitions_without_appending(spark, store):
    store.commit(append={COUNTS_TABLE: counts(spark, 2)})
    unaffected_files = store.read(COUNTS_TABLE).inputFiles()
    file_counts = []
    for _ in range(4):
        store.commit(append={COUNTS_TABLE: counts(spark, 1)})
        store.compact(COUNTS_TABLE, max_deliveries=2)
        file_counts.append(len(store.read(COUNTS_TABLE).inputFiles()))
    assert file_counts == [2, 3, 2, 3] and set(unaffected_files) < set(
        store.read(COUNTS_TABLE).inputFiles()
    )
    assert values(TableStore(spark, store.folder.root).read(COUNTS_TABLE), "n") == [
        1,
        4,
    ]
    assert len(store.appended_since(COUNTS_TABLE, 1)) == 4


def test_insert_is_idempotent_even_with_out_of_range_timestamps(spark, store):
    events_df = frame(spark, EVENTS, [event("10:00"), event("11:00")])
    out_of_range_ts = when(
        col("created_at") < at("10:30"), timestamp_seconds(lit(10**12))
    )
    events_df = events_df.withColumn(
        "created_at", coalesce(out_of_range_ts, "created_at")
    )
    for _ in range(2):
        store.commit(insert={EVENTS: events_df})
    assert store.read(EVENTS).count() == 2


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_store = TableStore(spark, store.folder.root)
    store.commit(append={COUNTS_TABLE: counts(spark, 1)})
    with pytest.raises(FileExistsError):
        stale_store.commit(append={COUNTS_TABLE: counts(spark, 2)})


def test_versioned_table_supersedes_unversioned_files_without_hiding_rows(
    spark, store, tmp_path
):
    write_table(
        tmp_path, EVENTS, [event("2026-03-01 10:00"), event("2026-03-02 10:00")]
    )
    unversioned_df = Tables(spark, str(tmp_path)).events
    with pytest.raises(ValueError, match="would hide"):
        store.commit(append={EVENTS: unversioned_df.limit(1)})
    store.commit(replace={EVENTS: unversioned_df})

    day = date(2026, 3, 2)
    single_day_df = Scope.for_dates(day, day).select(
        Tables(spark, str(tmp_path)).events
    )
    assert values(single_day_df, "event_date") == [day]
    plan = get_physical_plan(single_day_df)
    assert "event_date" in plan.partition("PartitionFilters: ")[2].partition("]")[0]
