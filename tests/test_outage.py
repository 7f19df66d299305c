"""Tests for outage repair: reproducibility, accuracy against holdout traffic, and rollback."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import mean
from types import SimpleNamespace

import pytest

from hitloom.catalog import load_sql
from hitloom.operators.outage import queries, repair, review
from hitloom.operators.outage.backtest import HoldoutBacktest
from hitloom.operators.outage.donors import SLOT_KEYS
from hitloom.operators.outage.queries import MARCH_OUTAGE
from hitloom.sources.schemas import EVENTS, SESSIONS
from hitloom.sources.tables import Tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    event,
    frame,
    open_tables,
    records,
    values,
    write_table,
)


def generate_seasonal_traffic(scale: int = 1) -> list[dict]:
    """Generate seven weeks of synthetic traffic with daytime and weekday peaks.

    Returning visitors are sampled from a pool of ``300 * scale`` IDs.
    """
    rng, events = random.Random(11), []
    for hour in range(49 * 24):
        start = MARCH_OUTAGE.start + timedelta(hours=hour)
        num_visits = scale * (6 if 8 <= start.hour < 20 else 2)
        for index in range(num_visits if start.weekday() < 5 else num_visits // 2):
            visit_id = f"{hour}-{index}"
            visitor = (
                f"regular{rng.randrange(300 * scale)}"
                if rng.random() < 0.4
                else visit_id
            )
            visit_start = start + timedelta(seconds=rng.randrange(3300))
            events += [
                event(
                    visit_start + timedelta(minutes=page),
                    visitor,
                    f"/{page}",
                    visit_id=visit_id,
                )
                for page in range(rng.choice([1, 1, 2, 4]))
            ]
    return events


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    """Drop two full days of a site's events and repair the gap in place in a temp directory."""
    path = tmp_path_factory.mktemp("outage")
    events = generate_seasonal_traffic()
    holdout = [
        row
        for row in events
        if at("2026-03-18") <= row["created_at"] < at("2026-03-20")
    ]
    retained = [
        row
        for row in events
        if not at("2026-03-18") <= row["created_at"] < at("2026-03-20")
    ]
    sessions = {row["session_id"]: row | {"city": "Oslo"} for row in reversed(retained)}
    write_table(path, EVENTS, retained)
    write_table(path, SESSIONS, sessions.values())
    imputed = records(queries.outage_reconstruct(spark, str(path), output=str(path)))
    tables = Tables(spark, str(path))
    return SimpleNamespace(
        folder=str(path),
        tables=tables,
        kept=retained,
        lost=holdout,
        sessions=sessions,
        imputed=imputed,
    )


def test_imputed_traffic_approximates_holdout(repaired):
    def compute_metrics(events):
        visitor_days = {(row["created_at"].date(), row["session_id"]) for row in events}
        returning = [
            visitor for _, visitor in visitor_days if visitor in repaired.sessions
        ]
        daytime_count = sum(8 <= row["created_at"].hour < 20 for row in events)
        return len(events), daytime_count, len(visitor_days), len(returning)

    assert compute_metrics(repaired.imputed) == pytest.approx(
        compute_metrics(repaired.lost), rel=0.2
    )


def test_repair_commits_events_sessions_and_daily_report(repaired):
    tables = repaired.tables
    imputed = repaired.imputed
    assert tables.events.count() == len(repaired.kept) + len(imputed)
    visitors = {*repaired.sessions, *(row["session_id"] for row in imputed)}
    assert values(tables.sessions, "session_id", "city") == [
        (v, "Oslo") for v in sorted(visitors)
    ]
    daily_stats = records(tables.read(repair.DAILY_IMPUTATION))
    assert sum(day["inserted_events"] for day in daily_stats) == len(imputed)
    assert all(day["inserted_events"] <= day["target_events"] for day in daily_stats)


def test_repair_passes_audit(repaired):
    events = review.get_audit_events(repaired.tables.events, MARCH_OUTAGE)
    checks = ("overlapping_pairs", "orphans", "out_of_range")
    assert values(review.audit_repair(events, repaired.tables.sessions), *checks) == [
        (0, 0, 0)
    ]
    for page in records(review.compare_page_shares(events)):
        assert page["imputed_share"] == pytest.approx(page["real_share"], abs=10)


def test_second_repair_is_rejected_and_rollback_restores_tables(spark, repaired):
    path = repaired.folder
    assert queries.outage_reconstruct(spark, path, output=path).isEmpty()
    assert values(Tables(spark, path).read(repair.REJECTED_WEBSITES), "website_id") == [
        "site"
    ]
    rollback_report = queries.outage_rollback(spark, path, output=path)
    assert values(rollback_report, "events_removed") == [len(repaired.imputed)]
    tables = Tables(spark, path)
    assert_same_rows(
        EVENTS.without_split(tables.events), make_arrow_table(EVENTS, repaired.kept)
    )
    assert_same_rows(
        tables.sessions, make_arrow_table(SESSIONS, repaired.sessions.values())
    )


def test_imputed_events_match_reference_sql_and_slot_assignment(spark, sample):
    imputed = records(queries.outage_reconstruct(spark, sample))
    expected = open_tables(sample).sql(load_sql("imputed_copies")).to_arrow_table()
    assert_same_rows(
        [{name: row[name] for name in expected.column_names} for row in imputed],
        expected,
    )
    assert len({row["event_id"] for row in imputed}) == len(imputed) > 0

    slots = values(
        queries.outage_slot_assignment(spark, sample), *SLOT_KEYS, "session_id"
    )
    visitor_by_slot = {row[:-1]: row[-1] for row in slots}
    assert len(visitor_by_slot) == len(slots)
    for *slot_key, visitor in values(imputed, *SLOT_KEYS, "session_id"):
        assert visitor_by_slot[tuple(slot_key)] in (visitor, None)

    events_by_visitor = defaultdict(list)
    for visitor, *fields in values(imputed, "session_id", "created_at", "visit_id"):
        events_by_visitor[visitor].append(fields)
    for events in events_by_visitor.values():
        for (ts, visit_id), (next_ts, next_visit_id) in pairwise(events):
            assert (visit_id == next_visit_id) == (
                next_ts - ts <= timedelta(minutes=30)
            )


@pytest.mark.usefixtures("any_group_size")
def test_visits_sharing_only_an_endpoint_do_not_overlap(spark):
    intervals = [(0, 10), (0, 5), (5, 5), (5, 5), (10, 20), (20, 20)]
    rows = [
        event(f"10:{minute:02}", visit_id=f"v{index}", tag="imputed")
        for index, interval in enumerate(intervals)
        for minute in interval
    ]
    events = review.get_audit_events(frame(spark, EVENTS, rows), MARCH_OUTAGE)
    assert values(
        review.audit_repair(events, frame(spark, SESSIONS, [])), "overlapping_pairs"
    ) == [3]


def test_high_traffic_backtest_visitor_metrics_are_within_tolerance(spark, tmp_path):
    rows = generate_seasonal_traffic(scale=6)
    write_table(tmp_path, EVENTS, rows)
    write_table(
        tmp_path, SESSIONS, {row["session_id"]: row for row in reversed(rows)}.values()
    )
    tables = Tables(spark, str(tmp_path))
    backtest = HoldoutBacktest(
        tables.events, tables.sessions, MARCH_OUTAGE, queries.HOLDOUT_DATES
    )
    daily_stats, (gap_stats,) = records(backtest.by_day()), records(
        backtest.over_the_gap()
    )
    assert values(daily_stats, "within_tolerance") == [True] * 3
    assert abs(mean(values(daily_stats, "visitor_error"))) < 0.05
    assert abs(mean(values(daily_stats, "returning_error"))) < 0.06
    assert (
        abs(gap_stats["visitor_error"]) < 0.1
        and abs(gap_stats["intensity_error"]) < 0.1
    )
