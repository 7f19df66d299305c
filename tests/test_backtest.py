"""Tests that the backtest scores the outage jobs' imputation without leaking holdout data."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from statistics import mean

import pytest

from hitloom.operators.outage import queries
from hitloom.operators.outage.backtest import HoldoutBacktest, ErrorTolerance
from hitloom.operators.outage.queries import HOLDOUT_DATES, BACKTEST_OUTAGE
from hitloom.sources.schemas import EVENTS, SESSIONS
from hitloom.sources.tables import Tables
from tests.support import assert_same_rows, at, read_table, records, values, write_table


def get_event_date(row: dict) -> date | None:
    return row["created_at"] and row["created_at"].date()


def test_scores_match_imputation_without_holdout_data(spark, sample, tmp_path):
    events = {
        row["event_id"]: row
        for row in read_table(sample, EVENTS)
        if row["tag"] != "imputed"
    }
    sessions = read_table(sample, SESSIONS)
    for table, rows in {EVENTS: events.values(), SESSIONS: sessions}.items():
        write_table(
            tmp_path,
            table,
            [row for row in rows if get_event_date(row) not in HOLDOUT_DATES],
        )
    outage = replace(BACKTEST_OUTAGE, probe=at("2026-03-11"))
    imputed_events = records(
        queries.outage_reconstruct(spark, str(tmp_path), outage=outage)
    )
    roster = records(queries.outage_visitor_roster(spark, str(tmp_path), outage=outage))
    imputed_counts = Counter(
        (row["website_id"], get_event_date(row)) for row in imputed_events
    )
    first_seen_dates = {row["session_id"]: get_event_date(row) for row in sessions}
    holdout_events = [
        row for row in events.values() if get_event_date(row) in HOLDOUT_DATES
    ]

    def compute_expected_score(site: str, day: date) -> dict:
        session_ids = [
            r["session_id"]
            for r in holdout_events
            if (r["website_id"], get_event_date(r)) == (site, day)
        ]
        actual_is_new = [
            first_seen_dates.get(session) == day for session in set(session_ids)
        ]
        daily_roster = [
            row for row in roster if (row["website_id"], row["gap_date"]) == (site, day)
        ]
        planned_is_new = {
            row["session_id"]: row["is_new"] for row in daily_roster
        }.values()
        visitor_error = len(planned_is_new) / len(actual_is_new) - 1
        returning_error = (
            sum(actual_is_new) / len(actual_is_new)
            - sum(planned_is_new) / len(planned_is_new)
            if daily_roster
            else None
        )
        within_tolerance = (
            round(abs(visitor_error), 9) <= 0.25
            and round(abs(returning_error), 9) <= 0.15
        )
        return {
            "website_id": site,
            "held_date": day,
            "actual_events": len(session_ids),
            "actual_visitors": len(actual_is_new),
            "actual_new": sum(actual_is_new),
            "imputed_events": imputed_counts[site, day],
            "planned_visitors": len(planned_is_new),
            "planned_new": sum(planned_is_new),
            "visitor_error": visitor_error,
            "returning_error": returning_error,
            "within_tolerance": within_tolerance,
        }

    expected = [
        compute_expected_score(*key)
        for key in {(row["website_id"], get_event_date(row)) for row in holdout_events}
    ]
    assert any(row["imputed_events"] for row in expected)
    assert_same_rows(queries.outage_backtest(spark, sample), expected)


@pytest.mark.parametrize("held", [(), HOLDOUT_DATES[::2]])
def test_rejects_empty_or_nonconsecutive_holdout_dates(spark, sample, held):
    with pytest.raises(ValueError, match="consecutive"):
        queries.outage_backtest(spark, sample, held_dates=held)


def test_mean_returning_and_visitor_errors_are_within_tolerance_for_top_sites(
    spark, sample
):
    tables = Tables(spark, str(Path(sample).with_name("sf0.1")))
    backtest = HoldoutBacktest(
        tables.events, tables.sessions, BACKTEST_OUTAGE, HOLDOUT_DATES
    )
    gap_scores = sorted(
        records(backtest.over_the_gap()), key=lambda row: -row["actual_visitors"]
    )[:6]
    top_sites = values(gap_scores, "website_id")
    daily_scores = [
        row for row in records(backtest.by_day()) if row["website_id"] in top_sites
    ]
    assert abs(mean(values(daily_scores, "returning_error"))) < 0.05
    assert abs(mean(values(gap_scores, "visitor_error"))) < ErrorTolerance().visitors
