"""Tests for daily visitor targets, visitor eligibility, and deterministic slot assignment."""

import hashlib
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import cycle

import pytest

from hitloom.catalog import load_sql
from hitloom.operators.outage.assignment import (
    assign_visitors_to_slots,
    build_visit_assignment,
)
from hitloom.operators.outage.queries import MARCH_OUTAGE
from hitloom.sources.schemas import EVENTS, SESSIONS
from hitloom.sources.tables import Tables
from tests.support import at, frame, open_tables, read_table, records

VISITOR_PROFILE_SCHEMA = "return_rate double, intensity double"


def unit(*parts: object) -> float:
    digest = hashlib.md5("|".join(map(str, parts)).encode()).hexdigest()
    return int(digest[:8], 16) % 2**31 / (2**31 - 1)


def by_day(rows: list[dict]) -> dict[tuple, list[dict]]:
    rows_by_day = defaultdict(list)
    for row in rows:
        rows_by_day[row["website_id"], row["day"]].append(row)
    return rows_by_day


def spread(slots: list[dict]) -> list[tuple]:
    slot_keys = [(row["hour_of_day"], row["slot"]) for row in slots]
    return sorted(
        slot_keys, key=lambda key: (unit("spread", slots[0]["day"], *key), key)
    )


def assert_matches_reference_assignment(
    slots: list[dict], visitors: list[dict]
) -> None:
    """Assert that one day's slot assignment matches a pure-Python reference implementation."""
    day = slots[0]["day"]
    weights = {row["session_id"]: row["intensity"] for row in visitors}
    shuffled = sorted(
        weights, key=lambda visitor: (unit("shuf", day, visitor), visitor)
    )
    guaranteed = dict(zip(spread(slots), shuffled, strict=False))
    expected = {key: (visitor, True) for key, visitor in guaranteed.items()}
    for hour in range(24):
        available = weights.keys() - {
            visitor for (h, _), visitor in guaranteed.items() if h == hour
        }
        ranked = sorted(
            available,
            key=lambda v: (-(unit("hs", day, hour, v) ** (1 / weights[v])), v),
        )
        open_slots = sorted(
            key for key in spread(slots) if key[0] == hour and key not in guaranteed
        )
        expected |= {
            key: (v, False) for key, v in zip(open_slots, cycle(ranked or [None]))
        }

        slot_counts = Counter(
            row["session_id"] for row in slots if row["hour_of_day"] == hour
        )
        assert (
            slot_counts.keys() == weights.keys()
            or max(slot_counts.values(), default=1) == 1
        )
    for row in slots:
        visitor = None if row["crowded"] else row["session_id"]
        assert (visitor, row["guaranteed"]) == expected.pop(
            (row["hour_of_day"], row["slot"])
        )


@pytest.fixture(scope="module")
def casting(spark, sample):
    tables = Tables(spark, sample)
    return build_visit_assignment(tables.events, tables.sessions, MARCH_OUTAGE)


def stated(sample: str, query_name: str) -> list[dict]:
    return open_tables(sample).sql(load_sql(query_name)).to_arrow_table().to_pylist()


def test_daily_visitors_match_target_capped_by_visit_count(casting, sample):
    target_rows = stated(sample, "outage_visitor_targets")
    targets = {(row["website_id"], row["gap_date"]): row for row in target_rows}
    daily_stats = records(casting.days())
    assert sum(day["visits"] for day in daily_stats) == len(
        stated(sample, "sample_donor_visits")
    )
    for day in daily_stats:
        target = targets.get(
            (day["website_id"], day["day"]), {"target_visitors": day["visits"]}
        )
        assert day["visitors"] == min(target["target_visitors"], day["visits"])
        if (
            day["visitors"] == target["target_visitors"] > 5
            and not target["border_day"]
        ):
            assert day["new_visitors"] == target["target_new"]


def test_selected_visitors_are_eligible_for_their_origin(casting, sample):
    core = {
        row["session_id"]
        for row in stated(sample, "outage_returning_core")
        if row["in_core"]
    }
    observed = {
        (row["session_id"], row["created_at"].date())
        for row in read_table(sample, EVENTS)
    }
    existing_ids = {row["session_id"] for row in read_table(sample, SESSIONS)}
    visitors = records(casting.roster())
    first_seen = {row["session_id"]: row["day"] for row in visitors if row["is_new"]}
    for row in visitors:
        visitor, day = row["session_id"], row["day"]
        assert {
            "core": visitor in core,
            "border": (visitor, day) in observed and visitor in existing_ids,
            "new": first_seen.get(visitor) == day and visitor not in existing_ids,
            "newcomer": first_seen.get(visitor, date.max) < day,
        }[row["origin"]]
    assert {row["origin"] for row in visitors} == {"core", "border", "new", "newcomer"}


def test_sample_slot_assignment_matches_reference(casting):
    visitors_by_day = by_day(records(casting.roster()))
    for day, slots in by_day(records(casting.slots)).items():
        assert_matches_reference_assignment(slots, visitors_by_day[day])


@pytest.mark.usefixtures("any_group_size")
def test_assignment_handles_excess_slots_excess_visitors_and_skewed_weights(spark):
    rng, slots, visitors = random.Random(8), [], []
    sizes = {"one": (1, 2, 3), "idle": (9, 1, 4), "large": (300, 12, 60)}
    for site, (num_visitors, num_hours, slots_per_hour) in sizes.items():
        day = {"website_id": site, "day": date(2026, 3, 2)}
        site_slots = [
            day
            | {"hour_start": at(f"{hour:02}:00"), "hour_of_day": hour, "slot": slot + 1}
            for hour in range(num_hours)
            for slot in range(slots_per_hour)
        ]
        ranks = {slot_key: rank for rank, slot_key in enumerate(spread(site_slots), 1)}
        slots += [
            row | {"rank": ranks[row["hour_of_day"], row["slot"]]} for row in site_slots
        ]
        weights = rng.choices([0.25, 4.0], [4, 1], k=num_visitors)
        visitors += [
            day | {"session_id": f"v{n}", "intensity": w} for n, w in enumerate(weights)
        ]
    day = "website_id string, day date"
    assigned_df = assign_visitors_to_slots(
        frame(
            spark,
            f"{day}, hour_start timestamp, hour_of_day int, slot int, rank long",
            slots,
        ),
        frame(
            spark,
            f"{day}, session_id string, origin string, {VISITOR_PROFILE_SCHEMA}",
            visitors,
        ),
    )
    actual = by_day(records(assigned_df))
    for key, day_visitors in by_day(visitors).items():
        assert len(actual[key]) == len(by_day(slots)[key])
        assert_matches_reference_assignment(actual[key], day_visitors)
    assert sum(row["crowded"] for row in actual["one", date(2026, 3, 2)]) == 2
    extra_slots = Counter(
        r["intensity"] for r in actual["large", date(2026, 3, 2)] if not r["guaranteed"]
    )
    assert extra_slots[4.0] > 2 * extra_slots[0.25]
