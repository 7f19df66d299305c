"""Tests for typed property filters, property reports and order extraction."""

from datetime import date
from decimal import Decimal

import pytest

from hitloom.model import EVENT_KEY, DataType
from hitloom.operators.properties import reports, selection
from hitloom.operators.properties.conditions import (
    PropertyFilter,
    match_property_filters,
)
from hitloom.operators.revenue.orders import orders, extract_revenue_candidates
from hitloom.sources.schemas import EVENT_DATA, EVENTS, SESSION_DATA
from tests.support import at, event, frame, values


def stored(
    entity_id: str, key: str, data_type: DataType, text: str | None, **overrides
) -> dict:
    """Build a property row with ``entity_id`` as both its event ID and session ID."""
    return {
        "website_id": "site",
        "event_id": entity_id,
        "session_id": entity_id,
        "data_key": key,
        "data_type": data_type,
        "string_value": text,
        "number_value": Decimal(text) if data_type == DataType.NUMBER else None,
        "date_value": at(text) if data_type == DataType.DATE else None,
        "created_at": at("10:00"),
    } | overrides


def test_filters_require_matching_key_and_type_even_when_negated(spark):
    rows = [
        stored("number", "x", DataType.NUMBER, "7.0000"),
        stored("text", "x", DataType.TEXT, "7"),
        stored("null", "x", DataType.TEXT, None),
        stored("date", "x", DataType.DATE, "2026-03-02 03:00"),
        stored("strings", "x", DataType.ARRAY, '["7"]'),
        stored("numbers", "x", DataType.ARRAY, "[7]"),
        stored("cut off", "x", DataType.ARRAY, '["7"'),
        stored("other key", "y", DataType.TEXT, "8"),
    ]
    filters = {
        "at least": [PropertyFilter("x", "gte", 7, DataType.NUMBER)],
        "differs": [PropertyFilter("x", "neq", "8", DataType.TEXT)],
        "as text": [PropertyFilter("x", "eq", "7")],
        "local day": [PropertyFilter("x", "on", date(2026, 3, 1), DataType.DATE)],
        "has": [PropertyFilter("x", "has", "7", DataType.ARRAY)],
        "lacks": [PropertyFilter("x", "lacks", "7", DataType.ARRAY)],
        "both keys": [PropertyFilter("x", "eq", "7"), PropertyFilter("y", "eq", "8")],
    }
    matched_df = match_property_filters(
        frame(spark, EVENT_DATA, rows), EVENT_KEY, filters, "America/New_York"
    )
    assert dict(values(matched_df, "event_id", "met")) == {
        "number": ["at least", "as text"],
        "text": ["differs", "as text"],
        "date": ["local day"],
        "strings": ["has"],
        "numbers": ["lacks"],
        "cut off": ["lacks"],
    }
    with pytest.raises(ValueError):
        PropertyFilter("x", "c", 7, DataType.NUMBER)


def test_array_elements_are_counted_individually_as_compact_json(spark):
    # Synthetic input: the last five values are intentionally not valid JSON arrays.
    raw_values = ['["a", "a", 7, true, null, {"z": 1, "a": [ "é" ]}]']
    raw_values += ['"a"', '["a"] x', "['a']", "null", None]
    properties_df = frame(
        spark,
        EVENT_DATA,
        [stored("e", "x", DataType.ARRAY, text) for text in raw_values],
    )
    totals = values(
        reports.top_values(properties_df, ["data_key"], limit=10), "value", "total"
    )
    assert dict(totals) == {"7": 1, "a": 2, "true": 1, '{"z":1,"a":["é"]}': 1}


def test_reports_can_be_filtered_by_other_properties(spark):
    events_df = frame(
        spark, EVENTS, [event("10:00", name, event_id=name) for name in "aab"]
    )
    rows = [
        *[stored(name, "seats", DataType.NUMBER, "2", write_id=1) for name in "abc"],
        *[stored(name, "tier", DataType.TEXT, "plus", write_id=2) for name in "ac"],
        stored("b", "tier", DataType.TEXT, "basic", write_id=4),
    ]
    superseded_row = stored("b", "tier", DataType.TEXT, "plus", write_id=3)
    tier_filters = [PropertyFilter("tier", "eq", "plus")]
    event_properties_df = selection.event_properties(
        events_df, frame(spark, EVENT_DATA, rows), filters=tier_filters
    )
    session_data_df = frame(spark, SESSION_DATA, [*rows, superseded_row])
    for filtered_df in (
        event_properties_df,
        selection.session_properties(events_df, session_data_df, filters=tier_filters),
    ):
        assert values(filtered_df, "session_id", "data_key") == [
            ("a", "seats"),
            ("a", "tier"),
        ]


def test_orders_are_parsed_strictly_and_historical_revenue_leniently(spark):
    amounts = {
        "paid": ("revenue", DataType.NUMBER, "5"),
        "refund": ("revenue", DataType.NUMBER, "-5"),
        "text": ("netRevenue", DataType.TEXT, "+1.00005"),
        "spaced": ("revenue", DataType.TEXT, " 1"),
        "huge": ("Revenue", DataType.NUMBER, "1" + "0" * 15),
    }
    rows = [stored(name, *amount) for name, amount in amounts.items()]
    rows += [stored(name, "currency", DataType.TEXT, "eur") for name in amounts]
    events_df = frame(
        spark, EVENTS, [event("10:00", event_id=name) for name in amounts] * 2
    )
    properties_df = frame(spark, EVENT_DATA, rows * 2)
    assert values(orders(events_df, properties_df), "event_id", "currency") == [
        ("paid", "EUR")
    ]
    assert values(
        extract_revenue_candidates(events_df, properties_df),
        "event_id",
        "revenue",
        "reason",
    ) == [
        ("huge", None, "bad_amount"),
        ("paid", 5, None),
        ("refund", -5, None),
        ("spaced", None, "bad_amount"),
        ("text", Decimal("1.0001"), None),
    ]
