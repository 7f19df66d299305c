"""The event log data model: website -> session -> visit -> event -> property.

A *session* identifies a pseudonymous visitor, and a *visit* is one period of their activity.
"""

from enum import IntEnum


class EventType(IntEnum):
    """The type of a stored event."""

    PAGE_VIEW = 1
    CUSTOM = 2
    LINK = 3
    PIXEL = 4
    PERFORMANCE = 5


class DataType(IntEnum):
    """The data type of a custom property value; a key's type can vary over time."""

    TEXT = 1
    NUMBER = 2
    BOOLEAN = 3
    DATE = 4
    ARRAY = 5


class SampleType(IntEnum):
    """The type of interaction recorded by a heatmap sample."""

    CLICK = 1
    SCROLL = 2


SITE_KEY = ("website_id",)
SESSION_KEY = ("website_id", "session_id")
VISIT_KEY = ("website_id", "session_id", "visit_id")
EVENT_KEY = ("website_id", "event_id")

# Break timestamp ties by event id, so that "first" and "last" are deterministic.
EVENT_ORDER = ("created_at", "event_id")

VISITOR_COLUMNS = (
    "browser",
    "os",
    "device",
    "screen",
    "language",
    "country",
    "region",
    "city",
)
PROFILE_COLUMNS = ("distinct_id", "hostname", *VISITOR_COLUMNS)
UTM_COLUMNS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")
CLICK_ID_COLUMNS = ("gclid", "fbclid", "msclkid", "ttclid", "li_fat_id", "twclid")
CAMPAIGN_COLUMNS = UTM_COLUMNS + CLICK_ID_COLUMNS
VITAL_COLUMNS = ("lcp", "inp", "cls", "fcp", "ttfb")

# Maximum length, in characters, of each stored text column.
TEXT_LIMITS = {
    "browser": 20,
    "os": 20,
    "device": 20,
    "screen": 11,
    "language": 35,
    "country": 2,
    "region": 20,
    "city": 50,
    "distinct_id": 50,
    "event_name": 50,
    "tag": 50,
    "hostname": 100,
    "url_path": 500,
    "url_query": 500,
    "page_title": 500,
    "referrer_domain": 500,
    "referrer_path": 500,
    "referrer_query": 500,
    "data_key": 500,
    "string_value": 500,
    "currency": 10,
    **dict.fromkeys(CAMPAIGN_COLUMNS, 255),
}
