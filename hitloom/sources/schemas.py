"""Schemas and storage layouts of the stored tables. Schemas are never inferred."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, greatest, least, lit
from pyspark.sql.types import StructType

from hitloom.functions.times import time_bucket
from hitloom.model import CAMPAIGN_COLUMNS, SESSION_KEY, VISITOR_COLUMNS
from hitloom.plans.ranking import first_per_group

FIRST_FOLDER = date(1900, 1, 1)
LAST_FOLDER = date(9999, 1, 1)


@dataclass(frozen=True)
class Split:
    """Partitioning by the UTC day or month of ``time``, a column name or SQL expression.

    Day partitions can be nested ``within`` month partitions; they are still read and rewritten
    individually.
    """

    name: str
    time: str
    unit: Literal["day", "month"]
    within: "Split | None" = None

    @property
    def levels(self) -> tuple["Split", ...]:
        """The partition levels, outermost first."""
        return (self.within, self) if self.within else (self,)

    def value(self) -> Column:
        """Return the start date of each row's partition.

        Null timestamps go to the first partition. Out-of-range timestamps from faulty clocks are
        clamped to the first or last partition.
        """
        bucket = time_bucket(expr(self.time), self.unit)
        return least(greatest(bucket, lit(FIRST_FOLDER)), lit(LAST_FOLDER))

    def dates_of(self, df: DataFrame) -> set[date]:
        """Collect the distinct partition dates in ``df``; the date range bounds the result size."""
        return {day for (day,) in df.select(self.value()).distinct().collect()}


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    ``schema`` is a DDL string; a derived table may omit it and use its DataFrame's schema.
    ``order`` is the sort order within each file, and ``key`` identifies rows that are already
    stored. ``combine`` merges rows for the same entity into one. Its result must not depend on how
    rows are batched, because it is reapplied to arbitrary unions of its own output. ``by_date``
    means new rows are already partitioned by date and need no shuffle before the write. If batches
    arrive already combined, a merge can be split into as many ``merge_keys`` ranges as the data
    volume requires.
    """

    name: str
    schema: str | None = None
    split: Split | None = None
    order: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    by_date: bool = False
    merge_keys: tuple[str, ...] = ()

    @property
    def plain_name(self) -> str:
        """The file or directory name used when the table is provided as plain Parquet."""
        return f"{self.name}.parquet"

    @property
    def columns(self) -> list[str]:
        """The column names in the declared schema."""
        return StructType.fromDDL(self.schema).names

    def with_split(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df`` if the table is partitioned."""
        return df.withColumn(self.split.name, self.split.value()) if self.split else df

    def without_split(self, df: DataFrame) -> DataFrame:
        """Drop the partition column from ``df`` if the table is partitioned."""
        return df.drop(self.split.name) if self.split else df

    def dates_of(self, df: DataFrame) -> set[date | None]:
        """Return the partition dates in ``df``, or ``{None}`` if the table is unpartitioned."""
        return self.split.dates_of(df) if self.split else {None}


def latest_writes(writes: DataFrame) -> DataFrame:
    """Return the full row of the latest write for each visitor property."""
    latest_first = [desc("created_at"), desc("write_id")]
    return first_per_group(writes, [*SESSION_KEY, "data_key"], latest_first)


def _text(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


BY_EVENT_DATE = Split("event_date", "created_at", "day")
BY_EVENT_MONTH = Split("event_month", "created_at", "month")
BY_RECEIVED_DATE = Split("received_date", "received_at", "day")

_VISITOR_SORT_ORDER = (*SESSION_KEY, "created_at")
_HEADERS_DDL = "headers array<struct<name: string, value: string>>"
_PROPERTY_DDL = """data_key string, data_type int, string_value string, number_value decimal(22,4),
    date_value timestamp, created_at timestamp"""

# The fields of a tracking hit's payload. ``data`` is JSON text and ``timestamp`` is epoch seconds.
PAYLOAD_FIELDS = {
    **dict.fromkeys(
        ("website", "link", "pixel", "hostname", "url", "referrer", "title"), "string"
    ),
    **dict.fromkeys(("language", "screen", "name", "tag", "data", "id"), "string"),
    **dict.fromkeys(("ip", "userAgent"), "string"),
    "timestamp": "bigint",
    **dict.fromkeys(("browser", "os", "device"), "string"),
    **dict.fromkeys(("lcp", "inp", "cls", "fcp", "ttfb"), "double"),
}
_PAYLOAD_DDL = ", ".join(f"{name}: {dtype}" for name, dtype in PAYLOAD_FIELDS.items())

EVENTS = Table(
    "website_event",
    f"""event_id string, website_id string, session_id string, visit_id string,
    created_at timestamp, event_type int, event_name string, tag string, distinct_id string,
    hostname string, {_text(*VISITOR_COLUMNS)},
    url_path string, url_query string, page_title string,
    referrer_domain string, referrer_path string, referrer_query string, {_text(*CAMPAIGN_COLUMNS)},
    lcp decimal(10,1), inp decimal(10,1), cls decimal(10,4), fcp decimal(10,1),
    ttfb decimal(10,1)""",
    BY_EVENT_DATE,
    _VISITOR_SORT_ORDER,
    key=("event_id",),
)
SESSIONS = Table(
    "website_session",
    f"""session_id string, website_id string, distinct_id string, hostname string,
    {_text(*VISITOR_COLUMNS)}, created_at timestamp""",
    order=SESSION_KEY,
    key=("session_id",),
)
EVENT_DATA = Table(
    "event_data",
    f"""event_id string, website_id string, session_id string, url_path string, event_name string,
    {_PROPERTY_DDL}""",
    BY_EVENT_DATE,
    _VISITOR_SORT_ORDER,
)
SESSION_DATA = Table(
    "session_data",
    f"write_id bigint, website_id string, session_id string, distinct_id string, {_PROPERTY_DDL}",
    order=(*SESSION_KEY, "data_key"),
)
# The same table compacted to the latest values; all readers can still treat it as a change log.
CURRENT_SESSION_DATA = replace(SESSION_DATA, combine=latest_writes)
CURRENT_PROPERTY_COLUMNS = (
    *(*SESSION_KEY, "data_key", "write_id", "distinct_id", "data_type"),
    *("string_value", "number_value", "date_value", "created_at"),
)
# ``is_lenient`` flags amounts that count as orders only under the backfill's lenient parsing.
REVENUE = Table(
    "revenue",
    """event_id string, website_id string, session_id string, event_name string, currency string,
    revenue decimal(22,4), created_at timestamp, is_lenient boolean""",
    BY_EVENT_DATE,
    _VISITOR_SORT_ORDER,
    key=("event_id", "currency", "revenue"),
)
HEATMAP_EVENTS = Table(
    "heatmap_event",
    """heatmap_event_id string, website_id string, session_id string, visit_id string,
    url_path string, event_type int, x int, y int, page_x int, page_y int, page_w int, page_h int,
    viewport_w int, viewport_h int, scroll_pct int, created_at timestamp""",
    BY_EVENT_DATE,
    ("website_id", "url_path", "created_at"),
    key=("heatmap_event_id",),
)
REPLAYS = Table(
    "session_replay",
    """replay_id string, website_id string, session_id string, visit_id string, chunk_index bigint,
    events array<string>, event_count int, started_at timestamp, ended_at timestamp,
    created_at timestamp""",
    BY_EVENT_DATE,
    ("website_id", "visit_id", "chunk_index"),
    key=("replay_id",),
)
PERF_ENTRIES = Table(
    "perf_entry",
    """entry_id bigint, website_id string, load_id bigint, entry_type string,
    start_ms decimal(10,1), duration_ms decimal(10,1), shift_value double, had_recent_input boolean,
    interaction_id bigint""",
)
RAW_HITS = Table(
    "raw_hit",
    f"hit_id bigint, received_at timestamp, {_HEADERS_DDL}, type string, payload struct<{_PAYLOAD_DDL}>",
    BY_RECEIVED_DATE,
)
REQUESTS = Table(
    "collect_request",
    f"""request_id bigint, received_at timestamp, route string, {_HEADERS_DDL}, session_id string,
    visit_id string, body string""",
    BY_RECEIVED_DATE,
)
SOURCES = Table(
    "traffic_source",
    """source_id string, kind string, name string, domain string, slug string, reset_at timestamp,
    deleted_at timestamp, recorder_enabled boolean, replay_config string""",
)
# If the ``is_regex`` column is missing, all patterns are treated as literals.
RULES = Table(
    "match_rule",
    "rule_id bigint, kind string, field string, pattern string, label string, is_regex boolean",
)
IP_RANGES = Table(
    "ip_range",
    "range_id bigint, start_ip string, end_ip string, country string, region string, city string",
)
