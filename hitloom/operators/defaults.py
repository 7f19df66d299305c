"""Default time zone, date ranges and scopes for the predefined queries."""

from datetime import UTC, date, datetime

from hitloom.operators.scope import Filter, Scope

TIME_ZONE = "America/New_York"
FIRST_DAY = date(2026, 2, 16)
LAST_DAY = date(2026, 4, 5)
NOW = datetime(2026, 4, 2, 16, tzinfo=UTC)

LOCAL_SCOPE = Scope(time_zone=TIME_ZONE)
MOBILE_SCOPE = LOCAL_SCOPE.where(Filter("device", "eq", "mobile"))
BERLIN_SCOPE = Scope(time_zone="Europe/Berlin")
FULL_RANGE_SCOPE = Scope.for_dates(FIRST_DAY, LAST_DAY, TIME_ZONE)
LAST_TWO_WEEKS_SCOPE = Scope(
    start=datetime(2026, 3, 23, tzinfo=UTC),
    end=datetime(2026, 4, 5, 23, 59, 59, 999_000, tzinfo=UTC),
)
