"""Check approximate date-range metrics against their exact values."""

from collections import defaultdict
from datetime import date, timedelta
from math import ceil, floor

from hitloom.model import VITAL_COLUMNS

ID_COLUMNS = {"visitors": "session_id", "visits": "visit_id"}


def group_samples_by_day(events: list[dict]) -> dict[str, dict[date, dict[str, list]]]:
    samples_by_site = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for row in events:
        day_samples = samples_by_site[row["website_id"]][row["created_at"].date()]
        for metric, column in ID_COLUMNS.items():
            day_samples[metric] += [row[column]] * (row["event_type"] not in (2, 5))
        for vital in VITAL_COLUMNS:
            if row["event_type"] == 5 and row.get(vital) is not None:
                day_samples[vital].append(float(row[vital]))
    return samples_by_site


def assert_within_bounds(
    estimates: list[dict], events: list[dict], lengths=(1, 7, 30, 90)
) -> None:
    expected = defaultdict(list)
    for website_id, samples_by_day in group_samples_by_day(events).items():
        for end, length in (
            (end, length) for end in list(samples_by_day) for length in lengths
        ):
            for offset in range(length):
                for metric, samples in samples_by_day.get(
                    end - timedelta(offset), {}
                ).items():
                    expected[website_id, end, length, metric] += samples
    actual = {
        (r["website_id"], r["end_date"], r["days"], r["metric"]): r for r in estimates
    }
    assert len(actual) == len(estimates) and actual.keys() == {
        key for key in expected if expected[key]
    }
    for key, row in actual.items():
        assert_estimates_close(row, expected[key])


def assert_estimates_close(row: dict, samples: list) -> None:
    assert row["samples"] == len(samples)
    if row["metric"] in ID_COLUMNS:
        distinct_count = len(set(samples))
        assert (
            abs(row["estimate"] - distinct_count) <= max(0.05 * distinct_count, 2)
            and row["p50"] is None
        )
        return
    sorted_samples = sorted(samples)
    last_index = len(samples) - 1
    assert row["estimate"] is None
    for name, quantile in {"p50": 0.5, "p75": 0.75, "p95": 0.95}.items():
        low = floor((quantile - 0.01) * last_index)
        high = ceil((quantile + 0.01) * last_index)
        assert sorted_samples[low] <= row[name] <= sorted_samples[high]
