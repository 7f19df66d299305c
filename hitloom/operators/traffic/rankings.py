"""Rankings of pages, visitor attributes, campaigns and their combinations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    inline,
    regexp_replace,
    when,
)

from hitloom.functions.events import (
    is_event_type,
    is_view,
    first_event_value,
    last_event_value,
    normalized_dimension_value,
    raw_dimension_value,
)
from hitloom.functions.text import contains_any, or_empty
from hitloom.functions.urls import parse_query_string
from hitloom.model import SITE_KEY, UTM_COLUMNS, EventType
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.measures import (
    MEASURES,
    SPAN_COLUMNS,
    VIEW_COLUMNS,
    audience_sort_order,
    measure,
    measure_spans,
    measure_stacked,
    merge_spans,
    build_visit_spans,
)
from hitloom.plans.ranking import percent_of_total, top_k
from hitloom.plans.reshape import stack

# Location names are not unique across countries, so these are also grouped by country.
_LOCATION_DIMENSIONS = ("region", "city")
_MAX_SEARCH_TERMS = 5


def page_metrics(
    events: DataFrame,
    dimensions: Sequence[str],
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 500,
    offset: int = 0,
) -> DataFrame:
    """Rank each dimension's values by visitor count; ``share`` is relative to the returned rows."""
    partition_keys = [*SITE_KEY, "dimension"]
    group_keys = [*partition_keys, "value"]
    views = scope.select(events).where(is_view())
    metrics = measure_stacked(
        views,
        lambda df: _unpivot_non_empty_values(df, VIEW_COLUMNS, dimensions),
        group_keys,
        len(dimensions),
    )
    ranked = top_k(metrics, partition_keys, audience_sort_order("value"), limit, offset)
    share = percent_of_total("visitors", partition_keys).alias("share")
    return ranked.select(*partition_keys, "value", "rank", *MEASURES, share)


def visitor_metrics(
    events: DataFrame,
    dimensions: Sequence[str],
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 500,
    offset: int = 0,
) -> DataFrame:
    """Rank each visitor attribute's values by visitor count; regions and cities include country."""
    partition_keys = [*SITE_KEY, "dimension"]
    group_keys = [*partition_keys, "value", "country"]
    # Attributes rarely change within a visit, so pre-aggregate by visit before unpivoting.
    attributes = {
        name: normalized_dimension_value(name) for name in ("country", *dimensions)
    }
    views = scope.select(events).where(is_view()).withColumns(attributes)
    visits = build_visit_spans(views, [*SITE_KEY, *attributes])
    values = stack(
        visits, [*SPAN_COLUMNS, "country"], {name: name for name in dimensions}
    )
    country = or_empty(
        when(col("dimension").isin(*_LOCATION_DIMENSIONS), col("country"))
    )
    spans = merge_spans(
        values.where("value != ''").withColumn("country", country), group_keys
    )
    metrics = measure_spans(spans, group_keys)
    ranked = top_k(
        metrics, partition_keys, audience_sort_order("value", "country"), limit, offset
    )
    return ranked.select(*partition_keys, "value", "country", "rank", *MEASURES)


def entry_exit_pages(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, limit: int = 500, offset: int = 0
) -> DataFrame:
    """Rank entry and exit pages by visitor count, computing measures over the whole visit.

    Filters select visits; they do not change a visit's entry or exit page.
    """
    visits = build_visit_spans(
        scope.audience(events).where(is_view()),
        SITE_KEY,
        first_event_value("url_path").alias("entry_url"),
        last_event_value("url_path").alias("exit_url"),
        bool_or(scope.condition()).alias("chosen"),
    )
    return rank_entry_exit_pages(visits.where("chosen"), limit, offset)


def rank_entry_exit_pages(visits: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """Rank the ``entry_url`` and ``exit_url`` of visit spans."""
    partition_keys = [*SITE_KEY, "side"]
    url_columns = {"entry": "entry_url", "exit": "exit_url"}
    spans = stack(visits, SPAN_COLUMNS, url_columns, "side", "url_path")
    metrics = measure_spans(
        spans.where(col("url_path") != ""), [*partition_keys, "url_path"]
    )
    ranked = top_k(
        metrics, partition_keys, audience_sort_order("url_path"), limit, offset
    )
    return ranked.select(*partition_keys, "url_path", "rank", *MEASURES)


def compute_breakdown(
    events: DataFrame,
    dimensions: Sequence[str],
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 500,
) -> DataFrame:
    """Compute page view ``MEASURES`` per combination of ``dimensions``, including empty values."""
    page_views = scope.select(events).where(is_event_type(EventType.PAGE_VIEW))
    with_dimensions = page_views.withColumns(
        {name: or_empty(raw_dimension_value(name)) for name in dimensions}
    )
    group_keys = [*SITE_KEY, *dimensions]
    metrics = measure(with_dimensions, group_keys)
    ranked = top_k(
        metrics, SITE_KEY, [desc("visitors"), desc("pageviews"), *dimensions], limit
    )
    return ranked.select(*group_keys, "rank", *MEASURES)


def utm_report(
    events: DataFrame, scope: Scope = DEFAULT_SCOPE, limit: int = 50
) -> DataFrame:
    """Rank the values of each UTM field by page view count."""
    page_views = scope.select(events).where(is_event_type(EventType.PAGE_VIEW))
    ranked = _rank_by_frequency(
        _unpivot_non_empty_values(page_views, SITE_KEY, UTM_COLUMNS), limit
    )
    return ranked.withColumnsRenamed({"dimension": "field", "total": "views"})


def suggest_values(
    events: DataFrame,
    dimensions: Sequence[str],
    terms: Sequence[str] = (),
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 10,
) -> DataFrame:
    """Return the most frequent values containing any of ``terms``, for filter autocomplete.

    Only the scope's websites and time range apply, so existing filters do not hide suggestions.
    """
    if len(terms) > _MAX_SEARCH_TERMS:
        raise ValueError(f"A search takes at most {_MAX_SEARCH_TERMS} terms.")
    values = _unpivot_non_empty_values(scope.in_range(events), SITE_KEY, dimensions)
    return _rank_by_frequency(
        values.where(contains_any("value", terms)) if terms else values, limit
    )


def query_parameters(events: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Weight each decoded parameter-value pair by summing its query strings' visitor counts."""
    queries = (
        scope.select(events)
        .where(is_view() & (col("url_query") != ""))
        .groupBy(*SITE_KEY, "url_query")
        .agg(count_distinct("session_id").alias("weight"))
    )
    pairs = parse_query_string(regexp_replace("url_query", r"^\?", ""))
    return (
        queries.select(*SITE_KEY, "weight", inline(pairs).alias("param", "value"))
        .groupBy(*SITE_KEY, "param", "value")
        .agg(F.sum("weight").alias("weight"))
    )


def _unpivot_non_empty_values(
    df: DataFrame, id_columns: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    values = stack(
        df, id_columns, {name: normalized_dimension_value(name) for name in dimensions}
    )
    return values.where(col("value") != "")


def _rank_by_frequency(values: DataFrame, limit: int) -> DataFrame:
    partition_keys = [*SITE_KEY, "dimension"]
    counts = values.groupBy(*partition_keys, "value").agg(count("*").alias("total"))
    ranked = top_k(counts, partition_keys, [desc("total"), "value"], limit)
    return ranked.select(*partition_keys, "value", "rank", "total")
