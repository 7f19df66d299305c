"""Extract an event's page, referrer and campaign columns from the URLs in its hit."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    when,
)

from hitloom.functions.text import truncate_to_column_limits, null_if_empty, strip_www
from hitloom.functions.urls import (
    decode_component,
    decode_path,
    get_first_param,
    parse_query_string,
    resolve_path,
    url_host,
    url_part,
)
from hitloom.model import CAMPAIGN_COLUMNS
from hitloom.operators.ingest.hits import payload

REFERRER_COLUMNS = ("referrer_domain", "referrer_path", "referrer_query")
PAGE_COLUMNS = ("hostname", "url_path", "url_query", "page_title", *REFERRER_COLUMNS)

# The path that a tracking script sends when it has no URL to report.
_UNDEFINED_PATH = "/undefined"


@dataclass(frozen=True)
class UrlOptions:
    """URL normalization options, so that variants of the same page are counted together."""

    drop_trailing_slash: bool = False
    drop_query: bool = False
    drop_fragment: bool = False


DEFAULT_URL_OPTIONS = UrlOptions()


def with_page(hits: DataFrame, options: UrlOptions = DEFAULT_URL_OPTIONS) -> DataFrame:
    """Add ``PAGE_COLUMNS``: resolved, decoded paths and raw queries, truncated to column limits."""
    url = coalesce(payload("url"), lit(_UNDEFINED_PATH))
    referrer = null_if_empty(payload("referrer"))
    payload_host = null_if_empty(payload("hostname"))
    path = col("url_path")

    def extract_domain(url_col: Column) -> Column:
        host = coalesce(
            null_if_empty(url_host(url_col)), payload_host, lit("localhost")
        )
        return when(url_col.isNotNull(), strip_www(lower(host)))

    def extract_query(url_col: Column) -> Column:
        return (
            when(url_col.isNotNull(), "")
            if options.drop_query
            else url_part(url_col, "query")
        )

    normalized_path = (
        regexp_replace(path, r"(?<=.)/\z", "") if options.drop_trailing_slash else path
    )
    if not options.drop_fragment:
        fragment = when(
            col("type") == "event", null_if_empty(url_part(url, "fragment"))
        )
        normalized_path = concat_ws("#", normalized_path, fragment)
    raw_paths = {
        "url_path": url_part(url, "path"),
        "referrer_path": url_part(referrer, "path"),
    }
    resolved = (
        hits.withColumns(raw_paths)
        .withColumns({name: resolve_path(col(name)) for name in raw_paths})
        .withColumn(
            "url_path", when(path == _UNDEFINED_PATH, "").otherwise(normalized_path)
        )
    )
    return resolved.withColumns(
        truncate_to_column_limits(
            hostname=coalesce(payload_host, extract_domain(url)),
            url_path=decode_path(path),
            url_query=extract_query(url),
            page_title=decode_component(payload("title")),
            referrer_domain=extract_domain(referrer),
            referrer_path=decode_path(col("referrer_path")),
            referrer_query=extract_query(referrer),
        )
    )


def with_campaign(hits: DataFrame) -> DataFrame:
    """Add the campaign fields and click ids, using the first value of each in the query string."""
    campaign_values = truncate_to_column_limits(
        **{name: get_first_param("_pairs", name) for name in CAMPAIGN_COLUMNS}
    )
    query_params = parse_query_string(url_part(payload("url"), "query"))
    return (
        hits.withColumn("_pairs", query_params)
        .withColumns(campaign_values)
        .drop("_pairs")
    )
