"""Extract orders from event properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, isnull, lit, upper, when

from hitloom.functions.text import contains_any, truncate_to_column_limits, holds
from hitloom.model import EVENT_KEY
from hitloom.plans.joins import skew_safe_join, prefilter_by_keys
from hitloom.plans.ranking import deduplicate
from hitloom.session import materialize
from hitloom.sources.schemas import REVENUE, Table

REVENUE_QUARANTINE = Table("revenue_quarantine")

# Plain decimal notation: no whitespace, thousands separators or exponent.
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_MONEY_TYPE = "decimal(19,4)"


def orders(events: DataFrame, event_data: DataFrame) -> DataFrame:
    """Return distinct events with a positive ``revenue`` and a ``currency``, adding both columns."""
    return join_payments(events, extract_payments(event_data))


def extract_payments(event_data: DataFrame) -> DataFrame:
    """Return the positive ``revenue`` and uppercase ``currency`` of each event that has both.

    If an event has duplicate property keys, the maximum value is used.
    """
    key = col("data_key")
    amount = col("number_value")
    text = col("string_value")
    is_amount = (key == "revenue") & (amount > 0)
    is_currency = (key == "currency") & (text != "")
    return (
        event_data.where(is_amount | is_currency)
        .groupBy(*EVENT_KEY)
        .agg(
            F.max(when(is_currency, upper(text))).alias("currency"),
            F.max(when(is_amount, amount)).alias("revenue"),
        )
        .dropna()
    )


def filter_strict_orders(revenue: DataFrame) -> DataFrame:
    """Return distinct orders from the revenue table, excluding leniently parsed backfill rows."""
    strict_orders = revenue.where(~holds(col("is_lenient")) & (col("revenue") > 0))
    return deduplicate(
        strict_orders.withColumn("currency", upper("currency")), *EVENT_KEY
    )


def join_payments(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Join events to positive ``payments`` and deduplicate by event key.

    Payments are materialized first so that Spark knows their size and can broadcast them or prune
    the events with a runtime filter, subject to the session's thresholds.
    """
    positive_payments = materialize(
        payments.select(*EVENT_KEY, "currency", "revenue")
    ).where(col("revenue") > 0)
    return deduplicate(events.join(positive_payments, list(EVENT_KEY)), *EVENT_KEY)


def extract_revenue_candidates(events: DataFrame, event_data: DataFrame) -> DataFrame:
    """Return all amount-currency pairs per event from keys containing "revenue" or "currency".

    Parsing is lenient to support backfills: amounts may be strings, zero or negative.
    ``is_lenient`` flags pairs that :func:`extract_payments` would not return. ``reason`` is the
    rejection reason, or null for valid pairs.
    """
    text = col("string_value")
    amount_text = coalesce(
        col("number_value").cast("string"), when(text.rlike(_DECIMAL_PATTERN), text)
    )
    revenue = amount_text.try_cast(_MONEY_TYPE)
    amounts = event_data.where(contains_any("data_key", ["revenue"])).select(
        *EVENT_KEY,
        revenue.alias("revenue"),
        when(revenue.isNull(), text).alias("unusable_amount")
    )
    currencies = (
        event_data.where(contains_any("data_key", ["currency"]))
        .withColumns(truncate_to_column_limits(currency=text))
        .select(*EVENT_KEY, "currency")
    )
    event_details = events.select(*EVENT_KEY, "session_id", "event_name", "created_at")
    candidate_events = prefilter_by_keys(event_details, amounts, EVENT_KEY).distinct()
    rejection_reason = when(isnull("revenue"), "bad_amount").when(
        isnull("currency") | (col("currency") == ""), "bad_currency"
    )
    pairs = skew_safe_join(amounts.distinct(), currencies.distinct(), EVENT_KEY)
    strict_payments = extract_payments(event_data).toDF(*EVENT_KEY, "code", "amount")
    is_strict = (upper("currency") == col("code")) & (col("revenue") == col("amount"))
    return (
        skew_safe_join(
            skew_safe_join(pairs, candidate_events, EVENT_KEY),
            strict_payments,
            EVENT_KEY,
            "left",
        )
        .withColumns({"reason": rejection_reason, "is_lenient": ~holds(is_strict)})
        .drop("code", "amount")
    )


def revenue_rows(strict_orders: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union orders and valid candidates, deduplicated by event, amount and uppercase currency."""
    valid_candidates = candidates.where(isnull("reason")).withColumn(
        "currency", upper("currency")
    )
    order_rows = strict_orders.withColumn("is_lenient", lit(False))
    combined = order_rows.select(*REVENUE.columns).unionByName(
        valid_candidates.select(*REVENUE.columns)
    )
    group_keys = [name for name in REVENUE.columns if name != "is_lenient"]
    return combined.groupBy(*group_keys).agg(bool_and("is_lenient").alias("is_lenient"))
