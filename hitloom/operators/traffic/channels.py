"""Classify traffic sources by marketing channel and referrer group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, min_by, struct, when

from hitloom.functions.events import is_self_referral, is_view
from hitloom.functions.text import contains_any, or_empty
from hitloom.model import EVENT_ORDER, SITE_KEY
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.measures import measure, measure_spans, build_visit_spans
from hitloom.plans.rules import RuleMatcher

RULE_FIELDS = ("url_query", "utm_medium", "utm_source", "referrer_domain")
CHANNEL_INPUTS = (*RULE_FIELDS, "hostname")

# These channels are prefixed "paid" if utm_medium contains a paid marker, and "organic" otherwise.
_PREFIXED_CHANNELS = ("Search", "Social", "Shopping", "Video")
_PAID_MARKERS = ("cp", "ppc", "retargeting", "paid")


def with_channel(events: DataFrame, rules: RuleMatcher) -> DataFrame:
    """Add ``channel`` to each event; it is null for internal navigation."""
    fields = {name: or_empty(name) for name in RULE_FIELDS}
    matched = rules.with_match(events, "channel", fields, "_rule", labelled_only=True)
    label = col("_rule.label")
    referrer = fields["referrer_domain"]
    prefix = when(contains_any(fields["utm_medium"], _PAID_MARKERS), "paid").otherwise(
        "organic"
    )
    channel = (
        when((referrer == "") & (fields["url_query"] == ""), "direct")
        .when(label.isin(*_PREFIXED_CHANNELS), concat(prefix, label))
        .when(label.isNotNull(), label)
        .when((referrer != "") & ~is_self_referral(), "referral")
    )
    return matched.withColumn("channel", channel).drop("_rule")


def channel_metrics(
    events: DataFrame, rules: RuleMatcher, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute traffic metrics per channel, attributing each visit to its first classified view."""
    views = with_channel(scope.select(events).where(is_view()), rules)
    attribution_order = when(col("channel").isNotNull(), struct(*EVENT_ORDER))
    channel = coalesce(min_by("channel", attribution_order), lit("direct"))
    return measure_spans(
        build_visit_spans(views, SITE_KEY, channel.alias("channel")),
        [*SITE_KEY, "channel"],
    )


def referrer_groups(
    events: DataFrame, rules: RuleMatcher, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute traffic metrics for externally referred views per referrer group (``family``)."""
    referrer = col("referrer_domain")
    referred_views = scope.select(events).where(
        is_view() & (referrer != "") & ~is_self_referral()
    )
    matched = rules.with_match(
        referred_views, "referrer_group", referrer, "_rule", labelled_only=True
    )
    referrer_group = coalesce("_rule.label", lit("Other"))
    return measure(matched.withColumn("family", referrer_group), [*SITE_KEY, "family"])
