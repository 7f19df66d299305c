"""Journey analysis: the sequences of pages and events at the start of each visit."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    get,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from hitloom.functions.text import all_of, null_if_empty, or_empty
from hitloom.model import EVENT_ORDER, SITE_KEY
from hitloom.operators.scope import DEFAULT_SCOPE, Scope
from hitloom.plans.ranking import percentage, top_k
from hitloom.plans.reshape import label_matches

MIN_STEPS, MAX_STEPS = 2, 7


@dataclass(frozen=True)
class Variant:
    """A filter on a sequence's ``start`` and ``end`` labels; None matches any label."""

    start: str | None = None
    end: str | None = None

    def condition(self) -> Column:
        """Return a predicate that is true when the ``labels`` sequence matches this variant."""
        endpoints = {1: self.start, -1: self.end}
        return all_of(
            element_at("labels", index) == label
            for index, label in endpoints.items()
            if label
        )


def journeys(
    events: DataFrame,
    steps: int,
    variants: Mapping[str, Variant],
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 100,
) -> DataFrame:
    """Rank the sequences of each visit's first ``steps`` labels, per website and ``variant``.

    A label is the event name, falling back to the path. ``items`` is the sequence with consecutive
    duplicates removed; sequences that differ only in those duplicates remain separate rows.
    """
    if not MIN_STEPS <= steps <= MAX_STEPS:
        raise ValueError(f"A journey has {MIN_STEPS} to {MAX_STEPS} steps.")
    visit_key = [*SITE_KEY, "visit_id"]
    variant_key = [*SITE_KEY, "variant"]
    label = coalesce(null_if_empty("event_name"), "url_path").alias("label")
    labeled_events = scope.select(events).select(*visit_key, *EVENT_ORDER, label)
    sequences = (
        top_k(labeled_events, visit_key, EVENT_ORDER, steps)
        .groupBy(*visit_key)
        .agg(sort_array(collect_list(struct("rank", "label")))["label"].alias("labels"))
        .groupBy(*SITE_KEY, "labels")
        .agg(count("*").alias("visits"))
    )
    conditions = {name: variant.condition() for name, variant in variants.items()}
    candidates = label_matches(sequences, sequences.columns, conditions, "variant")
    ranked = top_k(candidates, variant_key, [desc("visits"), "labels"], limit)
    items = F.filter(
        "labels", lambda item, index: ~item.eqNullSafe(get("labels", index - 1))
    )
    return ranked.select(*variant_key, "rank", items.alias("items"), "visits")


def journey_flows(ranked_journeys: DataFrame) -> DataFrame:
    """Convert the output of :func:`journeys` to flow diagram edges with node and step totals.

    Only edges of the ranked sequences are windowed, so the ranking limit bounds partition size.
    """
    variant_key = [*SITE_KEY, "variant"]
    position = col("position")
    total_visits = F.sum("edge_visits")
    edges = (
        ranked_journeys.select("*", posexplode("items").alias("position", "label"))
        .where(col("label") != "")
        .groupBy(
            *variant_key,
            (position + 1).alias("step"),
            or_empty(get("items", position - 1)).alias("from_label"),
            "label",
        )
        .agg(F.sum("visits").alias("edge_visits"))
    )
    step_window = Window.partitionBy(*variant_key).orderBy("step")
    step_visits = total_visits.over(step_window.rangeBetween(0, 0))
    prev_step_visits = total_visits.over(step_window.rangeBetween(-1, -1))
    return edges.withColumns(
        {
            "node_visits": total_visits.over(
                Window.partitionBy(*variant_key, "step", "label")
            ),
            "step_visits": step_visits,
            "change_pct": zeroifnull(
                percentage(step_visits - prev_step_visits, prev_step_visits)
            ),
        }
    )
