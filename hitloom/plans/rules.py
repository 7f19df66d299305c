"""Priority-based rule matching for bots, browsers, channels, referrer groups and networks.

Each kind has its own rule list. A short list of literals is compiled into a single expression,
which avoids a join. A list that exceeds ``MAX_INLINE_RULES`` or contains regular expressions is
joined to the distinct values instead, and the results are materialized so that chained lookups do
not double the query plan at every step.
"""

import json
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get, least, lit, lower, struct, when

from hitloom.functions.addresses import parse_network, with_network_bounds
from hitloom.functions.text import any_of, holds
from hitloom.plans.joins import skew_safe_join
from hitloom.plans.matching import PatternIndex, rule_priority
from hitloom.plans.ranges import RangeIndex
from hitloom.session import materialize

MAX_INLINE_RULES = 500


class RuleMatcher:
    """Matches rows against the rule table. Per kind, regexes outrank literals, then lowest id wins."""

    def __init__(self, rules: DataFrame, max_inline: int = MAX_INLINE_RULES) -> None:
        self._rules = rules
        self._max_inline = max_inline
        self._by_kind: dict[str, list[Row] | None] = {}

    def with_match(
        self,
        df: DataFrame,
        kind: str,
        text_cols: Column | Mapping[str, Column],
        output_col: str,
        labelled_only: bool = False,
    ) -> DataFrame:
        """Add ``output_col`` with the ``(rule_id, label)`` of the highest-priority match, or null.

        ``text_cols`` is either one column to match all rules against, or a mapping from rule
        ``field`` to column. See :class:`PatternIndex` for the matching semantics.
        """
        inline_rules = self._listed(kind)
        if inline_rules is None or any(
            rule.asDict().get("is_regex") for rule in inline_rules
        ):
            rules = self._rules.where(F.col("kind") == kind)
            rules = rules.where(F.col("label").isNotNull()) if labelled_only else rules
            return _join_match(df, rules, text_cols, output_col)
        inline_rules = (
            [rule for rule in inline_rules if rule.label is not None]
            if labelled_only
            else inline_rules
        )
        return _inline_match(df, inline_rules, text_cols, output_col)

    def with_listed(self, df: DataFrame, kind: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that flags addresses matching a rule of ``kind``.

        A row matches if ``ip`` equals the rule's pattern or ``ip_key`` falls within its network.
        """
        inline_rules = self._listed(kind)
        if inline_rules is None:
            return _join_listed_networks(
                df, self._rules.where(F.col("kind") == kind), output_col
            )
        patterns = [rule.pattern for rule in inline_rules]
        ip_key = F.col("ip_key")
        networks = filter(None, map(parse_network, patterns))
        in_network = any_of(
            ip_key.between(first_key, last_key) for first_key, last_key in networks
        )
        return df.withColumn(output_col, holds(F.col("ip").isin(patterns) | in_network))

    def _listed(self, kind: str) -> list[Row] | None:
        if self._whole_table is not None:
            return [rule for rule in self._whole_table if rule.kind == kind]
        if kind not in self._by_kind:
            self._by_kind[kind] = self._fetch(self._rules.where(F.col("kind") == kind))
        return self._by_kind[kind]

    @cached_property
    def _whole_table(self) -> list[Row] | None:
        """All rules if the table is small enough to collect, which avoids one query per kind."""
        return self._fetch(self._rules)

    def _fetch(self, rules: DataFrame) -> list[Row] | None:
        """Collect the rules in id order, or return None if there are too many to inline."""
        collected_rules = rules.orderBy("rule_id").limit(self._max_inline + 1).collect()
        return collected_rules if len(collected_rules) <= self._max_inline else None


def _inline_match(
    df: DataFrame,
    rules: list[Row],
    text_cols: Column | Mapping[str, Column],
    output_col: str,
) -> DataFrame:
    """Match the rules in order with a single ``CASE``, lowercasing each text only once."""
    cols_by_field = (
        text_cols
        if isinstance(text_cols, Mapping)
        else {rule.field: text_cols for rule in rules}
    )
    rules = [rule for rule in rules if rule.field in cols_by_field]
    lowercase_cols = {
        f"_text{i}": lower(text_col)
        for i, text_col in enumerate(cols_by_field.values())
    }
    lowercase_by_field = dict(
        zip(cols_by_field, map(F.col, lowercase_cols), strict=True)
    )
    match_index = when(lit(False), 0)
    for index, rule in enumerate(rules):
        match_index = match_index.when(
            lowercase_by_field[rule.field].contains(rule.pattern.lower()), index
        )
    # The optimizer constant-folds this; building a struct per rule would take many JVM calls.
    rule_structs = from_json(
        lit(json.dumps([rule.asDict() for rule in rules])),
        "array<struct<rule_id: bigint, label: string>>",
    )
    return (
        df.withColumns(lowercase_cols)
        .withColumn(output_col, get(rule_structs, match_index))
        .drop(*lowercase_cols)
    )


def _join_match(
    df: DataFrame,
    rules: DataFrame,
    text_cols: Column | Mapping[str, Column],
    output_col: str,
) -> DataFrame:
    """Match each distinct text once, then join the highest-priority match back to ``df``."""
    if isinstance(text_cols, Mapping):
        lookups = [
            (rules.where(F.col("field") == field), col)
            for field, col in text_cols.items()
        ]
    else:
        lookups = [(rules, text_cols)]
    for index, (candidate_rules, text_col) in enumerate(lookups):
        df = df.withColumn("_text", text_col)
        matches_df = PatternIndex(candidate_rules).matches(
            df.select("_text").distinct(), "_text"
        )
        best_matches_df = matches_df.groupBy("_text").agg(
            F.min(rule_priority()).alias("_winner")
        )
        best_match = least(output_col, "_winner") if index else F.col("_winner")
        df = skew_safe_join(
            df, materialize(best_matches_df), ["_text"], "left"
        ).withColumn(output_col, best_match)
        df = df.drop("_text", "_winner")
    return df.withColumn(output_col, F.col(output_col).dropFields("is_literal"))


def _join_listed_networks(
    df: DataFrame, networks_df: DataFrame, output_col: str
) -> DataFrame:
    exact_ips_df = networks_df.select(
        F.col("pattern").alias("ip"), lit(True).alias("_named")
    ).distinct()
    bounds_df = with_network_bounds(networks_df, "pattern")
    ranges_df = bounds_df.select(
        "first_key", "last_key", struct("rule_id").alias("entry")
    )
    range_matches_df = (
        RangeIndex(ranges_df)
        .look_up(df, "ip_key")
        .withColumnRenamed("entry", "_network")
    )
    df = skew_safe_join(
        skew_safe_join(df, exact_ips_df, ["ip"], "left"),
        materialize(range_matches_df),
        ["ip_key"],
        "left",
    )
    is_listed = F.col("_named").isNotNull() | F.col("_network").isNotNull()
    return df.withColumn(output_col, is_listed).drop("_named", "_network")
