"""Audit a table of user agent rules against real traffic before using it for ingestion.

Hits are first aggregated by distinct user agent, so the cost of rule matching does not grow with
traffic volume.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, when

from hitloom.operators.ingest.clients import with_agent
from hitloom.plans.matching import PatternIndex, rule_priority
from hitloom.session import materialize
from hitloom.sources.schemas import Table

AGENT_KINDS = ("bot", "browser", "os", "device")

AGENT_LABELS = Table("agent_label")
MALFORMED_RULES = Table("malformed_rule")

_RULE_COLUMNS = ("is_regex", "rule_id", "kind")


class RuleAudit(NamedTuple):
    """The result of :func:`audit_rules`.

    ``rules`` has one row per rule: a ``valid`` flag, its match counts (``agents`` and
    ``hits_matched``), and ``hits_won``, the hits for which it is the highest-priority match of its
    kind. A rule that matches but never has priority is shadowed. ``agents`` has one row per user
    agent, with its ``hits`` and the highest-priority matching rule of each kind. ``malformed``
    lists the patterns that fail to compile, with the ``error``.
    """

    rules: DataFrame
    agents: DataFrame
    malformed: DataFrame


def audit_rules(raw_hits: DataFrame, rules: DataFrame) -> RuleAudit:
    """Match the user agent of each distinct hit, valid or not, against the ``AGENT_KINDS`` rules.

    User agents are compared without normalization, and a hit without one matches no rule.
    """
    index = PatternIndex(rules.where(col("kind").isin(*AGENT_KINDS)))
    hits_by_agent = with_agent(raw_hits).where(isnotnull("agent")).groupBy("agent")
    agents = materialize(hits_by_agent.agg(count_distinct("hit_id").alias("hits")))
    top_rule = F.min("rule").over(Window.partitionBy("agent", "kind"))
    matches = materialize(
        index.matches(agents, "agent")
        .select("agent", "hits", *_RULE_COLUMNS, rule_priority().alias("rule"))
        .withColumn("wins", col("rule") == top_rule)
    )

    totals = matches.groupBy(*_RULE_COLUMNS).agg(
        count("*").alias("agents"),
        F.sum("hits").alias("hits_matched"),
        F.sum(when(col("wins"), col("hits"))).alias("hits_won"),
    )
    top_rule_per_kind = [
        F.min(when(col("kind") == k, col("rule"))).alias(k) for k in AGENT_KINDS
    ]
    rule_validity = index.rules.select(*_RULE_COLUMNS, isnull("error").alias("valid"))
    return RuleAudit(
        rule_validity.join(totals, list(_RULE_COLUMNS), "left").fillna(0),
        agents.join(matches.groupBy("agent").agg(*top_rule_per_kind), "agent", "left"),
        index.rules.where(isnotnull("error")).select(
            "rule_id", "kind", "pattern", "error"
        ),
    )
