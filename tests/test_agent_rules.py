"""Tests for regex and literal rules against a row-by-row matcher, using synthetic user agents."""

import random
import re
from collections import Counter

import pytest

from hitloom.functions.patterns import extract_required_literals
from hitloom.operators.ingest import queries
from hitloom.operators.ingest.agent_rules import (
    AGENT_KINDS,
    AGENT_LABELS,
    MALFORMED_RULES,
)
from hitloom.sources.schemas import RAW_HITS, RULES
from hitloom.sources.store import TableStore
from tests.odd_input import hit
from tests.support import assert_same_rows, records, values, write_table

USER_AGENT_TOKENS = (
    "Lumora",
    "bot",
    "CRAWL",
    "/",
    "1",
    "2.5",
    " ",
    "_",
    "é",
    "(",
    "slate",
    "handset",
    "\n",
)
PATTERN_FRAGMENTS = (
    *(
        "lumora",
        "Bot",
        "crawl",
        "/",
        r"\d+",
        r"[\d.]+",
        r"\w",
        r"\b",
        "^",
        "$",
        ".*",
        r"\(",
        " ?",
    ),
    *(
        "(bot|slate)",
        "(?:handset)?",
        "(?!.*slate)",
        "(?=crawl)",
        "|",
        "a{0,2}",
        "t+",
        "[$|(]",
        "(",
    ),
)


def rule(rule_id: int, kind: str, pattern: str, is_regex: bool | None = True) -> dict:
    label = f"{'expression' if is_regex else 'literal'} {rule_id}"
    return dict(
        rule_id=rule_id, kind=kind, pattern=pattern, label=label, is_regex=is_regex
    )


def build_matcher(rule_row: dict):
    """Return a user agent predicate for the rule, or None if its regex is malformed."""
    if not rule_row["is_regex"]:
        return lambda agent: rule_row["pattern"].lower() in agent.lower()
    try:
        return re.compile(
            re.sub(r"(?<!\[)\$", r"\\Z", rule_row["pattern"]), re.I | re.A
        ).search
    except re.error:
        return None


@pytest.mark.parametrize(
    ("pattern", "literals"),
    [
        (r"(bot|Crawl|probe)/\d", ["bot", "crawl", "probe"]),
        (r"orchard (phone|desk) \d+", ["orchard "]),
        (r"^(?!.*slateboard).*handset", ["handset"]),
        (r"\bspiders?\.io", ["spider"]),
        (r"abc\x41{0}|de(?:fghij)*", ["abc", "de"]),
        (r"bot|\d+", [""]),
        (r"(?x) b o t", [""]),
        (r"[a[bot]]x", [""]),
    ],
)
def test_extracts_only_required_literals(pattern, literals):
    assert extract_required_literals(pattern) == literals


def test_rule_audit_agrees_with_reference_matcher(spark, tmp_path):
    rng = random.Random(4)
    agents = [
        "".join(rng.choices(USER_AGENT_TOKENS, k=rng.randrange(1, 7)))
        for _ in range(600)
    ]
    hits = [hit(userAgent=agent) for agent in agents + agents[:99]]
    rules = [
        rule(
            rule_id,
            rng.choice(AGENT_KINDS),
            "".join(rng.choices(fragments, k=size)),
            is_regex,
        )
        for fragments, is_regex, rule_count in (
            (PATTERN_FRAGMENTS, True, 300),
            (USER_AGENT_TOKENS, None, 30),
        )
        for rule_id, size in enumerate(rng.choices([1, 2, 3, 4], k=rule_count))
    ]
    write_table(tmp_path, RAW_HITS, [*hits, *hits[:50], hit()])
    write_table(tmp_path, RULES, [*rules, rule(999, "channel", "bot", None)])

    hit_counts = Counter(agents + agents[:99])
    first_matches = {}
    expected = []
    for row in rules:
        matched_agents = (
            list(filter(build_matcher(row), hit_counts)) if build_matcher(row) else []
        )
        assigned_agents = [
            a
            for a in matched_agents
            if first_matches.setdefault((a, row["kind"]), row) is row
        ]
        expected.append(
            {
                "is_regex": bool(row["is_regex"]),
                "rule_id": row["rule_id"],
                "kind": row["kind"],
            }
            | {"valid": bool(build_matcher(row)), "agents": len(matched_agents)}
            | {
                "hits_matched": sum(map(hit_counts.get, matched_agents)),
                "hits_won": sum(map(hit_counts.get, assigned_agents)),
            }
        )
    output_dir = str(tmp_path / "out")
    assert_same_rows(
        queries.agent_rule_audit(spark, str(tmp_path), output=output_dir), expected
    )

    label_rows = records(TableStore(spark, output_dir).read(AGENT_LABELS))
    stored_labels = {
        (row["agent"], k): row[k]["label"]
        for row in label_rows
        for k in AGENT_KINDS
        if row[k]
    }
    assert len(label_rows) == len(hit_counts)
    assert stored_labels == {key: row["label"] for key, row in first_matches.items()}
    malformed = records(TableStore(spark, output_dir).read(MALFORMED_RULES))
    assert values(malformed, "rule_id") == [
        row["rule_id"] for row in expected if not row["valid"]
    ]
    assert len(malformed) > 5 and all("group" in row["error"] for row in malformed)


def test_ingest_applies_regexes_before_literals_and_skips_malformed_rules(
    spark, tmp_path
):
    rules = [
        *[rule(1, "browser", "lumora", False), rule(2, "browser", r"lumora/(\d+")],
        *[rule(3, "browser", r"lumora/\d{3}"), rule(4, "bot", r"^\w+/[\d.]+$")],
    ]
    agents = ("Lumora/12 (desk)", "LUMORA/120 (desk)", "fetch/1.0", "fetch/1.0\n", None)
    write_table(tmp_path, RULES, rules)
    write_table(tmp_path, RAW_HITS, [hit(userAgent=agent) for agent in agents])
    actual = values(
        queries.enrich_client(spark, str(tmp_path)), "hit_id", "browser", "is_bot"
    )
    assert [row[1:] for row in actual] == [
        *[("literal 1", False), ("expression 3", False)],
        *[(None, True), (None, False), (None, False)],
    ]
