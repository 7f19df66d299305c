"""Match texts against a table of literal patterns and regular expressions using an n-gram index.

To avoid a cross join, each rule lists literals, at least one of which must occur in any match. An
equi-join between those literals' prefixes and the texts' n-grams selects the candidate rules. Only
a regex with no required literal is evaluated against every text.
"""

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    greatest,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_like,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from hitloom.functions.patterns import extract_required_literals, to_rlike_pattern
from hitloom.functions.text import holds

MAX_EXPRESSIONS = 100_000
"""Maximum number of distinct regexes per rule table, since each is compiled on the driver."""

_NGRAM_SIZE = 4
_PATTERN_ANALYSIS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("pattern", "expression", "error"), pa.string()),
        "literals": pa.list_(pa.string()),
    }
)


class PatternIndex:
    """Index of rules with a ``rule_id`` and a ``pattern``, literal unless ``is_regex`` is true.

    Literal patterns are case-insensitive. Regexes use Java syntax and match anywhere in a text.
    They ignore ASCII case and use ASCII character classes and word boundaries. An invalid regex
    matches nothing.
    """

    def __init__(self, rules: DataFrame) -> None:
        regex_flag = col("is_regex") if "is_regex" in rules.columns else lit(False)
        rules = rules.withColumn("is_regex", holds(regex_flag))
        patterns = rules.where("is_regex").select("pattern").dropna().distinct()
        pattern_rows = patterns.limit(MAX_EXPRESSIONS + 1).collect()
        if len(pattern_rows) > MAX_EXPRESSIONS:
            raise ValueError(
                f"A rule table may hold {MAX_EXPRESSIONS} regular expressions."
            )
        spark = rules.sparkSession
        analyzed = pa.Table.from_pylist(
            [_analyze_pattern(spark, *row) for row in pattern_rows],
            _PATTERN_ANALYSIS_SCHEMA,
        )
        regexes = spark.createDataFrame(analyzed).withColumn("is_regex", lit(True))
        self._columns = rules.columns
        self._rules = rules.join(regexes, ["is_regex", "pattern"], "left")

    @property
    def rules(self) -> DataFrame:
        """All rules, with the compilation ``error`` for any invalid regex."""
        return self._rules.select(*self._columns, "error")

    def matches(self, texts: DataFrame, column: str) -> DataFrame:
        """Join each row of ``texts``, assumed distinct, to every rule matching its ``column``."""
        lowercased = col("_lowered")
        literal = col("_literal")
        literals = coalesce("literals", array(lower("pattern")))
        ngram_index = (
            self._rules.withColumn("_literals", literals)
            .select("*", posexplode("_literals").alias("_number", "_literal"))
            .withColumn("_gram", substring(literal, 1, _NGRAM_SIZE))
        )
        positions = sequence(lit(1), greatest(F.length(lowercased), lit(1)))
        lengths = [lit(length) for length in range(_NGRAM_SIZE + 1)]
        ngrams = transform(
            positions, lambda pos: array(*[lowercased.substr(pos, n) for n in lengths])
        )
        # Avoid duplicate matches: evaluate a rule only for the first of its literals in the text.
        preceding_literals = F.slice("_literals", 1, col("_number"))
        is_candidate = lowercased.contains(literal) & ~exists(
            preceding_literals, lowercased.contains
        )
        is_match = ~col("is_regex") | regexp_like(column, "expression")
        return (
            texts.where(isnotnull(column))
            .withColumn("_lowered", lower(column))
            .withColumn("_gram", explode(array_distinct(flatten(ngrams))))
            .join(ngram_index, "_gram")
            .where(when(is_candidate, is_match))
            .select(*texts.columns, *self._columns)
        )


def rule_priority() -> Column:
    """Build a struct that sorts rules by priority: regexes first, then by ``rule_id``."""
    return struct((~col("is_regex")).alias("is_literal"), "rule_id", "label")


def _analyze_pattern(spark: SparkSession, pattern: str) -> dict:
    """Validate a regex on the JVM and extract its literals; an invalid one would fail the query."""
    java_pattern = spark._jvm.java.util.regex.Pattern
    try:
        java_pattern.compile(pattern)
        java_pattern.compile(expression := to_rlike_pattern(pattern))
    except IllegalArgumentException as exc:
        return {"pattern": pattern, "error": str(exc).splitlines()[0], "literals": []}
    return {
        "pattern": pattern,
        "expression": expression,
        "literals": extract_required_literals(pattern),
    }
