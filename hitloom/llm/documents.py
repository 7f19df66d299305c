"""Document keys and helpers for joining annotations back to their source rows.

A documents table has an integer ``doc_id`` and a ``text`` column; operators read no other column
unless documented. IDs may be null or duplicated, so the document key combines the ID with a hash of
the text. Documents are ordered by that key with null IDs last, and null text is treated as empty.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    transform,
    xxhash64,
)

from hitloom.plans.joins import skew_safe_join, split_by_keys
from hitloom.plans.reshape import union_all

DOC_KEY = ("doc", "variant")
DOC_KEY_SCHEMA = "doc long, variant long"

_NULL_ID_SENTINEL = (1 << 63) - 1


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 bytes."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_valid_utf8().alias("text")
    )


def to_valid_utf8(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, which Python requires but Parquet does not guarantee."""
    return make_valid_utf8(col(column).cast("string"))


def to_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text``, replacing null text with an empty string."""
    return docs.select(*_key(), coalesce(to_valid_utf8(), lit("")).alias("text"))


def key_to_doc_id(doc_key: Column | str) -> Column:
    """Convert the first key column back to ``doc_id``, mapping the sentinel to null."""
    return nullif(doc_key, lit(_NULL_ID_SENTINEL))


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``annotations``, which must be unique per ``DOC_KEY``, to the documents.

    The original document columns are nested in the ``row`` struct to avoid name collisions.
    """
    return skew_safe_join(
        docs.select(*_key(), struct("*").alias("row")), annotations, DOC_KEY, how
    )


def join_materialized_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Like :func:`join_annotations`, but scan twice to shuffle only annotated documents."""
    candidates, unmatched = split_by_keys(
        docs.select(*_key(), struct("*").alias("row")), annotations, DOC_KEY
    )
    return union_all(
        [skew_safe_join(candidates, annotations, DOC_KEY, "left"), unmatched]
    )


def rewritten(
    annotated: DataFrame, text: Column, report_column: str | None, details: Column
) -> DataFrame:
    """Unnest the rows from :func:`join_annotations`, replacing ``text`` and adding ``details``.

    ``details`` is written to ``report_column``, overwriting any existing column of that name. It is
    omitted if no name is given.
    """
    row = col("row").withField("text", text)
    row = row.withField(f"`{report_column}`", details) if report_column else row
    return annotated.select(row.alias("row")).select("row.*")


def eval_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` references it in a loop.

    A separate column is not enough, because the optimizer inlines it into downstream filters.
    """
    return transform(array(expr), func)[0]


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Merge overlapping ``[start, end)`` intervals within each document, grouped by ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.repartition(*DOC_KEY)
        .withColumn("opens", coalesce(col("start") >= max_prior_end, lit(True)))
        .withColumn("span", count_if("opens").over(window))
        .groupBy(*keys, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregations)
        .drop("span")
    )


def _key() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(col("text").cast("string")).alias("variant"),
    ]
