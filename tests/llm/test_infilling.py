"""Test fill-in-the-middle (FIM) against a reference implementation, including round trips."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from hitloom.catalog import load_sql
from hitloom.llm.infilling import (
    UNIT_PATTERNS,
    InfillingConfig,
    Markers,
    fill_in_middle,
    restore_text,
)
from hitloom.llm.queries import infilled_texts
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import (
    assert_same_rows,
    open_tables,
    get_physical_plan,
    records,
    values,
)

# Synthetic texts with partial markers, multibyte and combining characters, and mixed line endings.
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        "a",
        " ",
        "\n\n",
        "x<",
        "<P",
        "P>",
        "<<S",
        "<M<M",
        "has <M> inside",
        "<p><s><m>",
    ),
    *(
        "naïve 😀 café ÿ\x00end",
        "一二三 four五",
        "one\r\ntwo\n\nthree",
        "a1b2c3",
        r"\0 \1",
    ),
)


def reference_infill(
    doc_id: int | None, text: str | None, rule: InfillingConfig
) -> dict:
    text, units = text or "", re.findall(UNIT_PATTERNS[rule.unit], text or "")
    digest = hashlib.sha256(
        f"{rule.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    split_a, split_b, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    start, end = sorted(split % (len(units) + 1) for split in (split_a, split_b))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    report = {
        "units": len(units),
        "form": "plain",
        "prefix_chars": None,
        "middle_chars": None,
    }
    if (
        text
        and sample_hash % 100 < rule.percent
        and not any(marker in text for marker in rule.markers)
    ):
        context = [rule.markers.prefix + prefix, rule.markers.suffix + suffix]
        form = "spm" if form_hash % 100 < rule.suffix_first_percent else "psm"
        text = (
            "".join(context[::-1] if form == "spm" else context)
            + rule.markers.middle
            + middle
        )
        report |= {
            "form": form,
            "prefix_chars": len(prefix),
            "middle_chars": len(middle),
        }
    return {"doc_id": doc_id, "text": text, "infill": report}


@pytest.mark.parametrize(
    "rule",
    [
        InfillingConfig(),
        InfillingConfig("character", percent=100, suffix_first_percent=50, seed=7),
        InfillingConfig(
            "line", percent=50, markers=Markers("<|pre|>", "<|suf|>", "<|mid|>")
        ),
    ],
)
def test_infilling_matches_reference_and_round_trips(spark, rule):
    rows = list(enumerate(EDGE_CASE_TEXTS * 25, -50))
    infilled = fill_in_middle(documents(spark, rows).drop("lang"), rule)
    assert_same_rows(infilled, [reference_infill(*row, rule) for row in rows])
    restored = restore_text(col("text"), col("infill.form"), rule.markers).alias("text")
    assert values(infilled.select("doc_id", restored), "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (None, "no id"),
        (None, "no id"),
        (3, "twice over"),
        (3, "twice over"),
        (4, None),
    ]
    rows += [(5, generate_text("long", 200_000, "cc")), (6, "after the long one")]
    docs = with_clashing_columns(documents(spark, rows, 1)).withColumn("new", lit(1))
    infilled = fill_in_middle(docs.withColumn("infill", lit("replaced")))
    assert infilled.columns == [*docs.columns, "infill"]
    assert set(values(infilled, "row", "new")) == {("row", 1)}
    expected = [reference_infill(*row, InfillingConfig()) for row in rows]
    assert_same_rows(infilled.select("doc_id", "text", "infill"), expected)
    assert fill_in_middle(docs.limit(0), report=None).toArrow().shape == (
        0,
        len(docs.columns),
    )


def test_replaces_invalid_utf8_bytes(spark):
    malformed_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert records(fill_in_middle(malformed_df)) == [
        reference_infill(1, "a�b", InfillingConfig())
    ]


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<b>"), ("ab", "bc", "x"), ("aa", "b", "c")]
)
def test_rejects_overlapping_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(markers=Markers(*markers))


def test_query_matches_sql_and_runs_in_one_pass_without_shuffle(spark, sample):
    result = infilled_texts(spark, sample)
    plan = get_physical_plan(result)
    rows = records(result)
    expected = open_tables(sample).sql(load_sql("infilled_texts"))
    assert_same_rows(rows, expected.to_arrow_table())
    form_counts = Counter(row["form"] for row in rows)
    assert form_counts["psm"] > form_counts["spm"] > form_counts["plain"] > 0
    assert "Exchange" not in plan and len(re.findall(r"\) ArrowEvalPython", plan)) == 1
