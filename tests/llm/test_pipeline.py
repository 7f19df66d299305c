"""End-to-end tests that each pipeline stage's filtering is reflected in the packed sequences."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from hitloom.llm.runtime import stored
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_arrow_table, records, values

ITEM = generate_text("item", 20)
FOOTER = generate_text("footer", 12)
LONG = generate_text("long", 30_000)
ROWS = [
    (1, f"{generate_text(1, 40)}\n{FOOTER}", "aa"),
    *[(2, f"{generate_text(2, 40)}\n{FOOTER}", "aa")] * 2,
    (3, generate_text(3, 40, "cc"), "cc"),
    (4, "12345 !!!", "aa"),
    (5, None, None),
    (6, generate_text(3, 40, "cc"), "cc"),
    (7, LONG, None),
    (8, f"{LONG} changed", "aa"),
    (9, f"{generate_text(9, 30)} {ITEM}", "aa"),
    (None, generate_text("unnamed", 30), None),
]


def write_benchmark(data_dir):
    items = make_arrow_table(
        "item_id long, text string", [{"item_id": 1, "text": ITEM}]
    )
    pq.write_table(items, data_dir / "benchmark.parquet")


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    write_benchmark(tmp_path)
    docs_df = with_clashing_columns(documents(spark, ROWS))
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage[name] = values(docs_df, "doc_id")
    assert ids_by_stage == {
        "language_id": [None, 1, 2, 2, 3, 6, 7, 8, 9],
        "line_dedup": [None, 1, 2, 2, 3, 7, 8, 9],
        "simhash_near_dedup": [None, 1, 2, 3, 7, 9],
        "benchmark_decontamination": [None, 1, 2, 3, 7],
    }
    assert all(row["n_chars"] == len(row["text"]) for row in records(docs_df))


def test_packed_sequences_contain_exactly_the_cleaned_texts(spark, tmp_path):
    write_benchmark(tmp_path)
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    ids_by_doc = {}
    for row in records(corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")):
        ids_by_doc.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["ids"], "<u4").tolist()
        )
    texts = {doc_id: text for doc_id, text, _ in ROWS} | {2: generate_text(2, 40)}
    assert ids_by_doc == {
        doc_id: reference_token_ids(texts[doc_id], 1) for doc_id in (None, 1, 2, 3, 7)
    }


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    write_benchmark(tmp_path)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_line_dedup_drops_near_duplicates_but_keeps_partially_overlapping_documents(
    spark, tmp_path
):
    texts = [
        "\n".join(generate_text((n, line), 15) for line in range(20)) for n in range(40)
    ]
    texts += [text.replace("\n", " added\n", 1) for text in texts]
    texts.append(f"{texts[0]}\n{generate_text('own', 60)}")
    deduped_df = corpus_pipeline.dedup_lines(
        spark, documents(spark, enumerate(texts)), str(tmp_path)
    )
    assert values(deduped_df, "doc_id", "text") == [
        *enumerate(texts[:40]),
        (80, generate_text("own", 60)),
    ]


def test_language_id_keeps_texts_when_corpus_has_no_labels(spark, tmp_path):
    docs_df = documents(spark, [row[:2] for row in ROWS])
    filtered_df = corpus_pipeline.identify_language(spark, docs_df, str(tmp_path))
    assert values(filtered_df, "doc_id") == [None, 1, 2, 2, 3, 6, 7, 8, 9]
