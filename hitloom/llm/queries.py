"""Queries that run the corpus operators with production settings on a folder of tables.

The folder holds Parquet tables: ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from hitloom.llm.decontamination import flag_contamination, flag_leaked_items
from hitloom.llm.infilling import fill_in_middle, restore_text
from hitloom.llm.language import fit_language_model, identify_languages
from hitloom.llm.line_runs import remove_repeated_lines
from hitloom.llm.main_text import extract_main_text, fit_token_scores, label_by_markup
from hitloom.llm.neighbours import nearest_neighbours
from hitloom.llm.packing import pack_documents, explode_pieces
from hitloom.llm.passages import remove_repeated_passages
from hitloom.llm.quality import fit_quality_model, score_quality
from hitloom.llm.simhash import near_duplicate_groups
from hitloom.llm.token_counts import TokenCountCache
from hitloom.llm.token_files import read_token_files, write_token_files
from hitloom.session import create_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """Return the source, position, token ids and CRC-32 of each piece in packed ``sequences``."""
    checksum = crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and list every piece."""
    return piece_checksums(pack_documents(read_table(spark, folder, "documents"))).drop(
        "ids"
    )


def token_file_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token files, read them back, and list each one with a checksum."""
    output = output or create_scratch_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), output)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold_id(3) == 1
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("good_lines").alias("n_lines"),
        size(array_remove("good_lines", True)).alias("n_bad_lines"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold_id(4) == 2
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    source_doc_ids = array_sort(array_distinct("passages.source_doc_id"))
    summary_columns = {"n_passages": size("passages"), "source_doc_ids": source_doc_ids}
    return remove_repeated_passages(docs).withColumns(summary_columns)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed_line_count = aggregate("removed_runs.lines", lit(0), lambda acc, x: acc + x)
    return remove_repeated_lines(docs).withColumn("n_removed_lines", removed_line_count)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark text and locate the overlaps."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).withColumn(
        "n_overlaps", size("overlaps")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark items that occur in the corpus, with the first document containing each."""
    return flag_leaked_items(
        *(read_table(spark, folder, name) for name in ("documents", "benchmark"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using token scores learned from pages with article markup."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_token_scores(label_by_markup(pages)))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(col("vec_id") % 100 == 0))


def token_counts(
    spark: SparkSession,
    folder: str,
    cache_folder: str | None = None,
    max_tokens: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document. With ``cache_folder``, reruns encode only new texts."""
    cache = TokenCountCache(
        spark, cache_folder or create_scratch_folder(spark, "counts")
    )
    counts = cache.count_tokens(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout, and its output and restored text hashes."""
    docs = fill_in_middle(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id",
        col("infill.units").alias("n"),
        *("infill.form", "infill.prefix_chars", "infill.middle_chars"),
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(col("text"), col("infill.form")), 256).alias(
            "restored_sha256"
        ),
    )


def _fold_id(num_folds: int) -> Column:
    """Assign folds by CRC-32 of the id, so any system can reproduce them. Null ids get fold 0."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds, lit(0))
