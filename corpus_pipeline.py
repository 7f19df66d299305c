"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns, including any extra columns regardless of
their contents. Every stage accepts an empty DataFrame, and input text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from hitloom.llm.decontamination import drop_contaminated
from hitloom.llm.language import fit_language_model, filter_by_language
from hitloom.llm.line_runs import remove_repeated_lines
from hitloom.llm.packing import pack_documents
from hitloom.llm.queries import piece_checksums, read_table
from hitloom.llm.runtime import stored, working_tables
from hitloom.llm.simhash import drop_near_duplicates

MIN_RETENTION_RATIO = 0.1
"""Documents that retain less than this fraction after line dedup are treated as near-duplicates."""


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more than 50% likely to be in one of the corpus languages.

    The model is trained on all rows with a ``lang`` label and applied to unlabeled rows as well.
    Rows whose text is null or has no letters are dropped. Duplicate rows get the same result. If
    no row has a ``lang``, there is no training data, so every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.where(docs.text.rlike(r"\pL"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence, and update ``n_chars``.

    Documents that are empty before or after cleaning are dropped. So are the short remnants of
    near-duplicates, which the next stage could no longer detect. Rows with the same id and text
    are cleaned identically and left for that stage to deduplicate.
    """
    text = col("text")
    # Carry the original columns in a struct, replacing the text with its original length.
    original_row = struct("*").withField("text", length(text))
    input_df = docs.select("doc_id", text, original_row.alias("own"))
    has_enough_text = text.rlike(r"\S") & (
        length(text) >= MIN_RETENTION_RATIO * col("own.text")
    )
    deduped_df = remove_repeated_lines(input_df, report=None).where(has_enough_text)
    cleaned_df = deduped_df.select(
        col("own").withField("text", text).alias("own")
    ).select("own.*")
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster (3-word shingles, Hamming distance of at most 2).

    The row with the smallest id is kept, with null ids sorted last. Exact duplicates collapse to
    one row, and texts that are null or contain no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps an item in the ``benchmark`` table under ``sf_dir``.

    Null and empty texts never match and are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences; return each piece with its position and ``ids``.

    A null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    return piece_checksums(pack_documents(docs))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
