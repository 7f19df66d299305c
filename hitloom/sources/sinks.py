"""Output sinks for spreadsheet-safe CSV and queue messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, struct, to_json, when
from pyspark.sql.types import StructType

from hitloom.functions.text import escape_formula
from hitloom.model import SESSION_KEY

MAX_MESSAGE_BYTES = 900_000

# RFC 4180 quoting with a header row, and no trimming, so that any text survives a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MESSAGE_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}


def write_csv(df: DataFrame, path: str, partition_col: str) -> None:
    """Write partitioned CSV to a new ``path``, escaping strings to prevent formula injection."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name != partition_col
    ]
    escaped_df = df.withColumns({name: escape_formula(name) for name in string_cols})
    sorted_df = escaped_df.sortWithinPartitions(
        partition_col, *df.drop(partition_col).columns
    )
    sorted_df.write.partitionBy(partition_col).options(
        quoteAll=True, **_CSV_OPTIONS
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, leaving formula escaping in place."""
    reader = spark.read.schema(schema).options(multiLine=True, **_CSV_OPTIONS)
    return reader.csv(path).select(*schema.names)


def to_messages(df: DataFrame, topic: str) -> DataFrame:
    """Serialize each row to a JSON ``value`` with a ``topic``, as Spark's Kafka sink expects."""
    value = to_json(struct(*df.columns), _MESSAGE_OPTIONS)
    messages = df.select(lit(topic).alias("topic"), *SESSION_KEY, value.alias("value"))
    return messages.withColumn("size_bytes", octet_length("value"))


def write_messages(
    messages: DataFrame, path: str, max_bytes: int = MAX_MESSAGE_BYTES
) -> None:
    """Write messages to a new ``path``, under ``status=ready/topic=<topic>``.

    Messages over ``max_bytes``, which a broker would reject, are written with a null value under
    ``status=oversized``.
    """
    is_within_limit = col("size_bytes") <= max_bytes
    status = when(is_within_limit, "ready").otherwise("oversized")
    output_df = messages.withColumns(
        {"status": status, "value": when(is_within_limit, col("value"))}
    )
    output_df.write.partitionBy("status", "topic").parquet(path)


def read_messages(spark: SparkSession, path: str, status: str = "ready") -> DataFrame:
    """Read the messages written by :func:`write_messages` that have the given ``status``."""
    schema = """topic string, website_id string, session_id string, value string, size_bytes int,
        status string"""
    messages = spark.read.schema(schema).parquet(path).where(col("status") == status)
    return messages.select("topic", *SESSION_KEY, "value", "size_bytes")
