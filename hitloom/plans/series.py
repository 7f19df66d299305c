"""Gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    when,
)


def fill_series(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    unit: str,
    start: Column,
    end: Column,
) -> DataFrame:
    """Fill each group's missing buckets from ``start`` through ``end`` with null-valued rows.

    ``df`` must have at most one row per key and bucket, so the bucket count bounds the group size.
    Each row generates the buckets up to the next row, avoiding a date spine and a second scan.
    """
    step = expr(f"INTERVAL 1 {unit}")
    window = Window.partitionBy(*keys).orderBy(bucket_col)
    fill_start = when(row_number().over(window) == 1, start).otherwise(col(bucket_col))
    fill_end = coalesce(lead(bucket_col).over(window) - step, end)
    ranges_df = df.withColumns({"_since": fill_start, "_until": fill_end})
    filled_df = ranges_df.withColumn("_at", explode(sequence("_since", "_until", step)))

    is_original_row = col("_at") == col(bucket_col)
    value_cols = [name for name in df.columns if name not in (*keys, bucket_col)]
    return filled_df.select(
        *keys,
        col("_at").alias(bucket_col),
        *[when(is_original_row, col(name)).alias(name) for name in value_cols],
    )
