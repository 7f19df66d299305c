"""Helpers for running this package's code on executors and materialising intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from itertools import accumulate
from pathlib import Path
from typing import Any, NamedTuple, Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitloom.session import create_scratch_folder
from hitloom.sources.files import Folder

Batches = Iterator[pa.RecordBatch]
ColumnDict = dict[str, Any]
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 32 << 20
# monotonically_increasing_id() stores the partition id above this many bits of row number.
_ROW_BITS = 33


class BucketedTable(NamedTuple):
    """A large table bucketed by ``key``, so that joins on that key do not shuffle its ``rows``."""

    rows: DataFrame
    key: str
    buckets: int

    def joined(self, other: DataFrame, *aggregates: Column, how: str = "inner") -> Self:
        """Join ``other`` on the bucket key, aggregating it first if ``aggregates`` are given."""
        right = other.repartition(self.buckets, self.key)
        right = right.groupBy(self.key).agg(*aggregates) if aggregates else right
        return self._replace(rows=self.rows.join(right.hint("merge"), self.key, how))


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterator[ColumnDict]], schema: str
) -> DataFrame:
    """Apply ``func``, which yields dicts of columns, to each partition's Arrow batches."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(map_partition, schema)


def sum_batch_counts(
    rows: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the arrays of length ``size`` that ``count_batch`` returns for each batch."""

    def count_partition(batches: Batches) -> Iterator[ColumnDict]:
        totals = sum(map(count_batch, batches), np.zeros(size, np.int64))
        yield {"cell": np.flatnonzero(totals), "count": totals[totals != 0]}

    sums = (
        map_batches(rows, count_partition, "cell int, count long")
        .groupBy("cell")
        .sum("count")
    )
    indices, counts = (column.to_numpy() for column in sums.toArrow().columns)
    totals = np.zeros(size, np.int64)
    totals[indices] = counts
    return totals


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared scratch folder for the lifetime of the application."""
    return _store(rows, create_scratch_folder(rows.sparkSession, "corpus"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    with Folder(spark, create_scratch_folder(spark, "corpus")).borrowed(
        "steps"
    ) as root:
        yield lambda rows: _store(rows, f"{root}/{uuid4().hex}")


@contextmanager
def bucketed(rows: DataFrame, key: str, buckets: int) -> Iterator[BucketedTable]:
    """Materialise ``rows`` as a bucketed table in the shared scratch folder, dropped on exit."""
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.hitloom_{uuid4().hex}"
    with Folder(spark, create_scratch_folder(spark, "corpus")).borrowed(
        "buckets"
    ) as root:
        options = {
            "path": Folder(spark, root).uri("rows"),
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        rows.limit(0).write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", **options
        )
        try:
            with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
                rows.write.insertInto(table_name)
            yield BucketedTable(spark.table(table_name), key, buckets)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit the Arrow batch size so that buffers of large rows stay in CPU cache."""
    return _temporary_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def compute_partition_offsets(
    rows: DataFrame, partition_id: Column, amount: Column
) -> tuple[Column, int]:
    """Return a column with the sum of ``amount`` over all earlier partitions, and the grand total.

    Only one value per ``partition_id`` is collected to the driver.
    """
    totals = dict(rows.groupBy(partition_id).agg(F.sum(amount)).collect())
    offsets = [
        0,
        *accumulate(
            totals.get(index, 0) for index in range(max(totals, default=0) + 1)
        ),
    ]
    lookup = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return lookup[partition_id.cast("int")], offsets[-1]


def add_global_row_number(
    rows: DataFrame,
    order_by: Sequence[str],
    column_name: str,
    materialize: Materializer,
) -> tuple[DataFrame, int]:
    """Number rows from 1 by a distributed sort on a unique ``order_by``; also return the count."""
    row_id = col(column_name)
    ordered = materialize(
        rows.orderBy(*order_by).withColumn(column_name, monotonically_increasing_id())
    )
    offset, count = compute_partition_offsets(
        ordered, shiftright(row_id, _ROW_BITS), lit(1)
    )
    return (
        ordered.withColumn(
            column_name, offset + row_id.bitwiseAND((1 << _ROW_BITS) - 1) + 1
        ),
        count,
    )


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per session, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    archive_name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.publish(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.uri(archive_name))


def _store(rows: DataFrame, path: str) -> DataFrame:
    """Materialise ``rows`` as Parquet to survive executor loss, and clean up the shuffle files."""
    spark = rows.sparkSession
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.mode("append").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
