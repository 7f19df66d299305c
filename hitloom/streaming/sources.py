"""Read a table's files as a stream, with a bounded number of files per micro-batch."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from hitloom.sources.files import Folder
from hitloom.sources.schemas import Table
from hitloom.sources.store import TableStore

MAX_FILES_PER_BATCH = 1000

_MIN_BACKLOG_BATCHES = 3


def read_file_stream(
    spark: SparkSession, table: Table, path: str, at_once: bool = False
) -> DataFrame:
    """Stream the Parquet files at ``path``, a folder or a glob, in arrival order.

    A backlog is split into at least three batches, so that a failure loses only part of the work.
    Set ``at_once`` if the job needs the whole backlog in one batch to sort it.
    """
    # By default Spark would skip a file that is a week older than the newest it has seen.
    reader = spark.readStream.schema(table.schema).options(maxFileAge="36500d")
    if not at_once:
        num_files = len(spark.read.schema(table.schema).parquet(path).inputFiles())
        files_per_batch = min(
            max(ceil(num_files / _MIN_BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
        )
        reader = reader.options(maxFilesPerTrigger=files_per_batch)
    return reader.options(recursiveFileLookup=True).parquet(path)


def get_table_glob(
    table: Table, store: TableStore, manifest_folder: Folder
) -> str | None:
    """Return a glob for the plain or store-managed files of ``table``, or None if it has none.

    A stream tracks files by name, so it would reprocess a compacted folder as new rows. The glob
    therefore covers only the snapshot from when the stream started, plus later appends.
    ``manifest_folder`` records those paths. After rows are updated or purged, the stream needs a
    new output folder.
    """
    if not store.has(table):
        return store.folder.path(f"{{{table.plain_name}}}")
    manifests = manifest_folder.children("") if manifest_folder.exists("") else []
    if last_version := max(
        (int(name) for name in manifests if name.isdigit()), default=None
    ):
        paths = manifest_folder.read_text(
            str(last_version)
        ).split() + store.appended_since(table, last_version)
    else:
        paths = list(store.paths(table))
    if last_version != store.version:
        manifest_folder.publish(str(store.version), "\n".join(paths).encode())
    return store.folder.path(f"{{{','.join(paths)}}}") if paths else None
