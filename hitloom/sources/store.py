"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet supports neither row updates nor transactions, so every write goes to a new directory
(a delivery), and a small numbered manifest lists the directories that make up each table::

    <root>/<table>/delivery=<id>/event_date=<date>/part-*.parquet
    <root>/_versions/<number>.json

Readers use the latest manifest. A job that fails before publishing leaves the previous version
intact, and nothing is ever overwritten or deleted.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from dataclasses import asdict
from datetime import date
from functools import partial
from itertools import chain
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructType

from hitloom.plans.groups import estimate_task_count
from hitloom.plans.joins import semi_join, prefilter_by_keys
from hitloom.session import configure, run_concurrently, new_work_path
from hitloom.sources.files import Folder
from hitloom.sources.schemas import Split, Table

TableWrites = Mapping[Table, DataFrame]
Dates = Collection[date | None]
"""Start dates of daily or monthly partitions. None represents an entire unpartitioned table."""

MAX_BATCHES_PER_PARTITION = 32
# Task-sizing weight of a merged row: it is buffered once to combine and again to sort.
_MERGE_WEIGHT = 2


class TableStore:
    """A snapshot of the tables under ``root``, at the latest version when the store was opened.

    If ``root`` is omitted, a new store is created in the session's shared directory. Only one
    writer is supported at a time: a commit fails if another writer published that version first.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, root or new_work_path(spark, "tables"))
        self.version = self._newest_version()
        self._listing = self._listing_at(self.version)

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has ever been written to this store."""
        return table.name in self._listing["tables"]

    def dates(self, table: Table) -> set[date | None]:
        """Return the dates of the daily or monthly partitions in which ``table`` has rows."""
        return {_parse_partition_date(folder) for folder in self._folders(table)}

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of the last micro-batch the stream committed, or -1 if there is none."""
        return self._listing["batches"].get(stream_name, -1)

    def read(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Read ``table`` with its partition column, optionally limited to ``dates``."""
        return self._combined(table, self._folders(table, dates))

    def read_near(
        self, table: Table, dates: Dates, rows: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Read the rows in ``dates`` that match ``rows`` on ``join_keys``, pruning at scan time."""

        def prefilter(stored_df: DataFrame) -> DataFrame:
            return prefilter_by_keys(stored_df, rows, join_keys)

        return semi_join(
            self._combined(table, self._folders(table, dates), prefilter),
            rows,
            join_keys,
        )

    def tables(self) -> list[Table]:
        """List all tables with their layout but no ``combine``, so they are read as stored."""
        return [
            Table(
                name,
                split=_parse_partition_spec(entry.get("split")),
                order=tuple(entry.get("order", ())),
            )
            for name, entry in self._listing["tables"].items()
        ]

    def adopt(self, *tables: Table) -> None:
        """Import any ``tables`` that exist only as plain Parquet, so that rows can be added."""
        plain_tables = {}
        for table in tables:
            if not self.has(table) and self.folder.exists(table.plain_name):
                reader = self.spark.read.schema(table.schema)
                rows = reader.parquet(self.folder.path(table.plain_name))
                plain_tables[table] = table.combine(rows) if table.combine else rows
        if plain_tables:
            self.commit(replace=plain_tables)

    def paths(self, table: Table) -> dict[str, date | None]:
        """Map each directory of ``table``, relative to the root, to its partition date."""
        return {
            f"{table.name}/{folder}": _parse_partition_date(folder)
            for folder in self._folders(table)
        }

    def appended_since(self, table: Table, since_version: int) -> list[str]:
        """List the directories appended after ``since_version``, including any since compacted.

        Raises ``ValueError`` if rows were updated or deleted after that version.
        """
        paths = []
        for version in range(since_version + 1, self.version + 1):
            folders = self._listing_at(version).get("appended", {}).get(table.name, ())
            if folders is None:
                raise ValueError(f"{table.name} was rewritten in version {version}.")
            paths += [f"{table.name}/{folder}" for folder in folders]
        return paths

    def missing(
        self, table: Table, rows: DataFrame, dates: Dates | None = None
    ) -> DataFrame:
        """Return the ``rows`` whose key is not in ``table``; appending only these is idempotent.

        Only the partitions in ``dates`` are scanned. If omitted, they are derived from ``rows``.
        """
        if not self._folders(table):
            return rows
        dates = table.dates_of(rows) if dates is None else dates
        existing_keys = self._scan(table, self._folders(table, dates)).select(
            *table.key
        )
        return rows.join(
            prefilter_by_keys(existing_keys, rows, table.key),
            list(table.key),
            "left_anti",
        )

    def commit(
        self,
        *,
        append: TableWrites | None = None,
        insert: TableWrites | None = None,
        merge: TableWrites | None = None,
        replace: TableWrites | None = None,
        only: Mapping[Table, Dates] | None = None,
        batch: tuple[str, int] | None = None,
        check: Callable[[Self], None] | None = None,
    ) -> None:
        """Write to multiple tables and publish the result atomically as one new version.

        ``append`` adds rows, which are combined with existing ones on read. ``insert`` adds only
        rows with new keys. ``merge`` combines and rewrites only the affected partitions.
        ``replace`` overwrites the whole table, or just the partitions listed in ``only``.
        ``batch`` records a stream name and micro-batch ID in the same commit. ``check`` is called
        with the staged version before it is published and may raise to abort the commit.
        """
        for table in chain(append or (), insert or (), merge or ()):
            if not self.has(table) and self.folder.exists(table.plain_name):
                raise ValueError(
                    f"New rows would hide {table.plain_name}; store it here first."
                )
        writers = (
            self._append,
            self._insert,
            self._merge,
            partial(self._replace, only or {}),
        )
        write_tasks = {}
        for writer, table_writes in zip(
            writers, (append, insert, merge, replace), strict=True
        ):
            for table, rows in (table_writes or {}).items():
                if table.name in write_tasks:
                    raise ValueError(f"A commit can write to {table.name} only once.")
                write_tasks[table.name] = partial(writer, table, rows)
        entries = dict(
            zip(
                write_tasks,
                run_concurrently(self.spark, list(write_tasks.values())),
                strict=True,
            )
        )
        appended = dict.fromkeys(entries) | {
            table.name: entries[table.name]["folders"][len(self._folders(table)) :]
            for table in chain(append or (), insert or ())
        }
        staged = self._draft(entries, appended, batch)
        if check:
            check(staged)
        self._publish(staged)

    def compact(
        self, table: Table, max_deliveries: int = MAX_BATCHES_PER_PARTITION
    ) -> None:
        """Compact each partition that spans more than ``max_deliveries`` deliveries into one."""
        delivery_counts = Counter(map(_parse_partition_date, self._folders(table)))
        if fragmented_dates := {
            day for day, count in delivery_counts.items() if count > max_deliveries
        }:
            entry = self._replace(
                {table: fragmented_dates}, table, self.read(table, fragmented_dates)
            )
            self._publish(self._draft({table.name: entry}, {}))

    def superseded(self, table: Table) -> list[str]:
        """List the directories of ``table`` unreferenced by this version, for retention cleanup.

        In-progress writes also appear unreferenced, so call this only when no writer is active and
        all streams reading the table have caught up.
        """
        folders = self.folder.children(table.name)
        if table.split:
            folders = [
                name
                for delivery in folders
                for name in self._dated_folders(table, delivery)
            ]
        unreferenced = sorted(set(folders) - set(self._folders(table)))
        return [self.folder.path(f"{table.name}/{name}") for name in unreferenced]

    def _append(self, table: Table, rows: DataFrame) -> dict:
        return self._write(table, rows, kept=self._folders(table))

    def _insert(self, table: Table, rows: DataFrame) -> dict:
        return self._append(table, self.missing(table, rows))

    def _merge(self, table: Table, rows: DataFrame) -> dict:
        affected_dates = table.dates_of(rows) if self._folders(table) else set()
        if affected_dates:
            stored_df = table.without_split(self.read(table, affected_dates))
            rows = stored_df.unionByName(rows.select(*stored_df.columns))
        if (
            table.merge_keys
            and (num_tasks := estimate_task_count(rows, _MERGE_WEIGHT)) > 1
        ):
            rows = rows.repartitionByRange(num_tasks, *table.merge_keys)
        unaffected_folders = [
            folder
            for folder in self._folders(table)
            if _parse_partition_date(folder) not in affected_dates
        ]
        return self._write(table, table.combine(rows), unaffected_folders)

    def _replace(
        self, only: Mapping[Table, Dates], table: Table, rows: DataFrame
    ) -> dict:
        unaffected_dates = self.dates(table) - set(only[table]) if table in only else ()
        return self._write(table, rows, self._folders(table, unaffected_dates))

    def _write(self, table: Table, rows: DataFrame, kept: Collection[str] = ()) -> dict:
        """Write one delivery and return the table's manifest entry for the next version."""
        rows = table.without_split(rows)
        if table.schema:
            rows = rows.to(StructType.fromDDL(table.schema))
        delivery = f"delivery={self.version + 1}-{uuid4().hex}"
        output_path = self.folder.path(f"{table.name}/{delivery}")
        if table.split:
            partition_cols = {level.name: level.value() for level in table.split.levels}
            partitioned_df = rows.withColumns(partition_cols)
            if table.split.unit == "day" and not table.by_date:
                # Rebalance to avoid one file per task per day. Large days still span many tasks.
                partitioned_df = partitioned_df.hint("rebalance", table.split.name)
            sorted_df = partitioned_df.sortWithinPartitions(
                *partition_cols, *table.order
            )
            sorted_df.write.partitionBy(*partition_cols).parquet(output_path)
            new_folders = self._dated_folders(table, delivery)
        else:
            sorted_df = rows.sortWithinPartitions(*table.order) if table.order else rows
            sorted_df.write.parquet(output_path)
            new_folders = [delivery]
        return {
            "schema": rows.schema.jsonValue(),
            "split": table.split and asdict(table.split),
            "order": table.order,
            "combined": bool(table.combine) and (not kept or self._is_combined(table)),
            "folders": [*kept, *new_folders],
        }

    def _dated_folders(self, table: Table, delivery: str) -> list[str]:
        folders = [delivery]
        for level in table.split.levels:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self.folder.children(f"{table.name}/{parent}")
                if name.startswith(level.name)
            ]
        return folders

    def _is_combined(self, table: Table) -> bool:
        """Return whether the rows in each directory were combined at write time."""
        return self._listing["tables"].get(table.name, {}).get("combined", True)

    def _combined(
        self,
        table: Table,
        folders: Collection[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        rows = prefilter(self._scan(table, folders))
        has_overlapping_dates = len(
            {_parse_partition_date(folder) for folder in folders}
        ) < len(folders)
        if table.combine and (has_overlapping_dates or not self._is_combined(table)):
            return table.with_split(table.combine(table.without_split(rows)))
        return rows

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if self.has(table):
            schema = StructType.fromJson(self._listing["tables"][table.name]["schema"])
        elif table.schema:
            schema = StructType.fromDDL(table.schema)
        else:
            raise LookupError(f"There is no table {table.name} in {self.folder.root}.")
        if table.split:
            schema.add(table.split.name, DateType())
        if not folders:
            return self.spark.read.schema(schema).parquet().limit(0)
        columns = list(schema.names)
        base_path = self.folder.path(table.name)
        reader = self.spark.read.schema(schema.add("delivery", StringType()))
        paths = [f"{base_path}/{folder}" for folder in folders]
        return reader.option("basePath", base_path).parquet(*paths).select(*columns)

    def _folders(self, table: Table, dates: Dates | None = None) -> list[str]:
        folders = (
            self._listing["tables"][table.name]["folders"] if self.has(table) else []
        )
        return [
            folder
            for folder in folders
            if dates is None or _parse_partition_date(folder) in dates
        ]

    def _draft(
        self, entries: dict, appended: dict, batch: tuple[str, int] | None = None
    ) -> Self:
        """Stage the next version.

        ``appended`` maps each table name to its new directories, or to None if it was rewritten.
        """
        staged = copy(self)
        staged._listing = {
            "tables": self._listing["tables"] | entries,
            "appended": appended,
            "batches": self._listing["batches"] | dict([batch] if batch else []),
        }
        return staged

    def _publish(self, staged: Self) -> None:
        self.folder.publish(
            _version_file_path(self.version + 1), json.dumps(staged._listing).encode()
        )
        self._listing = staged._listing
        self.version += 1

    def _listing_at(self, version: int) -> dict:
        if version < 1:
            return {"tables": {}, "batches": {}}
        return json.loads(self.folder.read_text(_version_file_path(version)))

    def _newest_version(self) -> int:
        """Find the latest version by binary search, as versions are consecutive from 1."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_version_file_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _version_file_path(version: int) -> str:
    return f"_versions/{version}.json"


def _parse_partition_date(folder: str) -> date | None:
    return date.fromisoformat(folder.rpartition("=")[2]) if "/" in folder else None


def _parse_partition_spec(spec: dict | None) -> Split | None:
    return spec and Split(**spec | {"within": _parse_partition_spec(spec["within"])})
