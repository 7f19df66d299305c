"""The catalog of input tables that every job reads from."""

from functools import cached_property
from warnings import warn

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from hitloom.plans.rules import RuleMatcher
from hitloom.sources import schemas
from hitloom.sources.schemas import Table
from hitloom.sources.standard_rules import build_standard_rules
from hitloom.sources.store import Dates, TableStore


class Tables:
    """The tables in one directory, read with their declared schemas.

    Tables managed by the store are read at their latest version. All others are expected to be
    plain Parquet at ``<folder>/<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._store = TableStore(spark, folder)

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists, either as a managed table or as plain Parquet."""
        return self._store.has(table) or self._store.folder.exists(table.plain_name)

    def read(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Read ``table``. The ``dates`` partition filter applies only to managed tables."""
        if self._store.has(table):
            return self._store.read(table, dates)
        path = self._store.folder.path(table.plain_name)
        return self.spark.read.schema(table.schema).parquet(path)

    def parts(self, table: Table) -> DataFrame:
        """Return a change-detection ID (``part``) and a ``day`` for each part of ``table``.

        A managed table has one part per directory. A plain Parquet table is a single part with a
        null day, identified by a hash of its file paths, sizes and modification times.
        """
        if self._store.has(table) or not self.has(table):
            paths = self._store.paths(table)
            schema = pa.schema({"day": pa.date32(), "part": pa.string()})
            return self.spark.createDataFrame(
                pa.table([list(paths.values()), list(paths)], schema)
            )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        files = reader.load(self._store.folder.path(table.plain_name))
        return files.groupBy(lit(None).cast("date").alias("day")).agg(
            F.hex(digest).alias("part")
        )

    @cached_property
    def events(self) -> DataFrame:
        """Stored events, denormalized with visitor attributes."""
        return self.read(schemas.EVENTS)

    @cached_property
    def sessions(self) -> DataFrame:
        """Visitors with their first-seen attributes."""
        return self.read(schemas.SESSIONS)

    @cached_property
    def event_data(self) -> DataFrame:
        """Custom event properties."""
        return self.read(schemas.EVENT_DATA)

    @cached_property
    def session_data(self) -> DataFrame:
        """The change log of visitor properties."""
        return self.read(schemas.SESSION_DATA)

    @cached_property
    def heatmap_events(self) -> DataFrame:
        """Click and scroll samples."""
        return self.read(schemas.HEATMAP_EVENTS)

    @cached_property
    def replays(self) -> DataFrame:
        """Chunks of session recordings."""
        return self.read(schemas.REPLAYS)

    @cached_property
    def perf_entries(self) -> DataFrame:
        """Raw layout shifts and event timings from browsers."""
        return self.read(schemas.PERF_ENTRIES)

    @cached_property
    def raw_hits(self) -> DataFrame:
        """Parsed but unvalidated tracking hits."""
        return self.read(schemas.RAW_HITS)

    @cached_property
    def requests(self) -> DataFrame:
        """Unparsed HTTP requests to the collection endpoints."""
        return self.read(schemas.REQUESTS)

    @cached_property
    def sources(self) -> DataFrame:
        """Websites, short links and tracking pixels."""
        return self.read(schemas.SOURCES)

    @cached_property
    def ip_ranges(self) -> DataFrame:
        """IP address ranges with their geolocations."""
        return self.read(schemas.IP_RANGES)

    @cached_property
    def rules(self) -> RuleMatcher:
        """User agent, channel, referrer and network rules, falling back to the standard rules."""
        if self.has(schemas.RULES):
            return RuleMatcher(self.read(schemas.RULES))
        warn(
            "There is no rule table, so no bots, browsers or blocks are known.",
            stacklevel=3,
        )
        return RuleMatcher(build_standard_rules(self.spark))
