"""IP address range lookup implemented as a single equi-join.

Each range is indexed by the longest common prefix of its first and last key. A range can only
contain addresses with that prefix, and at most 15 disjoint ranges share the same one, so each
address is joined on its own prefixes and then checked against only a few candidate ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    struct,
)

from hitloom.plans.reshape import evaluate_once
from hitloom.session import materialize

MAX_BROADCAST_BYTES = 256 * 2**20


class RangeIndex:
    """A prefix index of address ranges, built on the first lookup and reused afterwards."""

    def __init__(
        self, ranges: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        """``ranges`` must have ``first_key``, ``last_key`` and a struct column ``entry``.

        A range with a null key or mixed address families has no prefix and never matches.
        """
        self._ranges = ranges
        self._max_broadcast_bytes = max_broadcast_bytes
        self._filed: DataFrame | None = None
        self._lengths: list[int] = []

    def prepare(self) -> None:
        """Build the index if needed, and mark it for broadcast if it is small enough."""
        if self._filed is None:
            common_prefix = regexp_extract(
                concat_ws(" ", "first_key", "last_key"), r"^(\w+)\w* \1", 1
            )
            index_df = materialize(
                self._ranges.withColumn("prefix", common_prefix)
            ).where("prefix != ''")
            total_bytes = F.sum(octet_length(struct("*").cast("string")))
            self._lengths, size_bytes = index_df.agg(
                collect_set(length("prefix")), total_bytes
            ).first()
            self._filed = (
                broadcast(index_df)
                if (size_bytes or 0) <= self._max_broadcast_bytes
                else index_df
            )

    def look_up(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return each distinct matched address in ``key_col`` with its lowest range ``entry``."""
        self.prepare()
        address = col(key_col)
        # evaluate_once stops Spark from inlining address parsing into the join's inferred null check.
        return (
            df.select(evaluate_once(address).alias(key_col))
            .distinct()
            .withColumn("length", explode(lit(self._lengths).cast("array<int>")))
            .join(self._filed, left(address, "length") == col("prefix"))
            .where(address.between(col("first_key"), col("last_key")))
            .groupBy(key_col)
            .agg(F.min("entry").alias("entry"))
        )
