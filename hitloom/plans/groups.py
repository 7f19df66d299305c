"""Detect skewed groups and process them separately from groups that fit in a single task."""

from collections.abc import Callable, Sequence
from functools import cached_property
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from hitloom.plans.chains import fold_anchors, link_anchors
from hitloom.plans.scans import range_scan, window_scan
from hitloom.session import materialize

MAX_GROUP_ROWS = "spark.hitloom.maxGroupRows"
"""Spark config key for the maximum number of rows of one group to process in a single task."""

TASK_ROWS = "spark.hitloom.taskRows"
"""Spark config key for the target number of rows per task in transforms with row fan-out."""

_DEFAULT_MAX_GROUP_ROWS = 1_000_000
_DEFAULT_TASK_ROWS = 500_000
# Above this many skewed groups, their keys are materialized rather than held on the driver.
_MAX_LISTED_GROUPS = 20_000


class ScanStrategy(NamedTuple):
    """Implementations of running aggregates and anchor assignment over ordered groups."""

    scan: Callable[..., DataFrame]
    anchors: Callable[[DataFrame, Sequence[str]], DataFrame]


SINGLE_TASK_SCAN = ScanStrategy(window_scan, fold_anchors)
DISTRIBUTED_SCAN = ScanStrategy(range_scan, link_anchors)


class SkewAwareGroups:
    """Classify a table's groups as regular or skewed using one pre-aggregated count.

    Groups are identified by a hash of their keys. Classification affects only the execution plan,
    never the result, because the plans for skewed groups are correct for any group.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], weight: Column | float = 1
    ) -> None:
        """Eagerly count ``rows`` per key, weighting each row by ``weight``."""
        max_group_rows = int(
            rows.sparkSession.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS))
        )
        self._rows = rows
        self._keys = tuple(keys)
        self._weight = weight
        grouped = rows.groupBy(xxhash64(*keys).alias("_heavy"))
        group_sizes = grouped.agg(F.sum(lit(weight)).alias("work"))
        skewed_keys = group_sizes.where(col("work") > max_group_rows).drop("work")
        collected = skewed_keys.limit(_MAX_LISTED_GROUPS + 1).toArrow()
        if len(collected) > _MAX_LISTED_GROUPS:
            self._heavy = materialize(skewed_keys)
        else:
            self._heavy = (
                rows.sparkSession.createDataFrame(collected) if len(collected) else None
            )

    @property
    def walk(self) -> ScanStrategy:
        """The cheapest scan strategy suitable for all of these groups and any finer grouping."""
        return SINGLE_TASK_SCAN if self._heavy is None else DISTRIBUTED_SCAN

    def apply(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, ScanStrategy], DataFrame],
        in_order: bool = False,
        multiplies: bool = False,
    ) -> DataFrame:
        """Apply ``transform`` to regular and skewed groups, each with its own scan strategy.

        Regular groups are repartitioned by key first, so all steps share one shuffle. Set
        ``in_order`` to use range partitioning. Skewed groups stay distributed across the cluster.

        Spark sizes tasks by input bytes, which yields too few tasks for a transform with row
        fan-out. Set ``multiplies`` to derive the partition count from the weighted row count.
        """
        partition_args = [self._tasks] if multiplies and self._tasks > 1 else []

        def repartition_and_apply(df: DataFrame) -> DataFrame:
            repartition = df.repartitionByRange if in_order else df.repartition
            return transform(
                repartition(*partition_args, *self._keys), SINGLE_TASK_SCAN
            )

        if self._heavy is None:
            return repartition_and_apply(rows)
        is_skewed = xxhash64(*self._keys) == col("_heavy")
        regular, skewed = (
            rows.join(self._heavy, is_skewed, how) for how in ("left_anti", "left_semi")
        )
        return repartition_and_apply(regular).unionByName(
            transform(skewed, DISTRIBUTED_SCAN)
        )

    @cached_property
    def _tasks(self) -> int:
        return estimate_task_count(self._rows, self._weight)


def estimate_task_count(rows: DataFrame, weight: Column | float = 1) -> int:
    """Estimate tasks from the weighted row count; if more than one, use at least one per core."""
    spark = rows.sparkSession
    total_weight = rows.agg(F.sum(lit(weight))).first()[0] or 0
    num_tasks = ceil(
        total_weight / int(spark.conf.get(TASK_ROWS, str(_DEFAULT_TASK_ROWS)))
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1
