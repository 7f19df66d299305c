"""Daily summaries for estimating visitors, visits and web vitals over any date range.

Each website and day has one row of sketches: HyperLogLog for the IDs (Flajolet et al., 2007) and
KLL for the vitals (Karnin, Lang and Liberty, 2016). Both are bounded in size and mergeable, so a
batch can be added without rereading earlier events, and an ID seen on many days still counts once
in a range.

Distinct counts have a standard error below 1%, and percentiles have a rank error of about 0.3%. A
daily row takes about 150 kB for a very large website and negligible space for a small one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from hitloom.functions.events import is_event_type, is_view
from hitloom.functions.times import DAY, floor_time, local_date
from hitloom.model import SITE_KEY, VITAL_COLUMNS, EventType
from hitloom.session import materialize
from hitloom.sources.schemas import Split, Table
from hitloom.sources.store import TableStore

_ID_COLUMN_BY_METRIC = {"visitors": "session_id", "visits": "visit_id"}
_PERCENTILES = {"p50": 0.5, "p75": 0.75, "p95": 0.95}
_HLL_BITS, _KLL_SIZE = 14, 1024
_DAY_KEY = (*SITE_KEY, "day_start")


def merge_days(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per website and day."""
    return summaries.groupBy(*_DAY_KEY).agg(*_named(_sketch_merge_aggregates()))


SUMMARIES = Table(
    "daily_summary",
    split=Split("event_date", "day_start", "day"),
    order=SITE_KEY,
    combine=merge_days,
)
_DELIVERY_LOG = Table("daily_summary_delivery", "name string")


def build_daily_summaries(events: DataFrame) -> DataFrame:
    """Summarize ``events`` by website and UTC day; duplicate rows count as separate samples."""
    aggregates = {"views": count_if(is_view())}
    for metric, id_column in _ID_COLUMN_BY_METRIC.items():
        aggregates[metric] = hll_sketch_agg(
            when(is_view(), xxhash64(id_column)), _HLL_BITS
        )
    for vital in VITAL_COLUMNS:
        sample = when(is_event_type(EventType.PERFORMANCE), col(vital).cast("double"))
        aggregates[f"{vital}_samples"] = count(sample)
        aggregates[vital] = kll_sketch_agg_double(sample, _KLL_SIZE)
    day_start = floor_time("created_at", DAY).alias("day_start")
    return events.groupBy(*SITE_KEY, day_start).agg(*_named(aggregates))


def add_delivery(events: DataFrame, name: str, store: TableStore) -> bool:
    """Merge a batch of ``events`` into the stored summaries, using ``name`` as an idempotency key.

    Samples cannot be deduplicated once they are in a sketch, so batches must not overlap. The name
    is committed in the same version as the summaries. Returns whether the batch was new.
    """
    if not store.read(_DELIVERY_LOG).where(col("name") == name).isEmpty():
        return False
    log_entry = store.spark.range(1, numPartitions=1).select(lit(name).alias("name"))
    store.commit(
        merge={SUMMARIES: materialize(build_daily_summaries(events))},
        append={_DELIVERY_LOG: log_entry},
    )
    return True


def estimate_range(
    store: TableStore, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Estimate each website's metrics for an inclusive date range, reading only its partitions."""
    summaries = store.read(
        SUMMARIES,
        {day for day in store.dates(SUMMARIES) if start_date <= day <= end_date},
    )
    return _estimate_metrics(
        summaries.groupBy(*SITE_KEY).agg(*_named(_sketch_merge_aggregates())), SITE_KEY
    )


def estimate_trailing_windows(
    summaries: DataFrame, window_lengths: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Estimate metrics over trailing windows of ``days`` for each ``end_date`` that has a summary.

    Summaries are shuffled once by website, and each website has at most one row per day.
    """
    if not window_lengths or min(window_lengths) < 1:
        raise ValueError("A range spans at least one day.")
    site_window = Window.partitionBy(*SITE_KEY).orderBy("day_number")

    def merge_trailing_window(days: int) -> Column:
        frame = site_window.rangeBetween(1 - days, Window.currentRow)
        merged = {
            name: aggregate.over(frame)
            for name, aggregate in _sketch_merge_aggregates().items()
        }
        return struct(lit(days).alias("days"), *_named(merged))

    day = local_date("day_start")
    numbered = summaries.withColumn("day_number", unix_date(day))
    windowed = numbered.select(
        *_DAY_KEY, array(*map(merge_trailing_window, window_lengths)).alias("spans")
    )
    exploded = windowed.select(*SITE_KEY, day.alias("end_date"), inline("spans"))
    return _estimate_metrics(exploded, [*SITE_KEY, "end_date", "days"])


def _sketch_merge_aggregates() -> dict[str, Column]:
    aggregates = {"views": F.sum("views")} | {
        metric: hll_union_agg(metric) for metric in _ID_COLUMN_BY_METRIC
    }
    for vital in VITAL_COLUMNS:
        aggregates[f"{vital}_samples"] = F.sum(f"{vital}_samples")
        aggregates[vital] = kll_merge_agg_double(vital, _KLL_SIZE)
    return aggregates


def _estimate_metrics(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row per ``metric`` with samples: a distinct-count ``estimate`` or percentiles."""

    def build_metric_struct(name: str) -> Column:
        is_distinct_count = name in _ID_COLUMN_BY_METRIC
        samples = col("views" if is_distinct_count else f"{name}_samples")
        columns = {"metric": lit(name), "samples": samples}
        columns["estimate"] = (
            hll_sketch_estimate(name) if is_distinct_count else lit(None)
        )
        for label, rank in _PERCENTILES.items():
            quantile = when(
                samples > 0, kll_sketch_get_quantile_double(name, lit(rank))
            )
            columns[label] = lit(None) if is_distinct_count else quantile
        return struct(*_named(columns))

    metrics = inline(
        array(*map(build_metric_struct, (*_ID_COLUMN_BY_METRIC, *VITAL_COLUMNS)))
    )
    return sketches.select(*keys, metrics).where(col("samples") > 0)


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
