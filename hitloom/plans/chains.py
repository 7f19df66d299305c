"""Split ordered groups into segments where each boundary depends on the previous one.

A rule such as "start a new segment 30 minutes after the previous start" cannot be expressed with
``lag``. Each input row has a ``tick`` and a ``reach``, the inclusive end tick of a segment starting
at that row. ``reach`` must be a non-decreasing function of ``tick`` alone, with ``reach >= tick``.
A group's first tick is an *anchor*, as is the first tick greater than an anchor's ``reach``.

Both public functions add ``anchor``, the start tick of each row's segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from hitloom.plans.joins import skew_safe_join
from hitloom.plans.scans import WHOLE_PARTITION, RunningAggregate, range_scan
from hitloom.session import materialize

_PAGE_ROWS = 128


def fold_anchors(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign anchors with a sequential fold. Each group must fit in a single task.

    A fold copies its accumulator at every step, so the accumulator must stay small. The first pass
    finds only the active anchor at the start of each page of rows, and the second collects the
    anchors within each page.
    """
    payload_columns = [
        name for name in rows.columns if name not in (*keys, "tick", "reach")
    ]
    members = col("members")
    starts = col("starts")

    def has_expired(anchor: Column, index: Column) -> Column:
        return members[index]["tick"] > members[anchor]["reach"]

    def get_page_indices(offset: Column) -> Column:
        return sequence(offset, least(offset + _PAGE_ROWS, size(members)) - 1)

    def append_page_anchor(acc: Column, offset: Column) -> Column:
        def advance_anchor(anchor: Column, index: Column) -> Column:
            return when(has_expired(anchor, index), index).otherwise(anchor)

        return array_append(
            acc,
            aggregate(get_page_indices(offset), element_at(acc, -1), advance_anchor),
        )

    def find_new_anchors(offset: Column, initial_anchor: Column) -> Column:
        def append_if_expired(acc: Column, index: Column) -> Column:
            expired = has_expired(element_at(acc, -1), index)
            return when(expired, array_append(acc, index)).otherwise(acc)

        anchors = array_remove(
            aggregate(
                get_page_indices(offset), array(initial_anchor), append_if_expired
            ),
            initial_anchor,
        )
        return when(offset.isNotNull(), anchors).otherwise(array())

    def get_segment(start: Column, segment_index: Column) -> Column:
        end = coalesce(get(starts, segment_index + 1), size(members))
        # Avoid ``slice``, which would copy the entire ``members`` array for each segment.
        return transform(sequence(start, end - 1), lambda index: members[index])

    page_offsets = sequence(lit(0), size(members) - 1, lit(_PAGE_ROWS))
    subsequent_anchors = flatten(
        zip_with(
            page_offsets,
            aggregate(page_offsets, lit([0]), append_page_anchor),
            find_new_anchors,
        )
    )
    return (
        rows.groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("tick", "reach", *payload_columns))).alias(
                "members"
            )
        )
        .withColumn("starts", array_prepend(subsequent_anchors, 0))
        .select(*keys, explode(transform(starts, get_segment)).alias("members"))
        .withColumn("anchor", members[0]["tick"])
        .select(*keys, "anchor", inline(members))
    )


def link_anchors(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign anchors in groups of any size by linking each tick to the next candidate anchor."""
    # Emit each tick twice: as itself and as a probe at ``reach + 1``. In a descending scan,
    # the running minimum tick is then the successor of each probe.
    tick, is_probe = col("tick"), col("probe")
    scan_points = (
        rows.select(*keys, "tick", "reach")
        .distinct()
        .withColumn("probe", explode(lit([False, True])))
        .withColumn("at", when(is_probe, col("reach") + 1).otherwise(tick))
    )
    scanned = range_scan(
        scan_points,
        keys,
        [desc("at"), "probe"],
        successor=RunningAggregate("min", when(~is_probe, tick)),
        first=RunningAggregate("min", tick, WHOLE_PARTITION),
    )
    links = scanned.where(is_probe).withColumn("reached", tick == col("first"))
    anchors = _find_reachable_ticks(links, keys).withColumn("begun", tick)
    with_anchors = skew_safe_join(rows, anchors, [*keys, "tick"], "left")
    return range_scan(
        with_anchors, keys, ["tick"], anchor=RunningAggregate("max", "begun")
    ).drop("begun")


def _find_reachable_ticks(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find ticks reachable from each group's first tick using pointer doubling (Wyllie, 1979).

    Each iteration marks the successors of all reached ticks and doubles the length of every link,
    so the iteration count is logarithmic in the longest chain. Unreached ticks with no incoming
    link are pruned.
    """
    node_keys = [*keys, "tick"]
    links = materialize(links.select(*node_keys, "successor", "reached"))
    while not links.where("reached AND successor IS NOT NULL").isEmpty():
        incoming = (
            links.where("successor IS NOT NULL")
            .groupBy(*keys, col("successor").alias("tick"))
            .agg(F.max("reached").alias("arrived"))
        )
        active_links = links.join(incoming, node_keys, "left").where(
            "reached OR arrived IS NOT NULL"
        )
        next_hops = links.select(
            *keys, col("tick").alias("successor"), col("successor").alias("beyond")
        )
        links = materialize(
            active_links.join(next_hops, [*keys, "successor"], "left").select(
                *node_keys,
                col("beyond").alias("successor"),
                greatest("reached", "arrived").alias("reached"),
            )
        )
    return links.where("reached").select(*node_keys)
